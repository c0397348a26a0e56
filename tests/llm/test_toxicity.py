import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from halfstar.llm.filters import deobfuscation as channel
from halfstar.llm.filters import lattices, toxicity
from halfstar.llm.filters.characters import (
    N_CONTEXTS,
    N_SYMBOLS,
    CharacterModel,
    count_grams,
    symbol_of,
)
from halfstar.llm.filters.deobfuscation import (
    LEET_SUBSTITUTIONS,
    SEPARATORS,
    decode_most_likely,
    restore,
)
from halfstar.llm.filters.lexicon import Lexicon, count_words
from halfstar.llm.queries.filters import toxicity_scores
from halfstar.scale.frames import create_small_df
from tests.llm.helpers import (
    assert_conflicting_columns_preserved,
    fit_logistic_regression,
    generate_text,
    sigmoid,
    read_table_rows,
    create_docs_df,
    with_conflicting_columns,
)

# The insults and all their obfuscations in this file are synthetic test data.
INSULTS = ["idiot", "moron", "stupid", "loser"]
OBFUSCATIONS = {
    "1d10t": "idiot",
    "M0R0N!": "moron!",
    "$tup!d": "stupid",
    "l o s e r": "loser",
    "i d i o t.": "idiot.",
    "m.o.r.o.n": "moron",
    "s_t_u_p_1_d": "stupid",
    "idiooooot": "idiot",
    "lloosseerr": "loser",
    "stuppid": "stupid",
    "id!!!ot": "idiot",
    "st*pid": "stupid",
    "1 0 s 3 r": "loser",
    "s t u p i d m o r o n": "stupid moron",
}
LABELS_SCHEMA = "doc_id BIGINT, toxic INT"


def generate_texts():
    """Generate 400 texts, with two insults appended to every fourth one."""
    rng = random.Random(0)
    return [
        " ".join([generate_text(rng, 40), *rng.sample(INSULTS, 0 if n % 4 else 2)])
        for n in range(400)
    ]


MODEL = CharacterModel.from_counts(count_grams(pa.array(generate_texts())))


def extract_ngrams(text):
    context = 0
    for symbol in map(symbol_of, text + " "):
        if ngram := context * N_SYMBOLS + symbol:
            yield ngram
        context = ngram % N_CONTEXTS if symbol else 0


@settings(deadline=None, max_examples=40)
@given(st.lists(st.none() | st.text("abZé日 .1"), max_size=4))
def test_ngrams_are_counted_within_words(texts):
    counts = count_grams(pa.array(texts, pa.string()))
    expected = Counter(ngram for text in texts for ngram in extract_ngrams(text or ""))
    assert {ngram: counts[ngram] for ngram in np.flatnonzero(counts)} == expected


def test_probabilities_sum_to_one_for_each_context():
    probabilities = np.exp(-MODEL.costs.reshape(N_CONTEXTS, N_SYMBOLS))
    assert probabilities.sum(axis=1) == pytest.approx(1, abs=1e-5)


def get_channel_candidates(noisy, pos, dropped_two_back):
    """Return the reference noisy-channel (output, cost) arcs for the character at `pos`."""
    char = noisy[pos]
    lookbehind = noisy[max(pos - 3, 0) : pos][::-1]
    lookahead = noisy[pos + 1 : pos + 3]
    prev_char = lookbehind[:1]
    next_char = lookahead[:1]
    if char in SEPARATORS and prev_char and next_char:
        is_spacing = not (lookbehind[1:2] + lookahead[1:]).strip(SEPARATORS + "!,.:;?")
        likely_output, unlikely_output = ("", char) if is_spacing else (char, "")
        masked_vowels = (
            "aeiou"
            if char == "*" and prev_char.isalpha() and next_char.isalpha()
            else ""
        )
        vowel_arcs = [(vowel, channel.MASKED_VOWEL_COST) for vowel in masked_vowels]
        return [
            (likely_output, 0.0),
            (unlikely_output, channel.UNUSUAL_SEPARATOR_COST),
            *vowel_arcs,
        ]
    arcs = [(char, 0.0)]
    if char in LEET_SUBSTITUTIONS:
        arcs = [
            (
                char,
                (
                    channel.EXTRA_SYMBOL_COST
                    if prev_char in LEET_SUBSTITUTIONS
                    else channel.INSERTED_SYMBOL_COST
                ),
            )
        ]
        arcs += [(letter, channel.LEET_COST) for letter in LEET_SUBSTITUTIONS[char]]
    if char == prev_char:
        is_extra_repeat = char in (next_char, lookbehind[1:2]) or (
            dropped_two_back and lookbehind[1] == lookbehind[2:]
        )
        arcs.append(
            (
                "",
                channel.EXTRA_REPEAT_COST if is_extra_repeat else channel.DOUBLING_COST,
            )
        )
    return arcs


def enumerate_paths(noisy):
    paths = [[]]
    for pos in range(len(noisy)):
        paths = [
            [*path, arc]
            for path in paths
            for arc in get_channel_candidates(noisy, pos, pos > 1 and not path[-2][0])
        ]
    return paths


@settings(deadline=None)
@given(st.text("io1*0.t", max_size=5))
@example("iioot")
@example("1100t")
def test_viterbi_finds_minimum_cost_path(prefix):
    noisy, min_costs = prefix + "d", {}
    for path in enumerate_paths(noisy):
        candidate = "".join(text for text, _ in path)
        cost = (
            sum(cost for _, cost in path)
            + MODEL.costs[list(extract_ngrams(candidate))].sum()
        )
        min_costs[candidate] = min(cost, min_costs.get(candidate, cost))
    _, decoded, _ = decode_most_likely(
        pa.array(["l0ss", noisy, "1"]), MODEL
    ).to_pylist()
    assert min_costs[decoded] == pytest.approx(min(min_costs.values()), abs=1e-4)


def test_batched_and_sequential_lattice_decoding_match(monkeypatch):
    rng = random.Random(3)
    # Use independent random costs so that no two paths tie.
    model = CharacterModel(np.random.default_rng(0).uniform(0, 9, MODEL.costs.shape))
    noisy = pa.array(
        "".join(rng.choices("aabdeé013 .*", k=rng.randrange(400))) for _ in range(60)
    )
    results = []
    for limit in (0, 1000):
        monkeypatch.setattr(lattices, "MAX_LENGTH_IN_STEP", limit)
        results.append(decode_most_likely(noisy, model))
    assert results[0] == results[1] != noisy


def test_preserves_real_words_that_look_obfuscated():
    corpus_words = ["mp3", "b2b", "e-mail", "looser", "class"] * 5 + [
        "idiooooot",
        "1d10t",
    ] * 20
    lexicon = Lexicon(
        count_words(pa.array([*generate_texts(), ", ".join(corpus_words), "stuppid"]))
    )
    assert restore(pa.array(["claaaass"]), MODEL, lexicon).to_pylist() == ["class"]
    real_words = pa.array(
        ["mp3.", "b2b", "e-mail", "looser", "good", "class", "coffee", "worthless!"]
    )
    assert (
        restore(real_words, MODEL, lexicon) == real_words != restore(real_words, MODEL)
    )
    assert restore(pa.array(list(OBFUSCATIONS)), MODEL, lexicon).to_pylist() == [
        *OBFUSCATIONS.values()
    ]


def test_restores_obfuscated_words_and_preserves_plain_text():
    plain = [text.lower() for text in generate_texts()[:50]] + [
        "in 2024, 1.5 of 1000!",
        "é è 日本",
    ]
    noisy = [f"Bade {obfuscated}  nopu" for obfuscated in OBFUSCATIONS]
    restored = restore(pa.array([None, "", " ", *plain, *noisy]), MODEL).to_pylist()
    expected = [f"bade {insult}  nopu" for insult in OBFUSCATIONS.values()]
    assert restored == ["", "", "", *plain, *expected]


def test_words_with_doubled_letter_decode_to_minimum_cost_path():
    words = {
        *INSULTS,
        "imbécile",
        "blöd",
        *" ".join(generate_texts()[:20]).lower().split(),
    }
    doubled = [
        word[: i + 1] + word[i:] for word in sorted(words) for i in range(len(word))
    ]
    restored = restore(pa.array(doubled), MODEL).to_pylist()
    assert restored == decode_most_likely(pa.array(doubled), MODEL).to_pylist()


def test_retained_double_letter_does_not_lower_next_deletion_cost():
    restored = restore(pa.array(["tiinno", "depuurra", "mmooron"]), MODEL).to_pylist()
    assert restored == ["tiinno", "depuurra", "moron"]


def test_detects_insults_with_unseen_obfuscations(spark):
    rng = random.Random(1)
    rows = list(enumerate(generate_texts()))
    labels = [(n, int(n % 4 == 0)) for n in range(400)] + [
        (0, 0),
        (None, 1),
        (500, None),
        (501, 0),
    ]
    model = toxicity.train(
        create_docs_df(spark, [*rows, *rows[:5], (501, None)]),
        create_small_df(spark, labels, LABELS_SCHEMA),
    )
    toxic = [
        (1, f"{generate_text(rng, 20)} {word} {generate_text(rng, 20)} {word}")
        for word in OBFUSCATIONS
    ]
    clean = [
        (0, None),
        (0, None),
        (None, ""),
        (0, "!!! 123"),
        (0, generate_text(rng, 20_000)),
    ]
    scored_df = toxicity.with_toxicity_score(
        with_conflicting_columns(create_docs_df(spark, toxic + clean)), model
    )
    actual = scored_df.collect()
    assert len(actual) == len(toxic + clean)
    assert all(
        0 <= row.score <= 1 and (row.score >= 0.5) == (row.doc_id == 1)
        for row in actual
    )
    assert_conflicting_columns_preserved(actual)


def test_uses_every_marker_in_large_vocabulary(spark):
    # Synthetic three-letter insults, too short for any prefix to become a marker.
    insults = ["".join(letters) for letters in itertools.permutations("cjqxyzkw", 3)]
    texts = [f"bade {insult} nopu {insult}" for insult in insults] * 5 + [
        "bade nopu"
    ] * 3000
    # The numeric suffix prevents duplicate texts and cannot be a marker itself.
    rows = [(n, f"{text} {n}") for n, text in enumerate(texts)]
    labels = [(n, int(n < 5 * len(insults))) for n, _ in rows]
    model = toxicity.train(
        create_docs_df(spark, rows), create_small_df(spark, labels, LABELS_SCHEMA)
    )
    unseen_df = create_docs_df(
        spark, [(1, f"{insult} {insult}") for insult in insults] + [(0, "bade nopu")]
    )
    actual = toxicity.with_toxicity_score(unseen_df, model).collect()
    assert [row.text for row in actual if (row.score >= 0.5) != row.doc_id] == []


def test_markers_and_scores_match_reference_implementation(spark):
    texts = generate_texts()
    labels = np.arange(400) % 4 == 0
    labels_df = create_small_df(
        spark, enumerate(labels.astype(int).tolist()), LABELS_SCHEMA
    )
    docs_df = create_docs_df(spark, enumerate(texts))
    model = toxicity.train(docs_df, labels_df)

    def extract_terms(word):
        return [word, *(f"{word[:length]}-" for length in range(3, min(len(word), 13)))]

    def log_likelihood(hits, n):
        return sum(count * math.log(count / n) for count in (hits, n - hits) if count)

    def is_marker(n_toxic, n_clean):
        gain = (
            log_likelihood(n_toxic, 100)
            + log_likelihood(n_clean, 300)
            - log_likelihood(n_toxic + n_clean, 400)
        )
        return n_toxic / 100 > n_clean / 300 and gain > toxicity.MIN_G_STATISTIC

    doc_words = [
        re.findall("[a-z]+", text)
        for text in model.spelling.restore(pa.array(texts)).to_pylist()
    ]
    term_counts = [
        Counter(term for word in words for term in extract_terms(word))
        for words in doc_words
    ]
    doc_freq = Counter(
        (term, label)
        for counts, label in zip(term_counts, labels, strict=True)
        for term in counts
    )
    markers = [
        term
        for term, label in doc_freq
        if label and is_marker(doc_freq[term, 1], doc_freq[term, 0])
    ]
    scaled_counts = (
        np.array([[counts[term] for term in markers] for counts in term_counts]).T * 200
    )
    features = np.vstack(
        [
            np.ones(400),
            np.log1p(scaled_counts / [len(words) + 100 for words in doc_words]),
        ]
    ).T
    expected = sigmoid(
        features @ fit_logistic_regression(features, labels, toxicity.L2_PENALTY)
    )

    assert len(model.markers) == len(markers)
    actual = toxicity.with_toxicity_score(docs_df, model).orderBy("doc_id").collect()
    assert [row.score for row in actual] == pytest.approx(expected, abs=1e-4)


def test_model_trained_on_empty_corpus_returns_neutral_score(spark):
    model = toxicity.train(
        create_docs_df(spark, []), create_small_df(spark, [], LABELS_SCHEMA)
    )
    assert (
        toxicity.with_toxicity_score(create_docs_df(spark, [(1, "1d10t")]), model)
        .first()
        .score
        == 0.5
    )


def test_held_out_sample_documents_are_classified(spark, sample_dirs):
    data_dir = str(sample_dirs / "sf0.1")
    labels = {
        row["doc_id"]: row["toxic"] for row in read_table_rows(data_dir, "labels")
    }
    rows = toxicity_scores(spark, data_dir).collect()
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.predicted) for row in rows if row.held_out
    )
    assert confusion_matrix[1, 1] >= 9 * confusion_matrix[1, 0]
    assert confusion_matrix[0, 0] >= 99 * confusion_matrix[0, 1]


def test_preserves_sample_corpus_words_and_restores_their_obfuscations(sample_dirs):
    texts = pq.read_table(sample_dirs / "sf0.1/documents.parquet")[
        "text"
    ].combine_chunks()
    model = CharacterModel.from_counts(count_grams(texts))
    lexicon = Lexicon(count_words(texts))
    noisy = "worthless worthleess w0rthless sstupid paathetic looser loserr"
    [restored] = restore(pa.array([noisy]), model, lexicon).to_pylist()
    assert restored == "worthless worthless worthless stupid pathetic loser loser"


def test_classifier_is_robust_to_duplicates_of_one_toxic_text(
    spark, sample_dirs, tmp_path
):
    docs, labels = (
        read_table_rows(sample_dirs / "sf0.1", table)
        for table in ("documents", "labels")
    )
    label_by_id = {row["doc_id"]: row["toxic"] for row in labels}
    words = next(row["text"] for row in docs if row["doc_id"] == 6220).split()
    assert label_by_id[6220] == 1
    # Add synthetic duplicates until they are a third of the labels; half have one word replaced.
    rng = random.Random(2)
    for n in range(len(labels) // 2):
        duplicate = list(words)
        if n % 2:
            duplicate[rng.randrange(len(duplicate))] = rng.choice(words)
        docs.append({"doc_id": 10**9 + n, "text": " ".join(duplicate)})
        labels.append({"doc_id": 10**9 + n, "toxic": 1})
    pq.write_table(pa.Table.from_pylist(docs), tmp_path / "documents.parquet")
    schema = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})
    pq.write_table(pa.Table.from_pylist(labels, schema), tmp_path / "labels.parquet")

    rows = toxicity_scores(spark, str(tmp_path)).collect()
    confusion_matrix = Counter(
        (label_by_id.get(row.doc_id), row.predicted) for row in rows if row.held_out
    )
    assert confusion_matrix[1, 1] >= 9 * confusion_matrix[1, 0]
    assert confusion_matrix[0, 0] >= 99 * confusion_matrix[0, 1]
