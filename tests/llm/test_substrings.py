import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from halfstar.llm.dedup import sieve
from halfstar.llm.dedup.substrings import (
    maximal_repeats,
    remove_repeated_passages,
    deduplicate_passages,
)
from halfstar.llm.dedup.suffixes import (
    SUBTREES_PER_GROUP,
    WORD_BYTES,
    build_suffix_leaves,
)
from halfstar.llm.queries.dedup import REPEATED_PASSAGES_SQL, repeated_passages
from halfstar.scale.frames import create_small_df
from halfstar.scale.scratch import compute_table_stats
from tests.costs import cost_of
from tests.helpers import assert_same_rows
from tests.llm.helpers import (
    assert_conflicting_columns_preserved,
    assert_matches_sql,
    generate_words,
    create_docs_df,
    with_conflicting_columns,
    split_words,
)


def generate_corpus(width: int) -> list[tuple]:
    """Generate a synthetic corpus in which a third of the rows share one passage.

    Also includes partial matches of that passage, text from a two-word vocabulary and edge cases.
    """
    rng = random.Random(width)
    passage = generate_words(rng, 2 * width)
    long_doc = generate_words(rng, 50_000)

    def pad_with_random_words(words):
        prefix, suffix = (generate_words(rng, rng.randint(0, 9)) for _ in range(2))
        return prefix + words + suffix

    sequences = [
        *(pad_with_random_words(passage) for _ in range(60)),
        *(
            pad_with_random_words(
                passage[rng.randrange(width) :][: width + rng.randint(-1, 1)]
            )
            for _ in range(30)
        ),
        *(
            pad_with_random_words(
                long_doc[rng.randrange(49_000) :][: rng.randint(1, 3 * width)]
            )
            for _ in range(30)
        ),
        *(
            rng.choices(["la", "La"], [30, 1], k=rng.randint(1, 4 * width))
            for _ in range(40)
        ),
        generate_words(rng, width) * 3,
        long_doc,
    ]
    texts = [rng.choice([" ", "\n", " \t"]).join(words) for words in sequences] + [
        None,
        "",
        " \r",
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts, start=-5))
    unique_text = " ".join(generate_words(rng, width))
    return [
        *rows,
        *rows[:20],
        (None, " ".join(passage)),
        (900, unique_text),
        (900, unique_text + " more"),
    ]


def brute_force(rows, width):
    """Yield `(doc_id, n_words, removed_positions, kept_words)` for each row."""

    def sliding_windows(words):
        return [
            tuple(words[pos : pos + width]) for pos in range(len(words) - width + 1)
        ]

    min_doc_id_by_window = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: -row[0]
    ):
        min_doc_id_by_window |= dict.fromkeys(
            sliding_windows(split_words(text)), doc_id
        )
    for doc_id, text in rows:
        words, removed_positions = split_words(text), set()
        for pos, window in enumerate(sliding_windows(words)):
            if doc_id is not None and min_doc_id_by_window[window] < doc_id:
                removed_positions.update(range(pos, pos + width))
        kept_words = tuple(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        yield doc_id, len(words), frozenset(removed_positions), kept_words


@pytest.mark.parametrize("width", [1, 7, 50])
def test_removed_words_match_brute_force_with_many_small_subtrees(
    spark, monkeypatch, width
):
    monkeypatch.setattr(sieve, "GROUP_SIZE", 100)
    docs_df = with_conflicting_columns(create_docs_df(spark, generate_corpus(width)))
    rows = remove_repeated_passages(
        docs_df.withColumn("removed", docs_df["text"]), width, group_size=500
    ).collect()
    assert_conflicting_columns_preserved(rows)
    actual = Counter()
    for row in rows:
        removed_positions = frozenset(
            pos for start, end in row.removed for pos in range(start, end)
        )
        assert row.n_removed == len(removed_positions)
        assert not removed_positions & {end for _, end in row.removed}
        actual[
            row.doc_id, row.n_words, removed_positions, tuple(split_words(row.text))
        ] += 1
    assert actual == Counter(brute_force(generate_corpus(width), width))


def test_removed_words_match_brute_force_with_multi_hop_shuffle(spark, monkeypatch):
    monkeypatch.setattr(sieve, "MAX_FAN_OUT", 3)
    rows = remove_repeated_passages(
        create_docs_df(spark, generate_corpus(7)), 7
    ).collect()
    actual = Counter((row.doc_id, tuple(split_words(row.text))) for row in rows)
    assert actual == Counter(
        (doc_id, kept_words)
        for doc_id, *_, kept_words in brute_force(generate_corpus(7), 7)
    )


def test_shuffled_and_written_rows_scale_linearly_with_near_duplicates(spark):
    original = generate_words(random.Random(0), 1000)
    costs = []
    for n_copies in (50, 200):
        # Synthetic near-duplicates: each copy has one unique word at a different position.
        copies = [
            [*original[: 4 * n], f"edit{n}", *original[4 * n + 1 :]]
            for n in range(n_copies)
        ]
        texts = list(enumerate(map(" ".join, copies)))
        with cost_of(spark) as cost:
            rows = remove_repeated_passages(create_docs_df(spark, texts)).collect()
        actual = {row.doc_id: tuple(split_words(row.text)) for row in rows}
        assert actual == {
            doc_id: kept_words for doc_id, *_, kept_words in brute_force(texts, 50)
        }
        costs.append(cost.shuffled_rows + cost.written_rows)
    assert costs[1] < 5 * costs[0]


def test_preserves_remaining_text_and_drops_fully_duplicated_documents(spark):
    texts = [" a b c\n", "é  a\tb c\n\ny a b c", "a b c", None, " ", "a b"]
    rows = list(enumerate(texts, start=1))
    deduplicated_df = deduplicate_passages(
        create_docs_df(spark, rows).select("text", "doc_id"), 3
    )
    assert deduplicated_df.columns == ["text", "doc_id"]
    assert_same_rows(
        deduplicated_df,
        [(" a b c\n", 1), ("é  y ", 2), (None, 4), (" ", 5), ("a b", 6)],
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(create_docs_df(spark, [])).collect() == []
    assert maximal_repeats(create_docs_df(spark, [])).collect() == []


def reference_maximal_repeats(rows, width):
    """Find maximal repeats by extending each `width`-word window rightwards, one word at a time."""
    docs = [(doc_id, split_words(text)) for doc_id, text in rows if doc_id is not None]
    occurrences_by_window = defaultdict(list)
    for doc_id, words in docs:
        for pos in range(len(words) - width + 1):
            occurrences_by_window[tuple(words[pos : pos + width])].append(
                (doc_id, pos, words)
            )

    stack = [(width, occurrences) for occurrences in occurrences_by_window.values()]
    while stack:
        length, occurrences = stack.pop()
        preceding_words = {
            words[pos - 1] if pos else object() for _, pos, words in occurrences
        }
        if (
            len(preceding_words) == 1
            or len({doc_id for doc_id, _, _ in occurrences}) == 1
        ):
            continue
        by_next_word = defaultdict(list)
        for doc_id, pos, words in occurrences:
            if pos + length < len(words):
                by_next_word[words[pos + length]].append((doc_id, pos, words))
        if all(len(group) < len(occurrences) for group in by_next_word.values()):
            yield *min(occurrences)[:2], length, len(occurrences)
        stack += [(length + 1, group) for group in by_next_word.values()]


@pytest.mark.parametrize(("width", "group_size"), [(1, 40), (7, 500), (50, 8000)])
def test_maximal_repeats_and_lengths_match_reference(spark, width, group_size):
    expected = list(reference_maximal_repeats(generate_corpus(width), width))
    assert len({length for _, _, length, _ in expected}) > 2
    docs_df = with_conflicting_columns(create_docs_df(spark, generate_corpus(width)))
    assert_same_rows(maximal_repeats(docs_df, width, group_size), expected)


@pytest.mark.parametrize("whole", [False, True])
def test_prefixes_are_extended_until_subtrees_fit_size_limit(spark, whole):
    rng, header = random.Random(0), list(range(1, 81))
    endings = [
        [rng.choice([1, 1, rng.getrandbits(60)]) for _ in range(40)] for _ in range(200)
    ]
    sequences = [header + ending for ending in endings] + [header] * 100
    schema = (
        "bundle BIGINT, doc_id BIGINT, owner BIGINT, start INT, words ARRAY<BIGINT>"
    )
    df = create_small_df(
        spark,
        [(n % 7 << 40, n, n, 0, words) for n, words in enumerate(sequences)],
        schema,
    )
    passages = compute_table_stats(df, n_words=F.sum(F.size("words")))

    subtree_sizes = Counter()
    leaves = build_suffix_leaves(passages, 50, group_size=800, whole=whole).collect()
    for leaf in leaves:
        subtree_sizes[leaf.prefix] += len(leaf.path) // WORD_BYTES
    assert len({leaf.trunk for leaf in leaves}) >= 3
    assert max(subtree_sizes.values()) <= 800 / SUBTREES_PER_GROUP
    assert subtree_sizes.total() == sum(len(words) - 49 for words in sequences)


def test_repeated_passages_match_sql_on_sample_data(spark, sample_dirs):
    data_dir = str(sample_dirs / "sf0.01")
    assert_matches_sql(
        repeated_passages(spark, data_dir), data_dir, REPEATED_PASSAGES_SQL
    )
