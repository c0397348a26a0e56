import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from halfstar.llm.queries.training import importance_draw
from halfstar.llm.training import importance
from halfstar.llm.training.importance import NgramFeatures
from halfstar.llm.training.word_features import (
    MAX_ENTRY_LENGTH,
    compute_ngram_checksums,
)
from halfstar.scale.frames import create_small_df
from tests.helpers import assert_same_rows
from tests.llm.helpers import (
    assert_conflicting_columns_preserved,
    generate_text,
    read_table_rows,
    create_docs_df,
    with_conflicting_columns,
)

COLUMNS = ["doc_id", "n_features", "weight", "score", "rank"]


def hash_ngrams(text, ngram_sizes):
    words = re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )
    return [
        zlib.crc32(b" ".join(words[start : start + n]))
        for n in ngram_sizes
        for start in range(len(words) - n + 1)
    ]


def gumbel_noise(seed, doc_id):
    hash_prefix = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8]
    return math.floor(-1000 * math.log(-math.log((int(hash_prefix, 16) + 0.5) / 2**32)))


def brute_force(rows, target, features, percent, seed):
    n_buckets = features.n_buckets
    ngram_sizes = range(features.shortest, features.longest + 1)
    row_buckets = [
        [crc % n_buckets for crc in hash_ngrams(text, ngram_sizes)] for _, text in rows
    ]
    raw_counts = Counter(bucket for buckets in row_buckets for bucket in buckets)
    target_counts = Counter(
        crc % n_buckets for text in target for crc in hash_ngrams(text, ngram_sizes)
    )
    n_raw = raw_counts.total() + n_buckets
    n_target = target_counts.total() + n_buckets
    log_ratios = {
        bucket: math.floor(
            1000
            * math.log(
                (target_counts[bucket] + 1)
                * n_raw
                / ((raw_counts[bucket] + 1) * n_target)
            )
        )
        for bucket in raw_counts
    }
    results, candidates = [], []
    for (doc_id, text), buckets in zip(rows, row_buckets, strict=True):
        weight = sum(map(log_ratios.get, buckets))
        score = None if doc_id is None else weight + gumbel_noise(seed, doc_id)
        results.append([doc_id, len(buckets), weight, score, None])
        if doc_id is not None and len(hash_ngrams(text, [1])) >= 20:
            candidates.append(results[-1])
    candidates.sort(key=lambda row: (-row[3], row[0]))
    for rank, row in enumerate(candidates[: percent * len(candidates) // 100], start=1):
        row[4] = rank
    return list(map(tuple, results))


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text("abAÉé日1 _\x00\n\xa0"), max_size=5), st.integers(1, 3)
)
@example(
    [f"a {'b' * MAX_ENTRY_LENGTH} {'b' * (MAX_ENTRY_LENGTH + 1)} {'日' * 70_000} ab b"],
    1,
)
def test_ngram_checksums_match_crc32_of_joined_words(texts, min_n):
    ngram_sizes = range(min_n, 4)
    checksums, n_features, n_words = compute_ngram_checksums(
        pa.array(texts, pa.string()), ngram_sizes
    )
    assert checksums.tolist() == [
        crc for text in texts for crc in hash_ngrams(text, ngram_sizes)
    ]
    assert n_features.tolist() == [
        len(hash_ngrams(text, ngram_sizes)) for text in texts
    ]
    assert n_words.tolist() == [len(hash_ngrams(text, [1])) for text in texts]


@pytest.mark.parametrize(
    "features", [NgramFeatures(1, 2, 97), NgramFeatures(2, 3, 70_000)]
)
def test_weights_and_sampling_match_brute_force_on_edge_cases(spark, features):
    rng = random.Random(0)
    rows = [(n, generate_text(rng, rng.choice([1, 19, 20, 90]))) for n in range(-9, 90)]
    rows += [(n, rows[0][1] * 30) for n in range(100, 150)] + rows[:9]
    rows += [(200, None), (201, ""), (202, "?! _")]
    rows += [(203, generate_text(rng, 60_000)), (None, generate_text(rng, 50))]
    target = [rows[20][1], None, generate_text(rng, 500)]
    docs = with_conflicting_columns(create_docs_df(spark, rows))
    docs = docs.withColumns(dict.fromkeys(["weight", "buckets", "rank"], docs["text"]))
    weights = importance.compute_importance_weights(
        docs, create_docs_df(spark, enumerate(target)), features
    )
    actual = importance.sample_gumbel_top_k(weights, share=0.29, seed=5).select(COLUMNS)
    assert_same_rows(actual, brute_force(rows, target, features, 29, 5))


def test_ties_at_cutoff_are_broken_by_smaller_doc_id(spark):
    rows = [(doc_id, 20, 7 - gumbel_noise(0, doc_id)) for doc_id in (4, 2, 3, 1)]
    weights = create_small_df(
        spark, rows, "doc_id BIGINT, n_words BIGINT, weight BIGINT"
    )
    actual = importance.sample_gumbel_top_k(weights, share=0.5).select(
        "doc_id", "score", "rank"
    )
    assert_same_rows(actual, [(1, 7, 1), (2, 7, 2), (3, 7, None), (4, 7, None)])
    assert {
        row["rank"]
        for row in importance.sample_gumbel_top_k(weights, share=0.2).collect()
    } == {None}


def test_resampling_overwrites_rank_and_preserves_other_columns(spark):
    rows = [(doc_id, 20, -doc_id - gumbel_noise(0, doc_id)) for doc_id in range(4)]
    weights = create_small_df(
        spark, rows, "doc_id BIGINT, n_words BIGINT, weight BIGINT"
    )
    resampled = importance.sample_gumbel_top_k(
        importance.sample_gumbel_top_k(with_conflicting_columns(weights), share=1),
        share=0.5,
    )
    assert_same_rows(
        resampled.select("doc_id", "rank"), [(0, 1), (1, 2), (2, None), (3, None)]
    )
    assert_conflicting_columns_preserved(resampled.collect())


def test_importance_resample_selects_documents_similar_to_target(spark):
    rng = random.Random(1)
    topic = "orbit comet lunar solar rocket crater".split()
    texts = (
        generate_text(rng, 40) if n % 10 else " ".join(rng.choices(topic, k=40))
        for n in range(200)
    )
    rows = list(enumerate(texts))
    docs = with_conflicting_columns(create_docs_df(spark, rows))
    sample = importance.importance_resample(
        docs, create_docs_df(spark, [(0, " ".join(topic * 500))]), share=0.1
    )
    actual = sample.collect()
    assert sample.columns == docs.columns
    assert sorted(row[:2] for row in actual) == rows[::10]
    assert_conflicting_columns_preserved(actual)


@pytest.mark.parametrize("rows", [[], [(1, "a b c " * 9), (2, None)]])
def test_handles_empty_target_and_empty_corpus(spark, rows):
    weights = importance.compute_importance_weights(
        create_docs_df(spark, rows), create_docs_df(spark, [])
    )
    actual = importance.sample_gumbel_top_k(weights, share=1).select(COLUMNS)
    assert_same_rows(actual, brute_force(rows, [], NgramFeatures(), 100, 0))


def test_importance_draw_matches_brute_force_on_sample_data(spark, sample_dirs):
    data_dir = str(sample_dirs / "sf0.01")
    rows = [
        (doc["doc_id"], doc["text"]) for doc in read_table_rows(data_dir, "documents")
    ]
    target = [item["text"] for item in read_table_rows(data_dir, "benchmark")]
    expected = brute_force(rows, target, NgramFeatures(longest=1), 10, 2024)
    assert_same_rows(importance_draw(spark, data_dir), expected)
