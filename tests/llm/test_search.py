import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from halfstar.llm.queries.search import (
    EXACT_NEIGHBOURS_SQL,
    approximate_neighbours,
    exact_neighbours,
)
from halfstar.llm.search import approximate, exact, vectors
from halfstar.llm.search.dimension_scan import Space, prune_candidate_pairs
from halfstar.llm.search.postings import Shard
from halfstar.scale.frames import create_small_df
from tests.helpers import assert_same_rows
from tests.llm.helpers import (
    assert_matches_sql,
    read_table_rows,
    with_conflicting_columns,
)

INVALID_ROWS = [
    (9000, None),
    (9010, [1.0, None]),
    (9020, [math.nan, 1.0]),
    (9030, [-math.inf, 1.0]),
    (None, [1.0, 1.0]),
]


def create_embeddings_df(spark, rows):
    return with_conflicting_columns(
        create_small_df(spark, rows, "vec_id BIGINT, embedding ARRAY<FLOAT>")
    )


def make_embedding_rows(matrix):
    return list(enumerate(matrix.astype(np.float32).tolist()))


def brute_force(rows, query_interval, k):
    """Return the top-k `(query_id, rank, vec_id, score)` for ids divisible by `query_interval`."""
    results = []
    for query_id, query in rows:
        if query_id % query_interval == 0:
            scored = [
                (-sum(a * b for a, b in zip(query, vector, strict=False)), vec_id)
                for vec_id, vector in rows
                if vec_id != query_id
            ]
            top_k = enumerate(sorted(scored)[:k], start=1)
            results += [
                (query_id, rank, vec_id, -score) for rank, (score, vec_id) in top_k
            ]
    return results


def recall(actual, expected):
    actual, expected = (
        {(row[0], row[2]) for row in rows} for rows in (actual, expected)
    )
    return len(actual & expected) / len(expected)


def test_approximate_neighbours_meet_recall_target_on_sample_data(spark, sample_dirs):
    data_dir = str(sample_dirs / "sf0.1")
    embeddings = {
        row["vec_id"]: row["embedding"]
        for row in read_table_rows(data_dir, "embeddings")
    }
    actual = approximate_neighbours(spark, data_dir).collect()
    expected = brute_force(embeddings.items(), 20, 20)
    assert sorted(row[:2] for row in actual) == sorted(row[:2] for row in expected)
    assert recall(actual, expected) >= 0.93
    for row in actual:
        assert row.score == pytest.approx(
            np.dot(embeddings[row.query_id], embeddings[row.vec_id]), abs=1e-13
        )


def test_approximate_search_handles_clusters_with_varying_norms_and_duplicates(
    spark, monkeypatch
):
    monkeypatch.setattr(vectors, "QUERIES_PER_BLOCK", 32)
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(12, 40))
    matrix = centroids[rng.integers(12, size=1500)] + rng.normal(size=(1500, 40)) / 2
    matrix *= rng.lognormal(sigma=0.5, size=(1500, 1))
    matrix[::3] = 5 * matrix[0]
    df = create_embeddings_df(spark, make_embedding_rows(matrix))
    index = approximate.build_index(df, max_shard_size=100)
    queries_df = df.where("vec_id % 10 = 0")
    result_df = approximate.search(index, queries_df, k=10)
    actual = result_df.collect()
    expected = brute_force(make_embedding_rows(matrix), 10, 10)

    assert recall(actual, expected) >= 0.93
    measured_recall = approximate.measure_recall(index, queries_df, result_df, 10)
    assert measured_recall == pytest.approx(recall(actual, expected))
    assert [row[:3] for row in sorted(actual)[:10]] == [
        row[:3] for row in expected[:10]
    ]
    assert index.rows.groupBy("shard").count().agg(F.max("count")).first()[0] < 150


def test_returns_k_results_per_query_when_inverted_lists_are_short(spark):
    df = create_embeddings_df(
        spark, make_embedding_rows(np.random.default_rng(4).normal(size=(200, 8)))
    )
    result_df = approximate.search(
        approximate.build_index(df), df, k=60, target_recall=0.01
    )
    assert result_df.count() == 200 * 60


def test_first_block_prunes_most_distant_vectors_and_near_vectors_are_rarely_pruned():
    rng = np.random.default_rng(1)
    space = Space.random(128, 16, seed=0)
    deltas = rng.normal(size=(4000, 128))
    deltas *= np.repeat([0.99, 2.0], 2000)[:, None] / np.linalg.norm(
        deltas, axis=1, keepdims=True
    )
    vector_blocks = [deltas[:, block] for block in space.blocks.values()]
    query_blocks = [np.zeros((1, 16))] * 8
    radius = np.ones((1, 4000))
    thresholds = space.critical_shares(0.003)
    _, first_block_candidates, _ = prune_candidate_pairs(
        query_blocks[:1], vector_blocks[:1], radius, thresholds[:1]
    )
    _, final_candidates, _ = prune_candidate_pairs(
        query_blocks, vector_blocks, radius, thresholds
    )
    assert (first_block_candidates >= 2000).sum() < 200
    assert len(final_candidates) > 1960 and final_candidates.max() < 2000


def test_approximate_search_handles_edge_case_vectors(spark):
    valid_rows = [
        (0, [1.0, 2.0, 3.0]),
        (1, [-1e30]),
        (2, [1e-30, 0.0, 0.0]),
        (10, [0.5, 0.5, 0.5]),
    ]
    df = create_embeddings_df(
        spark,
        [
            *valid_rows,
            *INVALID_ROWS,
            valid_rows[0],
            (10, [0.1]),
            (20, [0.0, -0.0]),
            (30, []),
        ],
    )
    result_df = approximate.search(
        approximate.build_index(df), df.where("vec_id % 10 = 0"), 20
    )
    assert_same_rows(
        result_df,
        brute_force(
            [(n, np.float32(vector).tolist()) for n, vector in valid_rows], 10, 20
        ),
    )


def test_empty_index_or_queries_return_no_rows(spark):
    empty_df = create_embeddings_df(spark, [])
    df = create_embeddings_df(spark, [(1, [1.0, 2.0])])
    assert approximate.search(approximate.build_index(empty_df), df, 3).collect() == []
    assert exact.search(exact.build_index(empty_df, 256), df, 3).collect() == []
    assert approximate.search(approximate.build_index(df), empty_df, 3).collect() == []
    assert exact.search(exact.build_index(df, 256), empty_df, 3).collect() == []


def test_exact_neighbours_match_sql_on_sample_data(spark, sample_dirs):
    data_dir = str(sample_dirs / "sf0.1")
    assert_matches_sql(
        exact_neighbours(spark, data_dir), data_dir, EXACT_NEIGHBOURS_SQL
    )


@pytest.mark.parametrize("components_per_shard", [30, 3000])
def test_exact_search_with_ties_zeros_and_wide_ranges(
    spark, monkeypatch, components_per_shard
):
    monkeypatch.setattr(vectors, "QUERIES_PER_BLOCK", 40)
    rng = np.random.default_rng(2)
    matrix = rng.normal(size=(600, 10)) * rng.choice([0.003, 0.3, 1000], size=(600, 1))
    matrix[::3], matrix[10], matrix[20] = matrix[0], 0, -np.abs(matrix[20])
    valid_rows = [*make_embedding_rows(matrix), (700, []), (710, [0.5, -0.5])]
    df = create_embeddings_df(
        spark, [*valid_rows, *valid_rows[:5], *INVALID_ROWS, (720, [1e30])]
    )
    index = exact.build_index(df, 256, components_per_shard)
    quantized = [
        (vec_id, [math.floor(256 * x) for x in vector]) for vec_id, vector in valid_rows
    ]
    result_df = exact.search(index, df.where("vec_id % 10 = 0"), 5)
    assert_same_rows(result_df, brute_force(quantized, 10, 5))


def build_shard(spark, matrix):
    shards = exact.build_index(
        create_embeddings_df(spark, make_embedding_rows(matrix)), scale=1
    ).shards.df.toArrow()
    return Shard.read(shards, matrix.shape[1])


def test_scan_terminates_early_when_highest_impact_postings_determine_top_k(spark):
    matrix = np.random.default_rng(3).integers(-3, 4, size=(500, 8))
    matrix[:3, 0], matrix[3:6, 1] = 1024, 4096
    shard = build_shard(spark, matrix)
    # The largest components do not have the highest impact because their query weight is low.
    candidates, n_read = shard.possible_members(
        np.array([99, 1, 1, 0, 0, 0, 0, -1]), k=3
    )
    assert (candidates.tolist(), n_read) == ([0, 1, 2], 3)


def test_higher_score_threshold_reads_fewer_postings(spark):
    matrix = np.random.default_rng(5).normal(0, 30, size=(2000, 64)).astype(np.int64)
    shard = build_shard(spark, matrix)
    scores = matrix @ matrix[0]
    read_fractions = []
    for min_score in (-math.inf, scores[0], 9 * scores[0]):
        candidates, n_read = shard.possible_members(matrix[0], 5, min_score)
        assert {
            idx for idx in np.argsort(-scores)[:5] if scores[idx] >= min_score
        } <= set(candidates)
        read_fractions.append(n_read / np.count_nonzero(matrix))
    assert 0.85 > read_fractions[0] > read_fractions[1] > read_fractions[2] == 0
