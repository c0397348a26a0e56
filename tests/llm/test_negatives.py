import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from halfstar.llm.search import negatives, vectors
from halfstar.llm.search.length_buckets import Bucket, Vectors, build_length_buckets
from halfstar.scale.frames import create_small_df
from tests.helpers import assert_same_rows
from tests.llm.helpers import with_conflicting_columns

INVALID_ROWS = [
    (9000, 1, None),
    (9010, 1, [1.0, None]),
    (9020, 1, [math.nan]),
    (9030, 1, [math.inf]),
    (9040, 1, [1e30]),
    (9050, None, [1.0]),
    (None, 1, [1.0]),
]


def create_embeddings_df(spark, rows):
    schema = "vec_id BIGINT, label INT, embedding ARRAY<FLOAT>"
    df = with_conflicting_columns(create_small_df(spark, rows, schema))
    return df.withColumns(dict.fromkeys(["length", "shard", "bands"], df["key"]))


def brute_force(rows, anchor_interval):
    quantized = [(*row[:2], [math.floor(256 * x) for x in row[2]]) for row in rows]
    for anchor_id, anchor_label, anchor in quantized:
        if anchor_id % anchor_interval:
            continue
        ranked = sorted(
            (
                -sum(a * b for a, b in zip(anchor, vector, strict=False)),
                vec_id,
                label == anchor_label,
            )
            for vec_id, label, vector in quantized
            if vec_id != anchor_id
        )
        positives, candidates = (
            [(-s, n) for s, n, same_label in ranked if same_label == flag]
            for flag in (True, False)
        )
        for positive_score, positive_id in positives[:5]:
            hard_negatives = [
                pair
                for pair in candidates
                if 30 * positive_score <= 100 * pair[0] <= 90 * positive_score
            ]
            for rank, (negative_score, negative_id) in enumerate(
                hard_negatives[:10], start=1
            ):
                yield anchor_id, positive_id, rank, negative_id, positive_score, negative_score


def make_unlabelled_vectors(matrix, first_id=0):
    return Vectors(
        first_id + np.arange(len(matrix)), np.zeros(len(matrix), np.int64), matrix
    )


def build_buckets(matrix):
    rows = make_unlabelled_vectors(matrix)
    columns = {"shard": rows.labels, "vec_id": rows.vec_ids, "label": rows.labels}
    table = pa.table(columns | {"embedding": list(matrix), "length": rows.lengths})
    bucket_rows = build_length_buckets(matrix.shape[1], table).to_struct_array()
    return [Bucket.read(row, matrix.shape[1]) for row in bucket_rows]


def assert_all_matches_are_found(matrix, queries, min_scores):
    actual = set()
    for bucket in build_buckets(matrix):
        matches = bucket.matches(
            make_unlabelled_vectors(queries, first_id=-len(queries)),
            min_scores,
            same_label=True,
        )
        actual |= set(zip(*matches, strict=True))
    scores = queries @ matrix.T
    assert actual == {
        (*idx, score)
        for idx, score in np.ndenumerate(scores)
        if score >= min_scores[idx[0]]
    }


@settings(deadline=None)
@given(
    arrays(np.int64, (46, 3), elements=st.integers(-4, 4), fill=st.nothing()),
    arrays(np.int64, 6, elements=st.integers(-30, 30)),
    st.sampled_from([1, 2**27 + 1]),
)
def test_pruning_has_no_false_negatives(matrix, min_scores, scale):
    assert_all_matches_are_found(
        scale * matrix[6:], scale * matrix[:6], scale**2 * min_scores
    )


def test_coordinate_pruning_discards_most_candidates_on_clustered_data():
    rng = np.random.default_rng(0)
    points = rng.laplace(size=(50, 16))[rng.integers(50, size=3000)]
    points += rng.normal(0, 0.1, points.shape)
    matrix = (1000 * points / np.linalg.norm(points, axis=1, keepdims=True)).astype(
        np.int64
    )
    min_scores = np.sort(matrix[:40] @ matrix.T)[:, -10]
    n_candidates = sum(
        bucket.candidates(make_unlabelled_vectors(matrix[:40]), min_scores)[1].sum()
        for bucket in build_buckets(matrix)
    )
    assert n_candidates < 0.03 * 40 * 3000
    assert_all_matches_are_found(matrix, matrix[:40], min_scores)


@pytest.mark.parametrize("components_per_shard", [200, 10_000])
def test_mining_matches_brute_force_on_edge_cases(
    spark, monkeypatch, components_per_shard
):
    monkeypatch.setattr(vectors, "QUERIES_PER_BLOCK", 25)
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(600, 6)) * rng.choice(
        [0.003, 0.3, 1, 1000], size=(600, 1)
    )
    matrix[::3], matrix[10] = matrix[0], 0
    labels = rng.choice(4, 600, p=[0.6, 0.3, 0.09, 0.01]).tolist()
    valid_rows = list(
        zip(range(600), labels, matrix.astype(np.float32).tolist(), strict=True)
    )
    valid_rows += [(700, 0, []), (710, 1, [0.5, -0.5]), (720, 7, [1.0])]
    valid_rows += [(730, 8, [1.0]), (731, 8, [-1.0])]
    df = create_embeddings_df(
        spark, [*valid_rows, *valid_rows[:5], (710, 0, [9.0]), *INVALID_ROWS]
    )
    index = negatives.build_index(df, 256, components_per_shard)
    result_df = negatives.mine_hard_negatives(index, df.where("vec_id % 10 = 0"))
    assert_same_rows(result_df, list(brute_force(valid_rows, 10)))

    shard_sizes_df = (
        index.buckets.selectExpr("shard", "size(components) AS n")
        .groupBy("shard")
        .sum("n")
    )
    assert max(n for _, n in shard_sizes_df.collect()) < components_per_shard + 6


def test_empty_index_or_anchors_return_no_rows(spark):
    empty_df = create_embeddings_df(spark, [])
    df = create_embeddings_df(spark, [(1, 1, [1.0]), (2, 1, [1.0]), (3, 2, [0.5])])
    assert (
        negatives.mine_hard_negatives(
            negatives.build_index(empty_df, 256), df
        ).collect()
        == []
    )
    assert (
        negatives.mine_hard_negatives(
            negatives.build_index(df, 256), empty_df
        ).collect()
        == []
    )
