"""What the searches share: usable vectors, blocks of queries against shards, and ranking."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.llm.support.arrays import concat_ranges, find_runs, batch_slices
from halfstar.llm.support.steps import explode_slots, assign_slot, store
from halfstar.scale.scratch import SizedTable

# About as many as a shard has vectors, which makes the fewest copies of the two sides together.
QUERIES_PER_BLOCK = 8192
# Far more than double precision can lose, as a share of the product of two lengths.
ROUNDING = 1e-9
_NUMBERS_AT_ONCE = 2**18


def is_finite_vector(vector: Column | str) -> Column:
    """Whether the vector exists and has only finite components; NaN counts as above infinity."""
    finite = F.forall(vector, lambda component: F.abs(component) < float("inf"))
    return F.coalesce(finite, F.lit(False))


def l2_norm(vector: Column | str) -> Column:
    """The Euclidean length, in double precision."""
    return F.sqrt(
        F.aggregate(vector, F.lit(0.0), lambda so_far, it: so_far + 1.0 * it * it)
    )


def quantize_vectors(vectors: DataFrame, scale: float) -> DataFrame:
    """The usable rows, with each component `x` of their `embedding` as `floor(scale * x)`.

    A usable vector is finite and, once scaled, shorter than 2^31, so that scores fit 64 bits.
    """
    usable = vectors.where(
        is_finite_vector("embedding") & (l2_norm("embedding") * abs(scale) < 2**31)
    )
    floored = F.transform(
        "embedding", lambda component: F.floor(component.cast("double") * scale)
    )
    return usable.withColumn("embedding", floored)


def can_reach_threshold(floor: Column, length: str, other_length: str) -> Column:
    """False if vectors of these lengths are sure to score below `floor`, which may be null."""
    return F.isnull(floor) | (
        F.col(length) * F.col(other_length) * (1 + ROUNDING) >= floor
    )


def compute_exact_scores(
    asked: np.ndarray, vectors: np.ndarray, query: np.ndarray, vector: np.ndarray
) -> np.ndarray:
    """The integer inner product of each listed row of `asked` with its listed row of `vectors`."""
    scores = np.zeros(len(query), np.int64)
    for some in batch_slices(len(query), _NUMBERS_AT_ONCE // asked.shape[1] + 1):
        scores[some] = np.einsum("ij,ij->i", asked[query[some]], vectors[vector[some]])
    return scores


def deduplicate_vectors(vectors: DataFrame) -> SizedTable:
    """Store `(vec_id, embedding)` with the greatest vector of each id, and note the `dimension`."""
    named = vectors.where(F.isnotnull("vec_id"))
    distinct = named.groupBy(F.col("vec_id").cast("bigint").alias("vec_id"))
    longest = F.greatest(F.max(F.size("embedding")), F.lit(1))
    return store(distinct.agg(F.max("embedding").alias("embedding")), dimension=longest)


def top_k_pairs(
    query_ids: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray, k: int
) -> pa.Table:
    """The `k` highest scores of each query; ties go to the smaller id."""
    order = np.lexsort((vec_ids, -scores, query_ids))
    starts, lengths = find_runs(query_ids[order])
    best = order[concat_ranges(starts, np.minimum(lengths, k))]
    return pa.table(
        {"query_id": query_ids[best], "vec_id": vec_ids[best], "score": scores[best]}
    )


def scan_shards(
    index: DataFrame,
    routed: DataFrame,
    scan: Callable[[pa.Table, pa.Table], pa.Table],
    score_type: str,
) -> DataFrame:
    """Call `scan` with the `index` rows of each `shard` and each block of the queries routed there.

    A shard that many queries visit is copied once per block of them, so no task is unbounded.
    """
    per_shard = routed.groupBy("shard").agg(
        F.ceil(F.count("*") / QUERIES_PER_BLOCK).alias("n")
    )
    blocks = store(per_shard).df
    copies = index.join(blocks, "shard").withColumn("block", explode_slots(F.col("n")))
    dealt = routed.join(blocks, "shard").withColumn(
        "block", assign_slot("vec_id", F.col("n"))
    )
    left, right = (side.drop("n").groupBy("shard", "block") for side in (copies, dealt))
    schema = f"query_id BIGINT, vec_id BIGINT, score {score_type}"
    return left.cogroup(right).applyInArrow(
        lambda rows, queries: scan(rows, queries), schema
    )


def get_score_thresholds(found: DataFrame, k: int) -> DataFrame:
    """`(query_id, floor)`: the least score of each query for which one shard has given all `k`."""
    by_query = found.groupBy("query_id").agg(
        F.min("score").alias("floor"), F.count("*").alias("n")
    )
    return by_query.where(F.col("n") == k).drop("n")


def rank_top_k(found: DataFrame, k: int) -> DataFrame:
    """`(query_id, rank, vec_id, score)` for the `k` best of all that was found for each query."""
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    numbered = found.withColumn("rank", F.row_number().over(best_first))
    return numbered.where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )
