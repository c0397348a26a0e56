"""Exact top-k search by integer inner product, over the impact-ordered shards of `postings`.

Vectors are sorted by descending norm and split into equal-sized shards. Every query searches the
first shard, and its `k`-th score there becomes a threshold for the rest: shards whose norms are too
small to reach it are skipped, and the others use it for pruning from their first posting onwards.

Vector and query DataFrames need `vec_id` and `embedding`; other columns are ignored. Each component
`x` is quantized to `floor(scale * x)`. Rows are dropped if the id is null, or if the vector is
null, has a null or non-finite component, or has a norm of at least 2^31 (scores could overflow 64
bits). Zero vectors are kept. Duplicate ids are deduplicated by keeping the greatest vector, and
short vectors are zero-padded. The result is empty if there are no vectors or no queries.
"""

import math
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.search.postings import SHARD_SCHEMA, build_inverted_shard, scan_shard
from halfstar.llm.search.vectors import (
    get_score_thresholds,
    quantize_vectors,
    l2_norm,
    can_reach_threshold,
    deduplicate_vectors,
    rank_top_k,
    scan_shards,
)
from halfstar.llm.support.steps import explode_slots, store
from halfstar.scale.ordering import add_global_row_number
from halfstar.scale.scratch import SizedTable, with_size_bound
from halfstar.scale.skew import lookup


@dataclass(frozen=True)
class ImpactIndex:
    """An impact-ordered index. `shards` has a row per shard with its ids, vectors and segments."""

    scale: float
    dimension: int
    shards: SizedTable


def build_index(
    vectors: DataFrame, scale: float, components_per_shard: int = 2**18
) -> ImpactIndex:
    """Build an impact-ordered index over all vectors. Identical vectors can span several shards."""
    valid_vectors = deduplicate_vectors(quantize_vectors(vectors, scale))
    dimension = valid_vectors.totals["dimension"]
    numbered_df = add_global_row_number(
        _with_norm(valid_vectors), [F.desc("length"), "vec_id"], "number"
    ).df
    shard = F.expr(f"(number - 1) div {math.ceil(components_per_shard / dimension)}")
    grouped = numbered_df.withColumn("shard", shard).groupBy("shard")
    shards = grouped.applyInArrow(
        lambda rows: build_inverted_shard(dimension, rows), SHARD_SCHEMA
    )
    return ImpactIndex(scale, dimension, store(shards))


def search(index: ImpactIndex, queries: DataFrame, k: int) -> DataFrame:
    """Return `(query_id, rank, vec_id, score)` for each query's top `k`, excluding self-matches.

    Ties are broken by the smaller id. If there are fewer than `k` candidates, all are returned.
    """

    def search_shards(routed_df: DataFrame) -> DataFrame:
        shard_queries = routed_df.select("shard", "vec_id", "embedding", "floor")
        return scan_shards(
            index.shards.df,
            shard_queries,
            partial(scan_shard, index.dimension, k),
            "BIGINT",
        )

    valid_queries = _with_norm(
        deduplicate_vectors(quantize_vectors(queries, index.scale))
    )
    first_shard_results = search_shards(
        valid_queries.select(
            "*", explode_slots(1).alias("shard"), F.expr("bigint(NULL) AS floor")
        )
    )
    if index.shards.n_rows < 2:
        return rank_top_k(first_shard_results, k)

    first_shard_results = store(first_shard_results).df
    queries_with_thresholds = valid_queries.join(
        get_score_thresholds(first_shard_results, k).withColumnRenamed(
            "query_id", "vec_id"
        ),
        "vec_id",
        "left",
    )
    routed_df = queries_with_thresholds.withColumn(
        "shard", explode_slots(index.shards.n_rows)
    ).where("shard > 0")
    max_norms = with_size_bound(
        index.shards.df.select("shard", "longest"), index.shards.n_rows
    )
    candidate_routes = lookup(routed_df, max_norms, "shard").where(
        can_reach_threshold(F.col("floor"), "length", "longest")
    )
    return rank_top_k(first_shard_results.union(search_shards(candidate_routes)), k)


def _with_norm(vectors: SizedTable) -> DataFrame:
    return vectors.df.withColumn("length", l2_norm("embedding"))
