"""Hard negative mining for contrastive training: other-label rows that score close to a positive.

Positives and negatives both come from an exact search with `length_buckets`. Rows are sorted by
label and norm and split into equal-sized shards, regardless of label skew or duplicate vectors. An
anchor searches for positives only in the shards containing its label. Each search scans a pilot
shard first to get a score threshold, then prunes the shards whose norms are too small to reach it.

Inputs need `vec_id`, an integer `label` and `embedding`; other columns are ignored. Each component
`x` is quantised to `floor(scale * x)`, and scores are integer inner products. Rows with a null id,
label or vector, or a null or non-finite component, are dropped, as are vectors with a scaled norm
of 2^31 or more, whose scores could overflow 64 bits. Zero vectors are kept, and vectors with fewer
components are zero-padded. Rows are deduplicated by id, keeping the greatest (label, vector). Ties
are broken by the smaller id. The result is empty if there are no rows or no anchors.
"""

import math
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm.search.length_buckets import (
    BUCKET_SCHEMA,
    build_length_buckets,
    scan_shard,
)
from halfstar.llm.search.vectors import (
    get_score_thresholds,
    quantize_vectors,
    l2_norm,
    can_reach_threshold,
    rank_top_k,
    scan_shards,
)
from halfstar.llm.support.steps import store
from halfstar.scale.frames import alias_columns, run_concurrently
from halfstar.scale.ordering import add_global_row_number
from halfstar.scale.scratch import SizedTable
from halfstar.scale.skew import lookup

COMPONENTS_PER_SHARD = 2**19
# Below that cap, shard size scales with sqrt(row count), so small tables still get several tasks.
SHARD_ROWS_PER_ROOT = 16
MIN_SHARD_ROWS = 2048


@dataclass(frozen=True)
class LengthIndex:
    """All `buckets`, the maximum norm (`longest`) per shard, and the shard range per label."""

    scale: float
    dimension: int
    buckets: DataFrame
    shards: SizedTable
    labels: SizedTable


def build_index(
    vectors: DataFrame, scale: float, components_per_shard: int = COMPONENTS_PER_SHARD
) -> LengthIndex:
    """Build an index over all valid rows."""
    prepared = _prepare_vectors(vectors, scale)
    dimension = prepared.totals["dimension"]
    numbered = add_global_row_number(
        prepared.df, ["label", F.desc("length"), "vec_id"], "number"
    ).df
    rows_per_shard = max(
        SHARD_ROWS_PER_ROOT * math.isqrt(prepared.n_rows), MIN_SHARD_ROWS
    )
    rows_per_shard = min(rows_per_shard, math.ceil(components_per_shard / dimension))
    sharded = numbered.withColumn("shard", F.expr(f"(number - 1) div {rows_per_shard}"))

    shard_range_aggs = {"first_own": F.min("shard"), "last_own": F.max("shard")}
    tables = [
        sharded.groupBy("shard").applyInArrow(
            lambda rows: build_length_buckets(dimension, rows), BUCKET_SCHEMA
        ),
        sharded.groupBy("shard").agg(F.max("length").alias("longest")),
        sharded.groupBy("label").agg(*alias_columns(shard_range_aggs)),
    ]
    writes = [partial(store, table) for table in tables]
    buckets, shards, labels = run_concurrently(vectors.sparkSession, writes)
    return LengthIndex(scale, dimension, buckets.df, shards, labels)


def mine_hard_negatives(
    index: LengthIndex,
    anchors: DataFrame,
    n_positives: int = 5,
    n_negatives: int = 10,
    percent_range: tuple[int, int] = (30, 90),
) -> DataFrame:
    """Return `(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)` rows.

    An anchor's positives are the top `n_positives` other rows with its label. Each positive gets
    the top `n_negatives` rows with a different label that score within `percent_range` (inclusive)
    of its own score: higher-scoring rows may be mislabelled, and lower-scoring ones are too easy to
    train on. If fewer rows qualify, all are returned; a positive that scores below 0 gets none.
    """
    if (
        min(n_positives, n_negatives) < 1
        or not 0 <= percent_range[0] < percent_range[1] <= 100
    ):
        raise ValueError(
            f"cannot mine {n_positives} by {n_negatives} rows in {percent_range} percent"
        )
    anchors_with_shards = lookup(
        _prepare_vectors(anchors, index.scale).df, index.labels, "label", "inner"
    )
    first_label_shard = F.col("first_own")
    last_label_shard = F.col("last_own")

    positive_queries = anchors_with_shards.withColumns(
        {
            "pilot": first_label_shard,
            "first": first_label_shard,
            "last": last_label_shard,
        }
    )
    unbounded_band = {
        "query_id": F.col("vec_id"),
        "low": F.lit(1 - 2**63),
        "high": F.lit(2**63 - 1),
    }
    positive_matches = _search_bands(
        index,
        positive_queries,
        positive_queries.select("vec_id", *alias_columns(unbounded_band)),
        n_positives,
        same_label=True,
    )
    positives = store(
        positive_matches.selectExpr(
            "query_id AS anchor_id",
            "vec_id AS positive_id",
            "score AS positive_score",
            "monotonically_increasing_id() AS query_id",
        )
    ).df

    n_shards = max(index.shards.n_rows, 1)
    full_shard_range = {
        "pilot": (last_label_shard + 1) % n_shards,
        "first": F.lit(0),
        "last": F.lit(n_shards - 1),
    }
    low, high = (
        F.col("positive_score").cast("decimal(19, 0)") * percent / 100
        for percent in percent_range
    )
    score_bounds = {
        "low": F.ceil(low).cast("bigint"),
        "high": F.floor(high).cast("bigint"),
    }
    bands = positives.select(
        F.col("anchor_id").alias("vec_id"), "query_id", *alias_columns(score_bounds)
    )
    bands = bands.where("low <= high")
    negatives = _search_bands(
        index,
        anchors_with_shards.withColumns(full_shard_range),
        bands,
        n_negatives,
        same_label=False,
    )
    return negatives.join(positives, "query_id").selectExpr(
        "anchor_id",
        "positive_id",
        "rank",
        "vec_id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


def _prepare_vectors(vectors: DataFrame, scale: float) -> SizedTable:
    typed = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "bigint(label) AS label", "embedding"
    )
    by_id = quantize_vectors(typed.dropna(), scale).groupBy("vec_id")
    deduplicated = by_id.agg(F.max(F.struct("label", "embedding")).alias("row")).select(
        "vec_id", "row.*"
    )
    dimension = F.greatest(F.max(F.size("embedding")), F.lit(1))
    return store(
        deduplicated.withColumn("length", l2_norm("embedding")), dimension=dimension
    )


def _search_bands(
    index: LengthIndex, anchors: DataFrame, bands: DataFrame, k: int, same_label: bool
) -> DataFrame:
    """Return the top `k` rows for each of the anchors' score bands `(vec_id, query_id, low, high)`.

    Each anchor scans its `pilot` shard, then the remaining shards from `first` to `last`.
    """

    def search_shards(
        score_bands: DataFrame, shard: Column, should_scan: Column
    ) -> DataFrame:
        bands_agg = F.collect_list(F.struct("query_id", "low", "high")).alias("bands")
        queries = anchors.join(score_bands.groupBy("vec_id").agg(bands_agg), "vec_id")
        routed = lookup(
            store(queries).df.withColumn("shard", shard), index.shards, "shard"
        )
        routed = routed.where(
            should_scan
            & can_reach_threshold(F.array_min("bands.low"), "length", "longest")
        )
        scan_input = routed.selectExpr(
            "bigint(shard) AS shard", "vec_id", "label", "embedding", "bands"
        )
        scan_fn = partial(scan_shard, index.dimension, k, same_label)
        return scan_shards(index.buckets, scan_input, scan_fn, "BIGINT")

    pilot_results = store(search_shards(bands, F.col("pilot"), F.lit(True))).df
    if index.shards.n_rows < 2:
        return rank_top_k(pilot_results, k)
    narrowed_bands = bands.join(
        get_score_thresholds(pilot_results, k), "query_id", "left"
    )
    narrowed_bands = narrowed_bands.withColumn("low", F.greatest("low", "floor"))
    # Shards strictly inside a label's shard range contain no other label.
    may_have_matches = F.lit(same_label) | F.expr(
        "shard <= first_own OR shard >= last_own"
    )
    should_scan = (F.col("shard") != F.col("pilot")) & may_have_matches
    return rank_top_k(
        pilot_results.union(
            search_shards(
                narrowed_bands, F.explode(F.sequence("first", "last")), should_scan
            )
        ),
        k,
    )
