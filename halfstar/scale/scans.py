"""Skew-resistant running sums and maxima per key, where no task sorts all rows of a hot key.

Range boundaries come from a hash-based sample of the rows, so each key is split into ranges in
proportion to its size and most keys are not split at all. Each range is scanned independently, then
combined with the aggregate of the key's preceding ranges, from a table with one row per range.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.functions.chance import uniform
from halfstar.scale.frames import (
    alias_columns,
    choose_num_partitions,
    get_shuffle_partitions,
)
from halfstar.scale.scratch import SizedTable, materialize

# Ranges vary in size and are hash-partitioned, so use many per partition to balance the load. This
# also bounds the size of the broadcast boundary and prefix tables by the number of partitions.
RANGES_PER_PARTITION = 16
MIN_RANGE_ROWS = 2000


def running(
    table: SizedTable,
    key: str,
    order: Sequence[str],
    *,
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
    with_own_row: bool = True,
) -> DataFrame:
    """Add cumulative `sums` and `maxima` to each row, partitioned by `key` and ordered by `order`.

    Over an empty window frame, a sum is 0 and a maximum is null. Null keys form their own group.
    Rows that tie on `order` stay in the same task but are ordered arbitrarily, so pre-aggregate
    them or add a tiebreaker.
    """
    sums, maxima = sums or {}, maxima or {}
    agg_funcs = dict.fromkeys(sums, F.sum) | dict.fromkeys(maxima, F.max)
    aggregates = {
        name: agg_funcs[name](value) for name, value in {**sums, **maxima}.items()
    }
    ranged_df = assign_ranges(table, key, order)

    prefix_window = (
        Window.partitionBy(key)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    range_aggs_df = (
        ranged_df.where("_is_cut")
        .groupBy(key, "_range")
        .agg(*alias_columns(aggregates))
    )
    prefix_aggs = F.struct(
        *(
            func(name).over(prefix_window).alias(name)
            for name, func in agg_funcs.items()
        )
    )
    prefix_df = range_aggs_df.select(
        F.struct(key, "_range").alias("_into"), prefix_aggs.alias("_carry")
    )

    local_window = Window.partitionBy(key, "_range").orderBy(*order)
    local_window = local_window.rowsBetween(
        Window.unboundedPreceding, 0 if with_own_row else -1
    )
    local_aggs = F.struct(
        *(agg.over(local_window).alias(name) for name, agg in aggregates.items())
    )
    partitioned_df = ranged_df.repartition(
        choose_num_partitions(ranged_df.sparkSession, table.n_rows), key, "_range"
    )
    joined_df = partitioned_df.withColumn("_local", local_aggs).join(
        F.broadcast(prefix_df), F.struct(key, "_range") == F.col("_into"), "left"
    )

    results = {}
    for name in agg_funcs:
        local = F.col("_local")[name]
        prefix = F.col("_carry")[name]
        is_sum = name in sums
        results[name] = (
            _coalesce_zero(local) + _coalesce_zero(prefix)
            if is_sum
            else F.greatest(local, prefix)
        )
    return joined_df.withColumns(results).drop(
        "_range", "_is_cut", "_local", "_into", "_carry"
    )


def assign_ranges(table: SizedTable, key: str, order: Sequence[str]) -> DataFrame:
    """Add `_range`, an index increasing with `order`, and `_is_cut`, true if the key is split."""
    max_boundaries = RANGES_PER_PARTITION * get_shuffle_partitions(
        table.df.sparkSession
    )
    rows_per_range = max(table.n_rows / max_boundaries, MIN_RANGE_ROWS)
    positioned_df = table.df.withColumn("_position", F.struct(*order))
    sample_df = positioned_df.where(uniform(key, *order) * rows_per_range < 1)
    sample_by_key = sample_df.groupBy(F.col(key).alias("_cut_key"))
    boundaries = materialize(
        sample_by_key.agg(F.sort_array(F.collect_set("_position")).alias("_cuts")),
        longest=F.max(F.size("_cuts")),
    )

    ranged_df = positioned_df.join(
        F.broadcast(boundaries.df), F.col(key).eqNullSafe(F.col("_cut_key")), "left"
    )
    ranged_df = ranged_df.withColumns(
        {"_range": F.lit(0), "_is_cut": F.isnotnull("_cuts")}
    )
    # Binary search for the number of boundaries at or before the row, unrolled to stay in codegen.
    for bit in reversed(range((boundaries.totals["longest"] or 0).bit_length())):
        candidate = F.col("_range") + 2**bit
        reaches_boundary = F.get("_cuts", candidate - 1) <= F.col("_position")
        ranged_df = ranged_df.withColumn(
            "_range", F.when(reaches_boundary, candidate).otherwise(F.col("_range"))
        )
    return ranged_df.drop("_position", "_cut_key", "_cuts")


def _coalesce_zero(value: Column) -> Column:
    return F.coalesce(value, F.lit(0))
