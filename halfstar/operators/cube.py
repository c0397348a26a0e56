"""Iceberg cube: all subtotals over a set of dimensions, limited to cells with a minimum row count.

A cell is never larger than its parents, which allows Apriori-style pruning: cells are counted level
by level from the grand total down, and only if all their parents met the threshold. Pruning reads
only the base cell counts. The input rows are then exploded into the surviving cells alone, so
expensive measures such as exact distinct counts are never computed for pruned cells.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.dates import epoch_to_date
from halfstar.scale.frames import alias_columns, total, union_all
from halfstar.scale.scratch import SizedTable, materialize
from halfstar.scale.skew import KeyGroups, lookup_by_composite_key

MIN_SLICE_ROWS = 100
# Maps each rating slice dimension to the flag column that marks it as rolled up.
SLICE_DIMENSIONS = {
    "genres": "all_genres",
    "rating_year": "all_years",
    "activity": "all_activity",
}


def iceberg_cube(
    df: DataFrame, dimensions: Mapping[str, str], min_rows: int, **measures: Column
) -> DataFrame:
    """Compute `measures` for each cube cell with at least `min_rows` rows. Scans `df` twice.

    `dimensions` maps each column to the name of its rollup flag. A rolled-up column is null with
    its flag set to true, whereas an actual null value has a false flag.
    """
    columns = list(dimensions)
    counts = df.groupBy(*columns).agg(F.count("*").alias("_n"))
    base_cells = materialize(counts, n=total("_n"))
    memberships = union_all(build_pruned_levels(base_cells, columns, min_rows))
    cell_masks = memberships.groupBy(*columns).agg(
        F.collect_list("_fixed").alias("_fixed")
    )

    joined = lookup_by_composite_key(df, materialize(cell_masks), columns, "inner")
    exploded = joined.withColumn("_fixed", F.explode("_fixed"))
    cells = exploded.groupBy("_fixed", *_cell_key_columns(columns)).agg(
        *alias_columns(measures)
    )
    flags = {
        flag: ~_is_dimension_fixed(bit) for bit, flag in enumerate(dimensions.values())
    }
    return cells.select(*alias_columns(flags), *columns, *measures)


def build_pruned_levels(
    base_cells: SizedTable, columns: Sequence[str], min_rows: int
) -> list[DataFrame]:
    """Return one DataFrame per level that maps base cells to the surviving cells containing them.

    The containing cell is identified by the `_fixed` bitmask, with a bit set per grouping column.
    """
    root_level = base_cells.df.where(F.lit(base_cells.totals["n"] >= min_rows))
    levels = [root_level.withColumn("_fixed", F.lit(0))]
    bits = F.lit([2**bit for bit in range(len(columns))])
    for level in range(1, len(columns) + 1):
        expanded = (
            levels[-1].withColumn("_bit", F.explode(bits)).where("_fixed & _bit = 0")
        )
        candidates = expanded.selectExpr(*columns, "_n", "_fixed | _bit AS _fixed")
        if level > 1:
            # A cell has one parent per fixed column and is generated once per surviving parent.
            parent_counts = candidates.groupBy(candidates.columns).agg(
                F.count("*").alias("_parents")
            )
            eligible = parent_counts.where(F.col("_parents") == level).drop("_parents")
            candidates = materialize(eligible).df
        keyed = candidates.withColumn(
            "_cell", F.struct("_fixed", *_cell_key_columns(columns))
        )
        cell_sizes = keyed.groupBy("_cell").agg(F.sum("_n").alias("_n"))
        surviving_cells = materialize(
            cell_sizes.where(F.col("_n") >= min_rows).select("_cell")
        )
        if not surviving_cells.n_rows:
            break
        levels.append(
            lookup_by_composite_key(keyed, surviving_cells, ["_cell"], "semi").drop(
                "_cell"
            )
        )
    return levels


def _is_dimension_fixed(bit: int) -> Column:
    return F.getbit("_fixed", F.lit(bit)) == 1


def _cell_key_columns(columns: Sequence[str]) -> list[Column]:
    return [
        F.when(_is_dimension_fixed(bit), F.col(name)).alias(name)
        for bit, name in enumerate(columns)
    ]


def aggregate_rating_slices(
    ratings: DataFrame, min_rows: int = MIN_SLICE_ROWS
) -> DataFrame:
    """Compute `n`, `n_users`, `mean_rating` and `sd_rating` for each slice of `SLICE_DIMENSIONS`.

    Expects valid ratings with their genres. `rating_year` is in UTC, and null for an invalid `ts`.
    `activity` is the user's row count, rounded down to a power of ten.
    """
    year = F.year(epoch_to_date("ts")).alias("rating_year")
    by_user = KeyGroups.of(
        ratings.select("user_id", "rating", "genres", year), "user_id"
    )
    n_digits = F.length(F.col("activity").cast("string"))
    activity_bucket = F.rpad(F.lit("1"), n_digits, "0").cast("bigint")
    # Materialize clustered by user, so each task can deduplicate users per cell before the shuffle.
    materialized = materialize(
        by_user.attach(activity=F.count("*")).withColumn("activity", activity_bucket)
    )
    return iceberg_cube(
        materialized.df,
        SLICE_DIMENSIONS,
        min_rows,
        n=F.count("*"),
        n_users=F.count_distinct("user_id"),
        mean_rating=F.avg("rating"),
        sd_rating=F.stddev_samp("rating"),
    )
