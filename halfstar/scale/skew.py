"""Skew-aware joins and per-key aggregations, for data dominated by a few movies or users."""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.scale.frames import (
    alias_columns,
    choose_num_partitions,
    get_shuffle_partitions,
    total,
    union_all,
)
from halfstar.scale.scratch import SizedTable, materialize, compute_table_stats

# A key with fewer rows than this cannot overload a task, regardless of its share of the data.
MIN_HOT_ROWS = 20_000
# Sampling fraction at which a key with `MIN_HOT_ROWS` rows is expected to appear 100 times.
PROBED_SHARE = 100 / MIN_HOT_ROWS
# Salt grid cells are hash-partitioned, which only balances if they are much smaller than a partition.
CELLS_PER_PIECE = 4


@dataclass(frozen=True)
class KeyDistribution:
    """Estimated row count and hot values of a key column."""

    estimated_rows: float
    hot_values: tuple
    # Number of splits needed to bring the hottest value within the hot-key threshold.
    pieces: int

    def is_hot(self, key: str) -> Column:
        non_null_values = [value for value in self.hot_values if value is not None]
        is_hot_value = F.col(key).isNotNull() & F.col(key).isin(non_null_values)
        return (
            is_hot_value | F.col(key).isNull()
            if None in self.hot_values
            else is_hot_value
        )


def estimate_key_distribution(rows: DataFrame, key: str) -> KeyDistribution:
    """Find the values of `key` that would fill more than half of a shuffle partition.

    There are at most two hot values per shuffle partition. They are estimated from a sample,
    which only affects how rows are routed: every row is processed either way.
    """
    max_hot_keys = 2 * get_shuffle_partitions(rows.sparkSession)
    min_count = MIN_HOT_ROWS * PROBED_SHARE
    counts = rows.select(key).sample(PROBED_SHARE, seed=0).rollup(key)
    counts = counts.agg(
        F.count("*").alias("_count"), F.grouping(key).alias("_is_total")
    )
    candidates = counts.where(f"_is_total = 1 OR _count > {min_count}")
    top_counts = candidates.orderBy(F.desc("_is_total"), F.desc("_count")).take(
        max_hot_keys + 1
    )

    n_sampled = top_counts[0]["_count"] if top_counts else 0
    threshold = max(n_sampled / max_hot_keys, min_count)
    hot_counts = {
        value: count for value, count, _ in top_counts[1:] if count > threshold
    }
    n_splits = math.ceil(max(hot_counts.values(), default=threshold) / threshold)
    return KeyDistribution(n_sampled / PROBED_SHARE, tuple(hot_counts), n_splits)


def lookup(
    rows: DataFrame,
    table: SizedTable,
    key: str,
    how: str = "left",
    *,
    match_nulls: bool = False,
    keys_from: DataFrame | None = None,
    only_if: Column | None = None,
) -> DataFrame:
    """Join `rows` to `table` on `key`; `how` is `left`, `inner`, `semi` or `anti`.

    The table is broadcast if its measured size allows. Otherwise a shuffle join with salted hot
    keys is used, after pre-filtering the table to the required keys if `rows` is small.
    `keys_from` is a DataFrame with the same keys as `rows` that is cheaper to read.
    `only_if` is an additional join condition.
    """
    right_df = table.df.withColumnRenamed(key, "_key")
    keys_match = (
        F.col(key).eqNullSafe(F.col("_key"))
        if match_nulls
        else F.col(key) == F.col("_key")
    )
    join_condition = keys_match if only_if is None else keys_match & only_if
    if table.is_small:
        return rows.join(F.broadcast(right_df), join_condition, how).drop("_key")

    keys_df = (rows if keys_from is None else keys_from).select(key)
    key_stats = estimate_key_distribution(keys_df, key)
    if (
        max(key_stats.estimated_rows, MIN_HOT_ROWS) * 10 < table.n_rows
        and compute_table_stats(keys_df).is_small
    ):
        right_df = right_df.join(F.broadcast(keys_df), keys_match, "semi")
    if key_stats.hot_values:
        # Salting by partition ID also spreads exact duplicates, and is stable across task retries.
        n_salts = 2 * key_stats.pieces
        salt = F.when(
            key_stats.is_hot(key), F.spark_partition_id() % n_salts
        ).otherwise(0)
        max_salt = F.when(key_stats.is_hot("_key"), n_salts - 1).otherwise(0)
        rows = rows.withColumn("_salt", salt)
        right_df = right_df.withColumn(
            "_side_salt", F.explode(F.sequence(F.lit(0), max_salt))
        )
        join_condition &= F.col("_salt") == F.col("_side_salt")
    return rows.join(right_df, join_condition, how).drop("_key", "_salt", "_side_salt")


def lookup_by_composite_key(
    rows: DataFrame,
    table: SizedTable,
    keys: Sequence[str],
    how: str = "left",
    only_if: Column | None = None,
) -> DataFrame:
    """Run a null-safe `lookup` on multiple columns of any type, the same on both sides.

    Rows are routed by a hash of the key columns and matched on the columns themselves.
    """
    hash_column = {"_route": F.xxhash64(*keys)}
    right_keys = {key: f"_their_{key}" for key in keys}
    join_condition = F.lit(True) if only_if is None else only_if
    for left_key, right_key in right_keys.items():
        join_condition &= F.col(left_key).eqNullSafe(F.col(right_key))
    right_table = table.derive(
        table.df.withColumns(hash_column).withColumnsRenamed(right_keys)
    )
    joined = lookup(
        rows.withColumns(hash_column),
        right_table,
        "_route",
        how,
        only_if=join_condition,
    )
    return joined.drop("_route", *right_keys.values())


def lookup_all_matches(rows: DataFrame, table: SizedTable, key: str) -> DataFrame:
    """Run a left `lookup` against a table that may have duplicate keys, returning every match.

    In a shuffle join, a key is hot based on the product of its row counts on both sides. Each hot
    key gets a 2D salt grid: a left row is replicated across one grid row (`_line`), and a right
    row across one grid column (`_column`).
    """
    if table.is_small:
        return lookup(rows, table, key)
    non_null_df = table.df.where(F.isnotnull(key))
    grids = F.broadcast(_hot_key_salt_grids(rows, non_null_df, key))

    def add_grid_salts(df: DataFrame, salt_axis: str, replica_axis: str) -> DataFrame:
        with_grid = df.join(grids, F.col(key).eqNullSafe(F.col("_hot")), "left").drop(
            "_hot"
        )
        n_salts, n_replicas = (
            F.coalesce(F.col("_grid")[axis], F.lit(1))
            for axis in (salt_axis, replica_axis)
        )
        # Hashing the partition ID also spreads exact duplicates, and is stable across task retries.
        row_hash = F.xxhash64(F.to_json(F.struct("*")), F.spark_partition_id())
        salted = with_grid.withColumn(
            salt_axis, F.when(n_salts > 1, F.pmod(row_hash, n_salts)).otherwise(0)
        )
        return salted.withColumn(
            replica_axis, F.explode(F.sequence(F.lit(0), n_replicas - 1))
        )

    right_keys = {key: "_key", "_line": "_key_line", "_column": "_key_column"}
    right_df = (
        add_grid_salts(non_null_df, "_column", "_line")
        .drop("_grid")
        .withColumnsRenamed(right_keys)
    )
    join_conditions = [
        F.col(left_key) == F.col(right_key)
        for left_key, right_key in right_keys.items()
    ]
    joined = add_grid_salts(rows, "_line", "_column").join(
        right_df, join_conditions, "left"
    )
    # A key with multiple grid columns matches in at least one, so drop its unmatched replicas.
    is_unmatched_replica = F.isnull("_key") & (
        F.coalesce("_grid._column", F.lit(1)) > 1
    )
    return joined.where(~is_unmatched_replica).drop(
        "_grid", "_line", "_column", *right_keys.values()
    )


def _hot_key_salt_grids(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Return each `_hot` key with its `_grid` dimensions; at most two keys per shuffle partition."""
    sides = [
        rows.selectExpr(key, "true AS is_left"),
        table.selectExpr(key, "false AS is_left"),
    ]
    is_left = F.col("is_left")
    n_left, n_right = (
        F.greatest(F.count_if(cond), F.lit(1.0)) for cond in (is_left, ~is_left)
    )
    sizes = union_all(sides).groupBy(F.col(key).alias("_hot"))
    sizes = sizes.agg(
        (n_left * n_right).alias("output"), (n_left / n_right).alias("aspect")
    )
    sizes = materialize(sizes, output=total("output"))

    threshold = max(
        sizes.totals["output"] / (2 * get_shuffle_partitions(rows.sparkSession)),
        MIN_HOT_ROWS,
    )
    n_cells = F.ceil(F.col("output") * CELLS_PER_PIECE / threshold)
    # Square cells minimize row replication.
    n_grid_rows = F.least(F.ceil(F.sqrt(n_cells * F.col("aspect"))), n_cells)
    hot_keys_df = sizes.df.where(F.col("output") > threshold)
    grid = F.struct(
        n_grid_rows.alias("_line"), F.ceil(n_cells / n_grid_rows).alias("_column")
    )
    return hot_keys_df.select("_hot", grid.alias("_grid"))


@dataclass(frozen=True)
class KeyGroups:
    """A skew-tolerant window for adding per-key aggregates back onto their rows.

    Only non-hot keys go through the window, after a single shuffle of the narrow rows, so their
    potentially wide aggregates are never shuffled. Hot-key rows stay in place, and the aggregates
    of those few keys are broadcast to them. The key must not be null.
    """

    key: str
    load: KeyDistribution
    ordinary: DataFrame
    hot: DataFrame | None = None

    @classmethod
    def of(cls, rows: DataFrame, key: str) -> "KeyGroups":
        return cls(key, estimate_key_distribution(rows, key), rows).regroup(rows)

    def regroup(self, rows: DataFrame) -> "KeyGroups":
        """Split `rows` by the known hot keys without resampling; assumes no other keys are hot."""
        if not self.load.hot_values:
            return replace(self, ordinary=rows)
        is_hot = self.load.is_hot(self.key)
        return replace(self, ordinary=rows.where(~is_hot), hot=rows.where(is_hot))

    def transform(self, func: Callable[..., DataFrame], *args) -> "KeyGroups":
        """Apply `func(rows, *args)`, which must preserve the key and not combine rows across keys."""
        hot_df = None if self.hot is None else func(self.hot, *args)
        return replace(self, ordinary=func(self.ordinary, *args), hot=hot_df)

    def grouped(self) -> "KeyGroups":
        """Repartition the non-hot rows by key now, so that later steps need not shuffle them."""
        return replace(self, ordinary=self._together())

    def distinct(self) -> "KeyGroups":
        """Deduplicate rows, reusing the shuffle that groups the non-hot keys."""
        return self.grouped().transform(DataFrame.distinct)

    def joined(self, per_key_df: DataFrame) -> "KeyGroups":
        """Left join a table with one row per key, reusing the shuffle that groups the rows."""
        right_df = replace(self, ordinary=per_key_df)._together().hint("merge")
        hot_right_df = F.broadcast(per_key_df.where(self.load.is_hot(self.key)))
        hot_df = (
            None if self.hot is None else self.hot.join(hot_right_df, self.key, "left")
        )
        return replace(
            self, ordinary=self._together().join(right_df, self.key, "left"), hot=hot_df
        )

    @contextmanager
    def cached(self) -> Iterator["KeyGroups"]:
        """Persist the grouped rows so that an iterative algorithm need not reshuffle on each pass."""
        persisted = replace(self, ordinary=self._sorted()).transform(DataFrame.persist)
        try:
            persisted.rows().write.format("noop").mode("append").save()
            yield persisted
        finally:
            persisted.transform(DataFrame.unpersist)

    def rows(self) -> DataFrame:
        return (
            self.ordinary if self.hot is None else self.ordinary.unionByName(self.hot)
        )

    def aggregate(self, **aggregates: Column) -> DataFrame:
        """Aggregate to one row per key."""
        dfs = [self._together()] if self.hot is None else [self._together(), self.hot]
        return union_all(
            df.groupBy(self.key).agg(*alias_columns(aggregates)) for df in dfs
        )

    def attach(self, **aggregates: Column) -> DataFrame:
        """Add per-key `aggregates` to every row; each must be a single aggregate function."""
        return union_all(self._attached(aggregates))

    def attach_for_sums(
        self, target_table: SizedTable, /, **aggregates: Column
    ) -> DataFrame:
        """Like `attach`, for rows that will next be summed to one row per row of `target_table`.

        Each task shuffles its own partial sums, which barely reduce the data in a small task. So if
        the table is small enough for a task to hold all the sums, coalesce to one task per core.
        """
        n_cores = self.ordinary.sparkSession.sparkContext.defaultParallelism
        dfs = self._attached(aggregates)
        return union_all(
            df.coalesce(n_cores) if target_table.is_small else df for df in dfs
        )

    def _attached(self, aggregates: dict[str, Column]) -> list[DataFrame]:
        key_window = Window.partitionBy(self.key)
        window_columns = {
            name: aggregate.over(key_window) for name, aggregate in aggregates.items()
        }
        windowed_df = self._sorted().select("*", *alias_columns(window_columns))
        if self.hot is None:
            return [windowed_df]
        hot_aggregates = self.hot.groupBy(self.key).agg(*alias_columns(aggregates))
        return [windowed_df, self.hot.join(F.broadcast(hot_aggregates), self.key)]

    def _together(self) -> DataFrame:
        n_partitions = choose_num_partitions(
            self.ordinary.sparkSession, self.load.estimated_rows
        )
        return self.ordinary.repartition(n_partitions, self.key)

    def _sorted(self) -> DataFrame:
        """Shuffle and sort up front; a window would do so after computing the aggregates' inputs."""
        return self._together().sortWithinPartitions(self.key)
