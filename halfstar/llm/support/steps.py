"""Helpers for materializing a job's intermediate steps and joining results back to input rows."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.chance import uniform
from halfstar.scale.frames import session_settings
from halfstar.scale.scratch import SizedTable, materialize, scratch_path, scratch_scope
from halfstar.scale.skew import lookup

STORE_SPARK_CONF = {
    # The materialized table replaces its upstream shuffle files, so delete them to free disk space.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def store(rows: DataFrame, **totals: Column) -> SizedTable:
    """Materialize `rows` in the shared checkpoint directory, computing the `totals` aggregates too.

    Spark only optimizes a skewed join if neither side is aggregated in the same stage, so per-key
    aggregates are materialized before they are joined back to their rows.
    """
    with session_settings(rows.sparkSession, STORE_SPARK_CONF):
        return materialize(rows, **totals)


def store_result(spark: SparkSession, compute: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of `compute` and clean up the intermediate tables it created."""
    path = scratch_path(spark, "result")
    with scratch_scope(spark):
        result = compute()
        with session_settings(spark, STORE_SPARK_CONF):
            result.write.parquet(path)
    return spark.read.schema(result.schema).parquet(path)


def temp_column_name() -> str:
    """Return a unique temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def quoted(name: str) -> str:
    """Backtick-quote a column name so that Spark expressions accept any characters in it."""
    return "`" + name.replace("`", "``") + "`"


def attach(rows: DataFrame, results: DataFrame, **keys: Column) -> DataFrame:
    """Left join `results` to `rows`. `keys` maps each key column to an expression over `rows`.

    The join is null-safe. Non-key result columns overwrite columns of the same name, and are null
    for unmatched rows.
    """
    temp_col = temp_column_name()
    # Compute the join keys first so that text needed only to derive a key is not shuffled.
    join_keys = {temp_col + key: expr for key, expr in keys.items()}
    packed_df = results.select(F.struct(*results.columns).alias(temp_col))
    conditions = [
        F.col(temp_col + key).eqNullSafe(F.col(temp_col)[key]) for key in keys
    ]
    new_cols = {
        column: F.col(temp_col)[column]
        for column in results.columns
        if column not in keys
    }
    return (
        rows.withColumns(join_keys)
        .join(packed_df, conditions, "left")
        .withColumns(new_cols)
        .drop(temp_col, *join_keys)
    )


def null_safe_lookup(
    rows: DataFrame, table: SizedTable, key: str, how: str = "left"
) -> DataFrame:
    """Run a null-safe, skew-safe `lookup` that supports arbitrary column names in `rows`.

    The table's non-key columns overwrite columns of the same name.
    """
    prefix = temp_column_name()
    left_df = rows.drop(*table.df.drop(key).columns)
    aliases = {
        name: f"{prefix}{i}" for i, name in enumerate(left_df.columns) if name != key
    }
    joined_df = lookup(
        left_df.withColumnsRenamed(aliases), table, key, how, match_nulls=True
    )
    return joined_df.withColumnsRenamed(
        {alias: name for name, alias in aliases.items()}
    )


def hint_shuffle_hash(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join on a narrow table, to avoid broadcasting it or sorting the texts."""
    return df.hint("shuffle_hash")


def assign_slot(key: Column | str, n_slots: Column | int) -> Column:
    """Hash `key` to a deterministic, uniformly distributed slot in `[0, n_slots)`."""
    return F.pmod(F.xxhash64(key), F.lit(n_slots))


def explode_slots(n_slots: Column | int) -> Column:
    """Explode each row into one row per slot in `[0, n_slots)`. `n_slots` must be at least 1."""
    return F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n_slots) - 1))


def bounded_sample(
    table: SizedTable, key: str, max_rows: int, seed: int = 0
) -> DataFrame:
    """Sample at most `max_rows` rows, selected and ordered by a hash of their unique `key`."""
    random_value = uniform(key, F.lit(seed).cast("bigint"))
    # Pre-filter, or every task would send its own top `max_rows` rows to the final limit.
    candidates_df = table.df.where(random_value * table.n_rows < 2 * max_rows + 30)
    return candidates_df.orderBy(random_value, key).limit(max_rows)
