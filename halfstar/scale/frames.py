"""Helpers for building DataFrames and tuning parallelism."""

import math
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from functools import reduce
from threading import Lock
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_PARALLEL_ACTIONS = 5
MIN_ROWS_PER_TASK = 20_000
TARGET_ROWS_PER_TASK = 1_000_000
# Approximate size of TARGET_ROWS_PER_TASK ratings in a Parquet file and in a shuffle.
MAX_TASK_BYTES_CONF = {
    "spark.sql.files.maxPartitionBytes": 12 * 2**20,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 16 * 2**20,
}
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

# Per session and config key: the original value (keyed by None), then each active override.
_conf_overrides: dict[tuple[SparkSession, str], dict[object, str | None]] = {}
_conf_lock = Lock()


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching the columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def alias_columns(columns: dict[str, Column]) -> list[Column]:
    """Alias each column to its dictionary key."""
    return [column.alias(name) for name, column in columns.items()]


def total(count_col: Column | str) -> Column:
    """Sum a count column, returning 0 instead of null for empty input."""
    return F.coalesce(F.sum(count_col), F.lit(0))


def sum_columns(*names: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the column's name."""
    return [F.sum(name).alias(name) for name in names]


def stack_aggregates(
    df: DataFrame, aggregate_lists: Iterable[Sequence[Column]]
) -> DataFrame:
    """Compute one row per list of aggregates in a single scan, even if the input is empty."""
    structs = F.array(*(F.struct(*columns) for columns in aggregate_lists))
    return df.agg(structs.alias("reports")).select(F.inline("reports"))


def run_concurrently(spark: SparkSession, actions: Sequence[Callable[[], Any]]) -> list:
    """Run independent Spark actions concurrently so that stragglers do not leave cores idle."""
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(min(len(actions), MAX_PARALLEL_ACTIONS)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


@contextmanager
def session_settings(
    spark: SparkSession, values: dict[str, str], *, unless_set: bool = False
) -> Iterator[None]:
    """Temporarily override session config for the actions run inside the context.

    Contexts may overlap across threads: the most recent one that is still active takes precedence,
    and the original value is restored when the last one exits. With `unless_set`, a key that is
    already set is pinned to its current value instead.
    """
    token = object()
    try:
        with _conf_lock:
            for key, value in values.items():
                current = spark.conf.get(key, None)
                overrides = _conf_overrides.setdefault((spark, key), {None: current})
                overrides[token] = (
                    current if unless_set and current is not None else value
                )
                spark.conf.set(key, overrides[token])
        yield
    finally:
        with _conf_lock:
            for key in values:
                _release_conf_override(spark, key, token)


def _release_conf_override(spark: SparkSession, key: str, token: object) -> None:
    overrides = _conf_overrides.get((spark, key), {})
    if overrides.pop(token, None) is None:
        return
    if len(overrides) == 1:
        del _conf_overrides[spark, key]
    value = next(reversed(overrides.values()))
    if value is None:
        spark.conf.unset(key)
    else:
        spark.conf.set(key, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions, before AQE coalescing."""
    initial = spark.conf.get(_INITIAL_PARTITIONS_KEY, None)
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))


def choose_num_partitions(spark: SparkSession, n_rows: float) -> int:
    """Choose a partition count for work whose cost depends on row count rather than byte size.

    Aims to use every core and keep tasks short while avoiding tiny partitions. The result is capped
    at the session's shuffle partition count.
    """
    parallelism = min(spark.sparkContext.defaultParallelism, n_rows / MIN_ROWS_PER_TASK)
    target_partitions = math.ceil(max(2, parallelism, n_rows / TARGET_ROWS_PER_TASK))
    return min(target_partitions, get_shuffle_partitions(spark))


@contextmanager
def short_tasks(spark: SparkSession, n_rows: float) -> Iterator[None]:
    """Temporarily size tasks to about `TARGET_ROWS_PER_TASK` rows each, for `n_rows` narrow rows.

    Spark sizes tasks by compressed bytes, but a rating takes over ten times as much space in a sort
    or a hash table. Existing settings that already produce smaller tasks are preserved.
    """
    target_partitions = math.ceil(n_rows / TARGET_ROWS_PER_TASK)
    overrides = {}
    if target_partitions > 1:
        for key, max_bytes in MAX_TASK_BYTES_CONF.items():
            overrides[key] = str(min(_parse_byte_size(spark.conf.get(key)), max_bytes))
        overrides[_INITIAL_PARTITIONS_KEY] = str(
            max(target_partitions, get_shuffle_partitions(spark))
        )
    with session_settings(spark, overrides):
        yield


def _parse_byte_size(size: str) -> int:
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")
