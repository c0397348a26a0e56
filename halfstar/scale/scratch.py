"""Materialize intermediate tables in the shared checkpoint directory and track their sizes.

A materialized table truncates lineage, survives executor loss and supports column pruning. Its size
is measured during the write and determines whether it can be broadcast.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, field
from functools import cache
from queue import Empty, SimpleQueue
from threading import Thread
from typing import Any

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from halfstar.scale.frames import alias_columns
from halfstar.sources.files import TemporaryFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
BROADCAST_BYTES_KEY = "spark.halfstar.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 128 * 2**20
OBSERVATION_TIMEOUT_SECONDS = 2

# Per-row and per-field overhead in a join's hash table, excluding variable-length data.
ROW_BYTES = 32
FIELD_BYTES = 8

_active_scope: ContextVar[TemporaryFolder | None] = ContextVar(
    "scratch_scope", default=None
)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path that lives until the active `scratch_scope` or the application ends."""
    return f"{_get_scratch_folder(spark).path}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the context's scratch tables on exit. Collect or write any results before exiting."""
    folder = TemporaryFolder(spark.sparkContext, _get_scratch_folder(spark).path)
    token = _active_scope.set(folder)
    try:
        yield
    finally:
        _active_scope.reset(token)
        folder.remove()


def _get_scratch_folder(spark: SparkSession) -> TemporaryFolder:
    return _active_scope.get() or _get_application_folder(
        spark.sparkContext, _get_checkpoint_folder(spark)
    )


def _get_checkpoint_folder(spark: SparkSession) -> str:
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    if folder:
        return folder
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    return f"file://{tempfile.gettempdir()}"


@cache
def _get_application_folder(
    context: SparkContext, checkpoint_folder: str
) -> TemporaryFolder:
    return TemporaryFolder(context, checkpoint_folder)


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the broadcast size limit in bytes, or 0 if Spark's auto-broadcast is disabled."""
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return 0
    return int(spark.conf.get(BROADCAST_BYTES_KEY, str(DEFAULT_BROADCAST_BYTES)))


@dataclass(frozen=True)
class SizedTable:
    """A DataFrame with its row count, estimated in-memory size and any extra aggregates."""

    df: DataFrame
    n_rows: int
    n_bytes: int
    totals: dict[str, Any] = field(default_factory=dict)

    @property
    def is_small(self) -> bool:
        """Whether the table is small enough to broadcast."""
        return self.n_bytes <= get_broadcast_threshold(self.df.sparkSession)

    def derive(self, df: DataFrame) -> "SizedTable":
        """Wrap `df` with an upper bound on its size, derived from this table's statistics.

        `df` must have no more rows and no more variable-length data than this table.
        """
        n_added_fields = len(df.columns) - len(self.df.columns)
        return SizedTable(
            df, self.n_rows, self.n_bytes + self.n_rows * n_added_fields * FIELD_BYTES
        )

    def select(self, *columns: Column | str) -> "SizedTable":
        return self.derive(self.df.select(*columns))

    def where(self, condition: Column) -> "SizedTable":
        return self.derive(self.df.where(condition))


def materialize(df: DataFrame, **totals: Column) -> SizedTable:
    """Write `df` to a scratch table, computing its size and `totals` aggregates during the write."""
    return write_with_stats(df, scratch_path(df.sparkSession, "table"), **totals)


def write_with_stats(df: DataFrame, path: str, /, **totals: Column) -> SizedTable:
    """Write `df` to a new Parquet directory at `path`, computing statistics like `materialize`."""
    observation = Observation()
    df.observe(
        observation, *_size_aggregates(df), *alias_columns(totals)
    ).write.parquet(path)
    stored_df = df.sparkSession.read.schema(df.schema).parquet(path)
    metrics = _wait_for_observation(observation)
    return (
        _build_sized_table(stored_df, **metrics)
        if metrics
        else compute_table_stats(stored_df, **totals)
    )


def compute_table_stats(df: DataFrame, **totals: Column) -> SizedTable:
    """Compute the size and `totals` of a DataFrame that is cheap to rescan, without writing it."""
    return _build_sized_table(
        df, **df.agg(*_size_aggregates(df), *alias_columns(totals)).first().asDict()
    )


def with_size_bound(df: DataFrame, n_rows: int) -> SizedTable:
    """Wrap `df` with an upper size bound, assuming fixed-width columns and at most `n_rows` rows."""
    return SizedTable(df, n_rows, n_rows * (ROW_BYTES + FIELD_BYTES * len(df.columns)))


def _wait_for_observation(observation: Observation) -> dict[str, Any] | None:
    """Return the observed metrics, or None on timeout.

    Metrics arrive in a listener event that a busy application may drop, so the timeout is short.
    """
    result_queue = SimpleQueue()
    Thread(target=lambda: result_queue.put(observation.get), daemon=True).start()
    try:
        return result_queue.get(timeout=OBSERVATION_TIMEOUT_SECONDS)
    except Empty:
        return None


def _build_sized_table(
    df: DataFrame, n_rows: int, n_bytes: int, **totals: Any
) -> SizedTable:
    return SizedTable(df, n_rows, n_bytes, totals)


def _size_aggregates(df: DataFrame) -> list[Column]:
    fixed_bytes = ROW_BYTES + FIELD_BYTES * len(df.columns)
    variable_exprs = filter(None, map(_variable_bytes_sql, df.schema))
    n_bytes_sql = " + ".join(
        [
            f"count(*) * {fixed_bytes}",
            *(f"coalesce(sum({expr}), 0)" for expr in variable_exprs),
        ]
    )
    return [F.expr("count(*) AS n_rows"), F.expr(f"{n_bytes_sql} AS n_bytes")]


def _variable_bytes_sql(column: StructField) -> str | None:
    """Return SQL for a value's variable-length size in bytes, overestimating nested types."""
    quoted_name = "`" + column.name.replace("`", "``") + "`"
    match column.dataType:
        case StringType() | BinaryType():
            return f"octet_length({quoted_name})"
        case ArrayType(elementType=NumericType()):
            return f"array_size({quoted_name}) * {FIELD_BYTES}L"
        case ArrayType() | MapType() | StructType():
            return f"octet_length(to_json({quoted_name})) * {FIELD_BYTES}L"
    return None
