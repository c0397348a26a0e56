"""Deterministic table fingerprints, and row IDs for tables without a primary key."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.scale.frames import (
    alias_columns,
    short_tasks,
    get_shuffle_partitions,
    total,
)
from halfstar.scale.scratch import materialize

ROW_ID = "_row_id"
# A row with more duplicates than this is stored once and exploded in chunks on read.
MAX_DUPLICATES_PER_CHUNK = 10_000
_FINGERPRINT_FORMAT = "{} rows, sum of hashes {}"


@dataclass(frozen=True)
class IdentifiedRows:
    """A DataFrame with a `ROW_ID` column, its row count and the match count of each condition."""

    df: DataFrame
    n_rows: int
    counts: dict[str, int]


def fingerprint(rows: DataFrame) -> str:
    """Compute a content fingerprint that is independent of row order and file layout.

    The fingerprint changes when a row is inserted, deleted or updated.
    """
    return _FINGERPRINT_FORMAT.format(
        *rows.agg(F.count("*"), _sum_of_hashes(rows)).first()
    )


def aggregate_with_fingerprint(
    rows: DataFrame, key: str, **aggregates: Column
) -> tuple[str, DataFrame]:
    """Return the input's `fingerprint` and its materialized `aggregates` by `key`, in one scan."""
    fingerprint_aggs = {"_n": F.count("*"), "_hashes": _sum_of_hashes(rows)}
    grouped_df = rows.groupBy(key).agg(*alias_columns(aggregates | fingerprint_aggs))
    table = materialize(grouped_df, n=total("_n"), hashes=F.sum("_hashes"))
    return _FINGERPRINT_FORMAT.format(
        table.totals["n"], table.totals["hashes"]
    ), table.df.drop(*fingerprint_aggs)


def identify(rows: DataFrame, **conditions: Column) -> IdentifiedRows:
    """Assign each row a 64-bit ID by hashing its values and its index among its exact duplicates.

    Sampling on this ID is independent of row order and partitioning, and still treats duplicates
    independently. Duplicates are collapsed to counts before the shuffle and exploded afterwards;
    heavily duplicated rows are exploded across many tasks. Also counts the rows that match each of
    the `conditions`.
    """
    columns = rows.columns
    n_copies = F.col("_copies")
    one = F.lit(1)

    def explode_duplicates(df: DataFrame, start: Column, end: Column) -> DataFrame:
        row_id = _content_hash(columns, "_copy").alias(ROW_ID)
        exploded_df = df.withColumn("_copy", F.explode(F.sequence(start, end)))
        return exploded_df.select(*columns, row_id, n_copies)

    is_skewed = n_copies > MAX_DUPLICATES_PER_CHUNK
    row_weight = F.when(is_skewed, n_copies).otherwise(one)
    counts_df = rows.groupBy(*columns).agg(F.count("*").alias("_copies"))
    # Most rows are unique, so the aggregation holds nearly all of a task's rows in memory.
    with short_tasks(rows.sparkSession, rows.count()):
        table = materialize(
            explode_duplicates(
                counts_df, one, F.when(is_skewed, one).otherwise(n_copies)
            ),
            n=total(row_weight),
            most=F.max(F.when(is_skewed, n_copies)),
            **{
                name: total(F.when(condition, row_weight))
                for name, condition in conditions.items()
            },
        )
    result_df = table.df
    if max_copies := table.totals["most"]:
        chunk_size = math.isqrt(max_copies)
        chunk_start = F.explode(F.sequence(one, n_copies, F.lit(chunk_size)))
        chunks_df = table.df.where(is_skewed).withColumn("_first", chunk_start)
        chunks_df = chunks_df.repartition(
            get_shuffle_partitions(rows.sparkSession), ROW_ID, "_first"
        )
        skewed_df = explode_duplicates(
            chunks_df,
            F.col("_first"),
            F.least(F.col("_first") + (chunk_size - 1), n_copies),
        )
        result_df = table.df.where(~is_skewed).unionByName(skewed_df)
    counts = {name: table.totals[name] for name in conditions}
    return IdentifiedRows(result_df.drop("_copies"), table.totals["n"], counts)


def _sum_of_hashes(rows: DataFrame) -> Column:
    return F.sum(_content_hash(rows.columns).cast("decimal(20, 0)"))


def _content_hash(columns: Sequence[str], *extra_columns: str) -> Column:
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    return F.xxhash64(*columns, *map(F.isnull, columns), *extra_columns)
