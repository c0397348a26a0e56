"""Uniformly shuffle rows, in a single exchange, into shards whose sizes differ by at most one.

Rows are indexed by their position in the Parquet files and grouped into blocks. Each block samples
its exact per-part counts from the `CommunicationMatrix` and permutes those assignments over its
rows. Rows are shuffled once, then permuted again at the destination. Each shard is split into parts
of consecutive slots, about sqrt(total rows) each, so parallelism is not limited by the shard count.

The assignment depends only on row position. Nulls, blank or long texts and duplicates need no
special handling, and no source or key can cause skew. The same files and seed give the same result
regardless of input splits or task retries. An empty table produces no rows.
"""

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.llm.support.arrays import lengths_to_offsets, find_runs
from halfstar.llm.support.steps import null_safe_lookup, quoted, store, temp_column_name
from halfstar.llm.training.communication import CommunicationMatrix
from halfstar.scale.scratch import with_size_bound

MIN_PART_ROWS = 1024


def shard_dataframe(
    df: DataFrame, n_shards: int, seed: int = 0, min_part_rows: int = MIN_PART_ROWS
) -> DataFrame:
    """Materialize any DataFrame so its row positions are stable, then apply `shard_files`."""
    return shard_files(store(df).df, n_shards, seed, min_part_rows)


def shard_files(
    df: DataFrame, n_shards: int, seed: int = 0, min_part_rows: int = MIN_PART_ROWS
) -> DataFrame:
    """Shuffle the rows of `df`, which must be an unfiltered Parquet scan, into shards.

    Adds `shard`, `slot` (the contiguous index within the shard) and `part` (the part containing the
    slot), all zero-based. Existing columns with those names are overwritten; others pass through.
    """
    if n_shards < 1 or min_part_rows < 1:
        raise ValueError(
            f"cannot fill {n_shards} shards in parts of {min_part_rows} rows"
        )
    file_col, offset_col, index_col = (temp_column_name() for _ in range(3))
    metadata = df.metadataColumn("_metadata")
    file_hashes, row_counts = _get_file_row_counts(df, metadata)
    n_rows = int(row_counts.sum())
    matrix = CommunicationMatrix(
        n_rows, n_shards, max(math.isqrt(n_rows), min_part_rows), seed
    )

    file_offsets = pa.table(
        {file_col: file_hashes, offset_col: lengths_to_offsets(row_counts)[:-1]}
    )
    offsets_df = df.sparkSession.createDataFrame(file_offsets)
    indexed = df.withColumns(
        {file_col: F.xxhash64(metadata["file_path"]), index_col: metadata["row_index"]}
    )
    indexed = null_safe_lookup(
        indexed, with_size_bound(offsets_df, len(file_hashes)), file_col
    )
    indexed = indexed.withColumn(index_col, F.col(offset_col) + F.col(index_col)).drop(
        file_col, offset_col
    )

    assigned = indexed.withColumn("part", _destination_part(matrix, F.col(index_col)))
    parts_per_shard = matrix.parts_per_shard
    assigned = assigned.withColumns(
        {
            "shard": F.expr(f"int(part div {parts_per_shard})"),
            "part": F.col("part") % parts_per_shard,
        }
    )
    sort_key = F.xxhash64(index_col, F.lit(seed).cast("bigint"))
    rank_in_part = F.row_number().over(
        Window.partitionBy("shard", "part").orderBy(sort_key, index_col)
    )
    first_slot = F.col("part").cast("bigint") * matrix.part_rows
    return assigned.withColumn("slot", first_slot + rank_in_part - 1).drop(index_col)


def write_shards(sharded: DataFrame, path: str) -> DataFrame:
    """Write one file per part to `<path>/shard=<n>/part=<n>`, in slot order, and read them back."""
    sorted_df = sharded.sortWithinPartitions("shard", "part", "slot")
    sorted_df.write.partitionBy("shard", "part").parquet(path)
    written_df = sharded.sparkSession.read.schema(sharded.schema).parquet(path)
    return written_df.select(*map(quoted, sharded.columns))


def _get_file_row_counts(
    df: DataFrame, metadata: Column
) -> tuple[np.ndarray, np.ndarray]:
    """Return each file's path hash and row count, ordered by path, without reading data columns."""
    positions = df.select(
        metadata["file_path"].alias("path"), metadata["row_index"].alias("place")
    )
    file_stats = positions.groupBy("path").agg(
        F.count("*").alias("n"), F.max("place").alias("last")
    )
    files = file_stats.withColumn("file", F.xxhash64("path")).toArrow().sort_by("path")
    row_counts = np.asarray(files["n"])
    if (row_counts != np.asarray(files["last"]) + 1).any():
        raise ValueError(
            "the table does not hold each row of its files once; use `shard` instead"
        )
    return np.asarray(files["file"]), row_counts


def _destination_part(matrix: CommunicationMatrix, row_index: Column) -> Column:
    """Return each row's destination part. Only the row indices are sent from the JVM to Python."""

    def assign_parts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        get_destinations = lru_cache(maxsize=1)(matrix.destinations)
        for row_indices in batches:
            blocks, parts = np.divmod(np.asarray(row_indices), matrix.part_rows)
            for start, length in zip(*find_runs(blocks), strict=True):
                block_slice = slice(start, start + length)
                parts[block_slice] = get_destinations(int(blocks[start]))[
                    parts[block_slice]
                ]
            yield pa.array(parts, pa.int32())

    return F.arrow_udf(assign_parts, "int")(row_index)
