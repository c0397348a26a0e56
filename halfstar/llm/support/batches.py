"""Run vectorised functions over a DataFrame in chunks of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from halfstar.llm.support.arrays import list_lengths, lengths_to_offsets, find_runs
from halfstar.llm.support.steps import quoted

# Vectorised code needs a few dozen bytes of memory per byte of input.
CHUNK_BYTES = 3 * 2**20

Batches = Iterable[pa.RecordBatch]


def pieces(batches: Batches, limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into chunks of at most `limit` bytes plus one row."""
    for batch in batches:
        byte_offsets = lengths_to_offsets(sum(map(_estimate_row_bytes, batch.columns)))[
            :-1
        ]
        for start, length in zip(*find_runs(byte_offsets // limit), strict=True):
            yield batch.slice(start, length)


def _estimate_row_bytes(column: pa.Array) -> np.ndarray:
    if pa.types.is_list(column.type):
        return 8 * list_lengths(column)
    if column.type in (pa.string(), pa.large_string(), pa.binary(), pa.large_binary()):
        return np.asarray(pc.binary_length(column).fill_null(0), np.int64)
    return np.full(len(column), 8)


def with_computed_columns(
    df: DataFrame,
    compute_fn: Callable[..., Sequence],
    input_cols: Sequence[Column | str],
    output_ddl: str,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Add the columns in `output_ddl`; `compute_fn` maps the `input_cols` arrays to one array each.

    New columns replace existing ones of the same name. Workers do not send back columns in `drop`.
    """
    added_schema = StructType.fromDDL(output_ddl)
    passthrough_cols = df.drop(*drop, *added_schema.names).columns
    # An input that is also a passthrough column is serialised only once.
    selected_cols, input_indices = list(map(quoted, passthrough_cols)), []
    for input_col in input_cols:
        is_passthrough = isinstance(input_col, str) and input_col in passthrough_cols
        input_indices.append(
            passthrough_cols.index(input_col) if is_passthrough else len(selected_cols)
        )
        selected_cols += [] if is_passthrough else [input_col]
    projected = df.select(*selected_cols).toDF(
        *(f"_{i}" for i in range(len(selected_cols)))
    )
    schema = StructType(
        projected.schema.fields[: len(passthrough_cols)] + added_schema.fields
    )

    def append_columns(batches: Batches) -> Iterator[pa.RecordBatch]:
        for chunk in pieces(batches):
            computed = compute_fn(*(chunk.column(i) for i in input_indices))
            yield pa.record_batch(
                [*chunk.columns[: len(passthrough_cols)], *computed], schema.names
            )

    return projected.mapInArrow(append_columns, schema).toDF(
        *passthrough_cols, *added_schema.names
    )


def sum_over_batches(
    df: DataFrame, compute_fn: Callable[..., np.ndarray], size: int
) -> np.ndarray:
    """Sum the length-`size` arrays that `compute_fn` returns for each chunk's columns in `df`."""

    def sum_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for chunk in pieces(batches):
            total += compute_fn(*chunk.columns)
        indices = np.flatnonzero(total)
        yield pa.record_batch({"cell": indices, "value": total[indices]})

    partial_sums = df.mapInArrow(sum_partition, "cell BIGINT, value DOUBLE")
    indices, values = partial_sums.groupBy("cell").agg(F.sum("value")).toArrow().columns
    total = np.zeros(size)
    total[indices.to_numpy()] = values.to_numpy()
    return total
