"""Task-local helpers for ragged arrays, represented as a flat array plus per-row lengths."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return each row's start offset in the flat array, followed by the last row's end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def element_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each element of the flat array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each row of integers or booleans; an empty row sums to 0."""
    prefix_sums = np.cumsum(values)
    return np.diff(
        np.concatenate([np.zeros(1, prefix_sums.dtype), prefix_sums])[
            lengths_to_offsets(lengths)
        ]
    )


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Flag the first element and every element that differs from the previous one in any column."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal elements."""
    starts = np.flatnonzero(run_start_mask(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def find_in_sorted(
    values: np.ndarray, sorted_values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of `values` found in non-empty `sorted_values`, and their positions."""
    positions = np.minimum(
        np.searchsorted(sorted_values, values), len(sorted_values) - 1
    )
    hits = np.flatnonzero(sorted_values[positions] == values)
    return hits, positions[hits]


def batch_slices(length: int, batch_size: int) -> Iterator[slice]:
    """Yield slices of at most `batch_size` elements that cover `length` elements."""
    return (slice(start, start + batch_size) for start in range(0, length, batch_size))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def make_records(**fields: np.ndarray) -> np.ndarray:
    """Build a packed structured array from one array per field."""
    dtype = [(name, values.dtype) for name, values in fields.items()]
    records = np.empty(max(map(len, fields.values())), dtype)
    for name, values in fields.items():
        records[name] = values
    return records


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and row lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def list_lengths(lists: pa.Array) -> np.ndarray:
    """Return the length of each Arrow list, or 0 for null."""
    return np.asarray(pc.list_value_length(lists).fill_null(0), np.int64)


def flatten_list_array(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened elements of an Arrow list array and the length of each list."""
    return np.asarray(pc.list_flatten(lists)), list_lengths(lists)


def as_matrix(
    vectors: pa.Array, dimension: int, dtype: type = np.float64
) -> np.ndarray:
    """Return a matrix with one row per vector, zero-padded or truncated to `dimension` columns."""
    values, lengths = flatten_list_array(vectors)
    if (lengths == dimension).all():
        return values.astype(dtype).reshape(-1, dimension)
    matrix = np.zeros((len(lengths), dimension), dtype)
    column_idx = concat_ranges(0, lengths)
    in_bounds = column_idx < dimension
    matrix[element_row_indices(lengths)[in_bounds], column_idx[in_bounds]] = values[
        in_bounds
    ]
    return matrix


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build an Arrow binary array from the byte strings that `offsets` delimit in `data`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def flatten_strings(
    strings: pa.Array, suffix: bytes = b""
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of all strings, each with `suffix`. Nulls count as empty."""
    binary_type = pa.large_binary()
    joined = pc.binary_join_element_wise(
        strings.cast(binary_type),
        pa.scalar(suffix, binary_type),
        pa.scalar(b"", binary_type),
        null_handling="replace",
    )
    offsets = lengths_to_offsets(np.asarray(pc.binary_length(joined)))
    return np.frombuffer(joined.buffers()[2] or b"", np.uint8, offsets[-1]), offsets
