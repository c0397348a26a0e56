"""Merge and remove word spans, stored as records with zero-based, half-open `[start, end)` bounds."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from halfstar.llm.support.arrays import (
    flatten_strings,
    list_lengths,
    lengths_to_offsets,
    concat_ranges,
    make_records,
    element_row_indices,
    run_start_mask,
    to_binary_array,
)
from halfstar.llm.support.words import Words


def merged_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent spans, grouping by all fields other than `start` and `end`."""
    key_fields = [name for name in spans.dtype.names if name not in ("start", "end")]
    spans = spans.take(np.lexsort([spans[name] for name in ("start", *key_fields)]))
    group_offset = (
        np.cumsum(run_start_mask(*(spans[name] for name in key_fields))) << 32
    )
    max_end = np.maximum.accumulate(group_offset + spans["end"])
    is_first = np.ones(len(spans), bool)
    is_first[1:] = (group_offset + spans["start"])[1:] > max_end[:-1]
    merged = spans[is_first]
    merged["end"] = (max_end - group_offset)[np.roll(is_first, -1)]
    return merged


def merge_spans_by_row(span_lists: pa.ListArray) -> np.ndarray:
    """Merge each row's nullable list of `(start, end)` spans into `(row, start, end)` records."""
    start, end = map(np.asarray, span_lists.flatten().flatten())
    return merged_spans(
        make_records(
            row=element_row_indices(list_lengths(span_lists)), start=start, end=end
        )
    )


def remove_spans(texts: pa.Array, words: Words, spans: np.ndarray) -> pa.Array:
    """Remove the words in `spans` (from `merge_spans_by_row`) and their trailing whitespace."""
    data, offsets = flatten_strings(texts)
    row = spans["row"]
    first_word = lengths_to_offsets(words.counts)[spans["row"]]
    word_starts = np.append(words.starts, len(words.data))
    padding = (words.offsets - offsets)[row]
    byte_start = word_starts[first_word + spans["start"]] - padding
    n_bytes = (
        np.minimum(word_starts[first_word + spans["end"]] - padding, offsets[row + 1])
        - byte_start
    )

    remaining_data = np.delete(data, concat_ranges(byte_start, n_bytes))
    n_removed_bytes = np.bincount(row, n_bytes, minlength=len(texts)).astype(np.int64)
    cleaned_texts = (
        to_binary_array(remaining_data, offsets - lengths_to_offsets(n_removed_bytes))
        .cast(pa.binary())
        .view(pa.string())
    )
    return pc.if_else(texts.is_valid(), cleaned_texts, None)
