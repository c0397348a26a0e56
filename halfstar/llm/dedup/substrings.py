"""Exact substring deduplication: remove long passages that occur in an earlier document.

Repeats are found from the deep nodes built by `suffix_trees`. Most suffixes could only be leaves
near the root, and are filtered out beforehand using anchors (minimizers). A window's anchor is its
half-length n-gram with the smallest hash. Equal windows have the same anchor, so a window cannot
be repeated if its anchor occurs in no other document.

Each text is shuffled once, into `BucketedRows`. Its shared anchors and repeats are joined to it
there.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm.dedup.sieve import (
    GROUP_SIZE,
    GroupedRecordSearch,
    estimate_group_count,
    deduplicate_by_owner,
    owner_fingerprint,
    split_shared_records,
)
from halfstar.llm.dedup.spans import merged_spans, merge_spans_by_row, remove_spans
from halfstar.llm.dedup.suffix_trees import find_maximal_repeats, find_repeated_spans
from halfstar.llm.support.arrays import (
    lengths_to_offsets,
    concat_ranges,
    make_records,
    element_row_indices,
    find_runs,
    mix64,
    to_list_array,
)
from halfstar.llm.support.batches import Batches, pieces, with_computed_columns
from halfstar.llm.support.buckets import BucketedRows
from halfstar.llm.support.steps import quoted, store, store_result, temp_column_name
from halfstar.llm.support.words import Words, doubling_widths, estimate_total_words
from halfstar.scale.frames import alias_columns, total
from halfstar.scale.scratch import SizedTable

MIN_REPEAT_WORDS = 50

_ANCHOR_DTYPE = np.dtype(
    [("key", "u8"), ("owner", "i8"), ("start", "i4"), ("end", "i4")]
)
_PASSAGE_SCHEMA = (
    "bundle BIGINT, doc_id BIGINT, owner BIGINT, start INT, words ARRAY<BIGINT>"
)
_RESULT_SCHEMA = """
    text STRING, n_words BIGINT, n_removed BIGINT, removed ARRAY<STRUCT<start: INT, end: INT>>
"""


def remove_repeated_passages(
    docs: DataFrame, min_words: int = MIN_REPEAT_WORDS, group_size: int = GROUP_SIZE
) -> DataFrame:
    """Remove from `text` every run of `min_words` words that also occurs under a smaller `doc_id`.

    Runs are matched word for word against the original input. Whitespace after a removed word is
    removed too, and all other text is preserved. Adds `n_words` (before removal), `n_removed` and
    `removed` (the maximal spans of word positions), replacing any existing columns with those
    names. A task holds about `group_size` suffixes at a time.

    Null texts stay null. Repeats within a document or between rows with the same `doc_id` are
    ignored, so duplicate rows get the same result. Rows with a null `doc_id` are left unchanged and
    cause no removals elsewhere. Long texts are processed in full, blank texts are unchanged, and
    empty input returns no rows.
    """
    spans_col = temp_column_name()
    with_spans = _with_repeated_spans(docs, spans_col, min_words, group_size)
    return with_computed_columns(
        with_spans,
        _apply_span_removal,
        ["text", spans_col],
        _RESULT_SCHEMA,
        drop=[spans_col],
    )


def deduplicate_passages(
    docs: DataFrame, min_words: int = MIN_REPEAT_WORDS, group_size: int = GROUP_SIZE
) -> DataFrame:
    """Remove repeats as in `remove_repeated_passages`, dropping rows that lose all their words.

    The result has the same columns as `docs`.
    """
    spans_col = temp_column_name()
    fully_removed_col = temp_column_name()

    def remove_and_flag(texts: pa.Array, removed: pa.ListArray) -> list:
        cleaned_texts, n_words, n_removed, _ = _apply_span_removal(texts, removed)
        return [cleaned_texts, (n_removed == n_words) & (n_words > 0)]

    with_spans = _with_repeated_spans(docs, spans_col, min_words, group_size)
    schema = f"text STRING, {fully_removed_col} BOOLEAN"
    cleaned = with_computed_columns(
        with_spans, remove_and_flag, ["text", spans_col], schema, drop=[spans_col]
    )
    return cleaned.where(~F.col(fully_removed_col)).select(*map(quoted, docs.columns))


def maximal_repeats(
    docs: DataFrame, min_words: int = MIN_REPEAT_WORDS, group_size: int = GROUP_SIZE
) -> DataFrame:
    """Return `(doc_id, start, n_words, n_occurrences)` for each maximal repeat across documents.

    A maximal repeat has at least `min_words` words and cannot be extended in either direction
    without losing an occurrence. It is identified by its first occurrence, with `start` as a
    zero-based word offset. Repeats may be nested, and every suffix that starts one is shuffled in
    full. The cost for a large group of near-duplicates is therefore quadratic in their length,
    unlike in `remove_repeated_passages`.

    Rows with a null `doc_id` or text are skipped. A duplicate row adds to `n_occurrences` but does
    not count as a separate document. Other columns are ignored, and empty input returns no rows.
    """
    _validate_min_words(min_words)

    def compute_repeats() -> DataFrame:
        passages = _find_candidate_passages(
            _bucket_documents(docs.select("doc_id", "text")), min_words
        )
        spans = find_maximal_repeats(passages, min_words, group_size)
        return spans.selectExpr(
            "doc_id", "start", "end - start AS n_words", "n AS n_occurrences"
        )

    return store_result(docs.sparkSession, compute_repeats)


def _with_repeated_spans(
    docs: DataFrame, column: str, min_words: int, group_size: int
) -> DataFrame:
    """Add `column` with possibly overlapping spans of the words to remove, or null if none."""
    _validate_min_words(min_words)
    bucketed = _bucket_documents(docs)

    def compute_repeats() -> DataFrame:
        spans = find_repeated_spans(
            _find_candidate_passages(bucketed, min_words), min_words, group_size
        )
        return _collect_spans(spans, "doc_id", "owner").withColumnRenamed(
            "spans", column
        )

    return bucketed.attach(
        store_result(docs.sparkSession, compute_repeats), *_identity_columns()
    )


def _validate_min_words(min_words: int) -> None:
    if min_words < 1:
        raise ValueError(f"a repeat must have at least one word, not {min_words}")


def _bucket_documents(docs: DataFrame) -> BucketedRows:
    return BucketedRows.of(docs, **_identity_columns())


def _identity_columns() -> dict[str, Column]:
    return {
        "doc_id": F.col("doc_id").cast("bigint"),
        "owner": owner_fingerprint("doc_id", "text"),
    }


def _find_candidate_passages(docs: BucketedRows, min_words: int) -> SizedTable:
    """Return candidate passages as arrays of word hashes. No text outside them is shared."""
    columns = [*alias_columns(_identity_columns()), "text"]
    texts = docs.rows.select(*columns).dropna()
    anchor_spans = store(
        _collect_spans(_find_shared_anchor_spans(texts, min_words), "owner")
    ).df
    candidates = (
        docs.attach(anchor_spans, "owner", how="inner")
        .select(*columns, "spans")
        .dropna()
    )
    return store(
        candidates.mapInArrow(_extract_passages, _PASSAGE_SCHEMA),
        n_words=total(F.size("words")),
    )


def _collect_spans(spans: DataFrame, *keys: str) -> DataFrame:
    return spans.groupBy(*keys).agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )


def _find_shared_anchor_spans(texts: DataFrame, min_words: int) -> DataFrame:
    """Return `(owner, start, end)` spans covering all windows whose anchor is in another document."""
    # The anchor changes about once every quarter of a window.
    n_groups = estimate_group_count(
        texts.sparkSession, estimate_total_words(texts) * 4 / (min_words + 3)
    )

    def split_shared_anchors(anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        shared, unresolved = split_shared_records(anchors)
        return (
            make_records(
                owner=shared["owner"], start=shared["start"], end=shared["end"]
            ),
            unresolved,
        )

    search = GroupedRecordSearch(
        _ANCHOR_DTYPE,
        partial(_extract_anchors, min_words),
        itemgetter("key"),
        split_shared_anchors,
        merged_spans,
    )
    return search.findings(texts.select("owner", "text"), n_groups)


def _extract_anchors(min_words: int, owners: pa.Array, texts: pa.Array) -> np.ndarray:
    """Return one record for each run of consecutive windows with the same anchor."""
    owners, texts = deduplicate_by_owner(owners, texts)
    words = Words.of(texts)
    anchor_width = (min_words + 1) // 2
    hashes = words.hashes()
    prefix_sums = np.cumsum(hashes)
    min_hashes = mix64(np.roll(prefix_sums, 1 - anchor_width) - prefix_sums + hashes)
    for prev_width, next_width in pairwise(
        doubling_widths(min_words - anchor_width + 1)
    ):
        min_hashes = np.minimum(
            min_hashes, np.roll(min_hashes, prev_width - next_width)
        )

    n_windows = np.maximum(words.counts - min_words + 1, 0)
    row = element_row_indices(n_windows)
    first_word = lengths_to_offsets(words.counts)[:-1]
    positions = concat_ranges(first_word, n_windows)
    starts, lengths = find_runs(row, min_hashes[positions])
    row, positions = row[starts], positions[starts]
    start = positions - first_word[row]
    end = start + lengths + min_words - 1
    return make_records(
        key=min_hashes[positions], owner=owners[row], start=start, end=end
    ).astype(_ANCHOR_DTYPE)


def _extract_passages(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Extract passages, with one bundle per input chunk so that each bundle fits in memory."""
    for chunk_id, chunk in enumerate(
        pieces(batches), start=TaskContext.get().partitionId() << 32
    ):
        words = Words.of(chunk["text"])
        spans = merge_spans_by_row(chunk["spans"])
        row, start = spans["row"].copy(), spans["start"].copy()
        lengths = np.maximum(np.minimum(spans["end"], words.counts[row]) - start, 0)
        positions = concat_ranges(
            lengths_to_offsets(words.counts)[row] + start, lengths
        )
        hashes = words.span_hashes(words.starts[positions], words.ends[positions]).view(
            np.int64
        )
        id_columns = {
            "bundle": mix64(np.full(len(row), chunk_id, np.uint64)).view(np.int64)
        }
        id_columns |= {name: chunk[name].take(row) for name in ("doc_id", "owner")}
        yield pa.record_batch(
            id_columns | {"start": start, "words": to_list_array(hashes, lengths)}
        )


def _apply_span_removal(texts: pa.Array, removed: pa.ListArray) -> list:
    words = Words.of(texts)
    spans = merge_spans_by_row(removed)
    row, start, end = (spans[name].copy() for name in ("row", "start", "end"))
    span_structs = pa.StructArray.from_arrays([start, end], ["start", "end"])
    return [
        remove_spans(texts, words, spans),
        words.counts,
        np.bincount(row, end - start, minlength=len(texts)).astype(np.int64),
        to_list_array(span_structs, np.bincount(row, minlength=len(texts))),
    ]
