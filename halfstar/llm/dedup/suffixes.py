"""Generate the suffixes that can start a maximal repeat, keyed by the prefix of their subtree.

A maximal repeat cannot be extended to the left, so its first window of `width` words either follows
at least two different words or starts a text. Such a window is called a root, and only suffixes
that start with a root are added to the tree. All suffixes in a root's subtree share their first
`width` words, so those form a single edge. A suffix's path is that edge plus its remaining words.

As in Mansour et al., "ERA" (VLDB 2011), a prefix is extended until the suffixes that share it fit
in memory. Their number is bounded by the occurrences of the prefix's last window, so the prefix
grows one word at a time while that window is too frequent (`is_crowded`). The part of a path before
its first uncrowded window is called its trunk. No prefix table is needed, and nothing is collected
to the driver.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from halfstar.llm.dedup.sieve import GroupedRecordSearch, estimate_group_count
from halfstar.llm.support.arrays import (
    flatten_list_array,
    lengths_to_offsets,
    concat_ranges,
    make_records,
    element_row_indices,
    run_start_mask,
    find_runs,
    mix64,
    to_binary_array,
)
from halfstar.llm.support.batches import CHUNK_BYTES
from halfstar.llm.support.words import iter_ngram_hashes
from halfstar.scale.scratch import SizedTable

# A leaf represents `n` suffixes. `before` and `after` are the words adjacent to its path.
LEAF_SCHEMA = """
    prefix BIGINT, path BINARY, trunk INT, doc_id BIGINT, owner BIGINT, start INT,
    before BIGINT, after BIGINT, n BIGINT
"""
# Sentinel for an adjacent word: either several distinct words or a passage boundary.
MULTIPLE_WORDS = 0
WORD_BYTES = 8
# Minimum number of subtrees per group, so that hash partitioning stays balanced.
SUBTREES_PER_GROUP = 4

# `owner` is a bundle of passages, and `load` is the total length of those containing the window.
_WINDOW_DTYPE = np.dtype(
    [("key", "i8"), ("owner", "i8"), ("before", "i8"), ("load", "i4")]
)


def build_suffix_leaves(
    passages: SizedTable,
    width: int,
    group_size: int,
    whole: bool,
    combine: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]] = lambda leaves: [
        leaves
    ],
    schema: str = LEAF_SCHEMA,
) -> DataFrame:
    """Build a `LEAF_SCHEMA` row for each suffix that starts with a root.

    The leaves that share a `prefix` take up only a small fraction of a group.

    `passages` has columns `(bundle, doc_id, owner, start, words)` and the total `n_words`. Each
    bundle must fit in memory. Unless `whole` is set, a suffix is truncated just before the next
    suffix in its passage reaches `width` words, so each word is shuffled only once.

    `combine` converts each batch of a bundle's leaves to rows of `schema`, within the same task.
    """
    n_groups = estimate_group_count(
        passages.df.sparkSession, passages.totals["n_words"], group_size
    )
    compute_marks = partial(_compute_window_marks, group_size // SUBTREES_PER_GROUP)
    search = GroupedRecordSearch(
        _WINDOW_DTYPE,
        partial(_extract_window_records, width),
        itemgetter("key"),
        compute_marks,
        _deduplicate_marks,
    )
    marks = search.findings(
        passages.df.selectExpr("bundle AS owner", "words"), n_groups
    )

    def process_bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.concat_batches(list(batches))
        is_mark = np.asarray(rows["key"].is_valid())
        for leaves in _generate_leaves(
            rows.filter(~is_mark), rows.filter(is_mark), width, whole
        ):
            yield from combine(leaves)

    passages_and_marks = passages.df.unionByName(
        marks.withColumnRenamed("owner", "bundle"), True
    )
    return (
        passages_and_marks.repartition(n_groups, "bundle")
        .groupBy("bundle")
        .applyInArrow(process_bundle, schema)
    )


def common_word_per_run(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return each run's word if all its words are equal, or `MULTIPLE_WORDS` otherwise."""
    min_words = np.minimum.reduceat(words, starts)
    return np.where(
        min_words == np.maximum.reduceat(words, starts), min_words, MULTIPLE_WORDS
    )


def encode_paths(words: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Encode paths as byte strings, so that paths with a common prefix sort together."""
    return to_binary_array(
        words.view(np.uint8), lengths_to_offsets(lengths) * WORD_BYTES
    ).cast(pa.binary())


@dataclass(frozen=True)
class _Windows:
    """The window count of each passage, and each window's hash, preceding word and last word."""

    counts: np.ndarray
    keys: np.ndarray
    before: np.ndarray
    last: np.ndarray

    @classmethod
    def of(cls, passages: pa.Array, width: int) -> "_Windows":
        words, lengths = flatten_list_array(passages)
        counts = np.maximum(lengths - width + 1, 0)
        positions = concat_ranges(lengths_to_offsets(lengths)[:-1], counts)
        *_, keys = iter_ngram_hashes(words.view(np.uint64), width)
        before = np.where(
            concat_ranges(0, counts) > 0, words[positions - 1], MULTIPLE_WORDS
        )
        return cls(
            counts, keys[positions].view(np.int64), before, words[positions + width - 1]
        )


def _extract_window_records(
    width: int, bundles: pa.Array, passages: pa.Array
) -> np.ndarray:
    windows = _Windows.of(passages, width)
    owner = np.repeat(bundles, windows.counts)
    load = np.repeat(windows.counts, windows.counts)
    return make_records(
        key=windows.keys, owner=owner, before=windows.before, load=load.astype(np.int32)
    )


def _compute_window_marks(
    largest: int, windows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return marks for each bundle's root and crowded windows, and the windows aggregated by bundle."""

    def aggregate_runs(windows: np.ndarray, starts: np.ndarray) -> np.ndarray:
        aggregated = windows.take(starts)
        aggregated["before"] = common_word_per_run(windows["before"], starts)
        aggregated["load"] = np.minimum(
            np.add.reduceat(windows["load"], starts), largest + 1
        )
        return aggregated

    windows = windows.take(np.argsort(windows["key"], kind="stable"))
    by_bundle = aggregate_runs(windows, find_runs(windows["key"], windows["owner"])[0])
    starts, sizes = find_runs(by_bundle["key"])
    by_key = aggregate_runs(by_bundle, starts)
    marks = make_records(
        owner=by_bundle["owner"],
        key=by_bundle["key"],
        is_root=np.repeat(by_key["before"] == MULTIPLE_WORDS, sizes),
        is_crowded=np.repeat(by_key["load"] > largest, sizes),
    )
    return marks.compress(marks["is_root"] | marks["is_crowded"]), by_bundle


def _deduplicate_marks(marks: np.ndarray) -> np.ndarray:
    marks = marks.take(np.lexsort((marks["key"], marks["owner"])))
    return marks.compress(run_start_mask(*(marks[name] for name in marks.dtype.names)))


def _generate_leaves(
    passages: pa.RecordBatch, marks: pa.RecordBatch, width: int, whole: bool
) -> Iterator[pa.RecordBatch]:
    windows = _Windows.of(passages["words"], width)
    is_root = np.isin(windows.keys, marks["key"].filter(marks["is_root"]))
    is_crowded = np.isin(windows.keys, marks["key"].filter(marks["is_crowded"]))
    roots = np.flatnonzero(is_root)
    bounds = lengths_to_offsets(windows.counts)
    row = element_row_indices(windows.counts)[roots]
    lengths = (bounds[row + 1] if whole else np.append(roots, bounds[-1])[1:]) - roots
    uncrowded = np.append(np.flatnonzero(~is_crowded), bounds[-1])
    trunk = np.minimum(uncrowded[np.searchsorted(uncrowded, roots)] - roots, lengths)

    bundle, doc_id, owner = (
        np.asarray(passages[name])[row] for name in ("bundle", "doc_id", "owner")
    )
    start = np.asarray(passages["start"])[row] + roots - bounds[row]
    # As in any generalised suffix tree, each suffix has a unique terminator to separate duplicates.
    last_symbol = np.where(
        trunk < lengths, windows.keys.take(roots + trunk, mode="clip"), bundle + roots
    )
    prefix = (
        mix64((windows.keys[roots] + trunk).view(np.uint64)).view(np.int64)
        + last_symbol
    )
    leaf_columns = {
        "trunk": trunk.astype(np.int32),
        "doc_id": doc_id,
        "owner": owner,
        "start": start.astype(np.int32),
        "before": windows.before[roots],
        "after": np.full(len(roots), MULTIPLE_WORDS),
        "n": np.ones(len(roots), np.int64),
    }
    for offset, count in zip(
        *find_runs(lengths_to_offsets(lengths)[:-1] * WORD_BYTES // CHUNK_BYTES),
        strict=True
    ):
        chunk = slice(offset, offset + count)
        words = windows.last[concat_ranges(roots[chunk], lengths[chunk])]
        words[lengths_to_offsets(lengths[chunk])[:-1]] = windows.keys[roots[chunk]]
        path_columns = {
            "prefix": prefix[chunk],
            "path": encode_paths(words, lengths[chunk]),
        }
        yield pa.record_batch(
            path_columns
            | {name: values[chunk] for name, values in leaf_columns.items()}
        )
