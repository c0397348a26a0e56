"""A generalised suffix tree over words, built as independent subtrees that each fit in memory.

Subtrees are partitioned into groups by the prefixes computed in `suffixes`. Each task sorts a
group's suffixes and uses their longest common prefix (LCP) array to derive the internal nodes of
the compacted subtrees, each with its own depth (Abouelhoda et al., "Replacing suffix trees with
enhanced suffix arrays").

Nodes above the prefixes form the trunk and have leaves in several groups. Each group prunes its
subtrees to stubs that summarise what is attached to the trunk, and the stubs of each root are
merged in a second tree. This avoids skew: even a passage shared by a third of all documents is
never collected in a single task.

With many near-duplicates, each edit in one starts a suffix in all the others. For removal, each
bundle's leaves are therefore pre-aggregated in a local tree. Leaves found to be repeated in full
are merged into spans there, and only the rest are added to the global tree.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from halfstar.llm.dedup.sieve import partition_by_group, estimate_group_count
from halfstar.llm.dedup.spans import merged_spans
from halfstar.llm.dedup.suffixes import (
    LEAF_SCHEMA,
    MULTIPLE_WORDS,
    WORD_BYTES,
    common_word_per_run,
    build_suffix_leaves,
    encode_paths,
)
from halfstar.llm.support.arrays import (
    flatten_strings,
    lengths_to_offsets,
    concat_ranges,
    make_records,
    element_row_indices,
    run_start_mask,
    find_runs,
)
from halfstar.llm.support.batches import pieces
from halfstar.llm.support.steps import store
from halfstar.scale.frames import total
from halfstar.scale.scratch import SizedTable

# Approximate memory overhead of a leaf, measured in path words.
WORDS_PER_LEAF = 4

_POSITION_COLUMNS = ("doc_id", "owner", "start")
_OCCURRENCE_SCHEMA = "doc_id BIGINT, owner BIGINT, start INT, n BIGINT, depth BIGINT"
# `depth` is set for occurrences and null for leaves.
_LEAF_OR_OCCURRENCE_SCHEMA = f"{LEAF_SCHEMA}, depth BIGINT"


@dataclass(frozen=True)
class Subtrees:
    """Sorted `leaves`, the `words` and `offsets` of their paths, and their internal nodes.

    Each node has a `depth`, measured in path words, and covers `size` leaves starting at `first`.
    """

    leaves: pa.RecordBatch
    words: np.ndarray
    offsets: np.ndarray
    depth: np.ndarray
    first: np.ndarray
    size: np.ndarray

    @classmethod
    def of(cls, batches: list[pa.RecordBatch]) -> "Subtrees":
        leaves = pa.concat_batches(batches).sort_by("path")
        data, offsets = flatten_strings(leaves["path"])
        words = data.view(np.int64)
        offsets = offsets // WORD_BYTES
        nodes = np.fromiter(
            _iter_internal_nodes(_compute_lcp_array(words, offsets)),
            np.dtype((np.int64, 3)),
        )
        return cls(leaves, words, offsets, *nodes.T)

    def later_occurrences(self) -> pa.RecordBatch:
        """Return an occurrence per leaf, at its deepest ancestor shared with an earlier document."""
        leaf, node = self._later_leaves()
        return self._occurrences(leaf, node, self._field("n")[leaf])

    def split_repeated(self) -> tuple[pa.RecordBatch, pa.RecordBatch]:
        """Return the leaves whose full path is in no earlier document, and the rest as occurrences.

        Repeated leaves that are consecutive in a text are merged into one occurrence. They are safe
        to drop from the tree, since any leaf that matches one also matches the earlier document.
        """
        leaf, node = self._later_leaves()
        lengths = np.diff(self.offsets)
        is_repeated = np.zeros(len(self.leaves), bool)
        is_repeated[leaf] = self.depth[node] == lengths[leaf]

        position_columns = {
            name: self._field(name)[is_repeated] for name in _POSITION_COLUMNS
        }
        spans = merged_spans(
            make_records(
                **position_columns, end=position_columns["start"] + lengths[is_repeated]
            )
        )
        occurrences = {name: spans[name].copy() for name in _POSITION_COLUMNS}
        occurrences |= {
            "n": np.ones(len(spans), np.int64),
            "depth": spans["end"] - spans["start"],
        }
        return self.leaves.filter(~is_repeated), pa.record_batch(occurrences)

    def maximal_repeats(self) -> pa.RecordBatch:
        """Return the earliest leaf of each maximal node below the trunk that spans several documents.

        A node is maximal if its leaves differ in both the word before and the word after its path.
        """
        node, leaf, starts = self._descendants()
        doc_ids = self._field("doc_id")
        is_maximal = (
            (self.depth > self._field("trunk")[self.first])
            & (
                common_word_per_run(self._field("before")[leaf], starts)
                == MULTIPLE_WORDS
            )
            & (
                common_word_per_run(self._word_at(leaf, self.depth[node]), starts)
                == MULTIPLE_WORDS
            )
        )
        earliest_leaf = leaf[
            np.lexsort((self._field("start")[leaf], doc_ids[leaf], node))[starts]
        ]
        is_shared = np.maximum.reduceat(doc_ids[leaf], starts) > doc_ids[earliest_leaf]
        repeat_nodes = np.flatnonzero(is_maximal & is_shared)
        n_leaves = np.add.reduceat(self._field("n")[leaf], starts)
        return self._occurrences(
            earliest_leaf[repeat_nodes], repeat_nodes, n_leaves[repeat_nodes]
        )

    def stubs(self) -> pa.RecordBatch:
        """Return the leaves truncated to their trunks, with their root as the prefix.

        Among leaves with the same truncated path, those of the earliest document are kept, since
        another group may have an even earlier one. One leaf of the latest document holds the total
        count.
        """
        leaf = np.flatnonzero(self._field("trunk"))
        trunk, path_starts = self._field("trunk")[leaf], self.offsets[leaf]
        paths = encode_paths(self.words[concat_ranges(path_starts, trunk)], trunk)
        path_ids = np.asarray(pc.dictionary_encode(paths).indices)
        position_columns = [self._field(name)[leaf] for name in _POSITION_COLUMNS]
        order = np.lexsort((*reversed(position_columns), path_ids))
        leaf, trunk, path_ids, *position_columns = (
            values[order] for values in (leaf, trunk, path_ids, *position_columns)
        )

        starts, sizes = find_runs(path_ids)
        is_earliest = (
            position_columns[0] == np.repeat(position_columns[0][starts], sizes)
        ) & run_start_mask(path_ids, *position_columns)
        stub_indices = np.concatenate([starts + sizes - 1, np.flatnonzero(is_earliest)])
        counts = np.add.reduceat(self._field("n")[leaf], starts)
        return pa.record_batch(
            {
                "prefix": self.words[self.offsets[leaf[stub_indices]]],
                "path": paths.take(order[stub_indices]),
                "trunk": trunk[stub_indices],
                **{
                    name: values[stub_indices]
                    for name, values in zip(
                        _POSITION_COLUMNS, position_columns, strict=True
                    )
                },
                "before": common_word_per_run(self._field("before")[leaf], starts)[
                    path_ids[stub_indices]
                ],
                "after": common_word_per_run(self._word_at(leaf, trunk), starts)[
                    path_ids[stub_indices]
                ],
                "n": np.pad(counts, (0, len(stub_indices) - len(counts))),
            }
        )

    def _field(self, name: str) -> np.ndarray:
        return np.asarray(self.leaves[name])

    def _descendants(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return all (node, leaf) pairs, at most one per word, and each node's start offset."""
        return (
            element_row_indices(self.size),
            concat_ranges(self.first, self.size),
            lengths_to_offsets(self.size)[:-1],
        )

    def _later_leaves(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each leaf that shares a node with an earlier document, and its deepest such node."""
        node, leaf, starts = self._descendants()
        doc_ids = self._field("doc_id")[leaf]
        later_pairs = np.flatnonzero(
            doc_ids > np.minimum.reduceat(doc_ids, starts)[node]
        )
        # Nodes are in post-order, so a leaf's first node is its deepest.
        deepest_pairs = later_pairs[np.unique(leaf[later_pairs], return_index=True)[1]]
        return leaf[deepest_pairs], node[deepest_pairs]

    def _word_at(self, leaf: np.ndarray, depth: np.ndarray) -> np.ndarray:
        positions = self.offsets[leaf] + depth
        path_words = self.words.take(positions, mode="clip")
        return np.where(
            positions < self.offsets[leaf + 1], path_words, self._field("after")[leaf]
        )

    def _occurrences(
        self, leaf: np.ndarray, node: np.ndarray, counts: np.ndarray
    ) -> pa.RecordBatch:
        position_columns = {name: self._field(name)[leaf] for name in _POSITION_COLUMNS}
        return pa.record_batch(
            position_columns | {"n": counts, "depth": self.depth[node]}
        )


def _compute_lcp_array(words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the common prefix length, in words, of adjacent paths, padded with 0 at both ends."""
    lengths = np.diff(offsets)
    min_lengths = np.minimum(lengths[:-1], lengths[1:])
    is_mismatch = (
        words[concat_ranges(offsets[:-2], min_lengths)]
        != words[concat_ranges(offsets[1:-1], min_lengths)]
    )
    bounds = lengths_to_offsets(min_lengths)
    mismatches = np.append(np.flatnonzero(is_mismatch), bounds[-1])
    match_lengths = mismatches[np.searchsorted(mismatches, bounds[:-1])] - bounds[:-1]
    return np.pad(np.minimum(match_lengths, min_lengths), 1)


def _iter_internal_nodes(lcp: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Yield the depth, first leaf and leaf count of each internal node, in post-order."""
    change_points = np.flatnonzero(run_start_mask(lcp))
    stack = [(0, 0)]
    for leaf, lcp_length in zip(
        change_points.tolist(), lcp[change_points].tolist(), strict=True
    ):
        first_leaf = leaf - 1
        while lcp_length < stack[-1][0]:
            depth, first_leaf = stack.pop()
            yield depth, first_leaf, leaf - first_leaf
        if lcp_length > stack[-1][0]:
            stack.append((lcp_length, first_leaf))


def find_repeated_spans(passages: SizedTable, width: int, group_size: int) -> DataFrame:
    """Return `(doc_id, owner, start, end)` spans covering all text repeated from a smaller `doc_id`.

    The spans may overlap.
    """

    def pre_aggregate(leaves: pa.RecordBatch) -> list[pa.RecordBatch]:
        return _combine_leaves_and_occurrences(*Subtrees.of([leaves]).split_repeated())

    rows = _store_leaves(
        build_suffix_leaves(
            passages,
            width,
            group_size,
            False,
            pre_aggregate,
            _LEAF_OR_OCCURRENCE_SCHEMA,
        )
    )
    leaves, local_occurrences = _split_leaves_and_occurrences(rows.df)
    global_occurrences = _traverse_tree(
        replace(rows, df=leaves), Subtrees.later_occurrences, group_size
    )
    return _occurrences_to_spans(
        local_occurrences.union(global_occurrences), width
    ).drop("n")


def find_maximal_repeats(
    passages: SizedTable, width: int, group_size: int
) -> DataFrame:
    """Return `(doc_id, owner, start, n, end)` for the first of each maximal repeat's `n` occurrences."""
    leaves = _store_leaves(build_suffix_leaves(passages, width, group_size, whole=True))
    return _occurrences_to_spans(
        _traverse_tree(leaves, Subtrees.maximal_repeats, group_size), width
    )


def _store_leaves(leaves: DataFrame) -> SizedTable:
    return store(leaves, size=total(F.length("path") / WORD_BYTES + WORDS_PER_LEAF))


def _combine_leaves_and_occurrences(
    leaves: pa.RecordBatch, occurrences: pa.RecordBatch
) -> list[pa.RecordBatch]:
    """Union leaves and occurrences into batches of `_LEAF_OR_OCCURRENCE_SCHEMA`."""
    tables = [pa.table(leaves), pa.table(occurrences)]
    return pa.concat_tables(tables, promote_options="default").to_batches()


def _split_leaves_and_occurrences(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows of `_LEAF_OR_OCCURRENCE_SCHEMA` into leaves and occurrences."""
    is_leaf = F.isnull("depth")
    return rows.where(is_leaf).drop("depth"), rows.where(~is_leaf).select(
        *_POSITION_COLUMNS, "n", "depth"
    )


def _occurrences_to_spans(occurrences: DataFrame, width: int) -> DataFrame:
    return occurrences.withColumn(
        "end", F.expr(f"int(start + depth + {width - 1})")
    ).drop("depth")


def _traverse_tree(
    leaves: SizedTable,
    find_occurrences: Callable[[Subtrees], pa.RecordBatch],
    group_size: int,
) -> DataFrame:
    """Apply `find_occurrences` to each group of subtrees, and then to each root's trunk."""
    n_groups = estimate_group_count(
        leaves.df.sparkSession, leaves.totals["size"], group_size
    )
    leaf_schema = to_arrow_schema(leaves.df.schema)

    def group_by_prefix(rows: DataFrame) -> GroupedData:
        group = F.pmod("prefix", F.lit(n_groups)).cast("int")
        return partition_by_group(
            rows.select(*leaf_schema.names, group.alias("group")), n_groups
        )

    def process_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = Subtrees.of([batch.select(leaf_schema.names) for batch in batches])
        yield from _combine_leaves_and_occurrences(tree.stubs(), find_occurrences(tree))

    def process_trunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stubs = pa.RecordBatch.from_pylist([], leaf_schema)
        for chunk in pieces(batches):
            tree = Subtrees.of(
                [stubs, chunk.select(leaf_schema.names).cast(leaf_schema)]
            )
            yield find_occurrences(tree)
            stubs = tree.stubs()
        # All leaves have been seen, so zero the trunk to stop deferring nodes to a later tree.
        zero_trunk = pa.array(np.zeros(len(stubs), np.int32))
        yield find_occurrences(
            Subtrees.of(
                [
                    stubs.set_column(
                        leaf_schema.names.index("trunk"), "trunk", zero_trunk
                    )
                ]
            )
        )

    subtree_results = store(
        group_by_prefix(leaves.df).applyInArrow(
            process_subtrees, _LEAF_OR_OCCURRENCE_SCHEMA
        )
    )
    stubs, occurrences = _split_leaves_and_occurrences(subtree_results.df)
    return occurrences.union(
        group_by_prefix(stubs).applyInArrow(process_trunk, _OCCURRENCE_SCHEMA)
    )
