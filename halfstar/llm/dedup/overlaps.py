"""Answer-level skipping: derive pairwise set overlaps from the overlap of two pivot sets.

Each member is delta-encoded as the shingles added to and removed from its pivot. Its overlap with
any set is the pivot's overlap adjusted by that small delta, so its full set is never read.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from halfstar.llm.dedup.threshold import Threshold
from halfstar.llm.support.arrays import (
    find_in_sorted,
    flatten_list_array,
    element_row_indices,
    batch_slices,
)
from halfstar.llm.support.batches import Batches

LINKS_SCHEMA = "set_id BIGINT, n_links BIGINT, anchor BIGINT"
_SHINGLE_BATCH_SIZE = 2048


@dataclass(frozen=True)
class Tile:
    """A block of members of one family, delta-encoded against their pivot.

    Member `changed[i]` adds `shingles[i]` if `signs[i]` is 1, and removes it if `signs[i]` is -1.
    """

    pivot: np.ndarray
    set_ids: np.ndarray
    sizes: np.ndarray
    copies: np.ndarray
    changed: np.ndarray
    shingles: np.ndarray
    signs: np.ndarray

    @classmethod
    def of(cls, tile_struct: pa.StructScalar) -> "Tile":
        *numeric_fields, added, removed = tile_struct["members"].values.flatten()
        (added, n_added), (removed, n_removed) = flatten_list_array(
            added
        ), flatten_list_array(removed)
        return cls(
            np.sort(tile_struct["base"].values),
            *map(np.asarray, numeric_fields),
            np.concatenate(
                [element_row_indices(n_added), element_row_indices(n_removed)]
            ),
            np.concatenate([added, removed]),
            np.repeat([1, -1], [len(added), len(removed)]),
        )

    def corrections(self, sorted_shingles: np.ndarray) -> np.ndarray:
        """Return each member's overlap with `sorted_shingles` minus the pivot's overlap."""
        matches, _ = find_in_sorted(self.shingles, sorted_shingles)
        return np.bincount(
            self.changed[matches], self.signs[matches], minlength=len(self.set_ids)
        )

    def changes(self, sorted_shingles: np.ndarray) -> np.ndarray:
        """Return a member-by-shingle delta matrix: 1 if added, -1 if removed, otherwise 0."""
        matches, positions = find_in_sorted(self.shingles, sorted_shingles)
        matrix = np.zeros((len(self.set_ids), len(sorted_shingles)), np.float32)
        matrix[self.changed[matches], positions] = self.signs[matches]
        return matrix


def count_overlaps(left: Tile, right: Tile) -> np.ndarray:
    """Count the shingles that each member of `left` shares with each member of `right`."""
    pivot_overlap = len(find_in_sorted(left.pivot, right.pivot)[0])
    right_pivot_overlaps = pivot_overlap + left.corrections(right.pivot)
    overlaps = np.add.outer(
        right_pivot_overlaps, right.corrections(left.pivot), dtype=np.float64
    )
    changed_in_both = np.intersect1d(left.shingles, right.shingles)
    for chunk in batch_slices(len(changed_in_both), _SHINGLE_BATCH_SIZE):
        overlaps += (
            left.changes(changed_in_both[chunk])
            @ right.changes(changed_in_both[chunk]).T
        )
    return overlaps.astype(np.int64)


def compare_tiles(threshold: Threshold, batches: Batches) -> Iterator[pa.RecordBatch]:
    """Compare tile pairs and yield one `LINKS_SCHEMA` row per linked member, not one per link."""
    for batch in batches:
        link_arrays = [np.zeros((3, 0), np.int64)]
        for left, right in zip(*batch.columns, strict=True):
            link_arrays += _find_links(Tile.of(left), Tile.of(right), threshold)
        yield pa.record_batch(
            list(np.hstack(link_arrays)), ["set_id", "n_links", "anchor"]
        )


def _find_links(left: Tile, right: Tile, threshold: Threshold) -> list[np.ndarray]:
    adjacency = threshold.links(
        count_overlaps(left, right), left.sizes[:, None], right.sizes
    )
    is_same_tile = left.set_ids[0] == right.set_ids[0]
    if is_same_tile:
        np.fill_diagonal(adjacency, False)
    if not adjacency.any():
        return []
    link_counts = adjacency @ right.copies, left.copies @ adjacency
    if is_same_tile:
        np.fill_diagonal(adjacency, True)
    links_by_side = [
        np.stack([tile.set_ids, n_links, left.set_ids[anchor]])[:, n_links > 0]
        for tile, n_links, anchor in zip(
            (left, right), link_counts, _find_anchors(adjacency), strict=True
        )
    ]
    return links_by_side[:1] if is_same_tile else links_by_side


def _find_anchors(adjacency: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label each row and linked column with the lowest row index in its connected component."""
    row_labels = np.arange(len(adjacency), dtype=np.int32)
    last_row = len(adjacency) - 1
    while True:
        column_labels = np.where(adjacency, row_labels[:, None], last_row).min(axis=0)
        new_labels = np.minimum(
            row_labels, np.where(adjacency, column_labels, last_row).min(axis=1)
        )
        if (new_labels == row_labels).all():
            return row_labels, column_labels
        row_labels = new_labels[new_labels]
