"""Maximum inner product search within one shard, after Teflioudi et al., "LEMP" (SIGMOD 2015).

Vectors are bucketed by norm. Within a bucket, a score threshold implies a maximum angle to the
anchor, which bounds each coordinate of a matching vector's direction. Each bucket keeps one sorted
list per coordinate. An anchor runs a range lookup on the lists for its largest coordinates, and
only the vectors that fall within every range are scored exactly.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from halfstar.llm.search.vectors import top_k_pairs, compute_exact_scores
from halfstar.llm.support.arrays import (
    as_matrix,
    list_lengths,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    batch_slices,
)

FOCUS_COORDINATES = 4
# A bucket ends once norms drop below this fraction of its first norm, subject to the size limits.
LENGTH_RATIO = 0.9
MIN_BUCKET_ROWS, MAX_BUCKET_ROWS = 32, 1024
# Above this fraction of all pairs, a dense matrix product is the faster way to verify candidates.
DENSE_FRACTION = 1 / 32

BUCKET_SCHEMA = """
    shard BIGINT, number BIGINT, vec_ids ARRAY<BIGINT>, labels ARRAY<BIGINT>,
    components ARRAY<BIGINT>, lists ARRAY<SMALLINT>
"""
_ANCHOR_BATCH_SIZE = 512
# Well above the double-precision rounding error of a cosine or a coordinate.
_ROUNDING_TOLERANCE = 1e-7
# Offsets each of a bucket's lists so that they can all be searched as one sorted array.
_LIST_STRIDE = 4.0


@dataclass(frozen=True)
class Vectors:
    """Labelled integer vectors, one per matrix row."""

    vec_ids: np.ndarray
    labels: np.ndarray
    matrix: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table, dimension: int) -> "Vectors":
        matrix = as_matrix(rows["embedding"], dimension, np.int64)
        return cls(np.asarray(rows["vec_id"]), np.asarray(rows["label"]), matrix)

    @cached_property
    def lengths(self) -> np.ndarray:
        return np.linalg.norm(self.matrix.astype(np.float64), axis=1)

    @cached_property
    def directions(self) -> np.ndarray:
        return self.matrix / np.maximum(self.lengths, 1)[:, None]

    @cached_property
    def focus(self) -> np.ndarray:
        """Indices of each vector's largest-magnitude coordinates, which give the tightest ranges."""
        return np.argsort(-np.abs(self.matrix), axis=1, kind="stable")[
            :, :FOCUS_COORDINATES
        ]


@dataclass(frozen=True)
class Bucket:
    """Vectors of similar norm, with their row indices sorted by each coordinate (ascending)."""

    vectors: Vectors
    lists: np.ndarray

    @classmethod
    def read(cls, row: pa.StructScalar, dimension: int) -> "Bucket":
        names = ("vec_ids", "labels", "components", "lists")
        vec_ids, labels, components, lists = (
            np.asarray(row[name].values) for name in names
        )
        vectors = Vectors(vec_ids, labels, components.reshape(-1, dimension))
        return cls(vectors, lists.reshape(dimension, -1))

    def candidates(
        self, anchors: Vectors, thresholds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the anchors that may reach their threshold here, and a candidate mask for each."""
        norms = self.vectors.lengths
        norm_products = anchors.lengths * np.where(
            thresholds > 0, norms.max(), norms.min()
        )
        cosines = np.divide(
            thresholds,
            norm_products,
            out=np.where(thresholds > 0, 2.0, -1.0),
            where=norm_products > 0,
        )
        max_angles = np.arccos(np.clip(cosines - _ROUNDING_TOLERANCE, -1, 1))[:, None]

        # Triangle inequality: two vectors' angles to an axis differ by at most their mutual angle.
        axis_angles = np.arccos(
            np.clip(np.take_along_axis(anchors.directions, anchors.focus, 1), -1, 1)
        )
        starts = self._place(
            anchors.focus,
            np.cos(np.minimum(axis_angles + max_angles, np.pi)) - _ROUNDING_TOLERANCE,
        )
        ends = self._place(
            anchors.focus,
            np.cos(np.maximum(axis_angles - max_angles, 0)) + _ROUNDING_TOLERANCE,
        )
        active_anchors = np.flatnonzero(
            (cosines <= 1 + _ROUNDING_TOLERANCE) & (starts < ends).all(axis=1)
        )

        is_candidate = np.ones((len(active_anchors), len(norms)), bool)
        focus_ranges = (
            array[active_anchors].T for array in (anchors.focus, starts, ends)
        )
        for axis, start, end in zip(*focus_ranges, strict=True):
            positions = self._places[axis]
            is_candidate &= (positions >= start[:, None]) & (positions < end[:, None])
        return active_anchors, is_candidate

    def matches(
        self, anchors: Vectors, thresholds: np.ndarray, same_label: bool
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return anchor index, `vec_id` and exact score of non-self pairs meeting the threshold."""
        vectors, (active_anchors, mask) = self.vectors, self.candidates(
            anchors, thresholds
        )
        mask &= (anchors.labels[active_anchors, None] == vectors.labels) == same_label
        mask &= anchors.vec_ids[active_anchors, None] != vectors.vec_ids
        if np.count_nonzero(mask) > DENSE_FRACTION * mask.size:
            fits_float64 = anchors.lengths.max() * vectors.lengths.max() < 2**52
            dtype = np.float64 if fits_float64 else np.int64
            products = anchors.matrix[active_anchors].astype(
                dtype
            ) @ vectors.matrix.T.astype(dtype)
            active_idx, vector_idx = np.nonzero(
                mask & (products >= thresholds[active_anchors, None])
            )
            return (
                active_anchors[active_idx],
                vectors.vec_ids[vector_idx],
                products[active_idx, vector_idx].astype(np.int64),
            )
        active_idx, vector_idx = np.nonzero(mask)
        scores = compute_exact_scores(
            anchors.matrix, vectors.matrix, active_anchors[active_idx], vector_idx
        )
        is_match = scores >= thresholds[active_anchors[active_idx]]
        return (
            active_anchors[active_idx[is_match]],
            vectors.vec_ids[vector_idx[is_match]],
            scores[is_match],
        )

    def _place(self, axes: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Return the insertion point of each value in the sorted list for its axis."""
        flat_positions = np.searchsorted(
            self._sorted_values, _LIST_STRIDE * axes + values
        )
        return (flat_positions - axes * self.lists.shape[1]).astype(self.lists.dtype)

    @cached_property
    def _sorted_values(self) -> np.ndarray:
        values = np.take_along_axis(self.vectors.directions.T, self.lists, axis=1)
        return (values + _LIST_STRIDE * np.arange(len(values))[:, None]).ravel()

    @cached_property
    def _places(self) -> np.ndarray:
        return np.argsort(self.lists, axis=1, kind="stable").astype(self.lists.dtype)


def build_length_buckets(dimension: int, rows: pa.Table) -> pa.Table:
    """Split one shard's rows into `BUCKET_SCHEMA` buckets, numbered in descending order of norm."""
    rows = rows.sort_by([("length", "descending"), ("vec_id", "ascending")])
    buckets = []
    for bucket_number, bucket_slice in enumerate(
        _iter_bucket_slices(np.asarray(rows["length"]))
    ):
        vectors = Vectors.of(rows[bucket_slice], dimension)
        sorted_lists = np.argsort(vectors.directions.T, axis=1, kind="stable").astype(
            np.int16
        )
        key_fields = {"shard": rows["shard"][0].as_py(), "number": bucket_number}
        data_fields = {
            "vec_ids": vectors.vec_ids,
            "labels": vectors.labels,
            "components": vectors.matrix.ravel(),
        }
        buckets.append(key_fields | data_fields | {"lists": sorted_lists.ravel()})
    return pa.Table.from_pylist(buckets)


def _iter_bucket_slices(norms: np.ndarray) -> Iterator[slice]:
    """Yield slices that start small and double, so thresholds rise before the large buckets."""
    start = 0
    while start < len(norms):
        n_similar = np.count_nonzero(norms[start:] >= LENGTH_RATIO * norms[start])
        end = start + max(min(n_similar, start, MAX_BUCKET_ROWS), MIN_BUCKET_ROWS)
        yield slice(start, end)
        start = end


def scan_shard(
    dimension: int, k: int, same_label: bool, shard: pa.Table, anchors: pa.Table
) -> pa.Table:
    """Return the shard's top `k` `(query_id, vec_id, score)` rows for each of the anchors' `bands`.

    A band `(query_id, low, high)` is an inclusive score range.
    """
    buckets = [
        Bucket.read(row, dimension) for row in shard.sort_by("number").to_struct_array()
    ]
    results = []
    for batch in batch_slices(len(anchors), _ANCHOR_BATCH_SIZE):
        anchor_vectors = Vectors.of(anchors[batch], dimension)
        bands = anchors["bands"][batch]
        results.append(
            _top_k_in_bands(
                buckets, anchor_vectors, bands.combine_chunks(), k, same_label
            )
        )
    return pa.concat_tables(results)


def _top_k_in_bands(
    buckets: list[Bucket],
    anchors: Vectors,
    bands: pa.ListArray,
    k: int,
    same_label: bool,
) -> pa.Table:
    n_bands = list_lengths(bands)
    band_offsets = lengths_to_offsets(n_bands)[:-1]
    query_ids, lows, highs = (np.array(field) for field in bands.flatten().flatten())
    top_k = [np.zeros(0, np.int64)] * 3
    for bucket in buckets:
        thresholds = np.minimum.reduceat(lows, band_offsets)
        anchor_idx, *matches = bucket.matches(anchors, thresholds, same_label)
        band_idx = concat_ranges(band_offsets[anchor_idx], n_bands[anchor_idx])
        vec_ids, scores = (np.repeat(column, n_bands[anchor_idx]) for column in matches)
        in_band = (lows[band_idx] <= scores) & (scores <= highs[band_idx])
        column_pairs = zip(
            top_k, (band_idx[in_band], vec_ids[in_band], scores[in_band]), strict=True
        )
        top_k = [
            np.asarray(column)
            for column in top_k_pairs(*map(np.concatenate, column_pairs), k).columns
        ]
        # Once a band has `k` results, raise its lower bound to the k-th best score.
        starts, sizes = find_runs(top_k[0])
        kth_idx = starts[sizes == k] + k - 1
        lows[top_k[0][kth_idx]] = top_k[2][kth_idx]
    return pa.table(
        {"query_id": query_ids[top_k[0]], "vec_id": top_k[1], "score": top_k[2]}
    )
