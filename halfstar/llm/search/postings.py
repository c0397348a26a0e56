"""Score-at-a-time search of one impact-ordered index shard (Anh and Moffat, SIGIR 2006).

Non-zero vector components are stored as postings, with one segment per dimension and quantised
value. A query processes segments in descending order of impact (that value times the query's
weight) and adds each impact to the accumulators of the segment's postings.

Impacts are rounded up, and a vector has at most one posting per dimension, so a score is bounded by
its accumulator plus the largest unread impact of every dimension. The scan terminates early only
when this upper bound puts all but a few vectors below `k` exactly computed scores.
"""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from halfstar.llm.search.vectors import ROUNDING, top_k_pairs
from halfstar.llm.support.arrays import (
    as_matrix,
    flatten_list_array,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    to_list_array,
)

# Number of leading bits shared by all components in a segment.
IMPACT_BITS = 4
# Rescoring this fraction of a shard costs about as much as reading on to the next pruning check.
RESCORE_FRACTION = 1 / 16

SHARD_SCHEMA = """
    shard BIGINT, longest DOUBLE, vec_ids ARRAY<BIGINT>, components ARRAY<BIGINT>,
    segments ARRAY<STRUCT<dimension: BIGINT, low: BIGINT, high: BIGINT, postings: ARRAY<INT>>>
"""


@dataclass(frozen=True)
class Shard:
    """The full vectors, plus each segment's dimension, value range and number of `postings`."""

    vec_ids: np.ndarray
    vectors: np.ndarray
    dimensions: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    sizes: np.ndarray
    postings: np.ndarray

    @classmethod
    def read(cls, row: pa.Table, dimension: int) -> "Shard":
        vectors = flatten_list_array(row["components"])[0].reshape(-1, dimension)
        *segment_metadata, posting_lists = (
            row["segments"].combine_chunks().flatten().flatten()
        )
        postings, sizes = flatten_list_array(posting_lists)
        segments = (*map(np.asarray, segment_metadata), sizes, postings.astype(np.intp))
        return cls(flatten_list_array(row["vec_ids"])[0], vectors, *segments)

    def possible_members(
        self, query: np.ndarray, k: int, threshold: float = -math.inf
    ) -> tuple[np.ndarray, int]:
        """Return the top-`k` candidates that may reach `threshold`, and the postings-read count."""
        n_vectors = len(self.vectors)
        if n_vectors <= k or not len(self.sizes):
            return np.arange(n_vectors), 0
        weights = query[self.dimensions].astype(np.float64)
        impacts = np.maximum(weights * self.lows, weights * self.highs)
        # Impacts with the same bit length form one level; pruning is checked between levels.
        levels = np.frexp(impacts)[1]
        tolerance = ROUNDING * self._most_from(np.abs(impacts))

        accumulators, n_read = np.zeros(n_vectors), 0
        while True:
            remaining_bound = (
                self._most_from(np.maximum(impacts, 0) * (levels > 0)) + tolerance
            )
            is_candidate = accumulators >= threshold - remaining_bound
            level = levels.max()
            if not level or np.count_nonzero(is_candidate) <= max(
                k, RESCORE_FRACTION * n_vectors
            ):
                return np.flatnonzero(is_candidate), n_read

            segments = np.flatnonzero(levels == level)
            sizes, levels[segments] = self.sizes[segments], 0
            postings = self.postings.take(concat_ranges(self._starts[segments], sizes))
            accumulators += np.bincount(
                postings, np.repeat(impacts[segments], sizes), n_vectors
            )
            n_read += len(postings)
            top_k_idx = np.argpartition(accumulators, -k)[-k:]
            threshold = max(threshold, (self.vectors[top_k_idx] @ query).min())

    def _most_from(self, impacts: np.ndarray) -> float:
        """Return an upper bound on any vector's score, given non-negative segment impacts."""
        return np.maximum.reduceat(impacts, self._first_of_dimension).sum()

    @cached_property
    def _first_of_dimension(self) -> np.ndarray:
        return find_runs(self.dimensions)[0]

    @cached_property
    def _starts(self) -> np.ndarray:
        return lengths_to_offsets(self.sizes)


def build_inverted_shard(dimension: int, rows: pa.Table) -> pa.Table:
    """Index one shard's `(shard, vec_id, embedding, length)` rows as one `SHARD_SCHEMA` row."""
    rows = rows.sort_by("vec_id")
    matrix = as_matrix(rows["embedding"], dimension, np.int64)
    vector_idx, dim_idx = np.nonzero(matrix)
    order = np.lexsort((matrix[vector_idx, dim_idx], dim_idx))
    vector_idx = vector_idx[order]
    dim_idx = dim_idx[order]
    components = matrix[vector_idx, dim_idx]
    bin_widths = 2 ** np.maximum(
        np.frexp(components)[1].astype(np.int64) - IMPACT_BITS, 0
    )

    starts, sizes = find_runs(dim_idx, components - np.fmod(components, bin_widths))
    postings = to_list_array(vector_idx.astype(np.int32), sizes)
    segments = pa.StructArray.from_arrays(
        [dim_idx[starts], components[starts], components[starts + sizes - 1], postings],
        ["dimension", "low", "high", "postings"],
    )
    vec_ids = np.asarray(rows["vec_id"])
    arrays = {"vec_ids": vec_ids, "components": matrix.ravel(), "segments": segments}
    list_columns = {
        name: to_list_array(values, np.array([len(values)]))
        for name, values in arrays.items()
    }
    return pa.table(
        {"shard": rows["shard"][:1], "longest": [np.max(rows["length"])]} | list_columns
    )


def scan_shard(dimension: int, k: int, row: pa.Table, queries: pa.Table) -> pa.Table:
    """Return each query's top `k` `(query_id, vec_id, score)`; rows below `floor` may be pruned."""
    shard = Shard.read(row, dimension)
    query_matrix = as_matrix(queries["embedding"], dimension, np.int64)
    thresholds = (
        -math.inf if value is None else value for value in queries["floor"].to_pylist()
    )
    results = []
    for query_id, query, threshold in zip(
        queries["vec_id"].to_pylist(), query_matrix, thresholds, strict=True
    ):
        # Search for one extra result, because the query may match itself.
        candidates, _ = shard.possible_members(query, k + 1, threshold)
        neighbours = candidates[shard.vec_ids[candidates] != query_id]
        scores = shard.vectors[neighbours] @ query
        results.append(
            top_k_pairs(
                np.full(len(neighbours), query_id), shard.vec_ids[neighbours], scores, k
            )
        )
    return pa.concat_tables(results).combine_chunks()
