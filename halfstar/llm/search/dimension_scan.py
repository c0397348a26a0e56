"""Scan the probed inverted lists of one shard, one block of dimensions at a time.

After a random rotation, the fraction of a squared distance contributed by the first `d` of `D`
dimensions follows a Beta(d/2, (D - d)/2) distribution. A candidate is pruned as soon as its partial
distance rejects the hypothesis that it is close enough to enter the query's top `k`
(Gao and Long, "High-Dimensional Approximate Nearest Neighbor Search", SIGMOD 2023).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from halfstar.llm.search.vectors import top_k_pairs
from halfstar.llm.support.arrays import (
    as_matrix,
    flatten_list_array,
    element_row_indices,
    batch_slices,
)

# Well above the float32 rounding error of a squared distance between unit vectors.
_ROUNDING_TOLERANCE = 1e-4
_QUERY_BATCH_SIZE = 256
_VECTOR_BATCH_SIZE = 256
_MAX_BATCH_ELEMENTS = 2**20


@dataclass(frozen=True)
class Space:
    """A randomly rotated vector space, stored and scanned in blocks of `block_width` dimensions."""

    rotation: np.ndarray
    block_width: int

    @classmethod
    def random(cls, dimension: int, block_width: int, seed: int) -> "Space":
        gaussian = np.random.default_rng(seed).standard_normal((dimension, dimension))
        q, r = np.linalg.qr(gaussian)
        return cls((q * np.sign(np.diag(r))).astype(np.float32), block_width)

    @property
    def dimension(self) -> int:
        return len(self.rotation)

    @property
    def blocks(self) -> dict[str, slice]:
        """Mapping from each block's index column name to its slice of dimensions."""
        return {
            f"from_{block.start}": block
            for block in batch_slices(self.dimension, self.block_width)
        }

    def place(self, vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the rotated unit vectors and their original L2 norms."""
        matrix = as_matrix(vectors, self.dimension)
        norms = np.maximum(
            np.linalg.norm(matrix, axis=1), np.finfo(np.float64).tiny ** 0.5
        )
        return (matrix / norms[:, None]).astype(np.float32) @ self.rotation, norms

    def critical_shares(self, significance: float) -> np.ndarray:
        """Estimate each block's `1 - significance` quantile of the cumulative distance fraction."""
        alphas = [
            self.rotation[:, block].shape[1] / 2 for block in self.blocks.values()
        ]
        n_samples = int(200 / significance)
        shares = np.random.default_rng(0).dirichlet(alphas, n_samples).cumsum(axis=1)
        return np.quantile(shares, 1 - significance, axis=0).astype(np.float32)


def scan_lists(
    space: Space, shares: np.ndarray, k: int, rows: pa.Table, queries: pa.Table
) -> pa.Table:
    """Return each query's top `k` rows from the lists in its `probes`, excluding self-matches."""
    # Pruning depends on scan order, so sort rather than rely on nondeterministic shuffle order.
    rows = rows.sort_by("vec_id")
    batches = (
        queries[row_slice]
        for row_slice in batch_slices(len(queries), _QUERY_BATCH_SIZE)
    )
    return pa.concat_tables(_scan(space, shares, k, rows, batch) for batch in batches)


def _scan(
    space: Space, shares: np.ndarray, k: int, rows: pa.Table, queries: pa.Table
) -> pa.Table:
    unit_queries, query_norms = space.place(queries["embedding"])
    query_blocks = [
        np.ascontiguousarray(unit_queries[:, block]) for block in space.blocks.values()
    ]
    vector_blocks = [
        as_matrix(rows[name], block.shape[1], np.float32)
        for name, block in zip(space.blocks, query_blocks, strict=True)
    ]
    list_ids = np.asarray(rows["list_id"])
    vector_norms = np.asarray(rows["length"])
    query_ids = np.asarray(queries["vec_id"])
    vec_ids = np.asarray(rows["vec_id"])
    probes, n_probes = flatten_list_array(queries["probes"])
    probe_query_idx = element_row_indices(n_probes)

    # Lower bounds on each query's running top-k scores, with the minimum in the first column.
    top_k_bounds = np.full((len(queries), k), -np.inf)
    candidates = [(probe_query_idx[:0], probe_query_idx[:0], np.zeros(0))]
    for list_id in np.intersect1d(list_ids, probes):
        query_rows, list_rows = probe_query_idx[probes == list_id], np.flatnonzero(
            list_ids == list_id
        )
        for row_slice in batch_slices(len(list_rows), _VECTOR_BATCH_SIZE):
            vector_rows = list_rows[row_slice]
            norm_products = np.outer(query_norms[query_rows], vector_norms[vector_rows])
            radius = (2 - 2 * top_k_bounds[query_rows, :1] / norm_products).astype(
                np.float32
            )
            radius[query_ids[query_rows, None] == vec_ids[vector_rows]] = -np.inf
            query_idx, vector_idx, distance = prune_candidate_pairs(
                [block[query_rows] for block in query_blocks],
                [block[vector_rows] for block in vector_blocks],
                radius,
                shares,
            )
            cosine = 1 - distance / 2
            lower_bounds = np.full(norm_products.shape, -np.inf)
            lower_bounds[query_idx, vector_idx] = (
                cosine - _ROUNDING_TOLERANCE
            ) * norm_products[query_idx, vector_idx]
            top_k_bounds[query_rows] = np.partition(
                np.hstack([top_k_bounds[query_rows], lower_bounds]), -k
            )[:, -k:]
            upper_bounds = (cosine + _ROUNDING_TOLERANCE) * norm_products[
                query_idx, vector_idx
            ]
            is_candidate = upper_bounds >= top_k_bounds[query_rows[query_idx], 0]
            candidates.append(
                (
                    query_rows[query_idx[is_candidate]],
                    vector_rows[vector_idx[is_candidate]],
                    upper_bounds[is_candidate],
                )
            )

    query_idx, vector_idx, upper_bounds = map(
        np.concatenate, zip(*candidates, strict=True)
    )
    is_candidate = upper_bounds >= top_k_bounds[query_idx, 0]
    return rescore_pairs(
        queries,
        rows,
        query_idx[is_candidate],
        vector_idx[is_candidate],
        space.dimension,
        k,
    )


def prune_candidate_pairs(
    query_blocks: list[np.ndarray],
    vector_blocks: list[np.ndarray],
    radius: np.ndarray,
    shares: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query indices, vector indices and squared distances of pairs that are not pruned.

    `radius` holds each pair's squared distance threshold. Pairs are tested after every block, and
    later blocks are read only for the pairs that remain.
    """
    query_block = query_blocks[0]
    vector_block = vector_blocks[0]
    partial_distance = (
        (query_block**2).sum(axis=1)[:, None]
        + (vector_block**2).sum(axis=1)
        - 2 * query_block @ vector_block.T
    )
    query_idx, vector_idx = np.nonzero(
        partial_distance <= shares[0] * radius + _ROUNDING_TOLERANCE
    )
    distance, radius = (
        partial_distance[query_idx, vector_idx],
        radius[query_idx, vector_idx],
    )
    for query_block, vector_block, share in zip(
        query_blocks[1:], vector_blocks[1:], shares[1:], strict=True
    ):
        diffs = query_block.take(query_idx, axis=0)
        diffs -= vector_block.take(vector_idx, axis=0)
        distance = distance + np.einsum("ij,ij->i", diffs, diffs)
        keep_idx = np.flatnonzero(distance <= share * radius + _ROUNDING_TOLERANCE)
        query_idx, vector_idx, distance, radius = (
            arr[keep_idx] for arr in (query_idx, vector_idx, distance, radius)
        )
    return query_idx, vector_idx, distance


def rescore_pairs(
    queries: pa.Table,
    rows: pa.Table,
    query_idx: np.ndarray,
    vector_idx: np.ndarray,
    dimension: int,
    k: int,
) -> pa.Table:
    """Return each query's top `k` pairs by the float64 inner product of the original vectors.

    Products are summed sequentially in component order, so that identical vectors tie exactly.
    """
    query_matrix, vector_matrix = (
        as_matrix(table["embedding"], dimension) for table in (queries, rows)
    )
    scores = np.zeros(len(query_idx))
    for pair_slice in batch_slices(
        len(query_idx), _MAX_BATCH_ELEMENTS // dimension + 1
    ):
        scores[pair_slice] = np.cumsum(
            query_matrix[query_idx[pair_slice]] * vector_matrix[vector_idx[pair_slice]],
            axis=1,
        )[:, -1]
    query_ids = np.asarray(queries["vec_id"])
    vec_ids = np.asarray(rows["vec_id"])
    return top_k_pairs(query_ids[query_idx], vec_ids[vector_idx], scores, k)
