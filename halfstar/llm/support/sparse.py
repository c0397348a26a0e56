"""Sparse matrices that store only their non-zero entries."""

from dataclasses import dataclass

import numpy as np

from halfstar.llm.support.arrays import lengths_to_offsets


@dataclass(frozen=True)
class SparseRows:
    """A CSR-style matrix: entry `columns` and `values` in row order, plus each row's entry count."""

    columns: np.ndarray
    values: np.ndarray
    lengths: np.ndarray

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Return the inner product of each row with `vector`."""
        products = np.zeros(len(self.lengths))
        is_nonempty = self.lengths > 0
        starts = lengths_to_offsets(self.lengths)[:-1][is_nonempty]
        products[is_nonempty] = np.add.reduceat(
            vector.take(self.columns) * self.values, starts
        )
        return products

    def weighted_sum(self, row_weights: np.ndarray, n_columns: int) -> np.ndarray:
        """Return the weighted sum of the rows as a dense vector of length `n_columns`."""
        return np.bincount(
            self.columns, np.repeat(row_weights, self.lengths) * self.values, n_columns
        )
