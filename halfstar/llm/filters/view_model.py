"""Logistic regression on one `View`, fitted on a sample and refined on the remaining documents."""

from dataclasses import dataclass, replace

import numpy as np

from halfstar.llm.filters.views import N_HASH_BUCKETS, View
from halfstar.llm.support import logistic, sparse_logistic
from halfstar.llm.support.arrays import lengths_to_offsets, batch_slices
from halfstar.llm.support.sparse import SparseRows

CALIBRATION_PENALTY = 1.0
_ROW_BATCH_SIZE = 1024


@dataclass(frozen=True)
class ViewModel:
    """Weights for dense features (`of_numbers`, intercept first) and hash buckets (`of_slots`)."""

    of_numbers: np.ndarray
    of_slots: np.ndarray
    penalty: float

    @classmethod
    def fit(
        cls, view: View, labels: np.ndarray, penalty: float, prior: list[float]
    ) -> "ViewModel":
        """Fit the model in two stages.

        The dense features are few and correlated, so they are fitted exactly first. The hashed
        features are then fitted with the dense log-odds as an additional feature.
        """
        dense_weights, sparse_features = (
            logistic.fit(view.numbers, labels, penalty, prior),
            view.slots,
        )
        is_used = np.zeros(N_HASH_BUCKETS, bool)
        is_used[sparse_features.columns] = True
        bucket_to_column = np.cumsum(is_used, dtype=np.int32)
        offsets = lengths_to_offsets(sparse_features.lengths)

        def build_block(row_slice: slice) -> SparseRows:
            """Build sparse rows with the dense log-odds in column 0, then the used buckets."""
            starts = lengths_to_offsets(sparse_features.lengths[row_slice])
            entry_slice = slice(
                offsets[row_slice.start], offsets[row_slice.start] + starts[-1]
            )
            return SparseRows(
                np.insert(
                    bucket_to_column[sparse_features.columns[entry_slice]],
                    starts[:-1],
                    0,
                ),
                np.insert(
                    sparse_features.values[entry_slice],
                    starts[:-1],
                    view.numbers[row_slice] @ dense_weights,
                ),
                sparse_features.lengths[row_slice] + 1,
            )

        blocks = list(map(build_block, batch_slices(len(labels), _ROW_BATCH_SIZE)))
        sample_weights = np.ones(len(labels))
        weights = sparse_logistic.fit(
            blocks, is_used.sum() + 1, labels, sample_weights, penalty
        )
        dense_weights, sparse_weights = weights[1] * dense_weights, np.zeros(
            N_HASH_BUCKETS, np.float32
        )
        dense_weights[0] += weights[0]
        sparse_weights[is_used] = weights[2:]
        return cls(dense_weights, sparse_weights, penalty)

    def log_odds(self, view: View) -> np.ndarray:
        return view.numbers @ self.of_numbers + view.slots.times(self.of_slots)

    def calibrated(self, view: View, labels: np.ndarray) -> "ViewModel":
        """Return a copy of the model calibrated to `labels` with Platt scaling."""
        log_odds = logistic.with_intercept(self.log_odds(view))
        intercept, slope = logistic.fit(log_odds, labels, CALIBRATION_PENALTY, (0, 1))
        dense_weights = slope * self.of_numbers
        dense_weights[0] += intercept
        return replace(
            self, of_numbers=dense_weights, of_slots=float(slope) * self.of_slots
        )

    def evidence(
        self, view: View, labels: np.ndarray, sample_weights: np.ndarray | int = 1
    ) -> np.ndarray:
        """Return the log-likelihood gradient and a curvature bound for each hash bucket.

        Both are additive over rows. The curvature uses the Jaakkola-Jordan bound, with each row's
        bound split across its buckets. It holds globally, so all bucket weights can be updated
        simultaneously without overshooting.
        """
        log_odds = self.log_odds(view)
        abs_log_odds = np.maximum(np.abs(log_odds), 1e-6)
        curvatures = (
            np.tanh(abs_log_odds / 2) / (2 * abs_log_odds) * np.sqrt(view.slots.lengths)
        )
        row_stats = (labels - logistic.sigmoid(log_odds), curvatures)
        return np.array(
            [
                view.slots.weighted_sum(sample_weights * stat, N_HASH_BUCKETS)
                for stat in row_stats
            ]
        )

    def improved(self, gradient_stats: np.ndarray) -> "ViewModel":
        """Return a copy of the model after one update step on the hashed feature weights.

        This learns weights for the words and hosts that a labelled sample is too small to cover.
        """
        gradient, curvature = gradient_stats
        step = (gradient - self.penalty * self.of_slots) / (curvature + self.penalty)
        return replace(self, of_slots=self.of_slots + step.astype(np.float32))
