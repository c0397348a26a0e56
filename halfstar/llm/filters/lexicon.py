"""Approximate corpus word frequencies, stored in a fixed-size count-min sketch."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from halfstar.llm.support.arrays import lengths_to_offsets
from halfstar.llm.support.words import Words

N_COUNTERS = 2**20

_PUNCTUATION_TO_SPACE = bytes.maketrans(b",.:;?", b"     ")


@dataclass(frozen=True)
class Lexicon:
    """Count-min sketch in which each word increments two `counters`.

    The smaller of the two is an upper bound on the word's true count.
    """

    counters: np.ndarray

    def sightings(self, phrases: pa.Array) -> np.ndarray:
        """Return the estimated count of each phrase's rarest word, or 0 if it has no words."""
        indices, n_words = _compute_counter_indices(phrases)
        word_counts = self.counters[indices].min(axis=0)
        min_counts = np.zeros(len(phrases))
        min_counts[n_words > 0] = np.minimum.reduceat(
            word_counts, lengths_to_offsets(n_words)[:-1][n_words > 0]
        )
        return min_counts


def count_words(texts: pa.Array) -> np.ndarray:
    """Return sketch counters that can be summed across batches. Ignores case and sentence punctuation."""
    return np.bincount(
        _compute_counter_indices(pc.utf8_lower(texts))[0].ravel(), minlength=N_COUNTERS
    )


def _compute_counter_indices(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = Words.of(texts, _PUNCTUATION_TO_SPACE)
    hashes = words.hashes()
    return (np.array([hashes, hashes >> 32]) % N_COUNTERS).view(np.int64), words.counts
