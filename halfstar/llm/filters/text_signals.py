"""Language-agnostic features that distinguish prose from menus, all-caps text, noise and repetition."""

import string
from itertools import pairwise

import numpy as np
import pyarrow as pa

from halfstar.llm.support.arrays import element_row_indices, row_sums, run_start_mask
from halfstar.llm.support.words import Words, shingle_sets

# Pseudo-count added to the denominator of word ratios, to smooth them for very short texts.
PRIOR_WORDS = 4

_CHAR_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".?",
    ",;:",
    "!",
    "#$%&*+/<=>@\\^_`{|}~",
)
_CHAR_CLASS_MASKS = np.array(
    [[chr(byte) in chars for byte in range(256)] for chars in _CHAR_CLASSES]
)


def compute_text_signals(texts: pa.Array) -> np.ndarray:
    """Return one feature row per full text: ratios in [0, 1], followed by their square roots."""
    words = Words.of(texts)
    n_words = words.counts
    hashes = words.hashes()
    lengths = words.ends - words.starts

    byte_ratios = np.zeros((len(texts), len(_CHAR_CLASSES)))
    for row, (start, end) in enumerate(pairwise(words.offsets.tolist())):
        byte_ratios[row] = (
            _CHAR_CLASS_MASKS
            @ np.bincount(words.data[start:end], minlength=256)
            / (end - start)
        )

    text_ids = element_row_indices(n_words)
    last_byte = words.data[words.ends - 1]
    last_byte_counts = np.bincount(
        256 * text_ids + last_byte, minlength=256 * len(texts)
    ).reshape(-1, 256)
    counts = [
        last_byte_counts @ _CHAR_CLASS_MASKS.T,
        row_sums(lengths <= 3, n_words),
        row_sums(lengths > 15, n_words),
        row_sums(~run_start_mask(text_ids, hashes), n_words),
        *(_count_repeated_ngrams(hashes, n_words, ngram_size) for ngram_size in (1, 4)),
    ]
    ratios = np.hstack(
        [byte_ratios, np.column_stack(counts) / (n_words[:, None] + PRIOR_WORDS)]
    )
    return np.hstack([ratios, np.sqrt(ratios)]).astype(np.float32)


def _count_repeated_ngrams(
    hashes: np.ndarray, n_words: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Count the word n-grams in each text that duplicate an earlier one."""
    return np.maximum(
        n_words - ngram_size + 1 - shingle_sets(hashes, n_words, ngram_size)[1], 0
    )
