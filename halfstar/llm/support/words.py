"""Vectorized word splitting, and 64-bit hashing of words and n-grams."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm.support.arrays import (
    flatten_strings,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    run_start_mask,
    mix64,
)

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
LOWERCASE_TABLE = bytes(range(256)).lower()

_BYTES_PER_WORD = 5
_STRIDE = 8
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def word_count(text: Column | str = "text") -> Column:
    """Count the words in `text`, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )


def estimate_total_words(docs: DataFrame) -> float:
    """Estimate the total word count of `text` from its byte length. Only for sizing partitions."""
    return (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / _BYTES_PER_WORD


@dataclass(frozen=True)
class Words:
    """Word boundaries for texts concatenated in `data` at `offsets`, each followed by `PADDING`.

    Word `i` is `data[starts[i]:ends[i]]`, and `counts` holds the word count of each text.
    """

    # Separates adjacent texts, and keeps eight-byte reads of any word in bounds.
    PADDING = b" " * _STRIDE

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation: bytes | None = None) -> "Words":
        """Map the bytes of `texts` through `translation` and split them. Nulls have no words."""
        data, offsets = flatten_strings(texts, cls.PADDING)
        if translation:
            data = np.frombuffer(data.tobytes().translate(translation), np.uint8)
        is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
        boundaries = np.flatnonzero(np.diff(is_space, prepend=True))
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        return cls(
            data, offsets, starts, ends, np.diff(np.searchsorted(starts, offsets))
        )

    def hashes(self) -> np.ndarray:
        """Return the hash of each word."""
        return self.span_hashes(self.starts, self.ends)

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the hash of each byte span. Spans must be non-empty."""
        if not len(starts):
            return np.zeros(0, np.uint64)
        blocks = np.ndarray(
            len(self.data) - _STRIDE + 1, "<u8", self.data, strides=(1,)
        )

        def hash_blocks(block_starts: np.ndarray, span_ends: np.ndarray) -> np.ndarray:
            remaining = (span_ends - block_starts).view(np.uint64)
            within_span = blocks[block_starts] << 8 * (
                _STRIDE - np.minimum(remaining, _STRIDE)
            )
            return mix64(within_span + remaining * _HASH_MULTIPLIER)

        hashes = hash_blocks(starts, ends)
        long_spans = np.flatnonzero(ends - starts > _STRIDE)
        n_extra = (ends[long_spans] - starts[long_spans] - 1) // _STRIDE
        extra_starts = np.repeat(starts[long_spans], n_extra) + _STRIDE * concat_ranges(
            1, n_extra
        )
        hashes[long_spans] += row_sums(
            hash_blocks(extra_starts, np.repeat(ends[long_spans], n_extra)), n_extra
        )
        return hashes


def doubling_widths(width: int) -> list[int]:
    """Return the powers of two below `width`, followed by `width`."""
    return [2**power for power in range((width - 1).bit_length())] + [width]


def iter_ngram_hashes(hashes: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """For each n in `doubling_widths`, yield the hash of the n-gram starting at each word.

    N-grams can cross text boundaries, so callers must select the valid start positions.
    """
    yield hashes
    for prev_width, next_width in pairwise(doubling_widths(width)):
        hashes = mix64(
            hashes * _HASH_MULTIPLIER + np.roll(hashes, prev_width - next_width)
        )
        yield hashes


def shingle_sets(
    hashes: np.ndarray, counts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct hashes of each text's `width`-word shingles, and their counts.

    A text shorter than `width` yields one shingle of all its words; one with no words yields none.
    """
    padded_counts = np.where(counts > 0, np.maximum(counts, width), 0)
    text_starts = lengths_to_offsets(padded_counts)[:-1]
    padded = np.zeros(padded_counts.sum(), np.uint64)
    padded[concat_ranges(text_starts, counts)] = hashes
    *_, ngram_hashes = iter_ngram_hashes(padded, width)
    n_shingles = np.maximum(padded_counts - width + 1, 0)
    shingles = ngram_hashes[concat_ranges(text_starts, n_shingles)]
    offsets = lengths_to_offsets(n_shingles)

    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = run_start_mask(shingles)
    is_first[offsets[:-1][n_shingles > 0]] = True
    return shingles[is_first], row_sums(is_first, n_shingles)
