"""Character-level 4-gram language model with Witten-Bell smoothing, trained on the corpus's words."""

from dataclasses import dataclass
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from halfstar.llm.support.arrays import flatten_strings, lengths_to_offsets
from halfstar.llm.support.batches import sum_over_batches

NGRAM_ORDER = 4
# Symbol IDs 1 to 26 are the letters a to z, case-insensitive.
BOUNDARY, NON_ASCII = 0, 27
N_SYMBOLS = NON_ASCII + 1
N_CONTEXTS = N_SYMBOLS ** (NGRAM_ORDER - 1)


def symbol_of(character: str) -> int:
    """Return the symbol ID of a character. ASCII non-letters map to the word boundary."""
    return (
        ascii_lowercase.find(character.lower()) + 1
        if character.isascii()
        else NON_ASCII
    )


@dataclass(frozen=True)
class CharacterModel:
    """Character n-gram model stored as a flat table of negative log-probabilities.

    `costs[context * N_SYMBOLS + symbol]` is `-log P(symbol | context)`. A context encodes the word's
    preceding symbols as a base-`N_SYMBOLS` integer, and is 0 at the start of a word.
    """

    costs: np.ndarray

    @classmethod
    def learn(cls, docs: DataFrame) -> "CharacterModel":
        """Train on the full `text` column. Each task emits only a fixed-size count table."""
        return cls.from_counts(
            sum_over_batches(docs.select("text"), count_grams, N_CONTEXTS * N_SYMBOLS)
        )

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "CharacterModel":
        counts = counts.reshape((N_SYMBOLS,) * NGRAM_ORDER)
        probs = np.full(N_SYMBOLS, 1 / N_SYMBOLS)
        for n_marginalised in reversed(range(NGRAM_ORDER)):
            ngram_counts = counts.sum(axis=tuple(range(n_marginalised)))
            n_distinct = np.maximum((ngram_counts > 0).sum(axis=-1, keepdims=True), 1)
            probs = (ngram_counts + n_distinct * probs) / (
                ngram_counts.sum(axis=-1, keepdims=True) + n_distinct
            )
        return cls(-np.log(probs).astype(np.float32).ravel())

    def total_costs(self, texts: pa.Array) -> np.ndarray:
        """Return the negative log-likelihood of each text. `texts` must not contain nulls."""
        starts = lengths_to_offsets(np.asarray(pc.utf8_length(texts)) + 1)[:-1]
        ngrams = _encode_ngrams(texts)
        return np.add.reduceat(
            self.costs[ngrams] * (ngrams != BOUNDARY), starts, dtype=np.float64
        )


def count_grams(texts: pa.Array) -> np.ndarray:
    """Count the occurrences of each (context, symbol) pair."""
    counts = np.bincount(_encode_ngrams(texts), minlength=N_CONTEXTS * N_SYMBOLS)
    # Ignore consecutive boundaries, which do not form a word.
    counts[BOUNDARY] = 0
    return counts


def _encode_ngrams(texts: pa.Array) -> np.ndarray:
    """Encode each character, and the end of each text, as an n-gram ID (context plus symbol)."""
    data, _ = flatten_strings(texts, b" ")
    byte_to_symbol = bytes(symbol_of(chr(byte)) for byte in range(256))
    # Drop UTF-8 continuation bytes so that a multi-byte character is counted once.
    symbol_bytes = data.tobytes().translate(
        byte_to_symbol, delete=bytes(range(0x80, 0xC0))
    )
    symbols = np.frombuffer(symbol_bytes, np.uint8)
    ngrams = symbols.astype(np.int32)
    prev_symbols = np.roll(symbols, 1)
    for lag in range(1, NGRAM_ORDER):
        ngrams += prev_symbols * np.int32(N_SYMBOLS**lag)
        prev_symbols = np.roll(symbols, lag + 1) * (prev_symbols != BOUNDARY)
    return ngrams
