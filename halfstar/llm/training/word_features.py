"""Compute the CRC-32 of every word n-gram in a batch of texts without building n-gram strings.

The distinct words of a batch form an Aho-Corasick dictionary. Each entry is wrapped in delimiters
so that it matches only whole words, and has the word's checksum and length as its payload. A single
scan then emits the payloads in text order. CRC-32 is linear in its input bytes, so an n-gram's
checksum can be derived from the payloads of its words.
"""

import zlib
from collections.abc import Iterator
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa

from halfstar.llm.support.arrays import (
    lengths_to_offsets,
    concat_ranges,
    to_binary_array,
)
from halfstar.llm.support.words import Words

# Longer words rarely repeat and would cost a trie node per byte, so they are checksummed directly.
MAX_ENTRY_LENGTH = 128

# Lowercase A-Z and map every non-alphanumeric ASCII byte to a delimiter.
_NORMALISATION_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()
_BYTE_SHIFTS = np.arange(0, 32, 8, dtype=np.uint32)


def compute_ngram_checksums(
    texts: pa.Array, widths: range
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the n-gram checksums for all `widths`, plus each text's n-gram and word counts."""
    words = Words.of(texts, _NORMALISATION_TABLE)
    ngram_counts = {width: np.maximum(words.counts - width + 1, 0) for width in widths}
    n_features = sum(ngram_counts.values())
    checksums = np.zeros(n_features.sum(), np.uint32)
    write_offsets = lengths_to_offsets(n_features)[:-1]
    word_offsets = lengths_to_offsets(words.counts)[:-1]
    for width, ngram_checksums in zip(
        range(1, widths.stop),
        iter_ngram_checksums(*compute_word_payloads(words)),
        strict=False,
    ):
        if width in widths:
            checksums[concat_ranges(write_offsets, ngram_counts[width])] = (
                ngram_checksums[concat_ranges(word_offsets, ngram_counts[width])]
            )
            write_offsets += ngram_counts[width]
    return checksums, n_features, words.counts


def compute_word_payloads(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the checksum and byte length of each word."""
    in_dictionary = words.ends - words.starts <= MAX_ENTRY_LENGTH
    payloads = np.zeros(len(in_dictionary), np.uint64)
    if in_dictionary.any():
        # The automaton operates on strings, so decode as Latin-1 to get one character per byte.
        matches = _build_automaton(words, in_dictionary).iter(
            " " + str(words.data, "latin-1")
        )
        payloads[in_dictionary] = np.fromiter(map(itemgetter(1), matches), np.uint64)
    for i in np.flatnonzero(~in_dictionary):
        payloads[i] = _pack_payload(
            words.data[words.starts[i] : words.ends[i]].tobytes()
        )
    return payloads.astype(np.uint32), payloads >> 32


def iter_ngram_checksums(
    checksums: np.ndarray, lengths: np.ndarray
) -> Iterator[np.ndarray]:
    """For n = 1, 2, 3, ..., yield the checksums of the space-joined n-grams starting at each word.

    N-grams can cross text boundaries, so callers must select the valid start positions.
    """
    yield checksums
    ngram_checksums = checksums
    space_prefixed = (
        _shift_checksums(np.full_like(checksums, zlib.crc32(b" ")), lengths) ^ checksums
    )
    while True:
        space_prefixed = np.roll(space_prefixed, -1)
        lengths = np.roll(lengths, -1)
        ngram_checksums = (
            _shift_checksums(ngram_checksums, lengths + 1) ^ space_prefixed
        )
        yield ngram_checksums


def _build_automaton(words: Words, in_dictionary: np.ndarray) -> ahocorasick.Automaton:
    words_and_gaps = to_binary_array(
        words.data, np.column_stack([words.starts, words.ends]).ravel()
    )
    automaton = ahocorasick.Automaton()
    for word in (
        words_and_gaps.take(2 * np.flatnonzero(in_dictionary)).unique().to_numpy(False)
    ):
        automaton.add_word(f" {word.decode('latin-1')} ", _pack_payload(word))
    automaton.make_automaton()
    return automaton


def _pack_payload(word: bytes) -> int:
    return len(word) << 32 | zlib.crc32(word)


def _shift_checksums(checksums: np.ndarray, n_bytes: np.ndarray) -> np.ndarray:
    """Return each checksum's contribution to the CRC after `n_bytes` more bytes are appended.

    The shift is linear, so it can be represented by one lookup table for each of the checksum's
    four bytes. Applying the table to itself doubles the shift distance.
    """
    byte_values = np.arange(256, dtype=np.uint32) << _BYTE_SHIFTS[:, None]
    one_byte_shift = [
        zlib.crc32(b"\0", value) ^ zlib.crc32(b"\0")
        for value in byte_values.ravel().tolist()
    ]
    table = np.array(one_byte_shift, np.uint32).reshape(byte_values.shape)

    def apply_table(values: np.ndarray) -> np.ndarray:
        byte_tables = zip(table, _BYTE_SHIFTS, strict=True)
        return np.bitwise_xor.reduce(
            [byte_table[values >> shift & 0xFF] for byte_table, shift in byte_tables]
        )

    shifted = checksums.copy()
    for bit in range(int(n_bytes.max(initial=0)).bit_length()):
        indices = np.flatnonzero(n_bytes >> bit & 1)
        shifted[indices], table = apply_table(shifted[indices]), apply_table(table)
    return shifted
