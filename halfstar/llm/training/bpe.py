"""Byte-pair encoding (BPE) and decoding, using forced token boundaries.

If two bytes are never adjacent in any vocabulary token, no merge can join them, so the text can be
split between them before merging. The resulting fragments are deduplicated per batch and encoded
independently, and their ids are concatenated. The ids match those of the `tokenizers` library with
`add_special_tokens=False`. No shuffle is required.
"""

import json
from collections.abc import Callable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from halfstar.llm.support.arrays import (
    flatten_strings,
    list_lengths,
    row_sums,
    to_list_array,
    to_binary_array,
)
from halfstar.llm.support.batches import with_computed_columns
from halfstar.llm.training.merges import Merges
from halfstar.llm.training.pretokenizer import Pretokenizer

_TOKEN_ID_DTYPE = np.dtype(np.int32)


class Vocabulary:
    """A byte-level BPE tokenizer loaded from a `tokenizers` JSON file, read only by the client."""

    def __init__(self, path: str | Path) -> None:
        tokenizer = Tokenizer.from_file(str(path))
        config = json.loads(tokenizer.to_str())
        model = config["model"]
        decoder = (config["decoder"] or {}).get("type")
        unsupported_options = (
            "dropout",
            "continuing_subword_prefix",
            "ignore_merges",
            "byte_fallback",
        )
        is_plain_bpe = model["type"] == "BPE" and not any(
            map(model.get, unsupported_options)
        )
        if not is_plain_bpe or decoder not in (None, "ByteLevel"):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")

        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        alphabet = _bytes_to_unicode()
        self._pretokenizer = Pretokenizer(tokenizer)
        merges = [
            (vocab[left], vocab[right], vocab[left + right])
            for left, right in model["merges"]
        ]
        self._merges = Merges(np.array(merges, np.int64).reshape(-1, 3))
        self._inner_ids = np.array([vocab[char] for char in alphabet], _TOKEN_ID_DTYPE)
        self._final_ids = np.array(
            [vocab[char + suffix] for char in alphabet], _TOKEN_ID_DTYPE
        )

        unicode_to_byte = {ord(char): byte for byte, char in enumerate(alphabet)}

        def token_to_bytes(token: str) -> bytes:
            return token.translate(unicode_to_byte).encode("latin-1")

        self._joinable = _build_byte_adjacency(
            [token_to_bytes(token.removesuffix(suffix)) for token in vocab]
        )

        # Without a decoder, `tokenizers` joins the raw vocabulary tokens with spaces.
        decode_token, self._separator = (
            (token_to_bytes, b"") if decoder else (str.encode, b" ")
        )
        id_to_bytes = {
            token_id: decode_token(token) for token, token_id in vocab.items()
        }
        id_to_bytes |= {
            token_id: text.encode()
            for text, token_id in self._pretokenizer.special_ids.items()
        }
        self._texts = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 1)), pa.binary()
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        pretokenizer = self._pretokenizer
        return _encode_distinct_parts(
            texts, pretokenizer.chunks, pretokenizer.pieces, self.fragments, self._merge
        )

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Decode each list of token ids to text."""
        flat_ids = ids.flatten()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._texts))
        )
        tokens = self._texts.take(pc.if_else(in_range, flat_ids, None))
        lengths = list_lengths(ids)
        if tokens.null_count:
            tokens, lengths = tokens.drop_null(), row_sums(
                np.asarray(tokens.is_valid()), lengths
            )
        joined = pc.binary_join(to_list_array(tokens, lengths), self._separator)
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def fragments(self, pieces: pa.Array) -> pa.ListArray:
        """Split each piece at forced boundaries into fragments of packed single-byte token ids."""
        special_ids = self._pretokenizer.special_ids
        special_indices = pc.index_in(pieces, pa.array(special_ids, pa.string()))
        is_special = special_indices.is_valid()
        data, offsets = flatten_strings(pc.if_else(is_special, "?", pieces))

        symbols = self._inner_ids[data]
        last_positions = offsets[1:] - 1
        symbols[last_positions] = self._final_ids[data[last_positions]]
        matched_ids = np.fromiter(special_ids.values(), _TOKEN_ID_DTYPE)[
            np.asarray(special_indices.drop_null())
        ]
        symbols[last_positions[np.asarray(is_special)]] = matched_ids

        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._joinable[data[:-1], data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        packed = to_binary_array(symbols, boundaries * _TOKEN_ID_DTYPE.itemsize)
        return to_list_array(packed, np.diff(np.searchsorted(boundaries, offsets)))

    def _merge(self, fragments: pa.Array) -> pa.ListArray:
        packed, offsets = flatten_strings(fragments)
        return self._merges.apply(
            packed.view(_TOKEN_ID_DTYPE), np.diff(offsets) // _TOKEN_ID_DTYPE.itemsize
        )


def encode(
    docs: DataFrame, vocabulary: Vocabulary, drop: Sequence[str] = ()
) -> DataFrame:
    """Add `ids`, the token ids of the full `text`, overwriting any column of that name.

    Null or empty text produces no ids, a special token's text encodes to that token, and invalid
    UTF-8 is treated as U+FFFD. Each row is encoded independently of its other columns, so
    duplicate rows are preserved and empty input returns no rows.
    """
    return with_computed_columns(
        docs, lambda texts: [vocabulary.encode(texts)], ["text"], "ids ARRAY<INT>", drop
    )


def decode(
    df: DataFrame, vocabulary: Vocabulary, drop: Sequence[str] = ()
) -> DataFrame:
    """Add `decoded`, the text of `ids` with special tokens. Null and unknown ids are skipped."""
    return with_computed_columns(
        df, lambda ids: [vocabulary.decode(ids)], ["ids"], "decoded STRING", drop
    )


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, drop: Sequence[str] = ()
) -> DataFrame:
    """Apply `encode` and then `decode` in one Python worker instead of two."""

    def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
        ids = vocabulary.encode(texts)
        return [ids, vocabulary.decode(ids)]

    return with_computed_columns(
        docs, encode_and_decode, ["text"], "ids ARRAY<INT>, decoded STRING", drop
    )


def _encode_distinct_parts(
    values: pa.Array, *steps: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Split with the first step, run the rest once per distinct part, and concatenate the ids."""
    first_step, *remaining_steps = steps
    parts = first_step(values)
    if not remaining_steps:
        return parts
    distinct = parts.values.dictionary_encode()
    ids = _encode_distinct_parts(distinct.dictionary, *remaining_steps).take(
        distinct.indices
    )
    return pa.ListArray.from_arrays(ids.offsets.take(parts.offsets), ids.values)


def _build_byte_adjacency(tokens: list[bytes]) -> np.ndarray:
    """Build a matrix whose `[a, b]` entry is true if byte `b` directly follows `a` in any token."""
    data, offsets = flatten_strings(pa.array(tokens, pa.binary()))
    inner_positions = np.setdiff1d(np.arange(len(data)), offsets)
    adjacency = np.zeros((256, 256), bool)
    adjacency[data[inner_positions - 1], data[inner_positions]] = True
    return adjacency


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its vocabulary character: itself if visible in Latin-1, else U+0100 up."""
    substitutes = map(chr, range(0x100, 0x200))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in map(chr, range(0x100))
    ]
