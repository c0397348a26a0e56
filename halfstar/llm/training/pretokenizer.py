"""Pre-tokenization for a `tokenizers` file: special token handling, normalization and splitting."""

import unicodedata
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from tokenizers import Tokenizer

from halfstar.llm.support.arrays import flatten_strings, to_list_array, to_binary_array

# The split patterns of GPT-2, which keeps whitespace, and of CLIP, which drops it.
_GPT2_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_CLIP_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Covers every case where the two schemes, or close variants of them, differ.
_PROBE_TEXT = "It's 2024:  ÉCOLE d'été ﬁn\tX-9 \n'll!? "


class Pretokenizer:
    """Splits texts into the pieces (pre-tokens) within which byte-level BPE merges are applied.

    Two schemes are supported: GPT-2's, and CLIP's, which also composes accents and lowercases.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._lowers = self._normalizer is not None
        self._pattern = regex.compile(_CLIP_PATTERN if self._lowers else _GPT2_PATTERN)

        added_tokens = tokenizer.get_added_tokens_decoder()
        self.special_ids = {
            token.content: token_id for token_id, token in added_tokens.items()
        }
        special_patterns = map(
            regex.escape, sorted(self.special_ids, key=len, reverse=True)
        )
        self._special = regex.compile(f"({'|'.join(special_patterns) or '(?!)'})")

        if self._splitter is None or self._plain_pieces(
            _PROBE_TEXT
        ) != self._library_pieces(_PROBE_TEXT):
            raise ValueError(
                "the tokenizer splits text neither like GPT-2 nor like CLIP"
            )
        for token in added_tokens.values():
            has_options = (
                token.normalized or token.single_word or token.lstrip or token.rstrip
            )
            if (
                has_options
                or " " in token.content
                or self._pattern.fullmatch(token.content)
            ):
                raise ValueError(
                    f"the added token {token.content!r} is not a plain marker"
                )

    @staticmethod
    def chunks(texts: pa.Array) -> pa.ListArray:
        """Split each text before every space that follows a visible one- or two-byte character.

        No piece crosses such a boundary. Chunks are mostly single words, so they deduplicate well.
        """
        data, offsets = flatten_strings(texts)
        ends_visible_char = (data > 0x20) & (data < 0x7F)
        ends_visible_char[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = ends_visible_char[:-1] & (data[1:] == 0x20)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return to_list_array(
            to_binary_array(data, boundaries),
            np.diff(np.searchsorted(boundaries, offsets)),
        )

    def pieces(self, chunks: pa.Array) -> pa.ListArray:
        """Normalize each chunk and split it into pieces. Special tokens are kept intact."""
        texts = [
            chunk.decode(errors="replace")
            for chunk in chunks.to_numpy(zero_copy_only=False)
        ]
        split_fn = (
            self._marked_pieces
            if self._special.search("".join(texts))
            else self._pieces
        )
        pieces_per_chunk = list(map(split_fn, texts))
        flat_pieces = pa.array(chain.from_iterable(pieces_per_chunk), pa.string())
        return to_list_array(
            flat_pieces, np.fromiter(map(len, pieces_per_chunk), np.int64)
        )

    def _marked_pieces(self, text: str) -> list[str]:
        return [
            piece
            for part in self._special.split(text)
            for piece in ([part] if part in self.special_ids else self._pieces(part))
        ]

    def _pieces(self, text: str) -> list[str]:
        """Split `text` in Python, falling back to `tokenizers` where the results may differ.

        The Python path is several times faster. The fallback covers characters unknown to Python,
        uncomposed accents, and the capital sigma, which Python lowercases depending on context.
        """
        if text.isascii() or (
            text.isprintable()
            and "Σ" not in text
            and unicodedata.is_normalized("NFC", text)
        ):
            return self._plain_pieces(text)
        return self._library_pieces(text)

    def _plain_pieces(self, text: str) -> list[str]:
        return self._pattern.findall(text.lower() if self._lowers else text)

    def _library_pieces(self, text: str) -> list[str]:
        if self._normalizer is not None:
            text = self._normalizer.normalize_str(text)
        return [
            text[start:end] for _, (start, end) in self._splitter.pre_tokenize_str(text)
        ]
