"""Feature extraction for the two document views used to train the quality classifiers.

Each view has a few dense features (`numbers`) and any number of hashed features (`slots`). The
content view has the output of `compute_text_signals`, a hashed feature per distinct word, and a
gibberish score: how much less likely the letters are under the corpus character model than under a
uniform one. The page view uses no word features: it has the text size, the line layout and a hashed
feature per metadata value.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from halfstar.llm.filters.characters import N_SYMBOLS, CharacterModel
from halfstar.llm.filters.text_signals import compute_text_signals
from halfstar.llm.support.arrays import (
    as_matrix,
    flatten_list_array,
    flatten_strings,
    matrix_to_list_array,
    lengths_to_offsets,
    element_row_indices,
    row_sums,
    run_start_mask,
    to_binary_array,
)
from halfstar.llm.support.logistic import with_intercept
from halfstar.llm.support.sparse import SparseRows
from halfstar.llm.support.words import WORD_PATTERN, Words

N_HASH_BUCKETS = 2**18
_N_SIGNALS = compute_text_signals(pa.array([], pa.string())).shape[1]
_N_LAYOUT = 4
# Prior weights for each view's dense features. Only gibberish is penalized before training.
PRIOR_WEIGHTS = {
    "content": [0] * (1 + _N_SIGNALS) + [-20],
    "page": [0] * (1 + _N_LAYOUT),
}
VIEWS_SCHEMA = ", ".join(
    f"{name} STRUCT<numbers ARRAY<FLOAT>, slots BINARY>" for name in PRIOR_WEIGHTS
)

# The gibberish score's unit of cost per letter, and the pseudo-count of letters that smooths it.
_COST_UNIT, _PRIOR_LETTERS = 5.0, 100
_LOWERCASE_LETTERS_TABLE = bytes(
    b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256)
).lower()


@dataclass(frozen=True)
class View:
    """One classifier's features for a batch of documents: dense `numbers` and hashed `slots`."""

    numbers: np.ndarray
    slots: SparseRows

    @classmethod
    def read(cls, name: str, struct_array: pa.StructArray) -> "View":
        """Decode a stored view, giving each row's hashed features equal values of unit L2 norm."""
        dense_features, packed_buckets = struct_array.flatten()
        data, offsets = flatten_strings(packed_buckets)
        counts = np.diff(offsets) // 4
        values = np.repeat(np.maximum(counts, 1).astype(np.float32) ** -0.5, counts)
        sparse_features = SparseRows(data.view(np.int32), values, counts)
        return cls(as_matrix(dense_features, len(PRIOR_WEIGHTS[name])), sparse_features)


def view_input_columns(metadata_cols: Sequence[str]) -> list[Column]:
    """Return the input columns for `extract`: the non-null text and a struct of page features."""
    text = F.coalesce("text", F.lit(""))
    line_lengths = F.transform(F.split(text, "\n"), lambda line: F.octet_length(line))
    n_bytes = F.octet_length(text)
    max_line_length = F.array_max(line_lengths)
    layout = F.array(
        F.log1p(n_bytes),
        F.log1p(F.size(line_lengths)),
        F.log1p(max_line_length),
        max_line_length / (n_bytes + 1),
    )
    buckets = (
        F.pmod(F.xxhash64(F.lit(name), name), F.lit(N_HASH_BUCKETS))
        for name in metadata_cols
    )
    page = F.struct(
        layout.alias("layout"),
        F.array(*buckets).cast("array<int>").alias("slots"),
        text.rlike(WORD_PATTERN).alias("has_words"),
    )
    return [F.make_valid_utf8(text), page]


def extract(
    characters: CharacterModel, texts: pa.Array, pages: pa.StructArray
) -> list[pa.Array]:
    """Compute the content and page feature columns defined by `VIEWS_SCHEMA`."""
    words = Words.of(texts, _LOWERCASE_LETTERS_TABLE)
    n_symbols = row_sums(words.ends - words.starts + 1, words.counts)
    excess_cost = characters.total_costs(texts) - n_symbols * np.log(N_SYMBOLS)
    gibberish_score = (
        np.maximum(excess_cost, 0) / (n_symbols + _PRIOR_LETTERS) / _COST_UNIT
    )
    layout = as_matrix(pages.field("layout"), _N_LAYOUT)
    return [
        _to_view_struct(
            with_intercept(compute_text_signals(texts), gibberish_score),
            *_hash_words_to_buckets(words),
        ),
        _to_view_struct(
            with_intercept(layout), *flatten_list_array(pages.field("slots"))
        ),
    ]


def _hash_words_to_buckets(words: Words) -> tuple[np.ndarray, np.ndarray]:
    buckets = (words.hashes() % N_HASH_BUCKETS).view(np.int64)
    row_bucket_keys = np.sort(
        element_row_indices(words.counts) * N_HASH_BUCKETS + buckets
    )
    is_first = run_start_mask(row_bucket_keys)
    return row_bucket_keys[is_first] % N_HASH_BUCKETS, row_sums(is_first, words.counts)


def _to_view_struct(
    dense_features: np.ndarray, buckets: np.ndarray, counts: np.ndarray
) -> pa.StructArray:
    packed_buckets = to_binary_array(
        buckets.astype(np.int32).view(np.uint8), 4 * lengths_to_offsets(counts)
    )
    fields = [
        matrix_to_list_array(dense_features.astype(np.float32)),
        packed_buckets.cast(pa.binary()),
    ]
    return pa.StructArray.from_arrays(fields, ["numbers", "slots"])
