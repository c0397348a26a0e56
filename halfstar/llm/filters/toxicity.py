"""Toxicity scoring on text normalised by `deobfuscation`.

The score is a logistic regression on the density of each marker in a text. Markers are the words
and word prefixes significantly associated with the toxic label; there is no built-in word list.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm.dedup.near_duplicates import get_cluster_ids
from halfstar.llm.filters.characters import (
    N_CONTEXTS,
    N_SYMBOLS,
    CharacterModel,
    count_grams,
)
from halfstar.llm.filters.deobfuscation import restore
from halfstar.llm.filters.labels import MAX_LABELLED_ROWS, sample_labels
from halfstar.llm.filters.lexicon import N_COUNTERS, Lexicon, count_words
from halfstar.llm.support import logistic, sparse_logistic
from halfstar.llm.support.arrays import (
    flatten_list_array,
    lengths_to_offsets,
    concat_ranges,
    element_row_indices,
    row_sums,
    run_start_mask,
    find_runs,
    to_list_array,
)
from halfstar.llm.support.batches import (
    Batches,
    pieces,
    sum_over_batches,
    with_computed_columns,
)
from halfstar.llm.support.sparse import SparseRows
from halfstar.llm.support.steps import store
from halfstar.llm.support.words import Words
from halfstar.scale.frames import sum_columns
from halfstar.scale.scratch import SizedTable, scratch_scope

# Minimum and maximum length, in bytes, of word prefixes that can be markers.
SHORTEST_STEM, LONGEST_STEM = 3, 12
# Log-likelihood gain that a term must exceed to be selected as a marker.
MIN_G_STATISTIC = 3.0
L2_PENALTY = 0.3
# Densities are counts per this many words, smoothed by adding half as many to the text length.
DENSITY_WORDS = 200

_LETTERS_ONLY_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalpha() else 0x20 for byte in range(256)
)


@dataclass(frozen=True)
class Spelling:
    """Corpus spelling statistics: a character language model and word frequencies."""

    characters: CharacterModel
    lexicon: Lexicon

    @classmethod
    def learn(cls, docs: DataFrame) -> "Spelling":
        """Count words and character n-grams in a single pass over the `text` column."""

        def count_batch(texts: pa.Array) -> np.ndarray:
            return np.append(count_words(texts), count_grams(texts))

        texts_df = docs.select(F.make_valid_utf8("text"))
        counts = sum_over_batches(
            texts_df, count_batch, N_COUNTERS + N_CONTEXTS * N_SYMBOLS
        )
        word_counts, ngram_counts = np.split(counts, [N_COUNTERS])
        return cls(
            CharacterModel.from_counts(ngram_counts),
            Lexicon(word_counts.astype(np.float32)),
        )

    def restore(self, texts: pa.Array) -> pa.Array:
        return restore(texts, self.characters, self.lexicon)


@dataclass(frozen=True)
class ToxicityModel:
    """The spelling model used for deobfuscation, the sorted marker hashes, and their weights."""

    spelling: Spelling
    markers: np.ndarray
    weights: np.ndarray


def train(
    docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED_ROWS
) -> ToxicityModel:
    """Learn spelling from all `docs`, and markers from at most `max_labelled` `toxic` labels.

    Examples are deduplicated by `doc_id`, keeping the lexicographically greatest text. Exact and
    near duplicates with the same label are weighted as one example. Null texts are treated as empty,
    and other columns are ignored. With no labels or no documents, the model predicts 0.5 for every text.
    """
    spelling = Spelling.learn(docs)
    with scratch_scope(docs.sparkSession):
        examples = _build_training_examples(
            docs, sample_labels(labels, "toxic", max_labelled), spelling
        )
        markers = _select_markers(examples)
        return ToxicityModel(spelling, markers, _fit_weights(examples, markers))


def with_restored_text(
    docs: DataFrame, spelling: Spelling, drop: Sequence[str] = ()
) -> DataFrame:
    """Add or replace the `restored` column with the deobfuscated `text`."""
    text_col = F.make_valid_utf8("text")
    return with_computed_columns(
        docs,
        lambda texts: [spelling.restore(texts)],
        [text_col],
        "restored STRING",
        drop,
    )


def with_toxicity_score(
    docs: DataFrame, model: ToxicityModel, drop: Sequence[str] = ()
) -> DataFrame:
    """Add or replace the `score` column with the probability that the full `text` is toxic.

    The score depends only on `text`, so identical texts get identical scores. A null or empty text
    scores the same as any text without markers. Other columns pass through, and empty input returns
    no rows.
    """

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        features = _compute_marker_densities(
            model.spelling.restore(texts), model.markers
        )
        return [logistic.sigmoid(sparse_logistic.log_odds(features, model.weights))]

    return with_computed_columns(
        docs, score_batch, [F.make_valid_utf8("text")], "score DOUBLE", drop
    )


def _build_training_examples(
    docs: DataFrame, sample_df: DataFrame, spelling: Spelling
) -> SizedTable:
    """Return each `restored` text with its `label` and sample weight (`share`).

    Duplicates with the same label split a total weight of 1 equally.
    """
    labelled_df = docs.select("doc_id", "text").join(sample_df, "doc_id")
    deduplicated_df = labelled_df.groupBy("doc_id", "label").agg(
        F.max("text").alias("text")
    )
    restored_df = store(with_restored_text(deduplicated_df, spelling, drop=["text"])).df
    texts_df = restored_df.withColumnRenamed("restored", "text")
    clustered_df = store(
        get_cluster_ids(texts_df).join(restored_df.select("doc_id", "label"), "doc_id")
    ).df
    clusters_df = clustered_df.groupBy("component_id", "label").agg(
        (1 / F.count("*")).alias("share")
    )
    weights_df = clustered_df.join(
        F.broadcast(clusters_df), ["component_id", "label"]
    ).select("doc_id", "share")
    examples_df = restored_df.join(F.broadcast(weights_df), "doc_id").drop("doc_id")
    toxic_weight = F.col("share") * F.col("label")
    clean_weight = F.col("share") - toxic_weight
    return store(
        examples_df,
        n_toxic=F.zeroifnull(F.sum(toxic_weight)),
        n_clean=F.zeroifnull(F.sum(clean_weight)),
    )


def _occurrences(
    words: Words, vocabulary: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every term (word or word prefix) occurrence.

    If `vocabulary` is given, keep only the terms in it and return their indices instead of hashes.
    """
    word_ids, hashes = pd.factorize(words.hashes())
    representatives = np.zeros(len(hashes), np.int64)
    representatives[word_ids] = np.arange(len(word_ids))
    starts = words.starts[representatives]
    lengths = (words.ends - words.starts)[representatives]

    n_prefixes = np.maximum(
        np.minimum(lengths - 1, LONGEST_STEM) - SHORTEST_STEM + 1, 0
    )
    starts = np.repeat(starts, n_prefixes)
    # Invert the bits so that a prefix does not collide with an identically spelled word.
    prefix_hashes = ~words.span_hashes(
        starts, starts + concat_ranges(SHORTEST_STEM, n_prefixes)
    )
    terms = np.insert(prefix_hashes, lengths_to_offsets(n_prefixes)[:-1], hashes)
    counts = n_prefixes + 1
    if vocabulary is not None:
        vocab_ids = pd.Index(vocabulary).get_indexer(terms)
        terms = vocab_ids[vocab_ids >= 0]
        counts = row_sums(vocab_ids >= 0, counts)
    term_indices = concat_ranges(lengths_to_offsets(counts)[word_ids], counts[word_ids])
    return (
        np.repeat(element_row_indices(words.counts), counts[word_ids]),
        terms[term_indices],
    )


def _compute_marker_densities(restored: pa.Array, markers: np.ndarray) -> SparseRows:
    words = Words.of(restored, _LETTERS_ONLY_TABLE)
    text_ids, marker_ids = _occurrences(words, markers)
    pair_keys = np.sort(text_ids * len(markers) + marker_ids)
    run_starts, counts = find_runs(pair_keys)
    text_ids, marker_ids = np.divmod(pair_keys[run_starts], len(markers))
    densities = counts * DENSITY_WORDS / (words.counts[text_ids] + DENSITY_WORDS / 2)
    lengths = np.bincount(text_ids, minlength=len(restored))
    return SparseRows(
        marker_ids.astype(np.int32), np.log1p(densities).astype(np.float32), lengths
    )


def _select_markers(examples: SizedTable) -> np.ndarray:
    """Select the words and prefixes that are significantly more frequent in toxic texts (G-test)."""
    n_toxic = examples.totals["n_toxic"]
    n_clean = examples.totals["n_clean"]
    toxic, clean = F.col("toxic"), F.col("clean")
    partial_df = examples.df.mapInArrow(
        _count_document_frequencies, "marker BIGINT, toxic DOUBLE, clean DOUBLE"
    )
    counts_df = partial_df.groupBy("marker").agg(*sum_columns("toxic", "clean"))

    per_class_log_likelihood = _log_likelihood(toxic, n_toxic) + _log_likelihood(
        clean, n_clean
    )
    gain = per_class_log_likelihood - _log_likelihood(toxic + clean, n_toxic + n_clean)
    significant_df = counts_df.where(
        (toxic * n_clean > clean * n_toxic) & (gain > MIN_G_STATISTIC)
    )
    return np.sort(
        significant_df.select("marker").toArrow()["marker"].to_numpy().view(np.uint64)
    )


def _count_document_frequencies(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, limit=2**20):
        text_ids, term_hashes = _occurrences(
            Words.of(batch["restored"], _LETTERS_ONLY_TABLE)
        )
        term_ids, terms = pd.factorize(term_hashes)
        pair_keys = np.sort(term_ids * len(batch) + text_ids)
        term_ids, text_ids = np.divmod(pair_keys[run_start_mask(pair_keys)], len(batch))
        labels = np.asarray(batch["label"])[text_ids]
        sample_weights = np.asarray(batch["share"])[text_ids]
        weighted_counts = np.bincount(
            2 * term_ids + labels, sample_weights, minlength=2 * len(terms)
        )
        clean, toxic = weighted_counts.reshape(-1, 2).T.astype(np.float64, order="C")
        yield pa.record_batch(
            {"marker": terms.view(np.int64), "toxic": toxic, "clean": clean}
        )


def _log_likelihood(hits: Column, n: float) -> Column:
    """Return the Bernoulli log-likelihood of `hits` in `n` texts at the maximum-likelihood rate."""
    return sum(
        F.when(k > 0, k * F.log(k / max(n, 1))).otherwise(0.0) for k in (hits, n - hits)
    )


def _fit_weights(examples: SizedTable, markers: np.ndarray) -> np.ndarray:
    """Fit the intercept and one weight per marker, using sparse features to limit memory use."""

    def featurise(texts: pa.Array) -> list[pa.Array]:
        features = _compute_marker_densities(texts, markers)
        return [
            to_list_array(features.columns, features.lengths),
            to_list_array(features.values, features.lengths),
        ]

    schema = "markers ARRAY<INT>, densities ARRAY<FLOAT>"
    table = with_computed_columns(
        examples.df, featurise, ["restored"], schema, drop=["restored"]
    ).toArrow()
    blocks = [
        SparseRows(
            flatten_list_array(batch["markers"])[0],
            *flatten_list_array(batch["densities"])
        )
        for batch in pieces(table.to_batches())
    ]
    labels = np.asarray(table["label"])
    sample_weights = np.asarray(table["share"])
    return sparse_logistic.fit(blocks, len(markers), labels, sample_weights, L2_PENALTY)
