"""Importance resampling of a corpus to match a target distribution (Xie et al., NeurIPS 2023).

The corpus and the target are each modelled as a bag of hashed n-grams. A document's weight is its
log-likelihood ratio of target to corpus, and taking the top k after adding Gumbel noise samples
without replacement. Log values are stored as integer thousandths, so sums are exact.

Each text is scanned once, by `word_features`. Counting and scoring read the materialized buckets,
tasks emit only a table of counts, and only the sampled documents' scores are sorted.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm.support.arrays import (
    flatten_strings,
    lengths_to_offsets,
    row_sums,
    to_binary_array,
)
from halfstar.llm.support.batches import sum_over_batches, with_computed_columns
from halfstar.llm.support.steps import null_safe_lookup, store, store_result
from halfstar.llm.training.word_features import compute_ngram_checksums
from halfstar.scale.frames import run_concurrently
from halfstar.scale.ordering import add_global_row_number, find_order_statistics
from halfstar.scale.scratch import compute_table_stats

LOG_WEIGHT_SCALE = 1000
MIN_WORDS = 20
_EXPECTED_SCORE_RANGE = (-(2**22), 2**22)


@dataclass(frozen=True)
class NgramFeatures:
    """N-grams of `shortest` to `longest` words, hashed into `n_buckets` buckets with CRC-32.

    A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
    """

    shortest: int = 1
    longest: int = 2
    n_buckets: int = 10_000

    def __post_init__(self) -> None:
        if not 1 <= self.shortest <= self.longest or self.n_buckets < 1:
            raise ValueError(f"there are no such features: {self}")

    def extract(self, df: DataFrame) -> DataFrame:
        """Replace `text` with `n_words`, `n_features` and the features' packed `buckets`."""

        def extract_batch(texts: pa.Array) -> list:
            widths = range(self.shortest, self.longest + 1)
            checksums, n_features, n_words = compute_ngram_checksums(texts, widths)
            buckets = (checksums % self.n_buckets).astype(self._bucket_type)
            packed = to_binary_array(
                buckets.view(np.uint8),
                lengths_to_offsets(n_features) * buckets.itemsize,
            )
            return [n_words, n_features, packed.cast(pa.binary())]

        schema = "n_words BIGINT, n_features BIGINT, buckets BINARY"
        return with_computed_columns(df, extract_batch, ["text"], schema, drop=["text"])

    def counts(self, features_df: DataFrame) -> np.ndarray:
        """Count the features in each bucket across all rows."""

        def count_batch(packed: pa.Array) -> np.ndarray:
            return np.bincount(self._unpacked(packed), minlength=self.n_buckets)

        return sum_over_batches(
            features_df.select("buckets"), count_batch, self.n_buckets
        )

    def weighed(self, features_df: DataFrame, log_ratios: np.ndarray) -> DataFrame:
        """Replace `buckets` with `weight`, the sum of those buckets' log ratios."""

        def sum_log_ratios(packed: pa.Array, n_features: pa.Array) -> list:
            return [
                row_sums(log_ratios[self._unpacked(packed)], np.asarray(n_features))
            ]

        input_cols = ["buckets", "n_features"]
        return with_computed_columns(
            features_df, sum_log_ratios, input_cols, "weight BIGINT", drop=["buckets"]
        )

    @property
    def _bucket_type(self) -> np.dtype:
        return np.min_scalar_type(self.n_buckets - 1)

    def _unpacked(self, packed: pa.Array) -> np.ndarray:
        return flatten_strings(packed)[0].view(self._bucket_type)


UNIGRAMS_AND_BIGRAMS = NgramFeatures()


def compute_bucket_log_ratios(
    corpus_counts: np.ndarray, target_counts: np.ndarray
) -> np.ndarray:
    """Return each bucket's scaled target-to-corpus log probability ratio with add-one smoothing."""
    corpus = corpus_counts + 1.0
    target = target_counts + 1.0
    ratios = target * corpus.sum() / (corpus * target.sum())
    return np.array(
        [math.floor(LOG_WEIGHT_SCALE * math.log(ratio)) for ratio in ratios.tolist()]
    )


def compute_importance_weights(
    docs: DataFrame, target: DataFrame, features: NgramFeatures = UNIGRAMS_AND_BIGRAMS
) -> DataFrame:
    """Return `(doc_id, n_words, n_features, weight)` per row, using the full `text` of both tables.

    Null or blank text has no features and weight 0. Duplicate rows are all counted, and other
    columns are ignored. An empty target is treated as uniform, and empty `docs` returns no rows.
    """

    def compute_weights() -> DataFrame:
        features_df, target_counts = run_concurrently(
            docs.sparkSession,
            [
                lambda: store(features.extract(docs.select("doc_id", "text"))).df,
                lambda: features.counts(features.extract(target.select("text"))),
            ],
        )
        return features.weighed(
            features_df,
            compute_bucket_log_ratios(features.counts(features_df), target_counts),
        )

    return store_result(docs.sparkSession, compute_weights)


def sample_gumbel_top_k(
    weights: DataFrame, share: float, seed: int = 0, min_words: int = MIN_WORDS
) -> DataFrame:
    """Add `score`, the weight plus Gumbel noise, and `rank`, which is null for unsampled rows.

    Samples the top `share`, rounded down, of the rows with at least `min_words` words, breaking
    score ties by the smaller id. The noise is derived from `seed` and `doc_id`, so a row with a
    null `doc_id` has a null score and is not eligible. Existing `score` and `rank` columns, such
    as those from an earlier sample, are overwritten; all other columns pass through.
    """
    if not 0 <= share <= 1:
        raise ValueError(f"the share must lie between 0 and 1, not {share}")
    scored_df = weights.drop("rank").withColumn(
        "score", F.col("weight") + _gumbel_noise(seed)
    )
    is_eligible = (F.col("n_words") >= min_words) & F.isnotnull("score")

    def get_cutoff_ranks(n_rows: int) -> list[int]:
        sample_size = math.floor(Fraction(str(share)) * n_rows)
        return [sample_size] if sample_size else []

    cutoffs = find_order_statistics(
        scored_df.where(is_eligible),
        -F.col("score"),
        get_cutoff_ranks,
        _EXPECTED_SCORE_RANGE,
    )
    if not cutoffs:
        return scored_df.withColumn("rank", F.lit(None).cast("bigint"))
    [(sample_size, negated_cutoff)] = cutoffs[0].items()
    meets_cutoff = is_eligible & (F.col("score") >= -negated_cutoff)
    ranked_df = add_global_row_number(
        scored_df.where(meets_cutoff), [F.desc("score"), "doc_id"], "rank"
    ).df
    top_df = ranked_df.withColumn(
        "rank", F.when(F.col("rank") <= sample_size, F.col("rank"))
    )
    return top_df.unionByName(scored_df.where(~meets_cutoff), allowMissingColumns=True)


def importance_resample(
    docs: DataFrame,
    target: DataFrame,
    share: float,
    seed: int = 0,
    features: NgramFeatures = UNIGRAMS_AND_BIGRAMS,
    min_words: int = MIN_WORDS,
) -> DataFrame:
    """Filter `docs` to the ids that `sample_gumbel_top_k` selects by importance weight."""
    ranked_df = sample_gumbel_top_k(
        compute_importance_weights(docs, target, features), share, seed, min_words
    )
    sampled_ids = compute_table_stats(
        ranked_df.where(F.isnotnull("rank")).select("doc_id")
    )
    return null_safe_lookup(docs, sampled_ids, "doc_id", "semi")


def _gumbel_noise(seed: int) -> Column:
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    random_value = (
        F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5
    ) / 2**32
    return F.floor(-LOG_WEIGHT_SCALE * F.ln(-F.ln(random_value)))
