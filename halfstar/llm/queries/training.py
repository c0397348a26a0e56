"""Data selection, source mixing, sharding and tokenization queries on the `documents` table."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.llm.queries.tables import read
from halfstar.llm.support.words import word_count
from halfstar.llm.training import bpe, importance, mixing, sharding
from halfstar.scale.scratch import scratch_path

TOKENIZER_FILE = "word_bpe_49k.json"
SOURCE_WEIGHT_CYCLE = (3, 1, 2)
MIXTURE_VOLUME = 1.5
MAX_REPEATS = 2
N_SHARDS = 24
# Per-record overhead in a shard, excluding the text.
RECORD_BYTES = 8


def load_standard_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the word-level tokenizer from `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    return bpe.Vocabulary(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def plan_standard_mixture(docs: DataFrame) -> DataFrame:
    """Plan a mixture of 150% of the words, with weights 3, 1, 2 and at most 2 epochs per source."""
    weighted_sources = mixing.with_cyclic_weights(
        mixing.compute_source_sizes(docs), SOURCE_WEIGHT_CYCLE
    )
    return mixing.plan_mixture(weighted_sources, MIXTURE_VOLUME, MAX_REPEATS)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return bpe.round_trip(docs, load_standard_vocabulary(), drop=["text"]).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count in the standard mixture, along with its source's target."""
    docs = read(spark, data_dir, "documents")
    mixture_df = mixing.with_copy_counts(
        docs.withColumn("size", word_count()), plan_standard_mixture(docs)
    )
    n_sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return mixture_df.select(
        "doc_id", "size", "source_size", "target", n_sampled_words, "source", "copies"
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to 24 shards with equal row counts, and list the written records."""
    sharded = sharding.shard_files(read(spark, data_dir, "documents"), N_SHARDS)
    written_df = sharding.write_shards(sharded, scratch_path(spark, "shards"))
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    return written_df.select(
        "doc_id",
        (F.length(text_bytes).cast("bigint") + RECORD_BYTES).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def importance_draw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's unigram importance weight against `benchmark`, and sample 10%."""
    docs, target = (
        read(spark, data_dir, table) for table in ("documents", "benchmark")
    )
    weights = importance.compute_importance_weights(
        docs, target, importance.NgramFeatures(longest=1)
    )
    sampled_df = importance.sample_gumbel_top_k(weights, share=0.1, seed=2024)
    return sampled_df.select("doc_id", "n_features", "weight", "score", "rank")
