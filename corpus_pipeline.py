"""Pipeline that turns raw documents into the token ids of a training mixture.

Each stage takes `(spark, docs, sf_dir)`, where `docs` is the previous stage's output and `sf_dir`
is the directory of corpus tables. All stages but the last preserve the input columns. Every stage
processes texts without truncation, ignores unrelated columns, and returns no rows for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.llm.dedup.near_duplicates import drop_near_duplicates
from halfstar.llm.dedup.substrings import deduplicate_passages
from halfstar.llm.filters import quality
from halfstar.llm.queries.tables import read
from halfstar.llm.queries.training import (
    plan_standard_mixture,
    load_standard_vocabulary,
)
from halfstar.llm.support.steps import store_result
from halfstar.llm.training import bpe, mixing


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Co-train a quality model on `docs` and the `labels` table; drop documents scoring below 0.5.

    Null and blank texts are dropped. A null source or language is treated as its own category, and
    duplicate rows get the same result.
    """
    return quality.filter_by_quality(
        docs, quality.train(docs, read(spark, sf_dir, "labels"))
    )


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster.

    Documents match if their 5-word shingles have a Jaccard similarity of at least 0.8. Null ids
    sort last, duplicate rows are kept once, and null or blank texts never match.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-word passages found in an earlier document, and drop documents left with no words.

    `n_chars` is recomputed if present. Null or blank texts and rows with a null id are unchanged,
    and duplicate rows get the same result.
    """
    deduplicated_df = deduplicate_passages(docs)
    if "n_chars" not in deduplicated_df.columns:
        return deduplicated_df
    return deduplicated_df.withColumn("n_chars", F.length("text").cast("bigint"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target size.

    A document sampled twice appears as two identical rows. Null is treated as its own source, null
    or blank texts count as zero words, and duplicate rows get the same random draw.
    """
    return mixing.apply_mixture(docs, plan_standard_mixture(docs))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, into `(doc_id, source, ids, n_tokens)`.

    A null text is treated as empty.
    """
    encoded_df = bpe.encode(
        docs.select("doc_id", "source", "text"), load_standard_vocabulary(), ["text"]
    )
    return encoded_df.withColumn("n_tokens", F.size("ids").cast("bigint"))


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_class),
    ("repeated_passages", cut_repeated_passages),
    ("mixture", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`.

    Each intermediate result is materialized as Parquet and released once the next stage has run.
    """

    def run_stages(stages: list) -> DataFrame:
        *upstream_stages, (_, stage) = stages
        if not upstream_stages:
            return stage(spark, read(spark, sf_dir, "documents"), sf_dir)
        return stage(
            spark, store_result(spark, lambda: run_stages(upstream_stages)), sf_dir
        )

    return run_stages(STAGES)


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    parser.add_argument("data", help="folder with documents.parquet and labels.parquet")
    parser.add_argument("output", help="new folder for the tokens")
    args = parser.parse_args()
    run(SparkSession.builder.getOrCreate(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
