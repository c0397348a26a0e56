"""Ingest the raw rating and catalog files and publish the split rating tables."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.operators.splits import DEFAULT_SEED, covered_holdout
from halfstar.scale.scratch import materialize
from halfstar.sources.delimited import (
    parse_or_reject,
    read_lines,
    read_movies,
    rejected_lines,
)
from halfstar.sources.versions import VersionContent, Version, VersionedFolder

REJECTED_TABLE = "rejected_lines"


def prepare_dataset(
    spark: SparkSession,
    ratings_path: str,
    movies_path: str,
    output_path: str,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write a development set, and a validation set whose users and movies all occur in it.

    Publishes the tables `dev`, `validation` and `rejected_lines` to `<output_path>/dataset`, unless
    they were already built from the same files and seed. Returns the union of both sets.
    """
    folder = VersionedFolder(spark, f"{output_path}/dataset")
    split_names = ("dev", "validation")
    version = run_split_stage(
        folder, ratings_path, movies_path, covered_holdout, split_names, seed
    )
    return version.read("dev").unionByName(version.read("validation"))


def quarantine_rejected_lines(lines: DataFrame, output_path: str) -> DataFrame:
    """Publish the invalid rating lines with their rejection reasons, and return them."""
    folder = VersionedFolder(lines.sparkSession, output_path)
    return folder.publish(VersionContent({REJECTED_TABLE: rejected_lines(lines)})).read(
        REJECTED_TABLE
    )


def run_split_stage(
    folder: VersionedFolder,
    ratings_path: str,
    movies_path: str,
    split_fn: Callable[..., DataFrame],
    split_names: Sequence[str],
    seed: int,
) -> Version:
    """Parse, enrich and split the files in one restartable stage, publishing a table per split."""
    spark = folder.spark

    def build_tables() -> VersionContent:
        ratings, rejected = _parse_rating_lines(read_lines(spark.read, ratings_path))
        split_df = split_fn(ratings, seed=seed, movies=read_movies(spark, movies_path))
        tables = {name: split_df.where(F.col("split") == name) for name in split_names}
        return VersionContent(tables | {REJECTED_TABLE: rejected})

    paths = [ratings_path, movies_path]
    lineage = {"paths": paths, "files": _fingerprint_files(spark, paths), "seed": seed}
    return folder.reuse_or_publish(lineage, build_tables)


def _parse_rating_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the ratings and rejected lines from one scan. Only rejected lines keep their raw text."""
    is_rejected = F.isnotnull("reason")
    raw_if_rejected = {name: F.when(is_rejected, F.col(name)) for name in lines.columns}
    parsed = materialize(parse_or_reject(lines).withColumns(raw_if_rejected)).df
    ratings = parsed.where(~is_rejected).drop(*lines.columns, "reason")
    return ratings, parsed.where(is_rejected).select(*lines.columns, "reason")


def _fingerprint_files(spark: SparkSession, paths: list[str]) -> int | None:
    """Hash file metadata to detect added, removed or rewritten files without reading contents."""
    listing = spark.read.format("binaryFile").load(paths)
    return listing.agg(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()[0]
