"""Audit jobs that detect potentially misleading ratings: bursts, and leakage between datasets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.operators.activity import (
    WEEKLY_BURST_RULE,
    BurstRule,
    filter_valid_timestamps,
    find_bursts,
    get_ratings_in_bursts,
)
from halfstar.operators.catalog import GenreCatalog, filter_valid_ratings
from halfstar.operators.effects import DEFAULT_SHRINKAGE, fit
from halfstar.operators.leakage import error_by_leak, mark_leaks
from halfstar.scale.frames import run_concurrently, union_all
from halfstar.scale.scratch import materialize, scratch_scope
from halfstar.sources.versions import VersionContent, VersionedFolder


def publish_bursts(
    ratings: DataFrame, output_path: str, rule: BurstRule = WEEKLY_BURST_RULE
) -> DataFrame:
    """Publish `bursts`, and `burst_ratings` with the ratings inside them; return the latter."""
    spark = ratings.sparkSession
    valid_ratings = filter_valid_timestamps(filter_valid_ratings(ratings))
    with scratch_scope(spark):
        bursts = materialize(find_bursts(valid_ratings, rule)).df
        tables = {
            "bursts": bursts,
            "burst_ratings": get_ratings_in_bursts(valid_ratings, bursts, rule),
        }
        return (
            VersionedFolder(spark, output_path)
            .publish(VersionContent(tables))
            .read("burst_ratings")
        )


def remove_leaked_ratings(
    ratings: DataFrame,
    movies: DataFrame,
    tuning: DataFrame,
    holdout: DataFrame,
    output_path: str,
) -> DataFrame:
    """Quarantine ratings whose (user, movie) pair is in an earlier dataset; return the `report`.

    The order is `ratings`, `tuning`, `holdout`. Leaked rows are published to `quarantine` with
    their `dataset`. The remaining valid rows are published as `tuning_ratings` and
    `holdout_ratings`, which are drop-in replacements for the inputs. `report` gives the error on
    each kind of row, for a model fitted on `ratings` with the default shrinkage.
    """
    spark = ratings.sparkSession
    train = filter_valid_ratings(ratings)

    def flag_leaked_rows() -> DataFrame:
        """Check both datasets against `train` together, so its pairs are shuffled only once."""
        eval_sets = {
            "tuning": filter_valid_ratings(tuning).withColumn(
                "is_leaked", F.lit(False)
            ),
            "holdout": mark_leaks(
                filter_valid_ratings(holdout), filter_valid_ratings(tuning)
            ),
        }
        combined = union_all(
            df.withColumn("dataset", F.lit(name)) for name, df in eval_sets.items()
        )
        flagged = mark_leaks(
            combined.withColumnRenamed("is_leaked", "_in_tuning"), train
        )
        is_leaked = F.col("is_leaked") | F.col("_in_tuning")
        return materialize(
            flagged.withColumn("is_leaked", is_leaked).drop("_in_tuning")
        ).df

    with scratch_scope(spark):
        model, flagged_df = run_concurrently(
            spark,
            [lambda: fit(train, DEFAULT_SHRINKAGE, movies=movies), flag_leaked_rows],
        )
        datasets = ["tuning", "holdout"]
        tables = {
            "report": error_by_leak(
                model, GenreCatalog(movies).model_rows(flagged_df), datasets
            ),
            "quarantine": flagged_df.where("is_leaked").drop("is_leaked"),
        }
        for dataset in datasets:
            clean_df = flagged_df.where(
                ~F.col("is_leaked") & (F.col("dataset") == dataset)
            )
            tables[f"{dataset}_ratings"] = clean_df.drop("is_leaked", "dataset")
        return (
            VersionedFolder(spark, output_path)
            .publish(VersionContent(tables))
            .read("report")
        )
