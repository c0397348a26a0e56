"""Exploratory data analysis of the development set."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.operators import explore
from halfstar.operators.splits import DEFAULT_SEED
from halfstar.plans.prepare import prepare_dataset
from halfstar.scale.scratch import materialize, scratch_scope
from halfstar.sources.versions import VersionContent, VersionedFolder


def explore_dataset(
    spark: SparkSession,
    ratings_path: str,
    movies_path: str,
    output_path: str,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Prepare the dataset, then publish summary tables for `dev` to `<output_path>/answers`.

    Returns the `measures` table: each summary count over all rows (`n_all`) and over the
    development set (`n_dev`), to show that `dev` is still representative after the holdout split.
    """
    ratings = prepare_dataset(spark, ratings_path, movies_path, output_path, seed)
    with scratch_scope(spark):
        return (
            VersionedFolder(spark, f"{output_path}/answers")
            .publish(_build_exploration_tables(ratings))
            .read("measures")
        )


def _build_exploration_tables(ratings: DataFrame) -> VersionContent:
    movie_counts = materialize(
        explore.count_by_movie(ratings, "title", "genres", "split")
    ).df
    is_dev = F.col("split") == "dev"
    dev = ratings.where(is_dev).drop("drawn", "split")
    dev_counts = movie_counts.where(is_dev)
    overall_summary = explore.summary_counts(ratings, movie_counts).withColumnRenamed(
        "n", "n_all"
    )
    dev_summary = explore.summary_counts(dev, dev_counts).withColumnRenamed(
        "n", "n_dev"
    )
    tables = {
        "measures": overall_summary.join(dev_summary, "measure"),
        "movies_by_popularity": explore.movies_by_popularity(dev_counts),
        "most_rated_movie_rows": dev.where(explore.is_most_rated(dev_counts)),
        "rating_distribution": explore.rating_distribution(dev),
        "top_rating_values": explore.top_rating_values(dev),
    }
    return VersionContent(tables)
