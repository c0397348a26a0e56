"""Data quality checks that count violations of the model's input assumptions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.ratings import is_off_scale
from halfstar.operators.explore import count_by_movie, aggregate_labeled_counts
from halfstar.scale.frames import total, union_all


def audit_inputs(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return `(finding, n)` for 11 checks on nulls, duplicates, rating scale and catalog gaps."""
    uncatalogued = count_by_movie(ratings.where(F.isnotnull("movie_id")))
    uncatalogued = uncatalogued.join(
        movies.select("movie_id").distinct(), "movie_id", "anti"
    )
    checks = [
        (ratings, _rating_row_checks()),
        (uncatalogued, {"uncatalogued": total("n")}),
        (_pairs(ratings), _duplicate_checks()),
        (movies, _catalog_checks()),
    ]
    return union_all(
        aggregate_labeled_counts(df, "finding", counts) for df, counts in checks
    )


def _rating_row_checks() -> dict[str, Column]:
    return {
        "null_user": F.count_if(F.isnull("user_id")),
        "null_movie": F.count_if(F.isnull("movie_id")),
        "null_rating": F.count_if(F.isnull("rating")),
        "null_ts": F.count_if(F.isnull("ts")),
        "off_scale": F.count_if(is_off_scale()),
    }


def _pairs(ratings: DataFrame) -> DataFrame:
    """Count total and distinct rows per user and movie, pre-aggregating before each shuffle."""
    distinct_rows = ratings.groupBy("user_id", "movie_id", "rating", "ts").count()
    return distinct_rows.groupBy("user_id", "movie_id").agg(
        F.sum("count").alias("n"), F.count("*").alias("n_distinct")
    )


def _duplicate_checks() -> dict[str, Column]:
    has_keys = F.isnotnull("user_id") & F.isnotnull("movie_id")
    return {
        "repeated_row": total(F.col("n") - F.col("n_distinct")),
        "repeated_pair": total(F.when(has_keys, F.col("n") - 1)),
    }


def _catalog_checks() -> dict[str, Column]:
    return {
        "catalog_null_id": F.count_if(F.isnull("movie_id")),
        "catalog_repeated_id": F.count("movie_id") - F.count_distinct("movie_id"),
        "catalog_no_genres": F.count_if(F.isnull("genres") | (F.col("genres") == "")),
    }
