"""Exploratory statistics for a ratings table: sizes, rating values, genres and popularity.

Movie-level statistics start from `count_by_movie` or `count_by_catalog_movie`, so the catalog is
joined to one aggregated row per movie and never to the raw ratings.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.ratings import is_finite, is_fractional_star, is_whole_star
from halfstar.operators.catalog import WEIGHT_COL, row_weight
from halfstar.scale.frames import alias_columns, stack_aggregates, total, union_all
from halfstar.scale.ordering import add_global_row_number

DEFAULT_RATING_VALUES = (0.0, 3.0)
DEFAULT_GENRES = ("Drama", "Comedy", "Thriller", "Romance")
TOP_RATING_RANKS = 5


def aggregate_labeled_counts(
    df: DataFrame, label_col: str, count_aggs: dict[str | float, Column]
) -> DataFrame:
    """Return one `(<label_col>, n)` row per aggregate in `count_aggs`, computed in a single scan."""
    return stack_aggregates(
        df,
        (
            alias_columns({label_col: F.lit(key), "n": n})
            for key, n in count_aggs.items()
        ),
    )


def count_by_movie(df: DataFrame, *group_cols: str) -> DataFrame:
    """Return the row count `n` per `movie_id` (including null) and any extra `group_cols`."""
    return df.groupBy("movie_id", *group_cols).agg(F.count("*").alias("n"))


def count_by_catalog_movie(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return `count_by_movie` for the enriched ratings, grouped by every column of `movies`."""
    return _scale_by_catalog_rows(count_by_movie(ratings), movies, "n")


def _scale_by_catalog_rows(
    per_movie_df: DataFrame, movies: DataFrame, *sum_cols: str
) -> DataFrame:
    """Left join the deduplicated catalog and multiply `sum_cols` by each row's number of copies."""
    deduped_df = movies.groupBy(movies.columns).agg(F.count("*").alias(WEIGHT_COL))
    joined_df = per_movie_df.join(deduped_df, "movie_id", "left")
    return joined_df.withColumns(
        {name: F.col(name) * row_weight(joined_df) for name in sum_cols}
    ).drop(WEIGHT_COL)


def distinct_count(df: DataFrame, key: str) -> DataFrame:
    """Return one row with the exact count `n` of distinct non-null values of `key`."""
    return df.agg(F.count_distinct(key).alias("n"))


def table_shape(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return one row with `n_rows`, `n_cols` and `rating_type` of the enriched ratings."""
    return count_by_catalog_movie(ratings, movies.select("movie_id")).agg(
        *_shape_aggregates(ratings, movies)
    )


def profile_dataset(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return `table_shape` plus exact `n_movies` and `n_users` and the mean of finite ratings."""
    finite_rating = F.when(is_finite("rating"), F.col("rating"))
    per_movie_df = ratings.groupBy("movie_id").agg(
        F.count("*").alias("n"),
        F.count(finite_rating).alias("n_finite"),
        F.sum(finite_rating).alias("stars"),
    )
    weighted_df = _scale_by_catalog_rows(
        per_movie_df, movies.select("movie_id"), "n", "n_finite", "stars"
    )
    summary_df = weighted_df.agg(
        *_shape_aggregates(ratings, movies),
        F.count_distinct("movie_id").alias("n_movies"),
        F.try_divide(F.sum("stars"), F.sum("n_finite")).alias("mean_rating"),
    )
    n_users = distinct_count(ratings, "user_id").scalar().alias("n_users")
    return summary_df.select(
        "n_rows", "n_cols", "rating_type", "n_movies", n_users, "mean_rating"
    )


def _shape_aggregates(ratings: DataFrame, movies: DataFrame) -> list[Column]:
    return alias_columns(
        {
            "n_rows": total("n"),
            "n_cols": F.lit(len({*ratings.columns, *movies.columns})),
            "rating_type": F.lit(ratings.schema["rating"].dataType.simpleString()),
        }
    )


def rating_value_counts(
    df: DataFrame, values: Sequence[float] = DEFAULT_RATING_VALUES
) -> DataFrame:
    """Return `(rating, n)` for each of `values`, with a count of 0 for values that never occur."""
    count_aggs = {
        float(value): F.count_if(F.col("rating") == value) for value in values
    }
    return aggregate_labeled_counts(
        df.where(F.col("rating").isin(list(count_aggs))), "rating", count_aggs
    )


def whole_vs_half_stars(df: DataFrame) -> DataFrame:
    """Return one row with `n_whole`, `n_half` (any fractional rating) and `whole_more_common`."""
    counts_df = df.agg(
        F.count_if(is_whole_star()).alias("n_whole"),
        F.count_if(is_fractional_star()).alias("n_half"),
    )
    return counts_df.withColumn("whole_more_common", F.col("n_whole") > F.col("n_half"))


def rating_distribution(df: DataFrame) -> DataFrame:
    """Return `(rating, n)` for each observed value, grouping non-finite values under null."""
    rating = F.when(is_finite("rating"), F.col("rating")).alias("rating")
    return df.groupBy(rating).agg(F.count("*").alias("n"))


def top_rating_values(df: DataFrame, max_rank: int = TOP_RATING_RANKS) -> DataFrame:
    """Return `(rating, n, place)` for the most frequent finite values.

    Tied values share a rank and are all included.
    """
    counts_df = (
        df.where(is_finite("rating")).groupBy("rating").agg(F.count("*").alias("n"))
    )
    top_counts = (
        counts_df.orderBy(F.desc("n")).limit(max_rank).agg(F.collect_list("n")).scalar()
    )
    rank = 1 + F.size(F.filter("largest", lambda x: x > F.col("n")))
    ranked_df = counts_df.withColumn("largest", top_counts).select(
        "rating", "n", rank.alias("place")
    )
    return ranked_df.where(F.col("place") <= max_rank).orderBy("place", "rating")


def genre_counts(
    counts_df: DataFrame, genres: Sequence[str] = DEFAULT_GENRES
) -> DataFrame:
    """Return `(genre, n)` rating counts, using a case-sensitive substring match on `genres`."""
    return aggregate_labeled_counts(counts_df, "genre", _genre_count_aggregates(genres))


def _genre_count_aggregates(genres: Sequence[str]) -> dict[str, Column]:
    return {
        name: total(F.when(F.col("genres").contains(name), F.col("n")))
        for name in genres
    }


def genre_combinations(counts_df: DataFrame) -> DataFrame:
    """Return `(genres, n, n_movies)` per exact genres string, i.e. per genre effect category."""
    return counts_df.groupBy("genres").agg(
        F.sum("n").alias("n"), F.count_distinct("movie_id").alias("n_movies")
    )


def _sum_counts_by_movie(counts_df: DataFrame, *group_cols: str) -> DataFrame:
    non_null_df = counts_df.where(F.isnotnull("movie_id"))
    return non_null_df.groupBy("movie_id", *group_cols).agg(F.sum("n").alias("n"))


def most_rated_movie(counts_df: DataFrame) -> DataFrame:
    """Return `(movie_id, n)` for the movie with the most ratings, breaking ties by smallest id."""
    return _sum_counts_by_movie(counts_df).orderBy(F.desc("n"), "movie_id").limit(1)


def is_most_rated(counts_df: DataFrame) -> Column:
    """Return a predicate matching `most_rated_movie`, with a literal id to allow pushdown."""
    top_movie = most_rated_movie(counts_df).first()
    return F.col("movie_id") == top_movie["movie_id"] if top_movie else F.lit(False)


def ratings_per_movie(counts_df: DataFrame) -> DataFrame:
    """Return `(movie_id, n, most_rated)`, where `most_rated` flags only `most_rated_movie`."""
    top_movie_id = most_rated_movie(counts_df).select("movie_id").scalar()
    return _sum_counts_by_movie(counts_df).withColumn(
        "most_rated", F.col("movie_id") == top_movie_id
    )


def movies_by_popularity(counts_df: DataFrame) -> DataFrame:
    """Return `(movie_id, title, n, place)`, ranked by descending count, then by id and title."""
    sort_order = [F.desc("n"), F.asc("movie_id"), F.asc_nulls_first("title")]
    return add_global_row_number(
        _sum_counts_by_movie(counts_df, "title"), sort_order, "place"
    ).df


def summary_counts(ratings: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Return twelve `(measure, n)` summary rows from valid ratings and their `count_by_movie`."""
    conditions = {
        f"rating_{value:g}": F.col("rating") == value for value in DEFAULT_RATING_VALUES
    }
    conditions |= {"whole_stars": is_whole_star(), "half_stars": is_fractional_star()}
    rating_aggs = {"rows": F.count("*")} | {
        name: F.count_if(condition) for name, condition in conditions.items()
    }

    sum_aggs = {"n": total("n")} | _genre_count_aggregates(DEFAULT_GENRES)
    per_movie_df = counts_df.groupBy("movie_id").agg(*alias_columns(sum_aggs))
    movie_aggs = {
        "movies": F.count("*"),
        "top_movie_rows": F.coalesce(F.max("n"), F.lit(0)),
        **{genre: total(genre) for genre in DEFAULT_GENRES},
    }
    return union_all(
        [
            aggregate_labeled_counts(ratings, "measure", rating_aggs),
            aggregate_labeled_counts(
                ratings, "measure", {"users": F.count_distinct("user_id")}
            ),
            aggregate_labeled_counts(per_movie_df, "measure", movie_aggs),
        ]
    )
