"""Join ratings to the movie catalog.

Catalog ids are not required to be unique, so a rating counts once per matching catalog row, or once
with null attributes if there is no match. Null ids never match.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.functions.ratings import is_valid_rating
from halfstar.scale.frames import run_concurrently
from halfstar.scale.identity import ROW_ID, IdentifiedRows, identify
from halfstar.scale.scratch import materialize, compute_table_stats
from halfstar.scale.skew import lookup_all_matches

WEIGHT_COL = "_catalog_rows"


def enrich_with_catalog(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Left join `ratings` to `movies` on `movie_id`, preserving every rating."""
    return lookup_all_matches(ratings, compute_table_stats(movies), "movie_id")


def enrich_with_row_ids(
    ratings: DataFrame, movies: DataFrame, **conditions: Column
) -> IdentifiedRows:
    """Enrich the ratings and assign row ids like `identify`, without shuffling titles per rating.

    Ratings and catalog rows get their ids separately, and a joined row's id is a hash of the two.
    """
    ratings_with_ids, catalog = run_concurrently(
        ratings.sparkSession,
        [
            partial(identify, ratings),
            lambda: compute_table_stats(
                identify(movies).df.withColumnRenamed(ROW_ID, "_listing_id")
            ),
        ],
    )
    joined = lookup_all_matches(ratings_with_ids.df, catalog, "movie_id")
    joined = joined.withColumn(ROW_ID, F.xxhash64(ROW_ID, "_listing_id")).drop(
        "_listing_id"
    )
    counts = {name: F.count_if(condition) for name, condition in conditions.items()}
    # Sampling scans the rows many times; materialize to avoid repeating the catalog join each time.
    materialized = materialize(joined, **counts)
    return IdentifiedRows(materialized.df, materialized.n_rows, materialized.totals)


def filter_valid_ratings(ratings: DataFrame) -> DataFrame:
    """Return the rows that have a user id, a movie id and a finite rating."""
    return ratings.where(is_valid_rating())


def join_catalog_genres(per_movie: DataFrame, movies: DataFrame) -> DataFrame:
    """Full outer join a table with one row per movie to each movie's distinct `genres`.

    `WEIGHT_COL` counts the movie's catalog rows with those genres and `n_listings` counts all of
    its catalog rows; both are 1 if it has none. `is_first_listing` is true on one row per movie.
    """
    by_movie_genres = movies.where(F.isnotnull("movie_id")).groupBy(
        "movie_id", "genres"
    )
    movie_window = Window.partitionBy("movie_id")
    listings = by_movie_genres.agg(F.count("*").alias(WEIGHT_COL)).select(
        "*",
        F.sum(WEIGHT_COL).over(movie_window).alias("n_listings"),
        (F.row_number().over(movie_window.orderBy("genres")) == 1).alias(
            "is_first_listing"
        ),
    )
    joined = per_movie.join(listings, "movie_id", "full")
    return joined.fillna({WEIGHT_COL: 1, "n_listings": 1, "is_first_listing": True})


def row_weight(df: DataFrame) -> Column:
    """Return each row's weight: `WEIGHT_COL` if it was joined to catalog listings, otherwise 1."""
    return F.coalesce(WEIGHT_COL, F.lit(1)) if WEIGHT_COL in df.columns else F.lit(1)


class GenreCatalog:
    """Genre lookup table whose size statistics are computed once and reused across joins."""

    def __init__(self, movies: DataFrame) -> None:
        self._genres = compute_table_stats(movies.select("movie_id", "genres"))

    def with_genres(self, ratings: DataFrame) -> DataFrame:
        """Add the `genres` column to the ratings."""
        return lookup_all_matches(ratings, self._genres, "movie_id")

    def model_rows(self, ratings: DataFrame) -> DataFrame:
        """Add `genres` for repeated reads, materializing the result if the join needs a shuffle."""
        enriched = self.with_genres(ratings)
        return enriched if self._genres.is_small else materialize(enriched).df
