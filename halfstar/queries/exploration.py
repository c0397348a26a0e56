"""Exploratory analysis of the rating history."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.operators import cube, explore, graph, sketches
from halfstar.operators.catalog import enrich_with_catalog
from halfstar.queries.inputs import QueryInputs
from halfstar.queries.loading import ENRICH_RATINGS_SQL
from halfstar.queries.sql_parts import TRAIN, UTC_DAY


def _load_movie_counts(
    spark: SparkSession, data_dir: str, *attributes: str
) -> DataFrame:
    ratings, movies = QueryInputs(spark, data_dir).read_each("ratings", "movies")
    return explore.count_by_catalog_movie(
        ratings, movies.select("movie_id", *attributes)
    )


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, column count and rating data type of the enriched ratings."""
    inputs = QueryInputs(spark, data_dir)
    return explore.table_shape(inputs.read("ratings"), inputs.movies)


TABLE_SHAPE_SQL = f"""
    SELECT count(*) AS n_rows, 6 AS n_cols, 'double' AS rating_type FROM ({ENRICH_RATINGS_SQL})
"""


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shape, distinct movie and user counts, and mean rating of the enriched ratings."""
    inputs = QueryInputs(spark, data_dir)
    return explore.profile_dataset(inputs.read("ratings"), inputs.movies)


DATASET_PROFILE_SQL = f"""
    SELECT count(*) AS n_rows, 6 AS n_cols, 'double' AS rating_type,
           count(DISTINCT movie_id) AS n_movies, count(DISTINCT user_id) AS n_users,
           avg(rating) FILTER (isfinite(rating)) AS mean_rating
    FROM ({ENRICH_RATINGS_SQL})
"""


def distinct_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact distinct count of rated movies."""
    return explore.distinct_count(
        QueryInputs(spark, data_dir).read("ratings"), "movie_id"
    )


DISTINCT_MOVIES_SQL = "SELECT count(DISTINCT movie_id) AS n FROM ratings"


def distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact distinct count of users."""
    return explore.distinct_count(
        QueryInputs(spark, data_dir).read("ratings"), "user_id"
    )


DISTINCT_USERS_SQL = "SELECT count(DISTINCT user_id) AS n FROM ratings"


def rating_value_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the 0-star and 3-star ratings."""
    return explore.rating_value_counts(QueryInputs(spark, data_dir).read("ratings"))


RATING_VALUE_COUNT_SQL = """
    SELECT stars AS rating, (SELECT count(*) FROM ratings r WHERE r.rating = stars) AS n
    FROM unnest([0, 3]::DOUBLE[]) AS watched(stars)
"""


def whole_vs_half_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether whole-star ratings are more common than fractional ones."""
    return explore.whole_vs_half_stars(QueryInputs(spark, data_dir).read("ratings"))


WHOLE_VS_HALF_STARS_SQL = """
    SELECT count(*) FILTER (rating = floor(rating)) AS n_whole, count(*) - n_whole AS n_half,
           n_whole > n_half AS whole_more_common
    FROM ratings WHERE isfinite(rating)
"""


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each rating value."""
    return explore.rating_distribution(QueryInputs(spark, data_dir).read("ratings"))


RATING_DISTRIBUTION_SQL = """
    SELECT CASE WHEN isfinite(r.rating) THEN r.rating END AS rating, count(*) AS n
    FROM ratings r GROUP BY 1
"""


def top_rating_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent rating values, including ties."""
    return explore.top_rating_values(QueryInputs(spark, data_dir).read("ratings"))


TOP_RATING_VALUES_SQL = """
    SELECT rating, count(*) AS n, (rank() OVER (ORDER BY count(*) DESC))::INT AS place
    FROM ratings WHERE isfinite(rating) GROUP BY rating QUALIFY place <= 5
"""


def genre_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ratings in the Drama, Comedy, Thriller and Romance genres."""
    return explore.genre_counts(_load_movie_counts(spark, data_dir, "genres"))


GENRE_RATING_COUNTS_SQL = f"""
    SELECT genre, (SELECT count(*) FROM ({ENRICH_RATINGS_SQL}) WHERE contains(genres, genre)) AS n
    FROM unnest(['Drama', 'Comedy', 'Thriller', 'Romance']) AS watched(genre)
"""


def genre_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings and movies per `genres` string, which the model treats as a category."""
    inputs = QueryInputs(spark, data_dir)
    genres_df = inputs.movies.select("movie_id", "genres")
    return explore.genre_combinations(
        explore.count_by_catalog_movie(inputs.train, genres_df)
    )


GENRE_COMBINATIONS_SQL = f"""
    SELECT genres, count(*) AS n, count(DISTINCT movie_id) AS n_movies FROM {TRAIN} GROUP BY genres
"""


def ratings_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ratings per movie and flag the most-rated movie."""
    return explore.ratings_per_movie(
        explore.count_by_movie(QueryInputs(spark, data_dir).read("ratings"))
    )


RATINGS_PER_MOVIE_SQL = """
    SELECT movie_id, count(*) AS n,
           row_number() OVER (ORDER BY count(*) DESC, movie_id) = 1 AS most_rated
    FROM ratings WHERE movie_id IS NOT NULL GROUP BY movie_id
"""


def most_rated_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the single movie with the most ratings."""
    return explore.most_rated_movie(
        explore.count_by_movie(QueryInputs(spark, data_dir).read("ratings"))
    )


MOST_RATED_MOVIE_SQL = (
    f"SELECT movie_id, n FROM ({RATINGS_PER_MOVIE_SQL}) WHERE most_rated"
)


def movies_by_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rated movies with their titles, ranked by rating count."""
    return explore.movies_by_popularity(_load_movie_counts(spark, data_dir, "title"))


MOVIES_BY_POPULARITY_SQL = f"""
    SELECT movie_id, title, count(*) AS n,
           row_number() OVER (ORDER BY count(*) DESC, movie_id, title NULLS FIRST) AS place
    FROM ({ENRICH_RATINGS_SQL}) WHERE movie_id IS NOT NULL GROUP BY movie_id, title
"""


def most_rated_movie_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all enriched ratings of the most-rated movie."""
    inputs = QueryInputs(spark, data_dir)
    is_most_rated = explore.is_most_rated(_load_movie_counts(spark, data_dir))
    return enrich_with_catalog(
        inputs.read("ratings").where(is_most_rated), inputs.movies.where(is_most_rated)
    )


MOST_RATED_MOVIE_ROWS_SQL = f"""
    WITH rated AS ({ENRICH_RATINGS_SQL})
    SELECT * FROM rated WHERE movie_id = (
        SELECT movie_id FROM rated WHERE movie_id IS NOT NULL
        GROUP BY movie_id ORDER BY count(*) DESC, movie_id LIMIT 1
    )
"""


def approx_distinct_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct user and movie counts per `genres` string and overall."""
    inputs = QueryInputs(spark, data_dir)
    return sketches.estimate_distinct_audience(inputs.catalog.with_genres(inputs.train))


def approx_popular_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movies that account for at least 0.2% of all ratings, with approximate counts."""
    return sketches.estimate_popular_movies(
        QueryInputs(spark, data_dir).read("ratings")
    )


def well_supported_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the k-core (k = 5) of the user-movie rating graph."""
    return graph.find_k_core(QueryInputs(spark, data_dir).train)


def connected_rating_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating graph's connected components; effects are only comparable within one."""
    return graph.find_connected_components(QueryInputs(spark, data_dir).train)


def well_supported_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cube the ratings by genres, year and user activity, keeping groups of 100 or more ratings."""
    return cube.aggregate_rating_slices(
        QueryInputs(spark, data_dir).model_rows("ratings")
    )


WELL_SUPPORTED_SLICES_SQL = f"""
    SELECT grouping(genres) = 1 AS all_genres, grouping(rating_year) = 1 AS all_years,
           grouping(activity) = 1 AS all_activity, genres, rating_year, activity, count(*) AS n,
           count(DISTINCT user_id) AS n_users, avg(rating) AS mean_rating,
           stddev_samp(rating) AS sd_rating
    FROM (
        SELECT *, year({UTC_DAY})::INT AS rating_year,
               (10 ^ floor(log10(count(*) OVER (PARTITION BY user_id) + 0.5)))::BIGINT AS activity
        FROM {TRAIN}
    )
    GROUP BY CUBE (genres, rating_year, activity) HAVING n >= 100
"""
