"""Analyses that parse, join and audit the input data."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.operators.audit import audit_inputs
from halfstar.operators.catalog import enrich_with_catalog
from halfstar.plans.prepare import quarantine_rejected_lines
from halfstar.queries.inputs import QueryInputs
from halfstar.queries.sql_parts import RATING_FIELDS_CTE
from halfstar.scale.scratch import scratch_path
from halfstar.sources.delimited import parse_movies


def cast_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw catalog lines into named, typed columns."""
    return parse_movies(QueryInputs(spark, data_dir).read("movie_lines"))


CAST_CATALOG_SQL = r"""
    SELECT CASE WHEN regexp_full_match(trim(f[1], ' '), '-?[0-9]{1,18}(\.0+)?')
                THEN split_part(f[1], '.', 1)::BIGINT END AS movie_id,
           coalesce(f[2], '') AS title,
           coalesce(array_to_string(f[3:], '::'), '') AS genres
    FROM (SELECT string_split(line, '::') AS f FROM movie_lines)
"""


def rejected_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed raw rating lines, each with its rejection reason."""
    lines_df = QueryInputs(spark, data_dir).read("rating_lines")
    return quarantine_rejected_lines(lines_df, scratch_path(spark, "quarantine"))


REJECTED_RATING_LINES_SQL = f"""
    WITH {RATING_FIELDS_CTE}
    SELECT file_name, line, reason FROM rating_fields WHERE reason IS NOT NULL
"""


def enrich_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the ratings to the catalog; title and genres are null for unmatched movies."""
    inputs = QueryInputs(spark, data_dir)
    return enrich_with_catalog(inputs.read("ratings"), inputs.movies)


ENRICH_RATINGS_SQL = (
    "SELECT r.*, title, genres FROM ratings r LEFT JOIN movies USING (movie_id)"
)


def input_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the data quality violations in the ratings and the catalog."""
    inputs = QueryInputs(spark, data_dir)
    return audit_inputs(inputs.read("ratings"), inputs.movies)


INPUT_QUALITY_AUDIT_SQL = """
    SELECT 'null_user' AS finding, count(*) AS n FROM ratings WHERE user_id IS NULL
    UNION ALL SELECT 'null_movie', count(*) FROM ratings WHERE movie_id IS NULL
    UNION ALL SELECT 'null_rating', count(*) FROM ratings WHERE rating IS NULL
    UNION ALL SELECT 'null_ts', count(*) FROM ratings WHERE ts IS NULL
    UNION ALL SELECT 'off_scale', count(*) FROM ratings
        WHERE rating NOT IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5)
    UNION ALL SELECT 'uncatalogued', count(movie_id) FROM ratings ANTI JOIN movies USING (movie_id)
    UNION ALL SELECT 'repeated_row', count(*) - count(DISTINCT (user_id, movie_id, rating, ts))
        FROM ratings
    UNION ALL SELECT 'repeated_pair', count(*) - count(DISTINCT (user_id, movie_id)) FROM ratings
        WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
    UNION ALL SELECT 'catalog_null_id', count(*) FROM movies WHERE movie_id IS NULL
    UNION ALL SELECT 'catalog_repeated_id', count(movie_id) - count(DISTINCT movie_id) FROM movies
    UNION ALL SELECT 'catalog_no_genres', count(*) FROM movies WHERE coalesce(genres, '') = ''
"""
