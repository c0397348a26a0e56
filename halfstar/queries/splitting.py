"""Analyses that split the ratings and restrict a holdout to users and movies seen in training."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.operators import coverage, splits
from halfstar.queries.inputs import QueryInputs

_FLAGGED_HOLDOUT = """(
    SELECT *,
           NOT EXISTS (SELECT 1 FROM ratings r WHERE r.user_id = h.user_id) AS unknown_user,
           NOT EXISTS (SELECT 1 FROM ratings r WHERE r.movie_id = h.movie_id) AS unknown_movie
    FROM holdout_ratings h
)"""


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid ratings with exactly 10% of each rating stratum flagged as holdout."""
    return splits.stratified_split(QueryInputs(spark, data_dir).train)


def covered_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the valid ratings into `dev` and a `validation` set with no unseen users or movies."""
    return splits.covered_holdout(QueryInputs(spark, data_dir).train)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the valid ratings into `train`, `test` and `validation` (about 81%, 9% and 10%)."""
    return splits.train_test_split(QueryInputs(spark, data_dir).train)


def keep_known_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdout rows whose user and movie both appear in the rating history."""
    inputs = QueryInputs(spark, data_dir)
    return coverage.filter_known(inputs.read("holdout_ratings"), inputs.read("ratings"))


KEEP_KNOWN_ENTITIES_SQL = f"""
    SELECT user_id, movie_id, rating, ts FROM {_FLAGGED_HOLDOUT}
    WHERE NOT unknown_user AND NOT unknown_movie
"""


def removed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cold-start holdout rows, flagging whether the user or movie ID is unknown."""
    inputs = QueryInputs(spark, data_dir)
    return coverage.removed(inputs.read("holdout_ratings"), inputs.read("ratings"))


REMOVED_ROWS_SQL = (
    f"SELECT * FROM {_FLAGGED_HOLDOUT} WHERE unknown_user OR unknown_movie"
)


def append_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the development set: the rating history plus the cold-start holdout rows."""
    inputs = QueryInputs(spark, data_dir)
    return coverage.append_removed(
        inputs.read("holdout_ratings"), inputs.read("ratings")
    )


APPEND_REMOVED_SQL = f"""
    SELECT * FROM ratings UNION ALL SELECT user_id, movie_id, rating, ts FROM ({REMOVED_ROWS_SQL})
"""
