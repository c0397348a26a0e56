"""Analyses that run each batch job once on the typed tables and publish to a scratch folder."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.plans.audits import remove_leaked_ratings
from halfstar.plans.refresh import refresh_model
from halfstar.plans.report import publish_report_figures
from halfstar.plans.scoring import save_tuned_model, score_ratings
from halfstar.queries.inputs import QueryInputs
from halfstar.queries.prediction import RMSE_IMPROVEMENT_SQL
from halfstar.queries.sql_parts import (
    DISTINCT_EVENTS,
    HOLDOUT,
    N_MISSING,
    RMSE,
    REGULARIZED_GRID,
    TUNED_MODEL_CTES,
    VALID_RATING_FILTER,
    fitted,
    predicted,
    with_genres,
)
from halfstar.scale.scratch import scratch_path


def model_report_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all summary metrics for the model report as a single row."""
    inputs = QueryInputs(spark, data_dir)
    tables = inputs.read_each("ratings", "movies", "tuning_ratings", "holdout_ratings")
    return publish_report_figures(*tables, scratch_path(spark, "report"))


MODEL_REPORT_FIGURES_SQL = f"""
    WITH {TUNED_MODEL_CTES},
    validated AS (SELECT lam, {RMSE} AS rmse FROM {predicted(HOLDOUT)} GROUP BY lam)
    SELECT n_train, mu, (SELECT count(*) FROM genre_fit WHERE lam = 0) AS n_genres,
           rmse_old AS rmse_two, rmse_new AS rmse_three, pct AS gain_pct,
           best.lam AS best_lam, best.rmse AS rmse_best,
           (SELECT v.rmse FROM validated v WHERE v.lam = 0) AS rmse_plain,
           (SELECT v.rmse FROM validated v WHERE v.lam = best.lam) AS rmse_final
    FROM mean, best, ({RMSE_IMPROVEMENT_SQL})
"""


def save_final_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the model fitted with the best shrinkage and return its reloaded parameters."""
    tables = QueryInputs(spark, data_dir).read_each(
        "ratings", "movies", "tuning_ratings"
    )
    return save_tuned_model(*tables, scratch_path(spark, "model"))


SAVE_FINAL_MODEL_SQL = f"""
    WITH {TUNED_MODEL_CTES}
    SELECT * FROM (
        SELECT 'movie' AS kind, movie_id AS entity_id, NULL::VARCHAR AS genres, n_movie AS n,
               b_movie AS b, lam
        FROM movie_fit
        UNION ALL SELECT 'user', user_id, NULL, n_user, b_user, lam FROM user_fit
        UNION ALL SELECT 'genre', NULL, genres, n_genre, b_genre, lam FROM genre_fit
        UNION ALL SELECT 'mean', NULL, NULL, n_train, mu, lam FROM mean, grid
    )
    WHERE lam = (SELECT lam FROM best)
"""


def score_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the tuned model, then reload it from its folder to score the holdout ratings."""
    inputs = QueryInputs(spark, data_dir)
    model_folder = scratch_path(spark, "model")
    save_tuned_model(
        *inputs.read_each("ratings", "movies", "tuning_ratings"), model_folder
    )
    output = scratch_path(spark, "predictions")
    return score_ratings(model_folder, inputs.movies, inputs.holdout, output)


SCORE_WITH_SAVED_MODEL_SQL = f"""
    WITH {TUNED_MODEL_CTES}
    SELECT user_id, movie_id, rating, ts, genres, prediction, fallback FROM {predicted(HOLDOUT)}
    WHERE lam = (SELECT lam FROM best)
"""


def refresh_model_from_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdout metrics before and after appending the feed to the training data."""
    inputs = QueryInputs(spark, data_dir)
    tables = inputs.read_each("ratings", "movies", "rating_feed", "holdout_ratings")
    return refresh_model(*tables, scratch_path(spark, "refresh"))


_HISTORY_AND_FEED = f"""(
    SELECT * FROM ratings UNION ALL SELECT user_id, movie_id, rating, ts FROM {DISTINCT_EVENTS}
)"""
REFRESH_MODEL_FROM_FEED_SQL = " UNION ALL ".join(f"""(
        WITH {fitted(REGULARIZED_GRID, with_genres(table))}
        SELECT '{name}' AS model, (SELECT n_train FROM mean) AS n_train,
               (SELECT mu FROM mean) AS mu, {N_MISSING} AS n_missing, {RMSE} AS rmse
        FROM {predicted(HOLDOUT)}
    )""" for name, table in (("before", "ratings"), ("after", _HISTORY_AND_FEED)))


def audit_split_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count leaked user-movie pairs in the tuning and holdout sets and report the RMSE impact."""
    inputs = QueryInputs(spark, data_dir)
    tables = inputs.read_each("ratings", "movies", "tuning_ratings", "holdout_ratings")
    return remove_leaked_ratings(*tables, scratch_path(spark, "leaks"))


AUDIT_SPLIT_LEAKAGE_SQL = f"WITH {fitted(REGULARIZED_GRID)}" + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS dataset, count(*) AS n, count(leak) AS n_leaked, {RMSE} AS rmse_all,
           sqrt(avg((rating - prediction) ^ 2) FILTER (leak)) AS rmse_leaked,
           sqrt(avg((rating - prediction) ^ 2) FILTER (leak IS NULL)) AS rmse_clean
    FROM {predicted(with_genres(f"{name}_ratings"))}
    LEFT JOIN (SELECT DISTINCT user_id, movie_id, true AS leak FROM {prior_splits} WHERE {VALID_RATING_FILTER})
    USING (user_id, movie_id)
    """
    for name, prior_splits in (
        ("tuning", "ratings"),
        ("holdout", "(FROM ratings UNION ALL FROM tuning_ratings)"),
    )
)
