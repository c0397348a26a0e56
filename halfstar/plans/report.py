"""Compute the summary metrics and chart data for the model report."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.operators import diagnostics, evaluation
from halfstar.operators.catalog import GenreCatalog, filter_valid_ratings
from halfstar.operators.effects import fit
from halfstar.operators.grid import score_grid
from halfstar.operators.model import GENRE
from halfstar.operators.tuning import (
    SHRINKAGE_GRID,
    select_best_shrinkage,
    tuning_curve_to_df,
)
from halfstar.scale.frames import alias_columns, run_concurrently
from halfstar.scale.scratch import scratch_scope
from halfstar.sources.versions import VersionContent, VersionedFolder


def publish_report_figures(
    ratings: DataFrame,
    movies: DataFrame,
    tuning: DataFrame,
    holdout: DataFrame,
    output: str,
) -> DataFrame:
    """Publish `figures`, `genre_histogram`, `effect_spread` and `tuning_curve`; return `figures`.

    `figures` is a single row. For `tuning` it reports the RMSE with two and with three
    unregularized effects, the improvement between them, and the RMSE at the best shrinkage. For
    `holdout` it reports the RMSE of the unregularized and final models. All models are fitted on
    `ratings`.
    """
    spark = ratings.sparkSession
    with scratch_scope(spark):
        report = _build_report(
            filter_valid_ratings(ratings),
            movies,
            filter_valid_ratings(tuning),
            filter_valid_ratings(holdout),
        )
        return VersionedFolder(spark, output).publish(report).read("figures")


def _build_report(
    train: DataFrame, movies: DataFrame, tuning: DataFrame, holdout: DataFrame
) -> VersionContent:
    spark = train.sparkSession
    eval_sets = {"tuning": tuning, "holdout": holdout}
    unregularized_model, curves, tuning_with_genres = run_concurrently(
        spark,
        [
            lambda: fit(train, movies=movies),
            lambda: score_grid(train, eval_sets, SHRINKAGE_GRID, movies=movies),
            lambda: GenreCatalog(movies).with_genres(tuning),
        ],
    )
    tuning_curve = curves["tuning"]
    holdout_curve = curves["holdout"]
    best_lam = select_best_shrinkage(tuning_curve)
    metrics = {
        "n_train": F.lit(unregularized_model.n_train).cast("bigint"),
        "mu": unregularized_model.mean,
        "n_genres": F.lit(unregularized_model.tables[GENRE].n_rows).cast("bigint"),
        "rmse_two": F.col("rmse_old"),
        "rmse_three": F.col("rmse_new"),
        "gain_pct": F.col("pct"),
        "best_lam": F.lit(best_lam),
        "rmse_best": F.lit(tuning_curve[best_lam].rmse).cast("double"),
        "rmse_plain": F.lit(holdout_curve[0.0].rmse).cast("double"),
        "rmse_final": F.lit(holdout_curve[best_lam].rmse).cast("double"),
    }
    tables = {
        "figures": evaluation.evaluate_last_effect_gain(
            unregularized_model, tuning_with_genres
        ).select(alias_columns(metrics)),
        "genre_histogram": diagnostics.histogram(unregularized_model),
        "effect_spread": diagnostics.spread(unregularized_model),
        "tuning_curve": tuning_curve_to_df(spark, tuning_curve),
    }
    return VersionContent(tables)
