"""Shrinkage tuning, and analyses of how the error depends on shrinkage and on the training data.

All inputs are valid ratings with a `genres` column. If the `movies` catalog is passed, it supplies
the genres instead.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.chance import uniform
from halfstar.functions.errors import SUMMATION_TOLERANCE
from halfstar.operators.effects import DEFAULT_SHRINKAGE, fit_family
from halfstar.operators.evaluation import compare_models
from halfstar.operators.grid import (
    TRAIN,
    ScoreCurve,
    Score,
    Shrinkage,
    score_folds,
    score_grid,
)
from halfstar.operators.splits import (
    DEFAULT_SEED,
    DEFAULT_HOLDOUT_FRACTION,
    find_time_cutoff,
)
from halfstar.scale.frames import short_tasks, create_small_df
from halfstar.scale.identity import ROW_ID, identify

# Candidate shrinkage values: 0, 0.25, ..., 10.
SHRINKAGE_GRID = tuple(i / 4 for i in range(41))
COARSE_GRID = (0.0, 2.5, 5.0, 7.5, 10.0)
NUM_FOLDS = 5
LEARNING_CURVE_PERCENTS = (25, 50, 75, 90, 100)


def sweep_shrinkage(
    train: DataFrame,
    tuning: DataFrame,
    grid: Sequence[float] = SHRINKAGE_GRID,
    *,
    movies: DataFrame | None = None,
) -> ScoreCurve:
    """Fit on `train` and score on `tuning` for each shrinkage in `grid`."""
    return score_grid(train, {"tuning": tuning}, grid, movies=movies)["tuning"]


def select_best_shrinkage(curve: ScoreCurve) -> float:
    """Return the shrinkage with the lowest RMSE; the smallest one on a tie or if none has an RMSE."""
    rmse_by_lam = {lam: score.rmse or 0.0 for lam, score in curve.items()}
    min_rmse = min(rmse_by_lam.values())
    return float(
        min(
            lam
            for lam, rmse in rmse_by_lam.items()
            if rmse <= min_rmse + SUMMATION_TOLERANCE
        )
    )


def best_point_to_df(spark: SparkSession, curve: ScoreCurve) -> DataFrame:
    """Return a single-row DataFrame with the best `lam` and its `rmse`."""
    lam = select_best_shrinkage(curve)
    return create_small_df(spark, [(lam, curve[lam].rmse)], "lam DOUBLE, rmse DOUBLE")


def tuning_curve_to_df(spark: SparkSession, curve: ScoreCurve) -> DataFrame:
    """Return `(lam, rmse, baseline_rmse, is_best)`. The baseline is the RMSE at 0, if evaluated."""
    best_lam = select_best_shrinkage(curve)
    baseline_rmse = curve.get(0.0, Score()).rmse
    return create_small_df(
        spark,
        [
            (float(lam), score.rmse, baseline_rmse, lam == best_lam)
            for lam, score in curve.items()
        ],
        "lam DOUBLE, rmse DOUBLE, baseline_rmse DOUBLE, is_best BOOLEAN",
    )


def build_validation_report(
    train: DataFrame,
    tuning: DataFrame,
    holdout: DataFrame,
    grid: Sequence[float] = SHRINKAGE_GRID,
    *,
    movies: DataFrame | None = None,
) -> DataFrame:
    """Score the unregularized `plain` model and the `final` one (tuned on `tuning`) on `holdout`."""
    curves = score_grid(
        train, {"tuning": tuning, "holdout": holdout}, [0.0, *grid], movies=movies
    )
    best_lam = select_best_shrinkage({lam: curves["tuning"][lam] for lam in grid})
    scores = curves["holdout"]
    return create_small_df(
        train.sparkSession,
        [
            (name, lam, scores[lam].n, scores[lam].n_missing, scores[lam].rmse)
            for name, lam in (("plain", 0.0), ("final", best_lam))
        ],
        "model STRING, lam DOUBLE, n BIGINT, n_missing BIGINT, rmse DOUBLE",
    )


def grid_search_per_effect(
    train: DataFrame,
    tuning: DataFrame,
    values: Sequence[float] = COARSE_GRID,
    *,
    movies: DataFrame | None = None,
) -> DataFrame:
    """Compute the `rmse` on `tuning` for every combination of `values` across the three effects."""
    grid = [Shrinkage(*lams) for lams in product(map(float, values), repeat=3)]
    curve = score_grid(train, {"tuning": tuning}, grid, movies=movies)["tuning"]
    return create_small_df(
        train.sparkSession,
        [(*shrinkage, score.rmse) for shrinkage, score in curve.items()],
        "lam_movie DOUBLE, lam_user DOUBLE, lam_genre DOUBLE, rmse DOUBLE",
    )


def compute_overfitting_gap(
    train: DataFrame,
    tuning: DataFrame,
    grid: Sequence[float] = SHRINKAGE_GRID,
    *,
    movies: DataFrame | None = None,
) -> DataFrame:
    """Compute the training RMSE, the tuning RMSE and the `gap` between them for each `lam`."""
    curves = score_grid(
        train, {"tuning": tuning}, grid, movies=movies, score_train=True
    )
    rmse_df = create_small_df(
        train.sparkSession,
        [
            (float(lam), curves[TRAIN][lam].rmse, curves["tuning"][lam].rmse)
            for lam in grid
        ],
        "lam DOUBLE, rmse_train DOUBLE, rmse_tuning DOUBLE",
    )
    return rmse_df.withColumn("gap", F.col("rmse_tuning") - F.col("rmse_train"))


def add_seeded_random(df: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Select the model columns and add `chance`, a seeded uniform independent across duplicates."""
    columns = ["user_id", "movie_id", "rating", "genres"]
    with_row_ids = identify(df.select(columns)).df
    return with_row_ids.select(*columns, uniform(ROW_ID, F.lit(seed)).alias("chance"))


def cross_validate(
    df: DataFrame,
    grid: Sequence[float] = SHRINKAGE_GRID,
    num_folds: int = NUM_FOLDS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return `(lam, n, rmse, is_best)` from the `n` out-of-fold predictions over random folds."""
    if num_folds < 2:
        raise ValueError(f"cross-validation needs at least two folds, not {num_folds}")
    with_folds = add_seeded_random(df, seed).withColumn(
        "fold", F.floor(F.col("chance") * num_folds)
    )
    with short_tasks(df.sparkSession, with_folds.count()):
        pooled_scores = score_folds(with_folds, num_folds, grid)
    best_lam = select_best_shrinkage(pooled_scores)
    return create_small_df(
        df.sparkSession,
        [
            (float(lam), score.n, score.rmse, lam == best_lam)
            for lam, score in pooled_scores.items()
        ],
        "lam DOUBLE, n BIGINT, rmse DOUBLE, is_best BOOLEAN",
    )


def compute_learning_curve(
    train: DataFrame,
    tuning: DataFrame,
    percents: Sequence[int] = LEARNING_CURVE_PERCENTS,
    lam: float = DEFAULT_SHRINKAGE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return `(pct, n_train, n, rmse)` for models fitted on nested random subsets of `train`."""
    subsets = [F.col("chance") < pct / 100 for pct in percents]
    models = fit_family(
        add_seeded_random(train, seed), [lam] * len(percents), subsets=subsets
    )
    scores = compare_models(models, percents, tuning)
    return scores.select(F.col("model").alias("pct"), "n_train", "n", "rmse")


def backtest(
    df: DataFrame,
    lams: Sequence[float] = (0.0, DEFAULT_SHRINKAGE),
    test_fraction: float = DEFAULT_HOLDOUT_FRACTION,
) -> DataFrame:
    """Fit on ratings up to `cut_ts` and score the later ones. Rows with a null `ts` are ignored."""
    cutoff = F.lit(find_time_cutoff(df, test_fraction)).cast("bigint")
    models = fit_family(df.where(F.col("ts") <= cutoff), lams)
    scores = compare_models(models, range(len(lams)), df.where(F.col("ts") > cutoff))
    return scores.select(
        "lam",
        cutoff.alias("cut_ts"),
        "n_train",
        F.col("n").alias("n_test"),
        "n_missing",
        "rmse",
    )
