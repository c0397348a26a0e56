"""Evaluation metrics for fitted models. Every RMSE includes rows that fall back to the mean."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.chance import uniform, poisson_from_uniform
from halfstar.functions.errors import SUMMATION_TOLERANCE, percent_improvement, rmse
from halfstar.operators.model import MOVIE, USER, Effect, EffectsModel, ModelFamily
from halfstar.scale.frames import alias_columns, choose_num_partitions, stack_aggregates
from halfstar.scale.identity import ROW_ID, identify

BOOTSTRAP_RESAMPLES = 200


def evaluate_model(model: EffectsModel, df: DataFrame) -> DataFrame:
    """Return one row with the row count `n`, the mean-fallback count `n_missing` and the `rmse`."""
    return model.attach(df).agg(*_accuracy_aggregates(model.estimate(), model.mean))


def compare_models(
    family: ModelFamily, names: Sequence[str | int], df: DataFrame
) -> DataFrame:
    """Return each member's name as `model`, its `lam`, `n_train` and `evaluate_model` metrics."""
    return stack_aggregates(
        family.attach(df),
        (
            [
                F.lit(name).alias("model"),
                F.lit(member.lam).alias("lam"),
                F.lit(member.n_train).cast("bigint").alias("n_train"),
                *_accuracy_aggregates(member.estimate(), member.mean),
            ]
            for name, member in zip(names, family.members, strict=True)
        ),
    )


def evaluate_by_effect(model: EffectsModel, df: DataFrame) -> DataFrame:
    """Evaluate the mean baseline, then add one effect at a time; `model` labels each stage."""
    effects = list(model.tables)

    def build_metrics(included: list[Effect]) -> list[Column]:
        name = "_".join(effect.name for effect in included) or "mean"
        return [
            F.lit(name).alias("model"),
            *_accuracy_aggregates(model.estimate(included), model.mean),
        ]

    return stack_aggregates(
        model.attach(df), (build_metrics(effects[:n]) for n in range(len(effects) + 1))
    )


def _prediction_error(estimate: Column, mean: Column) -> Column:
    return F.col("rating") - F.coalesce(estimate, mean)


def _accuracy_aggregates(estimate: Column, mean: Column) -> list[Column]:
    n_missing = F.count_if(estimate.isNull())
    rmse_col = rmse(_prediction_error(estimate, mean))
    return alias_columns({"n": F.count("*"), "n_missing": n_missing, "rmse": rmse_col})


def evaluate_last_effect_gain(model: EffectsModel, df: DataFrame) -> DataFrame:
    """Return one row with the RMSE without and with the last effect, the gain `pct`, and `z`.

    `z` is the paired test statistic of the per-row differences in squared error. A value above
    about 2 indicates a statistically significant gain.
    """
    old_error = model.error(list(model.tables)[:-1])
    new_error = model.error()
    squared_error_diff = F.pow(old_error, 2) - F.pow(new_error, 2)
    stddev = F.stddev_samp(squared_error_diff)
    z = (
        F.avg(squared_error_diff)
        * F.sqrt(F.count("*"))
        / F.when(stddev > SUMMATION_TOLERANCE, stddev)
    )
    return model.attach(df).agg(
        F.count("*").alias("n"),
        rmse(old_error).alias("rmse_old"),
        rmse(new_error).alias("rmse_new"),
        percent_improvement(rmse(old_error), rmse(new_error)).alias("pct"),
        z.alias("z"),
    )


def evaluate_cold_start(model: EffectsModel, df: DataFrame) -> DataFrame:
    """Return one row of cold-start metrics.

    Counts the rows missing each effect and those missing any effect, and reports the RMSE
    separately for known and fallback rows.
    """
    is_missing = model.estimate().isNull()
    return model.attach(df).agg(
        F.count("*").alias("n"),
        *(
            F.count_if(F.isnull(effect.column)).alias(f"n_no_{effect.name}")
            for effect in model.tables
        ),
        F.count_if(is_missing).alias("n_missing"),
        rmse(F.when(~is_missing, model.error())).alias("rmse_known"),
        rmse(F.when(is_missing, model.error())).alias("rmse_fallback"),
    )


def evaluate_by_support(
    family: ModelFamily, names: Sequence[str], df: DataFrame
) -> DataFrame:
    """Return `(kind, support, n, rmse_<name>...)` for members fitted on the same training data.

    Each row counts once for its movie and once for its user. `support` is that entity's number of
    training ratings, rounded down to a power of ten, or 0 if it has none.
    """

    def support_bucket(effect: Effect) -> Column:
        n_digits = F.length(
            F.col(family.members[0].count_column(effect)).cast("string")
        )
        bucket = F.coalesce(F.pow(10, n_digits - 1).cast("bigint"), F.lit(0))
        return F.struct(F.lit(effect.name).alias("kind"), bucket.alias("support"))

    rmse_aggs = {
        f"rmse_{name}": rmse(_prediction_error(member.estimate(), member.mean))
        for name, member in zip(names, family.members, strict=True)
    }
    exploded_df = family.attach(df).select(
        "*", F.inline(F.array(support_bucket(MOVIE), support_bucket(USER)))
    )
    return exploded_df.groupBy("kind", "support").agg(
        F.count("*").alias("n"), *alias_columns(rmse_aggs)
    )


def bootstrap_rmse_interval(
    model: EffectsModel,
    df: DataFrame,
    confidence: float = 0.95,
    resamples: int = BOOTSTRAP_RESAMPLES,
    seed: int = 1,
) -> DataFrame:
    """Return one row with `n`, the `rmse`, and its bootstrap percentile interval `lo` to `hi`.

    Uses the Poisson bootstrap: each resample weights every row by a Poisson(1) draw, which samples
    with replacement without coordination between tasks (Hanley and MacGibbon, 2006). Only partial
    sums of the resamples are shuffled.
    """
    with_ids = identify(df)
    errors_df = model.attach(with_ids.df).select(
        ROW_ID, F.pow(model.error(), 2).alias("squared")
    )
    n_draws = with_ids.n_rows * resamples
    errors_df = errors_df.repartition(
        choose_num_partitions(df.sparkSession, n_draws), ROW_ID
    )
    # Resample 0 is the original, unweighted sample.
    draws_df = errors_df.withColumn(
        "resample", F.explode(F.sequence(F.lit(0), F.lit(resamples)))
    )
    draws_df = draws_df.withColumn("chance", uniform(ROW_ID, "resample", F.lit(seed)))
    is_original = F.col("resample") == 0
    weight = F.when(is_original, 1).otherwise(poisson_from_uniform(F.col("chance")))
    mse = F.try_divide(F.sum(weight * F.col("squared")), F.sum(weight))
    rmse_df = draws_df.groupBy("resample").agg(F.sqrt(mse).alias("rmse"))

    resampled_rmse = F.when(~is_original, F.col("rmse"))
    tail_prob = (1 - confidence) / 2
    return rmse_df.agg(
        F.lit(with_ids.n_rows).cast("bigint").alias("n"),
        F.max(F.when(is_original, F.col("rmse"))).alias("rmse"),
        F.percentile(resampled_rmse, tail_prob).alias("lo"),
        F.percentile(resampled_rmse, 1 - tail_prob).alias("hi"),
    )
