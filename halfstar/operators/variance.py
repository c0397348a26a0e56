"""Variance components of each effect, and the shrinkage they imply.

An unregularized effect is its true value plus sampling noise from its few ratings. The method of
moments separates the two variances, and their ratio is the optimal shrinkage for the effect.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.operators.model import STANDARD_EFFECTS, Effect
from halfstar.scale.frames import create_small_df, total
from halfstar.scale.scratch import SizedTable, materialize
from halfstar.scale.skew import lookup

# An effect variance below this is treated as zero, which would imply infinite shrinkage.
MIN_VARIANCE = 1e-9

_SCHEMA = (
    "kind STRING, n_effects BIGINT, noise_var DOUBLE, effect_var DOUBLE, lam DOUBLE"
)


def estimate_variance_components(
    df: DataFrame, effects: Sequence[Effect] = STANDARD_EFFECTS
) -> DataFrame:
    """Return `(kind, n_effects, noise_var, effect_var, lam)` for unregularized, sequential effects.

    `noise_var` is the within-group variance of the residuals from earlier effects, and `effect_var`
    is the variance between the true group means. Values that cannot be estimated are null: both
    variances if no group has two rows, and `effect_var` if there is only one group.
    """
    global_mean = F.lit(df.agg(F.avg("rating")).first()[0]).cast("double")
    residuals = df.select(
        *(e.key for e in effects), (F.col("rating") - global_mean).alias("residual")
    )
    report_rows = []
    for n_processed, effect in enumerate(effects, start=1):
        group_stats = _compute_group_stats(residuals, effect)
        report_rows.append(
            (effect.name, group_stats.n_rows, *_estimate_from_moments(group_stats))
        )
        if n_processed == len(effects):
            break
        means = group_stats.select(effect.key, "mean")
        joined = lookup(residuals, means, effect.key, match_nulls=effect.nullable)
        next_residual = F.col("residual") - F.col("mean")
        residuals = joined.withColumn("residual", next_residual).drop(
            effect.key, "mean"
        )
        if not means.is_small and n_processed + 1 < len(effects):
            # Several effects remain, so materialize to avoid repeating the shuffle join for each.
            residuals = materialize(residuals).df
    return create_small_df(df.sparkSession, report_rows, _SCHEMA)


def _compute_group_stats(residuals: DataFrame, effect: Effect) -> SizedTable:
    """Compute each key's mean residual and the within/between-key sums of squares in one scan."""
    group_stats = residuals.groupBy(effect.key).agg(
        F.count("*").alias("n"),
        F.avg("residual").alias("mean"),
        F.var_pop("residual").alias("spread"),
    )
    n, mean = F.col("n"), F.col("mean")
    return materialize(
        group_stats,
        n=total(n),
        n_squared=total(n.cast("decimal(19, 0)") * n),
        within=total(n * F.col("spread")),
        between=total(n * mean * mean),
    )


def _estimate_from_moments(
    group_stats: SizedTable,
) -> tuple[float | None, float | None, float | None]:
    n = group_stats.totals["n"]
    n_groups = group_stats.n_rows
    if n == n_groups:
        return None, None, None
    noise_var = group_stats.totals["within"] / (n - n_groups)
    if n_groups == 1:
        return noise_var, None, None
    effective_n = (n * n - int(group_stats.totals["n_squared"])) / n
    effect_var = max(
        (group_stats.totals["between"] - (n_groups - 1) * noise_var) / effective_n, 0.0
    )
    return (
        noise_var,
        effect_var,
        noise_var / effect_var if effect_var >= MIN_VARIANCE else None,
    )
