"""Batch replay of online learning: predictions from a model that is updated after every event.

Per-event updates need not run sequentially, because an effect is a shrunken mean. Its value just
before an event follows from the fitted total and a running sum over the key's earlier events. The
replay therefore takes one scan per effect, each on the residuals of the previous effect.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.operators.effects import shrunken_effect
from halfstar.operators.model import Effect, EffectsModel
from halfstar.scale.scans import running
from halfstar.scale.scratch import materialize
from halfstar.scale.skew import lookup

ARRIVAL_ORDER = ("received_at", "event_id")


def replay_events(
    model: EffectsModel, events: DataFrame, order_by: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """Add the online `prediction`, `fallback` and the static model's `frozen` to valid events.

    Each event is predicted from the model's training rows and the preceding events in `order_by`,
    which must have no ties. The global mean is not updated, and a row's residual is fixed when the
    row is learnt. An event falls back to the global mean if any of its keys has no rows yet.
    """
    initial_state = {
        "_residual": F.col("rating") - model.mean,
        "_online": model.mean,
        "_frozen": model.mean,
        "_is_unknown": F.lit(False),
    }
    replayed = events.withColumns(initial_state)
    for effect in model.tables:
        replayed = _apply_online_effect(model, effect, replayed, order_by)
    return replayed.select(
        *events.columns,
        F.coalesce("_online", model.mean).alias("prediction"),
        F.col("_is_unknown").alias("fallback"),
        F.coalesce("_frozen", model.mean).alias("frozen"),
    )


def _apply_online_effect(
    model: EffectsModel, effect: Effect, events: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Subtract the effect's pre-event value from each residual and add it to the prediction."""
    running_sums = {"_n_earlier": F.lit(1), "_left_earlier": F.col("_residual")}
    materialized = materialize(events)
    cumulative = running(
        materialized, effect.key, order_by, sums=running_sums, with_own_row=False
    )
    fitted = model.tables[effect].select(
        effect.key, F.col("n").alias("_n_fitted"), F.col(effect.column).alias("_fitted")
    )
    joined = lookup(
        cumulative,
        fitted,
        effect.key,
        match_nulls=effect.nullable,
        keys_from=materialized.df,
    )

    n_fitted = F.coalesce("_n_fitted", F.lit(0))
    fitted_residual_sum = F.coalesce("_fitted", F.lit(0.0)) * (n_fitted + model.lam)
    n = n_fitted + F.col("_n_earlier")
    online_effect = shrunken_effect(
        fitted_residual_sum + F.col("_left_earlier"), n, model.lam
    )
    updated_state = {
        "_residual": F.col("_residual") - F.coalesce(online_effect, F.lit(0.0)),
        "_online": F.col("_online") + online_effect,
        "_frozen": F.col("_frozen") + F.col("_fitted"),
        "_is_unknown": F.col("_is_unknown") | (n == 0),
    }
    return joined.withColumns(updated_state).select(events.columns)
