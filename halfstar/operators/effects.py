"""Fit the additive effects model.

Effects are fitted sequentially in one pass, each on the residuals of the previous ones. The effect
of a key with `n` rows is their residual sum divided by `n + lam`, so the shrinkage `lam` pulls
effects based on few ratings towards zero, and `lam = 0` gives unregularized means.
"""

import math
from collections.abc import Sequence
from contextlib import ExitStack
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.dates import epoch_to_month
from halfstar.operators.catalog import WEIGHT_COL, row_weight, join_catalog_genres
from halfstar.operators.model import (
    GENRE,
    MONTH,
    MOVIE,
    STANDARD_EFFECTS,
    USER,
    Effect,
    EffectsModel,
    FamilyMember,
    ModelFamily,
)
from halfstar.scale.frames import alias_columns, short_tasks, total
from halfstar.scale.scratch import SizedTable, with_size_bound, materialize
from halfstar.scale.skew import KeyGroups, lookup

DEFAULT_SHRINKAGE = 5.0


def compute_global_mean(rows: DataFrame, label: str = "rating") -> DataFrame:
    """Return a single row with the non-null label count `n` and the mean label `mu`."""
    return rows.agg(F.count(label).alias("n"), F.avg(label).alias("mu"))


def add_month_key(rows: DataFrame) -> DataFrame:
    """Add the key column of the `MONTH` effect."""
    return rows.withColumn(MONTH.key, epoch_to_month("ts"))


def shrunken_effect(residual_sum: Column, n: Column, lam: float) -> Column:
    """Return the regularized effect `residual_sum / (n + lam)`, or null if there are no rows."""
    return residual_sum / F.when(n > 0, n + lam)


def fit(
    rows: DataFrame,
    lam: float = 0.0,
    effects: Sequence[Effect] = STANDARD_EFFECTS,
    label: str = "rating",
    *,
    movies: DataFrame | None = None,
) -> EffectsModel:
    """Fit `effects` in order. Rows must have a finite label and non-null required keys.

    If the rows have no `genres`, pass the `movies` catalog to supply them. This gives the same
    model as joining the catalog beforehand, but avoids the row-level join.
    """
    return fit_family(rows, [lam], effects, label, movies=movies).model(0)


def fit_family(
    rows: DataFrame,
    lams: Sequence[float],
    effects: Sequence[Effect] = STANDARD_EFFECTS,
    label: str = "rating",
    *,
    movies: DataFrame | None = None,
    subsets: Sequence[Column] | None = None,
) -> ModelFamily:
    """Fit a model like `fit` for each of a few shrinkage values, sharing one scan per effect.

    `subsets`, if given, holds one predicate per model that selects its training rows. To compare
    many shrinkage values without keeping their models, see `grid.score_grid`.
    """
    validate_shrinkages(lams)
    if movies is not None and effects[0] != MOVIE:
        raise ValueError(
            "the catalog can supply the genres only if the movie effect comes first"
        )
    label_value = F.col(label).cast("double")
    labels = (
        [F.when(subset, label_value) for subset in subsets]
        if subsets
        else [label_value] * len(lams)
    )
    family = _fit_first_effect(rows, tuple(effects), lams, labels, movies)

    keys = [effect.key for effect in effects if movies is None or effect != GENRE]
    centred_labels = {
        _residual_col_name(member): labels[member.number] - member.mean
        for member in family.members
    }
    n_rows = max(member.n_train for member in family.members)
    with short_tasks(rows.sparkSession, n_rows):
        remaining_tables = _fit_remaining_effects(
            with_size_bound(rows.select(*keys, *alias_columns(centred_labels)), n_rows),
            effects,
            family,
        )
    return replace(family, tables=family.tables | remaining_tables)


def validate_shrinkages(lams: Sequence[float]) -> None:
    if not lams or not all(0 <= lam < math.inf for lam in lams):
        raise ValueError(
            f"expected one or more finite shrinkages of at least 0, not {lams}"
        )


def _fit_first_effect(
    rows: DataFrame,
    effects: tuple[Effect, ...],
    lams: Sequence[float],
    labels: Sequence[Column],
    movies: DataFrame | None,
) -> ModelFamily:
    """Fit the first effect and each member's global mean in one scan; both need only raw totals."""
    first_effect, aggregates = effects[0], {}
    for i, label in enumerate(labels):
        aggregates |= {f"_n{i}": F.count(label), f"_total{i}": F.sum(label)}
    by_key = rows.groupBy(first_effect.key).agg(*alias_columns(aggregates))
    multiplicity = 1
    if movies is not None:
        by_key, multiplicity = join_catalog_genres(by_key, movies), F.col("n_listings")
    key_stats = materialize(
        by_key, **{name: total(F.col(name) * row_weight(by_key)) for name in aggregates}
    )

    members, columns = [], [first_effect.key]
    for i, lam in enumerate(map(float, lams)):
        count_col, sum_col = f"_n{i}", f"_total{i}"
        n_train = key_stats.totals[count_col]
        mu = key_stats.totals[sum_col] / n_train if n_train else None
        member = FamilyMember(i, lam, mu, n_train, effects)
        n = F.col(count_col) * multiplicity
        effect_value = shrunken_effect(
            F.col(sum_col) * multiplicity - n * member.mean, n, lam
        )
        columns += alias_columns(
            {
                member.count_column(first_effect): n,
                member.column(first_effect): effect_value,
            }
        )
        members.append(member)

    if movies is None:
        table = key_stats.select(*columns)
        return ModelFamily(members, {first_effect: table}, listings=table)
    table = key_stats.where(F.col("is_first_listing")).select(*columns)
    listings = key_stats.select(*columns, "genres", WEIGHT_COL)
    return ModelFamily(members, {first_effect: table}, listings)


def _residual_col_name(member: FamilyMember) -> str:
    return f"_residual{member.number}"


def _fit_remaining_effects(
    rows: SizedTable, effects: Sequence[Effect], family: ModelFamily
) -> dict[Effect, SizedTable]:
    """Fit every effect after the first and return their tables.

    A large input may have too many users to broadcast. It is then partitioned by user once, and
    that shuffle is reused both to fit the user effects and to subtract them for later effects.
    """
    members = family.members
    residuals = rows.df
    tables = {}
    # The fitted effect not yet subtracted from the residuals, if any, and its values.
    pending_effect = effects[0]
    values = _drop_count_columns(family.listings, effects[0], members)
    with ExitStack() as cache_stack:
        for effect in effects[1:]:
            is_last = effect == effects[-1]
            if effect == USER and not is_last and not rows.is_small:
                transform_args, groups = (
                    _join_and_subtract_effect,
                    pending_effect,
                    values,
                    members,
                ), KeyGroups.of(residuals, USER.key)
                # A broadcast join can follow the repartition. A shuffle join would undo it.
                groups = (
                    groups if values.is_small else groups.transform(*transform_args)
                )
                groups = cache_stack.enter_context(groups.cached())
                groups = (
                    groups.transform(*transform_args) if values.is_small else groups
                )
                fitted = groups.aggregate(
                    **_effect_aggregates(groups.ordinary, effect, members)
                )
                tables[effect] = materialize(fitted)
                joined = groups.joined(
                    _drop_count_columns(tables[effect], effect, members).df
                ).rows()
                residuals, pending_effect = (
                    _subtract_effect(joined, effect, members),
                    None,
                )
                continue
            if pending_effect:
                residuals = _join_and_subtract_effect(
                    residuals, pending_effect, values, members
                )
                if not is_last and not values.is_small:
                    # Materialize so that the remaining effects do not each repeat the shuffle join.
                    residuals = materialize(residuals).df
            fitted = residuals.groupBy(effect.key).agg(
                *alias_columns(_effect_aggregates(residuals, effect, members))
            )
            tables[effect] = materialize(fitted)
            pending_effect, values = effect, _drop_count_columns(
                tables[effect], effect, members
            )
    return tables


def _drop_count_columns(
    table: SizedTable, effect: Effect, members: Sequence[FamilyMember]
) -> SizedTable:
    return table.derive(
        table.df.drop(*(member.count_column(effect) for member in members))
    )


def _join_and_subtract_effect(
    residuals: DataFrame,
    effect: Effect,
    values: SizedTable,
    members: Sequence[FamilyMember],
) -> DataFrame:
    joined = lookup(residuals, values, effect.key, match_nulls=effect.nullable)
    return _subtract_effect(joined, effect, members)


def _subtract_effect(
    joined: DataFrame, effect: Effect, members: Sequence[FamilyMember]
) -> DataFrame:
    """Subtract a fitted effect from each member's residual, then drop its key and value columns."""
    updated_residuals = {
        _residual_col_name(member): F.col(_residual_col_name(member))
        - F.col(member.column(effect))
        for member in members
    }
    return joined.withColumns(updated_residuals).drop(
        effect.key, *(member.column(effect) for member in members)
    )


def _effect_aggregates(
    residuals: DataFrame, effect: Effect, members: Sequence[FamilyMember]
) -> dict[str, Column]:
    """Return the per-key aggregate expressions for each member's weighted count and effect."""
    weight, columns = row_weight(residuals), {}
    for member in members:
        residual = F.col(_residual_col_name(member))
        n = F.sum(F.when(residual.isNotNull(), weight))
        residual_sum = F.sum(weight * residual)
        columns[member.count_column(effect)] = n
        columns[member.column(effect)] = shrunken_effect(residual_sum, n, member.lam)
    return columns
