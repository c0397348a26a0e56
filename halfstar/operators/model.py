"""Fitted additive models of the form `rating = mu + movie effect + user effect + genre effect`."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.scale.frames import alias_columns
from halfstar.scale.scratch import SizedTable
from halfstar.scale.skew import lookup


@dataclass(frozen=True)
class Effect:
    """A model term with one value per distinct `key`, including the null key if `nullable`."""

    name: str
    key: str
    nullable: bool = False

    @property
    def column(self) -> str:
        return f"b_{self.name}"

    @property
    def count_column(self) -> str:
        return f"n_{self.name}"


MOVIE = Effect("movie", "movie_id")
USER = Effect("user", "user_id")
# The whole genres string is one category; it is never split, sorted or normalised.
GENRE = Effect("genre", "genres", nullable=True)
MONTH = Effect("month", "month_start", nullable=True)
STANDARD_EFFECTS = (MOVIE, USER, GENRE)


@dataclass(frozen=True)
class EffectsModel:
    """A fitted model. Tables have schema `(key, n, b_<name>)`; `mu` is None with no training data."""

    mu: float | None
    lam: float
    n_train: int
    tables: dict[Effect, SizedTable]

    @property
    def mean(self) -> Column:
        return F.lit(self.mu).cast("double")

    def table(self, effect: Effect) -> DataFrame:
        return self.tables[effect].df

    def attach(self, rows: DataFrame) -> DataFrame:
        """Join each effect's `b_<name>` column, which is null for keys unseen in training."""
        lookup_tables = {
            effect: table.select(effect.key, effect.column)
            for effect, table in self.tables.items()
        }
        return _join_effect_tables(rows, lookup_tables)

    def estimate(self, effects: Iterable[Effect] | None = None) -> Column:
        """Return `mu` plus `effects` (default: all), or null if any is missing. Requires `attach`."""
        selected_effects = self.tables if effects is None else effects
        return sum((F.col(effect.column) for effect in selected_effects), self.mean)

    def prediction(self, effects: Iterable[Effect] | None = None) -> Column:
        """Return the unrounded, unclipped `estimate`, falling back to `mu` where it is null."""
        return F.coalesce(self.estimate(effects), self.mean)

    def error(self, effects: Iterable[Effect] | None = None) -> Column:
        return F.col("rating") - self.prediction(effects)

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add `prediction` and a `fallback` flag marking rows that fell back to `mu`."""
        return self.attach(rows).select(
            *rows.columns,
            self.prediction().alias("prediction"),
            self.estimate().isNull().alias("fallback"),
        )


@dataclass(frozen=True)
class FamilyMember:
    """One model in a `ModelFamily`, with the names of its columns in the shared tables."""

    number: int
    lam: float
    mu: float | None
    n_train: int
    effects: tuple[Effect, ...]

    @property
    def mean(self) -> Column:
        return F.lit(self.mu).cast("double")

    def column(self, effect: Effect) -> str:
        return f"{effect.column}_{self.number}"

    def count_column(self, effect: Effect) -> str:
        return f"{effect.count_column}_{self.number}"

    def estimate(self) -> Column:
        """Return `mu` plus all effects, or null if any is missing. Requires `ModelFamily.attach`."""
        return sum((F.col(self.column(effect)) for effect in self.effects), self.mean)


@dataclass(frozen=True)
class ModelFamily:
    """Models fitted together that share one table, and therefore one join, per effect.

    `listings` is the first effect's table. If the family was fitted with a catalog, it also holds
    the `genres` and `WEIGHT_COL` columns from `catalog.join_catalog_genres`, so a single join adds
    all of them to the ratings.
    """

    members: list[FamilyMember]
    tables: dict[Effect, SizedTable]
    listings: SizedTable

    def attach(self, rows: DataFrame) -> DataFrame:
        """Join every member's effect and count columns."""
        return _join_effect_tables(rows, self.tables)

    def model(self, index: int) -> EffectsModel:
        """Return the member at `index` as a standalone model."""
        member, tables = self.members[index], {}
        for effect, table in self.tables.items():
            n = F.col(member.count_column(effect))
            value = F.col(member.column(effect))
            member_cols = alias_columns({"n": n, effect.column: value})
            tables[effect] = table.where(n > 0).select(effect.key, *member_cols)
        return EffectsModel(member.mu, member.lam, member.n_train, tables)


def _join_effect_tables(rows: DataFrame, tables: dict[Effect, SizedTable]) -> DataFrame:
    """Join the effect tables, running shuffle joins first to avoid shuffling broadcast columns."""
    joined_df = rows
    join_order = sorted(tables, key=lambda effect: tables[effect].is_small)
    for effect in join_order:
        joined_df = lookup(
            joined_df,
            tables[effect],
            effect.key,
            match_nulls=effect.nullable,
            keys_from=rows,
        )
    if join_order == list(tables):
        return joined_df
    added_cols = (
        name
        for effect, table in tables.items()
        for name in table.df.columns
        if name != effect.key
    )
    return joined_df.select(rows["*"], *added_cols)
