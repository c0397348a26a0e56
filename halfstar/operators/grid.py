"""Grid search over shrinkage values for the movie, user and genre model.

A whole grid shuffles no more than a single model does, because no table is built per shrinkage:

1. A movie's count and sum do not depend on the shrinkage, so they are joined to the rows once.
2. Training and evaluation rows are grouped by user together. A user's effects, one per
   shrinkage, are computed and applied in the same task.
3. The genre effect is never joined to a row. Within one genres value it shifts every error by the
   same amount, so the count, sum and sum of squares of the errors give the squared error exactly.
"""

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.operators.catalog import row_weight
from halfstar.operators.effects import validate_shrinkages, fit_family
from halfstar.operators.model import MOVIE, FamilyMember
from halfstar.scale.frames import alias_columns, run_concurrently, total, union_all
from halfstar.scale.skew import KeyGroups, lookup

# Result key for the scores on the training set.
TRAIN = "train"

# A slot is a (movie, user) shrinkage pair. Larger grids are batched into several passes to keep
# the generated code small enough to compile.
_ShrinkagePair = tuple[float, float]
MAX_SLOTS_PER_PASS = 42


class Shrinkage(NamedTuple):
    """A separate shrinkage for each effect."""

    movie: float
    user: float
    genre: float


GridPoint = float | Shrinkage


@dataclass(frozen=True)
class Score:
    """A model's total squared error on `n` rows, of which `n_missing` fell back to the mean."""

    n: int = 0
    n_missing: int = 0
    squared_error: float = 0.0

    @property
    def rmse(self) -> float | None:
        """The RMSE, or None if the evaluation set or the training set was empty."""
        if not self.n or math.isnan(self.squared_error):
            return None
        return math.sqrt(max(self.squared_error, 0.0) / self.n)

    def __add__(self, other: "Score") -> "Score":
        squared_error = self.squared_error + other.squared_error
        return Score(self.n + other.n, self.n_missing + other.n_missing, squared_error)


ScoreCurve = dict[GridPoint, Score]


def score_grid(
    train: DataFrame,
    eval_sets: Mapping[str, DataFrame],
    grid: Sequence[GridPoint],
    *,
    movies: DataFrame | None = None,
    score_train: bool = False,
) -> dict[str, ScoreCurve]:
    """Fit on `train` only at every grid point and return a score curve for each of `eval_sets`.

    A scalar grid point applies the same shrinkage to all three effects. With `score_train`, the
    training set is also scored, under the key `TRAIN`. If the `movies` catalog is given, all rows
    take their genres from it. Only one score per set and grid point is collected to the driver.
    """
    if TRAIN in eval_sets:
        raise ValueError(f"the name {TRAIN!r} is reserved for the training rows")
    splits = {TRAIN: train, **eval_sets}
    columns = ["user_id", "movie_id", "rating"] + (["genres"] if movies is None else [])
    combined_df = union_all(
        split_df.select(*columns, F.lit(index).alias("part"))
        for index, split_df in enumerate(splits.values())
    )
    fit_movies = partial(fit_family, train, [0.0], [MOVIE], movies=movies)
    find_hot_users = partial(KeyGroups.of, combined_df, "user_id")
    unregularized, by_user = run_concurrently(
        train.sparkSession, [fit_movies, find_hot_users]
    )
    by_user = by_user.transform(lookup, unregularized.listings, "movie_id")
    by_user = by_user.transform(
        _build_row_terms, unregularized.members[0], F.col("part")
    )
    curves = dict(
        zip(
            splits,
            _compute_score_curves(by_user, len(splits), grid, score_train),
            strict=True,
        )
    )
    return curves if score_train else {name: curves[name] for name in eval_sets}


def score_folds(rows: DataFrame, n_folds: int, grid: Sequence[GridPoint]) -> ScoreCurve:
    """Return the cross-validation score curve, holding out each zero-based `fold` in turn.

    Rows are grouped by user once for all folds, with `genres` replaced by its hash.
    """
    genres_hash = F.xxhash64("genres").alias("genres")
    fold = F.col("fold")
    rows = rows.select("user_id", "movie_id", genres_hash, "rating", fold)
    train_filters = [fold != holdout_fold for holdout_fold in range(n_folds)]
    unregularized = fit_family(rows, [0.0] * n_folds, [MOVIE], subsets=train_filters)
    # Join the movie totals after the shuffle if they can be broadcast. Otherwise join them first,
    # because a shuffle join would discard the partitioning by user.
    user_groups = KeyGroups.of(rows, "user_id")
    can_broadcast = unregularized.listings.is_small
    with (
        user_groups if can_broadcast else user_groups.transform(unregularized.attach)
    ).cached() as cached_groups:
        by_user = (
            cached_groups.transform(unregularized.attach)
            if can_broadcast
            else cached_groups
        )

        def score_holdout(member: FamilyMember) -> ScoreCurve:
            part = F.when(fold == member.number, 1).otherwise(0)
            return _compute_score_curves(
                by_user.transform(_build_row_terms, member, part),
                2,
                grid,
                score_train=False,
            )[1]

        curves = run_concurrently(
            rows.sparkSession,
            [partial(score_holdout, member) for member in unregularized.members],
        )
    return {point: sum((curve[point] for curve in curves), Score()) for point in grid}


def _compute_score_curves(
    by_user: KeyGroups, n_splits: int, grid: Sequence[GridPoint], score_train: bool
) -> list[ScoreCurve]:
    shrinkage_by_point = {point: _as_shrinkage(point) for point in grid}
    validate_shrinkages(
        [lam for shrinkage in shrinkage_by_point.values() for lam in shrinkage]
    )
    shrinkages = sorted(set(shrinkage_by_point.values()))
    scores: dict[tuple[int, Shrinkage], Score] = {}
    for slots in batched(
        sorted({shrinkage[:2] for shrinkage in shrinkages}), MAX_SLOTS_PER_PASS
    ):
        batch_shrinkages = [
            shrinkage for shrinkage in shrinkages if shrinkage[:2] in slots
        ]
        moments = _compute_error_moments(by_user, slots, score_train)
        for part, point_index, *score_fields in _scores(
            moments, slots, batch_shrinkages
        ).collect():
            scores[part, batch_shrinkages[point_index]] = Score(*score_fields)
    return [
        {
            point: scores.get((part, shrinkage), Score())
            for point, shrinkage in shrinkage_by_point.items()
        }
        for part in range(n_splits)
    ]


def _as_shrinkage(point: GridPoint) -> Shrinkage:
    return Shrinkage(*map(float, point if isinstance(point, tuple) else (point,) * 3))


def _sql_array(expressions: Iterable[str]) -> Column:
    # Build one SQL string instead of hundreds of Column objects, each of which needs a JVM call.
    return F.expr(f"array({', '.join(expressions)})")


def _build_row_terms(rows: DataFrame, plain: FamilyMember, part: Column) -> DataFrame:
    """Select the per-row aggregation inputs, using the unregularized movie model `plain`.

    `part` is the split index (0 for training) and `y = rating - mu`. The row's movie has `n`
    training rows, whose `y` values sum to `excess`. All numeric columns are non-nullable, which
    halves the code generated for each shrinkage.
    """
    n = F.col(plain.count_column(MOVIE))
    b_movie = F.col(plain.column(MOVIE))
    terms = {
        "part": part,
        "weight": row_weight(rows),
        "y": F.coalesce(F.col("rating") - plain.mean, F.lit(math.nan)),
        "has_movie": b_movie.isNotNull(),
        "n": F.greatest(n, F.lit(1.0)),
        "excess": F.coalesce(n * b_movie, F.lit(0.0)),
    }
    return rows.select("user_id", "genres", *alias_columns(terms))


def _compute_error_moments(
    by_user: KeyGroups, slots: Sequence[_ShrinkagePair], score_train: bool
) -> DataFrame:
    """Compute the sum and sum of squares of the residuals after the movie and user effects.

    Returns one row per `genres`, `part`, `power` (1 or 2) and `known` (both effects exist), where
    `sums` has one element per slot. The error expressions are inlined in each sum, because as
    separate columns they would make one generated method too large for the JIT compiler.
    """
    train_weight = "if(part = 0, double(weight), 0D)"
    user_aggs = {"n_user": f"sum({train_weight})", "y_user": f"sum({train_weight} * y)"}
    error_exprs = []
    for slot, (movie_lam, user_lam) in enumerate(slots):
        user_aggs[f"movies{slot}"] = (
            f"sum({train_weight} * excess / (n + {movie_lam!r}D))"
        )
        b_user = f"(y_user - movies{slot}) / (greatest(n_user, 1D) + {user_lam!r}D)"
        error_exprs.append(f"y - excess / (n + {movie_lam!r}D) - {b_user}")

    exploded_df = by_user.attach(
        **{name: F.expr(sql) for name, sql in user_aggs.items()}
    ).selectExpr(
        "*",
        "has_movie AND n_user > 0 AS known",
        f"explode(if(part > 0 OR {score_train}, array(1D, 2D), array(1D))) AS power",
    )
    sums = _sql_array(f"sum(weight * pow({error}, power))" for error in error_exprs)
    return exploded_df.groupBy("genres", "part", "known", "power").agg(
        F.sum("weight").alias("n"),
        F.expr("sum(weight * pow(y, power))").alias("at_mean"),
        sums.alias("sums"),
    )


def _scores(
    moments: DataFrame, slots: Sequence[_ShrinkagePair], points: Sequence[Shrinkage]
) -> DataFrame:
    """Return `(part, point, n, n_missing, squared_error)`, where `point` indexes `points`.

    Expands the sum of `(error - b_genre)^2`, so each moment row contributes the terms of its power.
    """
    is_second_moment = F.col("power") == 2
    train_moments = F.when(
        (F.col("part") == 0) & ~is_second_moment, F.struct("n", "sums")
    )
    genre_train_moments = F.first(train_moments, ignorenulls=True).over(
        Window.partitionBy("genres")
    )
    point_structs = _sql_array(
        f"named_struct('point', {index}, 'slot', {slots.index(point[:2])}, 'lam', {point.genre!r}D)"
        for index, point in enumerate(points)
    )
    terms_df = moments.withColumn("fitted", genre_train_moments).select(
        "*", F.inline(point_structs)
    )

    n, slot = F.col("n"), F.col("slot")
    b_genre = F.col("fitted.sums")[slot] / (F.col("fitted.n") + F.col("lam"))
    is_missing = ~F.col("known") | b_genre.isNull()
    squared_error = (
        F.when(is_missing, F.when(is_second_moment, F.col("at_mean")))
        .when(is_second_moment, F.col("sums")[slot] + n * F.pow(b_genre, 2))
        .otherwise(-2 * b_genre * F.col("sums")[slot])
    )
    return terms_df.groupBy("part", "point").agg(
        total(F.when(is_second_moment, n)),
        total(F.when(is_second_moment & is_missing, n)),
        F.sum(squared_error),
    )
