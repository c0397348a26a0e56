"""Fit one effect per individual genre, so that combinations unseen in training can be scored.

The effects come from a ridge regression of the movie-and-user residual on genre indicators. Rows
with the same genres string have the same features, so the regression runs on one row per string.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.functions.ratings import parse_genres
from halfstar.operators.model import GENRE, EffectsModel
from halfstar.scale.frames import (
    alias_columns,
    choose_num_partitions,
    create_small_df,
    sum_columns,
    total,
)
from halfstar.scale.scratch import SizedTable, materialize
from halfstar.scale.skew import lookup

CONVERGENCE_TOLERANCE = 1e-9
MAX_ITERATIONS = 500
# Size of the preconditioner's dense block. Affects the iteration count but not the solution.
NUM_FREQUENT_GENRES = 128


def fit_single_genre_effects(
    model: EffectsModel, max_steps: int = MAX_ITERATIONS
) -> DataFrame:
    """Return `(genre, n, b_genre)` per individual genre, to replace the model's genre effect.

    `n` counts the rows with that genre, and the ridge penalty is the model's shrinkage. Raises
    `ArithmeticError` unless every effect is within `CONVERGENCE_TOLERANCE` after `max_steps`.
    """
    lam = model.lam
    if not lam > 0:
        raise ValueError(f"names that go together need a positive shrinkage, not {lam}")
    combinations = model.tables[GENRE]
    residual = (F.col("b_genre") * (F.col("n") + lam)).alias("residual")
    exploded_df = combinations.df.select(
        "genres", "n", residual, F.explode(parse_genres()).alias("genre")
    )
    genre_totals = materialize(
        exploded_df.groupBy("genre").agg(*sum_columns("n", "residual"))
    )

    n_partitions = choose_num_partitions(exploded_df.sparkSession, combinations.n_rows)
    design_df = exploded_df.drop("residual").repartition(n_partitions, "genres")
    design_df = design_df.sortWithinPartitions("genres").persist()
    try:
        return _solve_conjugate_gradient(
            design_df,
            genre_totals,
            _Preconditioner.of(combinations.df, genre_totals.df, lam),
            max_steps,
        )
    finally:
        design_df.unpersist()


def apply_single_genre_effects(model: EffectsModel, movies: DataFrame) -> EffectsModel:
    """Return the model with a genre effect for every catalog genres value, including unseen ones.

    Each value's effect is the sum of its genres' effects from `fit_single_genre_effects`. Genres
    unseen in training contribute 0.
    """
    genre_effects = materialize(fit_single_genre_effects(model).drop("n"))
    null_genres_df = create_small_df(movies.sparkSession, [(None,)], "genres STRING")
    catalog_genres_df = (
        movies.select("genres").unionByName(null_genres_df).withColumn("n", F.lit(0))
    )
    combinations_df = catalog_genres_df.unionByName(model.table(GENRE).drop("b_genre"))
    combinations_df = combinations_df.groupBy("genres").agg(F.sum("n").alias("n"))
    exploded_df = lookup(
        combinations_df.withColumn("genre", F.explode_outer(parse_genres())),
        genre_effects,
        "genre",
    )
    summed_df = exploded_df.groupBy("genres", "n").agg(
        total("b_genre").alias("b_genre")
    )
    return replace(model, tables=model.tables | {GENRE: materialize(summed_df)})


@dataclass(frozen=True)
class _Preconditioner:
    """Approximation of the normal matrix: a dense `block` for `frequent` genres, else diagonal.

    Frequent genres co-occur the most, which is what slows conjugate gradient convergence.
    """

    frequent: list[str]
    block: np.ndarray
    lam: float

    @classmethod
    def of(
        cls, combinations_df: DataFrame, genre_totals_df: DataFrame, lam: float
    ) -> "_Preconditioner":
        frequent = [
            row.genre
            for row in genre_totals_df.orderBy(F.desc("n"), "genre").take(
                NUM_FREQUENT_GENRES
            )
        ]
        frequent_in_row = F.array_intersect(
            parse_genres(), F.lit(frequent).cast("array<string>")
        )
        pairs_df = combinations_df.withColumn(
            "one", F.explode(frequent_in_row)
        ).withColumn("other", F.explode(frequent_in_row))
        block = lam * np.eye(len(frequent))
        genre_index = {name: i for i, name in enumerate(frequent)}
        for genre_a, genre_b, n in (
            pairs_df.groupBy("one", "other").agg(F.sum("n")).collect()
        ):
            block[genre_index[genre_a], genre_index[genre_b]] += n
        return cls(frequent, block, lam)

    def descent(self, state_df: DataFrame) -> Column:
        """Return the preconditioned residual (this matrix's inverse times `residual`) per genre."""
        genre = F.col("genre")
        residual = F.col("residual")
        residual_by_genre = dict(
            state_df.where(genre.isin(self.frequent)).select(genre, residual).collect()
        )
        solution = np.linalg.solve(
            self.block, [residual_by_genre[name] for name in self.frequent]
        )
        solution_map = F.map_from_arrays(
            F.lit(self.frequent).cast("array<string>"),
            F.lit(solution.tolist()).cast("array<double>"),
        )
        return F.coalesce(
            F.try_element_at(solution_map, genre), residual / (F.col("n") + self.lam)
        )


def _solve_conjugate_gradient(
    design_df: DataFrame,
    genre_totals: SizedTable,
    preconditioner: _Preconditioner,
    max_steps: int,
) -> DataFrame:
    """Run matrix-free preconditioned conjugate gradient on a table with one row per genre.

    Uses the Chronopoulos-Gear variant, which computes both inner products of an iteration in one
    pass. `descent` is the preconditioned residual, and each `*_image` column is the normal matrix
    times the corresponding vector.
    """
    residual = F.col("residual")
    descent = F.col("descent")
    lam = preconditioner.lam
    initial_values = dict.fromkeys(
        ["b_genre", "direction", "direction_image"], F.lit(0.0)
    )
    state_df = genre_totals.df.withColumns(initial_values)
    rho = math.inf
    alpha = 1.0
    for _ in range(max_steps):
        state_df = state_df.withColumn("descent", preconditioner.descent(state_df))
        materialized = materialize(
            _add_matvec_product(design_df, genre_totals.derive(state_df), lam),
            size=total(residual * descent),
            curvature=total(descent * F.col("descent_image")),
            left=total(residual * residual),
        )
        # Every eigenvalue of the matrix is at least `lam`, so the residual norm bounds the error.
        if math.sqrt(materialized.totals["left"]) <= lam * CONVERGENCE_TOLERANCE:
            return materialized.df.select("genre", "n", "b_genre")

        rho, beta = materialized.totals["size"], materialized.totals["size"] / rho
        alpha = rho / (materialized.totals["curvature"] - beta * rho / alpha)
        direction = descent + beta * F.col("direction")
        direction_matvec = F.col("descent_image") + beta * F.col("direction_image")
        updates = {
            "residual": residual - alpha * direction_matvec,
            "b_genre": F.col("b_genre") + alpha * direction,
            "direction": direction,
            "direction_image": direction_matvec,
        }
        state_df = materialized.df.select("genre", "n", *alias_columns(updates))
    raise ArithmeticError(f"the genre effects did not converge in {max_steps} steps")


def _add_matvec_product(
    design_df: DataFrame, state: SizedTable, lam: float
) -> DataFrame:
    """Add `descent_image`, the product of the normal matrix and `descent`.

    Sums `descent` within each genres string and adds that sum, weighted by `n`, to each of the
    string's genres.
    """
    joined_df = lookup(design_df, state.select("genre", "descent"), "genre")
    weighted_sum = F.col("n") * F.sum("descent").over(Window.partitionBy("genres"))
    contributions_df = joined_df.select("genre", weighted_sum.alias("descent_image"))
    penalty_df = state.df.withColumn("descent_image", lam * F.col("descent"))
    combined_df = penalty_df.unionByName(contributions_df, allowMissingColumns=True)
    return combined_df.groupBy("genre").agg(
        *sum_columns(*penalty_df.drop("genre").columns)
    )
