"""Personalized predictions: the effects model plus an item-based neighbourhood correction.

The correction is the user's mean residual on the movie's neighbours, weighted by similarity. A
damping term is added to the total weight, so that a single weak neighbour has little influence.
Each requested (user, movie) pair looks up its few neighbours by user and movie, so it is never
joined to all of the user's or the movie's ratings. Pairs are co-partitioned with their user's
ratings before being exploded into neighbour lookups, so exploded rows are shuffled only for hot
users, and only the lookups that match a rating are materialized.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.errors import round_for_ranking, percent_improvement, rmse
from halfstar.operators.model import EffectsModel
from halfstar.scale.frames import (
    alias_columns,
    session_settings,
    short_tasks,
    stack_aggregates,
)
from halfstar.scale.scratch import materialize, compute_table_stats
from halfstar.scale.skew import KeyGroups, lookup, lookup_by_composite_key

DAMPING_GRID = (0.125, 0.25, 0.5, 1.0, 2.0, 4.0, 8.0, 16.0)
MIN_NEIGHBOUR_THRESHOLDS = (0, 1, 2, 4)

_USER_MOVIE_KEYS = ("user_id", "movie_id")
_MOVIE_PAIR_KEYS = ("movie_id", "similar_movie_id")
_NEIGHBOUR_STATS_DEFAULTS = {"n_neighbours": 0, "weight": 0.0, "pull": 0.0}
# Lets a join on user and movie reuse an existing partitioning by user alone.
_COPARTITIONED_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


def add_neighbour_stats(
    df: DataFrame, model: EffectsModel, ratings: DataFrame, neighbours: DataFrame
) -> DataFrame:
    """Add the model's `baseline` prediction and statistics on the user's `ratings` of `neighbours`.

    `n_neighbours` counts the neighbours the user has rated, `weight` sums their similarities, and
    `pull` sums similarity times the user's mean residual. All are 0 for an unseen user or movie.
    `model` must have movie and user effects, and `ratings` must be the valid rows it was fitted on.
    """
    similarities = compute_table_stats(
        neighbours.select("movie_id", "similar_movie_id", "similarity")
    )
    with short_tasks(df.sparkSession, model.n_train):
        neighbour_ratings = _join_neighbour_ratings(df, ratings, neighbours)
    neighbour_ratings = neighbour_ratings.withColumnsRenamed(
        {"movie_id": "wanted", "similar_movie_id": "movie_id"}
    )
    residuals = model.attach(neighbour_ratings).select(
        "user_id", "wanted", "movie_id", model.error()
    )
    residuals = residuals.toDF(*_USER_MOVIE_KEYS, "similar_movie_id", "residual")
    joined = lookup_by_composite_key(
        materialize(residuals).df, similarities, _MOVIE_PAIR_KEYS, "inner"
    )
    stats = joined.groupBy(*_USER_MOVIE_KEYS).agg(
        F.count("*").alias("n_neighbours"),
        F.sum("similarity").alias("weight"),
        F.sum(F.col("similarity") * F.col("residual")).alias("pull"),
    )
    baseline_df = model.attach(df).select(
        *df.columns, model.prediction().alias("baseline")
    )
    return lookup_by_composite_key(
        baseline_df, materialize(stats), _USER_MOVIE_KEYS
    ).fillna(_NEIGHBOUR_STATS_DEFAULTS)


def _join_neighbour_ratings(
    df: DataFrame, ratings: DataFrame, neighbours: DataFrame
) -> DataFrame:
    """Join distinct (user, movie) pairs to the user's mean `rating` of each `similar_movie_id`."""
    neighbour_ids = F.collect_set("similar_movie_id").alias("targets")
    neighbour_lists = materialize(neighbours.groupBy("movie_id").agg(neighbour_ids))
    user_groups = KeyGroups.of(
        ratings.select("user_id").union(df.select("user_id")), "user_id"
    )
    user_ratings = user_groups.regroup(
        ratings.select(*_USER_MOVIE_KEYS, "rating")
    ).grouped()
    pairs = user_groups.regroup(df.select(*_USER_MOVIE_KEYS))
    join_step = (lookup, neighbour_lists, "movie_id", "inner")
    # A broadcast join can follow the shuffle. A shuffle join would repartition, so it runs first.
    pairs = (
        pairs if neighbour_lists.is_small else pairs.transform(*join_step)
    ).distinct()
    pairs = pairs.transform(*join_step) if neighbour_lists.is_small else pairs

    def join_mean_ratings(pairs_df: DataFrame, ratings_df: DataFrame) -> DataFrame:
        exploded = pairs_df.select(
            *_USER_MOVIE_KEYS, F.explode("targets").alias("similar_movie_id")
        )
        means = (
            ratings_df.groupBy(*_USER_MOVIE_KEYS)
            .avg("rating")
            .toDF("user_id", "similar_movie_id", "rating")
        )
        return exploded.join(means.hint("merge"), ["user_id", "similar_movie_id"])

    matched = join_mean_ratings(pairs.ordinary, user_ratings.ordinary)
    if user_ratings.hot is not None:
        matched = matched.unionByName(join_mean_ratings(pairs.hot, user_ratings.hot))
    with session_settings(df.sparkSession, _COPARTITIONED_JOIN_CONF):
        return materialize(matched).df


def adjusted_prediction(damping: float) -> Column:
    """Return the unrounded, unclipped prediction for rows from `add_neighbour_stats`."""
    if not damping > 0:
        raise ValueError(
            f"a row without neighbours needs a positive damping, not {damping}"
        )
    return F.col("baseline") + F.col("pull") / (F.col("weight") + damping)


def compute_damping_curve(
    tuning: DataFrame, dampings: Sequence[float] = DAMPING_GRID
) -> DataFrame:
    """Compute `(damping, rmse)` per damping in one scan of rated `add_neighbour_stats` output."""

    def build_aggregates(damping: float) -> list[Column]:
        error = F.col("rating") - adjusted_prediction(damping)
        return alias_columns({"damping": F.lit(float(damping)), "rmse": rmse(error)})

    return stack_aggregates(tuning, map(build_aggregates, dampings))


def select_best_damping(curve: DataFrame) -> float:
    """Return the damping with the lowest RMSE. Ties go to the largest, which corrects least."""
    return curve.orderBy(round_for_ranking("rmse"), F.desc("damping")).first()[
        "damping"
    ]


def evaluate_by_neighbour_count(
    predictions: DataFrame, thresholds: Sequence[int] = MIN_NEIGHBOUR_THRESHOLDS
) -> DataFrame:
    """Compare the RMSE of `baseline` and `prediction` at each minimum neighbour count.

    Returns `(min_neighbours, n, rmse_baseline, rmse, gain_pct)`. Metrics are null if `n` is 0.
    """

    def build_aggregates(min_neighbours: int) -> list[Column]:
        meets_threshold = F.col("n_neighbours") >= min_neighbours
        rating = F.when(meets_threshold, F.col("rating"))
        baseline_rmse = rmse(rating - F.col("baseline"))
        adjusted_rmse = rmse(rating - F.col("prediction"))
        metrics = {
            "rmse_baseline": baseline_rmse,
            "rmse": adjusted_rmse,
            "gain_pct": percent_improvement(baseline_rmse, adjusted_rmse),
        }
        return alias_columns(
            {"min_neighbours": F.lit(min_neighbours), "n": F.count_if(meets_threshold)}
            | metrics
        )

    return stack_aggregates(predictions, map(build_aggregates, thresholds))
