"""Approximate aggregations using mergeable sketches, in a single scan with bounded memory."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.scale.frames import session_settings, total
from halfstar.scale.scratch import materialize

# 2^14 registers give a standard error of 0.8%, so a 5% error is six standard errors.
DISTINCT_SKETCH_BITS = 14
ERROR_PERCENTILES = (1, 5, 25, 50, 75, 95, 99)
# A quantile's rank error is at most the row count divided by this value.
QUANTILE_ACCURACY = 2_500
POPULAR_MIN_FRACTION = 0.002
# Partial sketches are first merged into this many groups, so no single task merges them all.
NUM_MERGE_GROUPS = 512
# Tasks fall back to sort-based aggregation above this many groups (128 MiB of sketch pairs).
_SKETCH_CONF = {"spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096"}


def estimate_distinct_audience(df: DataFrame) -> DataFrame:
    """Return the exact row count `n` and approximate `n_users` and `n_movies` per `genres` value.

    An extra grand total row, flagged by `is_total`, is computed by merging the per-group sketches.
    """
    sketches = df.groupBy("genres").agg(
        F.count("*").alias("n"),
        F.hll_sketch_agg("user_id", DISTINCT_SKETCH_BITS).alias("users"),
        F.hll_sketch_agg("movie_id", DISTINCT_SKETCH_BITS).alias("movies"),
    )
    with session_settings(df.sparkSession, _SKETCH_CONF):
        sketches = materialize(sketches).df
    grand_total = sketches.agg(
        total("n").alias("n"),
        F.hll_union_agg("users").alias("users"),
        F.hll_union_agg("movies").alias("movies"),
    )
    combined = sketches.withColumn("is_total", F.lit(False)).unionByName(
        grand_total.withColumn("is_total", F.lit(True)), allowMissingColumns=True
    )
    return combined.select(
        "is_total",
        "genres",
        "n",
        F.hll_sketch_estimate("users").alias("n_users"),
        F.hll_sketch_estimate("movies").alias("n_movies"),
    )


def estimate_error_quantiles(
    predictions: DataFrame, percentiles: Sequence[int] = ERROR_PERCENTILES
) -> DataFrame:
    """Estimate percentiles of `rating - prediction` over `n` rows, as `(pct, n, residual)`."""
    probabilities = [pct / 100 for pct in percentiles]
    error = F.col("rating") - F.col("prediction")
    summary = predictions.agg(
        F.lit(list(percentiles)).alias("pct"),
        F.count("*").alias("n"),
        F.percentile_approx(error, probabilities, QUANTILE_ACCURACY).alias("estimates"),
    )
    exploded = summary.select(F.posexplode("pct").alias("at", "pct"), "n", "estimates")
    return exploded.select("pct", "n", F.get("estimates", "at").alias("residual"))


def estimate_popular_movies(
    ratings: DataFrame, min_fraction: float = POPULAR_MIN_FRACTION
) -> DataFrame:
    """Return `(movie_id, n, n_total)` for every movie with at least `min_fraction` of all ratings.

    The error in `n` is under a quarter of that threshold, so no movie below half of it is returned.
    """
    # A frequent-items sketch with m counters is off by at most 3.5 / m of the rows.
    num_counters = math.ceil(4 * 3.5 / min_fraction)
    top_k = math.ceil(2 / min_fraction)
    merge_groups = ratings.where(F.isnotnull("movie_id")).groupBy(
        F.spark_partition_id() % NUM_MERGE_GROUPS
    )
    sketches = merge_groups.agg(
        F.expr(f"approx_top_k_accumulate(movie_id, {num_counters}) AS sketch"),
        F.count("*").alias("n"),
    )
    top_k_expr = (
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {num_counters}), {top_k})"
    )
    # Spark cannot combine zero sketches. A constant grouping key skips the combine on empty input.
    global_group = sketches.groupBy(F.lit("all"))
    summary = global_group.agg(
        F.expr(top_k_expr).alias("frequent"), F.sum("n").alias("n_total")
    )
    estimates = summary.select(F.inline("frequent").alias("movie_id", "n"), "n_total")
    return estimates.where(F.col("n") >= 0.75 * min_fraction * F.col("n_total"))
