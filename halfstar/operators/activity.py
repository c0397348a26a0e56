"""Per-movie rating activity over time: bursts, rolling audiences and previous ratings."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from halfstar.functions.dates import SECONDS_PER_DAY, epoch_to_date
from halfstar.operators.temporal import (
    sessionize,
    as_of_join,
    range_join,
    compute_trailing_counts,
)
from halfstar.scale.frames import alias_columns, short_tasks, sum_columns
from halfstar.scale.scratch import materialize, compute_table_stats

SECONDS_PER_WEEK = 7 * SECONDS_PER_DAY
AUDIENCE_WINDOW_DAYS = 30


@dataclass(frozen=True)
class BurstRule:
    """Thresholds for detecting a burst in the trailing `window` seconds that end at a rating.

    A window qualifies if it contains at least `min_rows` ratings of the movie, and more ratings
    than the preceding `baseline` seconds.
    """

    window: int = SECONDS_PER_WEEK
    baseline: int = 4 * SECONDS_PER_WEEK
    min_rows: int = 5


WEEKLY_BURST_RULE = BurstRule()


def filter_valid_timestamps(ratings: DataFrame) -> DataFrame:
    """Return the rows whose `ts` falls in the years 1970 to 9999."""
    return ratings.where(epoch_to_date("ts").isNotNull())


def find_bursts(ratings: DataFrame, rule: BurstRule = WEEKLY_BURST_RULE) -> DataFrame:
    """Return `(movie_id, burst_start, burst_end, n, burst_mean, usual_mean)` for each burst.

    Expects valid ratings with valid timestamps. Qualifying windows that share a rating are merged
    into one burst, which spans its first rating to its last. `usual_mean` is the movie's mean
    rating outside all of its bursts, or null if there are no such ratings.
    """
    by_second = ratings.groupBy("movie_id", "ts")
    second_totals = materialize(
        by_second.agg(F.count("*").alias("n"), F.sum("rating").alias("stars"))
    )
    window_lengths = {"recent": rule.window, "overall": rule.window + rule.baseline}
    trailing_counts = compute_trailing_counts(
        second_totals, "movie_id", "ts", "n", window_lengths
    )
    recent = F.col("recent")
    burst_windows = trailing_counts.where(
        (recent >= rule.min_rows) & (recent > F.col("overall") - recent)
    )

    # Windows end at a rating, so two share a rating iff the later one covers the earlier one's end.
    lookback = rule.window - 1
    intervals = sessionize(burst_windows, ["movie_id"], "ts", lookback)
    intervals = materialize(intervals.withColumn("first", F.col("first") - lookback)).df
    joined = range_join(
        second_totals.df,
        intervals,
        "movie_id",
        "ts",
        ("first", "last"),
        rule.window,
        "left",
    )
    periods = joined.groupBy("movie_id", F.col("last").alias("burst_end")).agg(
        F.min("ts").alias("burst_start"),
        F.sum("n").alias("n"),
        (F.sum("stars") / F.sum("n")).alias("burst_mean"),
    )
    is_outside_burst = F.isnull("burst_end")
    usual_mean = F.max(F.when(is_outside_burst, F.col("burst_mean"))).over(
        Window.partitionBy("movie_id")
    )
    bursts = periods.withColumn("usual_mean", usual_mean).where(~is_outside_burst)
    return bursts.select(
        "movie_id", "burst_start", "burst_end", "n", "burst_mean", "usual_mean"
    )


def get_ratings_in_bursts(
    ratings: DataFrame, bursts: DataFrame, rule: BurstRule = WEEKLY_BURST_RULE
) -> DataFrame:
    """Return the ratings within a materialized burst of their movie, with that burst's columns."""
    return range_join(
        ratings, bursts, "movie_id", "ts", ("burst_start", "burst_end"), rule.window
    )


def rolling_audience(ratings: DataFrame, days: int = AUDIENCE_WINDOW_DAYS) -> DataFrame:
    """Return `(movie_id, window_end, n, n_users, mean_rating)` over the trailing `days` UTC days.

    Expects valid ratings with valid timestamps. Emits a row for each day on which a rating enters
    or leaves a movie's window, up to the last day on which any movie was rated.

    A user counts from the first day of a rating session until its last rating leaves the window.
    Each session emits a +1 and a -1 delta, so a running sum gives the distinct user count.
    """
    dated_ratings = ratings.withColumn("day", F.unix_date(epoch_to_date("ts")))
    stats = compute_table_stats(dated_ratings.select("day"), last_day=F.max("day"))
    last_day = F.lit(stats.totals["last_day"]).cast("int")
    sessions = sessionize(dated_ratings, ["movie_id", "user_id"], "day", days)
    user_deltas_expr = f"stack(2, first, 1, last + {days:d}, -1) AS (day, newcomers)"
    rating_events_expr = (
        f"stack(2, day, 1, rating, day + {days:d}, 0, NULL) AS (day, n, stars)"
    )
    events = dated_ratings.selectExpr("movie_id", rating_events_expr).unionByName(
        sessions.selectExpr("movie_id", user_deltas_expr), allowMissingColumns=True
    )
    by_day = events.where(F.col("day") <= last_day).groupBy("movie_id", "day")
    daily_totals = by_day.agg(*sum_columns("n", "stars", "newcomers"))

    # Each movie has at most one row per day here, so popular movies cannot skew the window.
    movie_window = Window.partitionBy("movie_id").orderBy("day")
    n, rating_sum = (
        F.sum(name).over(movie_window.rangeBetween(1 - days, 0))
        for name in ("n", "stars")
    )
    columns = {
        "window_end": F.date_from_unix_date("day"),
        "n": n,
        "n_users": F.sum("newcomers").over(movie_window),
        "mean_rating": F.try_divide(rating_sum, n),
    }
    # Each rating produces up to two rows: one when it enters the window and one when it leaves.
    with short_tasks(ratings.sparkSession, 2 * stats.n_rows):
        return materialize(daily_totals.select("movie_id", *alias_columns(columns))).df


def add_previous_rating(events: DataFrame, ratings: DataFrame) -> DataFrame:
    """Add `prev_user_id`, `prev_rating` and `prev_ts` from the movie's latest rating before `ts`.

    Ties within the same second are broken by higher rating, then by smaller user id.
    """
    prev_columns = {f"prev_{name}": F.col(name) for name in ("user_id", "rating", "ts")}
    tiebreakers = [F.col("rating"), F.bitwise_not("user_id")]
    return as_of_join(
        events, ratings, "movie_id", "ts", prev_columns, prefer=tiebreakers
    )
