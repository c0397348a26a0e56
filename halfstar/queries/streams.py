"""Queries that run each streaming job in a scratch directory over all of `rating_feed`."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.operators.effects import DEFAULT_SHRINKAGE
from halfstar.queries.inputs import QueryInputs
from halfstar.queries.sql_parts import (
    DISTINCT_EVENTS,
    N_MISSING,
    RMSE,
    REGULARIZED_GRID,
    VALID_RATING_FILTER,
    VALID_EVENTS,
    UTC_DAY,
    fitted,
    predicted,
    with_genres,
)
from halfstar.scale.scratch import scratch_path
from halfstar.streaming.behaviour import RatingSessions, ReratedPairs
from halfstar.streaming.feed import FeedJob, read_feed, read_stored_feed
from halfstar.streaming.scoring import DailyErrorMonitor, FeedScorer
from halfstar.streaming.trackers import (
    DailyRatingCounts,
    LatestRatings,
    MovieEffectTracker,
    UnknownEntityTracker,
)


def _run_available_now(job: FeedJob, data: QueryInputs) -> DataFrame:
    return job.catch_up(read_feed(data.spark, data.path("rating_feed")))


def stream_rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feed events by day and rating value."""
    job = DailyRatingCounts(spark, scratch_path(spark, "daily-counts"))
    return _run_available_now(job, QueryInputs(spark, data_dir))


STREAM_RATING_DISTRIBUTION_SQL = f"""
    SELECT {UTC_DAY} AS rating_day, rating, count(*) AS n
    FROM {DISTINCT_EVENTS} WHERE isfinite(rating) GROUP BY ALL
"""


def stream_movie_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each movie's rating count and regularized effect over the history and the feed."""
    data = QueryInputs(spark, data_dir)
    job = MovieEffectTracker(data.read("ratings"), scratch_path(spark, "movie-effects"))
    return _run_available_now(job, data)


_HISTORY_AND_EVENTS = f"""(
    SELECT * FROM (SELECT * FROM ratings UNION ALL BY NAME SELECT * FROM {DISTINCT_EVENTS})
    WHERE {VALID_RATING_FILTER}
)"""
STREAM_MOVIE_EFFECTS_SQL = f"""
    SELECT movie_id, count(*) AS n, count(event_id) AS n_new,
           sum(rating - (SELECT avg(rating) FROM {_HISTORY_AND_EVENTS})) / (n + 5) AS b_movie
    FROM {_HISTORY_AND_EVENTS} GROUP BY movie_id
"""


def stream_unknown_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users and movies that appear in the feed but not in the historical ratings.

    A large number of them indicates that the model should be refitted.
    """
    data = QueryInputs(spark, data_dir)
    job = UnknownEntityTracker(
        data.read("ratings"), scratch_path(spark, "unknown-entities")
    )
    return _run_available_now(job, data)


STREAM_UNKNOWN_ENTITIES_SQL = f"""
    SELECT kind, entity_id, count(*) AS n,
           timezone('UTC', min(received_at)) AS first_received,
           timezone('UTC', max(received_at)) AS last_received
    FROM (
        SELECT received_at, unnest(['user', 'movie']) AS kind,
               unnest([user_id, movie_id]) AS entity_id
        FROM {_HISTORY_AND_EVENTS}
    )
    GROUP BY kind, entity_id HAVING count(received_at) = count(*)
"""


def stream_upsert_latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the history and return the latest rating per user and movie."""
    data = QueryInputs(spark, data_dir)
    job = LatestRatings(data.read("ratings"), scratch_path(spark, "latest-ratings"))
    return _run_available_now(job, data)


STREAM_UPSERT_LATEST_RATINGS_SQL = f"""
    SELECT user_id, movie_id, rating, ts FROM {_HISTORY_AND_EVENTS}
    QUALIFY row_number() OVER (
        PARTITION BY user_id, movie_id ORDER BY ts DESC NULLS LAST, rating DESC
    ) = 1
"""


def stream_score_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each feed event with a model fitted on the history at the default shrinkage."""
    data = QueryInputs(spark, data_dir)
    model = data.model(DEFAULT_SHRINKAGE)
    return _run_available_now(
        FeedScorer(model, data.movies, scratch_path(spark, "scored")), data
    )


STREAM_SCORE_RATINGS_SQL = f"""
    WITH {fitted(REGULARIZED_GRID)}
    SELECT event_id, user_id, movie_id, rating, genres, prediction, fallback
    FROM {predicted(with_genres(DISTINCT_EVENTS))}
"""


def stream_daily_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default model's RMSE and fallback count on the feed, by arrival date."""
    data = QueryInputs(spark, data_dir)
    model = data.model(DEFAULT_SHRINKAGE)
    job = DailyErrorMonitor(model, data.movies, scratch_path(spark, "daily-error"))
    return _run_available_now(job, data)


STREAM_DAILY_RMSE_SQL = f"""
    WITH {fitted(REGULARIZED_GRID)}
    SELECT timezone('UTC', received_at)::DATE AS received_day, count(*) AS n,
           {N_MISSING} AS n_missing, {RMSE} AS rmse
    FROM {predicted(with_genres(DISTINCT_EVENTS))} GROUP BY 1
"""


def stream_rating_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's ratings with a 30-minute inactivity gap.

    Each event that is late, future-dated or missing a timestamp forms its own session.
    """
    feed = read_stored_feed(spark, QueryInputs(spark, data_dir).path("rating_feed"))
    return RatingSessions(spark, scratch_path(spark, "sessions")).catch_up(feed)


_JUDGED_EVENTS = f"""(
    SELECT *, coalesce(ts BETWEEN received - 86400 AND received + 3600, false) AS timely
    FROM (SELECT *, epoch(date_trunc('second', received_at))::BIGINT AS received
          FROM {VALID_EVENTS})
)"""
STREAM_RATING_SESSIONS_SQL = f"""
    WITH gaps AS (
        SELECT *, CASE WHEN timely THEN ts - lag(ts) OVER in_order > 1800 ELSE true END AS is_start
        FROM {_JUDGED_EVENTS}
        WINDOW in_order AS (PARTITION BY user_id, timely ORDER BY ts, event_id)
    ),
    numbered AS (
        SELECT *, count(*) FILTER (is_start) OVER in_order AS session
        FROM gaps WINDOW in_order AS (PARTITION BY user_id, timely ORDER BY ts, event_id)
    )
    SELECT min(event_id) AS min_event_id, user_id, timely, min(ts) AS start_ts, max(ts) AS end_ts,
           count(*) AS n, count(DISTINCT movie_id) AS n_movies, avg(rating) AS mean_rating
    FROM numbered GROUP BY user_id, timely, session
"""


def stream_rerated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairs of on-time events in which a user rates the same movie within 24 hours."""
    feed = read_stored_feed(spark, QueryInputs(spark, data_dir).path("rating_feed"))
    return ReratedPairs(spark, scratch_path(spark, "rerated-pairs")).catch_up(feed)


STREAM_RERATED_PAIRS_SQL = f"""
    WITH timely AS (FROM {_JUDGED_EVENTS} WHERE timely)
    SELECT a.event_id AS first_event_id, b.event_id AS second_event_id, user_id, movie_id,
           a.rating AS first_rating, b.rating AS second_rating, a.ts AS first_ts, b.ts AS second_ts
    FROM timely a JOIN timely b USING (user_id, movie_id)
    WHERE (a.ts, a.event_id) < (b.ts, b.event_id) AND b.ts - a.ts <= 86400
"""
