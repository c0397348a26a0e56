"""Time-series queries: online learning replay, as-of joins, burst detection and rolling windows."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.operators import activity, online
from halfstar.operators.effects import DEFAULT_SHRINKAGE, fit
from halfstar.operators.model import MOVIE, USER
from halfstar.plans.audits import publish_bursts
from halfstar.queries.inputs import QueryInputs
from halfstar.queries.sql_parts import VALID_RATING_FILTER, VALID_EVENTS, UTC_DAY
from halfstar.scale.scratch import materialize, scratch_path

_DATED = f"(SELECT *, {UTC_DAY} AS day FROM ratings WHERE {VALID_RATING_FILTER} AND day IS NOT NULL)"


def replay_online_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each feed event with the frozen model and the online model before it is updated."""
    data = QueryInputs(spark, data_dir)
    model = fit(data.train, DEFAULT_SHRINKAGE, (MOVIE, USER))
    return online.replay_events(model, data.events.drop("ts")).drop("received_at")


REPLAY_ONLINE_UPDATES_SQL = f"""
    WITH history AS (SELECT * FROM ratings WHERE {VALID_RATING_FILTER}),
    steps AS (
        SELECT *, (SELECT avg(rating) FROM history) AS mu FROM (
            SELECT *, 0 AS step FROM history UNION ALL BY NAME
            SELECT *, row_number() OVER (ORDER BY received_at, event_id) AS step
            FROM {VALID_EVENTS}
        )
    ),
    by_movie AS (
        SELECT *, count(*) OVER past AS n_movie,
               sum(rating - mu) FILTER (step = 0) OVER whole
                   / (count(*) FILTER (step = 0) OVER whole + 5) AS frozen_m,
               if(step = 0, frozen_m, coalesce(sum(rating - mu) OVER past, 0) / (n_movie + 5)) AS m
        FROM steps
        WINDOW whole AS (PARTITION BY movie_id), past AS (
            PARTITION BY movie_id ORDER BY step RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        )
    ),
    by_user AS (
        SELECT *, count(*) OVER past AS n_user,
               sum(rating - mu - m) FILTER (step = 0) OVER whole
                   / (count(*) FILTER (step = 0) OVER whole + 5) AS frozen_u,
               sum(rating - mu - m) OVER past / (n_user + 5) AS u
        FROM by_movie
        WINDOW whole AS (PARTITION BY user_id), past AS (
            PARTITION BY user_id ORDER BY step RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        )
    )
    SELECT event_id, user_id, movie_id, rating,
           if(least(n_movie, n_user) = 0, mu, mu + m + u) AS prediction,
           least(n_movie, n_user) = 0 AS fallback, coalesce(mu + frozen_m + frozen_u, mu) AS frozen
    FROM by_user WHERE step > 0
"""


def previous_movie_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each feed event to its movie's previous rating in the history or the feed."""
    data = QueryInputs(spark, data_dir)
    events = materialize(data.events.drop("received_at")).df
    return activity.add_previous_rating(
        events, data.train.unionByName(events.drop("event_id"))
    )


PREVIOUS_MOVIE_RATING_SQL = f"""
    WITH candidates AS (
        SELECT * FROM (FROM ratings UNION ALL BY NAME FROM rating_feed)
        WHERE {VALID_RATING_FILTER} AND ts IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY movie_id, ts ORDER BY rating DESC, user_id) = 1
    )
    SELECT e.event_id, e.user_id, e.movie_id, e.rating, e.ts,
           c.user_id AS prev_user_id, c.rating AS prev_rating, c.ts AS prev_ts
    FROM {VALID_EVENTS} e ASOF LEFT JOIN candidates c ON e.movie_id = c.movie_id AND e.ts > c.ts
"""


def find_rating_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratings in each movie's activity bursts, with its mean rating outside bursts."""
    return publish_bursts(
        QueryInputs(spark, data_dir).read("ratings"), scratch_path(spark, "bursts")
    )


FIND_RATING_BURSTS_SQL = f"""
    WITH weeks AS (
        SELECT *, min(ts) OVER week AS week_start,
               count(*) OVER week >= 5 AND count(*) OVER week > count(*) OVER baseline AS is_busy
        FROM {_DATED}
        WINDOW week AS (PARTITION BY movie_id ORDER BY ts RANGE 604799 PRECEDING), baseline AS (
            PARTITION BY movie_id ORDER BY ts RANGE BETWEEN 3023999 PRECEDING AND 604800 PRECEDING
        )
    ),
    covered AS (
        SELECT *, min(week_start) FILTER (is_busy) OVER (PARTITION BY movie_id ORDER BY ts DESC)
                  AS reached
        FROM weeks
    ),
    numbered AS (
        SELECT *, count(*) FILTER (reached = ts) OVER (PARTITION BY movie_id ORDER BY ts) AS number,
               avg(rating) FILTER (reached IS NULL OR reached > ts) OVER (PARTITION BY movie_id)
               AS usual_mean
        FROM covered
    )
    SELECT user_id, movie_id, rating, ts, min(ts) OVER burst AS burst_start,
           max(ts) OVER burst AS burst_end, count(*) OVER burst AS n,
           avg(rating) OVER burst AS burst_mean, usual_mean
    FROM numbered WHERE reached <= ts WINDOW burst AS (PARTITION BY movie_id, number)
"""


def rolling_movie_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each movie's 30-day rolling rating count, distinct user count and mean rating.

    A row is emitted only for days on which a rating enters or leaves the window.
    """
    return activity.rolling_audience(
        activity.filter_valid_timestamps(QueryInputs(spark, data_dir).train)
    )


ROLLING_MOVIE_AUDIENCE_SQL = f"""
    WITH ends AS (SELECT DISTINCT movie_id, unnest([day, day + 30]) AS window_end FROM {_DATED}),
    members AS (SELECT *, day + age::INT AS window_end FROM {_DATED}, range(30) ages(age))
    SELECT movie_id, window_end, count(rating) AS n, count(DISTINCT user_id) AS n_users,
           avg(rating) AS mean_rating
    FROM ends LEFT JOIN members USING (movie_id, window_end)
    WHERE window_end <= (SELECT max(day) FROM {_DATED})
    GROUP BY movie_id, window_end
"""
