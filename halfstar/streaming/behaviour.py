"""User behaviour jobs on the rating feed: sessionization and re-rating detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.dates import SECONDS_PER_DAY
from halfstar.scale.frames import union_all
from halfstar.scale.scratch import materialize
from halfstar.scale.skew import lookup
from halfstar.streaming.event_time import (
    DEFAULT_TIME_TOLERANCE,
    EventTimeJob,
    EventTimeTolerance,
)

SESSION_GAP_SECONDS = 1800


class RatingSessions(EventTimeJob):
    """Appends each closed session: a run of a user's timely events at most `gap_seconds` apart.

    The state store holds one row per open session, with its aggregates and distinct movies, plus
    the IDs of the events that the watermark has not yet passed.
    """

    result_schema = (
        "min_event_id BIGINT, user_id BIGINT, timely BOOLEAN, start_ts BIGINT, end_ts BIGINT, "
        "n BIGINT, n_movies BIGINT, mean_rating DOUBLE"
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        gap_seconds: int = SESSION_GAP_SECONDS,
        timeliness: EventTimeTolerance = DEFAULT_TIME_TOLERANCE,
    ) -> None:
        super().__init__(spark, folder, timeliness)
        self._gap = gap_seconds

    def derive(self, events: DataFrame) -> DataFrame:
        # Timestamps are whole seconds, so the extra 500 ms keeps events off window boundaries.
        window = F.session_window("at", f"{self._gap} seconds 500 milliseconds")
        sessions = events.groupBy("user_id", window).agg(
            F.min("event_id").alias("min_event_id"),
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            F.count("*").alias("n"),
            F.size(F.collect_set("movie_id")).cast("bigint").alias("n_movies"),
            F.avg("rating").alias("mean_rating"),
        )
        metric_columns = ["start_ts", "end_ts", "n", "n_movies", "mean_rating"]
        return sessions.selectExpr(
            "min_event_id", "user_id", "true AS timely", *metric_columns
        )

    def current(self) -> DataFrame:
        """Return closed and open sessions, plus a single-event row for each quarantined event.

        Every event processed so far is counted in exactly one row.
        """
        tables = self.tables()
        quarantined = tables["quarantine"].selectExpr(
            "event_id AS min_event_id",
            "user_id",
            "false AS timely",
            "ts AS start_ts",
            "ts AS end_ts",
            "1L AS n",
            "1L AS n_movies",
            "rating AS mean_rating",
        )
        closed_sessions = tables["results"]
        return union_all(
            [
                closed_sessions,
                self._still_open(tables["events"], closed_sessions),
                quarantined,
            ]
        )

    def _still_open(self, events: DataFrame, closed_sessions: DataFrame) -> DataFrame:
        """Compute open sessions from the events after each user's last closed session.

        This relies on a user's sessions closing in order.
        """
        last_ends = materialize(
            closed_sessions.groupBy("user_id").agg(F.max("end_ts").alias("last_end"))
        )
        open_events = lookup(events, last_ends, "user_id").where(
            "last_end IS NULL OR ts > last_end"
        )
        return self.derive(open_events.withColumn("at", F.timestamp_seconds("ts")))


class ReratedPairs(EventTimeJob):
    """Appends each pair of timely events for the same user and movie at most `within` seconds apart.

    A pair is ordered by `ts`, then event ID, regardless of arrival order. This is a stream-stream
    self-join in which each side keeps an event in state only while a match can still arrive.
    """

    result_schema = (
        "first_event_id BIGINT, second_event_id BIGINT, user_id BIGINT, movie_id BIGINT, "
        "first_rating DOUBLE, second_rating DOUBLE, first_ts BIGINT, second_ts BIGINT"
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        within: int = SECONDS_PER_DAY,
        timeliness: EventTimeTolerance = DEFAULT_TIME_TOLERANCE,
    ) -> None:
        super().__init__(spark, folder, timeliness)
        self._within = within

    def derive(self, events: DataFrame) -> DataFrame:
        def select_with_prefix(prefix: str) -> DataFrame:
            columns = (
                F.col(name).alias(f"{prefix}_{name}")
                for name in ("event_id", "rating", "ts", "at")
            )
            return events.select("user_id", "movie_id", *columns)

        # Spark derives each side's state retention from this time range condition.
        upper_bound = F.col("first_at") + F.expr(f"INTERVAL {self._within:d} SECONDS")
        is_in_range = F.col("second_at").between(F.col("first_at"), upper_bound)
        is_in_order = F.expr("first_ts < second_ts OR first_event_id < second_event_id")
        pairs = select_with_prefix("first").join(
            select_with_prefix("second"), ["user_id", "movie_id"]
        )
        return pairs.where(is_in_range & is_in_order).drop("first_at", "second_at")
