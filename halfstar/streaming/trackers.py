"""Feed jobs that incrementally update counts, effects and ratings.

Jobs initialized from `history` record its fingerprint and reject a restart with different history.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.dates import epoch_to_date
from halfstar.functions.ratings import ENTITY_KEYS, is_finite
from halfstar.operators.catalog import filter_valid_ratings
from halfstar.operators.effects import DEFAULT_SHRINKAGE
from halfstar.scale.frames import sum_columns, union_all
from halfstar.scale.identity import fingerprint, aggregate_with_fingerprint
from halfstar.scale.scratch import materialize
from halfstar.scale.skew import lookup
from halfstar.sources.tables import RATING_SCHEMA
from halfstar.streaming.feed import FeedJob
from halfstar.streaming.running import IncrementalTable


class DailyRatingCounts(FeedJob):
    """Counts ratings per UTC event date as `(rating_day, rating, n)`.

    `rating_day` is null if the sender's timestamp is missing or invalid.
    """

    columns = ("rating", "ts")

    def __init__(self, spark: SparkSession, table_dir: str) -> None:
        schema = "rating_day DATE, rating DOUBLE, n BIGINT"
        super().__init__(IncrementalTable(spark, table_dir, schema, self._merge))

    def wanted(self) -> Column:
        return is_finite("rating")

    def changes(self, events: DataFrame) -> DataFrame:
        return self._merge(
            events.withColumns({"rating_day": epoch_to_date("ts"), "n": F.lit(1)})
        )

    @staticmethod
    def _merge(counts: DataFrame) -> DataFrame:
        return counts.groupBy("rating_day", "rating").agg(F.sum("n").alias("n"))


class MovieEffectTracker(FeedJob):
    """Tracks movie effects over `history` and the feed as `(movie_id, n, n_new, b_movie)`.

    `n` counts all ratings and `n_new` only those from the feed. Every event changes the global
    mean and therefore every effect, so the table stores counts and sums, and the effects are
    computed on read.
    """

    columns = ("movie_id", "rating")

    def __init__(
        self, history: DataFrame, table_dir: str, lam: float = DEFAULT_SHRINKAGE
    ) -> None:
        schema = "movie_id BIGINT, n BIGINT, n_new BIGINT, stars DOUBLE"
        super().__init__(
            IncrementalTable(history.sparkSession, table_dir, schema, self._merge)
        )
        aggregates = {
            "n": F.count("*"),
            "n_new": F.lit(0).cast("bigint"),
            "stars": F.sum("rating"),
        }
        self._table.start_from(
            *aggregate_with_fingerprint(
                _select_history_inputs(history), "movie_id", **aggregates
            )
        )
        self._lam = lam

    def changes(self, events: DataFrame) -> DataFrame:
        increments = {"n": F.lit(1), "n_new": F.lit(1), "stars": F.col("rating")}
        return self._merge(events.withColumns(increments))

    def current(self) -> DataFrame:
        totals = self._table.read()
        mu = totals.agg(F.try_divide(F.sum("stars"), F.sum("n"))).scalar()
        effect = (F.col("stars") - F.col("n") * mu) / (F.col("n") + self._lam)
        return totals.select("movie_id", "n", "n_new", effect.alias("b_movie"))

    @staticmethod
    def _merge(totals: DataFrame) -> DataFrame:
        return totals.groupBy("movie_id").agg(*sum_columns("n", "n_new", "stars"))


class UnknownEntityTracker(FeedJob):
    """Tracks IDs absent from `history` as `(kind, entity_id, n, first_received, last_received)`."""

    columns = ("user_id", "movie_id", "received_at")

    def __init__(self, history: DataFrame, table_dir: str) -> None:
        schema = (
            "kind STRING, entity_id BIGINT, n BIGINT, "
            "first_received TIMESTAMP, last_received TIMESTAMP"
        )
        super().__init__(
            IncrementalTable(history.sparkSession, table_dir, schema, self._merge)
        )
        self._table.start_from(fingerprint(_select_history_inputs(history)))
        self._known = {
            key: materialize(filter_valid_ratings(history).select(key).distinct())
            for key in ENTITY_KEYS.values()
        }

    def changes(self, events: DataFrame) -> DataFrame:
        unknown_entities = union_all(
            lookup(events, self._known[key], key, "anti").select(
                F.lit(kind).alias("kind"),
                F.col(key).alias("entity_id"),
                F.lit(1).alias("n"),
                F.col("received_at").alias("first_received"),
                F.col("received_at").alias("last_received"),
            )
            for kind, key in ENTITY_KEYS.items()
        )
        return self._merge(unknown_entities)

    @staticmethod
    def _merge(unknown_entities: DataFrame) -> DataFrame:
        return unknown_entities.groupBy("kind", "entity_id").agg(
            F.sum("n").alias("n"),
            F.min("first_received").alias("first_received"),
            F.max("last_received").alias("last_received"),
        )


class LatestRatings(FeedJob):
    """Upserts the latest rating per user and movie as `(user_id, movie_id, rating, ts)`.

    Keeps the row with the largest `ts` (nulls sort lowest), breaking ties by the higher rating.
    A late event therefore never overwrites a newer one, and redelivered events need no
    deduplication state.
    """

    columns = ("user_id", "movie_id", "rating", "ts")
    needs_distinct_events = False

    def __init__(self, history: DataFrame, table_dir: str) -> None:
        spark = history.sparkSession
        key_columns = ("user_id", "movie_id")
        super().__init__(
            IncrementalTable(
                spark, table_dir, RATING_SCHEMA, self.changes, keys=key_columns
            )
        )
        self._table.start_from(
            fingerprint(_select_history_inputs(history, "ts")),
            self.changes(filter_valid_ratings(history)),
        )

    def changes(self, events: DataFrame) -> DataFrame:
        latest_rating = F.max(F.struct("ts", "rating")).alias("newest")
        latest_df = events.groupBy("user_id", "movie_id").agg(latest_rating)
        return latest_df.select("user_id", "movie_id", "newest.rating", "newest.ts")


def _select_history_inputs(history: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the valid rows and the columns of `history` that a job depends on."""
    return filter_valid_ratings(history).select(
        "user_id", "movie_id", "rating", *extra_columns
    )
