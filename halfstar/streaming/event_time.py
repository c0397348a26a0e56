"""Event-time jobs on the rating feed, with state bounded by a watermark.

An event is timely if its event time, `ts` (set by the sender), is close to its receipt time. The
feed delivers events in receipt order, which bounds how far a timely event can lag the latest one
seen, so a watermark delayed by that bound never passes an event that has yet to arrive. Anything
behind the watermark is a redelivery, and is dropped without needing deduplication state.
"""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from halfstar.functions.dates import SECONDS_PER_DAY
from halfstar.operators.catalog import filter_valid_ratings
from halfstar.scale.frames import session_settings
from halfstar.sources.tables import FEED_SCHEMA
from halfstar.streaming.feed import STATE_STORE_CONF, apply_trigger

SECONDS_PER_HOUR = 3600

_EVENT_TIME_CONF = STATE_STORE_CONF | {
    # Merge sessions before the shuffle, so that a very active user does not overload one task.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}
# Spark does not propagate watermarks through a reused exchange. After a no-data batch, the second of
# two identical branches would lose its watermark and treat redeliveries of evicted events as new.
_DISABLE_EXCHANGE_REUSE_CONF = {"spark.sql.exchange.reuse": "false"}


@dataclass(frozen=True)
class EventTimeTolerance:
    """How many seconds a timely event's `ts` may be `behind` or `ahead` of its receipt time.

    A first delivery may also arrive out of order, after events received up to `disorder` seconds
    later.
    """

    behind: int = SECONDS_PER_DAY
    ahead: int = SECONDS_PER_HOUR
    disorder: int = SECONDS_PER_HOUR

    def holds(self) -> Column:
        """Return whether the event is timely; false if `ts` is null."""
        received_ts = F.unix_seconds("received_at")
        is_in_range = F.col("ts").between(
            received_ts - self.behind, received_ts + self.ahead
        )
        return F.coalesce(is_in_range, F.lit(False))

    def distinct_events(self, feed: DataFrame) -> DataFrame:
        """Deduplicate valid events, watermarked on `at`: `ts` if timely, else `received_at`."""
        event_time = F.when(self.holds(), F.timestamp_seconds("ts")).otherwise(
            F.col("received_at")
        )
        # Add one second because Spark also drops rows that are exactly on the watermark.
        delay = f"{self.behind + self.ahead + self.disorder + 1} seconds"
        watermarked = (
            filter_valid_ratings(feed)
            .withColumn("at", event_time)
            .withWatermark("at", delay)
        )
        return watermarked.dropDuplicates(["event_id", "at"])


DEFAULT_TIME_TOLERANCE = EventTimeTolerance()


class EventTimeJob(ABC):
    """Base class for jobs that append `results`, timely `events` and a `quarantine` of the rest.

    All three are partitions of one file sink under `<folder>/tables`, so each batch commits to
    them atomically, and a restart from the checkpoint neither loses nor duplicates rows.
    """

    result_schema: ClassVar[str]

    def __init__(
        self, spark: SparkSession, folder: str, timeliness: EventTimeTolerance
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._timeliness = timeliness

    @abstractmethod
    def derive(self, events: DataFrame) -> DataFrame:
        """Build the result stream from deduplicated timely events with event-time column `at`."""

    def start(self, feed: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query, resuming from its checkpoint; see `apply_trigger` for `every`."""
        events = self._timeliness.distinct_events(feed)
        is_timely = self._timeliness.holds()
        tagged_events = events.withColumn(
            "table", F.when(is_timely, "events").otherwise("quarantine")
        )
        results = self.derive(events.where(is_timely)).withColumn(
            "table", F.lit("results")
        )
        output_df = tagged_events.drop("at").unionByName(
            results, allowMissingColumns=True
        )
        writer = apply_trigger(
            output_df.writeStream.format("parquet").partitionBy("table"), every
        )
        writer = writer.option("checkpointLocation", f"{self._folder}/checkpoint")
        with (
            session_settings(feed.sparkSession, _EVENT_TIME_CONF, unless_set=True),
            session_settings(feed.sparkSession, _DISABLE_EXCHANGE_REUSE_CONF),
        ):
            return writer.start(f"{self._folder}/tables")

    def catch_up(self, feed: DataFrame) -> DataFrame:
        """Process all available data and return the `current` result."""
        self.start(feed).awaitTermination()
        return self.current()

    def current(self) -> DataFrame:
        """Return the result as of the last committed batch."""
        return self.tables()["results"]

    def tables(self) -> dict[str, DataFrame]:
        """Return `results`, `events` and `quarantine`, all as of the same committed batch."""
        schemas = {
            "results": self.result_schema,
            "events": FEED_SCHEMA,
            "quarantine": FEED_SCHEMA,
        }
        structs = {name: StructType.fromDDL(schema) for name, schema in schemas.items()}
        fields = {field.name: field for struct in structs.values() for field in struct}
        reader = self._spark.read.schema(
            StructType(list(fields.values())).add("table", "string")
        )
        sink_df = reader.parquet(f"{self._folder}/tables")
        return {
            name: sink_df.where(F.col("table") == name).select(struct.names)
            for name, struct in structs.items()
        }

    def missed(self, delivered: DataFrame) -> DataFrame:
        """Return the distinct valid events in a batch read of the feed that were not ingested.

        Once the job has caught up, these are first deliveries that were too far out of order.
        """
        tables = self.tables()
        ingested = tables["events"].unionByName(tables["quarantine"])
        return (
            filter_valid_ratings(delivered)
            .distinct()
            .join(ingested, "event_id", "anti")
        )
