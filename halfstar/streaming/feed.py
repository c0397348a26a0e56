"""Streaming readers for the rating feed, and shared logic for the jobs that consume it."""

import uuid
from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from halfstar.functions.ratings import is_valid_rating
from halfstar.scale.frames import session_settings
from halfstar.scale.scratch import scratch_scope
from halfstar.sources import files
from halfstar.sources.tables import FEED_SCHEMA
from halfstar.streaming.running import IncrementalTable

# Bounds the work that a restart has to repeat when there is a backlog.
MAX_BYTES_PER_BATCH = 64 * 2**30

# Deduplication state is never evicted, so by default it is kept on disk rather than on the heap.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def batch_limit_options(files_per_batch: int | None) -> dict[str, int]:
    """Return the file source option that limits batch size: by file count if given, else by bytes."""
    if files_per_batch:
        return {"maxFilesPerTrigger": files_per_batch}
    return {"maxBytesPerTrigger": MAX_BYTES_PER_BATCH}


def read_feed(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream events from a folder of incoming Parquet files, or from a single Parquet file."""
    return _read_events(spark, path, batch_limit_options(files_per_batch))


def read_stored_feed(spark: SparkSession, path: str) -> DataFrame:
    """Stream events from a table with unordered files, reading all existing data in one batch."""
    return _read_events(spark, path, {})


def _read_events(spark: SparkSession, path: str, options: dict[str, int]) -> DataFrame:
    if files.is_file(spark, path):
        # The file source requires a folder or a glob, so express the file path as a glob.
        folder, separator, name = path.rpartition("/")
        path = f"{files.escape_glob(folder)}{separator}{{{files.escape_glob(name)}}}"
    return spark.readStream.schema(FEED_SCHEMA).options(**options).parquet(path)


def apply_trigger(writer: DataStreamWriter, every: str | None) -> DataStreamWriter:
    """Trigger at interval `every` (e.g. "1 minute"), or if unset, process available data and stop."""
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Emit each event once, in the first batch that contains it. Requires update output mode.

    An event is new if all its deliveries so far have the same batch token: a hash of the batch
    timestamp and a run ID, since the clock may differ after a restart. There is no watermark,
    because duplicates can arrive arbitrarily late. Unlike `dropDuplicates`, an aggregation combines
    duplicates before the shuffle, so a heavily duplicated event does not cause skew.
    """
    batch_token = F.xxhash64(F.lit(uuid.uuid4().hex), F.current_timestamp())
    is_new = (F.min("_stamp") == F.max("_stamp")).alias("_is_new")
    first_values = (
        F.first(name).alias(name) for name in events.drop("event_id").columns
    )
    aggregated = (
        events.withColumn("_stamp", batch_token)
        .groupBy("event_id")
        .agg(is_new, *first_values)
    )
    return aggregated.where("_is_new").select(events.columns)


class FeedJob(ABC):
    """Base class for restartable jobs that update an `IncrementalTable` from the feed.

    The feed has at-least-once delivery. Spark's checkpoint determines which new events each batch
    contains, and table writes are idempotent per batch; together they give exactly-once processing.
    """

    # The event columns that the job reads.
    columns: ClassVar[tuple[str, ...]]
    # Whether duplicate events would change the result.
    needs_distinct_events: ClassVar[bool] = True

    def __init__(self, table: IncrementalTable) -> None:
        self._table = table
        self._checkpoint = f"{table.path}/checkpoint"

    def wanted(self) -> Column:
        """Return the filter condition that selects the events to process."""
        return is_valid_rating()

    @abstractmethod
    def changes(self, events: DataFrame) -> DataFrame:
        """Return the rows to add to the table for one batch of events."""

    def current(self) -> DataFrame:
        """Return the result as of the last committed batch."""
        return self._table.read()

    def start(self, feed: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query, resuming from its checkpoint; see `apply_trigger` for `every`."""
        events = feed.where(self.wanted()).select("event_id", *self.columns)
        if self.needs_distinct_events:
            events = deduplicate_events(events)
        writer = events.writeStream.outputMode("update").foreachBatch(self._take_in)
        # Existing session settings take precedence. A query copies the settings when it starts.
        with session_settings(feed.sparkSession, STATE_STORE_CONF, unless_set=True):
            return (
                apply_trigger(writer, every)
                .option("checkpointLocation", self._checkpoint)
                .start()
            )

    def catch_up(self, feed: DataFrame) -> DataFrame:
        """Process all available data and return the `current` result."""
        self.start(feed).awaitTermination()
        return self.current()

    def _take_in(self, events: DataFrame, batch_id: int) -> None:
        events.persist()
        try:
            # Deduplication state is only committed if the batch is fully consumed, even on replay.
            events.count()
            if not self._table.has(batch_id):
                with scratch_scope(events.sparkSession):
                    self._table.add(batch_id, self.changes(events))
        finally:
            events.unpersist()
