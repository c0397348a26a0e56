"""Schemas and readers for a rating site's Parquet tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

RATING_SCHEMA = "user_id BIGINT, movie_id BIGINT, rating DOUBLE, ts BIGINT"
MOVIE_SCHEMA = "movie_id BIGINT, title STRING, genres STRING"
FEED_SCHEMA = f"event_id BIGINT, {RATING_SCHEMA}, received_at TIMESTAMP"

SCHEMAS = {
    "ratings": RATING_SCHEMA,
    "tuning_ratings": RATING_SCHEMA,
    "holdout_ratings": RATING_SCHEMA,
    "movies": MOVIE_SCHEMA,
    "rating_feed": FEED_SCHEMA,
    "rating_lines": "file_name STRING, line STRING",
    "movie_lines": "line STRING",
}


@dataclass(frozen=True)
class DataFolder:
    """A folder containing each table in `SCHEMAS` as a `<name>.parquet` file or folder."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[table]).parquet(self.path(table))

    def read_each(self, *tables: str) -> list[DataFrame]:
        return [self.read(table) for table in tables]
