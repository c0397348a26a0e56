"""Feed jobs that apply a fitted model without updating it.

Each job records a fingerprint of its model and rejects a restart with a different model.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.dates import timestamp_to_utc_date
from halfstar.operators.catalog import GenreCatalog
from halfstar.operators.model import EffectsModel
from halfstar.scale.frames import sum_columns
from halfstar.scale.identity import fingerprint
from halfstar.streaming.feed import FeedJob
from halfstar.streaming.running import IncrementalTable


class FeedScorer(FeedJob):
    """Appends each event to a table with its `genres`, `prediction` and `fallback`."""

    columns = ("user_id", "movie_id", "rating")

    def __init__(self, model: EffectsModel, movies: DataFrame, table_dir: str) -> None:
        schema = (
            "event_id BIGINT, user_id BIGINT, movie_id BIGINT, rating DOUBLE, "
            "genres STRING, prediction DOUBLE, fallback BOOLEAN"
        )
        super().__init__(IncrementalTable(movies.sparkSession, table_dir, schema))
        self._table.start_from(_fingerprint_model(model))
        self._model = model
        self._catalog = GenreCatalog(movies)

    def changes(self, events: DataFrame) -> DataFrame:
        return self._model.predict(self._catalog.model_rows(events))


class DailyErrorMonitor(FeedJob):
    """Tracks prediction error per UTC arrival date as `(received_day, n, n_missing, rmse)`."""

    columns = ("user_id", "movie_id", "rating", "received_at")

    def __init__(self, model: EffectsModel, movies: DataFrame, table_dir: str) -> None:
        schema = "received_day DATE, n BIGINT, n_missing BIGINT, squared_error DOUBLE"
        super().__init__(
            IncrementalTable(movies.sparkSession, table_dir, schema, self._merge)
        )
        self._table.start_from(_fingerprint_model(model))
        self._model = model
        self._catalog = GenreCatalog(movies)

    def changes(self, events: DataFrame) -> DataFrame:
        errors = self._model.predict(self._catalog.model_rows(events)).select(
            timestamp_to_utc_date("received_at").alias("received_day"),
            F.lit(1).alias("n"),
            F.col("fallback").cast("int").alias("n_missing"),
            F.pow(F.col("rating") - F.col("prediction"), 2).alias("squared_error"),
        )
        return self._merge(errors)

    def current(self) -> DataFrame:
        rmse = F.sqrt(F.col("squared_error") / F.col("n")).alias("rmse")
        return self._table.read().select("received_day", "n", "n_missing", rmse)

    @staticmethod
    def _merge(errors: DataFrame) -> DataFrame:
        return errors.groupBy("received_day").agg(
            *sum_columns("n", "n_missing", "squared_error")
        )


def _fingerprint_model(model: EffectsModel) -> str:
    table_fingerprints = (
        f"{effect.name}: {fingerprint(model.table(effect))}" for effect in model.tables
    )
    return "; ".join([f"mean {model.mu!r}", *table_fingerprints])
