"""Ingest new feed events into the training data and refresh the stored model."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.operators import evaluation
from halfstar.operators.catalog import GenreCatalog, filter_valid_ratings
from halfstar.operators.effects import DEFAULT_SHRINKAGE, fit
from halfstar.operators.model import EffectsModel
from halfstar.scale.frames import run_concurrently, union_all
from halfstar.scale.identity import fingerprint
from halfstar.scale.scratch import materialize, scratch_scope
from halfstar.sources.models import model_to_content, model_from_version
from halfstar.sources.tables import FEED_SCHEMA
from halfstar.sources.versions import VersionContent, VersionedFolder


def refresh_model(
    history: DataFrame,
    movies: DataFrame,
    feed: DataFrame,
    holdout: DataFrame,
    output: str,
    lam: float = DEFAULT_SHRINKAGE,
) -> DataFrame:
    """Append new feed events to the training data, refit, and compare the models on `holdout`.

    The training data is `history`, which is never copied, plus the events stored under
    `<output>/events`. The model fitted on all of it is written to `<output>/model`, and the model
    fitted on `history` alone to `<output>/history_model`. Returns their metrics as the rows `after`
    and `before`, respectively.

    Ingestion is idempotent: the feed can arrive in one batch, incrementally or as a replay. A model
    is refitted only if `lam`, the history, the catalog or its input events have changed.
    """
    spark = history.sparkSession
    events = VersionedFolder(spark, f"{output}/events")
    _append_new_events(feed, events)
    columns = ("user_id", "movie_id", "rating")
    base_lineage = {
        "lam": lam,
        "history": fingerprint(filter_valid_ratings(history).select(*columns)),
        "catalog": fingerprint(movies.select("movie_id", "genres")),
    }

    def load_or_fit_model(
        name: str, event_versions: list[str], dfs: list[DataFrame]
    ) -> EffectsModel:
        def build_content() -> VersionContent:
            train_df = union_all(df.select(*columns) for df in dfs)
            return model_to_content(
                fit(filter_valid_ratings(train_df), lam, movies=movies)
            )

        folder = VersionedFolder(spark, f"{output}/{name}")
        return model_from_version(
            folder.reuse_or_publish(
                base_lineage | {"events": event_versions}, build_content
            )
        )

    all_event_versions = [version.name for version in events.versions()]
    history_and_events = [history, events.read_all("events", FEED_SCHEMA)]
    history_model, refreshed_model = run_concurrently(
        spark,
        [
            partial(load_or_fit_model, "history_model", [], [history]),
            partial(load_or_fit_model, "model", all_event_versions, history_and_events),
        ],
    )
    eval_df = GenreCatalog(movies).model_rows(filter_valid_ratings(holdout))
    return union_all(
        evaluation.evaluate_model(model, eval_df).select(
            F.lit(name).alias("model"),
            F.lit(model.n_train).cast("bigint").alias("n_train"),
            model.mean.alias("mu"),
            "n_missing",
            "rmse",
        )
        for name, model in (("before", history_model), ("after", refreshed_model))
    )


def _append_new_events(feed: DataFrame, events: VersionedFolder) -> None:
    existing_df = events.read_all("events", FEED_SCHEMA)
    incoming_df = filter_valid_ratings(feed).select(existing_df.columns).distinct()
    with scratch_scope(events.spark):
        new_events = materialize(
            incoming_df.join(existing_df.select("event_id"), "event_id", "anti")
        )
        if new_events.n_rows:
            events.publish(VersionContent({"events": new_events.df}))
