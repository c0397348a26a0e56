"""Test streaming jobs with out-of-order batches and crashes injected around batch writes."""

import random
from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from halfstar.operators.effects import fit_family
from halfstar.queries import streams
from halfstar.queries.inputs import QueryInputs
from halfstar.streaming.feed import STATE_STORE_CONF, read_feed
from halfstar.streaming.running import IncrementalTable
from halfstar.streaming.scoring import DailyErrorMonitor, FeedScorer
from halfstar.streaming.trackers import (
    DailyRatingCounts,
    LatestRatings,
    MovieEffectTracker,
    UnknownEntityTracker,
)
from tests import odd_site
from tests.brute_force import parse_rating_line
from tests.helpers import assert_matches_sql, assert_same_rows, create_ratings_df

SQL_STATEMENTS = {
    DailyRatingCounts: streams.STREAM_RATING_DISTRIBUTION_SQL,
    MovieEffectTracker: streams.STREAM_MOVIE_EFFECTS_SQL,
    UnknownEntityTracker: streams.STREAM_UNKNOWN_ENTITIES_SQL,
    LatestRatings: streams.STREAM_UPSERT_LATEST_RATINGS_SQL,
    FeedScorer: streams.STREAM_SCORE_RATINGS_SQL,
    DailyErrorMonitor: streams.STREAM_DAILY_RMSE_SQL,
}


@pytest.fixture(scope="module")
def new_job(spark, odd_dir):
    inputs = QueryInputs(spark, odd_dir)
    model = inputs.model(5)

    def create_job(job_cls, job_dir):
        if job_cls is DailyRatingCounts:
            return job_cls(spark, job_dir)
        if job_cls in (FeedScorer, DailyErrorMonitor):
            return job_cls(model, inputs.read("movies"), job_dir)
        return job_cls(inputs.read("ratings"), job_dir)

    return create_job


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


def _write_feed_file(feed_dir, file_index):
    """Write one of three feed files, shuffling events so that duplicates span different files."""
    events = odd_site.TABLES["rating_feed"]
    shuffled = random.Random(1).sample(events, len(events))
    odd_site.write_table(
        "rating_feed", shuffled[file_index::3], feed_dir / f"{file_index}.parquet"
    )


def _inject_crash_at_batch(monkeypatch, crash_batch_id, after_write):
    original_add = IncrementalTable.add

    def add_with_crash(table, batch_id, rows):
        if after_write or batch_id != crash_batch_id:
            original_add(table, batch_id, rows)
        if batch_id == crash_batch_id:
            raise RuntimeError("stopped")

    monkeypatch.setattr(IncrementalTable, "add", add_with_crash)


@pytest.mark.parametrize(
    ("kind", "stored"),
    [*((kind, True) for kind in SQL_STATEMENTS), (DailyRatingCounts, False)],
)
def test_exactly_once_output_with_crash_before_or_after_batch_write(
    spark, odd_dir, new_job, inbox, tmp_path, monkeypatch, kind, stored
):
    def run_job():
        feed = read_feed(spark, str(inbox), files_per_batch=1)
        return new_job(kind, str(tmp_path / "job")).catch_up(feed)

    _write_feed_file(inbox, 0)
    _write_feed_file(inbox, 1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        _inject_crash_at_batch(patch, 1, stored)
        run_job()
    _write_feed_file(inbox, 2)
    assert_matches_sql(run_job(), odd_dir, SQL_STATEMENTS[kind])


def test_movie_effects_are_up_to_date_before_and_after_each_batch(
    spark, new_job, inbox, tmp_path
):
    job = new_job(MovieEffectTracker, str(tmp_path / "job"))
    query = job.start(read_feed(spark, str(inbox)), every="100 milliseconds")
    try:
        assert all(spark.conf.get(key, None) is None for key in STATE_STORE_CONF)
        new_rating_counts = []
        for file_index in range(3):
            totals = job.current().selectExpr("sum(n_new)", "sum(b_movie * (n + 5))")
            n_new, residual_sum = totals.first()
            assert residual_sum == pytest.approx(0, abs=1e-9)
            new_rating_counts.append(n_new)
            _write_feed_file(tmp_path, file_index)
            (inbox / f"{file_index}.parquet").hardlink_to(
                tmp_path / f"{file_index}.parquet"
            )
            # The first call may return based on a directory listing that predates the new file.
            query.processAllAvailable()
            query.processAllAvailable()
    finally:
        query.stop()
    assert 0 == new_rating_counts[0] < new_rating_counts[1] < new_rating_counts[2]


def test_deduplicates_by_event_id_regardless_of_redelivery_delay(
    spark, inbox, tmp_path, monkeypatch
):
    received = datetime(2025, 1, 1, tzinfo=UTC)
    # Freeze the clock so that every run sees the same processing time.
    monkeypatch.setattr(F, "current_timestamp", lambda: F.lit(received))
    event = (1, 5, 6, 4.0, 0, received)
    same_payload_event = (2, 5, 6, 4.0, 0, received + timedelta(days=900))
    job = DailyRatingCounts(spark, str(tmp_path / "job"))
    for file_index, events in enumerate(
        ([event] * 50_000, [same_payload_event], [event])
    ):
        odd_site.write_table("rating_feed", events, inbox / f"{file_index}.parquet")
        counts = job.catch_up(read_feed(spark, str(inbox)))
    assert_same_rows(counts, [(date(1970, 1, 1), 4.0, 2)])


def test_late_event_does_not_overwrite_newer_rating(
    spark, inbox, tmp_path, either_route
):
    history = [(1, 1, 2.0, 100), (1, 2, 2.0, 100), (1, 3, 5.0, None), (1, 4, 3.0, 1)]
    updates = [(1, 1, 5.0, 99), (1, 2, 2.5, 100), (1, 3, 1.0, -7), (2, 1, 4.0, None)]
    received = datetime(2025, 1, 1, tzinfo=UTC)
    events = [(event_id, *row, received) for event_id, row in enumerate(updates)]
    odd_site.write_table("rating_feed", events, inbox / "news.parquet")
    job = LatestRatings(create_ratings_df(spark, history), str(tmp_path / "job"))
    latest_df = job.catch_up(read_feed(spark, str(inbox)))
    assert_same_rows(latest_df, [history[0], history[3], *updates[1:]])


@pytest.mark.parametrize(
    "kind", [MovieEffectTracker, UnknownEntityTracker, LatestRatings]
)
def test_tracker_rejects_restart_with_different_history(spark, tmp_path, kind):
    history = [(1, 1, 2.0, 100), (1, 1, 2.0, 100), (2, 1, 4.0, None)]
    kind(create_ratings_df(spark, history), str(tmp_path))
    kind(create_ratings_df(spark, history[::-1]).repartition(2), str(tmp_path))
    with pytest.raises(ValueError, match="started from other data"):
        kind(
            create_ratings_df(spark, [(3, 1, 2.0, 100), (3, 1, 2.0, 100), history[2]]),
            str(tmp_path),
        )


@pytest.mark.parametrize("kind", [FeedScorer, DailyErrorMonitor])
def test_scoring_job_rejects_restart_with_different_model(
    spark, odd_dir, tmp_path, kind
):
    inputs = QueryInputs(spark, odd_dir)
    model_family = fit_family(inputs.train, [5, 4], movies=inputs.movies)
    kind(model_family.model(0), inputs.movies, str(tmp_path))
    kind(model_family.model(0), inputs.movies, str(tmp_path))
    with pytest.raises(ValueError, match="started from other data"):
        kind(model_family.model(1), inputs.movies, str(tmp_path))
