"""Test sessionization and re-rating detection on a file stream with restarts and duplicates."""

import math
import os
import random
from datetime import UTC, datetime
from itertools import combinations
from statistics import fmean
from typing import NamedTuple

import pytest

from halfstar.scale.frames import session_settings
from halfstar.sources.tables import FEED_SCHEMA
from halfstar.streaming.behaviour import RatingSessions, ReratedPairs
from halfstar.streaming.event_time import EventTimeTolerance
from halfstar.streaming.feed import read_feed
from tests import odd_site
from tests.helpers import assert_same_rows

HOUR, DAY, START = 3600, 86_400, 1_735_689_600
STRICTLY_ORDERED = EventTimeTolerance(disorder=0)


class Event(NamedTuple):
    event_id: int
    user_id: int | None
    movie_id: int
    rating: float
    ts: int | None
    received: float

    @property
    def is_timely(self) -> bool:
        return (
            self.ts is not None and -DAY <= self.ts - math.floor(self.received) <= HOUR
        )


def generate_events(count: int) -> list[Event]:
    """Generate events in arrival order, with clock skew and gaps at and just past each limit."""
    rng = random.Random(8)
    received = START
    events = []
    for event_id in rng.sample(range(10 * count), count):
        received += rng.choice([0, 0, 1, 1800, 1801, 3 * HOUR])
        lag = rng.choice(
            [0, 0, 0, 0, 1800, DAY, DAY + 1, -HOUR, -HOUR - 1, 20 * DAY, None]
        )
        ts = None if lag is None else received - lag
        user_id = rng.choice([1, 1, 1, 2, 3, None])
        rating = rng.choice([1.0, 3.5, 5.0])
        events.append(
            Event(event_id, user_id, rng.randrange(3), rating, ts, received + 0.75)
        )
    return events


EVENTS = generate_events(600)
EVENTS_WITH_USER_ID = [event for event in EVENTS if event.user_id is not None]
TIMELY_EVENTS = sorted(
    (e for e in EVENTS_WITH_USER_ID if e.is_timely), key=lambda e: (e.ts, e.event_id)
)


def sessions() -> list[tuple]:
    groups = []
    for event in sorted(TIMELY_EVENTS, key=lambda e: e.user_id):
        previous = groups[-1][-1] if groups else None
        if (
            not previous
            or previous.user_id != event.user_id
            or event.ts - previous.ts > 1800
        ):
            groups.append([])
        groups[-1].append(event)
    rows = []
    for group in groups + [
        [event] for event in EVENTS_WITH_USER_ID if not event.is_timely
    ]:
        event_ids, user_ids, movie_ids, ratings, timestamps, _ = zip(
            *group, strict=True
        )
        metrics = (
            timestamps[0],
            timestamps[-1],
            len(group),
            len(set(movie_ids)),
            fmean(ratings),
        )
        rows.append((min(event_ids), user_ids[0], group[0].is_timely, *metrics))
    return rows


def rerated_pairs() -> list[tuple]:
    return [
        (
            first.event_id,
            second.event_id,
            *first[1:4],
            second.rating,
            first.ts,
            second.ts,
        )
        for first, second in combinations(TIMELY_EVENTS, 2)
        if first[1:3] == second[1:3] and second.ts - first.ts <= DAY
    ]


class Inbox:
    def __init__(self, folder):
        self.folder, self.n_files = folder, 0
        folder.mkdir()

    def deliver(self, events):
        self.n_files += 1
        path = self.folder / f"{self.n_files}.parquet"
        rows = [
            (*event[:5], datetime.fromtimestamp(event.received, UTC))
            for event in events
        ]
        odd_site.write_table("rating_feed", rows, path)
        os.utime(path, (START + self.n_files,) * 2)

    def work_off(self, spark, job) -> list[int]:
        """Run the job with one file per micro-batch and return the state row count after each."""
        query = job.start(read_feed(spark, str(self.folder), files_per_batch=1))
        query.awaitTermination()
        batches = query.recentProgress
        return [
            sum(op.numRowsTotal for op in batch.stateOperators) for batch in batches
        ]


@pytest.fixture
def inbox(spark, tmp_path):
    settings = {
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "true",
    }
    with session_settings(spark, settings):
        yield Inbox(tmp_path / "inbox")


def get_event_ids(events) -> list[int]:
    return sorted(event.event_id for event in events)


@pytest.mark.parametrize(
    ("kind", "wanted"), [(RatingSessions, sessions), (ReratedPairs, rerated_pairs)]
)
def test_job_handles_batching_restarts_and_redelivery_and_evicts_state(
    spark, inbox, tmp_path, kind, wanted
):
    def create_job():
        return kind(spark, str(tmp_path / "job"), timeliness=STRICTLY_ORDERED)

    rng = random.Random(9)
    state_sizes = []
    result_counts = []
    for end in range(100, 601, 100):
        inbox.deliver(EVENTS[end - 100 : end] + rng.choices(EVENTS[:end], k=60))
        if end % 200 == 0:
            state_sizes += inbox.work_off(spark, create_job())
            result_counts.append(create_job().tables()["results"].count())
        if end == 200:
            # Simulate a crash between the last batch's sink write and its checkpoint commit.
            commits_dir = tmp_path / "job" / "checkpoint" / "commits"
            for commit_file in list(commits_dir.glob(f"*{len(state_sizes) - 1}*")):
                commit_file.unlink()

    job = create_job()
    assert_same_rows(job.current(), wanted())
    assert 0 < result_counts[0] < result_counts[1] < result_counts[2]
    assert get_event_ids(job.tables()["quarantine"].collect()) == get_event_ids(
        set(EVENTS_WITH_USER_ID) - set(TIMELY_EVENTS)
    )
    assert 0 < max(state_sizes[-3:]) < 1.5 * max(state_sizes[:3])

    # A much later event advances the watermark and evicts the state of all earlier events.
    future_ts = int(EVENTS[-1].received) + 9 * DAY
    inbox.deliver([Event(-1, 9, 9, 1.0, future_ts, future_ts), *EVENTS])
    assert inbox.work_off(spark, job)[-1] <= 5
    assert_same_rows(job.current().where("user_id <> 9"), wanted())


def test_new_event_behind_watermark_is_reported_as_missed(spark, inbox, tmp_path):
    def make_event(event_id, day):
        return Event(event_id, 1, 1, 3.0, START + day * DAY, START + day * DAY)

    job = RatingSessions(spark, str(tmp_path / "job"))
    for events in (
        [make_event(1, 0), make_event(2, 9)],
        [make_event(1, 0), make_event(3, 1), make_event(4, 8)],
    ):
        inbox.deliver(events)
        inbox.work_off(spark, job)
    assert sorted(row.min_event_id for row in job.current().collect()) == [1, 2, 4]
    delivered_df = spark.read.schema(FEED_SCHEMA).parquet(str(inbox.folder))
    assert get_event_ids(job.missed(delivered_df).collect()) == [3]
