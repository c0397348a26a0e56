"""Test bursts, rolling audiences, previous ratings and online replay against Python references."""

import math
import random
from collections import defaultdict
from datetime import date, timedelta
from statistics import fmean

from pyspark.sql import functions as F

from halfstar.operators import activity, online
from halfstar.operators.catalog import filter_valid_ratings
from halfstar.operators.effects import fit
from halfstar.operators.model import MOVIE, USER
from halfstar.plans.audits import publish_bursts
from halfstar.queries import timelines
from halfstar.queries.inputs import QueryInputs
from halfstar.sources.versions import VersionedFolder
from tests import brute_force, odd_site
from tests.helpers import (
    assert_same_rows,
    largest_task_share,
    create_ratings_df,
    collect_rows,
)

DAY, WEEK = 86_400, 604_800
VALID_RATINGS = brute_force.usable(odd_site.TABLES["ratings"])
# Valid events, deduplicated by event ID and sorted in arrival order.
EVENTS = [
    event[:5]
    for event in sorted(
        {row[0]: row for row in odd_site.TABLES["rating_feed"]}.values()
    )
    if brute_force.usable([event[1:]])
]


def generate_boundary_ratings():
    """Return the `odd_site` ratings plus ratings on and near weekly and monthly window boundaries."""
    rng = random.Random(5)
    rows = list(odd_site.TABLES["ratings"])
    for movie_id in range(100, 112):
        ts = rng.choice([0, 1_600_000_000])
        for _ in range(70):
            ts += rng.choice(
                [0, 0, 0, 1, DAY, WEEK - 1, WEEK, 4 * WEEK, 30 * DAY, 31 * DAY]
            )
            rows.append((rng.randrange(4), movie_id, rng.randint(1, 10) / 2, ts))
    return rows + [(1, 200, 2.0, 5)] * 5


def group_dated_ratings_by_movie(rows):
    timestamped_rows = (row for row in brute_force.usable(rows) if row[3] is not None)
    by_movie = defaultdict(list)
    for row in timestamped_rows:
        if 0 <= row[3] <= 253_402_300_799:
            by_movie[row[1]].append(row)
    return by_movie


def find_bursts(rows):
    """Return one movie's rating bursts as sets of indices into `rows`."""
    bursts = []
    for *_, end_ts in rows:
        window = {i for i, row in enumerate(rows) if 0 <= end_ts - row[3] < WEEK}
        baseline_count = sum(WEEK <= end_ts - row[3] < 5 * WEEK for row in rows)
        if len(window) >= 5 and len(window) > baseline_count:
            overlapping = [burst for burst in bursts if burst & window]
            bursts = [burst for burst in bursts if not burst & window] + [
                window.union(*overlapping)
            ]
    return bursts


def test_bursts_and_their_ratings_are_stored(spark, either_route, tmp_path):
    expected_bursts, expected_ratings = [], []
    for movie_id, rows in group_dated_ratings_by_movie(
        generate_boundary_ratings()
    ).items():
        bursts = find_bursts(rows)
        baseline_ratings = [
            row[2]
            for i, row in enumerate(rows)
            if not any(i in indices for indices in bursts)
        ]
        for burst in bursts:
            _, _, ratings, timestamps = zip(*(rows[i] for i in burst), strict=True)
            baseline_mean = fmean(baseline_ratings) if baseline_ratings else None
            stats = (
                min(timestamps),
                max(timestamps),
                len(burst),
                fmean(ratings),
                baseline_mean,
            )
            expected_bursts.append((movie_id, *stats))
            expected_ratings += [(*rows[i], *stats) for i in burst]

    assert len(expected_bursts) > 15 and (200, 5, 5, 5, 2.0, None) in expected_bursts
    ratings_df = create_ratings_df(spark, generate_boundary_ratings())
    assert_same_rows(publish_bursts(ratings_df, str(tmp_path)), expected_ratings)
    assert_same_rows(
        VersionedFolder(spark, str(tmp_path)).latest().read("bursts"), expected_bursts
    )


def test_rolling_audience_counts_distinct_users(spark):
    ratings = [
        *generate_boundary_ratings(),
        (1, 201, 1e300, 0),
        (1, 201, 0.5, 40 * DAY),
    ]
    # Drop the year-9999 rows so that some windows end after the last day and are excluded.
    ratings = [row for row in ratings if row[3] != 253_402_300_799]
    by_movie = group_dated_ratings_by_movie(ratings)
    expected = []
    last_day = max(row[3] // DAY for rows in by_movie.values() for row in rows)
    for movie_id, rows in by_movie.items():
        for end_day in {row[3] // DAY + offset for row in rows for offset in (0, 30)}:
            window = [row for row in rows if 0 <= end_day - row[3] // DAY < 30]
            mean = fmean(row[2] for row in window) if window else None
            if end_day <= last_day:
                day = date(1970, 1, 1) + timedelta(end_day)
                expected.append(
                    (movie_id, day, len(window), len({row[0] for row in window}), mean)
                )
    rows = activity.filter_valid_timestamps(
        filter_valid_ratings(create_ratings_df(spark, ratings))
    )
    assert_same_rows(activity.rolling_audience(rows), expected)


def test_joins_each_event_to_previous_movie_rating(spark, odd_dir):
    timestamped_rows = [
        row
        for row in VALID_RATINGS + [event[1:] for event in EVENTS]
        if row[3] is not None
    ]
    expected = []
    for event in EVENTS:
        _, _, movie_id, _, ts = event
        earlier_rows = [
            row
            for row in timestamped_rows
            if row[1] == movie_id and ts is not None and row[3] < ts
        ]
        previous = max(
            earlier_rows, key=lambda row: (row[3], row[2], -row[0]), default=[None] * 4
        )
        expected.append((*event, previous[0], previous[2], previous[3]))
    assert_same_rows(timelines.previous_movie_rating(spark, odd_dir), expected)


def test_replay_matches_sequential_online_updates(spark, odd_dir, either_route):
    mu = fmean(row[2] for row in VALID_RATINGS)
    movie_residuals = defaultdict(list)
    user_residuals = defaultdict(list)

    def compute_effect(residuals):
        return sum(residuals) / (len(residuals) + 5)

    def predict(user_id, movie_id):
        is_known = movie_residuals[movie_id] and user_residuals[user_id]
        return (
            mu
            + compute_effect(movie_residuals[movie_id])
            + compute_effect(user_residuals[user_id])
            if is_known
            else mu
        )

    for _, movie_id, rating, _ in VALID_RATINGS:
        movie_residuals[movie_id].append(rating - mu)
    for user_id, movie_id, rating, _ in VALID_RATINGS:
        user_residuals[user_id].append(
            rating - mu - compute_effect(movie_residuals[movie_id])
        )
    frozen_predictions = [predict(*event[1:3]) for event in EVENTS]
    expected = []
    for (event_id, user_id, movie_id, rating, _), frozen_prediction in zip(
        EVENTS, frozen_predictions, strict=True
    ):
        is_unknown = not (movie_residuals[movie_id] and user_residuals[user_id])
        expected.append(
            (
                event_id,
                user_id,
                movie_id,
                rating,
                predict(user_id, movie_id),
                is_unknown,
                frozen_prediction,
            )
        )
        user_residuals[user_id].append(
            rating - mu - compute_effect(movie_residuals[movie_id])
        )
        movie_residuals[movie_id].append(rating - mu)
    assert_same_rows(timelines.replay_online_updates(spark, odd_dir), expected)


def test_changing_an_event_changes_only_later_predictions(spark, odd_dir):
    inputs = QueryInputs(spark, odd_dir)
    changed_id = EVENTS[len(EVENTS) // 2][0]
    model = fit(inputs.train, 5, (MOVIE, USER))
    changed_df = inputs.events.withColumn(
        "rating", F.expr(f"if(event_id = {changed_id}, 100, rating)")
    )
    before, after = (
        dict(
            collect_rows(
                online.replay_events(model, events_df).select("event_id", "prediction")
            )
        )
        for events_df in (inputs.events, changed_df.repartition(5))
    )
    affected_ids = [
        event_id
        for event_id in before
        if not math.isclose(before[event_id], after[event_id], abs_tol=1e-12)
    ]
    assert min(affected_ids) > changed_id


def test_replay_avoids_task_skew_on_hot_user_and_movie_keys(spark, fixed_partitions):
    model = fit(create_ratings_df(spark, [(1, 1, 3.0, 0)]), 5, (MOVIE, USER))
    events_df = spark.range(200_000).selectExpr(
        "id AS event_id",
        "0 AS received_at",
        "1L AS user_id",
        "1L AS movie_id",
        "4D AS rating",
    )
    replayed_df = online.replay_events(model, events_df).where("prediction > 3")
    assert largest_task_share(replayed_df) < 2.5 / replayed_df.rdd.getNumPartitions()
