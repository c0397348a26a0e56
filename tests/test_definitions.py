"""Test analyses against Python reference implementations that are independent of their SQL."""

import math
from collections import Counter, defaultdict
from datetime import UTC, datetime
from itertools import product

import pytest

from halfstar.queries.index import get_analyses
from tests.brute_force import (
    HOLDOUT,
    KEYS,
    TRAIN,
    TUNING,
    ReferenceModel,
    model_rows,
    usable,
)
from tests.helpers import assert_same_rows
from tests.odd_site import MOVIES, TABLES

RATINGS = TABLES["ratings"]
LISTINGS = Counter(movie_id for movie_id, _, _ in MOVIES if movie_id is not None)
ENRICHED = [row for row in RATINGS for _ in range(LISTINGS[row[1]] or 1)]
USERS, RATED = ({row[col_index] for row in RATINGS} - {None} for col_index in (0, 1))
EVENTS = [
    event
    for event in {row[0]: row for row in TABLES["rating_feed"]}.values()
    if usable([event[1:5]])
]
PLAIN = ReferenceModel(TRAIN, 0)
SHRUNK = ReferenceModel(TRAIN, 5)


def grouped(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups.items()


def get_cold_start_rows(model, rows):
    return [row for row in rows if not model.knows(row)]


def table_shape():
    yield len(ENRICHED), 6, "double"


def dataset_profile():
    ratings = [
        row[2] for row in ENRICHED if row[2] is not None and math.isfinite(row[2])
    ]
    yield len(ENRICHED), 6, "double", len(RATED), len(USERS), sum(ratings) / len(
        ratings
    )


def distinct_movies():
    yield (len(RATED),)


def distinct_users():
    yield (len(USERS),)


def global_mean():
    ratings = [row[2] for row in usable(RATINGS)]
    yield len(ratings), sum(ratings) / len(ratings)


def genre_combinations():
    for genres, rows in grouped(TRAIN, lambda row: row.genres):
        yield genres, len(rows), len({row.movie_id for row in rows})


def input_quality_audit():
    for col_index, name in enumerate(["user", "movie", "rating", "ts"]):
        yield f"null_{name}", sum(row[col_index] is None for row in RATINGS)
    allowed_ratings = [None, *(half_stars / 2 for half_stars in range(1, 11))]
    pairs = [row[:2] for row in RATINGS if None not in row[:2]]
    yield "off_scale", sum(row[2] not in allowed_ratings for row in RATINGS)
    yield "uncatalogued", sum(row[1] not in [None, *LISTINGS] for row in RATINGS)
    yield "repeated_row", len(RATINGS) - len(set(map(repr, RATINGS)))
    yield "repeated_pair", len(pairs) - len(set(pairs))
    yield "catalog_null_id", len(MOVIES) - LISTINGS.total()
    yield "catalog_repeated_id", LISTINGS.total() - len(LISTINGS)
    yield "catalog_no_genres", sum(not genres for _, _, genres in MOVIES)


def append_removed():
    yield from RATINGS
    yield from (
        row
        for row in TABLES["holdout_ratings"]
        if row[0] not in USERS or row[1] not in RATED
    )


def month_effect():
    def get_month_start(row):
        has_valid_ts = row[3] is not None and 0 <= row[3] < 253_402_300_800
        return (
            datetime.fromtimestamp(row[3], UTC).date().replace(day=1)
            if has_valid_ts
            else None
        )

    for month_start, rows in grouped(usable(RATINGS), get_month_start):
        residuals = [row.rating - SHRUNK.predict(row) for row in model_rows(rows)]
        yield month_start, len(residuals), sum(residuals) / (len(residuals) + 5)


def best_and_worst_movies():
    rows = model_rows(RATINGS, movies=[])
    counts = Counter(row.movie_id for row in rows)
    for lam, (side, sign) in product((0.0, 5.0), (("best", -1), ("worst", 1))):
        effects = ReferenceModel(rows, lam, KEYS[:1]).effects["movie_id"]
        ranked = sorted(
            (sign * round(effect, 9), movie_id) for movie_id, effect in effects.items()
        )
        for rank, (_, movie_id) in enumerate(ranked[:10], start=1):
            titles = {
                title for catalog_id, title, _ in MOVIES if catalog_id == movie_id
            } - {None}
            yield lam, side, rank, movie_id, min(titles, default=None), counts[
                movie_id
            ], effects[movie_id]


def cold_start_fallback():
    for name, rows in (("tuning", TUNING), ("holdout", HOLDOUT)):
        missing_counts = [
            sum(getattr(row, key) not in PLAIN.effects[key] for row in rows)
            for key in KEYS
        ]
        known = list(filter(PLAIN.knows, rows))
        unknown = get_cold_start_rows(PLAIN, rows)
        yield name, len(rows), *missing_counts, len(unknown), PLAIN.rmse(
            known
        ), PLAIN.rmse(unknown)


def rmse_by_model():
    for n_effects, name in enumerate(
        ["mean", "movie", "movie_user", "movie_user_genre"]
    ):
        model = ReferenceModel(TRAIN, 0, KEYS[:n_effects])
        yield name, len(TUNING), len(get_cold_start_rows(model, TUNING)), model.rmse(
            TUNING
        )


def error_by_support():
    for entity_type, col_index in (("user", 0), ("movie", 1)):
        counts = Counter(row[col_index] for row in TRAIN)
        support_buckets = {
            entity_id: 10 ** (len(str(n)) - 1) for entity_id, n in counts.items()
        }
        for bucket in {support_buckets.get(row[col_index], 0) for row in TUNING}:
            rows = [
                row
                for row in TUNING
                if support_buckets.get(row[col_index], 0) == bucket
            ]
            yield entity_type, bucket, len(rows), PLAIN.rmse(rows), SHRUNK.rmse(rows)


def lambda_per_effect_search():
    for lams in product((0.0, 2.5, 5.0, 7.5, 10.0), repeat=3):
        model = ReferenceModel(TRAIN, 0, keys=())
        for key, model.lam in zip(KEYS, lams, strict=True):
            model.effects[key] = dict.fromkeys(PLAIN.effects[key], 0.0)
            model.effects[key] = model.best_given_others(key)
        yield *lams, model.rmse(TUNING)


def model_report_figures():
    movie_user_rmse = ReferenceModel(TRAIN, 0, KEYS[:2]).rmse(TUNING)
    full_rmse = PLAIN.rmse(TUNING)
    best_rmse, lam = min(
        (ReferenceModel(TRAIN, step / 4).rmse(TUNING), step / 4) for step in range(41)
    )
    train_stats = len(TRAIN), PLAIN.mu, len(PLAIN.effects["genres"])
    holdout_rmses = PLAIN.rmse(HOLDOUT), ReferenceModel(TRAIN, lam).rmse(HOLDOUT)
    yield *train_stats, movie_user_rmse, full_rmse, 100 * movie_user_rmse / full_rmse - 100, lam, best_rmse, *holdout_rmses


def refresh_model_from_feed():
    for name, new_ratings in (
        ("before", []),
        ("after", [event[1:5] for event in EVENTS]),
    ):
        model = ReferenceModel(TRAIN + model_rows(new_ratings), 5)
        yield name, len(model.rows), model.mu, len(
            get_cold_start_rows(model, HOLDOUT)
        ), model.rmse(HOLDOUT)


def stream_unknown_entities():
    for entity_type, col_index in (("user", 1), ("movie", 2)):
        for entity_id in {event[col_index] for event in EVENTS} - PLAIN.effects[
            f"{entity_type}_id"
        ].keys():
            timestamps = [
                event[5].replace(tzinfo=None)
                for event in EVENTS
                if event[col_index] == entity_id
            ]
            yield entity_type, entity_id, len(timestamps), min(timestamps), max(
                timestamps
            )


def stream_score_ratings():
    for event in EVENTS:
        for row in model_rows([event[1:5]]):
            yield *event[:4], row.genres, SHRUNK.predict(row), not SHRUNK.knows(row)


def stream_daily_rmse():
    for day, events in grouped(EVENTS, lambda event: event[5].date()):
        rows = model_rows([event[1:5] for event in events])
        yield day, len(rows), len(get_cold_start_rows(SHRUNK, rows)), SHRUNK.rmse(rows)


DEFINED = sorted(get_analyses().keys() & globals().keys())


def test_reference_implementation_names_match_analyses():
    assert len(DEFINED) == 19


@pytest.mark.parametrize("name", DEFINED)
def test_analysis_matches_reference_implementation(spark, odd_dir, name):
    assert_same_rows(get_analyses()[name](spark, odd_dir), list(globals()[name]()))
