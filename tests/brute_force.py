"""Unoptimized, row-by-row reference implementations in plain Python."""

import math
import re
from collections import Counter, defaultdict
from typing import NamedTuple

import numpy as np

from tests import odd_site

KEYS = ("movie_id", "user_id", "genres")


class ModelRow(NamedTuple):
    user_id: int
    movie_id: int
    genres: str | None
    rating: float


def usable(ratings):
    return [row for row in ratings if None not in row[:3] and math.isfinite(row[2])]


def model_rows(ratings, movies=odd_site.MOVIES) -> list[ModelRow]:
    return [
        ModelRow(user_id, movie_id, genres, rating)
        for user_id, movie_id, rating, _ in usable(ratings)
        for genres in [movie[2] for movie in movies if movie[0] == movie_id] or [None]
    ]


TRAIN = model_rows(odd_site.TABLES["ratings"])
TUNING = model_rows(odd_site.TABLES["tuning_ratings"])
HOLDOUT = model_rows(odd_site.TABLES["holdout_ratings"])


class ReferenceModel:
    """Effects model fitted with one backfitting pass over the keys; `refit` runs another pass."""

    def __init__(self, rows, lam, keys=KEYS):
        self.rows, self.lam = rows, lam
        self.mu = sum(row.rating for row in rows) / len(rows)
        self.effects = {key: {getattr(row, key): 0.0 for row in rows} for key in keys}
        self.refit()

    def refit(self):
        for key in self.effects:
            self.effects[key] = self.best_given_others(key)

    def best_given_others(self, key):
        residuals = defaultdict(list)
        for row in self.rows:
            value = getattr(row, key)
            residuals[value].append(
                row.rating - self.predict(row) + self.effects[key][value]
            )
        return {
            value: sum(group) / (len(group) + self.lam)
            for value, group in residuals.items()
        }

    def knows(self, row):
        return all(getattr(row, key) in values for key, values in self.effects.items())

    def predict(self, row):
        if not self.knows(row):
            return self.mu
        return self.mu + sum(
            values[getattr(row, key)] for key, values in self.effects.items()
        )

    def squared_errors(self, rows):
        return [(row.rating - self.predict(row)) ** 2 for row in rows]

    def rmse(self, rows):
        return math.sqrt(sum(self.squared_errors(rows)) / len(rows))

    def objective(self):
        penalty = sum(
            b * b for values in self.effects.values() for b in values.values()
        )
        return sum(self.squared_errors(self.rows)) + self.lam * penalty


def assign_strata(ratings: list[float]) -> list[int]:
    breaks = sorted(set(np.quantile(ratings, [0, 0.25, 0.5, 0.75, 1]).tolist()))[1:-1]
    return [sum(bound < rating for bound in breaks) for rating in ratings]


def assert_ten_percent_per_stratum(ratings: list[float], sample_mask: list[bool]):
    strata = assign_strata(ratings)
    expected = {stratum: -(-size // 10) for stratum, size in Counter(strata).items()}
    actual = Counter(
        stratum for stratum, sampled in zip(strata, sample_mask, strict=True) if sampled
    )
    assert actual == expected, f"{actual} drawn instead of {expected}"


def assert_validation_covered(rows):
    """Assert that validation is exactly the sampled rows whose user and movie have unsampled rows."""
    assert_ten_percent_per_stratum(
        [row.rating for row in rows], [row.drawn for row in rows]
    )
    users = {row.user_id for row in rows if not row.drawn}
    movies = {row.movie_id for row in rows if not row.drawn}
    for row in rows:
        covered = row.drawn and row.user_id in users and row.movie_id in movies
        assert (row.split == "validation") == covered, row


def parse_rating_line(line: str) -> tuple | str:
    """Return `(user_id, movie_id, rating, ts)`, or the rejection reason for a malformed line."""
    fields = [field.strip(" ") for field in line.split("::")]
    if len(fields) != 4:
        return "fields"
    int_pattern = "-?[0-9]{1,18}"
    patterns = {
        "user_id": int_pattern,
        "movie_id": int_pattern,
        "rating": int_pattern + r"(\.[0-9]+)?",
    }
    for (name, pattern), field in zip(patterns.items(), fields, strict=False):
        if not re.fullmatch(pattern, field):
            return name
    ts = int(fields[3]) if re.fullmatch(int_pattern, fields[3]) else None
    return int(fields[0]), int(fields[1]), float(fields[2]), ts


def supported_core(pairs, min_degree):
    edges = set(pairs)
    while True:
        users, movies = Counter(u for u, _ in edges), Counter(m for _, m in edges)
        remaining_edges = {
            (u, m)
            for u, m in edges
            if users[u] >= min_degree and movies[m] >= min_degree
        }
        if remaining_edges == edges:
            degrees_by_kind = (("user", users), ("movie", movies))
            return [
                (kind, key, n)
                for kind, degrees in degrees_by_kind
                for key, n in degrees.items()
            ]
        edges = remaining_edges


def connected_groups(pairs):
    components, remaining_edges = [], list(pairs)
    while remaining_edges:
        component_edges, size = remaining_edges[:1], 0
        while len(component_edges) > size:
            size = len(component_edges)
            users, movies = {u for u, _ in component_edges}, {
                m for _, m in component_edges
            }
            component_edges = [
                (u, m) for u, m in remaining_edges if u in users or m in movies
            ]
        components.append((min(movies), len(users), len(movies), len(component_edges)))
        remaining_edges = [(u, m) for u, m in remaining_edges if u not in users]
    return components
