"""Test iterative models against dense linear algebra and pure-Python reference implementations."""

import math
import random
from itertools import cycle

import numpy as np
import pytest

from halfstar.operators import genre_names
from halfstar.operators.effects import fit
from halfstar.operators.model import GENRE
from halfstar.scale.frames import create_small_df
from tests.brute_force import KEYS, TRAIN, TUNING, ReferenceModel
from tests.helpers import assert_same_rows, create_model_df

TWO_EFFECTS = ("movie_id", "user_id")


def _solve_ridge(features: list[set], targets: list[float], lam: float) -> dict:
    feature_names = list(set().union(*features))
    design = np.array(
        [[name in row for name in feature_names] for row in features], dtype=float
    )
    coefs = np.linalg.solve(
        design.T @ design + lam * np.eye(len(feature_names)), design.T @ targets
    )
    return dict(zip(feature_names, coefs.tolist(), strict=True))


def _reference_backfit(eval_rows, lam, n_iterations):
    model, expected = ReferenceModel(TRAIN, lam), []
    for iteration in range(1, n_iterations + 1):
        expected.append((iteration, model.objective(), model.rmse(eval_rows)))
        model.refit()
    return expected


def _parse_genres(row) -> set[str]:
    return {genre.strip(" ") for genre in (row.genres or "").split("|")} - {""}


def _single_genre_effects(rows):
    model = ReferenceModel(rows, 5, TWO_EFFECTS)
    genre_sets = [_parse_genres(row) for row in rows]
    effects = _solve_ridge(
        genre_sets, [row.rating - model.predict(row) for row in rows], 5
    )
    return [
        (name, sum(name in genres for genres in genre_sets), b)
        for name, b in effects.items()
    ]


def _make_rows_with_genres(n_names):
    rng = random.Random(n_names)
    names = [f"Genre {i}" for i in range(n_names)]
    return [
        row._replace(genres="|".join([name, *rng.sample(names, rng.randrange(3))]))
        for row, name in zip(TRAIN, cycle(names))
    ]


@pytest.mark.parametrize("n_names", [20, 300])
def test_genre_effects_match_dense_ridge_at_low_and_high_cardinality(spark, n_names):
    rows = _make_rows_with_genres(n_names)
    expected = _single_genre_effects(rows)
    assert len(expected) == n_names
    assert_same_rows(
        genre_names.fit_single_genre_effects(fit(create_model_df(spark, rows), 5)),
        expected,
    )


def test_genre_effects_converge_in_two_steps_at_typical_cardinality(spark):
    effects = genre_names.fit_single_genre_effects(
        fit(create_model_df(spark, TRAIN), 5), max_steps=2
    )
    assert_same_rows(effects, _single_genre_effects(TRAIN))


def test_genre_effects_raise_on_non_convergence(spark):
    model = fit(create_model_df(spark, _make_rows_with_genres(300)), 5)
    with pytest.raises(ArithmeticError, match="did not converge"):
        genre_names.fit_single_genre_effects(model, max_steps=2)


def test_unseen_genre_combination_sums_known_genre_effects(spark):
    effects = {name: b for name, _, b in _single_genre_effects(TRAIN)}
    movies = create_small_df(spark, [("Comedy|Unheard|Thriller",)], "genres STRING")
    model = genre_names.apply_single_genre_effects(
        fit(create_model_df(spark, TRAIN), 5), movies
    )
    expected = [("Comedy|Unheard|Thriller", 0, effects["Comedy"] + effects["Thriller"])]
    assert_same_rows(model.table(GENRE).where("n = 0"), expected)
