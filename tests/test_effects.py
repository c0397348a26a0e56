"""Test the additive model on an example computed by hand with exact fractions."""

import pytest
from pyspark.sql import functions as F

from halfstar.functions.errors import percent_improvement
from halfstar.operators.effects import fit, fit_family
from halfstar.operators.model import GENRE, MOVIE, USER
from tests import brute_force
from tests.helpers import assert_same_rows, create_model_df

GENRES = {10: "Comedy|Romance", 20: "Drama", 30: "Drama", 40: "Thriller"}
TRAIN = [
    (1, 10, 5),
    (1, 20, 3),
    (1, 30, 3.5),
    (2, 10, 4),
    (2, 30, 2),
    (3, 20, 4.5),
    (3, 30, 2.5),
]
TEST = [(1, 40, 2), (2, 20, 3), (3, 10, 4.5), (4, 10, 5)]


def _create_model_df(spark, rows):
    return create_model_df(
        spark, [(u, m, GENRES[m], float(rating)) for u, m, rating in rows]
    )


def test_predictions_are_not_clipped(spark):
    train_df = _create_model_df(spark, [(1, 10, 5), (2, 20, 5), (3, 20, 1)])
    predictions_df = fit(train_df, effects=[MOVIE, USER]).predict(
        _create_model_df(spark, [(2, 10, 5)])
    )
    assert predictions_df.first().prediction == pytest.approx(7.0)


def test_subset_models_are_fit_only_on_their_own_rows(spark, either_route):
    subsets = [F.col("user_id") < 10, F.col("movie_id") > 5]
    predicates = [lambda row: row.user_id < 10, lambda row: row.movie_id > 5]
    family = fit_family(
        create_model_df(spark, brute_force.TRAIN), [0, 2], subsets=subsets
    )
    for i, predicate in enumerate(predicates):
        model = family.model(i)
        reference = brute_force.ReferenceModel(
            list(filter(predicate, brute_force.TRAIN)), model.lam
        )
        expected = [
            (*row, reference.predict(row), not reference.knows(row))
            for row in brute_force.TUNING
        ]
        assert_same_rows(
            model.predict(create_model_df(spark, brute_force.TUNING)), expected
        )


def test_catalog_duplicates_weight_ratings_without_join_fanout(spark):
    movies_df = spark.range(1_000_000).selectExpr("1L AS movie_id", "'Drama' AS genres")
    ratings_df = spark.range(100_000).selectExpr(
        "id % 10 AS user_id", "1L AS movie_id", "4D AS rating"
    )
    assert_same_rows(
        fit(ratings_df, 5, movies=movies_df).table(GENRE), [("Drama", 10**11, 0.0)]
    )


@pytest.mark.parametrize("lam", [-1, float("nan"), float("inf")])
def test_rejects_invalid_shrinkage(spark, lam):
    with pytest.raises(ValueError, match="shrinkage"):
        fit(_create_model_df(spark, TRAIN), lam)


def test_percent_improvement_is_relative_to_new_error(spark):
    result_df = spark.range(1).select(
        *(percent_improvement(F.lit(1.0), F.lit(new_error)) for new_error in (0.8, 0.0))
    )
    assert_same_rows(result_df, [(25.0, None)])
