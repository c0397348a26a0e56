"""Test that sketch and bootstrap estimates match exact results within their error bounds."""

import math
import statistics

import pytest
from pyspark.sql import functions as F

from halfstar.functions.chance import uniform, poisson_from_uniform
from halfstar.operators import evaluation, sketches
from halfstar.operators.effects import fit
from halfstar.queries import exploration, sql_parts
from tests.brute_force import HOLDOUT, TRAIN, ReferenceModel
from tests.helpers import create_model_df, run_sql


@pytest.fixture(scope="module")
def large_dir(sample_dirs):
    """Return a dataset path with enough users and movies to make the sketches approximate."""
    return str(sample_dirs / "sf0.1")


@pytest.mark.parametrize("dataset", ["large_dir", "odd_dir"])
def test_approx_distinct_audience_is_within_tolerance(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    _, exact_rows = run_sql(
        data_dir,
        f"""SELECT grouping(genres) = 1, genres, count(*), count(DISTINCT user_id),
                   count(DISTINCT movie_id)
            FROM {sql_parts.TRAIN} GROUP BY ROLLUP (genres)""",
    )
    rows = exploration.approx_distinct_audience(spark, data_dir).collect()
    rows_by_group = {row[:2]: row for row in rows}
    assert len(rows) == len(exact_rows)
    for is_total, genres, n, *distinct_counts in exact_rows:
        assert rows_by_group[is_total, genres].n == n
        assert rows_by_group[is_total, genres][3:] == pytest.approx(
            distinct_counts, rel=0.05, abs=3
        )


@pytest.mark.parametrize("dataset", ["large_dir", "odd_dir"])
def test_approx_popular_movies_is_within_tolerance(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    count_sql = "SELECT movie_id, count(*) FROM ratings WHERE movie_id IS NOT NULL GROUP BY movie_id"
    exact_counts = dict(run_sql(data_dir, count_sql)[1])
    n_total = sum(exact_counts.values())
    rows = exploration.approx_popular_movies(spark, data_dir).collect()
    assert {row.movie_id for row in rows} >= {
        m for m, n in exact_counts.items() if n >= 0.002 * n_total
    }
    for row in rows:
        assert exact_counts[row.movie_id] >= 0.001 * n_total
        assert abs(row.n - exact_counts[row.movie_id]) <= 0.0005 * n_total
        assert row.n_total == n_total


def test_detects_heavy_hitter_at_threshold_in_long_tail(spark):
    movie_id = F.when(F.col("id") % 500 == 0, -1).when(F.col("id") % 1100 == 1, -2)
    ratings = spark.range(1_000_000).select(
        movie_id.otherwise(F.col("id")).alias("movie_id")
    )
    [heavy_hitter] = sketches.estimate_popular_movies(ratings).collect()
    assert heavy_hitter.movie_id == -1
    assert abs(heavy_hitter.n - 2000) <= 500


def _assert_close_to_the_normal_interval(interval, rows):
    model = ReferenceModel(TRAIN, 5)
    assert (interval.n, interval.rmse) == (
        len(rows),
        pytest.approx(model.rmse(rows), abs=1e-9),
    )
    std_error = statistics.stdev(model.squared_errors(rows)) / (
        2 * interval.rmse * math.sqrt(interval.n)
    )
    assert std_error < interval.rmse - interval.lo < 3 * std_error
    assert std_error < interval.hi - interval.rmse < 3 * std_error


def test_bootstrap_resamples_duplicates_independently_and_deterministically(spark):
    model = fit(create_model_df(spark, TRAIN), 5)
    rows = HOLDOUT * 25
    interval = evaluation.bootstrap_rmse_interval(
        model, create_model_df(spark, rows)
    ).first()
    _assert_close_to_the_normal_interval(interval, rows)
    rerun_interval = evaluation.bootstrap_rmse_interval(
        model, create_model_df(spark, rows[::-1])
    ).first()
    assert tuple(rerun_interval) == pytest.approx(tuple(interval), abs=1e-12)


def test_poisson_counts_have_mean_and_variance_one(spark):
    counts = spark.range(200_000).select(poisson_from_uniform(uniform("id")).alias("k"))
    assert tuple(counts.agg(F.avg("k"), F.variance("k")).first()) == pytest.approx(
        (1, 1), abs=0.02
    )
