import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from halfstar.operators import coverage, splits
from halfstar.queries import splitting
from tests import brute_force, odd_site
from tests.brute_force import assert_ten_percent_per_stratum, assert_validation_covered
from tests.helpers import assert_same_rows, create_ratings_df, collect_rows

VALID_RATINGS = brute_force.usable(odd_site.TABLES["ratings"])


def _assert_nothing_lost(rows):
    assert Counter(row[:4] for row in rows) == Counter(VALID_RATINGS)


def test_stratified_split_of_dirty_ratings(spark, odd_dir):
    rows = splitting.stratified_split(spark, odd_dir).collect()
    _assert_nothing_lost(rows)
    ratings = [row.rating for row in rows]
    assert [row.stratum for row in rows] == brute_force.assign_strata(ratings)
    assert_ten_percent_per_stratum(ratings, [row.held_out for row in rows])


@pytest.mark.parametrize(
    "ratings",
    [[4.0], [1.0, 5.0], [3.0] * 11, [3.0] * 70, [n**3 / 7 - 900 for n in range(203)]],
    ids=["one row", "two rows", "eleven equal", "seventy equal", "continuous"],
)
def test_strata_and_sizes(spark, ratings):
    ratings_df = create_ratings_df(spark, [(1, 1, rating, None) for rating in ratings])
    rows = sorted(splits.stratified_split(ratings_df).collect())
    assert [row.stratum for row in rows] == brute_force.assign_strata(ratings)
    assert_ten_percent_per_stratum(ratings, [row.held_out for row in rows])


@pytest.mark.parametrize(
    "counts",
    [
        {1.0: 30, 3.0: 5, 5.0: 30},
        {-1.0: 2, 0.5: 30, 5.0: 50, 10.0: 2},
        {1.0: 10, 2.0: 10, 3.0: 10, 4.0: 10},
        {2.0: 11, 3.75: 20, 4.0: 10},
    ],
    ids=["at the ends", "inside odd ends", "between two values", "on an odd value"],
)
def test_strata_with_quartile_edge_cases(spark, counts):
    test_strata_and_sizes(
        spark, [rating for rating, n in counts.items() for _ in range(n)]
    )


def test_seed_and_holdout_share_are_configurable(spark):
    ratings_df = create_ratings_df(
        spark, [(user_id, 1, 3.0, 0) for user_id in range(100)]
    )
    first_holdout, second_holdout = (
        set(splits.stratified_split(ratings_df, 0.07, seed).where("held_out").collect())
        for seed in (1, 2)
    )
    assert len(first_holdout) == len(second_holdout) == 7
    assert first_holdout != second_holdout
    with pytest.raises(ValueError, match="share"):
        splits.stratified_split(ratings_df, share=1)


def test_holdout_probability_is_independent_of_ids_and_duplicates(spark):
    user_id_col = (
        F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id")).alias("user_id")
    )
    ratings_df = spark.range(60_000).select(user_id_col, F.lit(3.0).alias("rating"))
    by_id_bucket = splits.stratified_split(ratings_df).groupBy(
        F.floor(F.col("user_id") / 15_000)
    )
    holdout_shares = by_id_bucket.agg(F.avg(F.col("held_out").cast("int"))).collect()
    assert [share for _, share in holdout_shares] == pytest.approx([0.1] * 5, abs=0.012)


def test_covered_holdout_of_dirty_ratings(spark, odd_dir):
    rows = splitting.covered_holdout(spark, odd_dir).collect()
    _assert_nothing_lost(rows)
    assert_validation_covered(rows)


def test_sampled_rows_of_cold_start_users_return_to_dev(
    spark, sample_dir, either_route
):
    rows = splitting.covered_holdout(spark, sample_dir).collect()
    assert_validation_covered(rows)
    assert any(row.drawn and row.split == "dev" for row in rows)


def test_train_test_split_samples_validation_and_test_independently(spark, sample_dir):
    rows = splitting.train_test_split(spark, sample_dir).collect()
    assert_validation_covered(rows)
    dev = [row for row in rows if row.split != "validation"]
    assert_ten_percent_per_stratum(
        [r.rating for r in dev], [r.split == "test" for r in dev]
    )
    returned_in_test = [row.split == "test" for row in dev if row.drawn]
    assert sum(returned_in_test) < len(returned_in_test) / 2


def test_split_is_independent_of_row_order_and_partitioning(spark, odd_dir):
    rows = collect_rows(splitting.train_test_split(spark, odd_dir))
    _assert_nothing_lost(rows)
    shuffled_df = create_ratings_df(
        spark, random.Random(1).sample(VALID_RATINGS, len(VALID_RATINGS))
    ).repartition(3)
    assert_same_rows(splits.train_test_split(shuffled_df), rows)


def test_user_and_movie_may_be_known_from_different_rows(spark):
    reference_df = create_ratings_df(
        spark, [(1, 10, 3.0, 0), (2, 20, None, 0), (None, None, 3.0, 0)]
    )
    known_rows = [(1, 20, None, None)] * 2
    candidates_df = create_ratings_df(
        spark, [*known_rows, (10, 1, 3.0, 0), (None, 10, 3.0, 0)]
    )
    assert_same_rows(coverage.filter_known(candidates_df, reference_df), known_rows)
    assert_same_rows(
        coverage.removed(candidates_df, reference_df),
        [(10, 1, 3.0, 0, True, True), (None, 10, 3.0, 0, True, False)],
    )


@pytest.mark.parametrize(
    ("times", "cut"),
    [([None], None), ([5], 5), ([*range(1, 11), None], 9), (range(1, 12), 10)],
)
def test_find_time_cutoff(spark, times, cut):
    assert (
        splits.find_time_cutoff(
            create_ratings_df(spark, [(1, 1, 3.0, ts) for ts in times])
        )
        == cut
    )
