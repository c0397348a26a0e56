import math

from halfstar.operators import explore
from halfstar.scale.frames import create_small_df
from halfstar.sources.tables import MOVIE_SCHEMA
from tests.helpers import (
    assert_same_rows,
    executed_plan,
    create_ratings_df,
    collect_rows,
)


def _create_df_from_ratings(spark, values):
    return create_ratings_df(spark, [(1, 1, value, 0) for value in values])


def _create_df_from_movie_ids(spark, movie_ids):
    return create_ratings_df(spark, [(1, movie_id, 3.0, 0) for movie_id in movie_ids])


def test_top_rating_values_are_sorted_and_include_ties(spark):
    counts = dict(
        zip((4.0, 3.0, 5.0, 2.0, 1.0, 3.5, 0.5), (9, 8, 7, 6, 5, 5, 1), strict=True)
    )
    values = [value for value, n in counts.items() for _ in range(n)] + [
        None,
        math.nan,
    ] * 20
    assert collect_rows(
        explore.top_rating_values(_create_df_from_ratings(spark, values))
    ) == [
        (4.0, 9, 1),
        (3.0, 8, 2),
        (5.0, 7, 3),
        (2.0, 6, 4),
        (1.0, 5, 5),
        (3.5, 5, 5),
    ]


def test_equal_whole_and_half_counts_do_not_favour_whole_stars(spark):
    ratings = _create_df_from_ratings(
        spark, [-1.0, 1e300, 3.75, -0.5, math.inf, math.nan, None]
    )
    assert collect_rows(explore.whole_vs_half_stars(ratings)) == [(2, 2, False)]


def test_absent_rating_value_has_zero_count(spark):
    counts = explore.rating_value_counts(
        _create_df_from_ratings(spark, [3.0, 3.0, 3.5, None])
    )
    assert_same_rows(counts, [(0.0, 0), (3.0, 2)])


def test_genre_counts_match_case_sensitive_literal_substrings(spark):
    movie_rows = [
        (1, "", "DocuDrama"),
        (2, "", "drama"),
        (3, "", None),
        (4, "", "Drama|Drama"),
    ]
    movies = create_small_df(spark, movie_rows, MOVIE_SCHEMA)
    counts = explore.count_by_catalog_movie(
        _create_df_from_movie_ids(spark, [1, 2, 3, 4, 5]), movies
    )
    assert_same_rows(
        explore.genre_counts(counts, ["Drama", "D.a"]), [("Drama", 2), ("D.a", 0)]
    )


def test_most_rated_movie_breaks_ties_by_lowest_id_and_ignores_nulls(spark):
    counts = explore.count_by_movie(
        _create_df_from_movie_ids(spark, [9, 9, 4, 4, 1, None, None, None])
    )
    assert collect_rows(explore.most_rated_movie(counts)) == [(4, 2)]
    assert_same_rows(
        explore.ratings_per_movie(counts), [(9, 2, False), (4, 2, True), (1, 1, False)]
    )


def test_rating_value_counts_use_column_pruning_and_predicate_pushdown(
    spark, sample_dir
):
    plan = executed_plan(
        explore.rating_value_counts(spark.read.parquet(f"{sample_dir}/ratings.parquet"))
    )
    assert "PushedFilters: [In(rating" in plan
    assert "ReadSchema: struct<rating:double>" in plan
