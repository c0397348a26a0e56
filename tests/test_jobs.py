"""Test the batch jobs end to end, including crash recovery and reruns."""

from collections import Counter

import pytest
from halfstar.plans import prepare, refresh, train
from halfstar.plans.explore import explore_dataset
from halfstar.queries import jobs
from halfstar.queries.inputs import QueryInputs
from halfstar.sources.models import load_model
from halfstar.sources.versions import VersionedFolder
from tests import brute_force, odd_site
from tests.helpers import assert_matches_sql, assert_same_rows, collect_rows

LINES = [line for _, line in odd_site.TABLES["rating_lines"]]
PARSED_LINES = list(map(brute_force.parse_rating_line, LINES))


class SimulatedCrash(Exception):
    """Raised to simulate the application being killed."""


def _simulate_crash(*_args, **_kwargs):
    raise SimulatedCrash


@pytest.fixture
def raw_files(tmp_path):
    odd_site.write_lines(LINES[:200], tmp_path / "ratings" / "first.dat")
    odd_site.write_lines(LINES[200:], tmp_path / "ratings" / "second.dat")
    movies_path = odd_site.write_lines(odd_site.MOVIE_LINES, tmp_path / "movies.dat")
    return str(tmp_path / "ratings"), movies_path


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def _get_latest_version(spark, output, stage):
    return VersionedFolder(spark, f"{output}/{stage}").latest()


def test_prepare_reruns_only_for_new_files_or_new_seed(
    spark, raw_files, output, tmp_path
):
    def prepare_and_get_version(seed):
        prepare.prepare_dataset(spark, *raw_files, output, seed)
        return _get_latest_version(spark, output, "dataset").number

    assert [prepare_and_get_version(seed) for seed in (1, 1, 2)] == [1, 1, 2]
    odd_site.write_lines(["1::1::5::0"], tmp_path / "ratings" / "third.dat")
    assert prepare_and_get_version(2) == 3


def _compute_metrics(rows) -> dict[str, int]:
    movie_counts = Counter(row.movie_id for row in rows)
    return {
        "rows": len(rows),
        "rating_0": sum(row.rating == 0 for row in rows),
        "rating_3": sum(row.rating == 3 for row in rows),
        "movies": len(movie_counts),
        "users": len({row.user_id for row in rows}),
        "top_movie_rows": max(movie_counts.values()),
        "whole_stars": sum(row.rating % 1 == 0 for row in rows),
        "half_stars": sum(row.rating % 1 != 0 for row in rows),
        **{
            genre: sum(genre in (row.genres or "") for row in rows)
            for genre in ("Drama", "Comedy", "Thriller", "Romance")
        },
    }


def test_explore_computes_results_from_persisted_dev_set(spark, raw_files, output):
    metrics_df = explore_dataset(spark, *raw_files, output)
    dataset = _get_latest_version(spark, output, "dataset")
    results = _get_latest_version(spark, output, "answers")
    dev_rows = dataset.read("dev").collect()
    overall_metrics = _compute_metrics(dev_rows + dataset.read("validation").collect())
    dev_metrics = _compute_metrics(dev_rows)
    assert_same_rows(
        metrics_df,
        [(name, n, dev_metrics[name]) for name, n in overall_metrics.items()],
    )

    movie_counts = Counter((row.movie_id, row.title) for row in dev_rows)
    ranked = sorted(movie_counts, key=lambda movie: (-movie_counts[movie], movie[0]))
    expected_ranking = [
        (*movie, movie_counts[movie], rank)
        for rank, movie in enumerate(ranked, start=1)
    ]
    assert_same_rows(results.read("movies_by_popularity"), expected_ranking)
    top_movie_rows = [
        row[:6] for row in dev_rows if row.movie_id == odd_site.BLOCKBUSTER
    ]
    assert_same_rows(results.read("most_rated_movie_rows"), top_movie_rows)

    rating_counts = Counter(row.rating for row in dev_rows)
    assert_same_rows(results.read("rating_distribution"), rating_counts.items())
    ranked_ratings = [
        (rating, n, 1 + sum(m > n for m in rating_counts.values()))
        for rating, n in rating_counts.items()
    ]
    assert_same_rows(
        results.read("top_rating_values"),
        [row for row in ranked_ratings if row[2] <= 5],
    )


def test_incremental_refresh_recovers_from_crash_and_is_idempotent(
    spark, odd_dir, output, monkeypatch
):
    inputs = QueryInputs(spark, odd_dir)
    feed = inputs.read("rating_feed")

    def run_refresh(events):
        history, movies, holdout = map(
            inputs.read, ("ratings", "movies", "holdout_ratings")
        )
        return refresh.refresh_model(history, movies, events, holdout, output)

    run_refresh(feed.where("event_id < 50"))
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(refresh, "fit", _simulate_crash)
        run_refresh(feed.where("event_id > 30"))
    assert_matches_sql(run_refresh(feed), odd_dir, jobs.REFRESH_MODEL_FROM_FEED_SQL)

    monkeypatch.setattr(refresh, "fit", _simulate_crash)
    rerun_df = run_refresh(feed)
    assert_matches_sql(rerun_df, odd_dir, jobs.REFRESH_MODEL_FROM_FEED_SQL)
    assert load_model(spark, f"{output}/model").n_train == max(
        row.n_train for row in rerun_df.collect()
    )


def test_refresh_recomputes_when_history_or_catalog_changes(spark, odd_dir, output):
    table_names = ("ratings", "movies", "rating_feed", "holdout_ratings")
    history, movies, *other_inputs = QueryInputs(spark, odd_dir).read_each(*table_names)
    previous_results = [
        collect_rows(refresh.refresh_model(history, movies, *other_inputs, output))
    ]
    history_subset = history.where("user_id % 2 = 1")
    for i, changed_inputs in enumerate(
        [(history_subset, movies), (history_subset, movies.where("movie_id <> 3"))]
    ):
        expected = collect_rows(
            refresh.refresh_model(*changed_inputs, *other_inputs, f"{output}-{i}")
        )
        assert expected[0][1] not in [rows[0][1] for rows in previous_results]
        assert_same_rows(
            refresh.refresh_model(*changed_inputs, *other_inputs, output), expected
        )
        previous_results.append(expected)


def test_prepare_scans_raw_ratings_once_and_shuffles_without_text_columns(
    spark, raw_files, output, plans
):
    prepare.prepare_dataset(spark, *raw_files, output)
    plan_lines = [line for plan in plans for line in plan.splitlines()]
    assert (
        sum("FileScan text" in line and "/ratings" in line for line in plan_lines) == 1
    )
    exchanges = [
        line for line in plan_lines if "Exchange hashpartitioning(user_id" in line
    ]
    assert exchanges and not any(
        "title" in line or "genres" in line for line in exchanges
    )
