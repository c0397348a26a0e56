"""Test the iceberg cube, variance components and data leakage audit against Python references."""

import random
from collections import Counter, defaultdict
from datetime import UTC, datetime
from itertools import product
from statistics import fmean, stdev

import pytest
from pyspark.sql import functions as F

from halfstar.operators.cube import iceberg_cube, aggregate_rating_slices
from halfstar.operators.variance import estimate_variance_components
from halfstar.plans.audits import remove_leaked_ratings
from halfstar.queries.inputs import QueryInputs
from halfstar.scale.frames import create_small_df
from halfstar.sources.versions import VersionedFolder
from tests import brute_force, odd_site
from tests.helpers import assert_same_rows, create_model_df, collect_rows


def test_iceberg_cube_matches_filtered_full_cube(spark):
    rng = random.Random(6)
    dimensions = ["a", "b", "c", "d"]
    rows = [rng.choices([None, 1, 2, 3, 4], [8, 5, 3, 1, 0.2], k=4) for _ in range(900)]
    df = create_small_df(spark, rows, "a INT, b INT, c INT, d INT")
    full_cube_df = df.cube(dimensions).agg(
        F.count("*").alias("n"), *(F.grouping(dim) == 1 for dim in dimensions)
    )
    expected = [
        (*row[5:], *row[:5]) for row in collect_rows(full_cube_df.where("n >= 20"))
    ]
    flags = {dim: f"all_{dim}" for dim in dimensions}
    assert_same_rows(iceberg_cube(df, flags, 20, n=F.count("*")), expected)
    assert iceberg_cube(df, flags, 901, n=F.count("*")).collect() == []


def test_slices_distinguish_null_values_from_totals(spark, odd_dir, either_route):
    rows = [
        (model_row, row[3])
        for row in odd_site.TABLES["ratings"]
        for model_row in brute_force.model_rows([row])
    ]
    count_by_user = Counter(row.user_id for row, _ in rows)
    cells = defaultdict(list)
    for row, ts in rows:
        has_valid_ts = ts is not None and 0 <= ts <= 253_402_300_799
        year = datetime.fromtimestamp(ts, UTC).year if has_valid_ts else None
        values = (row.genres, year, 10 ** (len(str(count_by_user[row.user_id])) - 1))
        for flags in product([False, True], repeat=3):
            group_key = (
                None if is_total else value
                for is_total, value in zip(flags, values, strict=True)
            )
            cells[*flags, *group_key].append(row)
    expected = []
    for cell, cell_rows in cells.items():
        user_ids, _, _, ratings = zip(*cell_rows, strict=True)
        if len(cell_rows) >= 6:
            expected.append(
                (
                    *cell,
                    len(cell_rows),
                    len(set(user_ids)),
                    fmean(ratings),
                    stdev(ratings),
                )
            )
    assert len({row[:3] for row in expected if row[3:5] == (None, None)}) > 4
    assert_same_rows(
        aggregate_rating_slices(QueryInputs(spark, odd_dir).model_rows("ratings"), 6),
        expected,
    )


def test_variance_components_match_reference_implementation(spark, either_route):
    rows, expected = brute_force.TRAIN, []
    for i, effect_name in enumerate(("movie", "user", "genre")):
        key, model = brute_force.KEYS[i], brute_force.ReferenceModel(
            rows, 0, brute_force.KEYS[: i + 1]
        )
        group_sizes, n_rows = Counter(getattr(row, key) for row in rows), len(rows)
        noise_var = sum(model.squared_errors(rows)) / (n_rows - len(group_sizes))
        ss_between = sum(
            n * model.effects[key][value] ** 2 for value, n in group_sizes.items()
        )
        denominator = n_rows - sum(n * n for n in group_sizes.values()) / n_rows
        effect_var = max(
            (ss_between - (len(group_sizes) - 1) * noise_var) / denominator, 0.0
        )
        expected.append(
            (
                effect_name,
                len(group_sizes),
                noise_var,
                effect_var,
                noise_var / effect_var if effect_var else None,
            )
        )
    shifted_df = create_model_df(spark, rows).withColumn(
        "rating", F.col("rating") + 1000
    )
    assert_same_rows(estimate_variance_components(shifted_df), expected)


def test_variance_components_recover_simulated_variances(spark):
    rng = random.Random(7)
    movie_effects = [rng.gauss(0, 0.5) for _ in range(1500)]
    rows = [
        (n % 7, n % 1500, None, 3 + movie_effects[n % 1500] + rng.gauss(0, 1))
        for n in range(15000)
    ]
    movie, _, genre = estimate_variance_components(
        create_model_df(spark, rows)
    ).collect()
    assert movie[2:] == pytest.approx((1.0, 0.25, 4.0), rel=0.15)
    assert (genre.n_effects, genre.effect_var, genre.lam) == (1, None, None)


def test_variance_components_are_null_with_one_row_per_effect(spark):
    df = create_model_df(spark, [(1, 1, "a", 2.0), (2, 2, "b", 4.0)])
    assert [row[1:] for row in estimate_variance_components(df).collect()] == [
        (2, None, None, None)
    ] * 3


def test_quarantines_leaked_ratings_and_keeps_clean_rows(
    spark, odd_dir, either_route, tmp_path
):
    table_names = ("ratings", "movies", "tuning_ratings", "holdout_ratings")
    report_df = remove_leaked_ratings(
        *QueryInputs(spark, odd_dir).read_each(*table_names), str(tmp_path)
    )
    latest_version = VersionedFolder(spark, str(tmp_path)).latest()
    model = brute_force.ReferenceModel(brute_force.TRAIN, 5)

    seen_pairs = {row[:2] for row in brute_force.usable(odd_site.TABLES["ratings"])}
    expected_quarantine, expected_report = [], []
    for dataset in ("tuning", "holdout"):
        rows = brute_force.usable(odd_site.TABLES[f"{dataset}_ratings"])
        leaked, clean = (
            [row for row in rows if (row[:2] in seen_pairs) == is_leaked]
            for is_leaked in (True, False)
        )
        assert_same_rows(latest_version.read(f"{dataset}_ratings"), clean)
        expected_quarantine += [(*row, dataset) for row in leaked]
        eval_sets = [brute_force.model_rows(subset) for subset in (rows, leaked, clean)]
        expected_report.append(
            (dataset, len(eval_sets[0]), len(eval_sets[1]), *map(model.rmse, eval_sets))
        )
        seen_pairs |= {row[:2] for row in rows}
    assert_same_rows(latest_version.read("quarantine"), expected_quarantine)
    assert_same_rows(report_df, expected_report)
