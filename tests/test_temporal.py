"""Test running aggregates and temporal joins against brute-force reference implementations."""

import random

import pytest
from pyspark.sql import functions as F

from halfstar.operators.temporal import (
    sessionize,
    as_of_join,
    range_join,
    compute_trailing_counts,
)
from halfstar.scale.frames import create_small_df
from halfstar.scale.scans import running
from halfstar.scale.scratch import materialize, compute_table_stats
from halfstar.scale.skew import lookup_by_composite_key
from tests.helpers import assert_same_rows, executed_plan, largest_task_share

KEYS = [1, 1, 1, 2, 3, None]
BOUNDARY_VALUES = [None, -(2**63), 2**63 - 1]


@pytest.mark.parametrize("with_own_row", [True, False])
def test_running_sum_and_max_carry_across_partition_boundaries(
    spark, at_scale, with_own_row
):
    rng = random.Random(1)
    values = [None, *range(-50, 50)]
    rows = [(rng.choice(KEYS), i // 7, i % 7, rng.choice(values)) for i in range(600)]
    table = compute_table_stats(
        create_small_df(spark, rows[::-1], "key INT, hour INT, minute INT, value INT")
    )
    running_df = running(
        table,
        "key",
        ["hour", "minute"],
        sums={"total": F.col("value")},
        maxima={"most": F.col("value")},
        with_own_row=with_own_row,
    )
    expected = []
    for i, row in enumerate(rows):
        window_values = [
            r[3]
            for r in rows[: i + with_own_row]
            if r[0] == row[0] and r[3] is not None
        ]
        expected.append((*row, sum(window_values), max(window_values, default=None)))
    assert_same_rows(running_df, expected)


def test_running_aggregate_distributes_skewed_key_across_tasks(spark, fixed_partitions):
    table = materialize(
        spark.range(400_000).selectExpr("if(id % 10 > 0, 0, id) AS key", "id")
    )
    running_df = running(table, "key", ["id"], sums={"n": F.lit(1)}).where("n > 0")
    assert largest_task_share(running_df) < 2 / running_df.rdd.getNumPartitions()
    assert running_df.agg(F.max("n")).first()[0] == 360_001


@pytest.mark.parametrize("strict", [True, False])
def test_as_of_join_with_ties_nulls_and_extreme_times(spark, either_route, strict):
    rng = random.Random(2)
    rows = [
        (rng.choice([*KEYS, 9]), rng.choice([None, *range(20, 40)])) for _ in range(150)
    ]
    rows += [(3, time) for time in BOUNDARY_VALUES]
    history = [
        (
            rng.choice(KEYS),
            rng.choice([*BOUNDARY_VALUES, *range(60)]),
            rng.randrange(3),
            row_id,
        )
        for row_id in range(200)
    ]
    joined_df = as_of_join(
        create_small_df(spark, rows, "key INT, time BIGINT"),
        create_small_df(spark, history, "key INT, time BIGINT, worth INT, number INT"),
        "key",
        "time",
        {"found": F.col("number")},
        prefer=[F.col("worth")],
        strict=strict,
    )

    def find_latest_match(key, time):
        if None in (key, time):
            return None
        key_history = [
            row[1:] for row in history if row[0] == key and row[1] is not None
        ]
        return max(
            (row for row in key_history if row[0] <= time - strict), default=[None]
        )[-1]

    assert_same_rows(joined_df, [(*row, find_latest_match(*row)) for row in rows])


def test_as_of_join_distributes_rows_with_same_key_and_timestamp(
    spark, fixed_partitions
):
    left_df = spark.range(200_000).selectExpr("1 AS key", "500L AS time")
    history_df = spark.range(1000).selectExpr("1 AS key", "id AS time")
    joined_df = as_of_join(
        left_df, history_df, "key", "time", {"found": F.col("time")}
    ).where("found = 499")
    assert largest_task_share(joined_df) < 2.5 / joined_df.rdd.getNumPartitions()
    assert joined_df.count() == 200_000


@pytest.mark.parametrize("how", ["inner", "left"])
def test_range_join_returns_each_match_once_using_equi_join(spark, either_route, how):
    rng = random.Random(3)
    times = [*BOUNDARY_VALUES, *range(-40, 40)]
    rows = [(rng.choice(KEYS), rng.choice(times)) for _ in range(200)]
    starts = [rng.randrange(-40, 40) for _ in range(30)]
    intervals = [
        (rng.choice(KEYS), start, start + rng.randrange(-3, 30)) for start in starts
    ]
    intervals += [
        intervals[0],
        (1, None, 5),
        (1, 2**63 - 9, 2**63 - 1),
        (1, -(2**63), -(2**63)),
    ]
    joined_df = range_join(
        create_small_df(spark, rows, "key INT, time BIGINT"),
        create_small_df(spark, intervals, "key INT, low BIGINT, high BIGINT"),
        "key",
        "time",
        ("low", "high"),
        bin_width=7,
        how=how,
    )
    expected = []
    for key, time in rows:
        candidates = (
            interval for interval in intervals if None not in (*interval, time)
        )
        matches = [
            (low, high)
            for k, low, high in candidates
            if k == key and low <= time <= high
        ]
        expected += [
            (key, time, *bounds)
            for bounds in matches or [(None, None)] * (how == "left")
        ]
    assert_same_rows(joined_df, expected)
    assert "NestedLoop" not in executed_plan(joined_df)


def test_sessionize_splits_only_when_gap_exceeds_max_gap(spark):
    times = [-9, -5, -1, 0, 0, 4, 9, 13, 14, 30, None]
    df = create_small_df(
        spark, [(1, time) for time in times] + [(2, 6)], "key INT, time INT"
    )
    sessions_df = sessionize(df, ["key"], "time", max_gap=4)
    assert_same_rows(sessions_df, [(1, -9, 4), (1, 9, 14), (1, 30, 30), (2, 6, 6)])


def test_trailing_counts_exclude_window_lower_bound(spark, at_scale):
    rng = random.Random(4)
    rows = [(*divmod(i, 90), rng.randint(1, 9)) for i in rng.sample(range(180), 120)]
    table = compute_table_stats(
        create_small_df(spark, rows, "key INT, time INT, n INT")
    )

    def count_in_window(key, time, window_size):
        return sum(n for k, ts, n in rows if k == key and 0 <= time - ts < window_size)

    expected = [
        (key, time, count_in_window(key, time, 1), count_in_window(key, time, 10))
        for key, time, _ in rows
    ]
    assert_same_rows(
        compute_trailing_counts(table, "key", "time", "n", {"a": 1, "b": 10}), expected
    )


def test_composite_key_lookup_distinguishes_null_positions(spark, either_route):
    keys = [(1, None), (None, 1), (None, None), (1, 1)]
    lookup_df = create_small_df(
        spark, [(*key, n) for n, key in enumerate(keys[:3])], "a INT, b INT, n INT"
    )
    joined_df = lookup_by_composite_key(
        create_small_df(spark, keys * 20, "a INT, b INT"),
        compute_table_stats(lookup_df),
        ["a", "b"],
    )
    assert_same_rows(
        joined_df, [(1, None, 0), (None, 1, 1), (None, None, 2), (1, 1, None)] * 20
    )
