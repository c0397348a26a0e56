"""Helpers for building small DataFrames and comparing results."""

import math
from datetime import UTC, datetime

import duckdb
from pyspark.sql import functions as F

from halfstar.scale.frames import create_small_df
from halfstar.sources.tables import RATING_SCHEMA, SCHEMAS

MODEL_ROW_SCHEMA = "user_id BIGINT, movie_id BIGINT, genres STRING, rating DOUBLE"


def create_ratings_df(spark, rows):
    return create_small_df(spark, rows, RATING_SCHEMA)


def create_model_df(spark, rows):
    return create_small_df(spark, rows, MODEL_ROW_SCHEMA)


def collect_rows(df) -> list[tuple]:
    """Collect the rows as tuples, converting timestamps to naive UTC."""

    def normalize(value):
        return (
            value.astimezone(UTC).replace(tzinfo=None)
            if isinstance(value, datetime)
            else value
        )

    return [tuple(map(normalize, row)) for row in df.collect()]


def _sort_key(row):
    return [
        f"{round(value, 6) + 0.0:.6f}" if isinstance(value, float) else repr(value)
        for value in row
    ]


def _values_match(actual, expected, tolerance):
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=1e-12, abs_tol=tolerance
        )
    return actual == expected


def assert_same_rows(df, expected, tolerance=1e-9):
    """Assert that `df` has the expected rows, ignoring order but counting duplicates."""
    actual_rows = sorted(collect_rows(df), key=_sort_key)
    expected_rows = sorted(expected, key=_sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        rows_match = all(
            _values_match(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"{actual_row} instead of {expected_row}"


def run_sql(data_dir: str, sql: str):
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    result = connection.sql(sql)
    return result.columns, result.fetchall()


def assert_matches_sql(df, data_dir: str, sql: str):
    columns, rows = run_sql(data_dir, sql)
    assert df.columns == columns, f"{df.columns} instead of {columns}"
    assert_same_rows(df, rows)


def executed_plan(df) -> str:
    """Execute `df` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def largest_task_share(df, work: str = "1") -> float:
    """Return the largest fraction of rows in one partition, weighted by SQL expression `work`."""
    per_task = df.selectExpr("spark_partition_id() AS task", f"{work} AS work").groupBy(
        "task"
    )
    loads = [load for _, load in per_task.agg(F.sum("work")).collect()]
    return max(loads) / sum(loads)
