"""Test each built-in analysis against the reference SQL defined in its module."""

import inspect
import re
from functools import partial

import pytest

from halfstar.queries.index import get_analyses
from halfstar.scale.frames import run_concurrently
from halfstar.sources.versions import VersionContent, VersionedFolder
from tests.helpers import assert_matches_sql

ANALYSES = get_analyses()
SQL_STATEMENTS = {
    name: statement
    for name, analysis in ANALYSES.items()
    if (statement := getattr(inspect.getmodule(analysis), f"{name.upper()}_SQL", None))
}

# Matches joins without a join key, Python execution on executors, and single-partition windows.
UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow"
    r"|Window .*\n(.*Sort .*\n)?.*Exchange SinglePartition"
)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_analysis_matches_reference_sql(spark, sample_dir, odd_dir, name):
    def check(data_dir):
        assert_matches_sql(
            ANALYSES[name](spark, data_dir), data_dir, SQL_STATEMENTS[name]
        )

    run_concurrently(spark, [partial(check, sample_dir), partial(check, odd_dir)])


def test_analyses_are_correct_and_scalable_without_broadcast(
    spark, odd_dir, at_scale, plans
):
    def check(name):
        result_df = ANALYSES[name](spark, odd_dir)
        if name in SQL_STATEMENTS:
            assert_matches_sql(result_df, odd_dir, SQL_STATEMENTS[name])
        else:
            result_df.collect()

    run_concurrently(spark, [partial(check, name) for name in ANALYSES])
    assert any("_salt" in plan for plan in plans)
    assert not [plan for plan in plans if UNSCALABLE_PLAN_PATTERN.search(plan)]


def test_pattern_detects_unscalable_plans(spark, tmp_path, plans):
    df = spark.range(20)
    VersionedFolder(spark, str(tmp_path)).publish(
        VersionContent({"all": df.crossJoin(df.toDF("b"))})
    )
    df.selectExpr("rank() OVER (ORDER BY id)").collect()
    assert [bool(UNSCALABLE_PLAN_PATTERN.search(plan)) for plan in plans] == [
        True,
        True,
    ]
