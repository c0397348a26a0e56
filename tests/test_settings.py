"""Test scoped overrides of Spark session settings, including concurrent use across threads."""

from contextlib import ExitStack
from functools import partial

import pytest

from halfstar.scale.frames import session_settings, run_concurrently

NAME = "spark.halfstar.test.one"
OTHER = "spark.halfstar.test.other"


def test_overlapping_contexts_keep_settings_until_last_exit(spark):
    first, second = ExitStack(), ExitStack()
    first.enter_context(session_settings(spark, {NAME: "a"}))
    second.enter_context(
        session_settings(spark, {NAME: "b", OTHER: "c"}, unless_set=True)
    )
    first.close()
    assert (spark.conf.get(NAME), spark.conf.get(OTHER)) == ("a", "c")
    second.close()
    assert (spark.conf.get(NAME, None), spark.conf.get(OTHER, None)) == (None, None)


def test_nested_context_restores_outer_value_on_exception(spark):
    with session_settings(spark, {NAME: "outer"}):
        with pytest.raises(RuntimeError, match="inner"), session_settings(
            spark, {NAME: "inner"}
        ):
            raise RuntimeError(spark.conf.get(NAME))
        assert spark.conf.get(NAME) == "outer"
    assert spark.conf.get(NAME, None) is None


def test_session_settings_are_thread_safe(spark):
    def check_setting(n_iterations):
        for _ in range(n_iterations):
            with session_settings(spark, {NAME: "held"}, unless_set=True):
                assert spark.conf.get(NAME, None) == "held"

    run_concurrently(spark, [partial(check_setting, 50)] * 5)
    assert spark.conf.get(NAME, None) is None
