"""Registry of the built-in analyses."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from halfstar.queries import (
    exploration,
    fitting,
    jobs,
    loading,
    prediction,
    recommending,
    shrinkage,
    splitting,
    streams,
    timelines,
)

Analysis = Callable[[SparkSession, str], DataFrame]

TOPIC_MODULES = (
    loading,
    exploration,
    splitting,
    fitting,
    prediction,
    shrinkage,
    recommending,
    timelines,
    jobs,
    streams,
)


def get_analyses() -> dict[str, Analysis]:
    """Return the public functions defined in the topic modules, keyed by name."""
    return {
        name: member
        for module in TOPIC_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
        if not name.startswith("_")
    }
