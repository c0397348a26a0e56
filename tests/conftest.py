import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from halfstar.scale import scans, skew
from halfstar.scale.frames import session_settings
from tests import odd_site


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "3g")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # Use a large UTC offset so that dates computed in the session time zone fail the tests.
        .config("spark.sql.session.timeZone", "Pacific/Kiritimati")
        # The suite runs thousands of tiny jobs, so use small memory pages and a large codegen cache.
        .config("spark.buffer.pageSize", "1m")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def sample_dirs() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(sample_dirs) -> str:
    return str(sample_dirs / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return odd_site.write(odd_site.TABLES, tmp_path_factory.mktemp("odd-site"))


@pytest.fixture
def at_scale(spark, monkeypatch):
    """Force the large-data code paths by disabling auto-broadcast and lowering skew thresholds."""
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 5)
    monkeypatch.setattr(skew, "PROBED_SHARE", 1.0)
    monkeypatch.setattr(scans, "MIN_RANGE_ROWS", 5)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(params=["broadcast", "shuffled"])
def either_route(request):
    if request.param == "shuffled":
        request.getfixturevalue("at_scale")


@pytest.fixture
def fixed_partitions(spark):
    """Disable AQE partition coalescing and splitting so tests can inspect the row distribution."""
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        yield


@pytest.fixture
def plans(spark, monkeypatch):
    """Record the physical plan of every DataFrame that is collected or written."""
    recorded_plans = []
    df_class = type(spark.range(0))

    def with_plan_recording(action):
        def wrapper(df):
            recorded_plans.append(df._jdf.queryExecution().executedPlan().toString())
            return action(df)

        return wrapper

    for name in ("collect", "toArrow"):
        monkeypatch.setattr(
            df_class, name, with_plan_recording(getattr(df_class, name))
        )
    monkeypatch.setattr(
        df_class, "write", property(with_plan_recording(df_class.write.fget))
    )
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield recorded_plans
