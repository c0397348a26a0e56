import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from halfstar.sources.versions import VersionContent, VersionedFolder
from tests.helpers import assert_same_rows


@pytest.fixture
def folder(spark, tmp_path):
    return VersionedFolder(spark, str(tmp_path / "an output"))


def _make_range_content(spark, start, end):
    return VersionContent({"numbers": spark.range(start, end)}, {"start": start})


def _fail_if_recomputed():
    raise AssertionError("a finished stage was computed again")


def test_publish_updates_latest_and_preserves_earlier_versions(spark, folder):
    assert folder.latest() is None
    assert folder.read_all("numbers", "id BIGINT").count() == 0
    first_version = folder.publish(_make_range_content(spark, 0, 2))
    folder.publish(_make_range_content(spark, 5, 6))

    assert (folder.latest().number, folder.latest().facts) == (2, {"start": 5})
    assert_same_rows(folder.latest().read("numbers"), [(5,)])
    assert_same_rows(first_version.read("numbers"), [(0,), (1,)])
    assert_same_rows(folder.read_all("numbers", "id BIGINT"), [(0,), (1,), (5,)])
    assert_same_rows(folder.read_all("numbers", "id BIGINT", after=1), [(5,)])


def test_failed_write_is_not_published_and_can_be_retried(spark, folder):
    first_version = folder.publish(_make_range_content(spark, 0, 1))
    failing_df = spark.range(1).select(F.raise_error("lost").cast("int").alias("x"))
    with pytest.raises(SparkRuntimeException, match="lost"):
        folder.publish(
            VersionContent({"numbers": spark.range(7, 9), "other": failing_df})
        )
    assert folder.latest() == first_version
    assert_same_rows(
        folder.publish(_make_range_content(spark, 3, 4)).read("numbers"), [(3,)]
    )


def test_stage_is_recomputed_only_when_inputs_change(spark, folder):
    first_version = folder.reuse_or_publish(
        {"seeds": (1, 2)}, lambda: _make_range_content(spark, 0, 1)
    )
    assert (
        folder.reuse_or_publish({"seeds": (1, 2)}, _fail_if_recomputed) == first_version
    )
    assert (
        folder.reuse_or_publish(
            {"seeds": (1, 3)}, lambda: _make_range_content(spark, 0, 1)
        ).number
        == 2
    )


def test_numbered_version_is_written_once(spark, folder):
    version = folder.write_once(7, lambda: _make_range_content(spark, 0, 1))
    assert folder.write_once(7, _fail_if_recomputed) == version == folder.get(7)
    assert folder.get(6) is None
