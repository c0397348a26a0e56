"""Test that the streaming jobs' IncrementalTable stays correct and rewrites only changed data."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from halfstar.streaming import running
from halfstar.streaming.running import IncrementalTable
from tests.helpers import assert_same_rows

SCHEMA = "key BIGINT, n BIGINT"


def _create_unit_counts_df(spark, start, end):
    return spark.range(start, end, numPartitions=1).selectExpr("id AS key", "1L AS n")


def _sum_by_key(rows):
    return rows.groupBy("key").agg(F.sum("n").alias("n"))


def _get_input_folders(rows) -> set[str]:
    return {Path(file_path).parent.name for file_path in rows.inputFiles()}


def _count_rows_written(spark, table_dir) -> int:
    return spark.read.parquet(f"{table_dir}/parts/*").count()


def test_compacted_part_replaces_earlier_deltas(spark, tmp_path):
    table = IncrementalTable(spark, str(tmp_path), SCHEMA, _sum_by_key, fan_in=2)
    table.start_from(
        "history", _create_unit_counts_df(spark, 0, 1).withColumn("n", F.expr("1000L"))
    )
    for batch_id in (0, 1, 1, 2):
        table.add(
            batch_id,
            _create_unit_counts_df(spark, 0, 1).withColumn(
                "n", F.expr(f"{10**batch_id}L")
            ),
        )
    table.start_from("history", _create_unit_counts_df(spark, 0, 5))
    assert_same_rows(table.read(), [(0, 1111)])
    assert len(_get_input_folders(table.read())) == 2


def test_many_small_batches_do_not_rewrite_large_table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(running, "STATES_PER_FOLDER", 30)
    table = IncrementalTable(spark, str(tmp_path), SCHEMA, _sum_by_key, keys=["key"])
    table.start_from("history", _create_unit_counts_df(spark, 0, 20_000))
    for batch_id in range(100):
        table.add(
            batch_id,
            _create_unit_counts_df(spark, 19_950 + batch_id, 19_951 + batch_id),
        )
    assert_same_rows(
        table.read(), Counter([*range(20_000), *range(19_950, 20_050)]).items()
    )
    assert len(_get_input_folders(table.read())) <= 10
    assert _count_rows_written(spark, tmp_path) < 20_000 + 3 * 100


def test_only_changed_bucket_is_rewritten(spark, tmp_path):
    table = IncrementalTable(
        spark, str(tmp_path), SCHEMA, _sum_by_key, keys=["key"], fan_in=2
    )
    base_df = _create_unit_counts_df(spark, 0, 3200)
    bucket_df = base_df.where(F.pmod(F.xxhash64("key"), F.lit(running.BUCKETS)) == 5)
    table.start_from("history", base_df)
    for batch_id in range(2):
        table.add(batch_id, bucket_df)

    changed_keys = [row.key for row in bucket_df.collect()]
    assert_same_rows(
        table.read(), Counter([*range(3200), *changed_keys, *changed_keys]).items()
    )
    assert len(_get_input_folders(table.read())) == 2
    assert _count_rows_written(spark, tmp_path) == 3200 + 3 * len(changed_keys)


def test_append_only_compaction_preserves_all_rows(spark, tmp_path):
    table = IncrementalTable(spark, str(tmp_path), SCHEMA, fan_in=3)
    assert table.read().collect() == []
    for batch_id in range(11):
        table.add(batch_id, _create_unit_counts_df(spark, 0, batch_id))
    assert_same_rows(
        table.read(), [(key, 1) for end in range(11) for key in range(end)]
    )
    assert len(_get_input_folders(table.read())) == 2


def test_rejects_gap_in_batch_ids(spark, tmp_path):
    with pytest.raises(ValueError, match="lacks the batches"):
        IncrementalTable(spark, str(tmp_path), SCHEMA).add(
            3, _create_unit_counts_df(spark, 0, 1)
        )
