"""Tests for joining narrow tables to bucketed rows without reshuffling the bucketed side."""

import re

from pyspark.sql import functions as F

from halfstar.llm.dedup.substrings import remove_repeated_passages
from halfstar.llm.support.buckets import BucketedRows
from halfstar.scale.frames import create_small_df
from tests.helpers import assert_same_rows, largest_task_share
from tests.llm.helpers import (
    assert_conflicting_columns_preserved,
    create_docs_df,
    with_conflicting_columns,
)

ROWS = [
    (1, "b"),
    (1, "b"),
    (1, "b"),
    (1, "a"),
    (1, "a"),
    (2, None),
    (None, "c"),
    (3, ""),
]


def _bucket_rows(docs) -> BucketedRows:
    return BucketedRows.of(docs, key=F.col("doc_id"), owner=F.col("text"))


def test_attach_matches_duplicate_rows_and_null_keys_and_overwrites_existing_columns(
    spark,
):
    docs = with_conflicting_columns(create_docs_df(spark, ROWS)).withColumn(
        "n", F.lit("old")
    )
    values_by_key = {1: 10, None: 20, 9: 30}
    lookup_df = create_small_df(spark, values_by_key.items(), "key BIGINT, n INT")
    joined_df = _bucket_rows(docs).attach(lookup_df, "key")
    assert joined_df.columns == docs.columns
    expected = [(*row, values_by_key.get(row[0])) for row in ROWS]
    assert_same_rows(joined_df.select("doc_id", "text", "n"), expected)
    assert_conflicting_columns_preserved(joined_df.collect())
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("halfstar")
    ]


def test_duplicate_rows_do_not_skew_buckets(spark, fixed_partitions):
    docs = spark.range(0, 6400, 1, 64).selectExpr(
        "if(id % 10 = 0, id, 1) AS doc_id", "'a' AS text"
    )
    joined_df = _bucket_rows(docs).attach(
        create_small_df(spark, [(1, 1)], "key BIGINT, n INT"), "key"
    )
    assert largest_task_share(joined_df, "coalesce(n, 1)") < 1 / 3


def test_remove_repeated_passages_shuffles_text_once(spark, monkeypatch, at_scale):
    df_class = type(spark.range(0))
    exchange_schemas = []
    original_write = df_class.write.fget

    def record_exchanges(plan):
        if plan.nodeName() == "AdaptiveSparkPlan":
            return record_exchanges(plan.executedPlan())
        if "Exchange" in plan.nodeName():
            exchange_schemas.append(plan.schema().catalogString())
        for i in range(plan.children().size()):
            record_exchanges(plan.children().apply(i))

    def write_spy(df):
        record_exchanges(df._jdf.queryExecution().executedPlan())
        return original_write(df)

    monkeypatch.setattr(df_class, "write", property(write_spy))
    rows = [(doc_id, "la " * (60 + doc_id)) for doc_id in range(3)]
    result = remove_repeated_passages(
        create_small_df(spark, rows, "doc_id BIGINT, text STRING")
    )
    result.write.format("noop").mode("append").save()
    assert len(exchange_schemas) > 5
    assert (
        len([schema for schema in exchange_schemas if re.search(r":string\b", schema)])
        == 1
    )
