"""Shuffle wide rows once, then join any number of narrow tables to them without reshuffling.

The rows are stored as a bucketed table. A row's bucket key (its address) is its join keys salted
with its source partition id, so even duplicates of a single row cannot skew a bucket. A narrow
table is first joined to the addresses, which Parquet reads with column pruning, and then shuffled
to the matching buckets.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm.support.steps import STORE_SPARK_CONF, temp_column_name
from halfstar.scale.frames import (
    alias_columns,
    session_settings,
    get_shuffle_partitions,
)
from halfstar.scale.scratch import scratch_path


@dataclass(frozen=True)
class BucketedRows:
    """The `stored` rows, with an extra bucket key column whose name is held in `address`."""

    stored: DataFrame
    address: str

    @classmethod
    def of(cls, rows: DataFrame, **keys: Column) -> "BucketedRows":
        """Write the rows to the shared checkpoint directory for later joins on any of `keys`."""
        address_col = temp_column_name()
        salted_key = F.struct(
            *alias_columns(keys), F.spark_partition_id().alias("_origin")
        )
        return cls(
            _write_bucketed_table(
                rows.withColumn(address_col, salted_key), address_col
            ),
            address_col,
        )

    @property
    def rows(self) -> DataFrame:
        return self.stored.drop(self.address)

    def attach(self, results: DataFrame, *keys: str, how: str = "left") -> DataFrame:
        """Join the non-key columns of `results` to the rows on `keys`.

        The join is null-safe, and result columns replace existing ones of the same name. `how` is
        `left` or `inner`.
        """
        payload_col = temp_column_name()
        value_cols = results.drop(*keys).columns
        join_conditions = [
            F.col(self.address)[key].eqNullSafe(F.col(key)) for key in keys
        ]
        addressed_results = (
            self.stored.select(self.address).distinct().join(results, join_conditions)
        )
        payloads = addressed_results.select(
            self.address, F.struct(*value_cols).alias(payload_col)
        )
        # A sort-merge join can spill, and avoids broadcasting rows that only look small on disk.
        joined = self.stored.join(payloads.hint("merge"), self.address, how)
        added_cols = {name: F.col(payload_col)[name] for name in value_cols}
        return joined.withColumns(added_cols).drop(self.address, payload_col)


def _write_bucketed_table(rows: DataFrame, bucket_col: str) -> DataFrame:
    """Write a named table, as Spark's bucketing requires, then drop it but keep its files."""
    spark = rows.sparkSession
    table_name = f"halfstar{temp_column_name()}"
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    n_buckets = min(get_shuffle_partitions(spark), max_buckets)
    safe_names = [f"c{i}" for i in range(len(rows.columns))]
    bucket_key = safe_names[rows.columns.index(bucket_col)]
    writer = (
        rows.toDF(*safe_names)
        .repartition(n_buckets, bucket_key)
        .write.bucketBy(n_buckets, bucket_key)
    )
    with session_settings(spark, STORE_SPARK_CONF):
        writer.saveAsTable(table_name, "parquet", path=scratch_path(spark, "buckets"))
    try:
        return spark.table(table_name).toDF(*rows.columns)
    finally:
        spark.sql(f"DROP TABLE {table_name}")
