"""Schemas and a reader for the Parquet tables in a corpus directory."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT",
    "benchmark": "item_id BIGINT, text STRING",
    "pages": "page_id BIGINT, url STRING, html STRING",
    "conversations": "conv_id BIGINT, turn BIGINT, role STRING, text STRING",
}


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read `<data_dir>/<table>.parquet`, a file or a directory, with the table's fixed schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(f"{data_dir}/{table}.parquet")
