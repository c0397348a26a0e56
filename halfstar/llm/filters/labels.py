"""Sampling of labelled documents for classifier training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.support.steps import bounded_sample, store

MAX_LABELLED_ROWS = 16_384


def sample_labels(labels: DataFrame, column: str, max_rows: int) -> DataFrame:
    """Return `(doc_id, label)` for at most `max_rows` documents, small enough to broadcast.

    Rows with a null `doc_id`, or whose `column` is neither 0 nor 1, are dropped. Conflicting labels
    for a document resolve to 1.
    """
    valid_df = labels.where(F.isnotnull("doc_id") & F.col(column).isin(0, 1))
    deduplicated = store(
        valid_df.groupBy("doc_id").agg(F.max(column).cast("int").alias("label"))
    )
    return F.broadcast(bounded_sample(deduplicated, "doc_id", max_rows))
