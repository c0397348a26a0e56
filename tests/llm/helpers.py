"""Synthetic document generators and assertion helpers for the corpus operator tests."""

import random
import re
from pathlib import Path

import duckdb
import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from halfstar.llm.queries.tables import SCHEMAS
from halfstar.scale.frames import create_small_df
from tests.helpers import assert_same_rows

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu an er in on ur".split()
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "_0",
    "key",
    "owner",
    "size",
    "rate",
    "count",
    "node",
    "root",
    "start",
    "dotted.name",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n)]


def generate_text(rng: random.Random, n_words: int) -> str:
    """Generate sentences of random synthetic words, with a few sentences per line."""
    words = generate_words(rng, n_words)
    sentences = []
    while words:
        length = rng.randint(5, 15)
        sentences.append(
            " ".join(words[:length]).capitalize() + rng.choice([". ", ". ", ".\n"])
        )
        words = words[length:]
    return "".join(sentences).strip()


def create_docs_df(spark, rows):
    return create_small_df(spark, rows, "doc_id BIGINT, text STRING").repartition(3)


def with_conflicting_columns(df):
    return df.withColumns({name: F.lit(f"my {name}") for name in CONFLICTING_COLUMNS})


def assert_conflicting_columns_preserved(rows):
    assert all(
        row[name] == f"my {name}" for row in rows for name in CONFLICTING_COLUMNS
    )


def read_table_rows(data_dir, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()


def assert_matches_sql(df, data_dir, sql: str):
    """Assert that the leading columns of `df` match the result of running `sql` in DuckDB."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    result = connection.sql(sql)
    assert df.columns[: len(result.columns)] == result.columns
    assert_same_rows(df.select(result.columns), result.fetchall())


def sigmoid(log_odds):
    return 1 / (1 + np.exp(-log_odds))


def fit_logistic_regression(features, labels, penalty, prior=0.0):
    """Fit L2-regularized logistic regression on a dense matrix using damped Newton steps."""
    weights = np.zeros(features.shape[1])
    for _ in range(60):
        probs = sigmoid(features @ weights)
        hessian = (features.T * probs * (1 - probs)) @ features + penalty * np.eye(
            len(weights)
        )
        neg_gradient = (labels - probs) @ features - penalty * (weights - prior)
        weights += np.linalg.solve(hessian, neg_gradient) / 2
    return weights
