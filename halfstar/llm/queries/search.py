"""Nearest-neighbour queries on the `embeddings` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.llm.queries.tables import read
from halfstar.llm.search import approximate, exact


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate top 20 neighbours by inner product for each id divisible by 20."""
    vectors = read(spark, data_dir, "embeddings")
    queries = vectors.where(F.col("vec_id") % 20 == 0)
    return approximate.search(approximate.build_index(vectors), queries, k=20)


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact top 5 neighbours by inner product for each id divisible by 50.

    Vector components are quantized in steps of 1/256.
    """
    vectors = read(spark, data_dir, "embeddings")
    queries = vectors.where(F.col("vec_id") % 50 == 0)
    return exact.search(exact.build_index(vectors, scale=256), queries, k=5)


EXACT_NEIGHBOURS_SQL = """
WITH whole AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS v
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score
    FROM whole q JOIN whole c ON q.vec_id % 50 = 0 AND q.vec_id <> c.vec_id
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 5
"""
