"""Connected components for graphs of any size and diameter."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.support.steps import store


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `(node, root)`, where `root` is the smallest node reachable via two-column `edges`.

    Roots themselves are omitted, and edges with a null endpoint are ignored. Each iteration links
    every node to its smallest neighbour and contracts the resulting trees to their roots. The
    number of active nodes at least halves every two iterations, and a node's edges are never
    collected in one place.
    """
    remaining_edges = store(_orient_edges(edges))
    forests = []
    while remaining_edges.n_rows:
        forest = _compress_paths(
            remaining_edges.df.groupBy("node").agg(F.min("root").alias("root"))
        )
        forests.append(forest)
        contracted = replace_with_roots(
            replace_with_roots(remaining_edges.df, "node", forest), "root", forest
        )
        remaining_edges = store(_orient_edges(contracted))

    def merge_forests(later: DataFrame, earlier: DataFrame) -> DataFrame:
        return replace_with_roots(earlier, "root", later).unionByName(later)

    return reduce(merge_forests, reversed(forests)) if forests else remaining_edges.df


def replace_with_roots(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace each node in `column` with its root, leaving nodes without one unchanged."""
    joined = df.join(
        components.toDF("_node", "_root"), F.col(column) == F.col("_node"), "left"
    )
    return joined.withColumn(column, F.coalesce("_root", column)).drop("_node", "_root")


def _orient_edges(edges: DataFrame) -> DataFrame:
    endpoint_cols = edges.columns
    oriented = edges.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("root")
    )
    return oriented.where(F.col("root") < F.col("node")).distinct()


def _compress_paths(parents: DataFrame) -> DataFrame:
    """Point each node of a forest at its root by pointer jumping, halving paths each iteration."""
    forest = store(parents).df
    while True:
        updated = replace_with_roots(
            forest.withColumn("before", F.col("root")), "root", forest
        )
        stored = store(updated, moved=F.count_if(F.col("root") != F.col("before")))
        forest = stored.df.drop("before")
        if not stored.totals["moved"]:
            return forest
