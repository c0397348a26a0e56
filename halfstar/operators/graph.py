"""Connected components and k-core of the bipartite user-movie rating graph."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.ratings import ENTITY_KEYS
from halfstar.scale.frames import (
    alias_columns,
    run_concurrently,
    sum_columns,
    total,
    union_all,
)
from halfstar.scale.scratch import SizedTable, with_size_bound, materialize
from halfstar.scale.skew import KeyGroups, lookup

MIN_PARTNERS = 5
# Degree update tables are compacted into one above this count, to keep query plans small.
MAX_LEDGER_TABLES = 4
# Extra hops are almost free when the forest is broadcast, whereas extra jobs are not.
BROADCAST_HOPS = 4


def find_k_core(rows: DataFrame, min_degree: int = MIN_PARTNERS) -> DataFrame:
    """Return `(kind, entity_id, n_partners)` for each vertex of the k-core.

    The k-core is the largest subgraph in which every vertex has at least `min_degree` neighbors.
    Users and movies below that degree are pruned alternately until none remain. Degrees are
    computed once; each iteration then subtracts only the edges of the newly pruned vertices.
    """
    degree = F.count("*")
    has_min_degree = F.col("n_partners") >= min_degree
    distinct_edges = KeyGroups.of(
        rows.select("user_id", "movie_id"), "user_id"
    ).distinct()
    filtered_edges_df = distinct_edges.attach(n_partners=degree).where(has_min_degree)
    edges_df = materialize(filtered_edges_df.drop("n_partners")).df
    is_newly_pruned = ~has_min_degree & (F.col("before") >= min_degree)

    def materialize_degrees(degrees_df: DataFrame) -> SizedTable:
        return materialize(
            degrees_df, dropped_pairs=total(F.when(is_newly_pruned, F.col("n_pairs")))
        )

    def compute_initial_degrees(key: str) -> SizedTable:
        degree_aggs = {
            "n_pairs": degree,
            "before": F.lit(min_degree),
            "n_partners": degree,
        }
        return materialize_degrees(
            edges_df.groupBy(key).agg(*alias_columns(degree_aggs))
        )

    key, other_key = "movie_id", "user_id"
    degree_jobs = [
        partial(compute_initial_degrees, key),
        partial(compute_initial_degrees, other_key),
    ]
    latest_degrees, user_degrees = run_concurrently(rows.sparkSession, degree_jobs)
    # Degrees only decrease, so a vertex's current degree is its minimum across these tables.
    degree_tables = {key: [latest_degrees.df], other_key: [user_degrees.df]}
    while n_pruned_edges := latest_degrees.totals["dropped_pairs"]:
        pruned_edges_df = lookup(
            edges_df, latest_degrees.where(is_newly_pruned).select(key), key, "semi"
        )
        key, other_key = other_key, key
        decrements = with_size_bound(
            pruned_edges_df.groupBy(key).agg(degree.alias("lost")), n_pruned_edges
        )
        affected_df = lookup(union_all(degree_tables[key]), decrements, key, "inner")
        updates = {
            "before": F.col("n_partners"),
            "n_partners": F.col("n_partners") - F.col("lost"),
        }
        latest_degrees = materialize_degrees(
            _get_current_degrees(affected_df, key, "lost")
            .withColumns(updates)
            .drop("lost")
        )

        base_df, *update_dfs = *degree_tables[key], latest_degrees.df
        if len(update_dfs) > MAX_LEDGER_TABLES:
            update_dfs = [
                materialize(_get_current_degrees(union_all(update_dfs), key)).df
            ]
        degree_tables[key] = [base_df, *update_dfs]

    return union_all(
        _get_current_degrees(union_all(degree_tables[key]), key)
        .where(has_min_degree)
        .select(F.lit(kind).alias("kind"), F.col(key).alias("entity_id"), "n_partners")
        for kind, key in ENTITY_KEYS.items()
    )


def _get_current_degrees(degree_history_df: DataFrame, *keys: str) -> DataFrame:
    degree_cols = ("n_pairs", "before", "n_partners")
    return degree_history_df.groupBy(*keys).agg(
        *(F.min(name).alias(name) for name in degree_cols)
    )


def find_connected_components(rows: DataFrame) -> DataFrame:
    """Return `(group_id, n_users, n_movies, n_ratings)` for each connected component.

    `group_id` is the component's smallest movie id. Each movie starts as its own component. In
    every iteration, a component merges into the lowest-id component it shares a user with, and
    users contained in a single component are filtered out. The number of unfinished components at
    least halves every two iterations, regardless of the graph's diameter.
    """
    edges_df = rows.select("user_id", F.col("movie_id").alias("group_id"))
    sizes_df = _initial_component_sizes(edges_df)
    by_user = KeyGroups.of(edges_df, "user_id")
    # Initially there are about as many cross-component edges as ratings, so only those of later
    # iterations are worth materializing.
    cross_edges_df = _find_cross_component_edges(by_user)
    while True:
        merge_edges_df = cross_edges_df.where(F.col("parent") < F.col("group_id"))
        roots = _resolve_roots(
            merge_edges_df.groupBy("group_id").agg(F.min("parent").alias("parent"))
        )
        sizes_df = _merged(sizes_df, roots)
        relabeled_edges = by_user.transform(_merged, roots).transform(
            DataFrame.distinct
        )
        remaining_edges = materialize(_find_cross_component_edges(relabeled_edges))
        if not remaining_edges.n_rows:
            return sizes_df.groupBy("group_id").agg(
                *sum_columns("n_users", "n_movies", "n_ratings")
            )
        cross_edges_df = remaining_edges.df
        by_user = by_user.regroup(cross_edges_df.drop("parent"))


def _find_cross_component_edges(by_user: KeyGroups) -> DataFrame:
    """Return the edges of users spanning multiple components, with the lowest id as `parent`."""
    with_bounds_df = by_user.attach(parent=F.min("group_id"), last=F.max("group_id"))
    return with_bounds_df.where(F.col("parent") < F.col("last")).drop("last")


def _initial_component_sizes(edges_df: DataFrame) -> DataFrame:
    """Return partial size counts per movie, assigning each user to their smallest movie id."""
    movie_counts_df = edges_df.groupBy("group_id").agg(
        F.lit(0).alias("n_users"),
        F.lit(1).alias("n_movies"),
        F.count("*").alias("n_ratings"),
    )
    user_components_df = edges_df.groupBy("user_id").agg(
        F.min("group_id").alias("group_id")
    )
    user_counts_df = user_components_df.groupBy("group_id").agg(
        F.count("*").alias("n_users"),
        F.lit(0).alias("n_movies"),
        F.lit(0).alias("n_ratings"),
    )
    return materialize(movie_counts_df.unionByName(user_counts_df)).df


def _resolve_roots(parents_df: DataFrame) -> SizedTable:
    """Map each `group_id` to its root by pointer jumping, which shortens paths geometrically."""
    forest = materialize(parents_df)
    while True:
        grandparents = forest.select(
            F.col("group_id").alias("parent"), F.col("parent").alias("further")
        )
        updates = {
            "parent": F.coalesce("further", "parent"),
            "moved": F.isnotnull("further"),
        }
        jumped_df = forest.df
        for _ in range(BROADCAST_HOPS if forest.is_small else 1):
            jumped_df = (
                lookup(jumped_df, grandparents, "parent")
                .withColumns(updates)
                .drop("further")
            )
        materialized = materialize(jumped_df, moved=F.count_if("moved"))
        forest = materialized.select("group_id", "parent")
        if not materialized.totals["moved"]:
            return forest


def _merged(rows: DataFrame, roots: SizedTable) -> DataFrame:
    joined_df = lookup(rows, roots, "group_id")
    return joined_df.withColumn("group_id", F.coalesce("parent", "group_id")).drop(
        "parent"
    )
