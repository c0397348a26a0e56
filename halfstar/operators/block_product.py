"""Movie-pair sums as a block matrix product, when there are too many tiles to replicate by shuffle.

Each block of movies is materialized once. A task reads two blocks, joins them on user and
aggregates by movie pair. Those sums are final, so only the caller's post-processed output is
written to disk.

A user's pair count is quadratic in their movie count, but a pair needs at least `min_common` users.
Up to `min_common - 1` of the heaviest users can therefore be excluded from the join: the remaining
users still generate every qualifying pair, and the heavy users' terms are added afterwards.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched, combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.scale.frames import (
    alias_columns,
    session_settings,
    run_concurrently,
    total,
    union_all,
)
from halfstar.scale.scratch import (
    SizedTable,
    materialize,
    compute_table_stats,
    scratch_path,
    scratch_scope,
)
from halfstar.scale.skew import lookup

# A task holds the sums of one tile and the rows of one block in memory.
PAIRS_PER_TILE = 2_500_000
MAX_ROWS_PER_BLOCK = 3_000_000
MAX_HEAVY_USERS = 16
MIN_TILES_PER_JOB = 8

_SINGLE_PARTITION_CONF = {
    "spark.sql.maxSinglePartitionBytes": str(2**62),
    "spark.sql.unionOutputPartitioning": "false",
}


def pair_product_terms(x: Column, y: Column) -> dict[str, Column]:
    """Return the terms that a user with residuals `x` and `y` adds to a movie pair's sums."""
    return {"n_common": F.lit(1), "xy": x * y, "xx": x * x, "yy": y * y}


def materialize_pair_sums(
    residuals: SizedTable,
    degrees: SizedTable,
    min_common: int,
    postprocess: Callable[[DataFrame], DataFrame] = lambda pairs: pairs,
) -> DataFrame:
    """Materialize `(one, other, n_common, xy, xx, yy)`, one row per unordered movie pair.

    Only pairs with at least `min_common` common users and a positive `xy` are included. `degrees`
    has each user's `n_pairs`, and their total under the same name. `postprocess` is applied to each
    tile's rows, and its output is what gets written and returned.
    """
    heavy_candidates = degrees.df.where(F.col("n_pairs") > PAIRS_PER_TILE).orderBy(
        F.desc("n_pairs"), "user_id"
    )
    heavy_users = heavy_candidates.take(max(min(min_common - 1, MAX_HEAVY_USERS), 0))
    heavy_ids_by_col = {
        f"aside{i}": row["user_id"] for i, row in enumerate(heavy_users)
    }
    user_col = F.col("user_id")
    is_regular_user = ~user_col.isin(list(heavy_ids_by_col.values()))

    heavy_aggs = {
        name: F.max(F.when(user_col == user_id, F.col("residual")))
        for name, user_id in heavy_ids_by_col.items()
    }
    by_movie = residuals.df.groupBy("movie_id").agg(
        F.count_if(is_regular_user).alias("n"), *alias_columns(heavy_aggs)
    )
    movies = materialize(by_movie, n=total("n"))
    has_heavy_rating = F.coalesce(*heavy_ids_by_col, F.lit(None)).isNotNull()
    heavy_residuals = compute_table_stats(movies.df.where(has_heavy_rating).drop("n"))

    def finalize_tile(pairs: DataFrame) -> DataFrame:
        for name in heavy_ids_by_col:
            x = F.col(f"one_{name}")
            y = F.col(f"other_{name}")
            has_both, terms = (
                x.isNotNull() & y.isNotNull(),
                pair_product_terms(x, y).items(),
            )
            updated_sums = {
                sum_col: F.col(sum_col) + F.when(has_both, term).otherwise(0)
                for sum_col, term in terms
            }
            pairs = pairs.withColumns(updated_sums).drop(f"one_{name}", f"other_{name}")
        return postprocess(pairs.where(f"n_common >= {min_common} AND xy > 0"))

    n_pairs = degrees.totals["n_pairs"] - sum(row["n_pairs"] for row in heavy_users)
    return _multiply_blocks(
        residuals.df.where(is_regular_user),
        movies,
        heavy_residuals,
        n_pairs,
        finalize_tile,
    )


@dataclass(frozen=True)
class _Block:
    """A materialized block, aliased for each join side. A hot block is one very popular movie."""

    as_one: DataFrame
    as_other: DataFrame
    is_hot: bool = False

    @classmethod
    def of(cls, residuals: DataFrame, is_hot: bool = False) -> "_Block":
        heavy_cols = [
            name
            for name in residuals.columns
            if name not in ("user_id", "movie_id", "residual")
        ]
        projected = residuals.select("user_id", "movie_id", "residual", *heavy_cols)
        as_one, as_other = (
            projected.toDF(
                "user_id", side, value_col, *(f"{side}_{name}" for name in heavy_cols)
            )
            for side, value_col in (("one", "x"), ("other", "y"))
        )
        return cls(as_one, as_other, is_hot)


def _multiply_blocks(
    residuals: DataFrame,
    movies: SizedTable,
    heavy_residuals: SizedTable,
    n_pairs: float,
    finalize_tile: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Compute each tile's pair sums, apply `finalize_tile` and materialize the result.

    The rows passed to `finalize_tile` include the `heavy_residuals` columns of both movies.
    """
    spark = residuals.sparkSession
    output_dir = scratch_path(residuals.sparkSession, "pairs")
    sum_exprs = alias_columns(
        {
            name: F.sum(term)
            for name, term in pair_product_terms(F.col("x"), F.col("y")).items()
        }
    )
    heavy_cols = heavy_residuals.df.drop("movie_id").columns
    group_cols = [
        "one",
        "other",
        *(f"{side}_{name}" for side in ("one", "other") for name in heavy_cols),
    ]

    def compute_tile(smaller: _Block, larger: _Block) -> DataFrame:
        build_side = smaller.as_one
        stream_side = larger.as_other
        if not smaller.is_hot:
            build_side = build_side.coalesce(1).hint("shuffle_hash")
            stream_side = stream_side.coalesce(1)
        joined = stream_side.join(build_side, "user_id")
        joined = joined.where("one < other") if smaller is larger else joined
        return finalize_tile(joined.groupBy(*group_cols).agg(*sum_exprs))

    def write_tiles(path: str, batch: Sequence[tuple[_Block, _Block]]) -> None:
        union_all(compute_tile(*blocks) for blocks in batch).write.parquet(path)

    with scratch_scope(spark), session_settings(spark, _SINGLE_PARTITION_CONF):
        block_pairs = combinations_with_replacement(
            _materialize_blocks(residuals, movies, heavy_residuals, n_pairs), 2
        )
        tiles = [
            (left, right)
            for left, right in block_pairs
            if not (left is right and left.is_hot)
        ]
        tiles_per_job = max(
            MIN_TILES_PER_JOB, spark.sparkContext.defaultParallelism // 2
        )
        jobs = {
            f"{output_dir}/{i}": batch
            for i, batch in enumerate(batched(tiles, tiles_per_job))
        }
        run_concurrently(spark, [partial(write_tiles, *job) for job in jobs.items()])
    empty_block = _Block.of(
        residuals.join(heavy_residuals.df, "movie_id", "left").limit(0)
    )
    empty_result = compute_tile(empty_block, empty_block)
    return (
        spark.read.schema(empty_result.schema).parquet(*jobs) if jobs else empty_result
    )


def _materialize_blocks(
    residuals: DataFrame,
    movies: SizedTable,
    heavy_residuals: SizedTable,
    n_pairs: float,
) -> list[_Block]:
    """Write the blocks and return the non-empty ones, smallest first and with hot blocks last."""
    spark = residuals.sparkSession
    n_rows = movies.totals["n"]
    blocks_for_pairs = math.sqrt(2 * max(n_pairs, 1) / PAIRS_PER_TILE)
    n_blocks = math.ceil(max(blocks_for_pairs, n_rows / MAX_ROWS_PER_BLOCK))
    # Safe to collect: fewer than `n_blocks` movies can exceed the average block size.
    hot_movies = (
        movies.df.where(F.col("n") > n_rows / n_blocks).select("movie_id").collect()
    )
    hot_block_ids = (
        F.when(F.col("movie_id") == movie_id, n_blocks + i)
        for i, (movie_id,) in enumerate(hot_movies)
    )
    block_id = F.coalesce(
        *hot_block_ids, F.pmod(F.xxhash64("movie_id"), F.lit(n_blocks))
    )
    salt = F.when(
        F.col("block") >= n_blocks, F.pmod(F.xxhash64("user_id"), F.lit(n_blocks))
    )

    def join_heavy_residuals(df: DataFrame) -> DataFrame:
        return lookup(df, heavy_residuals, "movie_id", keys_from=residuals)

    # A broadcast join can follow the repartition. A shuffle join would undo it, so it runs first.
    partitioned = (
        residuals if heavy_residuals.is_small else join_heavy_residuals(residuals)
    ).withColumn("block", block_id)
    partitioned = partitioned.repartition(4 * n_blocks, "block", salt)
    partitioned = (
        join_heavy_residuals(partitioned) if heavy_residuals.is_small else partitioned
    )
    # Sort by movie so that the columns that are constant per movie compress to almost nothing.
    path = scratch_path(spark, "blocks")
    schema = partitioned.drop("block").schema
    partitioned.sortWithinPartitions("block", "movie_id").write.partitionBy(
        "block"
    ).parquet(path)
    block_sizes = dict(
        spark.read.schema(partitioned.schema)
        .parquet(path)
        .groupBy("block")
        .count()
        .collect()
    )
    return [
        _Block.of(
            spark.read.schema(schema).parquet(f"{path}/block={block}"),
            block >= n_blocks,
        )
        for block in sorted(
            block_sizes,
            key=lambda block: (block >= n_blocks, block_sizes[block], block),
        )
    ]
