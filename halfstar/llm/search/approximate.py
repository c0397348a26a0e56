"""Approximate maximum inner product search using an IVF index with adaptive dimension scanning.

Each vector is rotated, assigned to its nearest centroid's inverted list and stored in column
blocks. A query probes the lists of its nearest centroids, where `dimension_scan` prunes most
candidates after the first few blocks. Lists are concatenated and split into equal-sized shards, so
a skewed list is spread across many tasks.

Vector and query DataFrames need `vec_id` and `embedding`; other columns are ignored. Rows are
dropped if the id is null, or if the vector is null, zero or has a null or non-finite component.
Duplicate ids are deduplicated by keeping the greatest vector, and short vectors are zero-padded.
The result is empty if there are no vectors or no queries.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.search.dimension_scan import Space, rescore_pairs, scan_lists
from halfstar.llm.search.vectors import (
    is_finite_vector,
    deduplicate_vectors,
    rank_top_k,
    scan_shards,
)
from halfstar.llm.support.arrays import (
    as_matrix,
    matrix_to_list_array,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    batch_slices,
    to_list_array,
)
from halfstar.llm.support.batches import Batches, pieces, with_computed_columns
from halfstar.llm.support.steps import bounded_sample, assign_slot, store
from halfstar.scale.scratch import SizedTable

MIN_SAMPLE_PER_LIST = 16
K_MEANS_ITERATIONS = 8
_ROW_BATCH_SIZE = 1024


@dataclass(frozen=True)
class IVFIndex:
    """An inverted file (IVF) index.

    `rows` has `vec_id`, `embedding`, `length`, `list_id`, `shard` and a column per `space` block.
    """

    space: Space
    centroids: np.ndarray
    list_sizes: np.ndarray
    shard_size: int
    rows: DataFrame


def build_index(
    vectors: DataFrame,
    max_sample_size: int = 32_768,
    max_shard_size: int = 8192,
    block_width: int = 16,
    seed: int = 0,
) -> IVFIndex:
    """Build an IVF index over all `n` vectors, with about `sqrt(n)` inverted lists.

    Only centroid fitting uses a sample, of at most `max_sample_size` vectors. The number of lists
    is capped at one per `MIN_SAMPLE_PER_LIST` sampled vectors.
    """
    valid_vectors = _prepare_vectors(vectors)
    space = Space.random(valid_vectors.totals["dimension"], block_width, seed)
    sample, _ = space.place(
        bounded_sample(valid_vectors, "vec_id", max_sample_size).toArrow()["embedding"]
    )
    n_lists = min(math.isqrt(valid_vectors.n_rows), len(sample) // MIN_SAMPLE_PER_LIST)
    centroids = (
        _fit_spherical_k_means(sample, n_lists) if n_lists else space.rotation[:1]
    )

    def compute_index_columns(embeddings: pa.Array) -> list:
        unit_vectors, norms = space.place(embeddings)
        blocks = (
            matrix_to_list_array(unit_vectors[:, block])
            for block in space.blocks.values()
        )
        return [norms, _find_nearest_centroids(unit_vectors, centroids), *blocks]

    fields = [
        "length DOUBLE",
        "list_id BIGINT",
        *(f"{name} ARRAY<FLOAT>" for name in space.blocks),
    ]
    indexed_df = store(
        with_computed_columns(
            valid_vectors.df, compute_index_columns, ["embedding"], ", ".join(fields)
        )
    ).df
    counts = dict(indexed_df.groupBy("list_id").count().collect())
    list_sizes = np.array([counts.get(list_id, 0) for list_id in range(len(centroids))])
    n_rows = max(valid_vectors.n_rows, 1)
    shard_size = math.ceil(n_rows / math.ceil(n_rows / max_shard_size))
    list_offset, list_size = (
        F.lit(values)[F.col("list_id")]
        for values in (lengths_to_offsets(list_sizes), list_sizes)
    )
    shard = F.floor((list_offset + assign_slot("vec_id", list_size)) / shard_size)
    return IVFIndex(
        space, centroids, list_sizes, shard_size, indexed_df.withColumn("shard", shard)
    )


def search(
    index: IVFIndex,
    queries: DataFrame,
    k: int,
    target_recall: float = 0.97,
    significance: float = 0.003,
    max_tuning_queries: int = 256,
) -> DataFrame:
    """Return `(query_id, rank, vec_id, score)` for each query's approximate top `k` neighbours.

    Self-matches are excluded. Scores are exact inner products, with ties broken by the smaller id.
    The number of lists to probe is tuned to reach `target_recall` against brute-force results for
    up to `max_tuning_queries` queries. Each pruning test drops a true neighbour with probability
    at most `significance`.
    """
    valid_queries = _prepare_vectors(queries)
    tuning_queries = bounded_sample(
        valid_queries, "vec_id", max_tuning_queries
    ).toArrow()
    routed_df = store(
        _route_queries(
            index,
            valid_queries.df,
            _estimate_n_probes(index, tuning_queries, k, target_recall),
            k,
        )
    ).df
    scan_fn = partial(
        scan_lists, index.space, index.space.critical_shares(significance), k
    )
    return rank_top_k(scan_shards(index.rows, routed_df, scan_fn, "DOUBLE"), k)


def measure_recall(
    index: IVFIndex,
    queries: DataFrame,
    results: DataFrame,
    k: int,
    max_queries: int = 1024,
) -> float:
    """Compute the recall@k of `results` on a sample of up to `max_queries` queries."""
    sample = bounded_sample(
        _prepare_vectors(queries), "vec_id", max_queries, seed=1
    ).toArrow()
    hits = results.select("query_id", "vec_id", F.lit(1.0).alias("hit"))
    joined_df = _brute_force_search(index, sample, k).join(
        hits, ["query_id", "vec_id"], "left"
    )
    return joined_df.agg(F.coalesce(F.avg(F.zeroifnull("hit")), F.lit(1.0))).first()[0]


def _prepare_vectors(vectors: DataFrame) -> SizedTable:
    is_nonzero = F.exists("embedding", lambda component: component != 0)
    return deduplicate_vectors(
        vectors.where(is_finite_vector("embedding") & is_nonzero)
    )


def _find_nearest_centroids(
    unit_vectors: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    slices = batch_slices(len(unit_vectors), _ROW_BATCH_SIZE)
    return np.concatenate(
        [(unit_vectors[row_slice] @ centroids.T).argmax(axis=1) for row_slice in slices]
    )


def _fit_spherical_k_means(shuffled_sample: np.ndarray, n_lists: int) -> np.ndarray:
    centroids = shuffled_sample[:n_lists]
    for _ in range(K_MEANS_ITERATIONS):
        sums = np.zeros_like(centroids)
        np.add.at(
            sums, _find_nearest_centroids(shuffled_sample, centroids), shuffled_sample
        )
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.divide(sums, norms, out=centroids.copy(), where=norms > 0)
    return centroids


def _brute_force_search(index: IVFIndex, sample: pa.Table, k: int) -> DataFrame:
    """Find the exact neighbours of a bounded sample of queries in one scan of all vectors."""
    dimension = index.space.dimension

    def search_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        query_matrix = as_matrix(sample["embedding"], dimension)
        query_ids = np.asarray(sample["vec_id"])
        for chunk in pieces(batches):
            chunk = chunk.sort_by("vec_id")
            scores = query_matrix @ as_matrix(chunk["embedding"], dimension).T
            top_idx = np.argsort(-scores, kind="stable")[:, : k + 1]
            query_idx, rank = np.nonzero(
                np.asarray(chunk["vec_id"])[top_idx] != query_ids[:, None]
            )
            yield from rescore_pairs(
                sample, chunk, query_idx, top_idx[query_idx, rank], dimension, k
            ).to_batches()

    schema = "query_id BIGINT, vec_id BIGINT, score DOUBLE"
    return rank_top_k(
        index.rows.select("vec_id", "embedding").mapInArrow(search_partition, schema), k
    )


def _estimate_n_probes(
    index: IVFIndex, tuning_queries: pa.Table, k: int, target_recall: float
) -> int:
    neighbours = F.broadcast(_brute_force_search(index, tuning_queries, k))
    neighbour_lists = (
        index.rows.join(neighbours, "vec_id").select("query_id", "list_id").toArrow()
    )
    if not len(neighbour_lists):
        return len(index.centroids)
    tuning_queries = tuning_queries.sort_by("vec_id")
    similarities = index.space.place(tuning_queries["embedding"])[0] @ index.centroids.T
    list_ranks = np.argsort(np.argsort(-similarities, kind="stable"))
    query_idx = np.searchsorted(
        np.asarray(tuning_queries["vec_id"]), np.asarray(neighbour_lists["query_id"])
    )
    required_probes = list_ranks[query_idx, np.asarray(neighbour_lists["list_id"])] + 1
    return int(np.quantile(required_probes, target_recall, method="higher"))


def _route_queries(
    index: IVFIndex, queries: DataFrame, n_probes: int, k: int
) -> DataFrame:
    """Return a row per query and shard to scan, with the list ids to probe there in `probes`.

    A query probes additional lists if its `n_probes` nearest have too few vectors for `k` results.
    """
    space = index.space
    centroids = index.centroids
    list_sizes = index.list_sizes
    offsets = lengths_to_offsets(list_sizes)
    first_shard = offsets[:-1] // index.shard_size
    last_shard = (offsets[1:] - 1) // index.shard_size
    n_shards = np.where(list_sizes > 0, last_shard - first_shard + 1, 0)
    # Sized for the worst case, in which each query is routed to every shard.
    batch_size = max(
        1, 2**22 // (space.dimension * int(last_shard[-1] + 2) + len(centroids))
    )

    def route_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        similarities = space.place(batch["embedding"])[0] @ centroids.T
        order = np.argsort(-similarities, kind="stable")
        should_probe = np.cumsum(list_sizes[order], axis=1) - list_sizes[order] <= k
        should_probe[:, :n_probes] = True
        query_idx, probes = np.nonzero(
            np.take_along_axis(should_probe, np.argsort(order), axis=1)
        )
        query_idx = np.repeat(query_idx, n_shards[probes])
        shard_ids = concat_ranges(first_shard[probes], n_shards[probes])
        starts, lengths = find_runs(query_idx, shard_ids)
        routed = batch.take(query_idx[starts]).append_column(
            "shard", pa.array(shard_ids[starts])
        )
        probes = np.repeat(probes, n_shards[probes])
        return routed.append_column("probes", to_list_array(probes, lengths))

    def route_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                route_batch(batch[row_slice])
                for row_slice in batch_slices(len(batch), batch_size)
            )

    schema = f"{queries.schema.toDDL()}, shard BIGINT, probes ARRAY<BIGINT>"
    return queries.mapInArrow(route_partition, schema)
