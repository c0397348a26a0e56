"""Cluster near-duplicate documents by word shingles, using the exact join in `set_join`.

Texts are split on ASCII whitespace, and A-Z is lowercased. Shingles are compared by 64-bit
fingerprint. Identical shingle sets are deduplicated before the join, and a prefilter prunes most of
the rest: it samples the shingles with low fingerprints, and drops any set whose sample already has
too many unique shingles to reach the similarity threshold with another set.
"""

import hashlib
from functools import partial
from itertools import pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.llm.dedup.set_join import similarity_self_join
from halfstar.llm.dedup.sieve import (
    GroupedRecordSearch,
    estimate_group_count,
    deduplicate_by_owner,
    owner_fingerprint,
    split_shared_records,
)
from halfstar.llm.dedup.threshold import Threshold
from halfstar.llm.support.arrays import (
    lengths_to_offsets,
    make_records,
    row_sums,
    find_runs,
    to_list_array,
)
from halfstar.llm.support.batches import with_computed_columns
from halfstar.llm.support.components import connected_components, replace_with_roots
from halfstar.llm.support.steps import (
    attach,
    hint_shuffle_hash,
    store,
    store_result,
    temp_column_name,
)
from halfstar.llm.support.words import (
    LOWERCASE_TABLE,
    Words,
    estimate_total_words,
    shingle_sets,
)
from halfstar.scale.frames import alias_columns, sum_columns

DEFAULT_SIMILARITY_THRESHOLD = 0.8
SHINGLE_WORDS = 5

_SHINGLE_RECORD_DTYPE = np.dtype([("key", "u8"), ("owner", "i8")])


def with_duplicate_clusters(
    docs: DataFrame,
    similarity: float = DEFAULT_SIMILARITY_THRESHOLD,
    width: int = SHINGLE_WORDS,
) -> DataFrame:
    """Add `n_shingles`, `component_id` and `n_links`, replacing existing columns with those names.

    Two rows are linked if the `width`-word shingles of their `text` have a Jaccard similarity of at
    least `similarity`. `component_id` is the lowest `doc_id` in the connected component, and
    `n_links` counts directly linked rows, including identical texts and duplicate rows.

    A text shorter than `width` words is a single shingle; a null or blank text has no shingles or
    links. Each row is compared using its own text, even if its `doc_id` is duplicated or null. A
    cluster with only null ids has a null `component_id`. Long texts are not truncated, and empty
    input returns no rows.
    """
    build_clusters = partial(
        _cluster_documents, docs, Threshold.of(similarity), width, count_links=True
    )
    clusters_df = store_result(docs.sparkSession, build_clusters)
    results_df = clusters_df.select(
        *_identity_columns(),
        "n_shingles",
        F.col("first.doc_id").alias("component_id"),
        "n_links",
    )
    return attach(docs, results_df, **_identity_columns())


def get_cluster_ids(
    docs: DataFrame,
    similarity: float = DEFAULT_SIMILARITY_THRESHOLD,
    width: int = SHINGLE_WORDS,
) -> DataFrame:
    """Return `(doc_id, component_id)` for each distinct id and text.

    The clusters are the same as in `with_duplicate_clusters`, but links are not counted, which
    avoids most comparisons within a cluster.
    """
    build_clusters = partial(
        _cluster_documents, docs, Threshold.of(similarity), width, count_links=False
    )
    clusters_df = store_result(docs.sparkSession, build_clusters)
    return clusters_df.select("doc_id", F.col("first.doc_id").alias("component_id"))


def drop_near_duplicates(
    docs: DataFrame,
    similarity: float = DEFAULT_SIMILARITY_THRESHOLD,
    width: int = SHINGLE_WORDS,
) -> DataFrame:
    """Keep the row with the lowest `doc_id`, unchanged, from each near-duplicate cluster.

    Clusters are defined as in `with_duplicate_clusters`. Null ids sort last. Ties between rows with
    the same `doc_id` and text, even a blank one, are broken by a hash of the other columns.
    """
    build_clusters = partial(
        _cluster_documents, docs, Threshold.of(similarity), width, count_links=False
    )
    clusters_df = store_result(docs.sparkSession, build_clusters)
    key_col = temp_column_name()
    rank_col = temp_column_name()
    representatives_df = clusters_df.where(F.col("first") == _dedup_sort_key()).select(
        F.struct(*_identity_columns()).alias(key_col)
    )

    other_columns = F.to_json(F.struct("*").dropFields("text"))
    keyed_df = docs.withColumns(
        {
            rank_col: F.xxhash64(other_columns),
            key_col: F.struct(*alias_columns(_identity_columns())),
        }
    )
    ranked_df = keyed_df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(key_col).orderBy(rank_col))
    )
    return (
        ranked_df.where(F.col(rank_col) == 1)
        .join(representatives_df, key_col, "semi")
        .drop(key_col, rank_col)
    )


def _identity_columns() -> dict[str, Column]:
    return {"doc_id": F.col("doc_id"), "owner": owner_fingerprint("text")}


def _dedup_sort_key() -> Column:
    return F.struct(F.isnull("doc_id").alias("is_unnamed"), "doc_id", "owner")


def _cluster_documents(
    docs: DataFrame, threshold: Threshold, width: int, count_links: bool
) -> DataFrame:
    """Return `n_shingles`, `n_links` and `first` for each distinct `_identity_columns` key.

    `first` identifies the cluster's representative: the lowest `_dedup_sort_key` in the cluster.
    """
    shingled_df = _build_shingle_sets(
        docs.select(*alias_columns(_identity_columns()), "text"), threshold, width
    )
    distinct_sets_df = (
        shingled_df.where("size > 0")
        .groupBy("fingerprint", "size")
        .agg(
            F.count("*").alias("copies"),
            F.min(_dedup_sort_key()).alias("first"),
            F.first("shingles").alias("shingles"),
        )
    )
    sets_df = store(
        distinct_sets_df.withColumn("set_id", F.monotonically_increasing_id())
    ).df
    links_df = similarity_self_join(
        sets_df.select("set_id", "size", "copies", "shingles"), threshold, count_links
    )

    representatives_df = sets_df.select("set_id", "first")
    edges_df = links_df.join(representatives_df, "set_id").join(
        representatives_df.toDF("anchor", "other"), "anchor"
    )
    components_df = connected_components(edges_df.select("first", "other"))
    link_counts_df = sets_df.drop("size", "shingles").join(
        links_df.groupBy("set_id").agg(*sum_columns("n_links")), "set_id", "left"
    )
    distinct_docs_df = shingled_df.drop("shingles").distinct()
    return distinct_docs_df.join(
        replace_with_roots(link_counts_df, "first", components_df),
        "fingerprint",
        "left",
    ).select(
        *_identity_columns(),
        F.col("size").alias("n_shingles"),
        F.coalesce("first", _dedup_sort_key()).alias("first"),
        (F.zeroifnull("n_links") + F.zeroifnull(F.col("copies") - 1)).alias("n_links"),
    )


def _build_shingle_sets(
    texts: DataFrame, threshold: Threshold, width: int
) -> DataFrame:
    """Compute each row's set `size`, `fingerprint` and `shingles` (empty if the set is pruned)."""
    # Sample just over twice the allowed mismatch fraction, enough to prune half-unique sets.
    sample_fraction = min(
        1.0, 2 * (1 - threshold.numerator / threshold.denominator) + 0.02
    )
    max_hash = int(sample_fraction * 2**64) - 1
    n_groups = estimate_group_count(
        texts.sparkSession, estimate_total_words(texts) * sample_fraction
    )
    extract = partial(_extract_low_hash_shingles, width, max_hash)
    search = GroupedRecordSearch(
        _SHINGLE_RECORD_DTYPE,
        extract,
        itemgetter("key"),
        _find_shared_shingles,
        _sum_counts_by_owner,
    )
    shared_counts_df = store(
        search.findings(texts.select("owner", "text"), n_groups)
    ).df
    shingled_df = with_computed_columns(
        texts.join(hint_shuffle_hash(shared_counts_df), "owner", "left"),
        partial(_compute_set_columns, threshold, width, max_hash),
        ["text", F.zeroifnull("n_shared")],
        "size BIGINT, fingerprint BINARY, shingles ARRAY<BIGINT>",
        drop=["text", "n_shared"],
    )
    return store(shingled_df).df


def _compute_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    words = Words.of(texts, LOWERCASE_TABLE)
    return shingle_sets(words.hashes(), words.counts, width)


def _extract_low_hash_shingles(
    width: int, highest: int, owners: pa.Array, texts: pa.Array
) -> np.ndarray:
    owners, texts = deduplicate_by_owner(owners, texts)
    shingles, sizes = _compute_shingles(texts, width)
    is_sampled = shingles <= highest
    return make_records(
        key=shingles[is_sampled], owner=np.repeat(owners, sizes)[is_sampled]
    )


def _find_shared_shingles(held: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    shared, unresolved = split_shared_records(held)
    return (
        make_records(owner=shared["owner"], n_shared=np.ones(len(shared), np.int64)),
        unresolved,
    )


def _sum_counts_by_owner(counts: np.ndarray) -> np.ndarray:
    counts = counts.take(np.argsort(counts["owner"], kind="stable"))
    starts, lengths = find_runs(counts["owner"])
    return make_records(
        owner=counts["owner"][starts], n_shared=row_sums(counts["n_shared"], lengths)
    )


def _compute_set_columns(
    threshold: Threshold, width: int, highest: int, texts: pa.Array, n_shared: pa.Array
) -> list:
    """Compute the `size`, `fingerprint` and `shingles` columns for a batch of texts.

    `n_shared` may be overcounted for duplicate texts. This is safe, as it only prunes fewer sets.
    """
    shingles, sizes = _compute_shingles(texts, width)
    n_unique = row_sums(shingles <= highest, sizes) - np.asarray(n_shared)
    is_candidate = threshold.links(sizes - n_unique, sizes, sizes - n_unique)
    fingerprints = [
        hashlib.sha256(shingles[start:end]).digest()[:16]
        for start, end in pairwise(lengths_to_offsets(sizes))
    ]
    candidate_shingles = to_list_array(
        shingles[np.repeat(is_candidate, sizes)].view(np.int64), sizes * is_candidate
    )
    return [sizes, pa.array(fingerprints, pa.binary()), candidate_shingles]
