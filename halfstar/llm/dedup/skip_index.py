"""Generate candidate family pairs using a blocked prefix index with index-level skipping.

Shingles are ordered from rare to common. If two sets meet the similarity threshold, their first
shared shingle must occur early enough in both for the remaining shingles to reach the required
overlap. Each shingle's posting list has one block per set size, sorted by position, so the rest of
a block can be skipped at the first entry whose position is too late.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.dedup.threshold import Threshold
from halfstar.llm.support.arrays import list_lengths
from halfstar.llm.support.batches import Batches, pieces
from halfstar.llm.support.steps import explode_slots, assign_slot, store

ENTRIES_PER_CHUNK = 512
_PAIRS_AT_ONCE = 2**17


def find_candidate_family_pairs(members: DataFrame, threshold: Threshold) -> DataFrame:
    """Return distinct candidate pairs `(one, other)` of different families.

    The candidates include every pair of families with members that meet the threshold.
    `members` has `family`, `size`, and the `prefix` of shingles that follows `n_unique` others.
    """
    exploded = members.select("*", F.posexplode("prefix").alias("at", "shingle"))
    # The minimum is enough: an entry that passes the position filter also passes it earlier.
    min_position = F.min(F.col("n_unique") + F.col("at")).alias("position")
    entries = exploded.groupBy("shingle", "family", "size").agg(min_position)

    def probe_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        pairs = set()
        for chunk in pieces(batches):
            columns = (
                np.asarray(field).tolist()
                for field in chunk["entries"].flatten().flatten()
            )
            flat_entries = zip(*columns, strict=True)
            for length in list_lengths(chunk["entries"]).tolist():
                pairs.update(
                    probe_posting_list(islice(flat_entries, length), threshold)
                )
                if len(pairs) > _PAIRS_AT_ONCE:
                    yield _pairs_to_batch(pairs)
                    pairs = set()
        yield _pairs_to_batch(pairs)

    return (
        _build_posting_lists(entries)
        .mapInArrow(probe_batches, "one BIGINT, other BIGINT")
        .distinct()
    )


def probe_posting_list(
    entries: Iterable[tuple[int, int, int]], threshold: Threshold
) -> Iterator[tuple[int, int]]:
    """Yield candidate pairs from one posting list of sorted `(size, position, family)` entries.

    Each block is probed against the blocks of equal or smaller set size.
    """
    blocks = []
    for size, block in groupby(entries, key=itemgetter(0)):
        _, positions, families = zip(*block, strict=True)
        blocks.append((size, positions, families))
        first_block = bisect_left(blocks, threshold.min_size(size), key=itemgetter(0))
        for other_size, other_positions, other_families in blocks[first_block:]:
            min_overlap = threshold.min_overlap(size, other_size)
            probe_families = families[: bisect_right(positions, size - min_overlap)]
            if not probe_families:
                break
            for other in other_families[
                : bisect_right(other_positions, other_size - min_overlap)
            ]:
                yield from (
                    (min(family, other), max(family, other))
                    for family in probe_families
                    if family != other
                )


def _build_posting_lists(entries: DataFrame) -> DataFrame:
    """Collect each shingle's sorted `entries`, splitting long lists into one row per chunk pair."""
    n_chunks = F.ceil(F.count("*") / ENTRIES_PER_CHUNK).alias("n_chunks")
    frequent_shingles = store(
        entries.groupBy("shingle").agg(n_chunks).where("n_chunks > 1")
    ).df
    chunked = entries.join(frequent_shingles, "shingle", "left").fillna({"n_chunks": 1})
    chunked = chunked.withColumn(
        "own", assign_slot(F.struct("family", "size"), F.col("n_chunks"))
    )
    paired = chunked.withColumn("partner", explode_slots(F.col("n_chunks")))
    posting_lists = paired.groupBy(
        "shingle", F.least("own", "partner"), F.greatest("own", "partner")
    ).agg(
        F.sort_array(F.collect_list(F.struct("size", "position", "family"))).alias(
            "entries"
        ),
        (F.min("family") < F.max("family")).alias("is_mixed"),
    )
    return posting_lists.where("is_mixed").select("entries")


def _pairs_to_batch(pairs: set[tuple[int, int]]) -> pa.RecordBatch:
    left, right = np.array(list(pairs), np.int64).reshape(-1, 2).T.copy()
    return pa.record_batch({"one": left, "other": right})
