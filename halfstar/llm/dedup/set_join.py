"""Exact Jaccard similarity self-join that uses relations between sets to skip comparisons.

Based on Wang et al., "Leveraging Set Relations in Exact Set Similarity Join" (VLDB 2017). Sets of
equal size that differ only in globally unique shingles are equivalent (same `twins` key) and reuse
the results of one representative. Each representative is delta-encoded against a highly similar
pivot. The sets assigned to a pivot form two families: the core, which is close enough to the pivot
to be linked without comparison, and the rest. `skip_index` finds candidate family pairs, and
`overlaps` derives their members' overlaps from those of the pivots. Large families are split into
tiles, and individual set pairs are never materialized as rows.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm.dedup.overlaps import LINKS_SCHEMA, compare_tiles
from halfstar.llm.dedup.skip_index import find_candidate_family_pairs
from halfstar.llm.dedup.threshold import Threshold
from halfstar.llm.support.steps import explode_slots, assign_slot, store
from halfstar.scale.frames import sum_columns

# Target tile size, measured as the number of delta shingles plus `MEMBER_WEIGHT` per member.
TILE_WEIGHT = 2**16
MEMBER_WEIGHT = 64
# Index each pivot candidate by this many shingles, so near-duplicates missing the first find it.
LANDMARKS = 8


def similarity_self_join(
    sets_df: DataFrame, threshold: Threshold, count_links: bool
) -> DataFrame:
    """Self-join distinct `(set_id, size, copies, shingles)` rows into `(set_id, n_links, anchor)`.

    The set-to-anchor edges have the same connected components as the full similarity graph. With
    `count_links`, a set's `n_links` values sum to the total `copies` of all other sets linked to
    it. Otherwise, every set linked to its pivot is treated as core, which avoids most comparisons
    within large near-duplicate groups.
    """
    ranked_df = _rank_shingles_by_frequency(sets_df, threshold)
    common_columns = (
        F.first(name).alias(name)
        for name in ranked_df.drop("twins", "set_id", "copies").columns
    )
    representatives_df = ranked_df.groupBy("twins").agg(
        F.min("set_id").alias("set_id"), *sum_columns("copies"), *common_columns
    )
    representatives_df = store(representatives_df).df
    links_df = _find_links_by_family(representatives_df, threshold, count_links)

    link_counts_df = representatives_df.join(
        links_df.groupBy("set_id").agg(*sum_columns("n_links")), "set_id", "left"
    )
    link_counts_df = link_counts_df.selectExpr(
        "twins", "set_id AS anchor", "copies AS all_copies", "n_links"
    )
    n_links_expr = (
        "zeroifnull(n_links) + if(twins_link, all_copies - copies, 0) AS n_links"
    )
    propagated_links_df = ranked_df.join(link_counts_df, "twins").selectExpr(
        "set_id", n_links_expr, "anchor"
    )
    representative_edges_df = links_df.withColumn("n_links", F.lit(0))
    return store(
        propagated_links_df.where("n_links > 0").unionByName(representative_edges_df)
    ).df


def _find_links_by_family(
    ranked_df: DataFrame, threshold: Threshold, count_links: bool
) -> DataFrame:
    members = _assign_families(ranked_df, threshold, count_links)
    weight = F.size("added") + F.size("removed") + MEMBER_WEIGHT
    families_df = members.groupBy("family").agg(
        F.ceil(F.sum(weight) / TILE_WEIGHT).alias("n_tiles"),
        F.sum("copies").alias("all_copies"),
        F.min("set_id").alias("anchor"),
        (F.count_if(~F.col("is_core")) > 1).alias("has_open_pairs"),
    )
    families_df = store(families_df).df
    members = members.join(families_df, "family")

    self_pairs_df = families_df.where("has_open_pairs").selectExpr(
        "family AS one", "family AS other"
    )
    pairs_df = store(
        find_candidate_family_pairs(members, threshold).unionByName(self_pairs_df)
    ).df
    tile_pairs_df = _build_tile_pairs(
        pairs_df, families_df, _build_tiles(members, ranked_df)
    )
    tile_links_df = tile_pairs_df.mapInArrow(
        partial(compare_tiles, threshold), LINKS_SCHEMA
    )
    core_members_df = members.where("is_core AND all_copies > copies")
    core_links_df = core_members_df.selectExpr(
        "set_id", "all_copies - copies AS n_links", "anchor"
    )
    return store(tile_links_df.unionByName(core_links_df)).df


def _rank_shingles_by_frequency(sets_df: DataFrame, threshold: Threshold) -> DataFrame:
    """Keep each set's shared `shingles`, rarest first, and prune sets with too few to match.

    `landmarks` are a set's lowest shingle hashes of near-median frequency, which excludes both its
    own edits and boilerplate. `centrality` is highest for a set that contains all the shingles its
    near-duplicates have in common.
    """
    postings_df = sets_df.select("set_id", F.explode("shingles").alias("shingle"))
    shingle_counts_df = postings_df.groupBy("shingle").agg(
        F.count("*").alias("frequency")
    )
    frequencies_df = store(shingle_counts_df.where("frequency > 1")).df
    sorted_by_frequency = F.sort_array(F.collect_list(F.struct("frequency", "shingle")))
    # Repartition first: each join task has too few shingles per set for partial aggregation to help.
    repartitioned_df = postings_df.join(frequencies_df, "shingle").repartition("set_id")
    shared_shingles_df = repartitioned_df.groupBy("set_id").agg(
        sorted_by_frequency.alias("shared")
    )

    shared = F.col("shared")
    size = F.col("size")
    n_shared = F.size("shared").cast("bigint")
    median = shared[F.shiftright(F.size(shared), 1)]["frequency"]
    near_median = F.filter(
        shared, lambda x: x["frequency"].between(median / 2, median * 2)
    )
    support = F.aggregate(
        shared["frequency"], F.lit(0.0), lambda acc, x: acc + F.least(x, median)
    )
    joined_df = shared_shingles_df.join(sets_df.drop("shingles"), "set_id")
    ranked_df = joined_df.where(threshold.links(n_shared, size, n_shared)).select(
        "set_id",
        "size",
        "copies",
        shared["shingle"].alias("shingles"),
        F.xxhash64(size, shared["shingle"]).alias("twins"),
        threshold.links(n_shared, size, size).alias("twins_link"),
        F.slice(F.sort_array(near_median["shingle"]), 1, LANDMARKS).alias("landmarks"),
        (support / F.sqrt(size)).alias("centrality"),
    )
    return store(ranked_df).df


def _select_pivots(ranked_df: DataFrame) -> DataFrame:
    """Return `(landmark, pivot)` for each shingle that is some set's first landmark.

    The pivot is the set with the highest centrality among those that have the landmark.
    """
    candidates_df = ranked_df.select(
        "*", F.posexplode("landmarks").alias("at", "landmark")
    )
    best_candidates_df = candidates_df.groupBy("landmark").agg(
        F.max(F.struct("centrality", "set_id"))["set_id"].alias("set_id"),
        F.min("at").alias("at"),
    )
    pivots_df = best_candidates_df.where("at = 0").join(ranked_df, "set_id")
    return store(pivots_df.select("landmark", _pivot_struct().alias("pivot"))).df


def _pivot_struct() -> Column:
    return F.struct("set_id", "size", "shingles")


def _assign_families(
    ranked_df: DataFrame, threshold: Threshold, count_links: bool
) -> DataFrame:
    """Assign each set to a `family`. A set too dissimilar from its pivot becomes its own pivot."""
    pivot, pivot_shingles, shingles, size = map(
        F.col, ["pivot", "pivot.shingles", "shingles", "size"]
    )
    candidates_df = ranked_df.withColumn("landmark", F.col("landmarks")[0]).join(
        _select_pivots(ranked_df), "landmark"
    )
    is_similar = 3 * F.size(F.array_intersect(shingles, pivot_shingles)) >= F.size(
        shingles
    ) + F.size(pivot_shingles)
    assigned_df = candidates_df.withColumn(
        "pivot", F.when(is_similar, pivot).otherwise(_pivot_struct())
    )
    deltas_df = assigned_df.withColumns(
        {
            "added": F.array_except(shingles, pivot_shingles),
            "removed": F.array_except(pivot_shingles, shingles),
        }
    )

    n_pivot_shingles = F.size(pivot_shingles).cast("bigint")
    n_removed = F.size("removed").cast("bigint")
    overlap = n_pivot_shingles - n_removed
    if count_links:
        # In the worst case, two members have disjoint removals and disjoint additions.
        is_core = threshold.links(overlap - n_removed, size, size)
    else:
        is_core = threshold.links(overlap, size, pivot["size"]) | F.expr(
            "set_id = pivot.set_id"
        )
    max_unmatched = F.floor(
        size * (threshold.denominator - threshold.numerator) / threshold.denominator
    )
    n_unique = size - F.size(shingles)
    members = deltas_df.select(
        "set_id",
        "size",
        "copies",
        "added",
        "removed",
        is_core.alias("is_core"),
        (2 * pivot["set_id"] + is_core.cast("int")).alias("family"),
        n_unique.alias("n_unique"),
        F.slice(shingles, 1, (max_unmatched + 1 - n_unique).cast("int")).alias(
            "prefix"
        ),
    )
    return store(members).df


def _build_tiles(members: DataFrame, ranked_df: DataFrame) -> DataFrame:
    """Return `(family, number, tile)`; a tile holds the pivot's shingles and a block of members."""
    member_list = F.collect_list(
        F.struct("set_id", "size", "copies", "added", "removed")
    )
    tile_number = assign_slot("set_id", F.col("n_tiles")).alias("number")
    tiles_df = members.groupBy("family", tile_number).agg(member_list.alias("members"))
    with_pivots_df = tiles_df.join(
        ranked_df, F.shiftright("family", 1) == F.col("set_id")
    )
    tile = F.struct(F.col("shingles").alias("base"), "members").alias("tile")
    return store(with_pivots_df.select("family", "number", tile)).df


def _build_tile_pairs(
    pairs_df: DataFrame, families_df: DataFrame, tiles_df: DataFrame
) -> DataFrame:
    """Expand each family pair into all pairs of tile numbers, then join in the tile data."""
    sides = ("one", "other")
    for side in sides:
        with_tile_counts_df = pairs_df.join(
            families_df.select(F.col("family").alias(side), "n_tiles"), side
        )
        pairs_df = with_tile_counts_df.withColumn(
            f"{side}_number", explode_slots(F.col("n_tiles"))
        ).drop("n_tiles")
    pairs_df = pairs_df.where("one < other OR one_number <= other_number")
    for side in sides:
        join_keys = [side, f"{side}_number"]
        pairs_df = pairs_df.join(tiles_df.toDF(*join_keys, f"{side}_tile"), join_keys)
    return pairs_df.select("one_tile", "other_tile")
