"""Cold-start filtering: find the hold-out rows whose user and movie occur in the training pool."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.ratings import ENTITY_KEYS
from halfstar.scale.frames import union_all
from halfstar.scale.scratch import SizedTable, materialize
from halfstar.scale.skew import lookup


def find_unknown_entities(df: DataFrame, in_pool: Column) -> SizedTable:
    """Return `(kind, entity_id)` for the users and movies that have no row matching `in_pool`.

    There are far fewer unknown entities than known ones, so they make the cheaper lookup table.
    """
    entities = union_all(
        df.groupBy(F.col(key).alias("entity_id"))
        .agg(F.bool_or(in_pool).alias("is_known"))
        .withColumn("kind", F.lit(kind))
        for kind, key in ENTITY_KEYS.items()
    )
    return materialize(entities.where(~F.col("is_known")).select("kind", "entity_id"))


def flag_unknown(candidates: DataFrame, unknown_entities: SizedTable) -> DataFrame:
    """Add `unknown_user` and `unknown_movie`, true if the id is null or in `unknown_entities`."""
    flagged = candidates
    for kind, key in ENTITY_KEYS.items():
        flag_col = f"unknown_{kind}"
        unknown_ids = unknown_entities.where(F.col("kind") == kind)
        unknown_ids = unknown_ids.select(
            F.col("entity_id").alias(key), F.lit(True).alias(flag_col)
        )
        flagged = lookup(flagged, unknown_ids, key, keys_from=candidates)
        flagged = flagged.withColumn(flag_col, F.isnotnull(flag_col) | F.isnull(key))
    return flagged


def is_unknown() -> Column:
    """Return a predicate for `flag_unknown` rows that have an unknown user or movie."""
    return F.col("unknown_user") | F.col("unknown_movie")


def filter_known(candidates: DataFrame, pool: DataFrame) -> DataFrame:
    """Return the candidates whose user and movie both occur in `pool`, possibly in separate rows."""
    return (
        _flag_against_pool(candidates, pool)
        .where(~is_unknown())
        .select(candidates.columns)
    )


def removed(candidates: DataFrame, pool: DataFrame) -> DataFrame:
    """Return the candidates that `filter_known` drops, with flags indicating the reason."""
    return _flag_against_pool(candidates, pool).where(is_unknown())


def append_removed(candidates: DataFrame, pool: DataFrame) -> DataFrame:
    """Append the dropped candidates to the pool without deduplicating."""
    return pool.unionByName(removed(candidates, pool).select(pool.columns))


def _flag_against_pool(candidates: DataFrame, pool: DataFrame) -> DataFrame:
    combined = union_all(
        df.select(*ENTITY_KEYS.values(), F.lit(in_pool).alias("in_pool"))
        for df, in_pool in ((pool, True), (candidates, False))
    )
    return flag_unknown(candidates, find_unknown_entities(combined, F.col("in_pool")))
