"""Mix sources to target weights by upsampling or downsampling their documents.

Word counts are summed per source, and each source gets a target size and from it a sampling rate.
Every document is emitted `floor(rate)` times, plus once more if its hash-based random value is
below the rate's fractional part. The rates are broadcast if their measured size is small enough.
Otherwise a shuffle join is used, with the documents of a skewed source spread across many tasks.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.chance import uniform
from halfstar.llm.support.steps import null_safe_lookup, store, temp_column_name
from halfstar.llm.support.words import word_count
from halfstar.scale.frames import total
from halfstar.scale.ordering import add_global_row_number
from halfstar.scale.scratch import compute_table_stats


def compute_source_sizes(docs: DataFrame, size: Column | None = None) -> DataFrame:
    """Return `(source, source_size)` by summing `size`, which defaults to the `text` word count.

    A null source forms its own group, null text has no words, and duplicate rows are all counted.
    """
    size = word_count() if size is None else size
    return store(docs.groupBy("source").agg(total(size).alias("source_size"))).df


def with_cyclic_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Add `weight` by cycling through `weights` over sources in code point order, nulls last."""
    numbered_df = add_global_row_number(
        sources, [F.asc_nulls_last("source")], "place"
    ).df
    weight = F.lit([float(w) for w in weights])[(F.col("place") - 1) % len(weights)]
    return numbered_df.withColumn("weight", weight).drop("place")


def plan_mixture(sources: DataFrame, volume: float, max_repeats: float) -> DataFrame:
    """Return `(source, source_size, target, rate)` for `sources` with a size and a `weight`.

    A budget of `volume` times the total size is allocated by weight. Each target is capped at
    `max_repeats` times its source size; the excess is redistributed by weight, or left unused if
    all sources are capped. A source with size 0, or a null or non-positive weight, gets a target
    and rate of 0.
    """
    if not (0 <= volume < math.inf and 0 < max_repeats < math.inf):
        raise ValueError(
            f"cannot mix a volume of {volume} with at most {max_repeats} repeats"
        )
    weight = F.greatest("weight", F.lit(0.0))
    size = F.col("source_size")
    capacity = size * float(max_repeats)

    # Words per unit of weight only increase as sources hit their cap, so capped sources stay capped.
    words_per_weight, n_full = 0.0, -1
    while True:
        is_full = weight * words_per_weight >= capacity
        stats = sources.agg(
            F.count_if(is_full).alias("n_full"),
            (total(size) * volume - total(F.when(is_full, capacity))).alias(
                "words_left"
            ),
            total(F.when(~is_full, weight)).alias("weight_left"),
        ).first()
        if stats.n_full <= n_full or not stats.weight_left:
            break
        words_per_weight = stats.words_left / stats.weight_left
        n_full = stats.n_full

    target = F.least(weight * words_per_weight, capacity)
    rate = F.when(
        size > 0, F.least(target / size, F.lit(float(max_repeats)))
    ).otherwise(0.0)
    return sources.select("source", size, target.alias("target"), rate.alias("rate"))


def with_copy_counts(docs: DataFrame, plan: DataFrame, seed: int = 0) -> DataFrame:
    """Add the columns of `plan` and `copies`, the number of times each document is in the mixture.

    Columns of the same name are overwritten. Sources missing from the plan get 0 copies. The random
    value depends only on `doc_id`, `text` and `seed`, so it is the same across reruns and for
    duplicate rows.
    """
    return _with_copy_counts(docs, plan, "rate", "copies", seed)


def apply_mixture(docs: DataFrame, plan: DataFrame, seed: int = 0) -> DataFrame:
    """Emit each row of `docs`, unchanged, the number of times given by `with_copy_counts`.

    Blank texts are sampled at the same rate as the rest of their source. Empty input returns no
    rows.
    """
    temp_col = temp_column_name()
    counts_df = _with_copy_counts(
        docs,
        plan.select("source", F.col("rate").alias(temp_col)),
        temp_col,
        temp_col,
        seed,
    )
    copies_array = F.array_repeat(F.lit(True), F.col(temp_col).cast("int"))
    return counts_df.withColumn(temp_col, F.explode(copies_array)).drop(temp_col)


def _with_copy_counts(
    docs: DataFrame, plan: DataFrame, rate_col: str, copies_col: str, seed: int
) -> DataFrame:
    """Add copy counts, hashing before the join so that otherwise unused text is not shuffled."""
    random_col = temp_column_name()
    hashed_df = docs.withColumn(
        random_col, uniform("doc_id", "text", F.lit(seed).cast("bigint"))
    )
    n_copies = F.floor(rate_col) + (F.col(random_col) < F.col(rate_col) % 1).cast("int")
    joined_df = null_safe_lookup(hashed_df, compute_table_stats(plan), "source")
    return joined_df.withColumn(copies_col, F.coalesce(n_copies, F.lit(0))).drop(
        random_col
    )
