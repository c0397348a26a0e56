"""Time-based joins and windows for tables with heavily skewed keys.

Timestamps are integers in any unit. A row with a null key or timestamp matches nothing.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.scale.frames import alias_columns
from halfstar.scale.scans import running
from halfstar.scale.scratch import (
    SizedTable,
    with_size_bound,
    materialize,
    compute_table_stats,
)
from halfstar.scale.skew import lookup, lookup_by_composite_key


def as_of_join(
    df: DataFrame,
    history: DataFrame,
    key: str,
    time_col: str,
    values: Mapping[str, Column],
    *,
    prefer: Sequence[Column] = (),
    strict: bool = True,
) -> DataFrame:
    """Add to each row the `values` of the latest earlier `history` row with the same `key`.

    The values are null if there is no match. Unless `strict`, equal timestamps also match. Ties on
    timestamp are broken by the greatest `prefer`, then by the greatest values.

    The two tables are unioned and the latest candidate is forward-filled in time order, so a row is
    never joined to its key's full history. History that precedes a key's first row is partially
    aggregated, so each task shuffles only one candidate for it.
    """
    ts, time_ranges = F.col(time_col), df.groupBy(key)
    time_ranges = materialize(
        time_ranges.agg(F.min(time_col).alias("_first"), F.max(time_col).alias("_last"))
    )
    pruned_history = lookup(history, time_ranges, key, "inner").where(
        ts <= F.col("_last")
    )
    sort_keys = [
        sort_key.alias(f"_rank{i}") for i, sort_key in enumerate([ts, *prefer])
    ]
    best_candidate = F.max(F.struct(*sort_keys, *alias_columns(values))).alias(
        "_candidate"
    )
    candidates = pruned_history.groupBy(key, F.when(ts >= F.col("_first"), ts)).agg(
        best_candidate
    )

    candidate_rows = candidates.select(
        key, F.col("_candidate._rank0").alias(time_col), "_candidate"
    )
    combined = df.withColumn("_turn", F.lit(0)).unionByName(
        candidate_rows.withColumn("_turn", F.lit(1 if strict else -1)),
        allowMissingColumns=True,
    )
    # A materialized row id lets even rows with the same timestamp be range-partitioned.
    materialized = materialize(
        combined.withColumn("_number", F.monotonically_increasing_id())
    )
    order_by = [time_col, "_turn", "_number"]
    filled = running(
        materialized, key, order_by, maxima={"_latest": F.col("_candidate")}
    )
    result = filled.where(F.col("_turn") == 0).select(*df.columns, "_latest")
    return result.withColumns({name: F.col("_latest")[name] for name in values}).drop(
        "_latest"
    )


def range_join(
    df: DataFrame,
    intervals: DataFrame,
    key: str,
    time_col: str,
    bound_cols: tuple[str, str],
    bin_width: int,
    how: str = "inner",
) -> DataFrame:
    """Join each row to the `intervals` with its `key` whose inclusive bounds contain its timestamp.

    Each interval is exploded into the time bins it overlaps, and each row falls in exactly one bin,
    so this is an equi-join that finds every match once. `bin_width` should be close to the typical
    interval length. `how` is as in `lookup`; `intervals` is read twice.
    """
    start, end = map(F.col, bound_cols)
    overlapping_bins = F.explode(
        F.sequence(_bin_index(start, bin_width), _bin_index(end, bin_width))
    )
    binned_intervals = intervals.where(F.isnotnull(key) & (start <= end)).withColumn(
        "_bin", overlapping_bins
    )
    binned_df = df.withColumn("_bin", _bin_index(F.col(time_col), bin_width))
    in_range = F.col(time_col).between(start, end)
    return lookup_by_composite_key(
        binned_df, compute_table_stats(binned_intervals), [key, "_bin"], how, in_range
    ).drop("_bin")


def sessionize(
    df: DataFrame, keys: Sequence[str], time_col: str, max_gap: int
) -> DataFrame:
    """Return `(*keys, first, last)` per session: a maximal run of times at most `max_gap` apart.

    Timestamps in a bin of that width always share a session, so they are aggregated before the
    shuffle. However many rows a key has, its window partition holds at most one per time bin.
    """
    binned = df.where(F.isnotnull(time_col)).groupBy(
        *keys, _bin_index(F.col(time_col), max_gap + 1)
    )
    bins = binned.agg(F.min(time_col).alias("first"), F.max(time_col).alias("last"))
    window = Window.partitionBy(*keys).orderBy("first")
    is_new_session = F.col("first") - F.lag("last").over(window) > max_gap
    flagged = bins.withColumn("_follows_gap", is_new_session)
    with_session_id = flagged.withColumn(
        "_span", F.count_if("_follows_gap").over(window)
    )
    sessions = with_session_id.groupBy(*keys, "_span")
    return sessions.agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    ).drop("_span")


def compute_trailing_counts(
    counts: SizedTable,
    key: str,
    time_col: str,
    count_col: str,
    window_sizes: Mapping[str, int],
) -> DataFrame:
    """Sum `count_col` over trailing windows ending at each row, as `(key, time_col, *window_sizes)`.

    `counts` has one row per key and timestamp. A sliding window frame would be re-aggregated for
    every row. Instead, each count emits a positive delta at its timestamp and a negative delta one
    window size later, and a running sum of the deltas gives the totals.
    """

    def build_delta(offset: int, deltas: Mapping[str, Column]) -> Column:
        all_deltas = {
            name: deltas.get(name, F.lit(0)).cast("bigint") for name in window_sizes
        }
        # Expirations sort before the row with the same timestamp, so its totals exclude them.
        sort_keys = {time_col: F.col(time_col) + offset, "_turn": F.lit(-offset)}
        return F.struct(*alias_columns(sort_keys | all_deltas))

    increment = build_delta(0, dict.fromkeys(window_sizes, F.col(count_col)))
    decrements = [
        build_delta(size, {name: -F.col(count_col)})
        for name, size in window_sizes.items()
    ]
    deltas_df = counts.df.select(key, F.inline(F.array(increment, *decrements)))
    sized_deltas = with_size_bound(deltas_df, counts.n_rows * (1 + len(window_sizes)))
    cumulative = running(
        sized_deltas,
        key,
        [time_col, "_turn"],
        sums={name: F.col(name) for name in window_sizes},
    )
    return cumulative.where(F.col("_turn") == 0).drop("_turn")


def _bin_index(ts: Column, width: int) -> Column:
    """Floor-divide `ts` by `width`. Exact for all 64-bit integers, including negative ones."""
    if width < 1:
        raise ValueError(f"a bin must be at least 1 wide, not {width}")
    return F.call_function("div", ts, F.lit(width)) - (ts % width < 0).cast("bigint")
