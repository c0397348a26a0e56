"""Exact ranks and order statistics without moving all rows to a single partition."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.scale.scratch import SizedTable, materialize

# monotonically_increasing_id() puts the row number in these low bits and the partition ID above.
_ROW_NUMBER_BITS = 33
_BIN_BITS = 16

Number = int | float


def add_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> SizedTable:
    """Add `output_col` with consecutive 1-based row numbers. `order_by` must have no ties.

    Rows are numbered within each partition of a range sort, so only the partition sizes are
    collected to the driver. An existing column with the same name is replaced.
    """
    table = materialize(
        df.orderBy(*order_by).withColumn(output_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(output_col, _ROW_NUMBER_BITS).cast("int")
    partition_sizes = dict(table.df.groupBy(partition_id).count().collect())
    preceding_sizes = (
        partition_sizes.get(index, 0)
        for index in range(max(partition_sizes, default=0))
    )
    offsets = F.expr(
        f"array({', '.join(f'{n}L' for n in accumulate(preceding_sizes, initial=1))})"
    )
    row_number = offsets[partition_id] + F.col(output_col).bitwiseAND(
        2**_ROW_NUMBER_BITS - 1
    )
    return table.derive(table.df.withColumn(output_col, row_number))


@dataclass(frozen=True)
class _ValueRange:
    """A value range within one group, with the count of the group's values below the range."""

    group: int
    low: Number
    high: Number
    below: int = 0

    def bin(self, value: Column) -> Column:
        """Assign `value` to one of the range's equal-width bins, or to an underflow/overflow bin."""
        if isinstance(self.low, float):
            return F.width_bucket(
                value, F.lit(self.low), F.lit(self.high), 2**_BIN_BITS
            )
        shift = max((self.high - self.low).bit_length() - _BIN_BITS, 0)
        bin_index = F.shiftright(value, shift) - (self.low >> shift)
        return (
            F.when(value < self.low, -1)
            .when(value > self.high, -2)
            .otherwise(bin_index)
        )


def find_order_statistics(
    df: DataFrame,
    value: Column,
    ranks_fn: Callable[[int], Iterable[int]],
    likely: tuple[Number, Number],
    group: Column | None = None,
) -> dict[int, dict[int, Number]]:
    """Find the k-th smallest non-null `value` per group, for every k in `ranks_fn(group size)`.

    Returns `{group: {k: value}}`, where k is 1-based. `group` must be a low-cardinality integer
    column; if omitted, all rows belong to group 0. Each scan builds a fixed-size histogram, and the
    next scan refines only the bins that contain a requested rank, so input rows are never sorted or
    shuffled. `likely` is the estimated value range for the first histogram and must match the
    value's type; a poor estimate only costs an extra scan.
    """
    values_df = df.select(
        (F.lit(0) if group is None else group).alias("group"), value.alias("value")
    ).dropna()
    value = F.col("value")
    results: dict[int, dict[int, Number]] = {}
    pending_ranges: dict[_ValueRange, list[int]] = {}

    def refine_ranks(
        group: int, n_below: int, target_ranks: Iterable[int], histogram: _Histogram
    ) -> None:
        for rank in target_ranks:
            value_range, bin_count = histogram.holding(rank, group, n_below)
            if value_range.low == value_range.high or rank == value_range.below + 1:
                results.setdefault(group, {})[rank] = value_range.low
            elif rank == value_range.below + bin_count:
                results.setdefault(group, {})[rank] = value_range.high
            else:
                pending_ranges.setdefault(value_range, []).append(rank)

    for group_id, histogram in _compute_histograms(
        values_df, F.col("group"), _ValueRange(0, *likely).bin(value)
    ).items():
        refine_ranks(group_id, 0, ranks_fn(histogram.size), histogram)
    while pending_ranges:
        current_ranges = list(pending_ranges.items())
        pending_ranges.clear()
        bin_key = F.coalesce(
            *(
                F.when(
                    (F.col("group") == value_range.group)
                    & value.between(value_range.low, value_range.high),
                    F.struct(
                        F.lit(index).alias("span"), value_range.bin(value).alias("bin")
                    ),
                )
                for index, (value_range, _) in enumerate(current_ranges)
            )
        )
        in_range_df = values_df.where(bin_key.isNotNull())
        for index, histogram in _compute_histograms(
            in_range_df, bin_key["span"], bin_key["bin"]
        ).items():
            value_range, target_ranks = current_ranges[index]
            refine_ranks(value_range.group, value_range.below, target_ranks, histogram)
    return results


@dataclass(frozen=True)
class _Histogram:
    """The min, max and cumulative count of each non-empty histogram bin, in ascending order."""

    lows: np.ndarray
    highs: np.ndarray
    running: np.ndarray

    @property
    def size(self) -> int:
        return int(self.running[-1])

    def holding(self, rank: int, group: int, n_below: int) -> tuple[_ValueRange, int]:
        """Return the value range and count of the bin that contains `rank`.

        `n_below` is the number of values in the group that precede this histogram.
        """
        index = int(np.searchsorted(self.running, rank - n_below))
        n_preceding = int(self.running[index - 1]) if index else 0
        value_range = _ValueRange(
            group,
            self.lows[index].item(),
            self.highs[index].item(),
            n_below + n_preceding,
        )
        return value_range, int(self.running[index]) - n_preceding


def _compute_histograms(
    values_df: DataFrame, histogram_col: Column, bin_col: Column
) -> dict[int, _Histogram]:
    bins_df = values_df.groupBy(
        histogram_col.alias("histogram"), bin_col.alias("bin")
    ).agg(
        F.count("*").alias("n"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    bins = bins_df.toArrow().sort_by("low")
    histograms = {}
    for histogram_id in bins["histogram"].unique().to_pylist():
        histogram_bins = bins.filter(pc.field("histogram") == histogram_id)
        lows, highs, counts = (
            histogram_bins[name].to_numpy() for name in ("low", "high", "n")
        )
        histograms[histogram_id] = _Histogram(lows, highs, counts.cumsum())
    return histograms
