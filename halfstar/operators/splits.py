"""Exact-size random splits that depend on the data and the seed, not on row order or partitioning.

Each row gets a uniform hash. Sampling finds a hash threshold for each stratum, after which
membership is a simple comparison: no stratum is ever sorted or collected into a single task.
The `label` column must be finite; `catalog.filter_valid_ratings` guarantees this for ratings.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.chance import HASH_RANGE, uniform_hash
from halfstar.operators.catalog import enrich_with_row_ids
from halfstar.operators.coverage import flag_unknown, is_unknown, find_unknown_entities
from halfstar.scale.identity import ROW_ID, IdentifiedRows, identify
from halfstar.scale.ordering import find_order_statistics
from halfstar.scale.scratch import materialize

DEFAULT_HOLDOUT_FRACTION = 0.1
DEFAULT_SEED = 1
STRATUM_QUANTILES = tuple(Fraction(quarter, 4) for quarter in range(5))
# Rows < and <= each label are counted in an existing pass, so quartiles on them need no extra scan.
EXPECTED_LABELS = tuple(half_stars / 2 for half_stars in range(1, 11))


def stratified_split(
    rows: DataFrame,
    share: float = DEFAULT_HOLDOUT_FRACTION,
    seed: int = DEFAULT_SEED,
    label: str = "rating",
) -> DataFrame:
    """Add `stratum` and `held_out`, which is true for `share` of each stratum, rounded up.

    The strata are the right-closed intervals between the distinct quartiles of `label`.
    """
    _validate_fraction(share)
    identified = identify(rows, **_label_bound_conditions(label))
    sample = _sample_strata(identified, share, seed, label, "held out")
    return identified.df.select(
        *rows.columns, sample.stratum.alias("stratum"), sample.drawn.alias("held_out")
    )


def covered_holdout(
    rows: DataFrame,
    share: float = DEFAULT_HOLDOUT_FRACTION,
    seed: int = DEFAULT_SEED,
    label: str = "rating",
    *,
    movies: DataFrame | None = None,
) -> DataFrame:
    """Add `drawn` and `split`, which is `validation` or `dev`.

    Rows are sampled as in `stratified_split`. A sampled row is reassigned to `dev` unless both its
    user and its movie occur among the unsampled rows, so `dev` covers every user and movie.
    If the `movies` catalog is given, rows are enriched before sampling and returned enriched.
    """
    dev, validation = _split_with_coverage(rows, share, seed, label, movies)
    return dev.df.withColumn("split", F.lit("dev")).unionByName(validation).drop(ROW_ID)


def train_test_split(
    rows: DataFrame,
    share: float = DEFAULT_HOLDOUT_FRACTION,
    seed: int = DEFAULT_SEED,
    label: str = "rating",
    *,
    movies: DataFrame | None = None,
) -> DataFrame:
    """Split as in `covered_holdout`, then divide `dev` into `test` and `train` by sampling again.

    The second sample has its own strata and reassigns no rows, so `test` may contain unseen ids.
    """
    dev, validation = _split_with_coverage(rows, share, seed, label, movies)
    split = F.when(
        _sample_strata(dev, share, seed, label, "test").drawn, "test"
    ).otherwise("train")
    return dev.df.withColumn("split", split).unionByName(validation).drop(ROW_ID)


def find_time_cutoff(
    rows: DataFrame, test_fraction: float = DEFAULT_HOLDOUT_FRACTION
) -> int | None:
    """Return the smallest `ts` exceeded by at most `test_fraction` of timestamped rows, or None."""
    _validate_fraction(test_fraction)
    train_fraction = 1 - _to_exact_fraction(test_fraction)
    order_stats = find_order_statistics(
        rows, F.col("ts"), lambda n: [math.ceil(n * train_fraction)], (0, 2**31)
    )
    return next(iter(order_stats.get(0, {}).values()), None)


def compute_stratum_boundaries(rows: DataFrame, label: str = "rating") -> list[float]:
    """Return the distinct, linearly interpolated quartiles of `label` strictly inside its range."""

    def get_required_ranks(n: int) -> set[int]:
        return {
            round_fn(pos)
            for pos in _quantile_positions(n)
            for round_fn in (math.floor, math.ceil)
        }

    values_by_rank = find_order_statistics(
        rows, F.col(label).cast("double"), get_required_ranks, (0.0, 5.0)
    ).get(0)
    if not values_by_rank:
        return []
    quantiles = set()
    for pos in _quantile_positions(max(values_by_rank)):
        lower = values_by_rank[math.floor(pos)]
        upper = values_by_rank[math.ceil(pos)]
        quantiles.add(lower + float(pos % 1) * (upper - lower))
    return sorted(quantiles)[1:-1]


def _quantile_positions(n_rows: int) -> list[Fraction]:
    return [1 + quantile * (n_rows - 1) for quantile in STRATUM_QUANTILES]


def _label_bound_conditions(label: str) -> dict[str, Column]:
    conditions = {}
    for i, value in enumerate(EXPECTED_LABELS):
        conditions |= {
            f"below{i}": F.col(label) < value,
            f"up_to{i}": F.col(label) <= value,
        }
    return conditions


def _boundaries_from_counts(rows: IdentifiedRows, label: str) -> list[float]:
    """Derive stratum boundaries from the `_label_bound_conditions` counts, or else by scanning."""
    boundaries, unresolved = [], set(_quantile_positions(rows.n_rows)[1:-1])
    for i, value in enumerate(EXPECTED_LABELS):
        first_rank, last_rank = rows.counts[f"below{i}"] + 1, rows.counts[f"up_to{i}"]
        resolved = {pos for pos in unresolved if first_rank <= pos <= last_rank}
        unresolved -= resolved
        if resolved and first_rank > 1 and last_rank < rows.n_rows:
            boundaries.append(value)
    return compute_stratum_boundaries(rows.df, label) if unresolved else boundaries


@dataclass(frozen=True)
class _StratifiedSample:
    stratum: Column
    drawn: Column


def _sample_strata(
    rows: IdentifiedRows, share: float, seed: int, label: str, salt: str
) -> _StratifiedSample:
    """Sample `share` of each stratum. Samples with different salts are independent."""
    boundaries = _boundaries_from_counts(rows, label)
    stratum = sum(
        ((F.col(label) > bound).cast("int") for bound in boundaries), F.lit(0)
    )
    row_hash = uniform_hash(ROW_ID, F.lit(seed).cast("bigint"), F.lit(salt))

    # Hashes are uniform, so each threshold lies close to `share` of the hash range.
    margin = 4 / math.sqrt(max(rows.n_rows, 1))
    low = int((share - margin) * HASH_RANGE)
    high = int((share + margin) * HASH_RANGE)
    order_stats = find_order_statistics(
        rows.df,
        row_hash,
        lambda n: [math.ceil(n * _to_exact_fraction(share))],
        likely=(max(low, 0), min(high, HASH_RANGE - 1)),
        group=stratum,
    )
    # A stratum between two interpolated quartiles may be empty; a threshold of -1 selects no rows.
    thresholds = (
        max(order_stats.get(i, {}).values(), default=-1)
        for i in range(len(boundaries) + 1)
    )
    return _StratifiedSample(
        stratum, row_hash <= F.array(*map(F.lit, thresholds))[stratum]
    )


def _split_with_coverage(
    rows: DataFrame, share: float, seed: int, label: str, movies: DataFrame | None
) -> tuple[IdentifiedRows, DataFrame]:
    """Return the development rows, and the validation rows with their `split` column."""
    _validate_fraction(share)
    conditions = _label_bound_conditions(label)
    if movies is None:
        identified = identify(rows, **conditions)
    else:
        identified = enrich_with_row_ids(rows, movies, **conditions)
    is_sampled = _sample_strata(identified, share, seed, label, "held out").drawn
    unsampled = identified.df.where(~is_sampled).withColumn("drawn", F.lit(False))
    candidates = identified.df.where(is_sampled).withColumn("drawn", F.lit(True))
    unknown_entities = find_unknown_entities(identified.df, ~is_sampled)
    is_covered = ~is_unknown()
    covered_counts = {
        name: F.count_if(is_covered & condition)
        for name, condition in conditions.items()
    }
    flagged = materialize(
        flag_unknown(candidates, unknown_entities),
        kept=F.count_if(is_covered),
        **covered_counts,
    )
    dev_counts = {
        name: count - flagged.totals[name] for name, count in identified.counts.items()
    }

    dev = unsampled.unionByName(
        flagged.df.where(is_unknown()).select(unsampled.columns)
    )
    validation = flagged.df.where(~is_unknown()).select(unsampled.columns)
    return (
        IdentifiedRows(dev, identified.n_rows - flagged.totals["kept"], dev_counts),
        validation.withColumn("split", F.lit("validation")),
    )


def _to_exact_fraction(share: float) -> Fraction:
    """Convert `share` via its decimal string, since 0.07 * 100 exceeds 7 in floating point."""
    return Fraction(str(share))


def _validate_fraction(share: float) -> None:
    if not 0 < share < 1:
        raise ValueError(f"the share must lie strictly between 0 and 1, not {share}")
