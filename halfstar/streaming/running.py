"""A table updated incrementally by a stream, at a cost proportional to the changes."""

import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from halfstar.scale.frames import create_small_df, union_all
from halfstar.scale.scratch import compute_table_stats, write_with_stats
from halfstar.sources import files
from halfstar.sources.versions import VersionContent, Version, VersionedFolder

FAN_IN = 8
BUCKETS = 32
# Buckets are compacted, a few at a time, once their delta rows exceed this share of their base rows.
SETTLING_SHARE = 0.25
BUCKETS_AT_ONCE = 4
# A delta part with this many rows is large enough to be excluded from tiered compaction.
FULL_ROWS = 100_000_000
STATES_PER_FOLDER = 1000


@dataclass(frozen=True)
class _Part:
    """A Parquet folder and its live row count per bucket.

    A delta part has been compacted `tier` times. A base part has no tier and one row per key.
    """

    name: str
    n_rows: list[int]
    tier: int | None

    @property
    def buckets(self) -> list[int]:
        return [bucket for bucket, n in enumerate(self.n_rows) if n]

    def only(self, buckets: Iterable[int]) -> "_Part":
        selected = set(buckets)
        return replace(
            self,
            n_rows=[n * (bucket in selected) for bucket, n in enumerate(self.n_rows)],
        )


class IncrementalTable:
    """A merge-on-read table of base and delta parts, tracked by a small state manifest per batch.

    `merge` reduces rows to one per key and must be associative and commutative, like sum or max;
    without it, the table is append-only. Each batch writes a new delta part, and every `fan_in`
    parts in one tier are compacted into one part in the next tier. A large table should specify
    `keys`, which must not be null. It is then hash-bucketed: each bucket is rewritten only when
    enough of it has changed, and reads skip the merge shuffle for unchanged rows.

    Parts not listed in the latest state are never read again and can be cleaned up.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame] | None = None,
        keys: Sequence[str] = (),
        fan_in: int = FAN_IN,
    ) -> None:
        if fan_in < 2:
            raise ValueError(f"a merge takes at least two parts, not {fan_in}")
        self.path = path
        self._spark = spark
        self._schema = schema
        self._columns = StructType.fromDDL(schema).names
        self._merge = merge
        self._keys = list(keys)
        self._buckets = range(BUCKETS if keys else 1)
        self._fan_in = fan_in

    def start_from(self, origin: str, rows: DataFrame | None = None) -> None:
        """Initialize the table with already merged `rows`, unless an earlier run has done so.

        `origin` identifies the initial data. Raises `ValueError` if an earlier run used another.
        """

        def build_initial_state() -> VersionContent:
            parts = [] if rows is None else [self._write(rows, tier=None)]
            return VersionContent(
                {}, {"origin": origin, "parts": list(map(asdict, parts))}
            )

        stored_origin = (
            self._states(0).write_once(0, build_initial_state).facts["origin"]
        )
        if stored_origin != origin:
            raise ValueError(
                f"{self.path} was started from other data: {stored_origin}, not {origin}"
            )

    def has(self, batch_id: int) -> bool:
        return self._state(batch_id + 1) is not None

    def add(self, batch_id: int, rows: DataFrame) -> None:
        """Commit one batch's rows. Idempotent: replaying a batch has no effect."""

        def build_next_state() -> VersionContent:
            previous_state = self._state(batch_id)
            if batch_id and previous_state is None:
                raise ValueError(
                    f"{self.path} lacks the batches before number {batch_id}"
                )
            parts = self._compacted(
                [*_parts_from_state(previous_state), self._write(rows, tier=0)]
            )
            return VersionContent(
                {}, {"parts": [asdict(part) for part in parts if part.buckets]}
            )

        self._states(batch_id + 1).write_once(batch_id + 1, build_next_state)

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        folders = reversed(files.glob_paths(self._spark, f"{self.path}/states", "*"))
        states = (VersionedFolder(self._spark, folder).latest() for folder in folders)
        return self._merged(_parts_from_state(next(filter(None, states), None)))

    def _states(self, n_batches: int) -> VersionedFolder:
        """Return the folder for this state. States are sharded so a lookup never lists them all."""
        folder = f"{self.path}/states/{n_batches // STATES_PER_FOLDER:06d}"
        return VersionedFolder(self._spark, folder)

    def _state(self, n_batches: int) -> Version | None:
        return self._states(n_batches).get(n_batches)

    def _compacted(self, parts: list[_Part]) -> list[_Part]:
        def get_compactable_parts(tier: int) -> list[_Part]:
            return [
                part
                for part in parts
                if part.tier == tier and 0 < sum(part.n_rows) < FULL_ROWS
            ]

        if self._merge and (
            len(get_compactable_parts(0)) >= self._fan_in
            or sum(parts[-1].n_rows) >= FULL_ROWS
        ):
            parts = self._settled(parts)
        tier = 0
        while len(to_compact := get_compactable_parts(tier)) >= self._fan_in:
            tier += 1
            compacted_part = self._write(
                self._merged(to_compact).hint("rebalance"), tier
            )
            parts = [
                *(part for part in parts if part not in to_compact),
                compacted_part,
            ]
        return parts

    def _settled(self, parts: list[_Part]) -> list[_Part]:
        """Compact the buckets furthest over the delta threshold, if any, into a new base part."""
        excess_rows = Counter()
        for part in parts:
            for bucket, n in enumerate(part.n_rows):
                excess_rows[bucket] += -SETTLING_SHARE * n if part.tier is None else n
        to_compact = {
            bucket for bucket, _ in (+excess_rows).most_common(BUCKETS_AT_ONCE)
        }
        if not to_compact:
            return parts
        base_part = self._write(
            self._merged([part.only(to_compact) for part in parts]), tier=None
        )
        return [
            base_part,
            *(part.only(set(self._buckets) - to_compact) for part in parts),
        ]

    def _merged(self, parts: list[_Part]) -> DataFrame:
        if self._merge is None:
            return self._rows(parts)
        base_df = self._rows(part for part in parts if part.tier is None)
        delta_df = self._rows(part for part in parts if part.tier is not None)
        if (
            self._keys
            and (
                changed_keys := compute_table_stats(delta_df.select(self._keys))
            ).is_small
        ):
            unmatched_df, matched_df = (
                base_df.join(F.broadcast(changed_keys.df), self._keys, how)
                for how in ("anti", "semi")
            )
            return self._merge(delta_df.unionByName(matched_df)).unionByName(
                unmatched_df
            )
        return self._merge(delta_df.unionByName(base_df))

    def _rows(self, parts: Iterable[_Part]) -> DataFrame:
        """Read the live rows, using a single scan for all parts that have the same buckets."""
        names_by_buckets = {}
        for part in parts:
            names_by_buckets.setdefault(tuple(part.buckets), []).append(part.name)
        scans = [
            self._scan(*names).where(F.col("_bucket").isin(*buckets)).drop("_bucket")
            for buckets, names in names_by_buckets.items()
            if buckets
        ]
        return (
            union_all(scans)
            if scans
            else create_small_df(self._spark, [], self._schema)
        )

    def _scan(self, *names: str) -> DataFrame:
        reader = self._spark.read.schema(f"{self._schema}, _bucket INT")
        return reader.parquet(*(f"{self.path}/parts/{name}" for name in names))

    def _write(self, rows: DataFrame, tier: int | None) -> _Part:
        name = uuid.uuid4().hex
        bucket = (
            F.pmod(F.xxhash64(*self._keys), F.lit(BUCKETS)) if self._keys else F.lit(0)
        )
        bucketed = rows.select(*self._columns, bucket.cast("int").alias("_bucket"))
        # Sort by bucket so that scans can skip other buckets using Parquet min/max statistics.
        written = write_with_stats(
            bucketed.sortWithinPartitions("_bucket"), f"{self.path}/parts/{name}"
        )
        if not self._keys:
            return _Part(name, [written.n_rows], tier)
        counts = dict(written.df.groupBy("_bucket").count().collect())
        return _Part(name, [counts.get(bucket, 0) for bucket in self._buckets], tier)


def _parts_from_state(state: Version | None) -> list[_Part]:
    return [_Part(**part) for part in state.facts["parts"]] if state else []
