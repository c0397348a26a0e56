"""Group records by key when there are about as many records as words in the corpus.

The overhead of a Spark row would exceed the size of a record, so records are shuffled as packed
binary blocks, one per group. Each input chunk is first processed locally and emits only its
unresolved records, as in a partial aggregation. A chunk emits a key for just one document, however
many share it. Results are routed back to their owners in the same way, and are converted to rows
only after they are combined.

A large corpus has millions of groups, so a block per group would hold a single record. Each sender
is therefore limited to `MAX_FAN_OUT` groups. Beyond that, records reach their group in several
hops, as in a butterfly network. Each intermediate group holds about as many records as a final one
and also partially aggregates them.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from halfstar.llm.support.arrays import (
    flatten_strings,
    row_sums,
    find_runs,
    to_binary_array,
)
from halfstar.llm.support.batches import Batches, pieces
from halfstar.scale.frames import get_shuffle_partitions

# The number of records that one task processes at a time.
GROUP_SIZE = 2**20
# Two hops at this fan-out reach the 16 million groups needed for about 100 TB of text.
MAX_FAN_OUT = 2**12
# Beyond this many groups, each task processes several groups sequentially.
MAX_TASKS = 2**16
# Sentinel owner for a record that only marks its key as shared.
_MANY = 0
_PARCEL = "group INT, records BINARY"

Records = np.ndarray


def estimate_group_count(
    spark: SparkSession, n_records: float, group_size: int = GROUP_SIZE
) -> int:
    """Return enough groups for each to fit in memory, and at least one per shuffle partition."""
    return max(get_shuffle_partitions(spark), math.ceil(n_records / group_size))


@dataclass(frozen=True)
class GroupedRecordSearch:
    """A distributed search over the records that `extract` builds from a DataFrame's columns.

    Records with the same `address` are shuffled to the same group. `sift` takes a subset of the
    records and returns its results, plus the unresolved records that must still be compared with
    the rest. Results have an `owner` field and are reduced by `combine`.
    """

    record: np.dtype
    extract: Callable[..., Records]
    address: Callable[[Records], np.ndarray]
    sift: Callable[[Records], tuple[Records, Records]]
    combine: Callable[[Records], Records]

    def findings(self, rows: DataFrame, n_groups: int) -> DataFrame:
        """Run the search and return one row per result, after combining results by owner."""
        empty_results, _ = self.sift(np.zeros(0, self.record))
        first_stride, *remaining_strides = compute_hop_strides(n_groups)
        n_groups = math.ceil(n_groups / first_stride) * first_stride

        def route_records(
            unresolved: Records, current_group: int, stride: int
        ) -> pa.RecordBatch:
            return _pack_records_by_group(
                unresolved,
                next_hop_group(
                    self.address(unresolved) % n_groups, current_group, stride
                ),
            )

        def route_results(
            results: Records, current_group: int, stride: int = first_stride
        ) -> pa.RecordBatch:
            """Route results to negative group IDs, so they pass through the record shuffles."""
            combined = self.combine(results)
            return _pack_records_by_group(
                combined,
                ~next_hop_group(
                    (combined["owner"] >> 1) % n_groups, current_group, stride
                ),
            )

        def combine_results(blocks: Batches) -> Records:
            combined = empty_results
            for results in _unpacked(blocks, empty_results.dtype):
                combined = self.combine(np.concatenate([combined, results]))
            return combined

        def scatter(batches: Batches) -> Iterator[pa.RecordBatch]:
            for current_group, chunk in enumerate(
                pieces(batches), start=TaskContext.get().partitionId()
            ):
                results, unresolved = self.sift(self.extract(*chunk.columns))
                yield route_records(unresolved, current_group, first_stride)
                yield route_results(results, current_group)

        def run_hop(
            blocks: DataFrame, record_stride: int | None, result_stride: int
        ) -> DataFrame:
            """Process and forward each group. `record_stride` is None once records are co-located."""

            def process_group(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                first_batch = next(batches)
                unresolved = np.zeros(0, self.record)
                current_group = first_batch["group"][0].as_py()
                all_batches = chain([first_batch], batches)
                if current_group < 0:
                    yield route_results(
                        combine_results(all_batches), ~current_group, result_stride
                    )
                    return
                for records in _unpacked(all_batches, self.record):
                    results, unresolved = self.sift(
                        np.concatenate([unresolved, records])
                    )
                    yield route_results(results, current_group)
                if record_stride:
                    yield route_records(unresolved, current_group, record_stride)

            return partition_by_group(blocks, n_groups).applyInArrow(
                process_group, _PARCEL
            )

        def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield _columns(combine_results(batches))

        # A chunk's output depends on its rows, so sort to give a retried task the same chunks.
        blocks = rows.sortWithinPartitions("owner").mapInArrow(scatter, _PARCEL)
        for stride in [*remaining_strides, None]:
            blocks = run_hop(blocks, record_stride=stride, result_stride=first_stride)
        for stride in remaining_strides:
            blocks = run_hop(blocks, record_stride=None, result_stride=stride)
        schema = from_arrow_schema(_columns(empty_results).schema)
        return partition_by_group(blocks, n_groups).applyInArrow(gather, schema)


def compute_hop_strides(n_groups: int) -> list[int]:
    """Return the stride of each hop, using the fewest hops that `MAX_FAN_OUT` allows.

    A stride is the size of the range of groups that a hop narrows a record's destination to.
    """
    n_hops = next(n for n in count(1) if MAX_FAN_OUT**n >= n_groups)
    fan_out = next(n for n in count(1) if n**n_hops >= n_groups)
    return [fan_out**power for power in reversed(range(n_hops))]


def next_hop_group(
    target_groups: np.ndarray, current_group: int, stride: int
) -> np.ndarray:
    """Return the group at offset `current_group % stride` in each target's `stride`-sized range."""
    return target_groups - target_groups % stride + current_group % stride


def owner_fingerprint(*columns: str) -> Column:
    """Hash the columns into a nonzero value usable as the `owner` in `split_shared_records`."""
    return F.xxhash64(*columns).bitwiseOR(1)


def deduplicate_by_owner(
    owners: pa.Array, texts: pa.Array
) -> tuple[np.ndarray, pa.Array]:
    """Return the distinct owners in a chunk and the first text of each."""
    distinct_owners, first_rows = np.unique(owners, return_index=True)
    return distinct_owners, texts.take(first_rows)


def split_shared_records(records: Records) -> tuple[Records, Records]:
    """Split records into those whose `key` has more than one `owner` and the rest.

    The rest also include one sentinel record for each shared key.
    """
    order = np.argsort(records["key"])
    owners = records["owner"][order]
    starts, lengths = find_runs(records["key"][order])
    is_other_owner = (owners != np.repeat(owners[starts], lengths)) | (owners == _MANY)
    has_multiple_owners = row_sums(is_other_owner, lengths) > 0
    is_shared = np.zeros(len(records), bool)
    is_shared[order[np.repeat(has_multiple_owners, lengths)]] = True

    sentinels = records.take(order[starts[has_multiple_owners]])
    sentinels["owner"] = _MANY
    shared = records.compress(is_shared & (records["owner"] != _MANY))
    return shared, np.concatenate([records.compress(~is_shared), sentinels])


def partition_by_group(df: DataFrame, n_groups: int) -> GroupedData:
    """Spread groups evenly across tasks. Hash partitioning would give some several and some none."""
    return df.repartitionById(min(n_groups, MAX_TASKS), "group").groupBy("group")


def _pack_records_by_group(records: Records, groups: np.ndarray) -> pa.RecordBatch:
    # Use the smallest integer dtype so that NumPy can use radix sort.
    min_dtype = np.min_scalar_type(np.abs(groups).max(initial=0))
    order = np.argsort(groups.astype(min_dtype), kind="stable")
    starts, _ = find_runs(groups[order])
    offsets = np.append(starts, len(records)) * records.itemsize
    packed = to_binary_array(records.take(order).view(np.uint8), offsets).cast(
        pa.binary()
    )
    return pa.record_batch(
        {"group": groups[order[starts]].astype(np.int32), "records": packed}
    )


def _unpacked(blocks: Batches, dtype: np.dtype) -> Iterator[Records]:
    """Unpack a group's records, yielding about `GROUP_SIZE` at a time."""
    buffer = []
    for chunk in pieces(blocks):
        buffer.append(flatten_strings(chunk["records"])[0].view(dtype))
        if sum(map(len, buffer)) > GROUP_SIZE:
            yield np.concatenate(buffer)
            buffer = []
    if buffer:
        yield np.concatenate(buffer)


def _columns(records: Records) -> pa.RecordBatch:
    return pa.record_batch({name: records[name].copy() for name in records.dtype.names})
