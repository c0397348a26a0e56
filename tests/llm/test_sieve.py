"""Tests for single-hop and multi-hop routing of records and results to their target groups."""

from collections import Counter, defaultdict
from operator import itemgetter

import numpy as np
import pytest

from halfstar.llm.dedup import sieve
from halfstar.llm.support.arrays import make_records
from halfstar.scale.frames import create_small_df


@pytest.mark.parametrize(
    ("n_groups", "n_hops"), [(1, 1), (4096, 1), (4097, 2), (13_000_000, 2)]
)
def test_each_hop_respects_max_fan_out(n_groups, n_hops):
    target_groups = np.arange(n_groups)
    current_group = 12_345
    assert len(sieve.compute_hop_strides(n_groups)) == n_hops
    for stride in sieve.compute_hop_strides(n_groups):
        next_groups = sieve.next_hop_group(target_groups, current_group, stride)
        assert np.count_nonzero(np.bincount(next_groups)) <= sieve.MAX_FAN_OUT
        current_group = int(next_groups[len(next_groups) // 2])
        target_groups = target_groups[next_groups == current_group]
    assert target_groups.tolist() == [current_group]


def test_load_is_balanced_at_every_hop(monkeypatch):
    monkeypatch.setattr(sieve, "MAX_FAN_OUT", 3)
    target_groups, current_groups = np.divmod(np.arange(27 * 27), 27)
    for stride in sieve.compute_hop_strides(27):
        current_groups = sieve.next_hop_group(target_groups, current_groups, stride)
        assert np.bincount(current_groups).tolist() == [27] * 27
    assert np.array_equal(current_groups, target_groups)


@pytest.mark.parametrize("fan_out", [2, 3, 7])
def test_results_are_independent_of_hop_count(spark, monkeypatch, fan_out):
    monkeypatch.setattr(sieve, "MAX_FAN_OUT", fan_out)
    monkeypatch.setattr(sieve, "MAX_TASKS", 3)
    rng = np.random.default_rng(0)
    owners = 2 * rng.integers(-150, 150, 3000) + 1
    keys = rng.integers(-1500, 3000, 3000).clip(0)
    owner_key_pairs = set(zip(owners.tolist(), keys.tolist(), strict=True))
    owners_by_key = defaultdict(set)
    for owner, key in owner_key_pairs:
        owners_by_key[key].add(owner)

    def extract(owner, key):
        return make_records(
            key=np.asarray(key).astype(np.uint64), owner=np.asarray(owner)
        )

    def find_shared(records):
        shared, unresolved = sieve.split_shared_records(records)
        return make_records(owner=shared["owner"], n=np.ones(len(shared))), unresolved

    def combine(results):
        unique_owners, owner_idx = np.unique(results["owner"], return_inverse=True)
        return make_records(
            owner=unique_owners, n=np.bincount(owner_idx, results["n"]).astype(float)
        )

    record_dtype = np.dtype([("key", "u8"), ("owner", "i8")])
    df = create_small_df(
        spark, owner_key_pairs, "owner BIGINT, key BIGINT"
    ).repartition(5)
    result_df = sieve.GroupedRecordSearch(
        record_dtype, extract, itemgetter("key"), find_shared, combine
    ).findings(df, 7)
    expected = Counter(
        owner for owner, key in owner_key_pairs if len(owners_by_key[key]) > 1
    )
    assert sorted(map(tuple, result_df.collect())) == sorted(expected.items())
