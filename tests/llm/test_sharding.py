"""Jump hashing: shards depend on the key alone and grow by moving rows into the new one."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np

from subscription_warehouse.llm.sharding import assign_shards, jump_hash


def _one_jump(key, shards):
    """The published algorithm for a single key."""
    b, j = -1, 0
    while j < shards:
        b = j
        key = (key * 2862933555777941757 + 1) % 2**64
        j = int((b + 1) * ((1 << 31) / ((key >> 33) + 1)))
    return b


def test_jump_hash_matches_the_published_loop():
    keys = [0, 1, 2**64 - 1, *np.random.default_rng(0).integers(0, 2**63, 500).tolist()]
    for shards in (1, 2, 8, 1000):
        assert jump_hash(np.array(keys, np.uint64), shards).tolist() == [_one_jump(k, shards) for k in keys]


def test_slots_are_gapless_and_growth_fills_only_the_new_shard(spark):
    rows = [(i, f"t{i}", 9) for i in range(2000)] + [(None, None, None)] * 3 + [(5, "t5", 9), (5, "other", 1)]
    df = spark.createDataFrame(rows, "id long, text string, slot int")
    got = assign_shards(df, "id", 8, pieces=7).collect()
    assert len(got) == len(rows)
    slots = defaultdict(list)
    shards = defaultdict(set)
    for r in got:
        slots[r.shard].append(r.slot)
        shards[r.id].add((r.shard, r.grown_shard))
        assert r.grown_shard in (r.shard, 8)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in shards.values())
    assert min(Counter(r.shard for r in got).values()) > 180
    again = assign_shards(df.repartition(5), "id", 9, pieces=7).collect()
    assert {r.id: r.shard for r in again} == {r.id: r.grown_shard for r in got}
    assert assign_shards(df.limit(0), "id", 8).count() == 0
