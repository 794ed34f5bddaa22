"""Operators against brute-force versions on small, odd inputs."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from subscription_warehouse.operators import (
    bag_difference,
    connected_components,
    heavy_keys,
    latest_per_key,
    newest_first,
    salted_join,
    sequence_within_groups,
    star_edges,
    table_diff,
    with_global_rank,
)


def _bag(rows):
    return Counter(tuple(r) for r in rows)


def test_salted_join_equals_plain_join(spark):
    rnd = random.Random(3)
    # One hot key with a third of the rows, exact duplicates and NULL keys.
    big = [("hot", i % 7) for i in range(300)] + [(f"k{rnd.randint(0, 40)}", i) for i in range(500)]
    big += [(None, 1)] * 5 + [("k1", 99)] * 4
    small = [("hot", "a"), ("hot", "b"), ("k1", "c"), ("k2", "d"), ("k2", "e"), (None, "z")]
    b = spark.createDataFrame(big, "user_id string, v long")
    s = spark.createDataFrame(small, "user_id string, w string")
    for how in ("inner", "left"):
        expected = b.join(s, "user_id", how).select("user_id", "v", "w").collect()
        got = salted_join(b, s, "user_id", how, hot_share=0.05).select("user_id", "v", "w").collect()
        assert _bag(got) == _bag(expected)


def test_salted_join_spreads_hot_key(spark):
    b = spark.createDataFrame([("hot", i) for i in range(1000)] + [("cold", 1)], "user_id string, v long")
    s = spark.createDataFrame([("hot", 1), ("cold", 2)], "user_id string, w long")
    joined = salted_join(b, s, "user_id", "inner", hot_share=0.05)
    assert "_salt" in joined._jdf.queryExecution().optimizedPlan().toString()
    assert joined.count() == 1001
    hot = heavy_keys(b, "user_id", 0.05).collect()
    assert [(r["user_id"], r["rows"]) for r in hot] == [("hot", 1000)]


def test_latest_per_key_keeps_top_row_and_null_group(spark):
    df = spark.createDataFrame([("a", 1, 10), ("a", 2, 5), (None, 3, 1), (None, 4, 2), ("b", None, 1)],
                               "k string, t long, id long")
    got = latest_per_key(df, ["k"], [F.desc_nulls_last("t"), F.desc("id")]).collect()
    assert sorted((r["k"] or "", r["t"], r["id"]) for r in got) == [("", 4, 2), ("a", 2, 5), ("b", None, 1)]


def test_latest_per_key_is_idempotent(spark):
    df = spark.createDataFrame([("a", i, i) for i in range(20)], "k string, t long, id long")
    once = latest_per_key(df, ["k"], [F.desc("t")])
    twice = latest_per_key(once, ["k"], [F.desc("t")])
    assert _bag(once.collect()) == _bag(twice.collect())


def test_global_rank_is_dense_and_ordered(spark):
    rnd = random.Random(5)
    rows = [(f"u{i}", rnd.choice([None, rnd.randint(0, 50)])) for i in range(400)]
    df = spark.createDataFrame(rows, "user_id string, t long").repartition(7)
    ranked = with_global_rank(newest_first(df, "t")).collect()
    assert [r["rank"] for r in ranked] == list(range(1, 401))
    ts = [r["t"] for r in ranked]
    non_null = [t for t in ts if t is not None]
    assert non_null == sorted(non_null, reverse=True)
    assert all(t is None for t in ts[len(non_null):])


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_link = {}
    for node, link in edges:
        find(node)
        if link in by_link:
            a, b = find(node), find(by_link[link])
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            by_link[link] = node
    return {n: find(n) for n in parent}


def _linked(labels):
    """Only nodes whose component has more than one node have an edge."""
    sizes = Counter(labels.values())
    return {node: label for node, label in labels.items() if sizes[label] > 1}


def test_connected_components_match_union_find(spark):
    rnd = random.Random(11)
    edges = [(f"u{rnd.randint(0, 60):02d}", f"l{rnd.randint(0, 45)}") for _ in range(90)]
    edges += [(f"c{i:02d}", f"chain{i}") for i in range(10)] + [(f"c{i + 1:02d}", f"chain{i}") for i in range(9)]
    df = spark.createDataFrame(edges + [(None, "l1"), ("u01", None)], "user_id string, link string")
    got = {r["node"]: r["component"] for r in connected_components(star_edges(df, "user_id", "link")).collect()}
    assert got == _linked(_union_find(edges))


def test_table_diff_treats_sides_as_sets(spark):
    a = spark.createDataFrame([("x", None), ("x", None), ("y", 1)], "k string, v long")
    e = spark.createDataFrame([("x", None), ("z", 2)], "k string, v long")
    got = sorted(tuple(r) for r in table_diff(a, e).collect())
    assert got == [("y", 1, "actual"), ("z", 2, "expected")]


def test_sequence_within_groups_splits_a_hot_group(spark):
    rnd = random.Random(2)
    rows = [("hot", rnd.randint(0, 10_000), i) for i in range(3000)]
    rows += [(f"u{rnd.randint(0, 30)}", rnd.randint(0, 100), 10_000 + i) for i in range(400)]
    df = spark.createDataFrame(rows, "g string, t long, id long").withColumn("v", F.col("id") * 10)
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    got = sequence_within_groups(df, "g", ["t", "id"], "v", "seq", "nxt").collect()
    expected = {}
    by_group = {}
    for g, t, i in rows:
        by_group.setdefault(g, []).append((t, i))
    for g, items in by_group.items():
        items.sort()
        for n, (t, i) in enumerate(items):
            nxt = items[n + 1][1] * 10 if n + 1 < len(items) else None
            expected[i] = (n + 1, nxt)
    assert {r["id"]: (r["seq"], r["nxt"]) for r in got} == expected


def test_connected_components_on_a_long_chain(spark):
    # Users linked pairwise along a chain of 300, plus a hub identifier shared by 50 users.
    edges = [(f"c{i:04d}", f"k{i}") for i in range(300)] + [(f"c{i + 1:04d}", f"k{i}") for i in range(299)]
    edges += [(f"h{i:03d}", "hub") for i in range(50)]
    df = spark.createDataFrame(edges, "user_id string, link string")
    got = {r["node"]: r["component"] for r in connected_components(star_edges(df, "user_id", "link")).collect()}
    assert got == _linked(_union_find(edges))


def test_bag_difference_shuffles_digests_only(spark, tmp_path):
    def saved(name, rows):
        spark.createDataFrame(rows, "a string, b string").write.parquet(f"{tmp_path}/{name}")
        return spark.read.parquet(f"{tmp_path}/{name}")

    found = bag_difference(saved("new", [("x", None), ("x", None), ("y", "z")]), saved("old", [(None, "x"), ("y", "z")]))
    assert tuple(found.first()) == (3, 2, 2, 1)
    assert "hashpartitioning(a" not in found._jdf.queryExecution().toString()
