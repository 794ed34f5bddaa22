"""Running totals against a brute-force version, with groups cut into parts and left whole."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from subscription_warehouse.operators import running_totals

ROWS = [("hot", i // 3, i % 11) for i in range(400)] + [(f"k{i % 30}", i % 5, i) for i in range(200)]
ROWS += [("k1", 2, 7)] * 3 + [(None, 1, 5), ("k2", None, 6), ("k3", 1, None)]


def _brute(rows, counts_as_earlier):
    out = Counter()
    for k, at, v in rows:
        before = [w for j, b, w in rows if None not in (k, at, b, w) and j == k and counts_as_earlier(b, w, at, v)]
        out[k, at, v, sum(before) if before else None, max(before, default=None)] += 1
    return out


@pytest.mark.parametrize("least_rows", [1, 10**9])
@pytest.mark.parametrize("peers", [True, False])
def test_totals_over_earlier_rows(spark, peers, least_rows):
    rows = random.Random(1).sample(ROWS, len(ROWS))
    df = spark.createDataFrame(rows, "k string, at long, v long")
    got = running_totals(df, "k", "at", {"total": ("sum", F.col("v")), "top": ("max", F.col("v"))},
                         peers=peers, pieces=16, least_rows=least_rows)
    assert Counter(map(tuple, got.collect())) == _brute(rows, lambda b, w, at, v: b < at or peers and b == at)


@pytest.mark.parametrize("least_rows", [1, 10**9])
def test_distinct_rows_in_a_full_order(spark, least_rows):
    df = spark.createDataFrame(ROWS * 2, "k string, at long, v long")
    got = running_totals(df, "k", "at", {"total": ("sum", F.col("v")), "top": ("max", F.col("v"))},
                         then=["v"], distinct=True, pieces=16, least_rows=least_rows)
    rows = list(set(ROWS))
    expected = _brute(rows, lambda b, w, at, v: b < at or b == at and v is not None and w < v)
    assert Counter(map(tuple, got.collect())) == expected


def test_empty_table(spark):
    df = spark.createDataFrame([], "k string, at long, v long")
    assert running_totals(df, "k", "at", {"total": ("sum", F.col("v"))}).collect() == []
