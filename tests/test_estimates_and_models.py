"""Approximate, sampled and learned results checked against exact answers or held-out data."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from subscription_warehouse import jobs
from subscription_warehouse.plans import reports
from subscription_warehouse.sources import read_raw


def test_approx_distinct_users_within_bounds(spark, sf001):
    subs = read_raw(spark, sf001, "subscriptions")
    est = {(r[0], r[1]): r[2] for r in reports.approx_distinct_users_by_plan(subs.union(subs)).collect()}
    exact = {(r[0], r[1]): r[2] for r in
             subs.groupBy("plan", "payment_method").agg(F.count_distinct("user_id")).collect()}
    assert est.keys() == exact.keys()
    for key, n in exact.items():
        assert abs(est[key] - n) <= max(0.05 * n, 2 if n < 40 else 0), key


def test_quantiles_are_members_within_rank_error(spark, sf001):
    twp = jobs.transactions_with_plan(spark, sf001)
    got = {r["plan"]: r for r in jobs.approx_revenue_quantiles_by_plan(spark, sf001).collect()}
    values = {}
    for r in twp.where(F.col("revenue").isNotNull()).select("plan", "revenue").collect():
        values.setdefault(r["plan"], []).append(r["revenue"])
    assert got.keys() == values.keys()
    for plan, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[plan]["rows"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[plan][name]
            assert v in vs
            lo, hi = vs.index(v), n - 1 - vs[::-1].index(v)
            target = q * n
            assert min(abs(lo - target), abs(hi - target), 0 if lo <= target <= hi + 1 else n) <= 0.01 * n + 1


def test_heavy_hitters_follow_the_share_rules(spark, sf001):
    details = read_raw(spark, sf001, "subscription_details")
    n = details.count()
    exact = {r[0]: r[1] for r in details.where(F.col("user_id").isNotNull()).groupBy("user_id").count().collect()}
    got = {r["user_id"]: r["est_rows"] for r in reports.heavy_hitter_users(details).collect()}
    assert {u for u, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[u] >= 0.005 * n and abs(got[u] - exact[u]) <= 0.001 * n for u in got)


def test_sample_size_bounds_and_repeatability(spark, sf001):
    details = read_raw(spark, sf001, "subscription_details")
    subs = read_raw(spark, sf001, "subscriptions")
    a = reports.sample_charges_by_plan(details, subs, 0.01, 7)
    b = reports.sample_charges_by_plan(details, subs, 0.01, 7)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    strata = {r[0]: r[1] for r in details.join(reports.latest_subscription_plan(subs), "user_id", "left")
              .groupBy("plan").count().collect()}
    sizes = {r[0]: r[1] for r in a.groupBy("plan").count().collect()}
    for plan, n in strata.items():
        assert abs(sizes.get(plan, 0) - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 2
