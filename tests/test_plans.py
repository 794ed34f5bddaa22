"""Plan shapes: no Python evaluation, no cartesian products, filters and columns reach the scan."""

from __future__ import annotations

import pytest

from subscription_warehouse import jobs

PLANNED = ["stg_user", "dim_date", "dim_address", "fact_transactions", "transactions_with_plan",
           "net_revenue_by_plan", "avg_discount_by_plan", "revenue_by_country", "top_users_by_net_revenue",
           "check_relationships", "check_unique", "late_rows_report", "missing_batches", "orphan_charges",
           "stripe_expiry_mismatch", "signup_cohorts", "user_profile_history", "union_daily_batches"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", PLANNED)
def test_plan_stays_in_the_jvm(spark, sf001, job):
    plan = _plan(getattr(jobs, job)(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{job} plans {bad}"


def test_top_one_per_user_is_limited_before_the_shuffle(spark, sf001):
    df = jobs.stg_user(spark, sf001)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_projection_and_filters_reach_the_scan(spark, sf001):
    df = jobs.union_daily_batches(spark, sf001)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(synced_at), GreaterThanOrEqual(synced_at" in text
    net = jobs.net_revenue_by_plan(spark, sf001)
    text = net._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<user_id:string,revenue:double,discount_amount:double>" in text


def test_fact_join_salts_hot_users_when_large(spark):
    from pyspark.sql import functions as F

    from subscription_warehouse.operators import salted_join
    charges = spark.range(20_000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("u"), (F.col("id") % 500).cast("string")))
        .alias("user_id"), F.col("id").alias("charge"))
    links = spark.range(500).select(F.concat(F.lit("u"), F.col("id").cast("string")).alias("user_id"),
                                    F.col("id").alias("link")).unionByName(
        spark.createDataFrame([("hot", 1)], "user_id string, link long"))
    joined = salted_join(charges, links, "user_id", "left")
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "_salt" in plan
    assert joined.count() == 20_000
    hot_salts = joined.where(F.col("user_id") == "hot").count()
    assert hot_salts == charges.where(F.col("user_id") == "hot").count()
