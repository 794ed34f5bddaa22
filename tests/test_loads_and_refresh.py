"""Batch loads, upserts, the incremental fact and whole-warehouse jobs on small built tables."""

from __future__ import annotations

import datetime as dt
import pathlib
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from subscription_warehouse.plans import loads, staging, star, warehouse
from subscription_warehouse.schemas import RAW_TABLES
from tests.rows import raw_tables, write_raw


def _ts(day, hour=3):
    return dt.datetime(2024, 1, day, hour, tzinfo=dt.timezone.utc)


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def raw_dir(spark):
    """Four copy days; a user's card, profile and second subscription arrive after their charges."""
    tables = raw_tables(
        spark,
        app_user=[{"id": 1, "user_id": "u1", "dt_current_timestamp": 100, "email": "a", "synced_at": _ts(1)},
                  {"id": 2, "user_id": "u1", "dt_current_timestamp": 300, "email": "b", "synced_at": _ts(3)},
                  {"id": 3, "user_id": "u1", "dt_current_timestamp": 200, "email": "late", "synced_at": _ts(4)},
                  {"id": 4, "user_id": "u2", "dt_current_timestamp": 150, "synced_at": _ts(2)},
                  {"id": 5, "user_id": None, "dt_current_timestamp": 10, "synced_at": _ts(2)}],
        subscriptions=[{"id": 10, "user_id": "u1", "plan": "Gold", "synced_at": _ts(1)},
                       {"id": 11, "user_id": "u2", "plan": "Basic", "synced_at": _ts(2)},
                       {"id": 12, "user_id": "u2", "plan": "basic ", "synced_at": _ts(4)}],
        credit_card=[{"id": 20, "user_id": "u2", "synced_at": _ts(3)}],
        stripe=[{"id": 30, "user_id": "u1", "synced_at": _ts(1)}],
        bank=[{"id": 40, "user_id": "u1", "synced_at": _ts(1)}, {"id": 41, "user_id": "u1", "synced_at": _ts(2)}],
        subscription_details=[
            {"id": 50, "user_id": "u1", "revenue": 10.0, "discount_amount": 1.0, "synced_at": _ts(1)},
            {"id": 51, "user_id": "u2", "revenue": 20.0, "discount_amount": 30.0, "synced_at": _ts(1)},
            {"id": 52, "user_id": None, "revenue": 5.0, "discount_amount": 0.0, "synced_at": _ts(2)},
            {"id": 52, "user_id": None, "revenue": 5.0, "discount_amount": 0.0, "synced_at": _ts(2)},
            {"id": 53, "user_id": "u3", "revenue": 7.0, "discount_amount": None, "synced_at": _ts(3)}],
    )
    return write_raw(tables, tempfile.mkdtemp(prefix="raw-"))


def test_appending_every_day_rebuilds_the_tables(spark, raw_dir):
    dest = tempfile.mkdtemp(prefix="append-")
    for day in ("2024-01-01", "2024-01-02", "2024-01-03", "2024-01-04"):
        report = {r["table_name"]: r["rows_appended"]
                  for r in loads.load_batch_append(spark, raw_dir, dest, day).collect()}
        assert set(report) == set(RAW_TABLES)
    for table in RAW_TABLES:
        src = spark.read.parquet(f"{raw_dir}/{table}.parquet")
        assert _bag(spark.read.parquet(f"{dest}/{table}.parquet").select(*src.columns)) == _bag(src)
    from subscription_warehouse import jobs
    assert _bag(jobs.fact_transactions(spark, dest)) == _bag(jobs.fact_transactions(spark, raw_dir))


def test_replace_and_fail_modes(spark, raw_dir):
    dest = tempfile.mkdtemp(prefix="modes-")
    loads.load_batch_append(spark, raw_dir, dest, "2024-01-01")
    loads.load_batch_append(spark, raw_dir, dest, "2024-01-02", mode="replace")
    assert spark.read.parquet(f"{dest}/bank.parquet").count() == 1
    with pytest.raises(Exception):
        loads.load_batch_append(spark, raw_dir, dest, "2024-01-03", mode="fail")


def test_replication_is_a_whole_copy_and_rerun_safe(spark, raw_dir):
    dest = tempfile.mkdtemp(prefix="replica-")
    first = {r[0]: r[1] for r in loads.replicate_raw_tables(spark, raw_dir, dest).collect()}
    second = {r[0]: r[1] for r in loads.replicate_raw_tables(spark, raw_dir, dest).collect()}
    assert first == second and first["subscription_details"] == 5


DAYS = [dt.date(2024, 1, day) for day in (1, 2, 3, 4)]


def _arrived(spark, raw_dir, day):
    end = (day + dt.timedelta(days=1)).isoformat()
    return {t: loads.synced_between(spark.read.parquet(f"{raw_dir}/{t}.parquet"), "0001-01-01", end)
            for t in RAW_TABLES}


def _full_fact(raw):
    return star.build_star(staging.build_staging(raw))["fact_transactions"]


def _files(location):
    return {str(p) for p in pathlib.Path(location).rglob("*.parquet")}


def test_merged_users_equal_staging_after_every_day(spark, raw_dir):
    target, files = tempfile.mkdtemp(prefix="merge-"), set()
    for day in DAYS:
        merged = _bag(loads.merge_user_updates(spark, raw_dir, target, day))
        assert merged == _bag(staging.stg_user(_arrived(spark, raw_dir, day)["app_user"])), f"after {day}"
        assert files < _files(target)  # Earlier days stay as they were written.
        files = _files(target)
    assert _bag(loads.merge_user_updates(spark, raw_dir, target)) == merged and _files(target) == files
    assert _bag(loads.merge_user_updates(spark, raw_dir, tempfile.mkdtemp(prefix="merge-"))) == merged


@pytest.fixture(scope="module")
def daily_fact(spark, raw_dir):
    """A fact table to which the days were added one by one, each checked against a full build."""
    location, files = tempfile.mkdtemp(prefix="inc-"), set()
    for day in DAYS:
        fact = _bag(loads.incremental_fact_refresh(spark, raw_dir, location, day))
        assert fact == _bag(_full_fact(_arrived(spark, raw_dir, day))), f"after {day}"
        assert files < _files(location)
        files = _files(location)
    return location


def test_incremental_fact_equals_rebuild_after_every_day(spark, raw_dir, daily_fact):
    files = _files(daily_fact)
    loads.incremental_fact_refresh(spark, raw_dir, daily_fact)
    assert _files(daily_fact) == files


def test_refresh_warehouse_reruns_identically(spark, raw_dir):
    location = tempfile.mkdtemp(prefix="wh-")
    first = sorted(tuple(r) for r in warehouse.refresh_warehouse(spark, raw_dir, location).collect())
    second = sorted(tuple(r) for r in warehouse.refresh_warehouse(spark, raw_dir, location).collect())
    assert first == second and len(first) == 16
    assert dict(first)["fact_transactions"] == 7


def test_refresh_warehouse_stops_before_marts_on_failure(spark, raw_dir):
    location = tempfile.mkdtemp(prefix="wh-")
    with pytest.raises(warehouse.CheckFailure):
        warehouse.refresh_warehouse(spark, raw_dir, location, target="prod", on_violation="fail")
    report = spark.read.parquet(f"{location}/prod_audit/check_report")
    assert report.count() == 45 and report.where(~F.col("passed")).count() > 0
    import os
    assert not os.path.exists(f"{location}/prod_finance")


def test_published_views_follow_the_saved_tables(spark, raw_dir):
    location = tempfile.mkdtemp(prefix="pub-")
    warehouse.refresh_warehouse(spark, raw_dir, location, target="viewtest")
    view = warehouse.publish_marts(spark, location, target="viewtest")
    assert {r["plan"]: r["total_net_revenue"] for r in view.collect()} == {
        "Gold": 18.0, "Basic": -10.0, "basic ": -10.0}
    kinds = {r["viewName"]: r["isTemporary"] for r in spark.sql("SHOW VIEWS IN viewtest_finance").collect()}
    assert kinds == {"net_revenue_by_plan": False, "avg_discount_by_plan": False}
    spark.sql("INSERT INTO viewtest_intermediate.dim_subscription VALUES (10, 'Gold', NULL, NULL, NULL, NULL)")
    again = {r["plan"]: r["total_net_revenue"] for r in spark.table("viewtest_finance.net_revenue_by_plan").collect()}
    assert again["Gold"] == 36.0
    warehouse.refresh_warehouse(spark, raw_dir, location, target="viewtest")
    rebuilt = {r["plan"]: r["total_net_revenue"] for r in spark.table("viewtest_finance.net_revenue_by_plan").collect()}
    assert rebuilt["Gold"] == 18.0


def test_quarantine_splits_every_row_once(spark, raw_dir):
    location = tempfile.mkdtemp(prefix="q-")
    out = warehouse.quarantine_bad_rows(spark, raw_dir, location).collect()
    reasons = {r["id"]: r["reasons"] for r in out}
    assert reasons == {10: [], 11: [], 12: ["bad_plan"]}
    clean = spark.read.parquet(f"{location}/clean").count()
    bad = spark.read.parquet(f"{location}/quarantine").count()
    assert clean + bad == 3


def test_fact_saved_in_one_run_is_read_without_a_shuffle(spark, raw_dir, tmp_path):
    fact = loads.incremental_fact_refresh(spark, raw_dir, str(tmp_path))
    assert fact.count() > 0 and "Exchange" not in fact._jdf.queryExecution().toString()
