"""Streaming jobs survive restarts: each landed file counts exactly once."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from subscription_warehouse import streaming
from tests.rows import raw_table


def _charge(i, user="u1", revenue=10.0, discount=1.0, day=1):
    return {"id": i, "user_id": user, "revenue": revenue, "quantity": 1, "discount_amount": discount,
            "rating": 3, "synced_at": dt.datetime(2024, 1, day, 3, 0, tzinfo=dt.timezone.utc)}


def _land(spark, table, rows, landing):
    raw_table(spark, table, rows).coalesce(1).write.mode("append").parquet(landing)


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_ingest_restart_exactly_once(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    landing, dest, ckpt = (os.path.join(root, p) for p in ("in", "out", "ckpt"))
    first = [_charge(1), _charge(1), _charge(2, user=None)]
    second = [_charge(3, revenue=None), _charge(1)]
    _land(spark, "subscription_details", first, landing)
    streaming.ingest_raw_stream(spark, landing, dest, ckpt)
    _land(spark, "subscription_details", second, landing)
    streaming.ingest_raw_stream(spark, landing, dest, ckpt)
    out = streaming.ingest_raw_stream(spark, landing, dest, ckpt)
    assert out.count() == 5
    assert _bag(out) == _bag(raw_table(spark, "subscription_details", first + second))


def test_dedup_across_batches(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    landing, dest, ckpt = (os.path.join(root, p) for p in ("in", "out", "ckpt"))
    _land(spark, "subscription_details", [_charge(1), _charge(1), _charge(2, user=None)], landing)
    streaming.stream_dedup_charges(spark, landing, dest, ckpt)
    _land(spark, "subscription_details", [_charge(1), _charge(2, user=None), _charge(1, revenue=11.0)], landing)
    out = streaming.stream_dedup_charges(spark, landing, dest, ckpt)
    assert out.count() == 3


def test_latest_user_ignores_late_older_versions(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    landing, dest, ckpt = (os.path.join(root, p) for p in ("in", "out", "ckpt"))
    _land(spark, "app_user", [{"id": 2, "user_id": "a", "email": "new", "dt_current_timestamp": 200},
                              {"id": 5, "user_id": None, "email": "x", "dt_current_timestamp": 999}], landing)
    streaming.stream_latest_user(spark, landing, dest, ckpt)
    _land(spark, "app_user", [{"id": 1, "user_id": "a", "email": "old", "dt_current_timestamp": 100},
                              {"id": 3, "user_id": "b", "email": "b1", "dt_current_timestamp": None},
                              {"id": 4, "user_id": "b", "email": "b2", "dt_current_timestamp": 10}], landing)
    out = {r["user_id"]: r["email"] for r in streaming.stream_latest_user(spark, landing, dest, ckpt).collect()}
    assert out == {"a": "new", "b": "b2"}


def test_running_revenue_has_no_double_counting(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    landing, dest, ckpt = (os.path.join(root, p) for p in ("in", "out", "ckpt"))
    subs = raw_table(spark, "subscriptions", [{"id": 1, "user_id": "u1", "plan": "Gold"},
                                              {"id": 2, "user_id": "u1", "plan": "Basic"}])
    _land(spark, "subscription_details", [_charge(1), _charge(2, user="zz")], landing)
    streaming.stream_revenue_by_plan(spark, landing, subs, dest, ckpt)
    _land(spark, "subscription_details", [_charge(3, revenue=5.0, discount=None)], landing)
    streaming.stream_revenue_by_plan(spark, landing, subs, dest, ckpt)
    out = {r["plan"]: (r["charges"], r["net_revenue"])
           for r in streaming.stream_revenue_by_plan(spark, landing, subs, dest, ckpt).collect()}
    assert out == {"Gold": (2, 9.0), "Basic": (2, 9.0)}


def test_load_counts_keep_late_rows(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    landing, dest, ckpt = os.path.join(root, "bank"), os.path.join(root, "out"), os.path.join(root, "ckpt")
    late = dt.datetime(2024, 1, 9, tzinfo=dt.timezone.utc)
    on_time = dt.datetime(2024, 1, 1, 12, tzinfo=dt.timezone.utc)
    _land(spark, "bank", [{"id": 1, "dt_current_timestamp": "2024-01-01 10:15:00", "synced_at": on_time},
                          {"id": 2, "dt_current_timestamp": "bad", "synced_at": on_time}], landing)
    streaming.stream_load_counts_by_hour(spark, {"bank": landing}, dest, ckpt)
    _land(spark, "bank", [{"id": 3, "dt_current_timestamp": "2024-01-01 10:59:59", "synced_at": late}], landing)
    out = streaming.stream_load_counts_by_hour(spark, {"bank": landing}, dest, ckpt)
    got = {(r["load_hour"].strftime("%H") if r["load_hour"] else None): (r["rows"], r["late_rows"])
           for r in out.collect()}
    assert got == {"10": (2, 1), None: (1, 0)}
    assert out.where(F.col("table_name") != "bank").count() == 0


def test_ingest_any_raw_table_rejects_bad_files(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    landing, dest, ckpt = (os.path.join(root, p) for p in ("in", "out", "ckpt"))
    _land(spark, "bank", [{"id": 1, "user_id": "u"}, {"id": 1, "user_id": "u"}], landing)
    assert streaming.ingest_available(spark, landing, "bank", dest, ckpt).count() == 2
    # A file whose id column is text does not fit the declared schema.
    spark.createDataFrame([("x",)], "id string").write.mode("append").parquet(landing)
    with pytest.raises(Exception):
        streaming.ingest_available(spark, landing, "bank", dest, ckpt)


def test_running_revenue_with_nothing_landed(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    landing, dest, ckpt = (os.path.join(root, p) for p in ("in", "out", "ckpt"))
    os.makedirs(landing)
    subs = raw_table(spark, "subscriptions", [{"id": 1, "user_id": "u1", "plan": "Gold"}])
    assert streaming.stream_revenue_by_plan(spark, landing, subs, dest, ckpt).count() == 0


def test_dedup_with_rocksdb_state_and_small_batches(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    landing, dest, ckpt = (os.path.join(root, p) for p in ("in", "out", "ckpt"))
    for part in ([_charge(1), _charge(1)], [_charge(1), _charge(2)], [_charge(2), _charge(3)]):
        _land(spark, "subscription_details", part, landing)
    previous = spark.conf.get("spark.sql.streaming.stateStore.providerClass", None)
    try:
        out = streaming.stream_dedup_charges(spark, landing, dest, ckpt, max_files_per_batch=1,
                                             rocksdb_state=True)
        assert out.count() == 3
    finally:
        if previous:
            spark.conf.set("spark.sql.streaming.stateStore.providerClass", previous)
        else:
            spark.conf.unset("spark.sql.streaming.stateStore.providerClass")


def test_a_file_without_a_declared_column_fails_the_run(spark, tmp_path):
    landing, dest, checkpoint = (f"{tmp_path}/{name}" for name in ("landing", "dest", "checkpoint"))
    row = raw_table(spark, "subscription_details", [{"id": 1, "user_id": "u", "revenue": 5.0}])
    row.write.parquet(landing)
    assert streaming.ingest_available(spark, landing, "subscription_details", dest, checkpoint).count() == 1
    assert streaming.ingest_available(spark, landing, "subscription_details", dest, checkpoint).count() == 1
    row.drop("revenue").write.mode("append").parquet(landing)
    for _ in range(2):
        with pytest.raises(ValueError, match="missing \\['revenue'\\]"):
            streaming.ingest_available(spark, landing, "subscription_details", dest, checkpoint)
