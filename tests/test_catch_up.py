"""A warehouse brought up to date run by run equals a full refresh over the rows arrived by then."""

from __future__ import annotations

from datetime import date

import pytest

from subscription_warehouse.operators import bag_difference
from subscription_warehouse.plans import catch_up, loads, warehouse
from subscription_warehouse.schemas import RAW_TABLES
from subscription_warehouse.sources import read_raw


def assert_equals_refresh(spark, raw, target, work, end):
    for table in RAW_TABLES:
        loads.synced_between(read_raw(spark, raw, table), "0001-01-01", end).write.parquet(f"{work}/raw/{table}.parquet")
    warehouse.refresh_warehouse(spark, f"{work}/raw", work)
    for layer, tables in warehouse.LAYERS.items():
        for name in tables:
            full = spark.read.parquet(f"{warehouse.layer_location(work, 'dev', layer)}/{name}")
            current = catch_up.read_table(spark, target, name)
            assert current.columns == full.columns, name
            difference = bag_difference(current, full).first()
            assert (difference.only_new, difference.only_old) == (0, 0), (name, difference)


def test_equals_a_full_refresh_after_each_run(spark, odd, tmp_path, monkeypatch):
    target = f"{tmp_path}/current"

    def run(through=None):
        return catch_up.catch_up_warehouse(spark, odd, target, through, merge_every=2)

    assert run(date(2024, 9, 30)).run == 1
    assert run(date(2025, 2, 28)).run == 2
    assert_equals_refresh(spark, odd, target, f"{tmp_path}/second", "2025-03-01")

    # A run that breaks off after saving most tables changes nothing that readers see.
    with monkeypatch.context() as broken:
        broken.setattr(catch_up, "build_marts", lambda tables: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            run(date(2025, 4, 30))
    assert catch_up.last_progress(spark, target).through == date(2025, 2, 28)
    before = catch_up.read_table(spark, target, "stg_subscription_details").count()
    assert before == loads.synced_between(read_raw(spark, odd, "subscription_details"), "0001-01-01", "2025-03-01").count()

    last = run()
    assert last.run == 3 and last.whole_since == 3
    assert_equals_refresh(spark, odd, target, f"{tmp_path}/last", "9999-01-01")
    assert run() == last and run(date(2025, 1, 1)) == last


def test_reading_a_new_target_fails(spark, tmp_path):
    assert catch_up.last_progress(spark, f"{tmp_path}/none") is None
    with pytest.raises(ValueError):
        catch_up.read_table(spark, f"{tmp_path}/none", "dim_user")
