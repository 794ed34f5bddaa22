"""Deploying the warehouse: exact differences, a repeated run, and a prod that a failed check leaves alone."""

from __future__ import annotations

import pytest

from subscription_warehouse.operators import bag_difference
from subscription_warehouse.plans import warehouse
from tests.rows import raw_tables, write_raw


def test_bag_difference(spark):
    new = spark.createDataFrame([(1, "a"), (1, "a"), (None, None), (2, "b")], "n int, t string")
    old = spark.createDataFrame([(1, "a"), (None, None), (None, None), (3, "c"), (3, "c")], "n int, t string")
    assert tuple(bag_difference(new, old).first()) == (4, 5, 2, 3)
    assert tuple(bag_difference(new.limit(0), new.limit(0)).first()) == (0, 0, 0, 0)


def test_deployment_reports_then_switches(spark, tmp_path):
    charge = {"id": 1, "user_id": "u", "revenue": 9.0, "discount_amount": 1.0}
    tables = raw_tables(spark, subscriptions=[{"id": 5, "user_id": "u", "plan": "Gold"}], subscription_details=[charge])
    raw, location = write_raw(tables, f"{tmp_path}/raw"), str(tmp_path)

    def deployed(**options):
        report = warehouse.deploy_warehouse(spark, raw, location, **options).collect()
        return {r.table_name: tuple(r)[1:] for r in report}

    first = deployed()
    assert len(first) == 16 and first["fact_transactions"] == (1, 0, 1, 0) and first["stg_bank"] == (0, 0, 0, 0)
    assert all(only_dev == only_prod == 0 for _, _, only_dev, only_prod in deployed().values())

    # The user has no profile, which breaks a declared check.
    tables["subscription_details"].union(tables["subscription_details"]).write.mode("overwrite").parquet(f"{tmp_path}/more")
    spark.read.parquet(f"{tmp_path}/more").write.mode("overwrite").parquet(f"{raw}/subscription_details.parquet")
    with pytest.raises(warehouse.CheckFailure):
        deployed(on_violation="fail")
    assert spark.read.parquet(f"{location}/prod_intermediate/fact_transactions").count() == 1
    assert deployed()["fact_transactions"] == (2, 1, 1, 0)
