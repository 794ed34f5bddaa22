"""Copies of the raw tables: keyed replacements that keep every link, and repaired values."""

from __future__ import annotations

import hashlib
import hmac

import pytest

from subscription_warehouse import jobs
from subscription_warehouse.operators import bag_difference
from subscription_warehouse.plans import raw_copies
from subscription_warehouse.schemas import RAW_SCHEMAS
from subscription_warehouse.sources import read_raw
from tests.rows import raw_tables, write_raw

SECRET = "made up for this test"


@pytest.mark.parametrize("secret", [SECRET, "long " * 40])
def test_digest_is_an_hmac(spark, secret):
    texts = ["", "a", "ünï", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", raw_copies.keyed_digest("t", secret)).collect()
    for text, digest in rows:
        assert digest == (None if text is None else hmac.new(secret.encode(), text.encode(), hashlib.sha256).hexdigest())


def test_pseudonymised_copies_give_the_same_figures(spark, odd, tmp_path):
    report = raw_copies.pseudonymise_raw_tables(spark, odd, str(tmp_path), SECRET)
    assert report.count() == sum(read_raw(spark, odd, t).count() for t in RAW_SCHEMAS)
    for table in RAW_SCHEMAS:
        raw, copy = read_raw(spark, odd, table), read_raw(spark, str(tmp_path), table)
        assert spark.read.parquet(f"{tmp_path}/{table}.parquet").schema == raw.schema
        replaced = {*raw_copies.LINKING_COLUMNS, *raw_copies.PERSONAL_COLUMNS}
        kept = [c for c in raw.columns if c not in replaced]
        assert bag_difference(copy.select(kept), raw.select(kept)).first()[2:] == (0, 0)
        emptied = [c for c in raw.columns if c in raw_copies.PERSONAL_COLUMNS]
        assert copy.where(" OR ".join([f"{c} IS NOT NULL" for c in emptied]) or "false").count() == 0

    def figures(location):
        revenue = jobs.net_revenue_by_plan(spark, location).collect()
        sizes = jobs.linked_accounts(spark, location).groupBy("size").count().collect()
        return sorted(map(str, revenue)), sorted(map(tuple, sizes))

    assert figures(str(tmp_path)) == figures(odd)
    with pytest.raises(ValueError):
        raw_copies.pseudonymise_raw_tables(spark, odd, str(tmp_path), "")


def test_repairs(spark, tmp_path):
    # Misspelt on purpose. 'Gol' lacks one character; 'tok_vis ' also has a blank at its end.
    plans = ["Gold", " gold\t", "Gol", "Premium", "Platinium", "Platiniuum", "", None, "Gol"]
    raw = write_raw(raw_tables(
        spark, subscriptions=[{"id": i, "plan": p, "status": "Idle"} for i, p in enumerate(plans)],
        stripe=[{"id": 1, "token": "tok_vis "}, {"id": 2, "token": "tok_visa"}]), f"{tmp_path}/raw")
    found = {tuple(r) for r in raw_copies.repair_raw_values(spark, raw, f"{tmp_path}/repaired").collect()}
    plan = ("subscriptions", "plan")
    assert found == {
        (*plan, " gold\t", "Gold", 1), (*plan, "Gol", "Gold", 2), (*plan, "Premium", None, 1), (*plan, "", None, 1),
        (*plan, "Platinium", "Platinum", 1), (*plan, "Platiniuum", None, 1), ("stripe", "token", "tok_vis ", "tok_visa", 1)}
    repaired = read_raw(spark, f"{tmp_path}/repaired", "subscriptions").orderBy("id")
    assert [r.plan for r in repaired.collect()] == [
        "Gold", "Gold", "Gold", "Premium", "Platinum", "Platiniuum", "", None, "Gold"]
    assert repaired.where("status = 'Idle'").count() == len(plans)

    # Repairing the copies again finds nothing more to replace.
    again = raw_copies.repair_raw_values(spark, f"{tmp_path}/repaired", f"{tmp_path}/again")
    assert again.where("repaired IS NOT NULL").count() == 0


def test_a_value_close_to_two_accepted_ones_stays(spark):
    rows = spark.createDataFrame([("cat",), ("CAR ",), ("ca",)], "v string")
    assert [r[0] for r in rows.select(raw_copies.repaired_value("v", ("car", "cap"))).collect()] == [None, "car", None]
