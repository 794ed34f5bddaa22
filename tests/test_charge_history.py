"""Billing log reports: ties and missing times by hand, and users whose charges are spread over many tasks."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest

from subscription_warehouse import jobs
from subscription_warehouse.plans import charge_history, duckdb_sql
from subscription_warehouse.sources import read_raw

from tests.compare import assert_same_bag
from tests.conftest import duck_for
from tests.rows import raw_tables


def test_the_newest_version_at_the_moment_of_the_charge(spark):
    def sub(row_id, loaded, plan):
        return {"id": row_id, "user_id": "u", "dt_current_timestamp": loaded, "plan": plan}

    raw = raw_tables(
        spark,
        charge_log=[{"id": i, "user_id": user, "revenue": 5.0, "discount_amount": 1.0, "charged_at": at} for i, user, at in [
            (1, "u", datetime(2024, 1, 1, 9)), (2, "u", datetime(2024, 1, 1, 10)), (2, "u", datetime(2024, 1, 1, 10)),
            (3, "u", datetime(2024, 1, 1, 12)), (4, "u", None), (5, None, datetime(2024, 1, 1, 12))]],
        subscriptions=[sub(7, "2024-01-01 10:00:00", "low id"), sub(8, "2024-01-01 10:00:00", "Basic"),
                       sub(8, "2024-01-01 10:00:00", "Gold"), sub(9, "2024-01-01 12:00:01", "later"),
                       sub(99, "no time", "never"), sub(99, None, "never")],
        app_user=[{"id": 1, "user_id": "u", "dt_current_timestamp": 1704106800, "city": "Rome"}])
    got = charge_history.transactions_at_charge_time(raw["charge_log"], raw["subscriptions"], raw["app_user"]).collect()
    assert sorted((r.transaction_id, r.subscription_id, r.plan, r.city) for r in got) == [
        (1, None, None, None), (2, 8, "Gold", None), (3, 8, "Gold", "Rome"), (4, None, None, None), (5, None, None, None)]


@pytest.mark.parametrize("location_name", ["sf001", "odd"])
def test_users_spread_over_many_tasks(spark, request, location_name):
    location = request.getfixturevalue(location_name)
    raw = {t: read_raw(spark, location, t) for t in ("charge_log", "subscriptions", "app_user")}
    spread = {"least_rows": 40, "pieces": 64}
    duck = duck_for(location)
    for job, found in (
            ("TRANSACTIONS_AT_CHARGE_TIME", charge_history.transactions_at_charge_time(
                raw["charge_log"], raw["subscriptions"], raw["app_user"], **spread)),
            ("CHARGE_ANOMALIES", charge_history.charge_anomalies(raw["charge_log"], **spread))):
        assert_same_bag(found.collect(), duck.execute(getattr(duckdb_sql, f"{job}_SQL")).fetchall(), found.columns)


def test_forecast_beats_repeating_the_last_four_weeks(spark, sf001):
    rows = jobs.revenue_forecast(spark, sf001).collect()
    assert len(rows) == len({(r.plan, r.day) for r in rows}) == 140
    start = min(r.day for r in rows)
    daily = {(r.plan, r.day): r.revenue for r in jobs.transactions_at_charge_time(spark, sf001).selectExpr(
        "plan", "to_date(charged_at) AS day", "net_revenue").groupBy("plan", "day").agg({"net_revenue": "sum"})
        .toDF("plan", "day", "revenue").collect()}
    assert all(r.actual == pytest.approx(daily.get((r.plan, r.day)) or 0.0) for r in rows)
    missed = sum(abs(r.forecast - r.actual) for r in rows)
    repeated = sum(abs((daily.get((r.plan, r.day - timedelta(days=28))) or 0.0) - r.actual) for r in rows)
    assert missed <= 0.9 * repeated and max(r.day for r in rows) == start + timedelta(days=27)


def test_later_charges_do_not_change_a_forecast(spark):
    def forecast(days):
        at = [datetime(2024, 1, 1, 12) + timedelta(days=d) for d in days]
        charges = spark.createDataFrame([("Gold", t, 10.0) for t in at], "plan string, charged_at timestamp, net_revenue double")
        rows = charge_history.revenue_forecast(charges, charges, date(2024, 3, 25)).where("plan = 'Gold'").orderBy("day").collect()
        return [r.forecast for r in rows], [r.actual for r in rows]

    known, actual = forecast(range(84))
    assert known == [10.0] * 28 and actual == [None] * 28
    later, actual = forecast([*range(84), 85, 85])
    assert later == known and actual == [0.0, 20.0] + [None] * 26
