"""Golden cases for staging, the date dimension and a small hand-checked warehouse."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from subscription_warehouse.functions import double_key_text, strict_long, surrogate_key
from subscription_warehouse.operators import salted_join
from subscription_warehouse.plans import marts, quality, reports, staging, star
from tests.rows import raw_table, raw_tables

# Profile text below is made up for the test.
TEXT_USER = {
    "user_id": "ü-1", "password": "pw", "first_name": "Ana", "last_name": "Lee", "username": "ana.lee",
    "email": "ana@example.net", "avatar": "https://img.example.org/a.png", "gender": "Female",
    "phone_number": "(555) 000-0000", "social_insurance_number": "000-00-0000",
    "date_of_birth": "1990-01-01", "role": "Analyst", "city": "Ashford", "street_name": "Elm Street",
    "street_address": "12", "zip_code": "41806", "state": "State", "country": "Country",
    "lat": "48.210033", "lng": "-71.058291", "dt_current_timestamp": "1710598506",
}


def test_user_staging_from_text_row(spark):
    df = spark.createDataFrame([TEXT_USER])
    row = staging.stg_user(df).collect()[0]
    assert row["zip_code"] == 41806
    assert row["lat"] == 48.210033
    assert row["long"] == -71.058291
    assert row["dt_timestamp"] == dt.datetime(2024, 3, 16, 14, 15, 6)
    assert row["user_id"] == "ü-1"
    assert "lng" not in staging.stg_user(df).columns


DATE_CASES = [
    ("2024-03-16 14:15:06", 14, 16, 6, 11, 3, 1, 2024, "eeb68967d77524deec852af544336bc1"),
    ("2024-05-17 16:15:06", 16, 17, 5, 20, 5, 2, 2024, "ba172c3b06d2b557f60d6514314127d6"),
    ("2024-12-30 00:00:00", 0, 30, 1, 1, 12, 4, 2024, "2a16433dba2afc0fe5bc7fb3a502359b"),
    ("2021-01-03 23:59:59", 23, 3, 7, 53, 1, 1, 2021, "bf1d16106c9b4a02e188d0cd5f517a65"),
    ("2024-02-29 12:00:00", 12, 29, 4, 9, 2, 1, 2024, "ad0d2398fd80365b4e24c3d8dd96d1e9"),
]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_date_dimension(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        users = spark.createDataFrame([(c[0],) for c in DATE_CASES] * 2, "t string").select(
            F.col("t").cast("timestamp_ntz").alias("dt_timestamp"))
        got = {r["dt_timestamp"].strftime("%Y-%m-%d %H:%M:%S"): r for r in star.dim_date(users).collect()}
        assert len(got) == len(DATE_CASES)
        for ts, *expected in DATE_CASES:
            r = got[ts]
            assert [r["hour"], r["day_of_month"], r["day_of_week"], r["week"], r["month"], r["quarter"],
                    r["year"], r["date_id"]] == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_epoch_in_dst_gap_is_zone_free(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        epoch = int(dt.datetime(2024, 3, 10, 2, 30, tzinfo=dt.timezone.utc).timestamp())
        df = raw_table(spark, "app_user", [{"id": 1, "user_id": "u", "dt_current_timestamp": epoch}])
        assert staging.stg_user(df).first()["dt_timestamp"] == dt.datetime(2024, 3, 10, 2, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.fixture(scope="module")
def small_warehouse(spark):
    """Re-delivered user, shared timestamp, duplicate subscription id, two bank accounts, an orphan."""
    raw = raw_tables(
        spark,
        app_user=[{"id": 1, "user_id": "u1", "dt_current_timestamp": 1710598506},
                  {"id": 2, "user_id": "u1", "dt_current_timestamp": 1715962506},
                  {"id": 3, "user_id": "u2", "dt_current_timestamp": 1715962506},
                  {"id": 4, "user_id": "u3", "dt_current_timestamp": 1735516800}],
        subscriptions=[{"id": 1001, "user_id": "u1", "plan": "Gold"},
                       {"id": 1002, "user_id": "u2", "plan": "Basic"},
                       {"id": 1002, "user_id": "u3", "plan": "Gold"}],
        bank=[{"id": 2001, "user_id": "u1"}, {"id": 2002, "user_id": "u1"}, {"id": 2003, "user_id": "u2"}],
        credit_card=[{"id": 3001, "user_id": "u1"}, {"id": 3002, "user_id": "u2"}],
        stripe=[{"id": 4001, "user_id": "u1"}],
        subscription_details=[{"id": 5001, "user_id": "u1", "revenue": 100.0, "discount_amount": 10.0},
                              {"id": 5002, "user_id": "u2", "revenue": 20.0, "discount_amount": 50.0},
                              {"id": 5003, "user_id": "u3", "revenue": 200.0, "discount_amount": 0.0},
                              {"id": 5004, "user_id": "u9", "revenue": 70.0, "discount_amount": 5.0}],
    )
    s = staging.build_staging(raw)
    links = star.user_links(s["stg_subscription"], s["stg_credit_card"], s["stg_stripe"], s["stg_bank"],
                            s["stg_user"])
    with_plan = star.user_links_with_plan(links, star.dim_subscription(s["stg_subscription"]))
    return raw, s, links, with_plan


def test_small_warehouse_counts(small_warehouse):
    _, s, links, _ = small_warehouse
    assert s["stg_user"].count() == 3
    assert star.dim_date(s["stg_user"]).count() == 2
    fact = star.fact_transactions(s["stg_subscription_details"], links).collect()
    assert len(fact) == 5
    assert sorted(r["transaction_id"] for r in fact) == [5001, 5001, 5002, 5003, 5004]
    orphan = [r for r in fact if r["transaction_id"] == 5004][0]
    assert orphan["subscription_id"] is None and orphan["credit_card_id"] is None
    assert orphan["stripe_id"] is None and orphan["date_id"] is None
    assert [r["net_revenue"] for r in fact if r["transaction_id"] == 5002] == [-30.0]


def test_small_warehouse_marts(small_warehouse):
    _, s, _, with_plan = small_warehouse
    summary = marts.user_charge_summary(s["stg_subscription_details"])
    net = {r["plan"]: r["total_net_revenue"] for r in marts.net_revenue_by_plan(summary, with_plan).collect()}
    avg = {r["plan"]: r["avg_discount_amount"] for r in marts.avg_discount_by_plan(summary, with_plan).collect()}
    assert net == {"Gold": 350.0, "Basic": 170.0}
    assert avg == {"Gold": 17.5, "Basic": 25.0}


def test_marts_match_row_level_join(small_warehouse):
    """The pre-aggregated marts equal aggregating the joined fact row by row."""
    _, s, links, with_plan = small_warehouse
    fact = star.fact_transactions(s["stg_subscription_details"], links)
    rows = star.fact_joined_to_subscription(fact, star.dim_subscription(s["stg_subscription"]))
    brute = {r["plan"]: r["t"] for r in rows.groupBy("plan").agg(F.sum("net_revenue").alias("t")).collect()}
    summary = marts.user_charge_summary(s["stg_subscription_details"])
    fast = {r["plan"]: r["total_net_revenue"] for r in marts.net_revenue_by_plan(summary, with_plan).collect()}
    assert brute == fast


def test_version_ties_and_nulls(spark):
    df = raw_table(spark, "app_user", [
        {"id": 1, "user_id": "a", "dt_current_timestamp": 100, "email": "old"},
        {"id": 2, "user_id": "a", "dt_current_timestamp": 100, "email": "new"},
        {"id": 9, "user_id": "b", "dt_current_timestamp": None, "email": "undated"},
        {"id": 3, "user_id": "b", "dt_current_timestamp": 50, "email": "dated"},
    ])
    got = {r["user_id"]: r["email"] for r in staging.stg_user(df).collect()}
    assert got == {"a": "new", "b": "dated"}


def test_text_epochs_compare_as_numbers(spark):
    df = spark.createDataFrame([("u", "999999999", 1, "small"), ("u", "1710598506", 2, "large")],
                               "user_id string, dt_current_timestamp string, id long, email string")
    assert staging.newest_profile_versions(df).first()["email"] == "large"


def test_strict_integer_casts(spark):
    bank = raw_table(spark, "bank", [{"id": 1, "account_number": "9999999999", "routing_number": "0412672854"}])
    row = staging.stg_bank(bank).first()
    assert row["account_number"] == 9999999999 and row["routing_number"] == 412672854
    user = raw_table(spark, "app_user", [{"id": 1, "user_id": "u", "zip_code": "00501"}])
    assert staging.stg_user(user).first()["zip_code"] == 501
    stripe = raw_table(spark, "stripe", [{"id": 1, "ccv": "abc"}])
    with pytest.raises(Exception, match="not a whole number"):
        staging.stg_stripe(stripe).collect()


def test_surrogate_keys_agree_only_for_equal_parts(spark):
    rows = [("a", None, 1.0), (None, "a", 1.0), ("A-B", "C", 1.0), ("A", "B-C", 1.0), ("null;", None, 1.0),
            (None, None, 1.0), ("", None, 1.0), ("a", None, 1.0000001), ("a", None, 1.0000004), ("a", None, 0.0),
            ("1:a", "", 1.0), ("", "1:a", 1.0)]
    df = spark.createDataFrame(rows + [("a", None, -0.0), ("a", None, 1.0)], "x string, y string, d double")
    keys = [r["k"] for r in df.select(surrogate_key(F.col("x"), F.col("y"), double_key_text("d")).alias("k")).collect()]
    assert len(set(keys)) == len(rows)
    assert keys[-2] == keys[9] and keys[-1] == keys[0]


def test_whole_numbers_allow_nothing_else(spark):
    for text in ("123\n", "+5", " 1", "1.0", ""):
        with pytest.raises(Exception, match="not a whole number"):
            spark.createDataFrame([(text,)], "x string").select(strict_long("x", "x")).collect()


def test_null_keys_of_a_left_join_reach_several_partitions(spark):
    big = spark.range(5000).select(F.lit(None).cast("string").alias("user_id"), "id")
    joined = salted_join(big, spark.createDataFrame([("a", 1)], "user_id string, w int").hint("merge"), "user_id")
    assert joined.select(F.spark_partition_id()).distinct().count() > 1 and joined.count() == 5000


def test_shared_address(spark):
    users = raw_table(spark, "app_user", [
        {"id": 1, "user_id": "a", "city": "C", "street_name": "S", "zip_code": "1", "lat": 1.5, "lng": 2.5,
         "street_address": "10"},
        {"id": 2, "user_id": "b", "city": "C", "street_name": "S", "zip_code": "1", "lat": 1.5, "lng": 2.5,
         "street_address": "12"}])
    addresses = star.dim_address(staging.stg_user(users))
    assert addresses.select("address_id").distinct().count() == 1 and addresses.count() == 2
    collisions = reports.address_collisions(addresses).collect()
    assert [(r["users"], r["distinct_street_addresses"]) for r in collisions] == [(2, 2)]
    unique = quality.check_unique(addresses, "dim_address", "address_id").collect()
    assert unique[0]["occurrences"] == 2


def test_null_in_checked_column(spark):
    subs = raw_table(spark, "subscriptions", [{"id": None, "user_id": "u", "plan": None}])
    users = raw_table(spark, "app_user", [{"id": 1, "user_id": "u"}])
    assert quality.check_not_null(subs, "subscriptions", "id").count() == 1
    assert quality.check_unique(subs, "subscriptions", "id").count() == 0
    assert quality.check_accepted_values(subs, "subscriptions", "plan", ["Gold"]).count() == 0
    assert quality.check_relationships(subs, "subscriptions", "user_id", users, "user_id").count() == 0


def test_plan_with_only_null_discounts(spark):
    raw = raw_tables(spark,
                     subscriptions=[{"id": 1, "user_id": "u", "plan": "Gold"}],
                     subscription_details=[{"id": 7, "user_id": "u", "revenue": 5.0, "discount_amount": None}])
    s = staging.build_staging(raw)
    links = star.user_links(s["stg_subscription"], s["stg_credit_card"], s["stg_stripe"], s["stg_bank"],
                            s["stg_user"])
    with_plan = star.user_links_with_plan(links, star.dim_subscription(s["stg_subscription"]))
    summary = marts.user_charge_summary(s["stg_subscription_details"])
    assert marts.net_revenue_by_plan(summary, with_plan).first()["total_net_revenue"] is None
    assert marts.avg_discount_by_plan(summary, with_plan).first()["avg_discount_amount"] is None


def test_empty_inputs(spark):
    raw = raw_tables(spark)
    s = staging.build_staging(raw)
    built = star.build_star(s)
    assert all(df.count() == 0 for df in (*s.values(), *built.values()))
    assert built["fact_transactions"].columns == list(star.FACT_COLUMNS)
    report = quality.run_checks({**raw, **built})
    assert report.count() == 45 and report.where(~F.col("passed")).count() == 0
