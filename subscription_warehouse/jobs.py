"""Entry points: one function per job, each taking ``(spark, raw_location)``.

``raw_location`` is the folder holding the six raw tables as
``<table>.parquet``. Every function returns a DataFrame; jobs that write
(refreshes, loads, streams) do their writing under the session's shared
checkpoint folder and return what they wrote or a report of it.
"""

from __future__ import annotations

import os
import secrets
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subscription_warehouse.operators import (
    connected_components,
    newest_first,
    star_edges,
    table_diff,
    with_global_rank,
)
from subscription_warehouse.operators import distinct_user_ids as distinct_users
from subscription_warehouse.plans import (
    Warehouse,
    catch_up,
    charge_history,
    loads,
    mart_history as history,
    marts,
    models,
    quality,
    raw_copies,
    reports,
    synth,
    warehouse,
)
from subscription_warehouse.session import work_location
from subscription_warehouse.sources import read_raw
from subscription_warehouse.sources.tables import replace_table


# Staging models ---------------------------------------------------------------

def stg_bank(spark: SparkSession, raw_location: str) -> DataFrame:
    """Bank accounts with numeric account and routing numbers."""
    return Warehouse(spark, raw_location).staging["stg_bank"]


def stg_credit_card(spark: SparkSession, raw_location: str) -> DataFrame:
    """Cards with their expiry kept as text."""
    return Warehouse(spark, raw_location).staging["stg_credit_card"]


def stg_stripe(spark: SparkSession, raw_location: str) -> DataFrame:
    """Payment tokens with numeric security codes."""
    return Warehouse(spark, raw_location).staging["stg_stripe"]


def stg_subscription(spark: SparkSession, raw_location: str) -> DataFrame:
    """Subscriptions with their five categorical attributes as delivered."""
    return Warehouse(spark, raw_location).staging["stg_subscription"]


def stg_subscription_details(spark: SparkSession, raw_location: str) -> DataFrame:
    """Charges with typed money and counts."""
    return Warehouse(spark, raw_location).staging["stg_subscription_details"]


def stg_user(spark: SparkSession, raw_location: str) -> DataFrame:
    """The newest profile version of each user, typed."""
    return Warehouse(spark, raw_location).staging["stg_user"]


# Star schema ------------------------------------------------------------------

def dim_bank(spark: SparkSession, raw_location: str) -> DataFrame:
    """Bank accounts without the user link, one row per staged account."""
    return Warehouse(spark, raw_location).dimension("dim_bank")


def dim_credit_card(spark: SparkSession, raw_location: str) -> DataFrame:
    """Cards without the user link, one row per staged card."""
    return Warehouse(spark, raw_location).dimension("dim_credit_card")


def dim_stripe(spark: SparkSession, raw_location: str) -> DataFrame:
    """Payment tokens without the user link, one row per staged token."""
    return Warehouse(spark, raw_location).dimension("dim_stripe")


def dim_subscription(spark: SparkSession, raw_location: str) -> DataFrame:
    """Subscriptions without the user link, attributes as delivered."""
    return Warehouse(spark, raw_location).dimension("dim_subscription")


def dim_user(spark: SparkSession, raw_location: str) -> DataFrame:
    """Identity columns of each user's newest profile version."""
    return Warehouse(spark, raw_location).dimension("dim_user")


def dim_address(spark: SparkSession, raw_location: str) -> DataFrame:
    """Address of each user's newest profile version, keyed by its location parts."""
    return Warehouse(spark, raw_location).dimension("dim_address")


def dim_date(spark: SparkSession, raw_location: str) -> DataFrame:
    """One row per distinct user load timestamp with calendar parts and key."""
    return Warehouse(spark, raw_location).dimension("dim_date")


def fact_transactions(spark: SparkSession, raw_location: str) -> DataFrame:
    """Each charge joined by user to subscription, card, token, bank and load date."""
    return Warehouse(spark, raw_location).fact()


def transactions_with_plan(spark: SparkSession, raw_location: str) -> DataFrame:
    """Fact rows with their subscription's attributes; input of the finance marts."""
    return Warehouse(spark, raw_location).transactions_with_plan()


# Finance marts and fact reports ------------------------------------------------

def net_revenue_by_plan(spark: SparkSession, raw_location: str) -> DataFrame:
    """Total net revenue of each subscription plan, through the star schema."""
    w = Warehouse(spark, raw_location)
    return marts.net_revenue_by_plan(w.charge_summary, w.plan_links)


def avg_discount_by_plan(spark: SparkSession, raw_location: str) -> DataFrame:
    """Average discount amount of each plan over charges with a discount."""
    w = Warehouse(spark, raw_location)
    return marts.avg_discount_by_plan(w.charge_summary, w.plan_links)


def revenue_by_plan_and_status(spark: SparkSession, raw_location: str) -> DataFrame:
    """Net revenue, fact rows and mean quantity per plan and status."""
    w = Warehouse(spark, raw_location)
    return marts.revenue_by_plan_and_status(w.charge_summary, w.plan_links)


def revenue_by_payment_method(spark: SparkSession, raw_location: str) -> DataFrame:
    """Net revenue, discount and fact rows per payment method."""
    w = Warehouse(spark, raw_location)
    return marts.revenue_by_payment_method(w.charge_summary, w.plan_links)


def rating_by_plan(spark: SparkSession, raw_location: str) -> DataFrame:
    """Rated rows, mean rating and share of low ratings per plan."""
    w = Warehouse(spark, raw_location)
    return marts.rating_by_plan(w.charge_summary, w.plan_links)


def discount_share_by_plan(spark: SparkSession, raw_location: str) -> DataFrame:
    """Discount as a share of gross revenue per plan, and over-discounted charges."""
    w = Warehouse(spark, raw_location)
    return marts.discount_share_by_plan(w.charge_summary, w.plan_links)


def net_revenue_by_plan_and_month(spark: SparkSession, raw_location: str) -> DataFrame:
    """Net revenue per plan and calendar month of the user's load date."""
    w = Warehouse(spark, raw_location)
    return marts.net_revenue_by_plan_and_month(w.charge_summary, w.dated_plan_links,
                                                w.dimension("dim_date"))


def revenue_by_card_type(spark: SparkSession, raw_location: str) -> DataFrame:
    """Net revenue per card type, fact rows joined to cards by card id."""
    w = Warehouse(spark, raw_location)
    return marts.revenue_by_card_type(w.charge_summary, w.links, w.dimension("dim_credit_card"))


def revenue_by_country(spark: SparkSession, raw_location: str) -> DataFrame:
    """Net revenue and paying users per country of the user's newest address."""
    w = Warehouse(spark, raw_location)
    return marts.revenue_by_country(w.charge_summary, w.links, w.staging["stg_user"])


def top_users_by_net_revenue(spark: SparkSession, raw_location: str) -> DataFrame:
    """The hundred users with the highest fact net revenue."""
    w = Warehouse(spark, raw_location)
    return marts.top_users_by_net_revenue(w.charge_summary, w.links)


def revenue_inflation_by_plan(spark: SparkSession, raw_location: str) -> DataFrame:
    """Reported plan revenue against the revenue of distinct charges."""
    w = Warehouse(spark, raw_location)
    return marts.revenue_inflation_by_plan(w.staging["stg_subscription_details"], w.charge_summary,
                                            w.plan_links)


def approx_revenue_quantiles_by_plan(spark: SparkSession, raw_location: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of charge revenue per plan."""
    return marts.approx_revenue_quantiles_by_plan(Warehouse(spark, raw_location).transactions_with_plan())


# Data checks -------------------------------------------------------------------------

def _raw(spark: SparkSession, raw_location: str, *tables: str) -> dict[str, DataFrame]:
    return {t: read_raw(spark, raw_location, t) for t in tables}


_ALL = ("bank", "credit_card", "stripe", "subscriptions", "subscription_details", "app_user")


def check_not_null(spark: SparkSession, raw_location: str) -> DataFrame:
    """Raw rows breaking a declared not-null check."""
    return quality.all_not_null_violations(_raw(spark, raw_location, *_ALL))


def check_unique(spark: SparkSession, raw_location: str) -> DataFrame:
    """Declared-unique raw values occurring more than once."""
    return quality.all_unique_violations(_raw(spark, raw_location, *_ALL))


def check_accepted_values(spark: SparkSession, raw_location: str) -> DataFrame:
    """Categorical values outside their declared lists, with row counts."""
    return quality.all_accepted_value_violations(
        _raw(spark, raw_location, "subscriptions", "credit_card", "stripe", "app_user"))


def check_relationships(spark: SparkSession, raw_location: str) -> DataFrame:
    """Raw rows whose reference finds no parent row."""
    return quality.all_relationship_violations(_raw(spark, raw_location, *_ALL))


def run_checks(spark: SparkSession, raw_location: str) -> DataFrame:
    """The 45-check suite over raw and built tables; the report is saved and returned."""
    return warehouse.run_checks_job(spark, raw_location, work_location(spark, "run-checks"))


def quarantine_bad_rows(spark: SparkSession, raw_location: str) -> DataFrame:
    """Subscriptions split into clean and quarantined rows with failure reasons."""
    return warehouse.quarantine_bad_rows(spark, raw_location, work_location(spark, "quarantine"))


# Warehouse refresh and publishing ----------------------------------------------------------

def refresh_warehouse(spark: SparkSession, raw_location: str) -> DataFrame:
    """Rebuild all sixteen tables under target 'dev' and report their row counts."""
    return warehouse.refresh_warehouse(spark, raw_location, work_location(spark, "warehouse"), "dev")


def publish_marts(spark: SparkSession, raw_location: str) -> DataFrame:
    """Save the star schema, then publish both finance marts as views over it."""
    location = work_location(spark, "publish")
    target = "dev_" + location.rsplit("-", 1)[-1]
    staged = warehouse.save_staging(_raw(spark, raw_location, *_ALL), warehouse.layer_location(location, target, "staging"))
    warehouse.save_star(staged, warehouse.layer_location(location, target, "intermediate"))
    return warehouse.publish_marts(spark, location, target)


# Raw-layer reports ----------------------------------------------------------------------

def plan_status_matrix(spark: SparkSession, raw_location: str) -> DataFrame:
    """Subscription rows and distinct users per plan and status."""
    return reports.plan_status_matrix(_raw(spark, raw_location, "subscriptions")["subscriptions"])


def cancellation_rate_by_term(spark: SparkSession, raw_location: str) -> DataFrame:
    """Share of cancelled subscriptions per term and payment method."""
    return reports.cancellation_rate_by_term(_raw(spark, raw_location, "subscriptions")["subscriptions"])


def approx_distinct_users_by_plan(spark: SparkSession, raw_location: str) -> DataFrame:
    """Estimated distinct users per plan and payment method."""
    return reports.approx_distinct_users_by_plan(_raw(spark, raw_location, "subscriptions")["subscriptions"])


def user_net_revenue(spark: SparkSession, raw_location: str) -> DataFrame:
    """Lifetime charge totals per user, without join fan-out."""
    raw = _raw(spark, raw_location, "subscription_details")
    return reports.user_net_revenue(raw["subscription_details"])


def heavy_hitter_users(spark: SparkSession, raw_location: str) -> DataFrame:
    """Users holding at least one percent of all charge rows."""
    raw = _raw(spark, raw_location, "subscription_details")
    return reports.heavy_hitter_users(raw["subscription_details"])


def dedup_raw_rows(spark: SparkSession, raw_location: str) -> DataFrame:
    """One row per distinct charge row with its number of copies."""
    raw = _raw(spark, raw_location, "subscription_details")
    return reports.dedup_raw_rows(raw["subscription_details"])


UNION_DAYS = ("2025-01-15", "2025-01-16")


def union_daily_batches(spark: SparkSession, raw_location: str) -> DataFrame:
    """Charge rows copied on two days (by default 2025-01-15 and 2025-01-16) as one bag."""
    raw = _raw(spark, raw_location, "subscription_details")
    return reports.union_daily_batches(raw["subscription_details"], *UNION_DAYS)


_LOADED = ("bank", "credit_card", "stripe", "subscriptions", "app_user")


def missing_batches(spark: SparkSession, raw_location: str) -> DataFrame:
    """Two-hour load batches present in some raw tables but missing from others."""
    return reports.missing_batches(_raw(spark, raw_location, *_LOADED))


def late_rows_report(spark: SparkSession, raw_location: str) -> DataFrame:
    """Rows copied a day or more after their expected daily copy, per table and load day."""
    return reports.late_rows_report(_raw(spark, raw_location, *_LOADED))


FRESHNESS_NOW = "2025-08-01 00:00:00"


def source_freshness(spark: SparkSession, raw_location: str) -> DataFrame:
    """Freshness of the six raw tables as of 2025-08-01 00:00 UTC."""
    return reports.source_freshness(_raw(spark, raw_location, *_ALL), FRESHNESS_NOW)


def distinct_user_ids(spark: SparkSession, raw_location: str) -> DataFrame:
    """Every user key seen in the raw tables, with how many tables mention it."""
    return distinct_users(_raw(spark, raw_location, *_ALL))


def first_card_and_subscription(spark: SparkSession, raw_location: str) -> DataFrame:
    """Each user's first card id and first subscription id."""
    raw = _raw(spark, raw_location, "credit_card", "subscriptions")
    return reports.first_card_and_subscription(raw["credit_card"], raw["subscriptions"])


def reconcile_user_links(spark: SparkSession, raw_location: str) -> DataFrame:
    """Profile-stored card and subscription ids against those derived from the tables."""
    raw = _raw(spark, raw_location, "app_user", "credit_card", "subscriptions")
    expected = reports.first_card_and_subscription(raw["credit_card"], raw["subscriptions"])
    return table_diff(reports.stored_user_links(raw["app_user"]), expected)


def newest_users_first(spark: SparkSession, raw_location: str) -> DataFrame:
    """Staged users in one global order, newest load first, with their position."""
    users = Warehouse(spark, raw_location).staging["stg_user"].select("user_id", "dt_timestamp")
    return with_global_rank(newest_first(users)).select("rank", "user_id", "dt_timestamp")


def stripe_expiry_mismatch(spark: SparkSession, raw_location: str) -> DataFrame:
    """Payment tokens with no matching card or a different expiry."""
    raw = _raw(spark, raw_location, "stripe", "credit_card")
    return reports.stripe_expiry_mismatch(raw["stripe"], raw["credit_card"])


def fact_fanout_audit(spark: SparkSession, raw_location: str) -> DataFrame:
    """Charges that became several fact rows, with per-table match counts."""
    raw = _raw(spark, raw_location, "subscription_details", "subscriptions", "credit_card", "stripe", "bank")
    return reports.fact_fanout_audit(raw["subscription_details"], raw["subscriptions"],
                                        raw["credit_card"], raw["stripe"], raw["bank"])


def negative_net_revenue_charges(spark: SparkSession, raw_location: str) -> DataFrame:
    """Charges discounted beyond their revenue, with the user's newest plan."""
    raw = _raw(spark, raw_location, "subscription_details", "subscriptions")
    return reports.negative_net_revenue_charges(raw["subscription_details"], raw["subscriptions"])


def orphan_charges(spark: SparkSession, raw_location: str) -> DataFrame:
    """Charges without a user profile and their net revenue, per copy day."""
    raw = _raw(spark, raw_location, "subscription_details", "app_user")
    return reports.orphan_charges(raw["subscription_details"], raw["app_user"])


def address_collisions(spark: SparkSession, raw_location: str) -> DataFrame:
    """Address keys shared by more than one user."""
    return reports.address_collisions(Warehouse(spark, raw_location).dimension("dim_address"))


EXPIRY_AS_OF = "2025-07-01"


def expired_card_active_users(spark: SparkSession, raw_location: str) -> DataFrame:
    """Active subscribers whose every card expired before 2025-07-01."""
    raw = _raw(spark, raw_location, "subscriptions", "credit_card")
    return reports.expired_card_active_users(raw["subscriptions"], raw["credit_card"], EXPIRY_AS_OF)


def signup_cohorts(spark: SparkSession, raw_location: str) -> DataFrame:
    """Users, cancellations, charges and net revenue per month of first profile load."""
    raw = _raw(spark, raw_location, "app_user", "subscriptions", "subscription_details")
    return reports.signup_cohorts(raw["app_user"], raw["subscriptions"], raw["subscription_details"])


def user_profile_history(spark: SparkSession, raw_location: str) -> DataFrame:
    """Every distinct profile version with its validity interval."""
    return reports.user_profile_history(_raw(spark, raw_location, "app_user")["app_user"])


SAMPLE_SEED = 42


def sample_charges_by_plan(spark: SparkSession, raw_location: str) -> DataFrame:
    """A repeatable 1% Bernoulli sample of the charges with each charge's plan."""
    raw = _raw(spark, raw_location, "subscription_details", "subscriptions")
    return reports.sample_charges_by_plan(raw["subscription_details"], raw["subscriptions"],
                                             0.01, SAMPLE_SEED)


def linked_accounts(spark: SparkSession, raw_location: str) -> DataFrame:
    """Users linked through shared card numbers or IBANs, grouped into components."""

    raw = _raw(spark, raw_location, "credit_card", "bank")
    edges = (raw["credit_card"].select("user_id", F.concat(F.lit("card:"), "credit_card_number").alias("link"))
             .unionByName(raw["bank"].select("user_id", F.concat(F.lit("iban:"), "iban").alias("link"))))
    labels = connected_components(star_edges(edges, "user_id", "link"))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select(
        F.col("node").alias("user_id"), F.col("component").alias("component_id"), "size")


# Loads -----------------------------------------------------------------------------------------

def replicate_raw_tables(spark: SparkSession, raw_location: str) -> DataFrame:
    """Copy the six tables to a fresh raw layer, replacing earlier copies; rows copied per table."""
    return loads.replicate_raw_tables(spark, raw_location, work_location(spark, "replica"))


LOAD_DAY = "2025-01-15"


def load_batch_append(spark: SparkSession, raw_location: str) -> DataFrame:
    """Append the 2025-01-15 load batch of each raw table to a store; rows appended per table."""
    return loads.load_batch_append(spark, raw_location, work_location(spark, "batches"), LOAD_DAY, "append")


def merge_user_updates(spark: SparkSession, raw_location: str) -> DataFrame:
    """Upsert the profile rows of every arrival day into a new user table keyed by user_id."""
    return loads.merge_user_updates(spark, raw_location, work_location(spark, "users"))


def incremental_fact_refresh(spark: SparkSession, raw_location: str) -> DataFrame:
    """Build a new fact table arrival day by arrival day, recomputing only users whose links changed."""
    return loads.incremental_fact_refresh(spark, raw_location, work_location(spark, "fact"))


CATCH_UP_DAYS = (date(2025, 5, 31), date(2025, 6, 30), None, None)


def catch_up_warehouse(spark: SparkSession, raw_location: str) -> DataFrame:
    """Bring a new warehouse up to two past days, then twice up to the latest one; row counts after each run."""
    target = work_location(spark, "current")
    reports = []
    for number, through in enumerate(CATCH_UP_DAYS, 1):
        reached = catch_up.catch_up_warehouse(spark, raw_location, target, through)
        reports.append(catch_up.row_counts(spark, target, reached).select(
            F.lit(number).alias("run"), F.lit(reached.through).alias("through"), "table_name", "row_count"))
    return reduce(DataFrame.unionByName, reports)


# Learned models ----------------------------------------------------------------------------------

def churn_propensity(spark: SparkSession, raw_location: str) -> DataFrame:
    """Cancellation probability of every subscription from a model trained on labelled rows."""
    raw = _raw(spark, raw_location, "subscriptions", "subscription_details")
    scored, _ = models.churn_propensity(raw["subscriptions"], raw["subscription_details"])
    return scored


def rating_prediction(spark: SparkSession, raw_location: str) -> DataFrame:
    """Predicted rating of every charge from its plan, terms, quantity and discount."""
    raw = _raw(spark, raw_location, "subscription_details", "subscriptions")
    scored, _, _ = models.rating_prediction(raw["subscription_details"], raw["subscriptions"])
    return scored


def customer_segments(spark: SparkSession, raw_location: str) -> DataFrame:
    """Spending segment of every user from k-means over charge statistics."""
    return models.customer_segments(_raw(spark, raw_location, "subscription_details")["subscription_details"])


# Synthetic batches -------------------------------------------------------------------------------

SYNTH_SEED = 42
SYNTH_AT = "2025-07-02 00:00:00"


def synth_batch(spark: SparkSession, raw_location: str) -> DataFrame:
    """Generate a new load batch with as many users as the given bank table has rows.

    Ids continue after the largest bank id seen. The six tables are written
    under the session's shared folder; returns (table_name, rows) of each.
    """


    bank = _raw(spark, raw_location, "bank")["bank"]
    stats = bank.agg(F.count(F.lit(1)).alias("n"), F.max("id").alias("top")).first()
    location = work_location(spark, "synth")
    batch = synth.synth_batch(spark, int(stats["n"]), SYNTH_SEED, SYNTH_AT, offset=int(stats["top"] or 0) + 1)
    saved = {name: replace_table(df, location, f"{name}.parquet") for name, df in batch.items()}
    return reduce(DataFrame.unionByName, [
        df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        for name, df in saved.items()])


# Added reports -------------------------------------------------------------------------------------

def plan_transitions(spark: SparkSession, raw_location: str) -> DataFrame:
    """Counts of users' consecutive plan pairs across their subscriptions rows."""
    return reports.plan_transitions(_raw(spark, raw_location, "subscriptions")["subscriptions"])


def charges_by_sync_day(spark: SparkSession, raw_location: str) -> DataFrame:
    """Daily charge volume, users and exact money totals by copy day."""
    return reports.charges_by_sync_day(_raw(spark, raw_location, "subscription_details")["subscription_details"])


# Billing log ---------------------------------------------------------------------------------------

def transactions_at_charge_time(spark: SparkSession, raw_location: str) -> DataFrame:
    """Every charge once, with the subscription and address its user had when charged."""
    raw = _raw(spark, raw_location, "charge_log", "subscriptions", "app_user")
    return charge_history.transactions_at_charge_time(raw["charge_log"], raw["subscriptions"], raw["app_user"])


def monthly_recurring_revenue(spark: SparkSession, raw_location: str) -> DataFrame:
    """Recurring revenue and subscribers per plan and month."""
    return charge_history.monthly_recurring_revenue(
        transactions_at_charge_time(spark, raw_location), read_raw(spark, raw_location, "charge_log"))


def charge_anomalies(spark: SparkSession, raw_location: str) -> DataFrame:
    """Charges far outside the user's own earlier charges."""
    return charge_history.charge_anomalies(read_raw(spark, raw_location, "charge_log"))


def retention_by_cohort(spark: SparkSession, raw_location: str) -> DataFrame:
    """Share of each month's new paying users charged again in every later month."""
    return charge_history.retention_by_cohort(read_raw(spark, raw_location, "charge_log"))


def charge_ledger(spark: SparkSession, raw_location: str) -> DataFrame:
    """Every charge of the charges table and the billing log, once, telling which of them has it."""
    raw = _raw(spark, raw_location, "subscription_details", "charge_log")
    return charge_history.charge_ledger(raw["subscription_details"], raw["charge_log"])


def revenue_forecast(spark: SparkSession, raw_location: str) -> DataFrame:
    """Forecast of each plan's revenue for the last four weeks, from the charges before them, beside what came in."""
    log = read_raw(spark, raw_location, "charge_log")
    start = charge_history.last_charge_day(log) - timedelta(days=27)
    return charge_history.revenue_forecast(transactions_at_charge_time(spark, raw_location), log, start)


def mart_history(spark: SparkSession, raw_location: str) -> DataFrame:
    """Both finance marts as they stood after every daily copy."""
    return history.mart_history(_raw(spark, raw_location, *_ALL))


# Copies of the raw tables --------------------------------------------------------------------------

def pseudonymise_raw_tables(spark: SparkSession, raw_location: str, secret: str | None = None) -> DataFrame:
    """Copy the seven raw tables without personal data; one row per copied row.

    The secret comes from the argument or the environment variable
    ``PSEUDONYM_SECRET``. Without either, one is drawn for this run alone, so its
    copies fit together but not with those of other runs.
    """
    secret = secret or os.environ.get("PSEUDONYM_SECRET") or secrets.token_hex(32)
    return raw_copies.pseudonymise_raw_tables(spark, raw_location, work_location(spark, "pseudonymised"), secret)


def repair_raw_values(spark: SparkSession, raw_location: str) -> DataFrame:
    """Copy the tables with categorical columns, misspelt values repaired; every value found and its repair."""
    return raw_copies.repair_raw_values(spark, raw_location, work_location(spark, "repaired"))
