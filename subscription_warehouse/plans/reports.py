"""Operational reports read straight from the raw tables.

These answer questions about the raw layer itself: load completeness,
lateness, freshness, duplicates, identity links, and simple business counts
that need no star schema. Every report is a grouped aggregate or a join on
keys; skewed joins on user_id go through :func:`salted_join`.
"""

from __future__ import annotations

from datetime import date, timedelta

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subscription_warehouse.functions import (
    cent_sum,
    epoch_to_timestamp,
    load_epoch_seconds,
    net_revenue,
    split_expiry,
    utc_date,
)
from subscription_warehouse.operators import (
    heavy_keys,
    latest_per_key,
    lookup_first,
    salted_join,
    sequence_within_groups,
)

DAY = 86_400


def load_epoch(df: DataFrame, table: str) -> Column:
    """A table's load time in epoch seconds (text in most tables, epoch seconds in app_user)."""
    return load_epoch_seconds("dt_current_timestamp", epoch=(table == "app_user"))


def utc_day_bounds(day: str) -> tuple[Column, Column]:
    """[start, end) of a UTC day as TIMESTAMP literals, so the filter reaches the Parquet scan."""
    next_day = (date.fromisoformat(day) + timedelta(days=1)).isoformat()
    start, end = (F.to_timestamp(F.lit(f"{d} 00:00:00Z"), "yyyy-MM-dd HH:mm:ssX") for d in (day, next_day))
    return start, end


def rows_synced_on(df: DataFrame, day: str) -> DataFrame:
    start, end = utc_day_bounds(day)
    return df.where((F.col("synced_at") >= start) & (F.col("synced_at") < end))


# Business counts ------------------------------------------------------------------

def plan_status_matrix(subscriptions: DataFrame) -> DataFrame:
    return subscriptions.groupBy("plan", "status").agg(
        F.count(F.lit(1)).alias("subscriptions"), F.count_distinct("user_id").alias("users"))


def cancellation_rate_by_term(subscriptions: DataFrame) -> DataFrame:
    return (subscriptions.groupBy("subscription_term", "payment_method")
            .agg(F.count(F.lit(1)).alias("subscriptions"),
                 F.count_if(F.col("status") == "Cancelled").alias("cancelled"))
            .withColumn("cancel_rate", F.col("cancelled") / F.col("subscriptions")))


def approx_distinct_users_by_plan(subscriptions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per (plan, payment_method).

    Each task keeps a fixed-size sketch per group, so the cost does not grow
    with the number of users; repeated rows cannot change a sketch.
    """
    return subscriptions.groupBy("plan", "payment_method").agg(
        F.approx_count_distinct("user_id", rsd).cast("long").alias("users"))


def user_net_revenue(details: DataFrame) -> DataFrame:
    """Lifetime totals per user straight from the charges (no join fan-out)."""
    both = F.col("revenue").isNotNull() & F.col("discount_amount").isNotNull()
    return (details.where(F.col("user_id").isNotNull()).groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("charges"),
                 F.sum("quantity").cast("long").alias("quantity"),
                 cent_sum("revenue").alias("revenue"),
                 cent_sum("discount_amount").alias("discount"),
                 cent_sum(F.when(both, net_revenue("revenue", "discount_amount"))).alias("net_revenue"),
                 F.avg("rating").alias("avg_rating"),
                 F.min("synced_at").alias("first_sync"),
                 F.max("synced_at").alias("last_sync")))


def heavy_hitter_users(details: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Users holding at least ``min_share`` of all charge rows, with exact counts."""
    total = details.count()
    return heavy_keys(details, "user_id", min_share, total=total).select(
        "user_id", F.col("rows").alias("est_rows"), "share")


# Duplicates and batches -------------------------------------------------------------

def dedup_raw_rows(details: DataFrame) -> DataFrame:
    """One row per distinct charge row (all columns, NULLs equal), with its number of copies.

    A grouped count: map-side partial counts collapse a group of copies to one
    row per task before the shuffle, however large the group.
    """
    return details.groupBy(*details.columns).agg(F.count(F.lit(1)).alias("copies"))


def union_daily_batches(details: DataFrame, day1: str, day2: str) -> DataFrame:
    """Charge rows copied on ``day1`` followed by those copied on ``day2``, duplicates kept."""
    return rows_synced_on(details, day1).unionByName(rows_synced_on(details, day2))


def missing_batches(tables: dict[str, DataFrame]) -> DataFrame:
    """(two-hour batch, table) pairs where the table lacks a batch other tables have."""
    names = list(tables)
    present = reduce(DataFrame.unionByName, [
        df.select((F.floor(load_epoch(df, name) / 7200) * 7200).alias("batch"))
        .where(F.col("batch").isNotNull()).distinct().withColumn("table_name", F.lit(name))
        for name, df in tables.items()])
    per_batch = present.groupBy("batch").agg(F.count(F.lit(1)).cast("int").alias("present_in"))
    expected = per_batch.withColumn("table_name", F.explode(F.array(*[F.lit(n) for n in names])))
    return (expected.join(present, ["batch", "table_name"], "left_anti")
            .select(F.timestamp_seconds("batch").alias("batch_start"), "table_name", "present_in"))


def late_rows_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows copied a day or more after the first 03:00 UTC copy following their load."""
    parts = []
    for name, df in tables.items():
        e = load_epoch(df, name)
        parts.append(df.select(F.lit(name).alias("table_name"), e.alias("_load"),
                               F.unix_seconds("synced_at").alias("_sync")))
    rows = reduce(DataFrame.unionByName, parts).where(F.col("_load").isNotNull())
    copy_at = F.floor(F.col("_load") / DAY) * DAY + 3 * 3600
    expected = F.when(copy_at > F.col("_load"), copy_at).otherwise(copy_at + DAY)
    rows = rows.withColumn("_expected", expected)
    late = F.col("_sync") >= F.col("_expected") + DAY
    return (rows.groupBy("table_name",
                         F.date_from_unix_date(F.floor(F.col("_load") / DAY).cast("int")).alias("load_day"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(late).alias("late_rows"),
                 F.max(F.when(late, F.floor((F.col("_sync") - F.col("_expected")) / DAY))).cast("int")
                 .alias("max_delay_days")))


def source_freshness(tables: dict[str, DataFrame], now: str) -> DataFrame:
    """Newest load and copy time per table and hours since the last copy at ``now`` (UTC)."""
    now_ts = F.to_timestamp(F.lit(now.replace("T", " ").rstrip("Z") + "Z"), "yyyy-MM-dd HH:mm:ssX")
    parts = []
    for name, df in tables.items():
        if "dt_current_timestamp" in df.columns:
            newest_load = F.max(F.timestamp_seconds(load_epoch(df, name)))
        else:
            newest_load = F.lit(None).cast("timestamp")
        parts.append(df.agg(newest_load.alias("newest_load"), F.max("synced_at").alias("newest_sync"))
                     .select(F.lit(name).alias("table_name"), "newest_load", "newest_sync"))
    lag = F.floor((F.unix_micros(now_ts) - F.unix_micros("newest_sync")) / F.lit(3_600_000_000)).cast("long")
    return (reduce(DataFrame.unionByName, parts)
            .withColumn("lag_hours", lag)
            .withColumn("stale", F.col("lag_hours") > 24))


# Identity and links ----------------------------------------------------------------

def first_card_and_subscription(credit_card: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Each user's first card id and first subscription id (earliest load text, then lowest id)."""
    order = [F.col("dt_current_timestamp").isNull(), F.col("dt_current_timestamp"), F.col("id")]
    cards = lookup_first(credit_card, "user_id", "id", order, "credit_card_id")
    subs = lookup_first(subscriptions, "user_id", "id", order, "subscription_id")
    return cards.join(subs, "user_id", "full").select("user_id", "credit_card_id", "subscription_id")


def stored_user_links(app_user: DataFrame) -> DataFrame:
    """Distinct (user_id, credit_card_id, subscription_id) as stored on profiles."""
    return (app_user.where(F.col("user_id").isNotNull())
            .select("user_id", "credit_card_id", "subscription_id").distinct())


def stripe_expiry_mismatch(stripe: DataFrame, credit_card: DataFrame) -> DataFrame:
    """Tokens with no card of the same user and number, or none with the same expiry."""
    year, month = split_expiry("credit_card_expiry_date")
    cards = credit_card.where(F.col("user_id").isNotNull()).select(
        F.col("user_id").alias("_u"), F.col("credit_card_number").alias("_n"),
        year.alias("_y"), month.alias("_m"))
    card_keys = cards.select("_u", "_n").distinct()
    card_expiry = cards.distinct()
    on_card = (F.col("user_id") == F.col("_u")) & (F.col("valid_card") == F.col("_n"))
    no_card = stripe.join(card_keys, on_card, "left_anti").withColumn("reason", F.lit("no_card"))
    with_card = stripe.join(card_keys, on_card, "left_semi")
    same_expiry = on_card & (F.col("year") == F.col("_y")) & (F.col("month") == F.col("_m"))
    mismatch = (with_card.join(card_expiry, same_expiry, "left_anti")
                .withColumn("reason", F.lit("expiry_mismatch")))
    return no_card.unionByName(mismatch).select(
        F.col("id").alias("stripe_id"), "user_id", "reason")


def fact_fanout_audit(details: DataFrame, subscriptions: DataFrame, credit_card: DataFrame,
                      stripe: DataFrame, bank: DataFrame) -> DataFrame:
    """Charges that became more than one fact row, with the per-table match counts."""
    tagged = reduce(DataFrame.unionByName, [
        df.where(F.col("user_id").isNotNull()).select("user_id", F.lit(tag).alias("_t"))
        for tag, df in (("s", subscriptions), ("c", credit_card), ("t", stripe), ("b", bank))])
    counts = tagged.groupBy("user_id").agg(
        F.count_if(F.col("_t") == "s").alias("n_subscription"),
        F.count_if(F.col("_t") == "c").alias("n_card"),
        F.count_if(F.col("_t") == "t").alias("n_stripe"),
        F.count_if(F.col("_t") == "b").alias("n_bank"))
    product = reduce(lambda a, b: a * b, [F.greatest(F.col(c), F.lit(1)) for c in
                                          ("n_subscription", "n_card", "n_stripe", "n_bank")])
    fanned = counts.withColumn("fact_rows", product.cast("long")).where(F.col("fact_rows") > 1)
    charges = details.select(F.col("id").alias("transaction_id"), "user_id")
    return salted_join(charges, fanned, "user_id", "inner").select(
        "transaction_id", "user_id", "n_subscription", "n_card", "n_stripe", "n_bank", "fact_rows")


def latest_subscription_plan(subscriptions: DataFrame) -> DataFrame:
    """Plan of each user's newest subscriptions row (load text order, NULLs last; then greater id)."""
    newest = latest_per_key(subscriptions.where(F.col("user_id").isNotNull()), ["user_id"],
                            [F.desc_nulls_last("dt_current_timestamp"), F.desc_nulls_last("id")])
    return newest.select("user_id", "plan")


def negative_net_revenue_charges(details: DataFrame, subscriptions: DataFrame) -> DataFrame:
    net = net_revenue("revenue", "discount_amount")
    negative = details.where(F.col("revenue").isNotNull() & F.col("discount_amount").isNotNull()
                             & (net < 0)).select(
        F.col("id").alias("transaction_id"), "user_id", "revenue", "discount_amount",
        net.alias("net_revenue"))
    return salted_join(negative, latest_subscription_plan(subscriptions), "user_id", "left").select(
        "transaction_id", "user_id", "revenue", "discount_amount", "net_revenue", "plan")


def orphan_charges(details: DataFrame, app_user: DataFrame) -> DataFrame:
    """Per copy day, charges whose user has no profile (or no user_id) and their net revenue."""
    profiles = (app_user.where(F.col("user_id").isNotNull()).select("user_id").distinct()
                .withColumn("_has_profile", F.lit(True)))
    marked = salted_join(details, profiles, "user_id", "left")
    orphans = marked.where(F.col("_has_profile").isNull())
    both = F.col("revenue").isNotNull() & F.col("discount_amount").isNotNull()
    return (orphans.groupBy(utc_date("synced_at").alias("sync_day"))
            .agg(F.count(F.lit(1)).alias("orphan_rows"),
                 F.count_distinct("user_id").alias("orphan_users"),
                 F.coalesce(cent_sum(F.when(both, net_revenue("revenue", "discount_amount"))),
                            F.lit(0.0)).alias("orphan_net_revenue")))


def address_collisions(dim_address_df: DataFrame) -> DataFrame:
    """Address keys (location parts) shared by two or more users."""
    keys = ["city", "street_name", "zip_code", "lat", "long"]
    return (dim_address_df.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("users"),
                 F.count_distinct("street_address").alias("distinct_street_addresses"))
            .where(F.col("users") >= 2))


def expired_card_active_users(subscriptions: DataFrame, credit_card: DataFrame, as_of: str) -> DataFrame:
    """Users with an 'Active' subscription whose every parsable card expired before ``as_of``."""
    expiry = F.to_date(F.try_to_timestamp(F.col("credit_card_expiry_date"), F.lit("yyyy-MM-dd")))
    cards = (credit_card.where(F.col("user_id").isNotNull())
             .select("user_id", expiry.alias("_expiry")).where(F.col("_expiry").isNotNull()))
    per_user = cards.groupBy("user_id").agg(
        F.max("_expiry").alias("latest_expiry"),
        F.count(F.lit(1)).alias("cards"),
        F.bool_and(F.last_day("_expiry") < F.to_date(F.lit(as_of))).alias("_all_expired"))
    active = subscriptions.where(F.col("status") == "Active").select("user_id").distinct()
    return (per_user.where("_all_expired").join(active, "user_id", "left_semi")
            .select("user_id", "latest_expiry", "cards"))


def signup_cohorts(app_user: DataFrame, subscriptions: DataFrame, details: DataFrame) -> DataFrame:
    """Per month of a user's first profile load: users, cancellations, charges, net revenue."""
    first = (app_user.where(F.col("user_id").isNotNull() & F.col("dt_current_timestamp").isNotNull())
             .groupBy("user_id").agg(F.min("dt_current_timestamp").alias("_first")))
    cohort = first.select("user_id", F.trunc(F.to_date(epoch_to_timestamp("_first")), "month")
                          .alias("cohort_month"))
    cancelled = (subscriptions.where(F.col("status") == "Cancelled").select("user_id").distinct()
                 .withColumn("_cancelled", F.lit(1)))
    both = F.col("revenue").isNotNull() & F.col("discount_amount").isNotNull()
    charges = details.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("_charges"),
        F.sum(F.when(both, F.round(net_revenue("revenue", "discount_amount"), 2).cast("decimal(18,2)")))
        .alias("_net"))
    joined = cohort.join(cancelled, "user_id", "left").join(charges, "user_id", "left")
    return joined.groupBy("cohort_month").agg(
        F.count(F.lit(1)).alias("users"),
        F.count("_cancelled").alias("cancelled_users"),
        F.coalesce(F.sum("_charges"), F.lit(0)).cast("long").alias("charges"),
        F.coalesce(F.sum("_net").cast("decimal(38,2)").cast("double"), F.lit(0.0)).alias("net_revenue"))


def user_profile_history(app_user: DataFrame) -> DataFrame:
    """Every distinct profile version with its validity interval (a type-2 history).

    Versions are numbered per user by load time, then id, with
    :func:`sequence_within_groups`, so a user with a very long history is
    numbered across several tasks.
    """
    versions = (app_user.where(F.col("user_id").isNotNull() & F.col("dt_current_timestamp").isNotNull())
                .distinct()
                .select("user_id", "dt_current_timestamp", "id", "email", "city", "street_address", "zip_code",
                        epoch_to_timestamp("dt_current_timestamp").alias("valid_from")))
    numbered = sequence_within_groups(versions, "user_id", ["dt_current_timestamp", "id"], "valid_from",
                                      "version", "valid_to")
    return numbered.select(
        "user_id", F.col("version").cast("int").alias("version"), "id", "email", "city", "street_address",
        "zip_code", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"))


def sample_charges_by_plan(details: DataFrame, subscriptions: DataFrame, fraction: float = 0.01,
                           seed: int = 42) -> DataFrame:
    """Each charge kept independently with probability ``fraction``, with its user's newest plan.

    ``details`` must be a file scan: each row is drawn by a hash of the seed,
    its file and its position there, so the same files give the same sample
    however they are split into tasks. Only the sample is joined. With one
    fraction for every plan, sampling each plan's stratum separately is the
    same draw.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index"), F.lit(1_000_000))
    sample = details.where(draw < fraction * 1_000_000)
    return salted_join(sample, latest_subscription_plan(subscriptions), "user_id", "left").select(
        *details.columns, "plan")


def plan_transitions(subscriptions: DataFrame) -> DataFrame:
    """How users move between plans: counts of consecutive (from_plan, to_plan) pairs.

    Each user's subscriptions rows are ordered by load text (NULLs last),
    then id; every row and the next one of the same user form a pair, plan
    values compared exactly (a renewal on the same plan is a pair too).
    Ordering uses :func:`sequence_within_groups`, so one user with a very long
    history does not sit in one task.
    """
    rows = subscriptions.where(F.col("user_id").isNotNull()).select(
        "user_id", F.col("dt_current_timestamp").isNull().alias("_undated"), "dt_current_timestamp", "id",
        F.struct(F.col("plan").alias("p")).alias("_plan"))
    ordered = sequence_within_groups(rows, "user_id", ["_undated", "dt_current_timestamp", "id"], "_plan",
                                     "_seq", "_next")
    pairs = ordered.where(F.col("_next").isNotNull()).select(
        F.col("_plan.p").alias("from_plan"), F.col("_next.p").alias("to_plan"), "user_id")
    return pairs.groupBy("from_plan", "to_plan").agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct("user_id").alias("users"))


def charges_by_sync_day(details: DataFrame) -> DataFrame:
    """Per UTC copy day: charge rows, distinct users, exact revenue, discount and net revenue."""
    both = F.col("revenue").isNotNull() & F.col("discount_amount").isNotNull()
    return (details.groupBy(utc_date("synced_at").alias("sync_day"))
            .agg(F.count(F.lit(1)).alias("charges"),
                 F.count_distinct("user_id").alias("users"),
                 cent_sum("revenue").alias("revenue"),
                 cent_sum("discount_amount").alias("discount"),
                 cent_sum(F.when(both, net_revenue("revenue", "discount_amount"))).alias("net_revenue")))
