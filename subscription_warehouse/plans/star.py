"""Star schema: seven dimensions and the transaction fact.

The fact is each charge joined by user_id to the user's subscriptions, cards,
payment tokens and bank accounts (every combination; a table with no match
gives one NULL) and to the user's load date.

Plan at scale: all four per-user tables and the user's date are first combined
into one *link table* with one row per user and combination. That table grows
with the number of users, not charges. The charges are then joined to it once,
on user_id, with hot users salted (one account can hold a tenth of all
charges). A chain of five joins on the charge side would instead carry the
widening charge rows through five sort-merge joins and leave skew handling
to the first one only.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subscription_warehouse.functions import (
    calendar_parts,
    double_key_text,
    net_revenue,
    surrogate_key,
    timestamp_key_text,
)
from subscription_warehouse.operators import salted_join
from subscription_warehouse.plans.staging import USER_IDENTITY_COLUMNS

FACT_COLUMNS = (
    "transaction_id", "user_id", "subscription_id", "credit_card_id", "stripe_id", "date_id",
    "quantity", "revenue", "discount_amount", "net_revenue", "rating",
)
PLAN_COLUMNS = ("plan", "status", "payment_method", "subscription_term", "payment_term")


def dim_bank(stg_bank: DataFrame) -> DataFrame:
    return stg_bank.drop("user_id")


def dim_credit_card(stg_credit_card: DataFrame) -> DataFrame:
    return stg_credit_card.drop("user_id")


def dim_stripe(stg_stripe: DataFrame) -> DataFrame:
    return stg_stripe.drop("user_id")


def dim_subscription(stg_subscription: DataFrame) -> DataFrame:
    return stg_subscription.drop("user_id")


def dim_user(stg_user: DataFrame) -> DataFrame:
    """The identity columns of each user's newest profile version."""
    return stg_user.select(*USER_IDENTITY_COLUMNS)


def address_key(city="city", street_name="street_name", zip_code="zip_code", lat="lat", long="long"):
    """Key over the location parts only; street address, state and country do not count."""
    return surrogate_key(
        F.col(city), F.col(street_name), F.col(zip_code).cast("string"),
        double_key_text(lat), double_key_text(long))


def dim_address(stg_user: DataFrame, *carried: Column) -> DataFrame:
    """One address row per staged user (not deduplicated), keyed by its location.

    ``carried`` lists further columns to keep.
    """
    return stg_user.select(
        address_key().alias("address_id"),
        "city", "street_name", "street_address", "zip_code", "state", "country", "lat", "long", *carried,
    )


def date_key(ts: str = "dt_timestamp"):
    """Key of a timestamp: the digest of its text, which needs no boundary as the only part."""
    return F.md5(F.coalesce(timestamp_key_text(ts), F.lit("null;")))


def dim_date(stg_user: DataFrame) -> DataFrame:
    """One row per distinct user load timestamp with calendar parts and key.

    A plain ``distinct`` (partial and final hash aggregate); every other
    column derives from the timestamp, so no window is needed.
    """
    parts = calendar_parts("dt_timestamp")
    return (stg_user.select("dt_timestamp").distinct()
            .select(date_key().alias("date_id"),
                    *[parts[name].cast("int").alias(name) for name in
                      ("hour", "day_of_month", "day_of_week", "week", "month", "quarter", "year")],
                    "dt_timestamp"))


def user_links(stg_subscription: DataFrame, stg_credit_card: DataFrame, stg_stripe: DataFrame,
               stg_bank: DataFrame, stg_user: DataFrame, subscribed_only: bool = False) -> DataFrame:
    """Per user, every combination of subscription, card, token and bank row, plus the date key.

    Columns: user_id, subscription_id, credit_card_id, stripe_id, date_id.
    A table without rows for the user contributes one NULL; bank rows add
    no column but multiply combinations. All joins are on user_id, so the
    first shuffle's partitioning is reused by the rest. With
    ``subscribed_only`` only combinations with a subscription row are built
    (all a join to the subscription dimension can keep), starting from the
    subscription rows instead of the distinct users of all five tables.
    """
    def keyed(df: DataFrame, *cols: str) -> DataFrame:
        return df.where(F.col("user_id").isNotNull()).select("user_id", *cols)

    subs = keyed(stg_subscription, "subscription_id")
    cards = keyed(stg_credit_card, "credit_card_id")
    tokens = keyed(stg_stripe, "stripe_id")
    banks = keyed(stg_bank)
    dates = keyed(stg_user, "dt_timestamp").select(
        "user_id",
        F.when(F.col("dt_timestamp").isNotNull(), date_key()).alias("date_id"))
    if subscribed_only:
        return (subs.join(cards, "user_id", "left").join(tokens, "user_id", "left")
                .join(banks, "user_id", "left").join(dates, "user_id", "left")
                .select("user_id", "subscription_id", "credit_card_id", "stripe_id", "date_id"))
    users = (subs.select("user_id").unionByName(cards.select("user_id"))
             .unionByName(tokens.select("user_id")).unionByName(banks).distinct())
    combos = (users.join(subs, "user_id", "left").join(cards, "user_id", "left")
              .join(tokens, "user_id", "left").join(banks, "user_id", "left"))
    # Users with only a profile still get a link row (their charges keep the date key).
    return (combos.join(dates, "user_id", "full")
            .select("user_id", "subscription_id", "credit_card_id", "stripe_id", "date_id"))


def user_links_with_plan(links: DataFrame, dim_subscription_df: DataFrame) -> DataFrame:
    """Link rows inner-joined to the subscription dimension on subscription_id.

    Rows without a subscription drop; a subscription id held by k rows gives
    k copies. Still one small row set per user, so the join is cheap. Each
    row stands for one fact row per charge (``weight`` 1).
    """
    return links.join(dim_subscription_df, "subscription_id", "inner").select(
        "user_id", "subscription_id", "credit_card_id", "stripe_id", "date_id", *PLAN_COLUMNS,
        F.lit(1).cast("long").alias("weight"))


def link_weights(stg_credit_card: DataFrame, stg_stripe: DataFrame, stg_bank: DataFrame) -> DataFrame:
    """Per user: how many card x token x bank combinations each subscription row is paired with.

    The product over the three tables of max(1, rows of the user). One union
    and one grouped count replace three row-multiplying joins.
    """
    tagged = reduce(DataFrame.unionByName, [
        df.where(F.col("user_id").isNotNull()).select("user_id", F.lit(tag).alias("_t"))
        for tag, df in (("c", stg_credit_card), ("t", stg_stripe), ("b", stg_bank))])
    counts = tagged.groupBy("user_id").agg(*[F.count_if(F.col("_t") == t).alias(f"_n{t}") for t in "ctb"])
    weight = reduce(lambda a, b: a * b, [F.greatest(F.col(f"_n{t}"), F.lit(1)) for t in "ctb"])
    return counts.select("user_id", weight.cast("long").alias("weight"))


def weighted_plan_links(stg_subscription: DataFrame, dim_subscription_df: DataFrame, weights: DataFrame,
                        stg_user: DataFrame | None = None) -> DataFrame:
    """Per-plan reporting rows: one row per (user's subscription row, matching dimension row).

    ``weight`` says how many fact rows per charge the row stands for, so
    ``sum(x * weight)`` over these rows equals ``sum(x)`` over the joined
    fact. With ``stg_user`` the user's date key is attached as well.
    """
    subs = stg_subscription.where(F.col("user_id").isNotNull()).select("user_id", "subscription_id")
    rows = (subs.join(dim_subscription_df, "subscription_id", "inner")
            .join(weights, "user_id", "left")
            .withColumn("weight", F.coalesce(F.col("weight"), F.lit(1).cast("long"))))
    cols = ["user_id", "subscription_id", *PLAN_COLUMNS, "weight"]
    if stg_user is not None:
        dates = stg_user.where(F.col("user_id").isNotNull()).select(
            "user_id", F.when(F.col("dt_timestamp").isNotNull(), date_key()).alias("date_id"))
        rows = rows.join(dates, "user_id", "left")
        cols.insert(2, "date_id")
    return rows.select(*cols)


def _charges(stg_details: DataFrame, *carried: str) -> DataFrame:
    return stg_details.select(
        F.col("subscription_details_id").alias("transaction_id"),
        "user_id", "quantity", "revenue", "discount_amount", "rating", *carried)


def fact_transactions(stg_details: DataFrame, links: DataFrame, *carried: str) -> DataFrame:
    """Each charge joined to its user's link combinations, with net revenue.

    ``carried`` names further columns of the charges to keep.
    """
    joined = salted_join(_charges(stg_details, *carried), links, "user_id", "left")
    return joined.select(
        "transaction_id", "user_id", "subscription_id", "credit_card_id", "stripe_id", "date_id",
        "quantity", "revenue", "discount_amount",
        net_revenue("revenue", "discount_amount").alias("net_revenue"),
        "rating", *carried,
    )


def transactions_with_plan(stg_details: DataFrame, links_with_plan: DataFrame,
                           salt: bool = True) -> DataFrame:
    """Fact rows inner-joined to their subscription's attributes.

    Equal to joining the saved fact to the subscription dimension, but the
    subscription join happens on the small per-user link table, and the
    charges are joined only once.
    """
    charges = _charges(stg_details)
    links_with_plan = links_with_plan.drop("weight")
    joined = salted_join(charges, links_with_plan, "user_id", "inner") if salt else \
        charges.join(links_with_plan, "user_id", "inner")
    return joined.select(
        "transaction_id", "user_id", "subscription_id", "credit_card_id", "stripe_id", "date_id",
        "quantity", "revenue", "discount_amount",
        net_revenue("revenue", "discount_amount").alias("net_revenue"),
        "rating", *PLAN_COLUMNS,
    )


def fact_joined_to_subscription(fact: DataFrame, dim_subscription_df: DataFrame) -> DataFrame:
    """The saved-table form of :func:`transactions_with_plan`: fact inner join dimension."""
    return fact.join(dim_subscription_df, "subscription_id", "inner").select(
        *FACT_COLUMNS, *PLAN_COLUMNS)


def build_star(staging: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The seven dimensions and the fact, keyed by table name."""
    links = user_links(staging["stg_subscription"], staging["stg_credit_card"],
                       staging["stg_stripe"], staging["stg_bank"], staging["stg_user"])
    return {
        "dim_bank": dim_bank(staging["stg_bank"]),
        "dim_credit_card": dim_credit_card(staging["stg_credit_card"]),
        "dim_stripe": dim_stripe(staging["stg_stripe"]),
        "dim_subscription": dim_subscription(staging["stg_subscription"]),
        "dim_user": dim_user(staging["stg_user"]),
        "dim_address": dim_address(staging["stg_user"]),
        "dim_date": dim_date(staging["stg_user"]),
        "fact_transactions": fact_transactions(staging["stg_subscription_details"], links),
    }
