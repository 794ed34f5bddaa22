"""Staging models: renamed, typed projections of the six raw tables.

Only ``stg_user`` changes the row set (newest profile version per user); the
others keep every raw row, repeated rows and repeated ids included, so that
data problems stay visible to the checks instead of being hidden here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subscription_warehouse.functions import epoch_to_timestamp, strict_long
from subscription_warehouse.operators import latest_per_key

USER_IDENTITY_COLUMNS = (
    "user_id", "password", "first_name", "last_name", "username", "email", "avatar", "gender",
    "phone_number", "social_insurance_number", "date_of_birth", "role",
)
USER_ADDRESS_COLUMNS = ("city", "street_name", "street_address")


def stg_bank(bank: DataFrame) -> DataFrame:
    """Bank accounts: id renamed, account and routing numbers as 64-bit integers."""
    return bank.select(
        F.col("id").cast("long").alias("bank_id"),
        "user_id",
        strict_long("account_number", "account_number").alias("account_number"),
        "iban",
        "bank_name",
        strict_long("routing_number", "routing_number").alias("routing_number"),
        "swift_bic",
    )


def stg_credit_card(credit_card: DataFrame) -> DataFrame:
    """Cards: id renamed; the expiry stays text."""
    return credit_card.select(
        F.col("id").cast("long").alias("credit_card_id"),
        "user_id", "credit_card_number", "credit_card_expiry_date", "credit_card_type",
    )


def stg_stripe(stripe: DataFrame) -> DataFrame:
    """Payment tokens: id renamed, security codes as integers, card copy dropped."""
    return stripe.select(
        F.col("id").cast("long").alias("stripe_id"),
        "user_id", "token",
        strict_long("ccv", "ccv").alias("ccv"),
        strict_long("ccv_amex", "ccv_amex").alias("ccv_amex"),
    )


def stg_subscription(subscriptions: DataFrame) -> DataFrame:
    """Subscriptions: id renamed; categorical attributes exactly as delivered."""
    return subscriptions.select(
        F.col("id").cast("long").alias("subscription_id"),
        "user_id", "plan", "status", "payment_method", "subscription_term", "payment_term",
    )


def stg_subscription_details(details: DataFrame, *carried: str) -> DataFrame:
    """Charges: id renamed, money as double, counts as long; nothing clipped.

    ``carried`` names further columns to keep.
    """
    return details.select(
        F.col("id").cast("long").alias("subscription_details_id"),
        "user_id",
        F.col("revenue").cast("double").alias("revenue"),
        F.col("quantity").cast("long").alias("quantity"),
        F.col("discount_amount").cast("double").alias("discount_amount"),
        F.col("rating").cast("long").alias("rating"),
        *carried,
    )


def profile_order(columns) -> list:
    """Ranking of profile versions, newest first; load times compare as numbers even when text.

    The id, the copy time and then the profile's own values break ties, as far
    as the input has these columns.
    """
    order = [strict_long("dt_current_timestamp", "dt_current_timestamp").desc_nulls_last()]
    ties = ("id", "synced_at", *USER_IDENTITY_COLUMNS, *USER_ADDRESS_COLUMNS)
    order += [F.desc_nulls_last(c) for c in ties if c in columns]
    if "zip_code" in columns:
        order.append(strict_long("zip_code", "zip_code").desc_nulls_last())
    return order + [F.desc_nulls_last(c) for c in ("state", "country", "lat", "lng") if c in columns]


def newest_profile_versions(app_user: DataFrame) -> DataFrame:
    """The newest app_user row per user_id: greatest load time (NULLs oldest), then greatest id.

    Versions equal in both should be identical copies; where a re-delivery
    differs anyway, the later copy and then the greater values win, so the pick
    is repeatable.
    """
    return latest_per_key(app_user, ["user_id"], profile_order(app_user.columns))


def stage_user_columns(profiles: DataFrame) -> DataFrame:
    """Typed user columns: zip as integer, lng renamed long, epoch load time as timestamp."""
    return profiles.select(
        *USER_IDENTITY_COLUMNS,
        *USER_ADDRESS_COLUMNS,
        strict_long("zip_code", "zip_code").alias("zip_code"),
        "state", "country",
        F.col("lat").cast("double").alias("lat"),
        F.col("lng").cast("double").alias("long"),
        epoch_to_timestamp("dt_current_timestamp").alias("dt_timestamp"),
    )


def stg_user(app_user: DataFrame) -> DataFrame:
    """Users: the newest profile version of each user_id, typed."""
    return stage_user_columns(newest_profile_versions(app_user))


def build_staging(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """All six staging models from the raw tables, keyed by model name."""
    return {
        "stg_bank": stg_bank(raw["bank"]),
        "stg_credit_card": stg_credit_card(raw["credit_card"]),
        "stg_stripe": stg_stripe(raw["stripe"]),
        "stg_subscription": stg_subscription(raw["subscriptions"]),
        "stg_subscription_details": stg_subscription_details(raw["subscription_details"]),
        "stg_user": stg_user(raw["app_user"]),
    }
