"""Declared schemas of the raw tables and the accepted-value lists.

Raw tables are read with these schemas, never inferred, so a file that does not
fit fails the read instead of silently changing a column's type. Every column
is nullable: the operational source enforces nothing.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, D, TS = T.StringType(), T.LongType(), T.DoubleType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


BANK = _schema(
    ("id", L), ("account_number", S), ("iban", S), ("bank_name", S), ("routing_number", S),
    ("swift_bic", S), ("user_id", S), ("dt_current_timestamp", S), ("synced_at", TS),
)

CREDIT_CARD = _schema(
    ("id", L), ("credit_card_number", S), ("credit_card_expiry_date", S), ("credit_card_type", S),
    ("user_id", S), ("dt_current_timestamp", S), ("synced_at", TS),
)

STRIPE = _schema(
    ("id", L), ("valid_card", S), ("token", S), ("month", S), ("year", S), ("ccv", S),
    ("ccv_amex", S), ("user_id", S), ("dt_current_timestamp", S), ("synced_at", TS),
)

SUBSCRIPTIONS = _schema(
    ("id", L), ("plan", S), ("status", S), ("payment_method", S), ("subscription_term", S),
    ("payment_term", S), ("user_id", S), ("dt_current_timestamp", S), ("synced_at", TS),
)

SUBSCRIPTION_DETAILS = _schema(
    ("id", L), ("user_id", S), ("revenue", D), ("quantity", L), ("discount_amount", D),
    ("rating", L), ("synced_at", TS),
)

# In app_user the load time is epoch seconds, unlike the other tables.
APP_USER = _schema(
    ("id", L), ("user_id", S), ("password", S), ("first_name", S), ("last_name", S),
    ("username", S), ("email", S), ("avatar", S), ("gender", S), ("phone_number", S),
    ("social_insurance_number", S), ("date_of_birth", S), ("role", S), ("city", S),
    ("street_name", S), ("street_address", S), ("zip_code", S), ("state", S), ("country", S),
    ("lat", D), ("lng", D), ("credit_card_id", L), ("subscription_id", L),
    ("dt_current_timestamp", L), ("synced_at", TS),
)

# The charges again, from the billing system, which keeps their time.
CHARGE_LOG = _schema(
    ("id", L), ("user_id", S), ("revenue", D), ("discount_amount", D), ("charged_at", TS), ("synced_at", TS),
)

RAW_SCHEMAS: dict[str, T.StructType] = {
    "bank": BANK,
    "credit_card": CREDIT_CARD,
    "stripe": STRIPE,
    "subscriptions": SUBSCRIPTIONS,
    "subscription_details": SUBSCRIPTION_DETAILS,
    "app_user": APP_USER,
    "charge_log": CHARGE_LOG,
}

# The six operational tables that the warehouse is built from.
RAW_TABLES = ("bank", "credit_card", "stripe", "subscriptions", "subscription_details", "app_user")

# Tables whose dt_current_timestamp is "yyyy-MM-dd HH:mm:ss" text (UTC).
TEXT_LOAD_TIME_TABLES = ("bank", "credit_card", "stripe", "subscriptions")

# Accepted values of the categorical columns, as declared by the warehouse's
# data checks. Comparison is exact (case and blanks matter).
ACCEPTED_VALUES: dict[tuple[str, str], tuple[str, ...]] = {
    ("subscriptions", "plan"): ("Standard", "Basic", "Platinum", "Gold", "Bronze"),
    ("subscriptions", "status"): ("Active", "Idle", "Blocked", "Cancelled"),
    ("subscriptions", "payment_method"): (
        "Google Pay", "Credit Card", "Paypal", "Bitcoins", "Money Transfer", "Alipay"),
    ("subscriptions", "subscription_term"): (
        "Weekly", "Monthly", "Yearly", "Lifetime", "Quinquennal"),
    ("subscriptions", "payment_term"): (
        "Full Subscription", "Monthly Payment", "Payment in Advance", "Pay per Use"),
    ("credit_card", "credit_card_type"): ("visa", "mastercard", "discover", "diners_club", "laser"),
    ("stripe", "token"): ("tok_visa", "tok_mastercard", "tok_discover"),
    ("app_user", "gender"): ("Male", "Female", "Other"),
}

SUBSCRIPTION_ATTRIBUTES = ("plan", "status", "payment_method", "subscription_term", "payment_term")
