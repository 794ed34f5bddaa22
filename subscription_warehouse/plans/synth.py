"""Synthetic load batches of the six raw tables, generated on executors at any size.

Every random value is a hash of (seed, table, column, row key), so a batch is
the same for a seed whatever the partitioning, and rows are produced from
``spark.range`` without passing through the driver. Ids are unique: bank rows
are numbered from ``offset`` and every child table reuses its parent row's
number, so a generated batch passes the warehouse's data checks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from subscription_warehouse.operators import distinct_user_ids, lookup_first
from subscription_warehouse.schemas import ACCEPTED_VALUES, RAW_SCHEMAS

# Invented bank names, the first most common.
BANK_NAMES = ("Harbor Trust", "Northfield Savings", "Cedar Mutual", "Summit National", "Riverbend Bank",
              "Lakeshore Credit", "Pinecrest Federal", "Granite Union", "Meadow Capital")
# Short invented name parts for profiles.
NAME_PARTS = ("al", "ber", "cor", "dan", "el", "fen", "gar", "hal", "is", "jor", "kel", "lin",
              "mar", "nor", "ol", "per", "quin", "ros", "sel", "tor", "ul", "ver", "wyn", "zel")
CITIES = ("Ashford", "Brookvale", "Carlow", "Dunmore", "Eastwick", "Fairhaven", "Glenrock", "Hillcrest")
ROLES = ("Analyst", "Engineer", "Manager", "Designer", "Consultant", "Technician")
ALPHANUMERIC = "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"


def draw(seed: int, table: str, column: str, key: Column) -> Column:
    """A uniform non-negative 60-bit integer from a hash of (seed, table, column, key)."""
    text = F.concat_ws("|", F.lit(str(seed)), F.lit(table), F.lit(column), key.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("long")


def between(seed, table, column, key, lo: int, hi: int) -> Column:
    return F.lit(lo) + F.pmod(draw(seed, table, column, key), F.lit(hi - lo + 1))


def pick(seed, table, column, key, values) -> Column:
    idx = F.pmod(draw(seed, table, column, key), F.lit(len(values))).cast("int") + 1
    return F.element_at(F.array(*[F.lit(v) for v in values]), idx)


def digits(seed, table, column, key, n: int) -> Column:
    return F.lpad(F.pmod(draw(seed, table, column, key), F.lit(10 ** n)).cast("string"), n, "0")


def _uuid(seed: int, key: Column) -> Column:
    h = F.md5(F.concat_ws("|", F.lit(str(seed)), F.lit("user"), key.cast("string")))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def _stamp(at: str) -> tuple[Column, Column]:
    """Load text and copy time of the batch: ``at`` is 'yyyy-MM-dd HH:mm:ss' UTC."""
    ts = F.to_timestamp(F.lit(at + "Z"), "yyyy-MM-dd HH:mm:ssX")
    return F.lit(at), ts


def synth_bank(spark: SparkSession, n: int, seed: int, at: str, offset: int = 0,
               ids: str = "unique") -> DataFrame:
    """Root table: one account and a new user per row.

    ``ids='unique'`` numbers rows from ``offset``; ``ids='legacy'`` draws each
    id from 1000..9999 as small operational batches did, so ids collide and
    the uniqueness checks have something to find. Child tables reuse the id.
    """
    t, k = "bank", F.col("_row")
    load, synced = _stamp(at)
    row_id = F.col("_row") if ids == "unique" else between(seed, t, "id", F.col("_row"), 1000, 9999)
    if ids not in ("unique", "legacy"):
        raise ValueError("ids must be 'unique' or 'legacy'")
    swift = F.concat(F.lit("SWIFT"), *[
        F.substring(F.lit(ALPHANUMERIC), (F.pmod(draw(seed, t, f"swift{i}", k), F.lit(36)) + 1).cast("int"), 1)
        for i in range(8)])
    df = spark.range(offset, offset + n).withColumnRenamed("id", "_row").select(
        row_id.alias("id"),
        digits(seed, t, "account", k, 10).alias("account_number"),
        F.concat(F.lit("IBAN"), digits(seed, t, "iban1", k, 10), digits(seed, t, "iban2", k, 10)).alias("iban"),
        pick(seed, t, "bank_name", k, BANK_NAMES).alias("bank_name"),
        digits(seed, t, "routing", k, 10).alias("routing_number"),
        swift.alias("swift_bic"),
        _uuid(seed, k).alias("user_id"),
        load.alias("dt_current_timestamp"),
        synced.alias("synced_at"))
    return df.select([F.col(f.name).cast(f.dataType) for f in RAW_SCHEMAS[t].fields])


def synth_credit_card(bank: DataFrame, seed: int, at: str) -> DataFrame:
    t, k = "credit_card", F.col("user_id")
    load, synced = _stamp(at)
    number = F.concat_ws("-", *[between(seed, t, f"g{i}", k, 1000, 9999).cast("string") for i in range(4)])
    expiry = F.format_string("%04d-%02d-01", between(seed, t, "year", k, 2021, 2030).cast("int"),
                             between(seed, t, "month", k, 1, 12).cast("int"))
    return bank.select(
        "id", number.alias("credit_card_number"), expiry.alias("credit_card_expiry_date"),
        pick(seed, t, "type", k, ACCEPTED_VALUES[("credit_card", "credit_card_type")]).alias("credit_card_type"),
        "user_id", load.alias("dt_current_timestamp"), synced.alias("synced_at"))


def synth_stripe(credit_card: DataFrame, seed: int, at: str) -> DataFrame:
    t, k = "stripe", F.col("user_id")
    load, synced = _stamp(at)
    return credit_card.select(
        "id", F.col("credit_card_number").alias("valid_card"),
        pick(seed, t, "token", k, ACCEPTED_VALUES[("stripe", "token")]).alias("token"),
        F.split_part("credit_card_expiry_date", F.lit("-"), F.lit(2)).alias("month"),
        F.split_part("credit_card_expiry_date", F.lit("-"), F.lit(1)).alias("year"),
        between(seed, t, "ccv", k, 100, 999).cast("string").alias("ccv"),
        between(seed, t, "ccv_amex", k, 1000, 9999).cast("string").alias("ccv_amex"),
        "user_id", load.alias("dt_current_timestamp"), synced.alias("synced_at"))


def synth_subscriptions(stripe: DataFrame, seed: int, at: str) -> DataFrame:
    t, k = "subscriptions", F.col("user_id")
    load, synced = _stamp(at)
    attrs = [pick(seed, t, c, k, ACCEPTED_VALUES[("subscriptions", c)]).alias(c)
             for c in ("plan", "status", "payment_method", "subscription_term", "payment_term")]
    return stripe.select("id", *attrs, "user_id", load.alias("dt_current_timestamp"), synced.alias("synced_at"))


def synth_subscription_details(stripe: DataFrame, seed: int, at: str) -> DataFrame:
    t, k = "subscription_details", F.col("user_id")
    _, synced = _stamp(at)
    return stripe.select(
        "id", "user_id",
        (between(seed, t, "revenue", k, 1000, 100000) / 100).alias("revenue"),
        between(seed, t, "quantity", k, 1, 10).alias("quantity"),
        (between(seed, t, "discount", k, 0, 10000) / 100).alias("discount_amount"),
        between(seed, t, "rating", k, 1, 5).alias("rating"),
        synced.alias("synced_at"))


def synth_app_user(credit_card: DataFrame, subscriptions: DataFrame, seed: int, at: str) -> DataFrame:
    """One profile per distinct user of the card and subscription tables, with their first ids."""
    t = "app_user"
    _, synced = _stamp(at)
    users = distinct_user_ids({"credit_card": credit_card, "subscriptions": subscriptions}).select("user_id")
    order = [F.col("dt_current_timestamp"), F.col("id")]
    firsts = (users.join(lookup_first(credit_card, "user_id", "id", order, "credit_card_id"), "user_id", "left")
              .join(lookup_first(subscriptions, "user_id", "id", order, "subscription_id"), "user_id", "left"))
    k = F.col("user_id")
    first = F.initcap(F.concat(pick(seed, t, "f1", k, NAME_PARTS), pick(seed, t, "f2", k, NAME_PARTS)))
    last = F.initcap(F.concat(pick(seed, t, "l1", k, NAME_PARTS), pick(seed, t, "l2", k, NAME_PARTS)))
    username = F.lower(F.concat_ws(".", first, last))
    epoch = F.unix_seconds(synced)
    return firsts.select(
        F.col("credit_card_id").alias("id"), "user_id",
        F.substring(F.md5(F.concat(F.lit(str(seed)), k, F.lit("pw"))), 1, 14).alias("password"),
        first.alias("first_name"), last.alias("last_name"), username.alias("username"),
        F.concat(username, F.lit("@example.net")).alias("email"),
        F.concat(F.lit("https://img.example.org/avatars/"), F.substring(F.md5(k), 1, 24), F.lit(".png"))
        .alias("avatar"),
        pick(seed, t, "gender", k, ACCEPTED_VALUES[("app_user", "gender")]).alias("gender"),
        F.format_string("(555) %03d-%04d", between(seed, t, "p1", k, 100, 999).cast("int"),
                        between(seed, t, "p2", k, 0, 9999).cast("int")).alias("phone_number"),
        F.format_string("%03d-%02d-%04d", between(seed, t, "s1", k, 100, 899).cast("int"),
                        between(seed, t, "s2", k, 10, 99).cast("int"),
                        between(seed, t, "s3", k, 1000, 9999).cast("int")).alias("social_insurance_number"),
        F.date_format(F.date_add(F.lit("1950-01-01").cast("date"),
                                 between(seed, t, "dob", k, 0, 20000).cast("int")), "yyyy-MM-dd")
        .alias("date_of_birth"),
        pick(seed, t, "role", k, ROLES).alias("role"),
        pick(seed, t, "city", k, CITIES).alias("city"),
        F.concat(pick(seed, t, "street", k, NAME_PARTS), F.lit(" Street")).alias("street_name"),
        between(seed, t, "number", k, 1, 9999).cast("string").alias("street_address"),
        digits(seed, t, "zip", k, 5).alias("zip_code"),
        F.lit("State").alias("state"), F.lit("Country").alias("country"),
        ((between(seed, t, "lat", k, 0, 180000000) - 90000000) / 1000000).alias("lat"),
        ((between(seed, t, "lng", k, 0, 360000000) - 180000000) / 1000000).alias("lng"),
        "credit_card_id", "subscription_id",
        epoch.alias("dt_current_timestamp"), synced.alias("synced_at"),
    ).select([F.col(f.name).cast(f.dataType) for f in RAW_SCHEMAS[t].fields])


def synth_batch(spark: SparkSession, n: int, seed: int, at: str, offset: int = 0,
                ids: str = "unique") -> dict[str, DataFrame]:
    """A load batch of the six raw tables for ``n`` new users, repeatable for ``seed``."""
    bank = synth_bank(spark, n, seed, at, offset, ids)
    card = synth_credit_card(bank, seed, at)
    stripe = synth_stripe(card, seed, at)
    subs = synth_subscriptions(stripe, seed, at)
    return {
        "bank": bank,
        "credit_card": card.select([F.col(f.name).cast(f.dataType) for f in RAW_SCHEMAS["credit_card"].fields]),
        "stripe": stripe.select([F.col(f.name).cast(f.dataType) for f in RAW_SCHEMAS["stripe"].fields]),
        "subscriptions": subs.select([F.col(f.name).cast(f.dataType) for f in RAW_SCHEMAS["subscriptions"].fields]),
        "subscription_details": synth_subscription_details(stripe, seed, at).select(
            [F.col(f.name).cast(f.dataType) for f in RAW_SCHEMAS["subscription_details"].fields]),
        "app_user": synth_app_user(card, subs, seed, at),
    }
