"""Copies of the raw tables for other uses: without personal data, or with repaired values.

The copies keep every row, all columns and their types, so every job can read
them in place of the raw tables.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from subscription_warehouse.schemas import ACCEPTED_VALUES, RAW_SCHEMAS
from subscription_warehouse.sources import read_raw
from subscription_warehouse.sources.tables import replace_tables

# Columns that link rows, replaced by keyed digests, and columns that only describe a person, emptied.
LINKING_COLUMNS = ("user_id", "iban", "credit_card_number", "valid_card")
PERSONAL_COLUMNS = (
    "account_number", "routing_number", "swift_bic", "ccv", "ccv_amex", "password", "first_name", "last_name",
    "username", "email", "avatar", "phone_number", "social_insurance_number", "date_of_birth", "street_name",
    "street_address", "lat", "lng",
)
NUMBER_COLUMNS = {"bank": "iban", "credit_card": "credit_card_number", "stripe": "valid_card"}


def save_copies(copies: dict[str, DataFrame], location: str) -> dict[str, DataFrame]:
    """Write tables as ``<location>/<table>.parquet``, the layout of a raw location."""
    saved = replace_tables({f"{name}.parquet": df for name, df in copies.items()}, location)
    return {name: saved[f"{name}.parquet"] for name in copies}


def keyed_digest(text: Column | str, secret: str) -> Column:
    """HMAC-SHA256 of a text as 64 hex digits; NULL stays NULL.

    Equal texts have equal digests, and nobody without the secret can compute them. Spark
    sees only the two padded keys of the HMAC, never the secret as text; like
    the secret, query plans that show them should not be published.
    """
    key = secret.encode()
    if len(key) > 64:
        key = hashlib.sha256(key).digest()
    inner, outer = (F.lit(bytearray(b ^ pad for b in key.ljust(64, b"\0"))) for pad in (0x36, 0x5C))
    digest = F.sha2(F.concat(inner, F.encode(text, "UTF-8")), 256)
    return F.sha2(F.concat(outer, F.unhex(digest)), 256)


def pseudonymise(df: DataFrame, secret: str) -> DataFrame:
    """A raw table with linking columns replaced and personal columns emptied."""
    return df.select([
        keyed_digest(f.name, secret).alias(f.name) if f.name in LINKING_COLUMNS
        else F.lit(None).cast(f.dataType).alias(f.name) if f.name in PERSONAL_COLUMNS
        else F.col(f.name) for f in df.schema.fields])


def pseudonymise_raw_tables(spark: SparkSession, raw_location: str, location: str, secret: str) -> DataFrame:
    """Write copies of all seven raw tables without personal data.

    Reports and groups of linked accounts come out the same on the copies. Returns
    one row per copied row: table_name, id, user_id, number (the replaced
    account or card number) and synced_at.
    """
    if not secret:
        raise ValueError("a secret is needed")
    saved = save_copies({t: pseudonymise(read_raw(spark, raw_location, t), secret) for t in RAW_SCHEMAS}, location)
    return reduce(DataFrame.unionByName, [
        df.select(F.lit(t).alias("table_name"), "id", "user_id",
                  F.col(NUMBER_COLUMNS[t]).alias("number") if t in NUMBER_COLUMNS else F.lit(None).cast("string").alias("number"),
                  "synced_at")
        for t, df in saved.items()])


def repaired_value(column: str, accepted: tuple[str, ...]) -> Column:
    """The accepted value that a misspelt one stands for; NULL if there is none or more than one.

    Case and white space at both ends do not count. Beyond that, one character
    may be added, missing or different.
    """
    text = F.lower(F.regexp_replace(column, r"(?U)^\s+|\s+$", ""))
    values = F.array(*[F.lit(v) for v in accepted])
    same = F.filter(values, lambda v: F.lower(v) == text)
    close = F.filter(values, lambda v: F.levenshtein(F.lower(v), text, 1) == 1)
    return F.when(F.size(same) > 0, F.get(same, F.lit(0))).when(F.size(close) == 1, F.get(close, F.lit(0)))


def repair_raw_values(spark: SparkSession, raw_location: str, location: str) -> DataFrame:
    """Write copies of the tables with categorical columns, misspelt values repaired.

    Values without a clear accepted counterpart stay. Returns one row per
    distinct value that is not accepted as it stands: table_name, column_name,
    value, repaired (NULL if it stays) and occurrences.
    """
    columns: dict[str, dict[str, tuple[str, ...]]] = {}
    for (table, column), accepted in ACCEPTED_VALUES.items():
        columns.setdefault(table, {})[column] = accepted
    copies, reports = {}, []
    for table, lists in columns.items():
        raw = read_raw(spark, raw_location, table)
        copies[table] = raw.withColumns({
            c: F.when(F.col(c).isin(*accepted), F.col(c)).otherwise(F.coalesce(repaired_value(c, accepted), c))
            for c, accepted in lists.items()})
        # One pass over the table finds the odd values of all its columns.
        odd = F.array_compact(F.array(*[
            F.when(~F.col(c).isin(*accepted), F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")))
            for c, accepted in lists.items()]))
        counts = raw.select(F.inline(odd)).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("occurrences"))
        repaired = F.coalesce(*[F.when(F.col("column_name") == c, repaired_value("value", accepted))
                                for c, accepted in lists.items()])
        reports.append(counts.select(F.lit(table).alias("table_name"), "column_name", "value",
                                     repaired.alias("repaired"), "occurrences"))
    save_copies(copies, location)
    return reduce(DataFrame.unionByName, reports)
