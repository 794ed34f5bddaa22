"""Loading jobs: replication, daily batch appends, profile upserts, incremental fact refresh.

The profile table and the incremental fact keep one partition per arrival day,
with the rows that the day brought or changed. A run writes only the days that
arrived since the last one, then notes how far it got; saved days are neither
read nor rewritten, and a run that broke off is simply repeated. Reading a table
picks what is current.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, timedelta
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subscription_warehouse.functions import epoch_to_timestamp, net_revenue, strict_long, utc_date
from subscription_warehouse.operators import latest_per_key, salted_join
from subscription_warehouse.plans import staging, star
from subscription_warehouse.schemas import RAW_TABLES
from subscription_warehouse.sources import read_raw
from subscription_warehouse.sources.tables import append_table, table_path

ARRIVED = "arrived"


# Replication and daily batches ------------------------------------------------------------

def replicate_raw_tables(spark: SparkSession, source_location: str, dest_location: str) -> DataFrame:
    """Copy each operational table to the raw layer, replacing the earlier copy whole.

    Sources are read in parallel splits with the declared schema (all columns
    nullable); each destination becomes an exact bag copy. Returns
    (table_name, rows_copied), counted on the destination.
    """
    counts = []
    for table in RAW_TABLES:
        dest = f"{str(dest_location).rstrip('/')}/{table}.parquet"
        read_raw(spark, source_location, table).write.mode("overwrite").parquet(dest)
        counts.append((table, read_raw(spark, dest_location, table).count()))
    return spark.createDataFrame(counts, "table_name string, rows_copied long")


def replicate_jdbc_table(spark: SparkSession, url: str, table: str, dest: str, partition_column: str,
                         lower_bound: int, upper_bound: int, num_partitions: int,
                         properties: dict | None = None) -> DataFrame:
    """Copy one table of an operational database over JDBC, in ``num_partitions`` parallel slices.

    Each slice is a range of ``partition_column``; the destination Parquet
    folder is replaced whole. Returns the copied table.
    """
    df = spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                         upperBound=upper_bound, numPartitions=num_partitions,
                         properties=properties or {})
    df.write.mode("overwrite").parquet(dest)
    return spark.read.parquet(dest)


def synced_between(df: DataFrame, start: str, end: str) -> DataFrame:
    """Rows whose synced_at is in [start, end) of UTC days, as TIMESTAMP bounds the scan can use."""
    lo = F.to_timestamp(F.lit(f"{start} 00:00:00Z"), "yyyy-MM-dd HH:mm:ssX")
    hi = F.to_timestamp(F.lit(f"{end} 00:00:00Z"), "yyyy-MM-dd HH:mm:ssX")
    return df.where((F.col("synced_at") >= lo) & (F.col("synced_at") < hi))


def _next_day(day: str) -> str:
    return (date.fromisoformat(day) + timedelta(days=1)).isoformat()


def load_batch_append(spark: SparkSession, raw_location: str, dest_location: str, day: str,
                      mode: str = "append") -> DataFrame:
    """Write the rows copied on UTC ``day`` of each raw table to the destination store.

    'append' adds the batch and creates a missing table, 'replace' keeps only
    the batch, 'fail' raises when the table exists. Write errors propagate.
    Tables are written as ``<table>.parquet``, so the store is itself a raw
    location the other jobs can read. Returns (table_name, rows_appended) for
    the six tables.
    """
    counts = []
    for table in RAW_TABLES:
        # The day filter reaches the scan, so counting the batch re-reads only that day's row groups.
        batch = synced_between(read_raw(spark, raw_location, table), day, _next_day(day))
        rows = batch.count()
        append_table(batch, dest_location, f"{table}.parquet", mode)
        counts.append((table, rows))
    return spark.createDataFrame(counts, "table_name string, rows_appended long")


# Tables kept by arrival day ------------------------------------------------------------

def last_day_applied(spark: SparkSession, path: str) -> date | None:
    """The arrival day up to which the table at ``path`` is complete; None for a new table."""
    try:
        return spark.read.schema("through date").parquet(f"{path}_applied").agg(F.max("through")).first()[0]
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def _few_files(rows: DataFrame) -> DataFrame:
    """Give each day few files and still split a large day over several tasks."""
    return rows.hint("rebalance", ARRIVED)


def _apply_days(frames: dict[str, DataFrame], path: str, through: date | None,
                changes: Callable[[dict[str, DataFrame], Column], DataFrame]) -> None:
    """Save what every new arrival day up to ``through`` (default: the latest) changes.

    ``changes`` gets the raw rows that arrived so far, each with its day, and
    the condition for a day to be new. It returns rows with the day they belong to.
    """
    dated = {t: df.withColumn(ARRIVED, utc_date("synced_at")) for t, df in frames.items()}
    spark = next(iter(frames.values())).sparkSession
    since = last_day_applied(spark, path)
    if through is None:
        days = reduce(DataFrame.unionByName, [df.select(ARRIVED) for df in dated.values()])
        through = days.agg(F.max(ARRIVED)).first()[0]
    if through is None or (since is not None and through <= since):
        return
    end = (through + timedelta(days=1)).isoformat()
    arrived = {t: synced_between(df, "0001-01-01", end) for t, df in dated.items()}
    new = F.lit(True) if since is None else F.col(ARRIVED) > F.lit(since)
    (changes(arrived, new).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("compression", "zstd").partitionBy(ARRIVED).parquet(path))
    spark.range(1).select(F.lit(through).alias("through")).write.mode("append").parquet(f"{path}_applied")


def _saved_rows(spark: SparkSession, path: str) -> DataFrame:
    """Rows of all days that are complete."""
    return spark.read.parquet(path).where(F.col(ARRIVED) <= F.lit(last_day_applied(spark, path)))


# Profile upserts -----------------------------------------------------------------------------

def merge_user_updates(spark: SparkSession, raw_location: str, target: str, through: date | None = None) -> DataFrame:
    """Merge the profile rows of each new arrival day into a user table, and return that table.

    A day adds the newest version of each user it brought. The table shows the
    newest version that any day brought, so a late older one never replaces a
    newer one. One row per user_id, columns as in ``stg_user``.
    """
    def newest_of_day(arrived: dict[str, DataFrame], new: Column) -> DataFrame:
        rows = arrived["app_user"].where(new)
        return _few_files(latest_per_key(rows, [ARRIVED, "user_id"], staging.profile_order(rows.columns)))

    path = table_path(target, "users")
    _apply_days({"app_user": read_raw(spark, raw_location, "app_user")}, path, through, newest_of_day)
    return staging.stg_user(_saved_rows(spark, path))


# Incremental fact ------------------------------------------------------------------------------

_LINK_INPUTS = ("bank", "credit_card", "stripe", "subscriptions", "app_user")
_FACT_INPUTS = (*_LINK_INPUTS, "subscription_details")
_ID_TABLES = ("subscriptions", "credit_card", "stripe", "bank")


def _periods(arrived: dict[str, DataFrame]) -> DataFrame:
    """(user_id, periods): what each user's charges were linked to from when until when.

    A period starts on a day that brought links of the user and holds all that had
    arrived by then; the first one, before any, holds none. Of the profiles only the newest
    load time counts, which is the greatest.
    """
    loaded = strict_long("dt_current_timestamp", "dt_current_timestamp")
    known = {t: df.where(F.col("user_id").isNotNull()) for t, df in arrived.items()}
    rows = reduce(DataFrame.unionByName, [
        *[known[t].select("user_id", ARRIVED, F.lit(t).alias("kind"), F.col("id").cast("long").alias("value")) for t in _ID_TABLES],
        known["app_user"].groupBy("user_id", ARRIVED).agg(F.max(loaded).alias("value")).withColumn("kind", F.lit("app_user"))])

    def of(kind: str) -> Column:
        return F.when(F.col("kind") == kind, F.col("value"))

    days = rows.groupBy("user_id", ARRIVED).agg(*[F.collect_list(of(t)).alias(t) for t in _ID_TABLES],
                                                F.max(of("app_user")).alias("loaded"))
    by_day = Window.partitionBy("user_id").orderBy(ARRIVED)
    so_far = days.select("user_id", F.struct(
        F.col(ARRIVED).alias("start"), F.lead(ARRIVED).over(by_day).alias("end"),
        *[F.flatten(F.collect_list(t).over(by_day)).alias(t) for t in _ID_TABLES],
        F.max("loaded").over(by_day).alias("loaded")).alias("period"))
    return so_far.groupBy("user_id").agg(F.collect_list("period").alias("periods"), F.min("period.start").alias("first")).select(
        "user_id", F.concat(F.array(_without_links(F.col("first"))), "periods").alias("periods"))


def _without_links(end: Column) -> Column:
    none = F.array().cast("array<long>")
    return F.struct(F.lit(None).cast("date").alias("start"), end.alias("end"), *[none.alias(t) for t in _ID_TABLES],
                    F.lit(None).cast("long").alias("loaded"))


def fact_changes(arrived: dict[str, DataFrame], new: Column) -> DataFrame:
    """Fact rows that each new arrival day adds or changes, from the rows arrived by that day.

    A user with a new profile, subscription, card, token or bank row gets all
    fact rows anew, marked ``recomputed``: they stand in for the user's rows of
    earlier days. All other users only get rows for the day's charges.
    ``until`` is the day that replaces a row, if it has arrived.
    """
    changed = reduce(DataFrame.unionByName, [arrived[t].where(new).select("user_id") for t in _LINK_INPUTS]).distinct()
    charges = staging.stg_subscription_details(arrived["subscription_details"], ARRIVED)
    charges = charges.where(new).unionByName(charges.where(~new).join(changed, "user_id", "left_semi"))
    # A charge has rows for every period that ends after its arrival.
    periods = F.coalesce("periods", F.array(_without_links(F.lit(None).cast("date"))))
    rows = salted_join(charges, _periods(arrived), "user_id", "left").withColumn("period", F.explode(F.filter(
        periods, lambda p: p["end"].isNull() | (p["end"] > F.col(ARRIVED))))).drop("periods")
    rows = rows.withColumns({
        "recomputed": F.coalesce(F.col("period.start") >= F.col(ARRIVED), F.lit(False)),
        ARRIVED: F.greatest(ARRIVED, "period.start"), "until": F.col("period.end")}).where(new)
    for t in _ID_TABLES:
        rows = rows.withColumn(f"{t}_id", F.explode_outer(f"period.{t}"))
    rows = _few_files(rows.select(
        F.col("subscription_details_id").alias("transaction_id"), "user_id", F.col("subscriptions_id").alias("subscription_id"),
        "credit_card_id", "stripe_id", "quantity", "revenue", "discount_amount", "rating", "period.loaded",
        ARRIVED, "recomputed", "until"))
    # Derived columns are added last, so that they are never shuffled.
    return (rows.withColumn("dt_timestamp", epoch_to_timestamp("loaded"))
            .withColumn("date_id", F.when(F.col("loaded").isNotNull(), star.date_key()))
            .withColumn("net_revenue", net_revenue("revenue", "discount_amount"))
            .select(*star.FACT_COLUMNS, ARRIVED, "recomputed", "until"))


def incremental_fact_refresh(spark: SparkSession, raw_location: str, location: str,
                             through: date | None = None) -> DataFrame:
    """Add each new arrival day to the saved fact table, and return that table.

    After each day it equals a full rebuild over the rows arrived so far: each
    user's rows since they were last recomputed.
    """
    path = table_path(location, "fact_transactions")
    _apply_days({t: read_raw(spark, raw_location, t) for t in _FACT_INPUTS}, path, through, fact_changes)
    rows = _saved_rows(spark, path).where("until is null")
    first, last = spark.read.parquet(f"{path}_applied").agg(F.min("through"), F.max("through")).first()
    if first == last:
        return rows.select(*star.FACT_COLUMNS)
    # Rows know what replaced them in their own run; later runs may have replaced more.
    since = (rows.where(F.col("recomputed") & (F.col(ARRIVED) > F.lit(first)))
             .groupBy("user_id").agg(F.max(ARRIVED).alias("since")))
    return (salted_join(rows, since, "user_id", "left")
            .where(F.col("since").isNull() | (F.col(ARRIVED) >= F.col("since")))
            .select(*star.FACT_COLUMNS))
