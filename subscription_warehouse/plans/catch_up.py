"""Keeping a saved warehouse current: each run adds what arrived since the last one.

All sixteen tables are kept as Parquet folders with one partition per run. A
run writes its own partitions first and its progress record last. Readers skip
partitions without a record, and the next run overwrites them, so a run that broke
off is simply repeated.

* Tables that only grow (``APPENDED``) get the new rows.
* Tables with rows of a user (``OWNED``) get all current rows of the users that
  changed; these replace the user's rows of earlier runs when the table is read.
* The date dimension and the marts are small and saved whole.

Raw tables are read for new arrival days only; what came before is read from the
saved tables.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta
from functools import reduce
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from subscription_warehouse.functions import utc_date
from subscription_warehouse.operators import latest_per_key, salted_join
from subscription_warehouse.plans import staging, star
from subscription_warehouse.plans.loads import synced_between
from subscription_warehouse.plans.warehouse import DIMENSIONS, MARTS, STAGING_TABLES, build_marts
from subscription_warehouse.schemas import RAW_TABLES
from subscription_warehouse.sources import read_raw
from subscription_warehouse.sources.tables import table_path

TABLES = (*STAGING_TABLES, *DIMENSIONS, "fact_transactions", *MARTS)
APPENDED = ("stg_bank", "stg_credit_card", "stg_stripe", "stg_subscription", "stg_subscription_details",
            "dim_bank", "dim_credit_card", "dim_stripe", "dim_subscription")
# ``newest_profiles`` holds the raw row behind each staged user, to compare later versions with.
OWNED = ("newest_profiles", "stg_user", "dim_user", "dim_address", "fact_transactions")
LINK_TABLES = ("bank", "credit_card", "stripe", "subscriptions", "app_user")

PROGRESS_SCHEMA = "run int, through date, whole_since int"
RUN, OWNER = "run", "_owner"


class Progress(NamedTuple):
    """The last finished run, the arrival day it reached, and the last run that saved ``OWNED`` tables whole."""

    run: int
    through: date
    whole_since: int


def last_progress(spark: SparkSession, target: str) -> Progress | None:
    """How far the warehouse at ``target`` got; None for a new one."""
    try:
        row = (spark.read.schema(PROGRESS_SCHEMA).parquet(table_path(target, "progress"))
               .orderBy(F.desc("run")).first())
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    return row and Progress(*row)


def _owner(user_id: Column) -> Column:
    """A key that is never NULL: profiles without a user form a group of their own."""
    return F.coalesce(F.concat(F.lit("user:"), user_id), F.lit("none"))


def _save(df: DataFrame, target: str, name: str, run: int) -> None:
    df.write.mode("overwrite").option("compression", "zstd").parquet(f"{table_path(target, name)}/{RUN}={run}")


def _save_all(tables: dict[str, DataFrame], target: str, run: int) -> None:
    with ThreadPoolExecutor(max_workers=4) as pool:
        for saved in [pool.submit(_save, df, target, name, run) for name, df in tables.items()]:
            saved.result()


def _owned_rows(spark: SparkSession, target: str, name: str, at: Progress) -> DataFrame:
    """Rows of a table with owners, without those that a later run replaced."""
    def saved(table: str) -> DataFrame:
        return spark.read.parquet(table_path(target, table)).where(F.col(RUN).between(at.whole_since, at.run))

    rows = saved(name)
    if at.run == at.whole_since:
        return rows.drop(RUN)
    replaced = saved("changed_users" if name == "fact_transactions" else "changed_profiles")
    latest = replaced.groupBy(OWNER).agg(F.max(RUN).alias("_since"))
    return (salted_join(rows, latest, OWNER, "left")
            .where(F.col("_since").isNull() | (F.col(RUN) >= F.col("_since"))).drop("_since", RUN))


def read_table(spark: SparkSession, target: str, name: str, at: Progress | None = None) -> DataFrame:
    """One of the sixteen tables, as of the last finished run or an earlier one."""
    at = at or last_progress(spark, target)
    if at is None:
        raise ValueError(f"no finished run in {target}")
    if name in OWNED:
        return _owned_rows(spark, target, name, at).drop(OWNER)
    rows = spark.read.parquet(table_path(target, name))
    return rows.where(F.col(RUN) <= at.run if name in APPENDED else F.col(RUN) == at.run).drop(RUN)


def _new_profiles(spark: SparkSession, target: str, arrived: DataFrame, before: Progress | None) -> DataFrame:
    """The newest profile of every user with a new version."""
    versions = arrived.withColumn(OWNER, _owner(F.col("user_id")))
    if before:
        known = _owned_rows(spark, target, "newest_profiles", before)
        versions = versions.unionByName(known.join(versions.select(OWNER).distinct(), OWNER, "left_semi"))
    return latest_per_key(versions, [OWNER], staging.profile_order(arrived.columns))


def _new_fact_rows(current: dict[str, DataFrame], new_charges: DataFrame, changed: DataFrame | None) -> DataFrame:
    """All fact rows of changed users, and those of the new charges of everyone else.

    ``changed`` None stands for all users.
    """
    charges, links = current["stg_subscription_details"], current
    if changed is not None:
        again = salted_join(charges, changed, "user_id", "inner")
        others = salted_join(new_charges, changed.withColumn("_changed", F.lit(True)), "user_id", "left")
        charges = again.unionByName(others.where(F.col("_changed").isNull()).drop("_changed"))
        touched = changed.union(new_charges.select("user_id")).where(F.col("user_id").isNotNull()).distinct()
        links = {name: current[name].join(touched, "user_id", "left_semi")
                 for name in ("stg_subscription", "stg_credit_card", "stg_stripe", "stg_bank", "stg_user")}
    return star.fact_transactions(charges, star.user_links(
        links["stg_subscription"], links["stg_credit_card"], links["stg_stripe"], links["stg_bank"], links["stg_user"]))


def _arrived_since(raw: dict[str, DataFrame], before: Progress | None, through: date) -> dict[str, DataFrame]:
    start = (before.through + timedelta(days=1)).isoformat() if before else "0001-01-01"
    end = (through + timedelta(days=1)).isoformat()
    return {name: synced_between(df, start, end) for name, df in raw.items()}


def catch_up_warehouse(spark: SparkSession, raw_location: str, target: str, through: date | None = None,
                       merge_every: int = 30) -> Progress | None:
    """Apply all raw rows that arrived after the last day applied, up to ``through`` (default: the latest day).

    A row arrives on the UTC day of its ``synced_at``. Run it once that day's copy is
    complete: later runs go on from the day after. Afterwards the tables equal a full refresh over
    the rows arrived by then. With nothing left to apply, nothing is written.

    Every ``merge_every`` runs the tables with owners are saved whole, so that reading
    them never has to skip more than that many runs' replaced rows. Runs from before
    that are no longer read and can be removed by hand.
    """
    raw = {name: read_raw(spark, raw_location, name) for name in RAW_TABLES}
    before = last_progress(spark, target)
    if through is None:
        newest = reduce(DataFrame.union, [df.agg(F.max("synced_at").alias("at")) for df in raw.values()])
        through = newest.select(utc_date(F.max("at"))).first()[0]
    if through is None or (before and through <= before.through):
        return before
    run = before.run + 1 if before else 1
    whole = before is None or run - before.whole_since >= merge_every
    after = Progress(run, through, run if whole else before.whole_since)
    arrived = _arrived_since(raw, before, through)

    staged = {name: df for name, df in staging.build_staging(arrived).items() if name != "stg_user"}
    dims = {"dim_bank": star.dim_bank(staged["stg_bank"]), "dim_credit_card": star.dim_credit_card(staged["stg_credit_card"]),
            "dim_stripe": star.dim_stripe(staged["stg_stripe"]),
            "dim_subscription": star.dim_subscription(staged["stg_subscription"])}
    changed = reduce(DataFrame.union, [arrived[name].select("user_id") for name in LINK_TABLES]).distinct()
    _save_all({
        **staged, **dims,
        "changed_users": changed.select("user_id", _owner(F.col("user_id")).alias(OWNER)).where(F.col("user_id").isNotNull()),
        "changed_profiles": arrived["app_user"].select(_owner(F.col("user_id")).alias(OWNER)).distinct(),
    }, target, run)

    def saved_now(name: str) -> DataFrame:
        return spark.read.parquet(f"{table_path(target, name)}/{RUN}={run}")

    def with_kept(new: DataFrame, name: str, replaced: str) -> DataFrame:
        """The rows to save: in a run that saves tables whole, also those of all unchanged users."""
        if not (whole and before):
            return new
        marked = saved_now(replaced).select(OWNER, F.lit(True).alias("_replaced"))
        kept = salted_join(_owned_rows(spark, target, name, before), marked, OWNER, "left")
        return new.unionByName(kept.where(F.col("_replaced").isNull()).drop("_replaced"))

    _save(with_kept(_new_profiles(spark, target, arrived["app_user"], before), "newest_profiles", "changed_profiles"),
          target, "newest_profiles", run)
    profiles = saved_now("newest_profiles")
    owner = _owner(F.col("user_id"))
    users = staging.stage_user_columns(profiles)
    _save_all({"stg_user": users.withColumn(OWNER, owner),
               "dim_user": star.dim_user(users).withColumn(OWNER, owner),
               "dim_address": star.dim_address(users, owner.alias(OWNER))}, target, run)

    current = {name: read_table(spark, target, name, after) for name in STAGING_TABLES}
    fact = _new_fact_rows(current, saved_now("stg_subscription_details"),
                          saved_now("changed_users").select("user_id") if before else None)
    _save_all({"fact_transactions": with_kept(fact.withColumn(OWNER, owner), "fact_transactions", "changed_users"),
               "dim_date": star.dim_date(current["stg_user"]), **build_marts(current)}, target, run)
    spark.createDataFrame([after], PROGRESS_SCHEMA).coalesce(1).write.mode("append").parquet(table_path(target, "progress"))
    return after


def row_counts(spark: SparkSession, target: str, at: Progress) -> DataFrame:
    """(table_name, row_count) of all sixteen tables as of a run."""
    return reduce(DataFrame.unionByName, [
        read_table(spark, target, name, at).agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"), "row_count") for name in TABLES])
