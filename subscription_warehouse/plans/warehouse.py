"""Whole-warehouse jobs: full refresh, check suite, mart views, quarantine.

Every layer is written before the next one reads it, so each stage starts
from saved Parquet rather than a long lineage: a lost executor only costs the
stage it was running, and every table can be inspected on its own.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subscription_warehouse.operators import bag_difference
from subscription_warehouse.plans import marts, quality, staging, star
from subscription_warehouse.schemas import RAW_TABLES
from subscription_warehouse.sources import read_raw
from subscription_warehouse.sources.tables import (
    ensure_database,
    read_or_empty,
    register_table,
    replace_table,
    replace_tables,
    replace_view,
    table_path,
)

STAGING_TABLES = ("stg_bank", "stg_credit_card", "stg_stripe", "stg_subscription",
                  "stg_subscription_details", "stg_user")
DIMENSIONS = ("dim_bank", "dim_credit_card", "dim_stripe", "dim_subscription", "dim_user",
              "dim_address", "dim_date")
MARTS = ("net_revenue_by_plan", "avg_discount_by_plan")


class CheckFailure(RuntimeError):
    """Raised when a refresh runs with on_violation='fail' and a data check fails."""


def layer_location(location: str, target: str, layer: str) -> str:
    """Folder of one layer of one target, e.g. ``<location>/dev_staging``."""
    return f"{str(location).rstrip('/')}/{target}_{layer}"


def _raw_tables(spark: SparkSession, raw_location: str) -> dict[str, DataFrame]:
    return {t: read_raw(spark, raw_location, t) for t in RAW_TABLES}


def save_staging(raw: dict[str, DataFrame], location: str) -> dict[str, DataFrame]:
    built = staging.build_staging(raw)
    return replace_tables({name: built[name] for name in STAGING_TABLES}, location)


def save_star(saved_staging: dict[str, DataFrame], location: str) -> dict[str, DataFrame]:
    built = star.build_star(saved_staging)
    return replace_tables({name: built[name] for name in (*DIMENSIONS, "fact_transactions")}, location)


def build_marts(saved_staging: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Both marts from saved staging tables via per-user pre-aggregation (see ``marts``)."""
    s = saved_staging
    weights = star.link_weights(s["stg_credit_card"], s["stg_stripe"], s["stg_bank"])
    with_plan = star.weighted_plan_links(s["stg_subscription"], star.dim_subscription(s["stg_subscription"]),
                                         weights)
    summary = marts.user_charge_summary(s["stg_subscription_details"])
    return {
        "net_revenue_by_plan": marts.net_revenue_by_plan(summary, with_plan),
        "avg_discount_by_plan": marts.avg_discount_by_plan(summary, with_plan),
    }


def check_suite(raw: dict[str, DataFrame], built: dict[str, DataFrame]) -> DataFrame:
    return quality.run_checks({**raw, **built})


def run_checks_job(spark: SparkSession, raw_location: str, location: str) -> DataFrame:
    """Build and save the dimensions and fact, run the 45 checks, save and return the report."""
    raw = _raw_tables(spark, raw_location)
    saved_staging = save_staging(raw, f"{location}/staging")
    built = save_star(saved_staging, f"{location}/intermediate")
    return replace_table(check_suite(raw, built), f"{location}/audit", "check_report")


def refresh_warehouse(spark: SparkSession, raw_location: str, location: str, target: str = "dev",
                      on_violation: str = "report") -> DataFrame:
    """Rebuild all sixteen tables in full and return (table_name, row_count) of each.

    Order: six staging tables, seven dimensions and the fact, the check suite
    (report saved under ``<target>_audit``), then the two marts. With
    ``on_violation='fail'`` a failing check raises :class:`CheckFailure` before
    any mart is written. Every table is replaced whole, so a rerun on
    unchanged input gives the same tables and counts.
    """
    if on_violation not in ("report", "fail"):
        raise ValueError("on_violation must be 'report' or 'fail'")
    raw = _raw_tables(spark, raw_location)
    saved_staging = save_staging(raw, layer_location(location, target, "staging"))
    built = save_star(saved_staging, layer_location(location, target, "intermediate"))
    report = replace_table(check_suite(raw, built), layer_location(location, target, "audit"),
                           "check_report")
    if on_violation == "fail":
        failed = report.where(~F.col("passed")).limit(1).count()
        if failed:
            raise CheckFailure("data checks failed; marts were not written (see the check report)")
    finance = layer_location(location, target, "finance")
    saved_marts = replace_tables(build_marts(saved_staging), finance)
    tables = {**saved_staging, **built, **saved_marts}
    order = (*STAGING_TABLES, *DIMENSIONS, "fact_transactions", *MARTS)
    counts = [tables[name].agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("table_name"), "row_count") for name in order]
    return reduce(DataFrame.unionByName, counts)


LAYERS = {"staging": STAGING_TABLES, "intermediate": (*DIMENSIONS, "fact_transactions"), "finance": MARTS}


def deploy_warehouse(spark: SparkSession, raw_location: str, location: str, on_violation: str = "report") -> DataFrame:
    """Build target 'dev' from all raw rows, report what it changes against 'prod', then make prod equal to it.

    Returns one row per table: table_name, rows_dev, rows_prod (before the
    change), only_dev and only_prod (rows left after pairing off equal ones).
    The report is saved under ``prod_audit/deployment`` before prod changes.
    With ``on_violation='fail'`` a failing check stops the job before that. A
    prod that does not exist yet counts as empty tables. Tables are replaced
    one by one; a run that broke off is simply repeated.
    """
    refresh_warehouse(spark, raw_location, location, "dev", on_violation)
    changes = []
    built = {}
    for layer, tables in LAYERS.items():
        for name in tables:
            built[layer, name] = dev = spark.read.parquet(table_path(layer_location(location, "dev", layer), name))
            prod = read_or_empty(spark, table_path(layer_location(location, "prod", layer), name), dev.schema)
            changes.append(bag_difference(dev, prod).select(
                F.lit(name).alias("table_name"), F.col("rows_new").alias("rows_dev"), F.col("rows_old").alias("rows_prod"),
                F.col("only_new").alias("only_dev"), F.col("only_old").alias("only_prod")))
    report = replace_table(reduce(DataFrame.unionByName, changes), layer_location(location, "prod", "audit"), "deployment")
    for layer, tables in LAYERS.items():
        replace_tables({name: built[layer, name] for name in tables}, layer_location(location, "prod", layer))
    return report


# Fact rows are summed per subscription before the join, so a large account's rows never meet in one task.
# The tables are named by their folders: a table name would keep showing the files it had when first read.
NET_REVENUE_VIEW_SQL = """
WITH totals AS (
    SELECT subscription_id, SUM(CAST(ROUND(net_revenue, 2) AS DECIMAL(18,2))) AS net
    FROM parquet.`{fact}` GROUP BY subscription_id
)
SELECT plan, CAST(CAST(SUM(net) AS DECIMAL(38,2)) AS DOUBLE) AS total_net_revenue
FROM totals JOIN parquet.`{dim}` USING (subscription_id) GROUP BY plan"""

AVG_DISCOUNT_VIEW_SQL = """
WITH totals AS (
    SELECT subscription_id, SUM(CAST(ROUND(discount_amount, 2) AS DECIMAL(18,2))) AS discount,
           COUNT(discount_amount) AS discounts
    FROM parquet.`{fact}` GROUP BY subscription_id
)
SELECT plan, CAST(SUM(discount) AS DOUBLE) / NULLIF(SUM(discounts), 0) AS avg_discount_amount
FROM totals JOIN parquet.`{dim}` USING (subscription_id) GROUP BY plan"""


def publish_marts(spark: SparkSession, location: str, target: str = "dev") -> DataFrame:
    """Publish both marts as views over the fact and subscription dimension that a refresh saved.

    Nothing is built here. The views read the saved tables afresh on every query, so
    they show new figures after the next refresh without this job. Both
    tables are also registered in the catalog, for queries by name. Returns the
    rows of the net revenue view.
    """
    intermediate, finance = f"{target}_intermediate", f"{target}_finance"
    ensure_database(spark, intermediate, location)
    ensure_database(spark, finance, location)
    saved = layer_location(location, target, "intermediate")
    paths = {"fact": table_path(saved, "fact_transactions"), "dim": table_path(saved, "dim_subscription")}
    register_table(spark, intermediate, "fact_transactions", paths["fact"])
    register_table(spark, intermediate, "dim_subscription", paths["dim"])
    replace_view(spark, finance, "avg_discount_by_plan", AVG_DISCOUNT_VIEW_SQL.format(**paths))
    return replace_view(spark, finance, "net_revenue_by_plan", NET_REVENUE_VIEW_SQL.format(**paths))


def quarantine_bad_rows(spark: SparkSession, raw_location: str, location: str) -> DataFrame:
    """Split subscriptions into a clean table and a quarantine table with failure reasons.

    Returns (id, user_id, reasons) for every input row, read back from the two
    written tables, which together hold every input row exactly once.
    """
    flagged = quality.quarantine_reasons(read_raw(spark, raw_location, "subscriptions"),
                                         read_raw(spark, raw_location, "app_user"))
    staged = replace_table(flagged, location, "_flagged")
    clean = replace_table(staged.where(F.size("reasons") == 0).drop("reasons"), location, "clean")
    bad = replace_table(staged.where(F.size("reasons") > 0), location, "quarantine")
    empty = F.array().cast("array<string>")
    return (clean.select("id", "user_id", empty.alias("reasons"))
            .unionByName(bad.select("id", "user_id", "reasons")))
