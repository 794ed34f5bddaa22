"""Full scans of the six raw tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from subscription_warehouse.schemas import RAW_SCHEMAS, RAW_TABLES


def raw_path(location: str, table: str) -> str:
    return f"{str(location).rstrip('/')}/{table}.parquet"


def read_raw(spark: SparkSession, location: str, table: str) -> DataFrame:
    """Scan one raw table as Parquet with its declared schema (no inference).

    Only the columns a later projection uses are read, and filters reach the
    scan, because the plan is left to Catalyst.
    """
    if table not in RAW_SCHEMAS:
        raise ValueError(f"unknown raw table {table!r}")
    return spark.read.schema(RAW_SCHEMAS[table]).parquet(raw_path(location, table))


def read_raw_tables(spark: SparkSession, location: str,
                    tables: tuple[str, ...] = RAW_TABLES) -> dict[str, DataFrame]:
    return {t: read_raw(spark, location, t) for t in tables}
