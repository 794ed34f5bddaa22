"""Small raw tables built inside tests, with every column of the declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from subscription_warehouse.schemas import RAW_SCHEMAS


def raw_table(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    """A raw table from dicts; columns a dict leaves out are NULL."""
    schema = RAW_SCHEMAS[table]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def raw_tables(spark: SparkSession, **tables: list[dict]) -> dict[str, DataFrame]:
    out = {name: raw_table(spark, name, []) for name in RAW_SCHEMAS}
    out.update({name: raw_table(spark, name, rows) for name, rows in tables.items()})
    return out


def write_raw(tables: dict[str, DataFrame], location: str) -> str:
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{location}/{name}.parquet")
    return location
