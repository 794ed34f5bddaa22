"""Writing tables: whole replacement, batch appends, catalog tables and views.

Tables are Parquet folders. Replacing a table writes a new folder and never
reads from the folder being replaced; Parquet overwrites are not atomic, so a
failed replacement leaves the table to be rebuilt by rerunning the job.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

WRITE_MODES = {"append": "append", "replace": "overwrite", "fail": "errorifexists"}


def table_path(location: str, name: str) -> str:
    return f"{str(location).rstrip('/')}/{name}"


def replace_table(df: DataFrame, location: str, name: str) -> DataFrame:
    """Write ``df`` as table ``name`` under ``location``, replacing it whole; return the saved table."""
    path = table_path(location, name)
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def replace_tables(tables: dict[str, DataFrame], location: str, parallel: int = 4) -> dict[str, DataFrame]:
    """Replace several independent tables at once; returns the saved tables by name.

    Each write is its own Spark job; submitting them from a few threads lets
    the scheduler run small tables side by side instead of one after another.
    """
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        futures = {name: pool.submit(replace_table, df, location, name) for name, df in tables.items()}
        return {name: f.result() for name, f in futures.items()}


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The saved table at ``path``, or no rows if there is none yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def append_table(df: DataFrame, location: str, name: str, mode: str = "append") -> DataFrame:
    """Write a batch to table ``name``: 'append' adds (creating the table if absent),
    'replace' keeps only the batch, 'fail' raises if the table exists. Any write
    error propagates to the caller."""
    if mode not in WRITE_MODES:
        raise ValueError(f"mode must be one of {sorted(WRITE_MODES)}")
    path = table_path(location, name)
    df.write.mode(WRITE_MODES[mode]).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ensure_database(spark: SparkSession, database: str, location: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{str(location).rstrip('/')}/{database}.db'")


def register_table(spark: SparkSession, database: str, name: str, path: str) -> None:
    """Make the table saved at ``path`` known as ``database.name``; the data stays where it is."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.`{name}` USING parquet LOCATION '{path}'")


def replace_view(spark: SparkSession, database: str, name: str, select_sql: str) -> DataFrame:
    """Create or replace a stored view; it reads its saved tables afresh on every query."""
    spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{name}` AS {select_sql}")
    return spark.table(f"`{database}`.`{name}`")


def schema_name(target_schema: str, layer: str | None) -> str:
    """Schema of a model: its layer name trimmed, or the target's default schema when no layer is set."""
    return layer.strip() if layer and layer.strip() else target_schema


def read_model(spark: SparkSession, location: str, name: str, layer: str | None = None,
               target: str = "dev") -> DataFrame:
    """Read a built table ``name`` of a target, from ``<location>/<target>_<schema>/<name>``."""
    return spark.read.parquet(table_path(f"{str(location).rstrip('/')}/{target}_{schema_name('default', layer)}",
                                         name))


def append_jdbc(df: DataFrame, url: str, table: str, mode: str = "append", properties: dict | None = None,
                batch_size: int = 10_000, num_partitions: int | None = None) -> None:
    """Write a batch to an operational database table over JDBC.

    Modes as in :func:`append_table`; the table is created when absent. Rows
    are sent in ``batch_size`` inserts from at most ``num_partitions``
    concurrent connections. Errors propagate; nothing is only logged.
    """
    if mode not in WRITE_MODES:
        raise ValueError(f"mode must be one of {sorted(WRITE_MODES)}")
    out = df.coalesce(num_partitions) if num_partitions else df
    (out.write.mode(WRITE_MODES[mode]).option("batchsize", batch_size)
     .jdbc(url, table, properties=properties or {}))
