"""Streaming ingest, deduplication, newest-version state and running aggregates."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subscription_warehouse.functions import cents, load_epoch_seconds, net_revenue
from subscription_warehouse.schemas import RAW_SCHEMAS


def read_landing(spark: SparkSession, landing: str, table: str, max_files: int | None = None) -> DataFrame:
    """A stream of the Parquet files arriving in ``landing``, read with the table's declared schema."""
    reader = spark.readStream.schema(RAW_SCHEMAS[table])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(landing)


def _check_landed_columns(spark: SparkSession, landing: str, table: str, checked: str) -> None:
    """Fail if a file has other columns than the table declares, then note its name in ``checked``.

    A scan with the declared schema would read NULL for a missing column and
    skip an unknown one. Each file's columns are read once, when it is new.
    """
    try:
        files = spark.read.schema(RAW_SCHEMAS[table]).parquet(landing).inputFiles()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return  # nothing has landed yet
    new = spark.createDataFrame([(f,) for f in files], "file string")
    try:
        new = new.join(spark.read.schema("file string").parquet(checked), "file", "left_anti")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    names = sorted(r["file"] for r in new.collect())
    if not names:
        return
    with ThreadPoolExecutor(max_workers=8) as pool:
        found = pool.map(lambda file: set(spark.read.parquet(file).columns), names)
    declared = set(RAW_SCHEMAS[table].names)
    for file, columns in zip(names, found):
        if columns != declared:
            raise ValueError(f"{file} does not have the columns of {table}: missing {sorted(declared - columns)}, "
                             f"not declared {sorted(columns - declared)}")
    spark.createDataFrame([(f,) for f in names], "file string").write.mode("append").parquet(checked)


def _run(writer) -> None:
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ingest_available(spark: SparkSession, landing: str, table: str, dest: str, checkpoint: str,
                     max_files_per_batch: int | None = None) -> DataFrame:
    """Append every newly landed file of raw ``table`` to ``dest`` exactly once, then stop.

    The file source and file sink both log progress under ``checkpoint``; a
    restart continues after the last committed batch, and a run with nothing
    new adds nothing. A file that does not fit the declared schema fails the
    query instead of being dropped. ``max_files_per_batch`` bounds each
    micro-batch. Returns the destination table.
    """
    _check_landed_columns(spark, landing, table, f"{checkpoint}_columns")
    stream = read_landing(spark, landing, table, max_files_per_batch)
    _run(stream.writeStream.format("parquet").option("checkpointLocation", checkpoint)
         .option("path", dest).outputMode("append"))
    return spark.read.schema(RAW_SCHEMAS[table]).parquet(dest)


def ingest_raw_stream(spark: SparkSession, landing: str, dest: str, checkpoint: str) -> DataFrame:
    """Move newly copied charges files into the raw store exactly once."""
    return ingest_available(spark, landing, "subscription_details", dest, checkpoint)


def stream_dedup_charges(spark: SparkSession, landing: str, dest: str, checkpoint: str,
                         max_files_per_batch: int | None = None, rocksdb_state: bool = True) -> DataFrame:
    """Ingest charges, dropping any row equal (all columns, NULLs equal) to one already seen.

    ``dropDuplicates`` keeps the seen rows in the state store, partitioned by
    the row's hash across executors and saved with the checkpoint, so copies
    arriving in later batches or after a restart are still dropped. The seen
    rows live in RocksDB on the executors' disks, so that they may outgrow
    memory; ``rocksdb_state=False`` uses the session's own state store (a
    checkpoint keeps the one it started with).
    """
    setting = "spark.sql.streaming.stateStore.providerClass"
    earlier = spark.conf.get(setting)
    if rocksdb_state:
        spark.conf.set(setting, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    stream = read_landing(spark, landing, "subscription_details", max_files_per_batch)
    deduped = stream.dropDuplicates(stream.columns)
    try:
        _run(deduped.writeStream.format("parquet").option("checkpointLocation", checkpoint)
             .option("path", dest).outputMode("append"))
    finally:
        spark.conf.set(setting, earlier)
    return spark.read.schema(RAW_SCHEMAS["subscription_details"]).parquet(dest)


def _newest_version_rank():
    return F.struct(F.col("dt_current_timestamp").isNotNull(),
                    F.coalesce("dt_current_timestamp", F.lit(0)), F.col("id"))


def stream_latest_user(spark: SparkSession, landing: str, dest: str, checkpoint: str) -> DataFrame:
    """Keep the newest profile version of every user as profile rows arrive, in any order.

    A streaming aggregation holds, per user_id, the newest version seen so
    far (greatest load time, NULLs oldest, then greatest id). Each batch
    appends the users whose newest version changed to a change log at
    ``dest``; the current table is the newest log row per user, so a late,
    older version never replaces a newer one and a replayed batch changes
    nothing. Returns the current table.
    """
    stream = read_landing(spark, landing, "app_user").where(F.col("user_id").isNotNull())
    newest = stream.groupBy("user_id").agg(
        F.max_by(F.struct("id", "email", "city", "dt_current_timestamp"), _newest_version_rank()).alias("v"))

    def append_changes(batch: DataFrame, batch_id: int) -> None:
        (batch.select("user_id", "v.id", "v.email", "v.city", "v.dt_current_timestamp")
         .withColumn("batch_id", F.lit(batch_id))
         .write.mode("append").parquet(dest))

    _run(newest.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
         .foreachBatch(append_changes))
    log = spark.read.parquet(dest)
    return (log.groupBy("user_id")
            .agg(F.max_by(F.struct("id", "email", "city", "dt_current_timestamp"), _newest_version_rank())
                 .alias("v"))
            .select("user_id", "v.id", "v.email", "v.city", "v.dt_current_timestamp"))


def _replace_snapshot(dest: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(dest)
    return write


def stream_revenue_by_plan(spark: SparkSession, landing: str, subscriptions: DataFrame, dest: str,
                           checkpoint: str) -> DataFrame:
    """Running charge count and net revenue per plan as charges arrive.

    Each charge pairs with every subscriptions row of its user; unmatched
    charges drop. Every micro-batch is first summed per user (map-side
    partial sums, so one account's many charges become one row per task),
    then joined to the users' plans and folded into the running totals.
    Totals are saved as one small version per batch under ``dest``; a batch
    replayed after a stop rebuilds its own version from the previous one, so
    nothing is counted twice. Returns the latest totals.
    """
    charges = read_landing(spark, landing, "subscription_details")
    plans = subscriptions.where(F.col("user_id").isNotNull()).select("user_id", "plan")
    both = F.col("revenue").isNotNull() & F.col("discount_amount").isNotNull()
    versions = f"{str(dest).rstrip('/')}/totals"
    schema = "plan string, charges long, _net decimal(38,2)"

    def saved_versions() -> DataFrame | None:
        try:
            return spark.read.parquet(versions)
        except AnalysisException:
            return None

    def previous(batch_id: int) -> DataFrame:
        saved = saved_versions()
        if saved is None:
            return spark.createDataFrame([], schema)
        older = saved.where(F.col("batch_id") < batch_id)
        last = older.agg(F.max("batch_id")).first()[0]
        if last is None:
            return spark.createDataFrame([], schema)
        return older.where(F.col("batch_id") == last).select("plan", "charges", "_net")

    def fold(batch: DataFrame, batch_id: int) -> None:
        per_user = (batch.where(F.col("user_id").isNotNull()).groupBy("user_id")
                    .agg(F.count(F.lit(1)).alias("charges"),
                         F.sum(F.when(both, cents(net_revenue("revenue", "discount_amount")))).alias("_net")))
        partial = per_user.join(plans, "user_id", "inner").select("plan", "charges", "_net")
        totals = (previous(batch_id).unionByName(partial).groupBy("plan")
                  .agg(F.sum("charges").cast("long").alias("charges"),
                       F.sum("_net").cast("decimal(38,2)").alias("_net")))
        (totals.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(versions))

    _run(charges.writeStream.option("checkpointLocation", checkpoint).foreachBatch(fold))
    saved = saved_versions()
    if saved is None:
        return spark.createDataFrame([], "plan string, charges long, net_revenue double")
    last = saved.agg(F.max("batch_id")).first()[0]
    return saved.where(F.col("batch_id") == last).select(
        "plan", "charges", F.col("_net").cast("double").alias("net_revenue"))


def stream_load_counts_by_hour(spark: SparkSession, landings: dict[str, str], dest: str,
                               checkpoint: str) -> DataFrame:
    """Rows per raw table and load hour, and how many were copied 48 hours or more late.

    No watermark: a row loaded days ago still lands in its hour's count. The
    state is one row per (table, hour), so it stays small however many rows
    arrive.
    """
    streams = []
    for table, landing in landings.items():
        s = read_landing(spark, landing, table)
        e = load_epoch_seconds("dt_current_timestamp", epoch=(table == "app_user"))
        streams.append(s.select(F.lit(table).alias("table_name"), e.alias("_load"),
                                F.unix_seconds("synced_at").alias("_sync")))
    rows = reduce(DataFrame.unionByName, streams)
    hour = F.timestamp_seconds(F.floor(F.col("_load") / 3600) * 3600)
    late = F.col("_load").isNotNull() & (F.col("_sync") >= F.col("_load") + 48 * 3600)
    counts = rows.groupBy("table_name", hour.alias("load_hour")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(late).alias("late_rows"))
    _run(counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
         .foreachBatch(_replace_snapshot(dest)))
    return spark.read.parquet(dest)
