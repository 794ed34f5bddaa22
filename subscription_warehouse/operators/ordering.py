"""Global ordering and dense positions without funnelling rows into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subscription_warehouse.session import ensure_checkpoint_dir


def newest_first(df: DataFrame, column: str = "dt_timestamp") -> DataFrame:
    """Global descending sort, NULLs last. Spark range-partitions, then sorts each range."""
    return df.orderBy(F.desc_nulls_last(column))


def with_global_rank(sorted_df: DataFrame, rank_col: str = "rank") -> DataFrame:
    """Number the rows of a globally sorted DataFrame 1, 2, 3, ... in that order.

    A window without ``partitionBy`` would pull every row into one task. Here
    the sorted rows are checkpointed to the shared checkpoint folder (so both
    passes see the same partitions), each partition's size is counted, and a
    running offset per partition -- a table with one row per partition, so its
    size is bounded by the partition count -- is broadcast back. Each row's
    rank is its partition's offset plus its position inside the partition.
    """
    spark = sorted_df.sparkSession
    ensure_checkpoint_dir(spark)
    fixed = sorted_df.checkpoint(eager=True)
    tagged = (fixed.withColumn("_pid", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id()
                          - F.shiftleft(F.spark_partition_id().cast("long"), 33)))
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, 0))
         - F.col("_n")).alias("_offset"))
    ranked = tagged.join(F.broadcast(offsets), "_pid")
    return (ranked.withColumn(rank_col, (F.col("_offset") + F.col("_pos") + 1).cast("long"))
            .drop("_pid", "_pos", "_offset")
            .sortWithinPartitions(rank_col))


def sequence_within_groups(df: DataFrame, group: str, order: list[str], carry: str,
                           seq_col: str = "seq", next_col: str = "next_value") -> DataFrame:
    """Number rows 1, 2, ... within each group by ``order`` and attach the next row's ``carry``.

    A window partitioned by ``group`` would sort each group in one task, so
    one group holding a large share of the rows would stall the job. Here
    the rows are range-partitioned on (group, order) -- a large group is cut
    across several partitions of similar size -- and checkpointed so the
    partitions stay fixed. Rows are numbered within (partition, group), which
    is never larger than one partition. A summary with one row per
    (partition, group) then gives each piece the row count of the same group
    in earlier partitions, and the first value of its next piece. That
    summary's window is per group, but a group has at most one row per
    partition it spans.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    ranged = (df.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
              .checkpoint(eager=True))
    tagged = (ranged.withColumn("_pid", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id()))
    piece = Window.partitionBy("_pid", group).orderBy("_pos")
    local = (tagged.withColumn("_local", F.row_number().over(piece))
             .withColumn("_local_next", F.lead(carry).over(piece)))
    spans = local.groupBy("_pid", group).agg(
        F.count(F.lit(1)).alias("_n"), F.min_by(carry, "_pos").alias("_first"))
    across = Window.partitionBy(group).orderBy("_pid")
    spans = (spans.withColumn("_offset", F.coalesce(
                F.sum("_n").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
             .withColumn("_next_first", F.lead("_first").over(across)))
    joined = local.join(spans, ["_pid", group])
    return (joined
            .withColumn(seq_col, (F.col("_local") + F.col("_offset")).cast("long"))
            .withColumn(next_col, F.when(F.col("_local") == F.col("_n"), F.col("_next_first"))
                        .otherwise(F.col("_local_next")))
            .drop("_pid", "_pos", "_local", "_local_next", "_n", "_first", "_offset", "_next_first"))
