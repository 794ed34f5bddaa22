"""Set operations: bag unions, distinct keys across tables, table reconciliation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_batches(*dfs: DataFrame) -> DataFrame:
    """Bag union by column name that keeps duplicates (SQL ``UNION ALL``)."""
    return reduce(lambda a, b: a.unionByName(b), dfs)


def distinct_user_ids(tables: dict[str, DataFrame], profile_table: str = "app_user") -> DataFrame:
    """Every distinct non-null user_id across tables, with how many tables mention it.

    Each table is reduced to its distinct users first (partial aggregation on
    the map side), so the union that is shuffled holds at most one row per
    user and table.
    """
    per_table = [
        df.where(F.col("user_id").isNotNull()).select("user_id").distinct()
        .withColumn("_table", F.lit(name))
        for name, df in tables.items()
    ]
    return (union_batches(*per_table)
            .groupBy("user_id")
            .agg(F.count(F.lit(1)).cast("int").alias("in_tables"),
                 F.max(F.col("_table") == F.lit(profile_table)).alias("has_profile")))


def table_diff(actual: DataFrame, expected: DataFrame, side_col: str = "side") -> DataFrame:
    """Rows on one side only, each side taken as a set, NULLs equal to NULLs.

    ``subtract`` is SQL ``EXCEPT DISTINCT``: a shuffle on all columns, with
    null-safe comparison.
    """
    cols = expected.columns
    a, e = actual.select(*cols), expected.select(*cols)
    return (a.subtract(e).withColumn(side_col, F.lit("actual"))
            .unionByName(e.subtract(a).withColumn(side_col, F.lit("expected"))))


def bag_difference(new: DataFrame, old: DataFrame) -> DataFrame:
    """One row comparing two tables as bags: rows_new, rows_old, only_new, only_old.

    Equal rows are paired off one to one over all columns, NULLs equal to
    NULLs; ``only_new`` and ``only_old`` count what is left on each side. Rows
    are compared by a digest of 128 bits over all columns, so that only digests are shuffled.
    """
    columns = [F.col(f"`{c}`") for c in new.columns]
    # Hashes pass over NULLs, so which columns are NULL is hashed as well.
    nulls = [c.isNull() for c in columns]
    digest = [F.xxhash64(*columns, *nulls).alias("_a"), F.xxhash64(*nulls, *reversed(columns)).alias("_b")]
    sides = (new.select(*digest, F.lit(1).alias("_new"), F.lit(0).alias("_old"))
             .unionByName(old.select(*new.columns).select(*digest, F.lit(0).alias("_new"), F.lit(1).alias("_old"))))
    counts = sides.groupBy("_a", "_b").agg(F.sum("_new").alias("_new"), F.sum("_old").alias("_old"))
    left = F.col("_new") - F.col("_old")

    def total(c):
        return F.coalesce(F.sum(c), F.lit(0)).cast("long")

    return counts.agg(total("_new").alias("rows_new"), total("_old").alias("rows_old"),
                      total(F.greatest(left, F.lit(0))).alias("only_new"), total(F.greatest(-left, F.lit(0))).alias("only_old"))
