"""Per-key selection: newest row per key, first id per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order_desc: Sequence[Column]) -> DataFrame:
    """Keep the newest row of each key.

    ``order_desc`` lists the ranking columns, greatest first (build them with
    ``F.desc_nulls_last``). NULL keys form one group, as in SQL windows.

    Written as ``row_number() == 1`` so that Catalyst inserts a partial
    ``WindowGroupLimit`` before the shuffle: each map task keeps only its own
    top row per key, so even a key holding a large share of the rows reaches
    its reducer as one row per map task.
    """
    w = Window.partitionBy(*keys).orderBy(*order_desc)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def lookup_first(df: DataFrame, key: str, value: str, order_by: Sequence[Column],
                 alias: str | None = None) -> DataFrame:
    """The ``value`` of the first row per non-null ``key`` by ``order_by`` (ascending).

    A hash aggregate with ``min_by`` over a struct of the ranking columns: it
    pre-aggregates per map task, so a hot key costs one row per task in the
    shuffle. Repeated rows do not change the result.
    """
    rank = F.struct(*order_by)
    return (df.where(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.min_by(F.col(value), rank).alias(alias or value)))
