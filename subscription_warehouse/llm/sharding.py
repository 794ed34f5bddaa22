"""Stable sharding of rows by jump consistent hashing.

A row's shard depends only on its key and the number of shards. No ring or
lookup table is kept, and going from n to n + 1 shards moves about 1 / (n + 1)
of the rows, all of them into the new shard.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Constants of the published jump hash: a 64-bit linear congruential generator
# whose upper 31 bits are read as a fraction.
_MULTIPLIER = np.uint64(2862933555777941757)
_FRACTION_SHIFT = np.uint64(33)


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each 64-bit key. Keys still jumping are advanced together."""
    if shards < 1:
        raise ValueError("shards must be at least 1")
    state = keys.astype(np.uint64)
    shard = np.zeros(len(state), np.int64)
    active = np.arange(len(state))
    landing = np.zeros(len(state), np.int64)
    while len(active):
        shard[active] = landing
        state[active] = state[active] * _MULTIPLIER + np.uint64(1)
        fraction = ((state[active] >> _FRACTION_SHIFT) + np.uint64(1)).astype(np.float64)
        landing = np.floor((landing + 1) * (2.0**31 / fraction)).astype(np.int64)
        inside = landing < shards
        active, landing = active[inside], landing[inside]
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """Shard number of a key column of any type; a null key counts as one key of its own."""

    @F.pandas_udf("int")
    def jump(hashes: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(hashes.to_numpy(np.int64).view(np.uint64), shards).astype(np.int32))

    return jump(F.xxhash64(key))


def assign_shards(rows: DataFrame, key: str, shards: int, pieces: int = 1024) -> DataFrame:
    """Add ``shard``, ``slot`` and ``grown_shard`` to every row.

    ``slot`` numbers the rows of a shard 0, 1, 2, ... without gaps;
    ``grown_shard`` is the shard the row would have with one shard more. No
    shard is sorted in one task: each is cut into ``pieces`` by a second hash,
    rows are numbered inside a piece, and a table of at most shards x pieces
    counts gives every piece its first slot. All of it is a function of the
    rows, so recomputing a lost partition gives the same slots.

    Rows with a null key share one shard. Rows with equal keys share a shard
    and get slots in order of their other columns; fully equal rows are
    interchangeable. An empty table stays empty. Input columns named like one
    of the three new ones are replaced.
    """
    columns = [c for c in rows.columns if c.lower() not in ("shard", "slot", "grown_shard")]
    everything = F.xxhash64(*[F.col(f"`{c}`") for c in columns])
    placed = (rows.select(*[F.col(f"`{c}`") for c in columns])
              .withColumn("shard", shard_of(F.col(f"`{key}`"), shards))
              .withColumn("__row", everything)
              .withColumn("__piece", F.pmod(F.xxhash64(F.lit("piece"), F.col("__row")), F.lit(pieces)).cast("int")))
    counts = placed.groupBy("shard", "__piece").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy("shard").orderBy("__piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "__piece", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__start"))
    inside = Window.partitionBy("shard", "__piece").orderBy("__row")
    return (placed.withColumn("__position", F.row_number().over(inside) - 1)
            .join(F.broadcast(starts), ["shard", "__piece"])  # at most shards * pieces rows
            .select(*[F.col(f"`{c}`") for c in columns], "shard",
                    (F.col("__start") + F.col("__position")).cast("long").alias("slot"),
                    shard_of(F.col(f"`{key}`"), shards + 1).alias("grown_shard")))
