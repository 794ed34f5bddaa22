"""Skew handling for joins on user_id.

One account can hold a large share of all charges. A plain shuffle join sends
all of that account's rows to one task. ``salted_join`` splits such hot keys:
the big side's hot rows are spread over several salt values, and the few
matching rows of the other side are copied once per salt, so every piece of a
hot key is joined in a different task. Cold keys keep salt 0 and cost nothing
extra.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BUCKETS = 4096


def heavy_keys(df: DataFrame, key: str, min_share: float, total: int | None = None) -> DataFrame:
    """Exact row counts of every non-null key holding at least ``min_share`` of all rows.

    The per-key count is a hash aggregate with map-side partial counts. The
    result has at most ``1 / min_share`` rows, which is what makes it safe to
    broadcast. Columns: key, ``rows``, ``share``.
    """
    if not 0 < min_share <= 1:
        raise ValueError("min_share must be in (0, 1]")
    bucket = F.when(F.col(key).isNotNull(), F.pmod(F.xxhash64(key), F.lit(_BUCKETS)))
    # Only a bucket with enough rows can hold such a key, so the keys of all others are never shuffled.
    sizes = {r["bucket"]: r["count"] for r in df.groupBy(bucket.alias("bucket")).count().collect()}
    n = sum(sizes.values()) if total is None else total
    threshold = max(1, math.ceil(min_share * n))
    full = [b for b, size in sizes.items() if b is not None and size >= threshold]
    keys = df.where(F.col(key).isNotNull())
    if len(full) < _BUCKETS // 4:
        keys = keys.where(bucket.isin(full))
    return (keys.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") >= threshold)
            .withColumn("share", F.col("rows") / F.lit(max(n, 1))))


def salted_join(big: DataFrame, small: DataFrame, key: str, how: str = "left",
                hot_share: float = 0.01, salts: int = 64, rows: int | None = None) -> DataFrame:
    """Equi-join ``big`` to ``small`` on ``key`` with hot keys of ``big`` salted.

    A key is hot when it holds at least ``hot_share`` of ``big``'s rows,
    whatever the table's size. Each hot key gets one salt per ``hot_share`` it
    holds, at most ``salts``; its rows on the big side pick a salt from a hash
    of the whole row and its position, and its rows on the small side are
    copied to every salt. NULL keys match nothing, so in a left join they are
    spread over all salts without any copies. The result is exactly that of
    ``big.join(small, key, how)`` for ``how`` in inner and left.

    ``rows`` may pass a known row count (or an upper bound) of ``big`` to save
    counting it.
    """
    if how not in ("inner", "left"):
        raise ValueError("salted_join supports inner and left joins")
    hot = F.broadcast(heavy_keys(big, key, hot_share, total=rows).select(
        key, F.least(F.lit(salts), F.ceil(F.col("share") / F.lit(hot_share))).cast("int").alias("_salts")))
    row_hash = F.xxhash64(*[F.col(c) for c in big.columns], F.monotonically_increasing_id())
    spread = F.when(F.col(key).isNull(), F.lit(salts)).otherwise(F.coalesce("_salts", F.lit(1)))
    big_salted = big.join(hot, key, "left").withColumn("_salt", F.pmod(row_hash, spread).cast("int")).drop("_salts")
    small_salted = (small.join(hot, key, "left")
                    .withColumn("_salt", F.explode(F.sequence(
                        F.lit(0), F.coalesce(F.col("_salts"), F.lit(1)) - 1)))
                    .drop("_salts"))
    return big_salted.join(small_salted, [key, "_salt"], how).drop("_salt")
