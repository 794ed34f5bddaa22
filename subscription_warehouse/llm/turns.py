"""Order and digests of conversation turns, for conversations of any length."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subscription_warehouse.operators import running_totals


def numbered_turns(turns: DataFrame, **options) -> DataFrame:
    """(conv_id, position, role, text) with positions 0, 1, ... by turn.

    A null turn comes first; equal turns follow by role and text. Null roles
    and texts are empty. Rows without a conv_id belong to no conversation and are left out.
    """
    rows = turns.where("conv_id is not null").select(
        "conv_id", F.coalesce(F.col("turn").cast("long"), F.lit(-2**63)).alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    counted = running_totals(rows, "conv_id", "turn", {"position": ("sum", F.lit(1).cast("long"))},
                             then=["role", "text"], **options)
    return counted.select("conv_id", F.coalesce("position", F.lit(0)).cast("long").alias("position"), "role", "text")


def group_digests(rows: DataFrame, group: str, order: Sequence[str], texts: Sequence[str],
                  separator: str = "") -> DataFrame:
    """SHA-256 of each group's texts joined by ``separator``, one column ``<text>_sha256`` for each column in ``texts``.

    A digest needs the rows one after another, so a group is read by one task;
    it streams through in sorted batches and is never held as a whole.
    """
    kind = rows.select(group).schema[0].dataType.simpleString()
    names = [f"{t}_sha256" for t in texts]

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, sums, between = None, [], b""
        for batch in batches:
            done = []
            for key, *parts in zip(*[column.to_pylist() for column in batch.columns]):
                if key != current or not sums:
                    if sums:
                        done.append((current, *[s.hexdigest() for s in sums]))
                    current, sums, between = key, [hashlib.sha256() for _ in texts], b""
                for total, part in zip(sums, parts):
                    total.update(between + part.encode())
                between = separator.encode()
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], [group, *names])
        if sums:
            yield pa.RecordBatch.from_arrays([pa.array([c]) for c in (current, *[s.hexdigest() for s in sums])],
                                             [group, *names])

    return (rows.repartition(group).sortWithinPartitions(group, *order).select(group, *texts)
            .mapInArrow(digest, ", ".join([f"{group} {kind}", *[f"{n} string" for n in names]])))
