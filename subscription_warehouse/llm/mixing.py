"""Mixing sources to target weights along a time-varying curriculum.

Every source has a schedule of sampling weights over the training run. The
integral of a schedule is the source's overall weight and decides how many
words it contributes; the running integral says how many of them are due at
any moment. Inverting that running demand gives each document its position in
the run, and sorting by position yields the training order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subscription_warehouse.session import ensure_checkpoint_dir

# Words are runs of characters other than space and the control characters
# from tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"

# Weights at evenly spaced moments from the start to the end of training.
# Their integrals are 5, 2 and 1: the heavy source fades out, the light one
# grows. Sources take the schedules in turn, in the order of their names.
DEFAULT_SCHEDULES = ((7.5, 5.0, 2.5), (2.0, 2.0, 2.0), (0.5, 1.0, 1.5))


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _running_integral(schedule: Sequence[float]) -> list[float]:
    """Area under the straight lines between the weights, from 0 up to each moment."""
    step = 1.0 / (len(schedule) - 1)
    areas = [0.0]
    for left, right in zip(schedule, schedule[1:]):
        areas.append(areas[-1] + (left + right) / 2 * step)
    return areas


def source_targets(sizes: DataFrame, schedules: Sequence[Sequence[float]], share: float,
                   max_repeats: float) -> DataFrame:
    """Words each source contributes: (source, source_size, target, pick).

    ``sizes`` has one row per source with its ``source_size``. All sources
    together contribute ``share`` times their size, split by weight, but none
    more than ``max_repeats`` times its own size; what a capped source cannot
    give is shared among the others by weight. Sorted by size per weight, a
    source is capped exactly when its cap does not exceed its part of what the
    sources before it leave over. ``pick`` is the source's index in ``schedules``.
    """
    weights = F.array(*[F.lit(float(_running_integral(s)[-1])) for s in schedules])
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    # These windows hold one row per source.
    ranked = (sizes.withColumn("pick", F.pmod(F.row_number().over(by_name) - 1, F.lit(len(schedules))))
              .withColumn("weight", F.element_at(weights, F.col("pick") + 1))
              .withColumn("cap", F.col("source_size") * F.lit(float(max_repeats))))
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    later = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    every = Window.partitionBy()
    wanted = F.sum("source_size").over(every) * F.lit(float(share))
    level = (wanted - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0))) / F.sum("weight").over(later)
    judged = ranked.withColumn("wanted", wanted).withColumn("capped", F.col("cap") <= level * F.col("weight"))
    kept = F.sum(F.when(F.col("capped"), F.col("cap")).otherwise(0.0)).over(every)
    open_weight = F.sum(F.when(F.col("capped"), 0.0).otherwise(F.col("weight"))).over(every)
    return judged.select(
        "source", "source_size",
        F.when(F.col("capped"), F.col("cap"))
        .otherwise((F.col("wanted") - kept) * F.col("weight") / F.nullif(open_weight, F.lit(0.0)))
        .alias("target"), "pick")


def _moment(demand: Column, pick: Column, schedules: Sequence[Sequence[float]]) -> Column:
    """Time at which the running integral of a schedule reaches the fraction ``demand`` of its total."""
    moment = F.lit(None).cast("double")
    for index, schedule in enumerate(schedules):
        areas, step = _running_integral(schedule), 1.0 / (len(schedule) - 1)
        due = demand * areas[-1]
        inverse = F.lit(1.0)
        for k in reversed(range(len(schedule) - 1)):
            left, slope = schedule[k], (schedule[k + 1] - schedule[k]) / step
            area = due - areas[k]
            root = F.sqrt(F.greatest(F.lit(0.0), left * left + 2 * slope * area))
            passed = F.when(left + root > 0, 2 * area / (left + root)).otherwise(0.0)
            inverse = F.when(due <= areas[k + 1], k * step + F.least(passed, F.lit(step))).otherwise(inverse)
        moment = F.when(pick == index, inverse).otherwise(moment)
    return moment


def mix_sources(docs: DataFrame, schedules: Sequence[Sequence[float]] = DEFAULT_SCHEDULES,
                share: float = 1.5, max_repeats: int = 2, pieces: int = 1024) -> DataFrame:
    """Plan the training order of ``docs`` (doc_id, source, text): one row per document.

    Returns doc_id, size (words), source, source_size, target, taken (words
    the mix takes from the document, repeats counted) and positions: the
    moments in [0, 1] at which the document is read, none if it is left out.
    Rows come sorted by first position.

    Documents of a source are read in an order fixed by a hash of their id.
    Their running size is summed inside hash ``pieces`` and a table of piece
    totals supplies the offsets, so a source with most of the rows is still
    summed by many tasks. A source is read again from the start until its
    target is reached, at most ``max_repeats`` times; a document is taken when
    its middle word is due. Null and empty texts have size 0; a null source is
    a source of its own, after all others. Repeated rows count each.
    """
    if any(len(s) < 2 or min(s) < 0 or max(s) <= 0 for s in schedules):
        raise ValueError("a schedule needs two or more weights, none negative and not all zero")
    ensure_checkpoint_dir(docs.sparkSession)
    # Only ids, sources and sizes are kept, so that the texts are scanned once.
    sized = (docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
             .withColumn("spot", F.xxhash64("doc_id", "size"))
             .withColumn("piece", F.pmod("spot", F.lit(pieces)).cast("int")).checkpoint())
    totals = sized.groupBy("source", "piece").agg(F.sum("size").alias("piece_size"))
    targets = source_targets(totals.groupBy("source").agg(F.sum("piece_size").alias("source_size")),
                             schedules, share, max_repeats).withColumnRenamed("source", "of")
    before = Window.partitionBy("source").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = (totals.withColumn("start", F.coalesce(F.sum("piece_size").over(before), F.lit(0)))
              .join(targets, F.col("source").eqNullSafe(F.col("of")))
              .select("of", F.col("piece").alias("at"), "start", "source_size", "target", "pick"))
    running = (Window.partitionBy("source", "piece").orderBy("spot", "doc_id")
               .rowsBetween(Window.unboundedPreceding, -1))
    placed = (sized.withColumn("inside", F.coalesce(F.sum("size").over(running), F.lit(0)))
              .join(starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("piece") == F.col("at"))))
    middle = F.col("start") + F.col("inside") + F.col("size") / 2
    due = F.filter(
        F.transform(F.sequence(F.lit(0), F.lit(max_repeats - 1)), lambda turn: middle + turn * F.col("source_size")),
        lambda word: word < F.col("target"))
    moments = F.transform(due, lambda word: _moment(word / F.col("target"), F.col("pick"), schedules))
    return (placed.withColumn("positions", moments)
            .select("doc_id", "size", "source", "source_size", "target",
                    (F.size("positions") * F.col("size")).cast("long").alias("taken"), "positions")
            .orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), "doc_id"))


def in_training_order(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """``docs`` as the mix reads them: repeated or left out as planned, sorted by position.

    ``mix`` comes from ``mix_sources`` over the same documents. A document id
    that several rows share takes the plan of its first row in the mix.
    """
    plan = (mix.groupBy(F.col("doc_id").alias("__id")).agg(F.max("positions").alias("__positions"))
            .where(F.size("__positions") > 0))
    columns = [F.col(f"`{c}`") for c in docs.columns]
    return (docs.join(plan, F.col("doc_id").eqNullSafe(F.col("__id")))
            .select(*columns, F.explode("__positions").alias("__position"))
            .orderBy("__position", "doc_id").drop("__position"))
