"""Running totals within groups, also where one group holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subscription_warehouse.operators.skew import heavy_keys
from subscription_warehouse.session import ensure_checkpoint_dir

_MERGES = {
    "sum": lambda a, b: F.coalesce(a + b, a, b),
    "max": lambda a, b: F.greatest(a, b),
}


def _large_group_cuts(df: DataFrame, key: str, at: str, pieces: int, least_rows: int) -> DataFrame | None:
    """(key, _cuts) for keys that hold more than one of ``pieces`` equal parts of the rows; None if there is none.

    ``_cuts`` are values of ``at`` that divide such a key into parts of about that size.
    """
    rows = df.select(key, at)
    n = rows.count()
    if n < least_rows:
        return None
    large = heavy_keys(rows, key, max(1 / pieces, least_rows / n), total=n).select(key, "share").checkpoint()
    if large.isEmpty():
        return None
    grid = F.array(*[F.lit(i / pieces) for i in range(1, pieces)])
    # A key with a tenth of all rows needs a tenth of the cuts.
    every = F.greatest(F.lit(1), F.floor(1 / F.col("share"))).cast("int")
    return (rows.join(F.broadcast(large), key).groupBy(key, "share").agg(F.percentile_approx(at, grid).alias("_grid"))
            .select(key, F.array_distinct(F.filter("_grid", lambda cut, i: (i + 1) % every == 0)).alias("_cuts"))
            .checkpoint())


def running_totals(df: DataFrame, key: str, at: str, totals: dict[str, tuple[str, Column]], *, peers: bool = False,
                   then: Sequence[str] = (), distinct: bool = False, pieces: int = 512,
                   least_rows: int = 100_000) -> DataFrame:
    """Add totals over the earlier rows of the same ``key``, in the order of the whole number ``at``.

    ``totals`` maps each new column to ``("sum" | "max", what)``. Rows with an
    equal ``at`` count as earlier only with ``peers`` (then a row counts
    itself, too), or if they come first by the columns ``then``. A total over
    no row is NULL, as are all totals of rows whose key or ``at`` is NULL.
    ``distinct`` drops repeated rows first.

    A window per key would sort each key in one task. A key with more than one
    of ``pieces`` equal parts of all rows (and ``least_rows`` or more) is cut
    by ``at`` into parts of about that size; each is totalled by itself, then
    gets the totals of the parts before it. There are at most about twice
    ``pieces`` such parts, so their totals can be broadcast. Rows with the
    same key and ``at`` always stay together.
    """
    ensure_checkpoint_dir(df.sparkSession)
    placed = df.where(F.col(key).isNotNull() & F.col(at).isNotNull())
    idle = df.where(F.col(key).isNull() | F.col(at).isNull())
    cuts = _large_group_cuts(placed, key, at, pieces, least_rows)
    group = [key]
    if cuts is not None:
        part = F.when(F.col("_cuts").isNotNull(), F.size(F.filter("_cuts", lambda cut: cut < F.col(at))))
        placed = placed.join(F.broadcast(cuts), key, "left").withColumn("_part", part).drop("_cuts")
        group.append("_part")
    if distinct:
        # Equal rows share their group, so the shuffle by group serves the windows as well.
        placed = placed.repartition(*group).dropDuplicates()
        idle = idle.dropDuplicates()
    window = Window.partitionBy(*group).orderBy(at, *then)
    frame = (window.rowsBetween(Window.unboundedPreceding, -1) if then
             else window.rangeBetween(Window.unboundedPreceding, 0 if peers else -1))
    out = placed.withColumns({name: getattr(F, how)(what).over(frame) for name, (how, what) in totals.items()})
    if cuts is not None:
        parts = placed.where("_part is not null").groupBy(*group).agg(
            *[getattr(F, how)(what).alias(name) for name, (how, what) in totals.items()])
        before = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
        earlier = parts.select(*group, *[getattr(F, how)(name).over(before).alias(f"_{name}_before")
                                         for name, (how, _) in totals.items()])
        out = (out.join(F.broadcast(earlier), group, "left")
               .withColumns({name: _MERGES[how](F.col(name), F.col(f"_{name}_before")) for name, (how, _) in totals.items()})
               .drop("_part", *[f"_{name}_before" for name in totals]))
    return out.select(*df.columns, *totals).unionByName(idle, allowMissingColumns=True)
