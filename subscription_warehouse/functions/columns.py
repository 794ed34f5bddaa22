"""Column expressions: strict casts, zone-free time handling, surrogate keys, money.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation. None depends on the session time zone: load times are UTC by
definition and the results must not move when a session runs elsewhere.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_NTZ = "1970-01-01 00:00:00"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_long(c: Column | str, column_name: str) -> Column:
    """Base-10 text (or a number) as a 64-bit integer; leading zeros are lost.

    NULL stays NULL. Any other non-numeric text stops the job with an error
    naming the column, never the value (the columns hold account numbers).
    The check does not depend on the session's ANSI setting.
    """
    text = _col(c).cast("string")
    value = text.try_cast("long")
    return (
        F.when(text.isNull(), F.lit(None).cast("long"))
        .when(text.rlike(r"\A-?[0-9]+\z") & value.isNotNull(), value)
        .otherwise(F.raise_error(F.lit(f"not a whole number in column {column_name}")).cast("long"))
    )


def epoch_to_timestamp(c: Column | str) -> Column:
    """Epoch seconds (number or text) to a zone-less timestamp of UTC wall time."""
    return F.timestamp_add("SECOND", strict_long(c, "dt_current_timestamp"),
                           F.lit(EPOCH_NTZ).cast("timestamp_ntz"))


def utc_timestamp_ntz(ts: Column | str) -> Column:
    """The UTC wall time of an instant (TIMESTAMP) as a zone-less timestamp."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(ts)), F.lit(EPOCH_NTZ).cast("timestamp_ntz"))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar day of an instant (TIMESTAMP), whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def load_epoch_seconds(c: Column | str, epoch: bool = False) -> Column:
    """Load time in epoch seconds.

    Text loads are ``yyyy-MM-dd HH:mm:ss`` in UTC; unparsable text gives NULL.
    With ``epoch=True`` the column already holds epoch seconds (``app_user``).
    """
    if epoch:
        return _col(c).cast("long")
    parsed = F.try_to_timestamp(F.concat(_col(c), F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX"))
    return F.when(_col(c).rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"), F.unix_seconds(parsed))


def timestamp_key_text(ts: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss.SSS`` text of a zone-less timestamp, for keys."""
    c = _col(ts)
    return F.concat(F.substring(c.cast("string"), 1, 19), F.date_format(c, ".SSS"))


def double_key_text(c: Column | str) -> Column:
    """Full text of a double, so that only equal numbers agree; -0.0 counts as 0.0."""
    col = _col(c)
    return F.when(col == 0, F.lit("0.0")).otherwise(col.cast("string"))


def surrogate_key(*texts: Column) -> Column:
    """Deterministic 32-hex-digit key over already-texted parts.

    Each part is preceded by its length and NULL is marked without one, so
    keys agree exactly when all parts do (NULLs equal to NULLs), whatever
    characters the parts hold. Keys are stable across runs and sizes.
    """
    return F.md5(F.concat(*[F.coalesce(F.concat(F.length(t), F.lit(":"), t), F.lit("null;")) for t in texts]))


def calendar_parts(ts: Column | str) -> dict[str, Column]:
    """Calendar fields of a zone-less timestamp.

    Day of week runs Monday 1 to Sunday 7; the week is the ISO week while the
    year stays the calendar year (2024-12-30 is week 1 of 2024).
    """
    c = _col(ts)
    return {
        "hour": F.hour(c),
        "day_of_month": F.dayofmonth(c),
        "day_of_week": (F.weekday(c) + 1).cast("int"),
        "week": F.weekofyear(c),
        "month": F.month(c),
        "quarter": F.quarter(c),
        "year": F.year(c),
    }


def net_revenue(revenue: Column | str, discount: Column | str) -> Column:
    """Revenue minus discount: not times quantity, may be negative, NULL if either is."""
    return _col(revenue) - _col(discount)


def cents(c: Column | str) -> Column:
    """A money value rounded to whole cents, as an exact decimal."""
    return F.round(_col(c), 2).cast("decimal(18,2)")


def cent_sum(c: Column | str) -> Column:
    """Exact sum of money values in cents, returned as double (NULL if all are NULL).

    Floating-point sums depend on the order rows arrive in; a decimal sum
    does not, so results repeat exactly across runs and partitionings.
    """
    return F.sum(cents(c)).cast("decimal(38,2)").cast("double")


def split_expiry(c: Column | str) -> tuple[Column, Column]:
    """``yyyy-MM-01`` text to (year, month) text, keeping the zero padding."""
    col = _col(c)
    return F.split_part(col, F.lit("-"), F.lit(1)), F.split_part(col, F.lit("-"), F.lit(2))


def cast_columns(df, types: dict[str, str]):
    """Strict casts of several columns: 'long' and 'double' fail the job on malformed text,
    'timestamp_ntz' reads epoch seconds (number or text) as zone-less UTC wall time."""
    exprs = []
    for name in df.columns:
        target = types.get(name)
        if target is None:
            exprs.append(F.col(name))
        elif target == "long":
            exprs.append(strict_long(name, name).alias(name))
        elif target == "double":
            text = F.col(name).cast("string")
            value = text.try_cast("double")
            exprs.append(F.when(text.isNull(), F.lit(None).cast("double"))
                         .when(value.isNotNull(), value)
                         .otherwise(F.raise_error(F.lit(f"not a number in column {name}")).cast("double"))
                         .alias(name))
        elif target == "timestamp_ntz":
            exprs.append(epoch_to_timestamp(name).alias(name))
        else:
            raise ValueError(f"unsupported target type {target!r} for column {name}")
    return df.select(*exprs)


def stamp_batch(df, at: str, style: str = "text"):
    """Add a batch's load time ``at`` ('yyyy-MM-dd HH:mm:ss', UTC) as ``dt_current_timestamp``.

    ``style='text'`` stores the text, ``style='epoch'`` epoch seconds (as the
    profile table does). ``at`` is a parameter so reruns give the same rows.
    """
    if style == "text":
        value = F.lit(at)
    elif style == "epoch":
        value = F.unix_seconds(F.to_timestamp(F.lit(at + "Z"), "yyyy-MM-dd HH:mm:ssX"))
    else:
        raise ValueError("style must be 'text' or 'epoch'")
    return df.withColumn("dt_current_timestamp", value)
