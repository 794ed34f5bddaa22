"""Reports over the billing log, which keeps the moment of every charge.

The star schema pairs a charge with everything its user ever had. Here each
charge counts once, with what the user had when charged. All jobs order a
user's rows with ``running_totals``, so an account with a large share of all
charges is spread over many tasks.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subscription_warehouse.functions import cents, load_epoch_seconds, net_revenue, utc_date
from subscription_warehouse.operators import running_totals
from subscription_warehouse.schemas import ACCEPTED_VALUES
from subscription_warehouse.session import ensure_checkpoint_dir

# Months over which a charge of each recurring term is spread.
TERM_MONTHS = {"Weekly": 1, "Monthly": 1, "Yearly": 12, "Quinquennal": 60}


def _versions(rows: DataFrame, loaded: Column, name: str, *columns: str) -> DataFrame:
    """(user_id, at, <name>): versions that compare by load time, then id, then values."""
    return rows.select("user_id", (loaded * 1_000_000).alias("at"),
                       F.struct(loaded.alias("loaded"), "id", *columns).alias(name)).where("at is not null")


def transactions_at_charge_time(charge_log: DataFrame, subscriptions: DataFrame, app_user: DataFrame,
                                **options) -> DataFrame:
    """Every distinct charge once, with the subscription and address that its user had at that moment.

    That is the newest row loaded at or before the charge. Charges and
    versions are put in one order per user, where the newest version so far is
    a running maximum: one shuffle serves both lookups, and no user's charges
    are paired with all of their versions. Charges without a user, a time or an
    earlier version have NULLs.
    """
    charges = charge_log.withColumns({"at": F.unix_micros("charged_at"), "charge": F.lit(True)})
    subscribed = _versions(subscriptions, load_epoch_seconds("dt_current_timestamp"), "subscription",
                           "plan", "status", "subscription_term")
    lived = _versions(app_user, load_epoch_seconds("dt_current_timestamp", epoch=True), "profile", "city", "country")
    events = (charges.unionByName(subscribed, allowMissingColumns=True).unionByName(lived, allowMissingColumns=True))
    known = running_totals(events, "user_id", "at", {"had": ("max", F.col("subscription")), "lived": ("max", F.col("profile"))},
                           peers=True, distinct=True, **options)
    return known.where("charge").select(
        F.col("id").alias("transaction_id"), "user_id", "charged_at",
        net_revenue("revenue", "discount_amount").alias("net_revenue"), F.col("had.id").alias("subscription_id"),
        "had.plan", "had.status", "had.subscription_term", "lived.city", "lived.country")


def _month(ts: str) -> Column:
    """Calendar months since year 0, in UTC."""
    day = utc_date(ts)
    return F.year(day) * 12 + F.month(day) - 1


def _first_day(month: Column) -> Column:
    return F.make_date(F.floor(month / 12).cast("int"), (month % 12 + 1).cast("int"), F.lit(1))


def monthly_recurring_revenue(transactions: DataFrame, charge_log: DataFrame) -> DataFrame:
    """Recurring revenue and subscribers per plan and month, each charge spread over the months of its term.

    ``transactions`` comes from ``transactions_at_charge_time``. Charges are
    summed by first month and term before they are spread. Subscribers are
    counted from marks where a user's covered months begin and end, so no user
    is listed month by month. Months after the latest charge are left out.
    """
    term = F.col("subscription_term")
    months = F.lit(None).cast("int")
    for name, length in TERM_MONTHS.items():
        months = F.when(term == name, length).otherwise(months)
    recurring = (transactions.withColumns({"month": _month("charged_at"), "months": months})
                 .where("net_revenue is not null and months is not null"))
    sums = recurring.groupBy("plan", "month", "months").agg(F.sum(cents("net_revenue")).cast("double").alias("revenue"))
    shares = (sums.select("plan", F.explode(F.sequence(F.col("month"), F.col("month") + F.col("months") - 1)).alias("month"),
                          (F.col("revenue") / F.col("months")).alias("revenue")))

    # A user has at most one row per month and term here, so these windows are small.
    covered = recurring.select("plan", "user_id", "month", (F.col("month") + F.col("months")).alias("end")).distinct()
    earlier = Window.partitionBy("plan", "user_id").orderBy("month", "end").rowsBetween(Window.unboundedPreceding, -1)
    added = (covered.withColumn("month", F.greatest("month", F.max("end").over(earlier))).where(F.col("month") < F.col("end")))
    marks = added.select("plan", F.inline(F.array(F.struct(F.col("month").alias("month"), F.lit(1).alias("change")),
                                                  F.struct(F.col("end").alias("month"), F.lit(-1).alias("change")))))
    by_month = (shares.groupBy("plan", "month").agg(F.sum("revenue").alias("recurring_revenue"))
                .unionByName(marks.groupBy("plan", "month").agg(F.sum("change").alias("change")), allowMissingColumns=True)
                .groupBy("plan", "month").agg(F.max("recurring_revenue").alias("recurring_revenue"), F.sum("change").alias("change")))
    so_far = Window.partitionBy("plan").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    latest = charge_log.agg(F.max(_month("charged_at")).alias("latest"))
    return (by_month.withColumn("subscribers", F.sum("change").over(so_far))
            .join(F.broadcast(latest), F.col("month") <= F.col("latest")).where("recurring_revenue is not null")
            .select("plan", _first_day(F.col("month")).alias("month"), "recurring_revenue", "subscribers"))


def charge_anomalies(charge_log: DataFrame, least_history: int = 5, limit: float = 4.0, **options) -> DataFrame:
    """Charges whose revenue or discount lies far outside the user's own earlier charges.

    ``revenue_z`` and ``discount_z`` are distances from the mean of all charges
    at earlier moments, in standard deviations (at least 1). They need
    ``least_history`` earlier values. Sums are exact, so results do not depend on row order.
    """
    measures = {"revenue": "revenue_z", "discount_amount": "discount_z"}
    totals = {}
    for column in measures:
        value = F.col(column).cast("decimal(18,4)")
        totals |= {f"{column}_n": ("sum", F.col(column).isNotNull().cast("long")), f"{column}_sum": ("sum", value),
                   f"{column}_squares": ("sum", value * value)}
    charges = charge_log.where("user_id is not null and charged_at is not null").withColumn("at", F.unix_micros("charged_at"))
    known = running_totals(charges, "user_id", "at", totals, distinct=True, **options)

    def distance(column: str) -> Column:
        n, total, squares = (F.col(f"{column}_{part}").cast("double") for part in ("n", "sum", "squares"))
        variance = F.greatest(squares - total * total / n, F.lit(0.0)) / (n - 1)
        return F.when(n >= least_history, (F.col(column) - total / n) / F.greatest(F.sqrt(variance), F.lit(1.0)))

    return (known.withColumns({z: distance(column) for column, z in measures.items()})
            .where((F.abs("revenue_z") > limit) | (F.abs("discount_z") > limit))
            .select(F.col("id").alias("transaction_id"), "user_id", "charged_at", "revenue", "discount_amount", *measures.values()))


def retention_by_cohort(charge_log: DataFrame) -> DataFrame:
    """For users first charged in the same month: the share charged again, for every month up to the latest.

    Each user becomes a set of months first, whose size is bounded by the calendar.
    """
    users = (charge_log.where("user_id is not null and charged_at is not null").groupBy("user_id")
             .agg(F.collect_set(_month("charged_at")).alias("months")))
    active = (users.select(F.array_min("months").alias("cohort"), F.explode("months").alias("month"))
              .groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("active_users")))
    # One row per cohort and month with charges.
    cohorts = (active.withColumn("latest", F.max("month").over(Window.partitionBy())).where("cohort = month")
               .select("cohort", F.col("active_users").alias("cohort_users"), F.explode(F.sequence("cohort", "latest")).alias("month")))
    n = F.coalesce("active_users", F.lit(0).cast("long"))
    return cohorts.join(active, ["cohort", "month"], "left").select(
        _first_day(F.col("cohort")).alias("cohort_month"), (F.col("month") - F.col("cohort")).alias("months_since"),
        "cohort_users", n.alias("active_users"), (n / F.col("cohort_users")).alias("retention"))


def charge_ledger(details: DataFrame, charge_log: DataFrame) -> DataFrame:
    """Every charge of two tables that each lack some, once, telling which table has it.

    A charge is a distinct (id, user_id, revenue, discount_amount), as unrelated
    charges may share an id. Quantity and rating come from its latest copy in
    ``details``, the time from its latest copy in ``charge_log``; greater values
    decide between copies of the same moment. Copies are combined before the one shuffle.
    """
    key = ["id", "user_id", "revenue", "discount_amount"]
    both = (details.select(*key, F.struct("synced_at", "quantity", "rating").alias("detail"))
            .unionByName(charge_log.select(*key, F.struct("synced_at", "charged_at").alias("logged")), allowMissingColumns=True))
    return both.groupBy(*key).agg(F.max("detail").alias("detail"), F.max("logged").alias("logged")).select(
        F.col("id").alias("transaction_id"), *key[1:], "detail.quantity", "detail.rating", "logged.charged_at",
        F.col("detail").isNotNull().alias("in_details"), F.col("logged").isNotNull().alias("in_log"))


def last_charge_day(charge_log: DataFrame) -> date | None:
    """The UTC day of the latest charge."""
    return charge_log.select(utc_date(F.max("charged_at"))).first()[0]


def revenue_forecast(transactions: DataFrame, charge_log: DataFrame, from_day: date | None = None,
                     days: int = 28, window: int = 42) -> DataFrame:
    """Forecast each plan's daily net revenue for ``days`` days from ``from_day`` (default: after the last charge).

    ``transactions`` are those at charge time. A plan's daily mean over the last
    ``window`` days goes on growing at the rate by which the revenue of all plans
    changed from the window before. The rate is shared because single plans have
    too few charges for one of their own, and kept within halving and 2.5 times a
    window. Only charges before ``from_day`` count. Returns plan, day, forecast and
    actual (NULL after the last charge's day).
    """
    last_day = last_charge_day(charge_log)
    if from_day is None:
        if last_day is None:
            raise ValueError("without charges from_day is needed")
        from_day = last_day + timedelta(days=1)
    plans = ACCEPTED_VALUES[("subscriptions", "plan")]
    spark = transactions.sparkSession
    ensure_checkpoint_dir(spark)
    # One row per plan and day, used several times below.
    daily = (transactions.where(F.col("plan").isin(*plans) & F.col("net_revenue").isNotNull() & F.col("charged_at").isNotNull())
             .groupBy("plan", utc_date("charged_at").alias("day"))
             .agg(F.sum(cents("net_revenue")).cast("double").alias("revenue")).checkpoint())

    ago = F.date_diff(F.lit(from_day), "day")
    recent = F.coalesce(F.sum(F.when(ago.between(1, window), F.col("revenue"))), F.lit(0.0))
    earlier = F.coalesce(F.sum(F.when(ago.between(window + 1, 2 * window), F.col("revenue"))), F.lit(0.0))
    new, old = daily.agg(recent, earlier).first()
    growth = min(2.5, max(0.5, new / old)) if old > 0 else 1.0

    levels = daily.groupBy("plan").agg((recent / window).alias("level"))
    calendar = F.sequence(F.lit(from_day), F.lit(from_day + timedelta(days=days - 1)))
    # The mean stands for the middle of its window.
    ahead = F.date_diff("day", F.lit(from_day)) + (window + 1) / 2
    forecast = F.coalesce("level", F.lit(0.0)) * F.pow(F.lit(growth), ahead / window)
    return (spark.createDataFrame([(p,) for p in plans], "plan string").withColumn("day", F.explode(calendar))
            .join(levels, "plan", "left").join(daily, ["plan", "day"], "left")
            .select("plan", "day", F.round(forecast, 2).alias("forecast"),
                    F.when(F.col("day") <= F.lit(last_day), F.coalesce("revenue", F.lit(0.0))).alias("actual")))
