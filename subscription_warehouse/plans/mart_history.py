"""What both finance marts showed after each daily copy.

A mart total is a sum over users: the user's charges, times the number of card,
token and bank combinations, times the number of subscription rows of the plan. All
of these only grow, on the days their rows arrive. So the rows are first summed
per user and day, each user's running totals give the mart's total after each of
these days, and only its change is added up per plan. No day is computed anew from
the raw tables, and a user with very many charges has at most one row per day.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subscription_warehouse.functions import cents, net_revenue, utc_date
from subscription_warehouse.plans.marts import money, ratio

# Per user and day: charges, those with a net revenue, those with a discount, and both sums in cents.
CHARGE_TOTALS = ("charges", "nets", "discounts", "net_cents", "discount_cents")
MULTIPLIERS = ("credit_card", "stripe", "bank")


def _dated(df: DataFrame) -> DataFrame:
    return df.withColumn("day", utc_date("synced_at"))


def _user_days(raw: dict[str, DataFrame]) -> DataFrame:
    """What each user's new charges, cards, tokens and bank rows of a day add."""
    net = cents(net_revenue("revenue", "discount_amount"))
    charges = _dated(raw["subscription_details"]).groupBy("user_id", "day").agg(
        F.count(F.lit(1)).alias("charges"), F.count(net).alias("nets"), F.count("discount_amount").alias("discounts"),
        F.coalesce(F.sum(net), F.lit(0)).alias("net_cents"),
        F.coalesce(F.sum(cents("discount_amount")), F.lit(0)).alias("discount_cents"))
    links = [_dated(raw[t]).groupBy("user_id", "day").agg(F.count(F.lit(1)).alias(t)) for t in MULTIPLIERS]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [charges, *links]).where("user_id IS NOT NULL")


def _plan_days(subscriptions: DataFrame) -> DataFrame:
    """Per user, plan and day: new pairs of a user's subscription row and a row with the same id.

    A pair exists from the day on which the later of its two rows arrived.
    """
    rows = _dated(subscriptions)
    own = rows.where("user_id IS NOT NULL").groupBy("id", "user_id", "day").agg(F.count(F.lit(1)).alias("n"))
    plans = rows.groupBy("id", "plan", F.col("day").alias("plan_day")).agg(F.count(F.lit(1)).alias("m"))
    return (own.join(plans, "id").groupBy("user_id", "plan", F.greatest("day", "plan_day").alias("day"))
            .agg(F.sum(F.col("n") * F.col("m")).alias("pairs")))


def mart_history(raw: dict[str, DataFrame]) -> DataFrame:
    """Both marts as of every day on which a raw row arrived: as_of_day, plan, total_net_revenue, avg_discount_amount.

    A plan appears from the first day on which it has a joined charge.
    """
    plan_days = _plan_days(raw["subscriptions"])
    user_plans = plan_days.select("user_id", "plan").distinct()
    steps = (_user_days(raw).join(user_plans, "user_id").unionByName(plan_days, allowMissingColumns=True)
             .groupBy("user_id", "plan", "day")
             .agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in (*CHARGE_TOTALS, *MULTIPLIERS, "pairs")]))

    in_order = Window.partitionBy("user_id", "plan").orderBy("day")
    so_far = {c: F.sum(c).over(in_order) for c in (*CHARGE_TOTALS, *MULTIPLIERS, "pairs")}
    copies = reduce(lambda a, b: a * b, [F.greatest(so_far[t], F.lit(1)) for t in MULTIPLIERS], so_far["pairs"])
    totals = steps.select("user_id", "plan", "day", *[(so_far[c] * copies).alias(c) for c in CHARGE_TOTALS])
    changes = totals.select("plan", "day", *[
        (F.col(c) - F.coalesce(F.lag(c).over(in_order), F.lit(0))).alias(c) for c in CHARGE_TOTALS])

    # Every arrival day gets a row of each plan; a plan has one row per day at most.
    days = reduce(DataFrame.union, [_dated(df).select("day").distinct() for df in raw.values()]).distinct()
    last_day = days.agg(F.max("day")).first()[0]
    by_day = Window.partitionBy("plan").orderBy("day")
    saved = (changes.groupBy("plan", "day").agg(*[F.sum(c).alias(c) for c in CHARGE_TOTALS])
             .select("plan", "day", F.lead("day").over(by_day).alias("next_day"),
                     *[F.sum(c).over(by_day).alias(c) for c in CHARGE_TOTALS]))
    until = F.coalesce(F.date_sub("next_day", 1), F.lit(last_day))
    return (saved.where("charges > 0").withColumn("day", F.explode(F.sequence("day", until)))
            .join(F.broadcast(days), "day", "left_semi")  # one row per calendar day at most
            .select(F.col("day").alias("as_of_day"), "plan",
                    F.when(F.col("nets") > 0, money(F.col("net_cents"))).alias("total_net_revenue"),
                    ratio(F.col("discount_cents"), F.col("discounts")).alias("avg_discount_amount")))
