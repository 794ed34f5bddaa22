"""Finance marts and other reports over the fact table and its subscription join.

Every report here is an aggregate over fact rows, and a fact row is a charge
paired with one of its user's link combinations. Aggregates that decompose
(sums and counts) are therefore computed in two steps: charges are first
summed per user (a hash aggregate with map-side partial sums, so the account
holding a tenth of all charges becomes one row early), then those per-user
sums are joined to the small per-user link rows and summed per group. The
result equals aggregating the fully joined fact row by row, without ever
materialising the fanned-out rows or shuffling them.

Money is summed exactly in cents (decimal) and returned as double.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subscription_warehouse.functions import cents, net_revenue


def _net() -> Column:
    return net_revenue("revenue", "discount_amount")


def _both() -> Column:
    return F.col("revenue").isNotNull() & F.col("discount_amount").isNotNull()


def user_charge_summary(stg_details: DataFrame) -> DataFrame:
    """Per user_id (NULL is one group): counts and exact cent sums of the charges."""
    return stg_details.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("charges"),
        F.sum(cents(_net())).alias("net_cents"),
        F.sum(cents("discount_amount")).alias("discount_cents"),
        F.count("discount_amount").alias("discounts"),
        F.sum("quantity").alias("quantity_sum"),
        F.count("quantity").alias("quantities"),
        F.sum("rating").alias("rating_sum"),
        F.count("rating").alias("ratings"),
        F.count(F.when(F.col("rating").isin(1, 2), 1)).alias("low_ratings"),
        F.sum(F.when(_both(), cents("revenue"))).alias("gross_both_cents"),
        F.sum(F.when(_both(), cents("discount_amount"))).alias("discount_both_cents"),
        F.count(F.when(_both(), 1)).alias("both_rows"),
        F.count(F.when(_both() & (F.col("discount_amount") > F.col("revenue")), 1)).alias("over_discounted"),
    )


def money(total: Column) -> Column:
    """An exact cent total as double."""
    return total.cast("decimal(38,2)").cast("double")


def ratio(numerator: Column, denominator: Column) -> Column:
    """Double division, NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def plan_rows(summary: DataFrame, links_with_plan: DataFrame) -> DataFrame:
    """Per-user charge sums paired with each of the user's subscription link rows.

    Each link row carries ``weight``, the number of fact rows per charge it
    stands for; aggregate with :func:`wsum`.
    """
    return summary.join(links_with_plan, "user_id", "inner")


def wsum(column: str) -> Column:
    """Sum of a per-user total over link rows, each counted ``weight`` times."""
    return F.sum(F.col(column) * F.col("weight"))


def net_revenue_by_plan(summary: DataFrame, links_with_plan: DataFrame) -> DataFrame:
    """Total net revenue per plan (exact text, NULL one group); no ranking or limit."""
    return (plan_rows(summary, links_with_plan).groupBy("plan")
            .agg(money(wsum("net_cents")).alias("total_net_revenue")))


def avg_discount_by_plan(summary: DataFrame, links_with_plan: DataFrame) -> DataFrame:
    """Unweighted mean discount per plan over charges with a discount."""
    return (plan_rows(summary, links_with_plan).groupBy("plan")
            .agg(ratio(wsum("discount_cents"), wsum("discounts")).alias("avg_discount_amount")))


def revenue_by_plan_and_status(summary: DataFrame, links_with_plan: DataFrame) -> DataFrame:
    return (plan_rows(summary, links_with_plan).groupBy("plan", "status")
            .agg(wsum("charges").cast("long").alias("rows"),
                 money(wsum("net_cents")).alias("total_net_revenue"),
                 ratio(wsum("quantity_sum"), wsum("quantities")).alias("avg_quantity")))


def revenue_by_payment_method(summary: DataFrame, links_with_plan: DataFrame) -> DataFrame:
    return (plan_rows(summary, links_with_plan).groupBy("payment_method")
            .agg(wsum("charges").cast("long").alias("rows"),
                 money(wsum("net_cents")).alias("total_net_revenue"),
                 money(wsum("discount_cents")).alias("total_discount")))


def rating_by_plan(summary: DataFrame, links_with_plan: DataFrame) -> DataFrame:
    return (plan_rows(summary, links_with_plan).groupBy("plan")
            .agg(wsum("ratings").cast("long").alias("rated"),
                 ratio(wsum("rating_sum"), wsum("ratings")).alias("avg_rating"),
                 ratio(wsum("low_ratings"), wsum("ratings")).alias("low_share")))


def discount_share_by_plan(summary: DataFrame, links_with_plan: DataFrame) -> DataFrame:
    """Discount over gross revenue per plan, over charges with both amounts."""
    return (plan_rows(summary, links_with_plan).groupBy("plan")
            .agg(wsum("both_rows").alias("_rows"),
                 money(wsum("gross_both_cents")).alias("gross"),
                 money(wsum("discount_both_cents")).alias("discount"),
                 wsum("over_discounted").cast("long").alias("over_discounted"))
            .where(F.col("_rows") > 0)
            .select("plan", "gross", "discount",
                    ratio(F.col("discount"), F.col("gross")).alias("discount_share"),
                    "over_discounted"))


def net_revenue_by_plan_and_month(summary: DataFrame, links_with_plan: DataFrame,
                                  dim_date_df: DataFrame) -> DataFrame:
    """Net revenue per plan and calendar month of the user's load date."""
    dated = links_with_plan.join(dim_date_df.select("date_id", "year", "month"), "date_id", "left")
    return (plan_rows(summary, dated).groupBy("plan", "year", "month")
            .agg(wsum("charges").cast("long").alias("rows"),
                 money(wsum("net_cents")).alias("total_net_revenue")))


def link_multiplicity(links: DataFrame) -> DataFrame:
    """Fact rows per charge of each user: the number of the user's link rows."""
    return links.groupBy("user_id").agg(F.count(F.lit(1)).alias("_fanout"))


def fact_user_totals(summary: DataFrame, links: DataFrame) -> DataFrame:
    """Per user (NULL one group) totals over fact rows: charge sums times link fan-out."""
    m = F.coalesce(F.col("_fanout"), F.lit(1))
    return (summary.join(link_multiplicity(links), "user_id", "left")
            .select("user_id",
                    (F.col("charges") * m).alias("rows"),
                    (F.col("net_cents") * m).alias("net_cents")))


def revenue_by_card_type(summary: DataFrame, links: DataFrame, dim_credit_card_df: DataFrame) -> DataFrame:
    """Net revenue per card type: fact rows inner-joined to the card dimension by card id."""
    typed = links.join(dim_credit_card_df.select("credit_card_id", "credit_card_type"),
                       "credit_card_id", "inner")
    return (summary.join(typed, "user_id", "inner").groupBy("credit_card_type")
            .agg(F.sum("charges").cast("long").alias("rows"),
                 money(F.sum("net_cents")).alias("total_net_revenue")))


def revenue_by_country(summary: DataFrame, links: DataFrame, stg_user_df: DataFrame) -> DataFrame:
    """Net revenue and paying users per country of the user's newest address."""
    totals = fact_user_totals(summary, links)
    countries = stg_user_df.where(F.col("user_id").isNotNull()).select("user_id", "country")
    return (totals.join(countries, "user_id", "left").groupBy("country")
            .agg(F.sum("rows").cast("long").alias("rows"),
                 F.count("user_id").alias("users"),
                 money(F.sum("net_cents")).alias("total_net_revenue")))


def top_users_by_net_revenue(summary: DataFrame, links: DataFrame, k: int = 100) -> DataFrame:
    """The k users with the highest fact net revenue; ties by user_id (binary order)."""
    totals = (fact_user_totals(summary, links)
              .where(F.col("user_id").isNotNull() & F.col("net_cents").isNotNull())
              .select("user_id", money(F.col("net_cents")).alias("total_net_revenue"),
                      F.col("rows").cast("long").alias("rows")))
    top = totals.orderBy(F.desc("total_net_revenue"), F.asc("user_id")).limit(k)
    w = Window.orderBy(F.desc("total_net_revenue"), F.asc("user_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"),
                      "user_id", "total_net_revenue", "rows")


def revenue_inflation_by_plan(stg_details: DataFrame, summary: DataFrame,
                              links_with_plan: DataFrame) -> DataFrame:
    """Reported plan revenue against the revenue of distinct (charge, plan) pairs."""
    from subscription_warehouse.operators import salted_join

    reported = net_revenue_by_plan(summary, links_with_plan)
    user_plans = links_with_plan.select("user_id", "plan").distinct()
    charges = stg_details.select(F.col("subscription_details_id").alias("transaction_id"),
                                 "user_id", _net().alias("net_revenue"))
    pairs = (salted_join(charges, user_plans, "user_id", "inner")
             .groupBy("transaction_id", "plan").agg(F.max("net_revenue").alias("net_revenue")))
    distinct_totals = pairs.groupBy("plan").agg(
        money(F.sum(cents("net_revenue"))).alias("distinct_charges"))
    joined = reported.alias("r").join(
        distinct_totals.alias("d"), F.col("r.plan").eqNullSafe(F.col("d.plan")), "left")
    return joined.select(
        F.col("r.plan").alias("plan"),
        F.col("r.total_net_revenue").alias("reported"),
        F.col("d.distinct_charges").alias("distinct_charges"),
        ratio(F.col("r.total_net_revenue"), F.col("d.distinct_charges")).alias("inflation"))


def approx_revenue_quantiles_by_plan(twp: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of charge revenue per plan (rank error 1/accuracy).

    ``percentile_approx`` keeps a mergeable quantile sketch per group and task,
    so no group's values are ever gathered in one place.
    """
    q = F.percentile_approx("revenue", [0.5, 0.9, 0.99], accuracy)
    return (twp.where(F.col("revenue").isNotNull()).groupBy("plan")
            .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
            .select("plan", "rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))
