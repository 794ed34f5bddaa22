"""Warehouse models, checks, reports and batch jobs as DataFrame functions."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from subscription_warehouse.sources import read_raw


class _LazyModels(dict):
    """A read-only mapping of model name to DataFrame that builds each model on first access."""

    def __init__(self, builders):
        super().__init__()
        self._builders = builders

    def __missing__(self, name: str) -> DataFrame:
        df = self._builders[name]()
        self[name] = df
        return df

    def keys(self):
        return self._builders.keys()


class Warehouse:
    """Lazily built models over one raw location.

    Each property is a DataFrame (a logical plan, nothing is computed until
    an action), built once per object so that models sharing an input share
    one plan fragment.
    """

    def __init__(self, spark: SparkSession, raw_location: str):
        self.spark = spark
        self.raw_location = raw_location
        self._raw: dict[str, DataFrame] = {}

    def raw(self, table: str) -> DataFrame:
        if table not in self._raw:
            self._raw[table] = read_raw(self.spark, self.raw_location, table)
        return self._raw[table]

    @cached_property
    def staging(self) -> "_LazyModels":
        """The six staging models by name, each built on first use."""
        from subscription_warehouse.plans import staging
        builders = {
            "stg_bank": lambda: staging.stg_bank(self.raw("bank")),
            "stg_credit_card": lambda: staging.stg_credit_card(self.raw("credit_card")),
            "stg_stripe": lambda: staging.stg_stripe(self.raw("stripe")),
            "stg_subscription": lambda: staging.stg_subscription(self.raw("subscriptions")),
            "stg_subscription_details": lambda: staging.stg_subscription_details(self.raw("subscription_details")),
            "stg_user": lambda: staging.stg_user(self.raw("app_user")),
        }
        return _LazyModels(builders)

    @cached_property
    def links(self) -> DataFrame:
        from subscription_warehouse.plans import star
        s = self.staging
        return star.user_links(s["stg_subscription"], s["stg_credit_card"], s["stg_stripe"],
                               s["stg_bank"], s["stg_user"])

    @cached_property
    def links_with_plan(self) -> DataFrame:
        from subscription_warehouse.plans import star
        s = self.staging
        subscribed = star.user_links(s["stg_subscription"], s["stg_credit_card"], s["stg_stripe"],
                                     s["stg_bank"], s["stg_user"], subscribed_only=True)
        return star.user_links_with_plan(subscribed, star.dim_subscription(s["stg_subscription"]))

    @cached_property
    def plan_links(self) -> DataFrame:
        """Weighted per-plan link rows for aggregate reports (no per-combination rows)."""
        from subscription_warehouse.plans import star
        s = self.staging
        weights = star.link_weights(s["stg_credit_card"], s["stg_stripe"], s["stg_bank"])
        return star.weighted_plan_links(s["stg_subscription"], star.dim_subscription(s["stg_subscription"]),
                                        weights)

    @cached_property
    def dated_plan_links(self) -> DataFrame:
        """Weighted per-plan link rows with the user's date key."""
        from subscription_warehouse.plans import star
        s = self.staging
        weights = star.link_weights(s["stg_credit_card"], s["stg_stripe"], s["stg_bank"])
        return star.weighted_plan_links(s["stg_subscription"], star.dim_subscription(s["stg_subscription"]),
                                        weights, s["stg_user"])

    @cached_property
    def charge_summary(self) -> DataFrame:
        from subscription_warehouse.plans import marts
        return marts.user_charge_summary(self.staging["stg_subscription_details"])

    def dimension(self, name: str) -> DataFrame:
        from subscription_warehouse.plans import star
        s = self.staging
        builders = {
            "dim_bank": lambda: star.dim_bank(s["stg_bank"]),
            "dim_credit_card": lambda: star.dim_credit_card(s["stg_credit_card"]),
            "dim_stripe": lambda: star.dim_stripe(s["stg_stripe"]),
            "dim_subscription": lambda: star.dim_subscription(s["stg_subscription"]),
            "dim_user": lambda: star.dim_user(s["stg_user"]),
            "dim_address": lambda: star.dim_address(s["stg_user"]),
            "dim_date": lambda: star.dim_date(s["stg_user"]),
        }
        return builders[name]()

    def fact(self) -> DataFrame:
        from subscription_warehouse.plans import star
        return star.fact_transactions(self.staging["stg_subscription_details"], self.links)

    def transactions_with_plan(self) -> DataFrame:
        from subscription_warehouse.plans import star
        return star.transactions_with_plan(self.staging["stg_subscription_details"], self.links_with_plan)
