"""Declarative data checks on raw and built tables.

Each check kind returns its violations (an empty result is a pass):

* not_null          rows whose column is NULL
* unique            non-NULL values occurring more than once, with counts
* accepted_values   non-NULL values outside a list (exact text), with counts
* relationships     child rows whose non-NULL value has no parent value

``run_checks`` evaluates the whole declared suite and returns one report row
per check. Null counts of one table share an aggregate, all accepted-value
checks share one grouping of the odd values, and all relationship checks share one
anti join of counted values.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subscription_warehouse.operators import salted_join
from subscription_warehouse.schemas import ACCEPTED_VALUES, SUBSCRIPTION_ATTRIBUTES


@dataclass(frozen=True)
class Check:
    table: str
    column: str
    kind: str  # not_null | unique | accepted_values | relationships
    values: tuple[str, ...] = ()
    parent_table: str = ""
    parent_column: str = ""


CHILD_TABLES = ("subscription_details", "subscriptions", "credit_card", "bank", "stripe")

# Relationships between raw tables: (child table, child column, parent table, parent column).
RELATIONSHIPS = (
    ("bank", "user_id", "app_user", "user_id"),
    ("credit_card", "user_id", "app_user", "user_id"),
    ("stripe", "user_id", "app_user", "user_id"),
    ("subscriptions", "user_id", "app_user", "user_id"),
    ("subscription_details", "user_id", "app_user", "user_id"),
    ("app_user", "credit_card_id", "credit_card", "id"),
    ("app_user", "subscription_id", "subscriptions", "id"),
    ("stripe", "valid_card", "credit_card", "credit_card_number"),
)

# Built tables and their key column, each declared not-null and unique.
BUILT_KEYS = (
    ("dim_address", "address_id"),
    ("dim_bank", "bank_id"),
    ("dim_credit_card", "credit_card_id"),
    ("dim_date", "date_id"),
    ("dim_stripe", "stripe_id"),
    ("dim_subscription", "subscription_id"),
    ("fact_transactions", "transaction_id"),
    ("dim_user", "user_id"),
)


def declared_checks() -> list[Check]:
    """The 45 declared checks: 29 on raw tables, 16 on built tables."""
    checks = [
        Check("app_user", "id", "not_null"),
        Check("app_user", "user_id", "not_null"),
        Check("app_user", "user_id", "unique"),
        Check("app_user", "credit_card_id", "relationships", parent_table="credit_card", parent_column="id"),
        Check("app_user", "subscription_id", "relationships", parent_table="subscriptions", parent_column="id"),
        Check("app_user", "gender", "accepted_values", ACCEPTED_VALUES[("app_user", "gender")]),
    ]
    for table in CHILD_TABLES:
        checks += [
            Check(table, "id", "not_null"),
            Check(table, "id", "unique"),
            Check(table, "user_id", "relationships", parent_table="app_user", parent_column="user_id"),
        ]
    checks += [Check("subscriptions", c, "accepted_values", ACCEPTED_VALUES[("subscriptions", c)])
               for c in SUBSCRIPTION_ATTRIBUTES]
    checks.append(Check("credit_card", "credit_card_type", "accepted_values",
                        ACCEPTED_VALUES[("credit_card", "credit_card_type")]))
    checks.append(Check("stripe", "token", "accepted_values", ACCEPTED_VALUES[("stripe", "token")]))
    checks.append(Check("stripe", "valid_card", "relationships",
                        parent_table="credit_card", parent_column="credit_card_number"))
    for table, column in BUILT_KEYS:
        checks += [Check(table, column, "not_null"), Check(table, column, "unique")]
    return checks


# Violation listings ------------------------------------------------------------

def check_not_null(df: DataFrame, table: str, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL: table_name, column_name, id, user_id."""
    user = F.col("user_id") if "user_id" in df.columns else F.lit(None).cast("string")
    return df.where(F.col(column).isNull()).select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
        F.col("id").cast("long").alias("id"), user.alias("user_id"))


def check_unique(df: DataFrame, table: str, column: str) -> DataFrame:
    """Each non-NULL value of ``column`` held by two or more rows, with its count."""
    return (df.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1)
            .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                    F.col(column).cast("string").alias("value"), "occurrences"))


def check_accepted_values(df: DataFrame, table: str, column: str, values) -> DataFrame:
    """Each non-NULL value outside ``values`` (exact comparison), with its row count."""
    return (df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
            .groupBy(column).agg(F.count(F.lit(1)).alias("occurrences"))
            .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                    F.col(column).cast("string").alias("value"), "occurrences"))


def check_relationships(child: DataFrame, table: str, column: str,
                        parent: DataFrame, parent_column: str, child_rows: int | None = None) -> DataFrame:
    """Child rows whose non-NULL ``column`` equals no parent value: table, column, id, value.

    The child rows are matched to the parent's distinct values with a salted
    left join (a child value such as one account's user_id can hold a large
    share of the rows), then the unmatched ones are kept.
    """
    keys = (parent.where(F.col(parent_column).isNotNull())
            .select(F.col(parent_column).alias(column)).distinct()
            .withColumn("_has_parent", F.lit(True)))
    candidates = child.where(F.col(column).isNotNull()).select("id", column)
    orphans = (salted_join(candidates, keys, column, "left", rows=child_rows)
               .where(F.col("_has_parent").isNull()))
    return orphans.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                          F.col("id").cast("long").alias("id"),
                          F.col(column).cast("string").alias("value"))


def all_not_null_violations(raw: dict[str, DataFrame]) -> DataFrame:
    """Declared not-null checks over the six raw tables: id everywhere, user_id in app_user."""
    parts = [check_not_null(raw[t], t, "id") for t in
             ("bank", "credit_card", "stripe", "subscriptions", "subscription_details", "app_user")]
    parts.append(check_not_null(raw["app_user"], "app_user", "user_id"))
    return reduce(DataFrame.unionByName, parts)


def all_unique_violations(raw: dict[str, DataFrame]) -> DataFrame:
    parts = [check_unique(raw[t], t, "id") for t in CHILD_TABLES]
    parts.append(check_unique(raw["app_user"], "app_user", "user_id"))
    return reduce(DataFrame.unionByName, parts)


def all_accepted_value_violations(raw: dict[str, DataFrame]) -> DataFrame:
    parts = [check_accepted_values(raw[t], t, c, values) for (t, c), values in ACCEPTED_VALUES.items()]
    return reduce(DataFrame.unionByName, parts)


def table_row_counts(tables: dict[str, DataFrame]) -> dict[str, int]:
    """Row counts of several tables in one Spark job (one small row per table reaches the driver)."""
    counts = reduce(DataFrame.unionByName, [
        df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("t"), "n") for name, df in tables.items()])
    return {r["t"]: r["n"] for r in counts.collect()}


def all_relationship_violations(raw: dict[str, DataFrame]) -> DataFrame:
    rows = table_row_counts({c: raw[c] for c in {r[0] for r in RELATIONSHIPS}})
    parts = [check_relationships(raw[c], c, cc, raw[p], pc, rows[c]) for c, cc, p, pc in RELATIONSHIPS]
    return reduce(DataFrame.unionByName, parts)


# The suite ---------------------------------------------------------------------

def _report(totals: DataFrame, checks: list[Check]) -> DataFrame:
    """Report rows from a single row with the failures of the checks in ``_c0``, ``_c1``, ..."""
    rows = ", ".join(f"'{c.table}', '{c.column}', '{c.kind}', _c{i}" for i, c in enumerate(checks))
    return totals.selectExpr(f"stack({len(checks)}, {rows}) AS (table_name, column_name, check_name, failures)")


def _summed(found: DataFrame, checks: list[Check]) -> DataFrame:
    """Report rows from ``found``: the position of a check and a number of failures ``n`` in each row."""
    return _report(found.agg(*[
        F.coalesce(F.sum(F.when(F.col("check") == i, F.col("n"))), F.lit(0)).cast("long").alias(f"_c{i}")
        for i in range(len(checks))]), checks)


def _not_null_report(tables: dict[str, DataFrame], checks: list[Check]) -> list[DataFrame]:
    by_table: dict[str, list[Check]] = {}
    for check in checks:
        by_table.setdefault(check.table, []).append(check)
    return [_report(tables[table].agg(*[F.count_if(F.col(c.column).isNull()).alias(f"_c{i}")
                                        for i, c in enumerate(of_table)]), of_table)
            for table, of_table in by_table.items()]


def _accepted_values_report(tables: dict[str, DataFrame], checks: list[Check]) -> DataFrame:
    """Only values outside the lists are shuffled; one grouping serves the columns of all tables."""
    parts = []
    for table in dict.fromkeys(c.table for c in checks):
        odd = [F.when(~F.col(c.column).isin(list(c.values)), F.struct(F.lit(i).alias("check"), F.col(c.column).alias("value")))
               for i, c in enumerate(checks) if c.table == table]
        parts.append(tables[table].select(F.inline(F.array_compact(F.array(*odd)))))
    return _summed(reduce(DataFrame.unionByName, parts).distinct().withColumn("n", F.lit(1)), checks)


def _unique_report(df: DataFrame, check: Check) -> DataFrame:
    repeated = df.where(F.col(check.column).isNotNull()).groupBy(check.column).count().where(F.col("count") > 1)
    return _report(repeated.agg(F.count(F.lit(1)).alias("_c0")), [check])


def _relationships_report(tables: dict[str, DataFrame], checks: list[Check]) -> DataFrame:
    """One anti join for all child tables.

    Child rows are counted per value first, so a value with very many rows is one row of the join.
    """
    parents = list(dict.fromkeys((c.parent_table, c.parent_column) for c in checks))
    counts = [tables[c.table].where(F.col(c.column).isNotNull()).groupBy(F.col(c.column).cast("string").alias("value"))
              .agg(F.count(F.lit(1)).alias("n"))
              .select(F.lit(i).alias("check"), F.lit(parents.index((c.parent_table, c.parent_column))).alias("parent"), "value", "n")
              for i, c in enumerate(checks)]
    known = [tables[table].select(F.lit(i).alias("parent"), F.col(column).cast("string").alias("value")).distinct()
             for i, (table, column) in enumerate(parents)]
    orphans = reduce(DataFrame.unionByName, counts).join(
        reduce(DataFrame.unionByName, known), ["parent", "value"], "left_anti")
    return _summed(orphans, checks)


def run_checks(tables: dict[str, DataFrame], checks: list[Check] | None = None) -> DataFrame:
    """One report row per check: table_name, column_name, check_name, failures, passed."""
    by_kind: dict[str, list[Check]] = {}
    for check in declared_checks() if checks is None else checks:
        by_kind.setdefault(check.kind, []).append(check)
    parts = _not_null_report(tables, by_kind.get("not_null", []))
    parts += [_unique_report(tables[c.table], c) for c in by_kind.get("unique", [])]
    if "accepted_values" in by_kind:
        parts.append(_accepted_values_report(tables, by_kind["accepted_values"]))
    if "relationships" in by_kind:
        parts.append(_relationships_report(tables, by_kind["relationships"]))
    return reduce(DataFrame.unionByName, parts).withColumn("passed", F.col("failures") == 0)


def quarantine_reasons(subscriptions: DataFrame, app_user: DataFrame) -> DataFrame:
    """Each subscriptions row with ``reasons``: the names of the rules it fails, in rule order.

    Rules: null_id, bad_<attribute> for each of the five categorical columns
    (non-NULL and outside its list), unknown_user (non-NULL user_id with no
    profile). Clean rows get an empty array.
    """
    profiles = (app_user.where(F.col("user_id").isNotNull()).select("user_id").distinct()
                .withColumn("_known", F.lit(True)))
    flagged = salted_join(subscriptions, profiles, "user_id", "left")
    rules = [F.when(F.col("id").isNull(), F.lit("null_id"))]
    for attr in SUBSCRIPTION_ATTRIBUTES:
        allowed = list(ACCEPTED_VALUES[("subscriptions", attr)])
        rules.append(F.when(F.col(attr).isNotNull() & ~F.col(attr).isin(allowed), F.lit(f"bad_{attr}")))
    rules.append(F.when(F.col("user_id").isNotNull() & F.col("_known").isNull(), F.lit("unknown_user")))
    return flagged.withColumn("reasons", F.array_compact(F.array(*rules))).select(
        *subscriptions.columns, "reasons")
