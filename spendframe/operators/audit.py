"""Stored rows that break one of the product's own rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendframe.context import durable
from spendframe.functions.text import strip
from spendframe.operators.categorize import built_in_valid, with_own_names
from spendframe.sources.ledger import income_flag, one_per_id
from spendframe.vocabulary import CURRENCIES, RECURRENCES

AUDIT_COLUMNS = ["source", "rule", "id", "user_id", "category"]

#: Users without a profile up to which every task gets a list of them.
FEW_STRANGERS = 500_000


def _negative_or_missing(amount: str) -> Column:
    return F.col(amount).isNull() | (F.col(amount) < 0)


def _rules() -> dict[str, dict[str, Column]]:
    """For each table, its rules and when a row breaks them. An unknown answer (null) breaks none."""
    kind, amount = F.lower("type"), F.col("amount")
    unknown = ~(built_in_valid(F.col("valid_type"), F.col("category")) | F.col("own"))
    no_user = ~F.col("known_user")
    return {
        "expenses": {
            "no_date": F.col("date").isNull(),
            "no_amount": amount.isNull(),
            "currency": ~F.col("currency").isin(CURRENCIES),
            "recurrence": ~F.col("recurrence").isin(RECURRENCES),
            "sign": ((kind == "income") & (amount > 0)) | ((kind == "expense") & (amount < 0)),
            "income_subscription": (kind == "income") & (F.col("subscription") == 1),
            "category": unknown,
            "no_user": no_user,
        },
        "savings_goals": {
            "no_name": F.col("name").isNull() | (strip(F.col("name")) == ""),
            "amounts": _negative_or_missing("target") | _negative_or_missing("saved"),
            "no_user": no_user,
        },
        "budgets": {"limit": _negative_or_missing("monthly_limit"), "no_user": no_user},
        "category_budgets": {
            "limit": _negative_or_missing("monthly_limit"),
            "category": F.col("category").isNull() | unknown,
            "no_user": no_user,
        },
    }


def audit(tables: dict[str, DataFrame], custom_categories: DataFrame, users: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(one row per stored row and rule it breaks, the number of rows checked per table and rule).

    ``tables`` are expenses, savings_goals, budgets and category_budgets as stored. Copies of an expense count once.
    Users without a profile are looked for among each table's distinct users. Few are found, so rows need not move.
    """
    known = users.select(F.col("id").alias("user_id"))
    found, checked = [], []
    for source, rules in _rules().items():
        rows = one_per_id(tables[source]) if source == "expenses" else tables[source]
        checked.append(rows.agg(F.count(F.lit(1)).alias("checked")).select(
            F.lit(source).alias("source"), F.explode(F.array(*map(F.lit, rules))).alias("rule"), "checked"))
        strangers = durable(rows.sparkSession, rows.select("user_id").distinct().join(known, "user_id", "left_anti")
                            .where(F.col("user_id").isNotNull()).withColumn("_stranger", F.lit(True)))
        strangers = F.broadcast(strangers) if strangers.count() <= FEW_STRANGERS else strangers
        rows = (rows.join(strangers, "user_id", "left")
                .withColumn("known_user", F.col("_stranger").isNull() & F.col("user_id").isNotNull()).drop("_stranger"))
        if "category" in rules:
            income = income_flag(F.col("type"), F.col("amount")) if source == "expenses" else F.lit(False)
            built_in, others = with_own_names(
                rows.withColumn("valid_type", F.when(income, "income").otherwise("expense")), custom_categories, "valid_type")
            rows = built_in.withColumn("own", F.lit(False)).unionByName(others)
        broken = F.array_compact(F.array(*[F.when(breaks, F.lit(rule)) for rule, breaks in rules.items()]))
        number = F.col("id") if "id" in rows.columns else F.lit(None).cast("bigint")
        category = F.col("category") if "category" in rows.columns else F.lit(None).cast("string")
        found.append(rows.select(F.lit(source).alias("source"), F.explode(broken).alias("rule"), number.alias("id"),
                                 "user_id", category.alias("category")))
    every, counts = found[0], checked[0]
    for more, count in zip(found[1:], checked[1:]):
        every, counts = every.unionByName(more), counts.unionByName(count)
    return every, counts
