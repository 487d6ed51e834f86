"""Subscriptions: billing periods, monthly equivalents, service groups and generated charges.

A subscription is identified by ``(user_id, recurrence, category, note,
amount)``; the currency is not part of it. Generating charges is an aggregate
per subscription key plus a date sequence, never a lookup per row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendframe.functions.periods import monthly_equivalent, next_period_start, period_start, period_unit
from spendframe.functions.text import display_merchant

SUBSCRIPTION_KEY = ["user_id", "recurrence", "category", "note", "amount"]
CHARGE_COLUMNS = ["user_id", "date", "amount", "category", "currency", "subscription",
                  "recurrence", "note", "type"]


def subscriptions(ledger: DataFrame) -> DataFrame:
    return ledger.where(F.col("subscription") == 1)


def recurrence_periods(ledger: DataFrame) -> DataFrame:
    """The half-open billing period (start, exclusive end) containing each subscription charge."""
    start = period_start(F.col("date"), F.col("recurrence"))
    return (subscriptions(ledger)
            .select("id", "recurrence", start.alias("period_start"))
            .select("id", "period_start",
                    next_period_start(F.col("period_start"), F.col("recurrence")).alias("period_end")))


def monthly_amounts(ledger: DataFrame) -> DataFrame:
    return subscriptions(ledger).select(
        "id", monthly_equivalent(F.col("amount"), F.col("recurrence")).alias("monthly"))


def subscription_groups(rows: DataFrame) -> DataFrame:
    """Subscription charges grouped into services with mean charge, monthly equivalent, count, last date."""
    merchant = display_merchant(F.col("note"), F.col("category"))
    return (subscriptions(rows)
            .groupBy("user_id", "category", merchant.alias("merchant"), "currency", "recurrence")
            .agg(F.avg(F.col("amount").cast("double")).alias("per_charge"),
                 F.avg(monthly_equivalent(F.col("amount"), F.col("recurrence"))).alias("monthly"),
                 F.count(F.lit(1)).alias("charges"),
                 F.max("date").alias("last_date")))


def subscription_totals(groups: DataFrame) -> DataFrame:
    """Monthly and yearly subscription cost per user and the largest service's percent share."""
    totals = groups.groupBy("user_id").agg(F.sum("monthly").alias("monthly_total"),
                                           F.max("monthly").alias("top"))
    return totals.select(
        "user_id", "monthly_total", (F.col("monthly_total") * 12).alias("yearly_total"),
        F.when(F.col("monthly_total") == 0, F.lit(0.0))
        .otherwise(100.0 * F.col("top") / F.col("monthly_total")).alias("top_share_pct"))


def _subscription_keys(ledger: DataFrame, as_of: dt.date, entry_order: tuple[str, ...] = ("id",)) -> DataFrame:
    """Per subscription key: the newest row's currency, the current period and what lies in it.

    ``entry_order`` names the columns that tell which of two rows of one date is newer.
    """
    subs = ledger.where((F.col("subscription") == 1) & (F.col("type") == "expense"))
    cur_start = period_start(F.lit(as_of), F.col("recurrence"))
    cur_end = next_period_start(cur_start, F.col("recurrence"))
    return (subs.groupBy(*SUBSCRIPTION_KEY).agg(
        F.max(F.struct("date", *entry_order, "currency")).alias("newest"),
        F.max(F.when(F.col("date") <= F.lit(as_of), F.col("date"))).alias("last_past"),
        F.count(F.when((F.col("date") >= cur_start) & (F.col("date") < cur_end), 1)).alias("in_current"),
    ).select(*SUBSCRIPTION_KEY, F.col("newest.currency").alias("currency"), "last_past", "in_current",
             period_start(F.lit(as_of), F.col("recurrence")).alias("cur_start")))


def _charge_rows(keys: DataFrame, date_col) -> DataFrame:
    return keys.select(
        "user_id", date_col.alias("date"), "amount", "category", "currency",
        F.lit(1).alias("subscription"), "recurrence", "note", F.lit("expense").alias("type"))


def recurring_sync(ledger: DataFrame, as_of: dt.date, entry_order: tuple[str, ...] = ("id",)) -> DataFrame:
    """One charge for the current period of every subscription that has no row in it.

    The charge is dated at the period start and carries the newest row's
    currency. Running again on the ledger plus these rows yields nothing.
    """
    keys = _subscription_keys(ledger, as_of, entry_order)
    return _charge_rows(keys.where(F.col("in_current") == 0), F.col("cur_start"))


def subscription_state(ledger: DataFrame, since: dt.date) -> DataFrame:
    """What later charges depend on, one row per subscription: its newest row and the periods that hold a row.

    Periods that ended before the day ``since`` are left out.
    """
    subs = ledger.where((F.col("subscription") == 1) & (F.col("type") == "expense"))
    period = period_start(F.col("date"), F.col("recurrence"))
    current = period >= period_start(F.lit(since), F.col("recurrence"))
    return subs.groupBy(*SUBSCRIPTION_KEY).agg(
        F.max(F.struct("date", "id", "currency")).alias("newest"),
        F.collect_set(F.when(current, period)).alias("charged"))


def merge_subscriptions(older: DataFrame, newer: DataFrame, since: dt.date) -> DataFrame:
    """The state of subscriptions after more rows: two ``subscription_state`` tables in one."""
    current = period_start(F.lit(since), F.col("recurrence"))
    merged = older.unionByName(newer).groupBy(*SUBSCRIPTION_KEY).agg(
        F.max("newest").alias("newest"), F.array_distinct(F.flatten(F.collect_list("charged"))).alias("charged"))
    return merged.withColumn("charged", F.filter("charged", lambda period: period >= current))


def charges_between(ledger: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """The charges that syncing on each day from ``first_day`` to ``last_day`` would add."""
    return charges_due(subscription_state(ledger, first_day), first_day, last_day)


def charges_due(subscriptions: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """One charge for every subscription and period that holds a day of the range but no row of the subscription.

    ``subscriptions`` is a ``subscription_state`` since ``first_day`` or earlier.
    """
    unit = period_unit(F.col("recurrence"))
    first, last = (period_start(F.lit(day), F.col("recurrence")) for day in (first_day, last_day))
    periods = (F.when(unit == "week", F.sequence(first, last, F.expr("interval 7 days")))
               .when(unit == "year", F.sequence(first, last, F.expr("interval 1 year")))
               .otherwise(F.sequence(first, last, F.expr("interval 1 month"))))
    missing = F.explode(F.array_except(periods, "charged")).alias("period")
    due = subscriptions.select(*SUBSCRIPTION_KEY, F.col("newest.currency").alias("currency"), missing)
    return _charge_rows(due, F.col("period"))


def subscription_price_changes(ledger: DataFrame) -> DataFrame:
    """Each charge whose amount differs from the one before it in the same subscription.

    Here a subscription is a user, category, note and recurrence, since its amount may change.
    Charges without an amount are left out.
    """
    charges = ledger.where((F.col("subscription") == 1) & (F.col("type") == "expense") & (F.col("amount") != 0))
    in_order = Window.partitionBy("user_id", "category", "note", "recurrence").orderBy("date", "id")
    return (charges.withColumn("old_amount", F.lag("amount").over(in_order))
            .where(F.col("old_amount") != F.col("amount"))
            .select("id", "user_id", "category", "note", "recurrence", "date", "old_amount",
                    F.col("amount").alias("new_amount")))


def recurring_backfill(ledger: DataFrame, as_of: dt.date) -> DataFrame:
    """Every missed charge since each subscription's last charge, up to the current period.

    Periods are stepped from the one after the period of the latest charge on
    or before ``as_of`` to the period containing ``as_of``; a subscription
    whose charges all lie later gets the current period only. The current
    period is skipped when it already holds a (later-dated) charge.
    """
    keys = _subscription_keys(ledger, as_of)
    unit = period_unit(F.col("recurrence"))
    first = F.when(F.col("last_past").isNull(), F.col("cur_start")).otherwise(
        next_period_start(period_start(F.col("last_past"), F.col("recurrence")), F.col("recurrence")))
    months = F.round(F.months_between(F.col("cur_start"), first)).cast("int")
    count = (F.when(unit == "week", F.floor(F.datediff(F.col("cur_start"), first) / 7))
             .when(unit == "year", F.floor(months / 12))
             .otherwise(months)).cast("int")

    def nth(i):
        return (F.when(unit == "week", F.date_add(first, i * 7))
                .when(unit == "year", F.add_months(first, i * 12))
                .otherwise(F.add_months(first, i)))

    stepped = keys.where(first <= F.col("cur_start")).select(
        "*", F.explode(F.transform(F.sequence(F.lit(0), count), nth)).alias("period"))
    missing = stepped.where((F.col("period") < F.col("cur_start")) | (F.col("in_current") == 0))
    return _charge_rows(missing, F.col("period"))


#: Days between neighbouring payments of each period, ends included, and the step to the next payment.
REGULAR_GAPS = {"weekly": (6, 8, "interval 7 days"), "monthly": (27, 33, "interval 1 month"),
                "yearly": (360, 371, "interval 1 year")}


def regular_payments(ledger: DataFrame, as_of: dt.date) -> DataFrame:
    """Payments and incomes that recur without being marked as subscriptions.

    A series is a user's rows of one type, category and amount. It is regular with at least three dates if three
    quarters of the gaps between them fit one period. The window runs over a series' distinct dates, not its rows.
    """
    series = ["user_id", "type", "category", "amount"]
    dates = (ledger.where((F.col("subscription") != 1) & (F.col("amount") != 0) & (F.col("date") <= F.lit(as_of)))
             .select(*series, "date").distinct())
    gap = F.datediff("date", F.lag("date").over(Window.partitionBy(*series).orderBy("date")))
    fits = [F.count(F.when(F.col("gap").between(lo, hi), 1)).alias(name) for name, (lo, hi, _) in REGULAR_GAPS.items()]
    found = (dates.withColumn("gap", gap).groupBy(*series)
             .agg(F.count(F.lit(1)).alias("dates"), F.max("date").alias("last_date"), *fits).where("dates >= 3"))
    enough = {name: F.col(name) * 4 >= (F.col("dates") - 1) * 3 for name in REGULAR_GAPS}
    period = F.coalesce(*[F.when(regular, F.lit(name)) for name, regular in enough.items()])
    following = F.coalesce(*[F.when(F.col("period") == name, F.col("last_date") + F.expr(step))
                             for name, (_, _, step) in REGULAR_GAPS.items()])
    return (found.withColumn("period", period).where(F.col("period").isNotNull())
            .select(*series, "period", "dates", "last_date", following.cast("date").alias("next_date")))
