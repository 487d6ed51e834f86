"""Spending summaries per user: totals, shares, rankings and headline figures.

Every summary is a grouped aggregate led by ``user_id``. Spark runs them as a
partial aggregate inside each map task and a final one after the shuffle, so a
household account holding a large share of all rows is reduced to one row per
group and map task before anything crosses the network. Windows are only
applied after that reduction (over categories or merchants of one user), or
with a rank limit Spark evaluates partially before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendframe.functions.text import display_merchant
from spendframe.sources.ledger import in_month

MONEY = "decimal(18,2)"
WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def spend(col: str = "amount"):
    """Absolute amount of a row: the value every spending total adds up."""
    return F.abs(F.col(col))


def money_sum(value) -> F.Column:
    return F.sum(value).cast(MONEY)


def exact_ratio(numerator, denominator, places: int) -> F.Column:
    """``numerator / denominator`` rounded half to even, computed in decimals."""
    return F.bround(numerator.cast("decimal(20,2)") / denominator.cast("decimal(20,0)"), places)


def monthly_totals(expenses: DataFrame) -> DataFrame:
    return (expenses.groupBy("user_id", F.date_format("date", "yyyy-MM").alias("month"))
            .agg(money_sum(spend()).alias("total")))


def monthly_category_totals(expenses: DataFrame) -> DataFrame:
    return (expenses.groupBy("user_id", F.date_format("date", "yyyy-MM").alias("month"), "category")
            .agg(money_sum(spend()).alias("total"), F.count(F.lit(1)).alias("count")))


def category_totals(expenses: DataFrame) -> DataFrame:
    return expenses.groupBy("user_id", "category").agg(money_sum(spend()).alias("total"))


def merchant_totals(expenses: DataFrame) -> DataFrame:
    merchant = display_merchant(F.col("note"), F.col("category"))
    return (expenses.groupBy("user_id", merchant.alias("merchant"))
            .agg(money_sum(spend()).alias("total"), F.count(F.lit(1)).alias("count")))


def weekday_totals(expenses: DataFrame, users: DataFrame) -> DataFrame:
    """Spend per active weekday; a user without expenses gets seven zero rows."""
    active = (expenses.groupBy("user_id", F.date_format("date", "EEEE").alias("weekday"),
                               F.dayofweek("date").alias("dow"))
              .agg(money_sum(spend()).alias("total"))
              .select("user_id", "weekday",
                      (((F.col("dow") + 5) % 7) + 1).cast("int").alias("weekday_index"), "total"))
    # against the totals, at most seven rows a user, so no ledger row is shuffled by user alone
    idle_users = users.select(F.col("id").alias("user_id")).join(
        active.select("user_id"), "user_id", "left_anti")
    week = F.array(*[F.struct(F.lit(name).alias("weekday"), F.lit(i).alias("weekday_index"))
                     for i, name in enumerate(WEEKDAYS, start=1)])
    idle = (idle_users.select("user_id", F.inline(week))
            .withColumn("total", F.lit(0).cast(MONEY)))
    return active.unionByName(idle)


def daily_calendar(expenses: DataFrame) -> DataFrame:
    return (expenses.groupBy("user_id", "date").agg(money_sum(spend()).alias("total"))
            .select("user_id", "date", F.date_format("date", "EEEE").alias("weekday"), "total"))


def active_months(rows: DataFrame) -> DataFrame:
    return rows.select("user_id", F.date_format("date", "yyyy-MM").alias("month")).distinct()


def cashflow_kpis(rows: DataFrame, users: DataFrame) -> DataFrame:
    """Spend, income, net, mean and largest expense, row and active-day counts per user.

    Rows are first reduced to one row per user and day, so counting active
    days needs no distinct aggregate and the second aggregate sees at most one
    row per calendar day per user.
    """
    is_exp = F.col("type") == "expense"
    v = spend()
    days = rows.groupBy("user_id", "date").agg(
        F.sum(F.when(is_exp, v)).alias("d_spent"),
        F.sum(F.when(~is_exp, v)).alias("d_income"),
        F.count(F.when(is_exp, 1)).alias("d_exp_rows"),
        F.max(F.when(is_exp, v)).alias("d_max"),
        F.count(F.lit(1)).alias("d_rows"),
    )
    return kpis_of_days(days, users)


def kpis_of_days(days: DataFrame, users: DataFrame) -> DataFrame:
    """The figures of ``cashflow_kpis`` from one row per user and day."""
    per_user = days.groupBy("user_id").agg(
        F.sum("d_spent").alias("spent_sum"),
        F.sum("d_income").alias("income_sum"),
        F.sum("d_exp_rows").alias("exp_rows"),
        F.max("d_max").alias("max_v"),
        F.sum("d_rows").alias("rows"),
        F.count(F.lit(1)).alias("active_days"),
    )
    zero = F.lit(0).cast(MONEY)
    spent = F.coalesce(F.col("spent_sum"), zero).cast(MONEY)
    income = F.coalesce(F.col("income_sum"), zero).cast(MONEY)
    active_days = F.coalesce(F.col("active_days"), F.lit(0)).cast("bigint")
    return (users.select(F.col("id").alias("user_id")).join(per_user, "user_id", "left")
            .select(
                "user_id",
                spent.alias("spent"),
                income.alias("income"),
                (income - spent).cast(MONEY).alias("net"),
                ((income - spent) >= 0).alias("net_ok"),
                F.when(F.col("exp_rows") > 0, exact_ratio(F.col("spent_sum"), F.col("exp_rows"), 2))
                .cast(MONEY).alias("mean_expense"),
                F.coalesce(F.col("max_v"), zero).cast(MONEY).alias("max_expense"),
                F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
                active_days.alias("active_days"),
                F.when(active_days > 0, exact_ratio(spent, active_days, 2))
                .otherwise(0).cast(MONEY).alias("per_active_day"),
            ))


def month_forecast(rows: DataFrame, users: DataFrame, as_of: dt.date) -> DataFrame:
    """Signed sum of the reporting month so far, scaled to the whole month; 0 without rows."""
    start = as_of.replace(day=1)
    days_in_month = ((start + dt.timedelta(days=32)).replace(day=1) - start).days
    month_sum = (rows.where(in_month(F.col("date"), as_of))
                 .groupBy("user_id").agg(F.sum("amount").alias("s")))
    forecast = F.col("s").cast("double") / float(as_of.day) * float(days_in_month)
    return (users.select(F.col("id").alias("user_id")).join(month_sum, "user_id", "left")
            .select("user_id", F.coalesce(forecast, F.lit(0.0)).alias("forecast")))


def _ranked_categories(expenses: DataFrame) -> DataFrame:
    totals = category_totals(expenses)
    w_user = Window.partitionBy("user_id")
    order = Window.partitionBy("user_id").orderBy(F.desc("total"), F.asc("category"))
    return (totals
            .withColumn("user_total", F.sum("total").over(w_user))
            .withColumn("rank", F.row_number().over(order))
            .withColumn("running", F.sum("total").over(order.rowsBetween(Window.unboundedPreceding, 0))))


def _pct(part: str, whole: str) -> F.Column:
    """100 × part / whole to one decimal, half to even, computed exactly; 0 for a zero whole."""
    exact = F.col(part).cast("decimal(20,2)") * 100 / F.col(whole).cast("decimal(20,2)")
    return F.when(F.col(whole) == 0, F.lit(0.0)).otherwise(F.bround(exact, 1).cast("double"))


def category_share(expenses: DataFrame) -> DataFrame:
    totals = category_totals(expenses).withColumn(
        "user_total", F.sum("total").over(Window.partitionBy("user_id")))
    return totals.select("user_id", "category", "total", _pct("total", "user_total").alias("share_pct"))


def category_pareto(expenses: DataFrame) -> DataFrame:
    """Running percent of spend over categories, largest first (ties by name)."""
    return _ranked_categories(expenses).select(
        "user_id", "category", F.col("rank").cast("int").alias("rank"), "total",
        _pct("running", "user_total").alias("cum_pct"))


def pareto_cutoff(pareto: DataFrame) -> DataFrame:
    """Number of leading categories whose rounded running percent is at most 80, at least 1."""
    return (pareto.groupBy("user_id")
            .agg(F.greatest(F.count(F.when(F.col("cum_pct") <= 80, 1)), F.lit(1))
                 .cast("int").alias("categories")))


def top_category(expenses: DataFrame) -> DataFrame:
    """The category with the largest total per user; ties go to the smaller name."""
    best = category_totals(expenses).groupBy("user_id").agg(
        F.min(F.struct((-F.col("total")).alias("neg"), F.col("category"), F.col("total"))).alias("b"))
    return best.select("user_id", F.col("b.category").alias("category"), F.col("b.total").alias("total"))


def top_merchants(expenses: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` merchants with the highest spend per user, ties by name."""
    order = Window.partitionBy("user_id").orderBy(F.desc("total"), F.asc("merchant"))
    return (merchant_totals(expenses)
            .withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k)
            .select("user_id", F.col("rank").cast("int").alias("rank"), "merchant", "total", "count"))


def recent_transactions(rows: DataFrame, k: int = 12) -> DataFrame:
    """The ``k`` newest rows per user (date, then id, descending), labelled by note or merchant.

    The rank filter lets Spark keep only ``k`` rows per user inside each map
    task before the shuffle, so a very active user costs ``k`` rows per task.
    """
    order = Window.partitionBy("user_id").orderBy(F.desc("date"), F.desc("id"))
    label = F.when(F.col("note") != "", F.col("note")).otherwise(
        display_merchant(F.col("note"), F.col("category")))
    return (rows.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k)
            .select("user_id", F.col("rank").cast("int").alias("rank"), "id", "date", "category",
                    "subscription", "amount", label.alias("label")))


def date_range_presets(rows: DataFrame, users: DataFrame, as_of: dt.date) -> DataFrame:
    """Five filter ranges per user, starts raised to the user's first date, all ending at the last."""
    month_start = as_of.replace(day=1)
    bounds = rows.groupBy("user_id").agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    joined = users.select(F.col("id").alias("user_id")).join(bounds, "user_id", "left").select(
        "user_id",
        F.coalesce("lo", F.lit(month_start)).alias("lo"),
        F.coalesce("hi", F.lit(as_of)).alias("hi"),
    )
    presets = F.array(
        F.struct(F.lit("this_month").alias("preset"), F.lit(month_start).alias("s")),
        F.struct(F.lit("last_30_days").alias("preset"), F.lit(as_of - dt.timedelta(days=29)).alias("s")),
        F.struct(F.lit("last_90_days").alias("preset"), F.lit(as_of - dt.timedelta(days=89)).alias("s")),
        F.struct(F.lit("year_to_date").alias("preset"), F.lit(as_of.replace(month=1, day=1)).alias("s")),
        F.struct(F.lit("all_time").alias("preset"), F.lit(None).cast("date").alias("s")),
    )
    return (joined.select("user_id", "lo", "hi", F.inline(presets))
            .select("user_id", "preset",
                    F.greatest(F.coalesce("s", "lo"), F.col("lo")).alias("start"),
                    F.col("hi").alias("end")))
