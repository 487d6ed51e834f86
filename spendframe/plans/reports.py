"""Dashboard and analytics reports over a folder of stored tables.

Each job takes the Spark session and the folder holding the tables, reads
what it needs under declared schemas, and returns a lazy DataFrame. Reports
work on ``B`` (the lookback window of the cleaned ledger) unless stated.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendframe.context import resolve_as_of
from spendframe.functions.fx import from_base
from spendframe.operators import enrich as en
from spendframe.operators import reports as rp
from spendframe.sources.ledger import read_base, read_expenses, read_ledger
from spendframe.sources.tables import read_table
from spendframe.vocabulary import CURRENCIES


def _users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "profiles").select("id")


def monthly_totals(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Each user's spending per calendar month, for trend charts."""
    return rp.monthly_totals(read_expenses(spark, tables_dir, as_of))


def monthly_category_totals(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Each user's spending and row count per month and category."""
    return rp.monthly_category_totals(read_expenses(spark, tables_dir, as_of))


def category_totals(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Each user's spending per category (exact category text)."""
    return rp.category_totals(read_expenses(spark, tables_dir, as_of))


def merchant_totals(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Each user's spending and row count per merchant name derived from the note."""
    return rp.merchant_totals(read_expenses(spark, tables_dir, as_of))


def weekday_totals(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Spending per weekday, Monday first; seven zero rows for users without expenses."""
    return rp.weekday_totals(read_expenses(spark, tables_dir, as_of), _users(spark, tables_dir))


def daily_calendar(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Spending per active day with its weekday name, for a calendar heat map."""
    return rp.daily_calendar(read_expenses(spark, tables_dir, as_of))


def active_months(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Months with any transaction per user, for a month picker."""
    return rp.active_months(read_base(spark, tables_dir, as_of))


def cashflow_kpis(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Headline cash-flow figures per user."""
    return rp.cashflow_kpis(read_base(spark, tables_dir, as_of), _users(spark, tables_dir))


def month_forecast(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Projected month-end net outflow from the month so far."""
    day = resolve_as_of(spark, as_of)
    return rp.month_forecast(read_base(spark, tables_dir, day), _users(spark, tables_dir), day)


def category_share(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Each category's percent of a user's spending."""
    return rp.category_share(read_expenses(spark, tables_dir, as_of))


def category_pareto(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Running percent of spending by category, largest category first."""
    return rp.category_pareto(read_expenses(spark, tables_dir, as_of))


def pareto_cutoff(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """How many top categories make up 80 percent of each user's spending."""
    return rp.pareto_cutoff(category_pareto(spark, tables_dir, as_of))


def top_merchants(spark: SparkSession, tables_dir: str, as_of=None, k: int = 15) -> DataFrame:
    """Each user's ``k`` merchants with the highest spending."""
    return rp.top_merchants(read_expenses(spark, tables_dir, as_of), k)


def top_category(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Each user's category with the highest spending."""
    return rp.top_category(read_expenses(spark, tables_dir, as_of))


def recent_transactions(spark: SparkSession, tables_dir: str, as_of=None, k: int = 12) -> DataFrame:
    """Each user's ``k`` newest transactions for the activity feed."""
    return rp.recent_transactions(read_base(spark, tables_dir, as_of), k)


def date_range_presets(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Five ready date ranges per user for the filter panel."""
    day = resolve_as_of(spark, as_of)
    return rp.date_range_presets(read_base(spark, tables_dir, day), _users(spark, tables_dir), day)


def ledger_enrich(spark: SparkSession, tables_dir: str, display_currency: str = "USD") -> DataFrame:
    """Every ledger row with display, original-currency, calendar and merchant columns."""
    return en.enrich(read_ledger(spark, tables_dir), display_currency)


def ledger_filter(spark: SparkSession, tables_dir: str, as_of=None,
                  start: dt.date = dt.date(2026, 3, 31), end: dt.date = dt.date(2026, 1, 1),
                  categories: tuple[str, ...] = ("Food", "Cafe"), subscriptions_only: bool = False) -> DataFrame:
    """Rows in a date range (bounds in either order), category list and subscription flag."""
    rows = en.filter_rows(read_base(spark, tables_dir, as_of), start, end, list(categories), subscriptions_only)
    return rows.select("id", "user_id", "date", "category", "amount", "type")


def ledger_search(spark: SparkSession, tables_dir: str, as_of=None, query: str = "  Coffee ") -> DataFrame:
    """Rows whose note, merchant or category contains the search text, ignoring case."""
    return en.search_rows(read_base(spark, tables_dir, as_of), query).select("id", "user_id", "note")


def ledger_listing(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Statement rows with a one-line label and the entered-currency amount."""
    return en.statement_lines(en.enrich(read_base(spark, tables_dir, as_of), "EUR"))


def money_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ledger amount as display text such as ``1 234.50 EUR``."""
    return en.money_lines(read_ledger(spark, tables_dir))


def convert_from_base(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every EUR ledger amount shown in each display currency."""
    ledger = read_ledger(spark, tables_dir)
    shown = F.array(*[F.struct(F.lit(c).alias("currency"), from_base(F.col("amount"), c).alias("value"))
                      for c in CURRENCIES])
    return ledger.select("id", F.inline(shown))
