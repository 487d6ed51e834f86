"""Per-row views of the ledger: enrichment, filters, search, statement lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendframe.functions.fx import fixed_rate, from_base, round_money
from spendframe.functions.text import display_merchant, money_text, short_decimal_text
from spendframe.sources.tables import LEDGER_COLUMNS

ENRICHED_COLUMNS = LEDGER_COLUMNS + [
    "display_amount", "display_abs_amount", "original_amount",
    "month", "year", "day", "weekday", "merchant",
]


def enrich(ledger: DataFrame, display_currency: str = "EUR") -> DataFrame:
    """Ledger rows plus display amounts, entered-currency amounts, calendar and merchant columns.

    ``display_amount`` is the EUR amount in the display currency; ``original_amount``
    is the absolute amount at the rate of the row's own currency (a currency
    outside the rate matrix converts at 1). Pure projections: no shuffle.
    """
    original_rate = F.coalesce(fixed_rate("EUR", F.col("currency")), F.lit(1).cast("decimal(18,10)"))
    display = from_base(F.col("amount"), display_currency)
    return ledger.select(
        *LEDGER_COLUMNS,
        display.alias("display_amount"),
        F.abs(display).cast("decimal(18,2)").alias("display_abs_amount"),
        round_money(F.abs(F.col("amount")) * original_rate).alias("original_amount"),
        F.date_format("date", "yyyy-MM").alias("month"),
        F.year("date").alias("year"),
        F.dayofmonth("date").alias("day"),
        F.date_format("date", "EEEE").alias("weekday"),
        display_merchant(F.col("note"), F.col("category")).alias("merchant"),
    )


def filter_rows(rows: DataFrame, start: dt.date | None = None, end: dt.date | None = None,
                categories: list[str] | None = None, subscriptions_only: bool = False) -> DataFrame:
    """Rows within an inclusive date range (bounds in either order), categories and subscription flag.

    An empty category list keeps every category. The filters are plain
    predicates on stored columns, so they reach the Parquet scan.
    """
    cond = F.lit(True)
    if start is not None and end is not None:
        lo, hi = min(start, end), max(start, end)
        cond = cond & F.col("date").between(F.lit(lo), F.lit(hi))
    elif start is not None:
        cond = cond & (F.col("date") >= F.lit(start))
    elif end is not None:
        cond = cond & (F.col("date") <= F.lit(end))
    if categories:
        cond = cond & F.col("category").isin(list(categories))
    if subscriptions_only:
        cond = cond & (F.col("subscription") == 1)
    return rows.where(cond)


def search_rows(rows: DataFrame, query: str, regex: bool = False) -> DataFrame:
    """Rows whose note, merchant or category contains the trimmed, lower-cased query.

    The query is literal text unless ``regex`` is set; a blank query keeps all rows.
    """
    q = query.strip().lower()
    if not q:
        return rows
    merchant = display_merchant(F.col("note"), F.col("category"))
    fields = [F.lower(F.col("note")), F.lower(merchant), F.lower(F.col("category"))]
    if regex:
        hits = [f.rlike(q) for f in fields]
    else:
        hits = [F.instr(f, F.lit(q)) > 0 for f in fields]
    cond = hits[0]
    for h in hits[1:]:
        cond = cond | h
    return rows.where(F.coalesce(cond, F.lit(False)))


def statement_lines(enriched: DataFrame) -> DataFrame:
    """Statement rows with a one-line label ``date | category | amount currency | note``."""
    return enriched.select(
        "id", "user_id", "date", "type", "category", "merchant", "note", "original_amount",
        "currency", "display_amount", "subscription",
        F.when(F.col("subscription") == 1, F.col("recurrence")).otherwise(F.lit("")).alias("recurrence"),
        F.concat_ws(
            " | ",
            F.date_format("date", "yyyy-MM-dd"),
            F.col("category"),
            F.concat_ws(" ", short_decimal_text(F.col("original_amount")), F.col("currency")),
            F.col("note"),
        ).alias("label"),
    )


def money_lines(ledger: DataFrame, currency: str = "EUR") -> DataFrame:
    """Each amount rendered as display text such as ``1 234.50 EUR``."""
    return ledger.select("id", money_text(F.col("amount"), currency).alias("text"))
