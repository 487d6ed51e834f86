"""Currency conversion as column expressions.

The ledger stores every amount in EUR. Conversions use a rate matrix; the
fixed matrix in ``vocabulary.FALLBACK_RATES`` is inlined as a ``CASE``
expression, so converting never needs a join or a shuffle.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendframe.vocabulary import FALLBACK_RATES

RATE_TYPE = "decimal(18,10)"


def _lit_rate(value: Decimal) -> Column:
    return F.lit(value).cast(RATE_TYPE)


def _as_column(currency: Column | str) -> Column:
    """A currency code given as text is a literal; a Column is used as is."""
    return F.lit(currency) if isinstance(currency, str) else currency


def fixed_rate(from_currency: Column | str, to_currency: Column | str) -> Column:
    """Rate of the fixed matrix from one currency to another; null when unknown.

    Either side may be a column or a literal currency code such as ``"EUR"``.
    The same currency on both sides gives 1.
    """
    src, dst = _as_column(from_currency), _as_column(to_currency)
    expr = F.when(src == dst, _lit_rate(Decimal(1)))
    for (a, b), rate in FALLBACK_RATES.items():
        expr = expr.when((src == F.lit(a)) & (dst == F.lit(b)), _lit_rate(rate))
    return expr


def round_money(value: Column, places: int = 2) -> Column:
    """Round half to even, then cast, so the cast never rounds a second time; null if out of range."""
    return F.bround(value, places).try_cast(f"decimal(18,{places})")


def entered_currency(currency: Column) -> Column:
    """Currency as entered, with blank or null meaning EUR."""
    return F.when(F.trim(F.coalesce(currency, F.lit(""))) == "", F.lit("EUR")).otherwise(currency)


def to_base(amount: Column, currency: Column) -> tuple[Column, Column]:
    """(amount in EUR rounded to cents, flag for a currency without a rate).

    A currency without a rate converts at 1, as the app does, and is flagged.
    """
    cur = entered_currency(currency)
    rate = fixed_rate(cur, "EUR")
    converted = round_money(amount * F.coalesce(rate, _lit_rate(Decimal(1))))
    return converted, rate.isNull()


def from_base(amount_eur: Column, currency: Column | str) -> Column:
    """EUR amount shown in another currency, rounded to cents; unknown currencies use 1."""
    rate = fixed_rate("EUR", currency)
    return round_money(amount_eur * F.coalesce(rate, _lit_rate(Decimal(1))))
