"""Billing periods of recurring charges."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def period_unit(recurrence: Column) -> Column:
    """'week', 'month' or 'year' for a recurrence, ignoring case; anything else is a month."""
    rec = F.lower(recurrence)
    return (F.when(rec == "weekly", F.lit("week"))
            .when(rec == "yearly", F.lit("year"))
            .otherwise(F.lit("month")))


def period_start(day: Column, recurrence: Column) -> Column:
    """First day of the week (Monday), month or year that contains ``day``."""
    unit = period_unit(recurrence)
    return (F.when(unit == "week", F.date_trunc("week", day).cast("date"))
            .when(unit == "year", F.trunc(day, "year"))
            .otherwise(F.trunc(day, "month")))


def next_period_start(start: Column, recurrence: Column) -> Column:
    """First day after the period starting at ``start`` (the exclusive end)."""
    unit = period_unit(recurrence)
    return (F.when(unit == "week", F.date_add(start, 7))
            .when(unit == "year", F.add_months(start, 12))
            .otherwise(F.add_months(start, 1)))


def monthly_equivalent(amount: Column, recurrence: Column) -> Column:
    """A recurring amount as a monthly figure: weekly × 52/12, yearly ÷ 12, else unchanged."""
    rec = F.lower(recurrence)
    value = amount.cast("double")
    return (F.when(rec == "weekly", value * (52.0 / 12.0))
            .when(rec == "yearly", value / 12.0)
            .otherwise(value))
