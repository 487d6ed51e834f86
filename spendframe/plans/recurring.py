"""Subscription jobs over a folder of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendframe.context import resolve_as_of
from spendframe.operators import recurring as rc
from spendframe.sources.ledger import read_base, read_ledger


def recurrence_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The billing period containing each subscription charge."""
    return rc.recurrence_periods(read_ledger(spark, tables_dir))


def monthly_equivalent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each subscription charge as a monthly amount."""
    return rc.monthly_amounts(read_ledger(spark, tables_dir))


def subscription_groups(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Subscription charges grouped into services."""
    return rc.subscription_groups(read_base(spark, tables_dir, as_of))


def subscription_totals(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Monthly and yearly subscription cost and the largest service's share."""
    return rc.subscription_totals(subscription_groups(spark, tables_dir, as_of))


def recurring_sync(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """This period's charge for every subscription that lacks one (new rows only)."""
    return rc.recurring_sync(read_ledger(spark, tables_dir), resolve_as_of(spark, as_of))


def subscription_price_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every price change of each user's subscriptions, with the old and the new price."""
    return rc.subscription_price_changes(read_ledger(spark, tables_dir))


def recurring_backfill(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Every missed charge since each subscription's last one (new rows only)."""
    return rc.recurring_backfill(read_ledger(spark, tables_dir), resolve_as_of(spark, as_of))


def regular_payments_find(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Payments and incomes that recur without being marked as subscriptions, with the next expected date."""
    return rc.regular_payments(read_ledger(spark, tables_dir), resolve_as_of(spark, as_of))
