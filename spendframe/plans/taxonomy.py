"""Category list jobs: choices, combined list, colours and translations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendframe.operators import taxonomy as tx
from spendframe.sources.ledger import read_ledger
from spendframe.sources.tables import read_table


def category_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ordered category choices each user sees per type."""
    return tx.category_options(read_table(spark, tables_dir, "profiles"),
                               read_table(spark, tables_dir, "custom_categories"))


def all_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's expense and income category names combined, for filtering."""
    return tx.all_categories(category_options(spark, tables_dir))


def category_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's colour for every category option."""
    return tx.category_attributes(category_options(spark, tables_dir),
                                  read_table(spark, tables_dir, "category_colors"))


def localize_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """English, Ukrainian and German labels of every category used in the ledger."""
    return tx.localize_labels(read_ledger(spark, tables_dir))
