"""Jobs applying logs of user edits and writing the new snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendframe.operators import changes as ch
from spendframe.operators import taxonomy as tx
from spendframe.sources.ledger import read_ledger
from spendframe.sources.store import output_folder, write_snapshot
from spendframe.sources.tables import read_table


def transaction_changes_apply(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the ledger's change log and write the new snapshot to a new location."""
    snapshot = ch.apply_transaction_changes(read_ledger(spark, tables_dir),
                                            read_table(spark, tables_dir, "expense_changes"))
    return write_snapshot(spark, snapshot, output_folder(spark, "ledger_snapshot", out_dir))


def savings_changes_apply(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply goal additions, deletions and contributions and write the new goals table."""
    goals = ch.apply_savings_changes(read_table(spark, tables_dir, "savings_goals"),
                                     read_table(spark, tables_dir, "setting_changes"))
    return write_snapshot(spark, goals, output_folder(spark, "savings_goals", out_dir))


def budget_changes_apply(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Upsert overall and category limits from the change log; write both new tables."""
    limits = ch.apply_budget_changes(read_table(spark, tables_dir, "budgets"),
                                     read_table(spark, tables_dir, "category_budgets"),
                                     read_table(spark, tables_dir, "setting_changes"))
    out = output_folder(spark, "budgets", out_dir)
    written = write_snapshot(spark, limits, f"{out}/all_limits")
    write_snapshot(spark, written.where(F.col("category").isNull()).select("user_id", "monthly_limit"),
                   f"{out}/budgets")
    write_snapshot(spark, written.where(F.col("category").isNotNull()), f"{out}/category_budgets")
    return written


def custom_categories_apply(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply category additions and deletions; write the new list and return each addition's status."""
    statuses, snapshot = tx.apply_custom_category_changes(read_table(spark, tables_dir, "custom_categories"),
                                                          read_table(spark, tables_dir, "setting_changes"))
    out = output_folder(spark, "custom_categories", out_dir)
    write_snapshot(spark, snapshot, f"{out}/custom_categories")
    return write_snapshot(spark, statuses, f"{out}/statuses")


def category_colors_apply(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply colour choices, resets and palette templates; write the new category colours."""
    options = tx.category_options(read_table(spark, tables_dir, "profiles"),
                                  read_table(spark, tables_dir, "custom_categories"))
    colors = tx.apply_color_changes(read_table(spark, tables_dir, "category_colors"),
                                    read_table(spark, tables_dir, "setting_changes"),
                                    read_table(spark, tables_dir, "category_color_templates"), options)
    return write_snapshot(spark, colors, output_folder(spark, "category_colors", out_dir))
