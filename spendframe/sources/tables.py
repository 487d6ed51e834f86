"""Explicit schemas of the stored tables and a reader that applies them.

Reading with a declared schema keeps column types stable whatever the files
hold, lets Parquet prune columns, and lets Catalyst push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

SCHEMAS: dict[str, T.StructType] = {
    "profiles": T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("username", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]),
    "expenses": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("amount", MONEY),
        T.StructField("category", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("subscription", T.IntegerType()),
        T.StructField("recurrence", T.StringType()),
        T.StructField("note", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]),
    "savings_goals": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("target", MONEY),
        T.StructField("saved", MONEY),
    ]),
    "budgets": T.StructType([
        T.StructField("user_id", T.StringType()),
        T.StructField("monthly_limit", MONEY),
    ]),
    "category_budgets": T.StructType([
        T.StructField("user_id", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("monthly_limit", MONEY),
    ]),
    "custom_categories": T.StructType([
        T.StructField("user_id", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]),
    "category_color_templates": T.StructType([
        T.StructField("template", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("color", T.StringType()),
    ]),
    "category_colors": T.StructType([
        T.StructField("user_id", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("color", T.StringType()),
    ]),
    "rate_payloads": T.StructType([
        T.StructField("payload_id", T.LongType()),
        T.StructField("provider", T.StringType()),
        T.StructField("base", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]),
    "quick_messages": T.StructType([
        T.StructField("message_id", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]),
    "csv_uploads": T.StructType([
        T.StructField("upload_id", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("uploaded_at", T.TimestampType()),
        T.StructField("content", T.StringType()),
    ]),
    "expense_changes": T.StructType([
        T.StructField("change_id", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("op", T.StringType()),
        T.StructField("expense_id", T.LongType()),
        T.StructField("changed_at", T.TimestampType()),
        T.StructField("date", T.DateType()),
        T.StructField("amount", MONEY),
        T.StructField("currency", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("note", T.StringType()),
        T.StructField("subscription", T.IntegerType()),
        T.StructField("recurrence", T.StringType()),
        T.StructField("type", T.StringType()),
    ]),
    "setting_changes": T.StructType([
        T.StructField("change_id", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("goal_id", T.LongType()),
        T.StructField("type", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("amount", MONEY),
        T.StructField("currency", T.StringType()),
        T.StructField("target", MONEY),
        T.StructField("color", T.StringType()),
        T.StructField("template", T.StringType()),
        T.StructField("changed_at", T.TimestampType()),
    ]),
}

LEDGER_COLUMNS = ["id", "user_id", "date", "amount", "category", "currency",
                  "subscription", "recurrence", "note", "type"]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table under its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))
