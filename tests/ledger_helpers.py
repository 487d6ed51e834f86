"""Small ledgers and tables for tests."""

import datetime as dt
import os
from decimal import Decimal

from spendframe.sources.tables import SCHEMAS


def money(x):
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"))


def ledger_rows(spark, rows):
    """Build an expenses table from dicts; unspecified fields take test defaults.

    Defaults: user u1, a EUR expense without note or subscription, dated in March 2026.
    """
    full = []
    for i, r in enumerate(rows, start=1):
        full.append((
            r.get("id", i), r.get("user_id", "u1"), r.get("date", dt.date(2026, 3, 1)), money(r.get("amount", 10)),
            r.get("category", "Other"), r.get("currency", "EUR"), r.get("subscription", 0),
            r.get("recurrence", "monthly"), r.get("note", ""), r.get("type", "expense"),
            r.get("created_at", dt.datetime(2026, 3, 1, 12)),
        ))
    return spark.createDataFrame(full, SCHEMAS["expenses"])


def write_tables(spark, folder, **tables):
    """Write DataFrames as ``<folder>/<name>.parquet`` tables."""
    for name, df in tables.items():
        df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def users(spark, ids):
    return spark.createDataFrame([(u, None, dt.datetime(2024, 1, 1)) for u in ids], SCHEMAS["profiles"])
