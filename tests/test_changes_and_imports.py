import datetime as dt
import tempfile
from decimal import ROUND_HALF_EVEN, Decimal

import pytest
from pyspark.sql import functions as F

from ledger_helpers import ledger_rows, money, users, write_tables
from spendframe.operators import taxonomy as tx
from spendframe.plans import recurring
from spendframe.sources.ledger import read_ledger
from spendframe.sources.tables import SCHEMAS

TS = dt.datetime(2026, 3, 1, 9)
TO_EUR = {"EUR": Decimal(1), "USD": Decimal("0.93"), "UAH": Decimal("0.02")}


def eur(amount, currency, income):
    cur = "EUR" if not (currency or "").strip() else currency
    v = (abs(Decimal(amount)) * TO_EUR.get(cur, Decimal(1))).quantize(Decimal("0.01"), ROUND_HALF_EVEN)
    return -v if income else v


def expense_changes(spark, rows):
    full = [(r["change_id"], r["user_id"], r["op"], r.get("expense_id"), TS, r.get("date"), money(r.get("amount")),
             r.get("currency"), r.get("category"), r.get("note"), r.get("subscription"), r.get("recurrence"),
             r.get("type")) for r in rows]
    return spark.createDataFrame(full, SCHEMAS["expense_changes"])


def replay_ledger(ledger, changes):
    """Apply a change log one change at a time (the obvious sequential way)."""
    rows = {r["id"]: dict(r) for r in ledger}
    inserted = []
    for c in sorted(changes, key=lambda c: c["change_id"]):
        if c["op"] == "delete":
            if c["expense_id"] in rows and rows[c["expense_id"]]["user_id"] == c["user_id"]:
                del rows[c["expense_id"]]
            continue
        if c.get("date") is None or c.get("amount") is None:
            continue
        income = (c.get("type") or "").lower() == "income"
        sub = 0 if income else (c.get("subscription") or 0)
        values = {"date": c["date"], "amount": eur(c["amount"], c.get("currency"), income),
                  "category": c.get("category") or "Other",
                  "currency": "EUR" if not (c.get("currency") or "").strip() else c["currency"],
                  "subscription": sub, "recurrence": "monthly" if sub == 0 else (c.get("recurrence") or "monthly"),
                  "note": (c.get("note") or "").strip(), "type": "income" if income else "expense"}
        if c["op"] == "update":
            target = rows.get(c["expense_id"])
            if target is not None and target["user_id"] == c["user_id"]:
                target.update(values)
        else:
            inserted.append({"user_id": c["user_id"], **values})
    return list(rows.values()), inserted


def setting_changes(spark, rows):
    full = [(r["change_id"], r["user_id"], r["kind"], r.get("goal_id"), r.get("type"), r.get("name"),
             money(r.get("amount")), r.get("currency"), money(r.get("target")), None, None, TS) for r in rows]
    return spark.createDataFrame(full, SCHEMAS["setting_changes"])


def replay_custom(initial, log, built_in_lower):
    names = {}
    for u, t, n in initial:
        names.setdefault((u, t), []).append(n)
    statuses = {}
    for c in sorted(log, key=lambda c: c["change_id"]):
        key = (c["user_id"], c["type"])
        name = (c.get("name") or "").strip()
        if c["kind"] == "category_add":
            if not name:
                statuses[c["change_id"]] = "empty"
            elif name.lower() in built_in_lower[c["type"]]:
                statuses[c["change_id"]] = "duplicate_default"
            elif any(n.strip().lower() == name.lower() for n in names.get(key, [])):
                statuses[c["change_id"]] = "duplicate"
            else:
                statuses[c["change_id"]] = "ok"
                names.setdefault(key, []).append(name)
        else:
            names[key] = [n for n in names.get(key, []) if n != name]
    return statuses, sorted((k[0], k[1], n) for k, ns in names.items() for n in ns)


def test_custom_category_changes_match_sequential_replay(spark):
    initial = [("u1", "expense", " Pets "), ("u1", "expense", "Kids"), ("u1", "income", "Tips")]
    custom = spark.createDataFrame([(u, t, n, TS) for u, t, n in initial], SCHEMAS["custom_categories"])
    log = [
        {"change_id": 1, "user_id": "u1", "kind": "category_add", "type": "expense", "name": "pets"},
        {"change_id": 2, "user_id": "u1", "kind": "category_add", "type": "expense", "name": " food "},
        {"change_id": 3, "user_id": "u1", "kind": "category_add", "type": "expense", "name": "  "},
        {"change_id": 4, "user_id": "u1", "kind": "category_delete", "type": "expense", "name": "Kids"},
        {"change_id": 5, "user_id": "u1", "kind": "category_add", "type": "expense", "name": "KIDS"},
        {"change_id": 6, "user_id": "u1", "kind": "category_add", "type": "expense", "name": "kids"},
        {"change_id": 7, "user_id": "u1", "kind": "category_delete", "type": "expense", "name": "Pets"},
        {"change_id": 8, "user_id": "u1", "kind": "category_add", "type": "income", "name": "Tips"},
        {"change_id": 9, "user_id": "u2", "kind": "category_add", "type": "income", "name": "Діти"},
        {"change_id": 10, "user_id": "u2", "kind": "category_delete", "type": "income", "name": "Діти"},
        {"change_id": 11, "user_id": "u2", "kind": "category_add", "type": "income", "name": "діти"},
    ]
    statuses, snapshot = tx.apply_custom_category_changes(custom, setting_changes(spark, log))
    built = {"expense": {"food", "other", "rent"}, "income": {"salary", "other income"}}
    expected_status, expected_names = replay_custom(initial, log, built)
    assert {r["change_id"]: r["status"] for r in statuses.collect()} == expected_status
    assert sorted((r["user_id"], r["type"], r["name"]) for r in snapshot.collect()) == expected_names


# ---------------------------------------------------------------------------
# CSV import
# ---------------------------------------------------------------------------

# Made-up upload files for the test.
FILES = [
    "﻿Date , AMOUNT,Currency,Category,Note,Subscription,Recurrence,Type\n"
    "2026-03-01,12.50,usd,Food,\"Lidl, \"\"big\"\" shop\",0,Weekly,expense\n"
    "01.03.2026,-3,,,\"two\nlines\",1,yearly,Income\n"
    "2026-02-30,5,EUR,Food,bad date,0,,\n"
    ",5,EUR,Food,no date,0,,\n"
    "2026/03/02,,EUR,Food,no amount,0,,\n"
    "03/04/2026,1 397.50,UAH,Cafe,grouped amount,x,daily,transfer\n"
    "2026-03-05 14:03,7,GBP,Pets,кава,0,monthly,expense\n",
    "note,category\nonly notes,Food\n",
    "date,amount\n",
]


def uploads(spark):
    rows = [(i, "u1", f"f{i}.csv", TS, content) for i, content in enumerate(FILES, start=1)]
    return spark.createDataFrame(rows, SCHEMAS["csv_uploads"])


def upload(spark, content):
    return spark.createDataFrame([(1, "u1", "f.csv", TS, content)], SCHEMAS["csv_uploads"])


def test_csv_stream_batch_that_runs_again_keeps_its_rows(spark):
    from spendframe.streaming import jobs
    folder = tempfile.mkdtemp(prefix="replay-")
    upload(spark, "date,amount\n2026-03-01,5\n2026-03-02,6\n").coalesce(1).write.parquet(f"{folder}/in")
    custom = spark.createDataFrame([], SCHEMAS["custom_categories"])
    for progress in ("first", "lost"):  # without its progress the stream repeats the batch it has written
        jobs.start_csv_import(spark, jobs.StreamPaths(f"{folder}/in", f"{folder}/out", f"{folder}/{progress}"), custom, 100)
        assert jobs.imported_rows(spark, f"{folder}/out").count() == 2


def test_recurring_sync_second_run_adds_nothing(spark, sf001):
    first = recurring.recurring_sync(spark, sf001)
    assert first.count() > 0
    with_charges = read_ledger(spark, sf001).unionByName(
        first.withColumn("id", F.lit(-1).cast("bigint") - F.monotonically_increasing_id()).select(
            *read_ledger(spark, sf001).columns))
    from spendframe.operators.recurring import recurring_backfill, recurring_sync
    assert recurring_sync(with_charges, dt.date(2026, 3, 20)).count() == 0
    backfill = recurring_backfill(read_ledger(spark, sf001), dt.date(2026, 3, 20))
    again = read_ledger(spark, sf001).unionByName(
        backfill.withColumn("id", F.lit(-1).cast("bigint") - F.monotonically_increasing_id()).select(
            *read_ledger(spark, sf001).columns))
    assert recurring_backfill(again, dt.date(2026, 3, 20)).count() == 0


def test_users_without_rows_get_defaults(spark):
    folder = tempfile.mkdtemp(prefix="tables-")
    write_tables(spark, folder,
                 expenses=ledger_rows(spark, [{"user_id": "u1", "amount": 10}]),
                 profiles=users(spark, ["u1", "u2"]))
    from spendframe.plans import reports
    kpis = {r["user_id"]: r for r in reports.cashflow_kpis(spark, folder).collect()}
    assert kpis["u2"]["rows"] == 0 and kpis["u2"]["mean_expense"] is None and kpis["u2"]["spent"] == money(0)
    week = reports.weekday_totals(spark, folder).where("user_id = 'u2'").collect()
    assert len(week) == 7 and all(r["total"] == money(0) for r in week)
