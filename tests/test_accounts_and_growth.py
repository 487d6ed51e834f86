"""Statements, bank files, regular payments, merchant rules, the audit, erased accounts, the dashboard and the growing ledger.

All rows are made up for the tests.
"""

import datetime as dt
import random
from collections import Counter

import pytest
from ledger_helpers import ledger_rows, money, users
from spendframe.operators import learn, recurring
from spendframe.operators.audit import audit
from spendframe.sources.ledger import clean_ledger
from spendframe.sources.tables import SCHEMAS

DAY = dt.date(2026, 3, 1)


def table(spark, name, *rows):
    money_columns = {f.name for f in SCHEMAS[name] if f.dataType.typeName() == "decimal"}
    full = [tuple(money(r.get(n)) if n in money_columns else r.get(n) for n in SCHEMAS[name].names) for r in rows]
    return spark.createDataFrame(full, SCHEMAS[name])


def test_regular_payments(spark):
    def series(category, days, **more):
        return [dict(category=category, date=day, **more) for day in days]

    month_ends = [dt.date(2025, 10, 31), dt.date(2025, 11, 30), dt.date(2025, 12, 31), dt.date(2026, 1, 31)]
    weeks = [dt.date(2026, 1, 1) + dt.timedelta(days=d) for d in (0, 7, 14, 22, 50)]
    rows = (series("Rent", month_ends + month_ends[:1]) + series("Food", weeks) + series("Cafe", weeks[:2])
            + series("Bills", month_ends, subscription=1) + series("Other", month_ends, amount=0)
            + series("Sports", [dt.date(2023, 2, 1), dt.date(2024, 2, 1), dt.date(2025, 2, 1)]))
    ledger = clean_ledger(ledger_rows(spark, [dict(r, id=i) for i, r in enumerate(rows)]))
    found = {r.category: (r.period, r.dates, r.next_date) for r in recurring.regular_payments(ledger, dt.date(2026, 3, 20)).collect()}
    assert found == {"Rent": ("monthly", 4, dt.date(2026, 2, 28)), "Food": ("weekly", 5, weeks[-1] + dt.timedelta(days=7)),
                     "Sports": ("yearly", 3, dt.date(2026, 2, 1))}


def test_merchant_rules_need_agreement_of_users(spark):
    rows = [dict(user_id=f"u{u}", note="Zorbex Halle", category="Sports") for u in range(4)]
    rows += [dict(user_id="u4", note="zorbex halle", category="Health")] * 50  # one vote, however many rows
    rows += [dict(user_id=f"u{u}", note="Quimbel Eck", category="Cafe" if u else "Food") for u in range(4)]
    ledger = clean_ledger(ledger_rows(spark, [dict(r, id=i) for i, r in enumerate(rows)]))
    assert [tuple(r) for r in learn.mine_merchant_rules(ledger).collect()] == [("expense", "zorbex halle", "Sports", 5, 0.8)]


def test_audit_names_every_broken_rule(spark):
    rows = [dict(id=1), dict(id=2, date=None), dict(id=3, amount=None), dict(id=4, currency="eur"), dict(id=5, recurrence="daily"),
            dict(id=6, type="Income", amount=5, subscription=1, category="Salary"), dict(id=7, type="expense", amount=-5, category="Gift"),
            dict(id=8, category="Pets"), dict(id=9, category="Yacht", user_id="nobody"), dict(id=9, category="Yacht", user_id="nobody"),
            dict(id=10, category=None, currency=None, recurrence=None, type=None)]
    found, checked = audit({
        "expenses": ledger_rows(spark, rows),
        "savings_goals": table(spark, "savings_goals", dict(id=1, user_id="u1", name=" \t", target=None, saved=1)),
        "budgets": table(spark, "budgets", dict(user_id="u1"), dict(user_id="nobody", monthly_limit=3)),
        "category_budgets": table(spark, "category_budgets", dict(user_id="u1", category="Salary", monthly_limit=-1), dict(user_id="u1")),
    }, table(spark, "custom_categories", dict(user_id="u1", type="expense", name="Pets", created_at=dt.datetime(2026, 1, 1))), users(spark, ["u1"]))
    assert Counter((r.source, r.rule, r.id, r.category) for r in found.collect()) == Counter([
        ("expenses", "no_date", 2, "Other"), ("expenses", "no_amount", 3, "Other"), ("expenses", "currency", 4, "Other"),
        ("expenses", "recurrence", 5, "Other"), ("expenses", "sign", 6, "Salary"), ("expenses", "income_subscription", 6, "Salary"),
        ("expenses", "sign", 7, "Gift"), ("expenses", "category", 9, "Yacht"), ("expenses", "no_user", 9, "Yacht"),
        ("savings_goals", "no_name", 1, None), ("savings_goals", "amounts", 1, None), ("budgets", "limit", None, None),
        ("budgets", "no_user", None, None), ("category_budgets", "limit", None, "Salary"),
        ("category_budgets", "category", None, "Salary"), ("category_budgets", "limit", None, None), ("category_budgets", "category", None, None)])
    assert {r.source: r.checked for r in checked.collect()} == {"expenses": 10, "savings_goals": 1, "budgets": 2, "category_budgets": 2}


def test_audit_does_not_sort_rows_to_find_their_users(spark, request):
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    request.addfinalizer(lambda before=spark.conf.get(threshold): spark.conf.set(threshold, before))
    spark.conf.set(threshold, "-1")
    found, _ = audit({
        "expenses": ledger_rows(spark, [dict(id=1), dict(id=2, user_id="nobody")]),
        **{name: table(spark, name, dict(user_id="u1")) for name in ("savings_goals", "budgets", "category_budgets")},
    }, table(spark, "custom_categories", dict(user_id="u1", type="expense", name="Pets")), users(spark, ["u1"]))
    # only categories that are not built in are looked up by such joins, in two of the tables
    assert found._jdf.queryExecution().sparkPlan().toString().count("SortMergeJoin") == 2
    assert [r.id for r in found.where("rule = 'no_user'").collect()] == [2]


def test_equal_notes_are_taken_apart_once(spark, monkeypatch):
    scored, guess = [], learn.with_guess

    def counted(rows, *args, **kwargs):
        scored.append(rows.count())
        return guess(rows, *args, **kwargs)

    monkeypatch.setattr(learn, "with_guess", counted)
    notes = ["lidl food", "lidl food", "kino", "lidl food"]
    rows = spark.createDataFrame([(i, "expense", "Food", n) for i, n in enumerate(notes)], "id long, type string, category string, note string")
    found = {r.id: r.features for r in learn.with_features(rows).collect()}
    assert scored == [2]
    assert found[0] == found[1] == found[3] == ["lidl", "food", "rule=Food"] and found[2][0] == "kino"
