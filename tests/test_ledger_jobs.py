"""Ledger jobs on a small ledger with results worked out by hand."""

import datetime as dt

import pytest

from ledger_helpers import ledger_rows, money, users, write_tables
from spendframe.context import LEDGER_CONF
from spendframe.plans import  recurring, reports
from spendframe.sources.ledger import load_ledger
from spendframe.sources.tables import SCHEMAS

NOON = dt.datetime(2026, 3, 1, 12)


def march(day):
    return dt.date(2026, 3, day)


@pytest.fixture(scope="module")
def small(spark, tmp_path_factory):
    """Two users; row 2 is stored twice and row 8 has no date."""
    lidl = dict(id=2, date=march(2), amount=20, category="Food", note="lidl market")
    gym = dict(category="Health", note="city gym", subscription=1)
    rows = [
        dict(id=1, date=march(1), amount=30, category="Food", note="Lidl market, big shop", currency="USD"),
        lidl, lidl,
        dict(id=3, date=march(2), amount=40, category="Cafe", note=""),
        dict(id=4, date=march(3), amount=-1000, category="Salary", note="pay day", type="income"),
        dict(id=5, date=dt.date(2026, 2, 3), amount=10, recurrence="monthly", **gym),
        dict(id=6, date=march(3), amount=14, recurrence="monthly", **gym),
        dict(id=7, date=march(4), amount=120, category="Food", note="box", subscription=1, recurrence="yearly"),
        dict(id=8, date=None, amount=5, category="Food"),
        dict(id=9, user_id="u2", date=march(5), amount=7, category="No such", note="netflix"),
        dict(id=10, user_id="u2", date=march(5), amount=8, category="Hobby", note="netflix"),
    ]
    own = [("u2", "expense", "Hobby", NOON)]
    file = "date,amount,category,note\n2026-03-02,20,Food,lidl market\n2026-03-02,21,Food,lidl market\n"
    return write_tables(
        spark, str(tmp_path_factory.mktemp("tables")),
        expenses=ledger_rows(spark, rows),
        profiles=users(spark, ["u1", "u2"]),
        custom_categories=spark.createDataFrame(own, SCHEMAS["custom_categories"]),
        csv_uploads=spark.createDataFrame([(1, "u1", "march.csv", NOON, file)], SCHEMAS["csv_uploads"]),
        savings_goals=spark.createDataFrame([], SCHEMAS["savings_goals"]),
        budgets=spark.createDataFrame([("u1", money(200))], SCHEMAS["budgets"]),
        category_budgets=spark.createDataFrame([("u1", "Food", money(100))], SCHEMAS["category_budgets"]),
    )


def values(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_jobs_read_the_cleaned_ledger(spark, small, tmp_path):
    expected = values(reports.category_totals(spark, small), "*")
    load_ledger(spark, small, str(tmp_path / "ledger"))
    spark.conf.set(LEDGER_CONF, str(tmp_path / "ledger"))
    try:
        totals = reports.category_totals(spark, small)
        assert values(totals, "*") == expected
        plan = totals._jdf.queryExecution().executedPlan().toString()
        assert "SortAggregate" not in plan and "PartitionFilters: [isnotnull(month" in plan
    finally:
        spark.conf.unset(LEDGER_CONF)


def test_recent_transactions(spark, small):
    assert values(reports.recent_transactions(spark, small, k=3), "user_id", "rank", "id", "label") == [
        ("u1", 1, 7, "box"), ("u1", 2, 6, "city gym"), ("u1", 3, 4, "pay day"),
        ("u2", 1, 10, "netflix"), ("u2", 2, 9, "netflix")]


def test_enriched_rows(spark, small):
    row = reports.ledger_enrich(spark, small, display_currency="EUR").where("id = 3").first()
    assert (row.month, row.year, row.day, row.weekday, row.merchant) == ("2026-03", 2026, 2, "Monday", "Cafe")
    assert (row.display_amount, row.display_abs_amount, row.original_amount) == (money(40),) * 3


def test_search_reads_note_merchant_and_category(spark, small):
    assert values(reports.ledger_search(spark, small, query=" LIDL "), "id") == [(1,), (2,)]
    assert values(reports.ledger_search(spark, small, query="cafe"), "id") == [(3,)]


def test_listing_labels(spark, small):
    lines = dict(values(reports.ledger_listing(spark, small), "id", "label"))
    assert lines[6] == "2026-03-03 | Health | 14.0 EUR | city gym"


def test_subscriptions(spark, small):
    groups = recurring.subscription_groups(spark, small)
    assert values(groups, "merchant", "per_charge", "monthly", "charges", "last_date") == [
        ("Box", 120.0, 10.0, 1, march(4)), ("City Gym", 12.0, 12.0, 2, march(3))]
    total = recurring.subscription_totals(spark, small).first()
    assert (total.monthly_total, total.yearly_total) == (22.0, 264.0)
    assert total.top_share_pct == pytest.approx(100 * 12 / 22)
