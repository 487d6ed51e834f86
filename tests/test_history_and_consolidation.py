"""Colours, past budgets, prices, entered amounts, streamed charges and the consolidated ledger.

All rows are made up for the tests.
"""

import datetime as dt
from collections import Counter

from ledger_helpers import ledger_rows, users
from spendframe.operators import recurring, taxonomy
from spendframe.sources.ledger import clean_ledger, read_ledger
from spendframe.sources.tables import SCHEMAS, read_table
from spendframe.streaming import jobs


def setting_changes(spark, rows):
    names = [f.name for f in SCHEMAS["setting_changes"].fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], SCHEMAS["setting_changes"])


def test_colour_changes_apply_in_order(spark):
    colors = spark.createDataFrame([("u1", "expense", "Food", "#1"), ("u2", "expense", "Pets", "#2")],
                                   "user_id string, type string, name string, color string")
    templates = spark.createDataFrame([("sea", "expense", "Other", "#3"), ("sea", "expense", "Unknown", "#4")],
                                      "template string, type string, name string, color string")
    none = spark.createDataFrame([], SCHEMAS["custom_categories"])
    options = taxonomy.category_options(users(spark, ["u1", "u2"]), none)
    log = setting_changes(spark, [
        dict(change_id=1, user_id="u1", kind="color_reset", type="expense", name="Food"),
        dict(change_id=2, user_id="u1", kind="color_set", type="expense", name="", color="#5"),
        dict(change_id=3, user_id="u1", kind="color_template", template="sea"),
        dict(change_id=4, user_id="u2", kind="color_set", type="expense", name="Pets"),
        dict(change_id=5, user_id="u2", kind="color_template", template="no such palette"),
    ])
    got = {tuple(r) for r in taxonomy.apply_color_changes(colors, log, templates, options).collect()}
    assert got == {("u1", "expense", "", "#5"), ("u1", "expense", "Other", "#3"), ("u2", "expense", "Pets", "#2")}


def test_options_of_all_users_are_not_sent_to_every_task(spark, sf001):
    tables = {name: read_table(spark, sf001, name) for name in (
        "profiles", "custom_categories", "category_colors", "setting_changes", "category_color_templates")}
    options = taxonomy.category_options(tables["profiles"], tables["custom_categories"])
    colors = taxonomy.apply_color_changes(tables["category_colors"], tables["setting_changes"],
                                          tables["category_color_templates"], options)
    joins = [line for line in colors._jdf.queryExecution().executedPlan().toString().split("\n") if "LeftSemi" in line]
    assert any("SortMergeJoin" in line and "name#" in line for line in joins)
    assert not any("BroadcastHashJoin" in line and "name#" in line for line in joins)


def test_price_changes_compare_with_the_charge_before(spark):
    prices = [9, 9, 12, 0, 9]
    rows = ledger_rows(spark, [dict(date=dt.date(2026, m, 1), amount=p, subscription=1, note="Tunes")
                               for m, p in enumerate(prices, start=1)])
    got = recurring.subscription_price_changes(clean_ledger(rows)).orderBy("date").collect()
    assert [(r.id, float(r.old_amount), float(r.new_amount)) for r in got] == [(3, 9, 12), (5, 12, 9)]


def test_stream_charges_days_as_they_pass(spark, tmp_path):
    paths = jobs.StreamPaths(*[str(tmp_path / p) for p in ("in", "out", "progress")])
    day = dt.date(2026, 3, 20)

    def arrive(*rows):
        ledger_rows(spark, list(rows)).coalesce(1).write.mode("append").parquet(paths.source)
        jobs.start_recurring_sync(spark, paths, day)
        charges = spark.read.parquet(f"{paths.sink}/charges")
        return sorted(r.date for r in charges.collect())

    first = dict(id=1, date=dt.date(2026, 1, 5), subscription=1, note="Tunes", created_at=dt.datetime(2026, 1, 5))
    later = dict(id=2, date=dt.date(2026, 2, 9), created_at=dt.datetime(2026, 2, 9))
    assert arrive(first, later) == [dt.date(2026, 2, 1)]
    assert arrive(dict(later, id=3, created_at=dt.datetime(2026, 3, 9))) == [dt.date(2026, 2, 1), dt.date(2026, 3, 1)]
    for _ in range(2):
        jobs.sync_day(spark, paths.sink, day)
        assert [r.date for r in jobs.charges_of_day(spark, paths.sink, day).collect()] == [dt.date(2026, 3, 1)]
    assert spark.read.parquet(f"{paths.sink}/charges").count() == 2


def test_charges_of_one_day_equal_the_sync(spark, sf001):
    ledger, day = read_ledger(spark, sf001), dt.date(2026, 3, 20)
    one, other = recurring.charges_between(ledger, day, day), recurring.recurring_sync(ledger, day)
    assert Counter(one.collect()) == Counter(other.collect()) != Counter()
