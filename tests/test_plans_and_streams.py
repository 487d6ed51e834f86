import datetime as dt
import math
import re
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ledger_helpers import ledger_rows, money
from spendframe.plans import  reports
from spendframe.sources.ledger import one_per_id, write_by_month
from spendframe.sources.tables import SCHEMAS
from spendframe.streaming import jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [reports.monthly_totals, reports.category_pareto, reports.cashflow_kpis,
                                 
                                 ])
def test_no_python_evaluation(spark, sf001, job):
    plan = plan_text(job(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_date_filter_and_columns_reach_the_scan(spark, sf001):
    df = reports.monthly_totals(spark, sf001)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    formatted = "\n".join(line for line in plan.split("\n") if "FileScan parquet" in line)
    assert "GreaterThanOrEqual(date,2024-03-20)" in formatted
    assert "note" not in formatted.split("ReadSchema:")[-1]


def _sorted_values(expenses):
    per_user = defaultdict(list)
    for r in expenses.select("user_id", F.abs("amount").alias("v")).collect():
        per_user[r["user_id"]].append(r["v"])
    return {u: sorted(vs) for u, vs in per_user.items()}


def test_budget_monitor_stream_equals_batch_after_restart(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    paths = jobs.StreamPaths(f"{root}/source", f"{root}/sink", f"{root}/checkpoint")
    rows = [
        {"id": 1, "user_id": "u1", "date": dt.date(2026, 3, 2), "amount": 10},
        {"id": 2, "user_id": "u1", "date": dt.date(2026, 2, 2), "amount": 20},
        {"id": 3, "user_id": "u2", "date": dt.date(2026, 3, 2), "amount": -5},
        {"id": 4, "user_id": "u1", "date": dt.date(2025, 3, 2), "amount": 7},
    ]
    late = [
        {"id": 5, "user_id": "u1", "date": dt.date(2026, 2, 9), "amount": 30},
        {"id": 1, "user_id": "u1", "date": dt.date(2026, 3, 2), "amount": 10},
        {"id": 6, "user_id": "u2", "date": None, "amount": 50},
        {"id": 7, "user_id": "u2", "date": dt.date(2026, 3, 3), "amount": 40, "type": None},
    ]
    budget = spark.createDataFrame([("u1", money(35))], SCHEMAS["budgets"])
    ledger_rows(spark, rows).write.mode("append").parquet(paths.source)
    jobs.start_budget_monitor(spark, paths, budget)
    ledger_rows(spark, late).write.mode("append").parquet(paths.source)
    jobs.start_budget_monitor(spark, paths, budget)
    got = {(r["user_id"], r["month"]): (r["spent"], r["left"], r["status"])
           for r in jobs.budget_monitor_state(spark, paths.sink).collect()}
    assert got == {
        ("u1", "2026-03"): (money(10), money(25), "on_track"),
        ("u1", "2026-02"): (money(50), money(0), "over_budget"),
        ("u1", "2025-03"): (money(7), money(28), "on_track"),
        ("u2", "2026-03"): (money(40), None, None),
    }


@pytest.mark.parametrize("job", [reports.monthly_totals, reports.category_totals])
def test_the_ledger_is_cleaned_without_sorting_or_moving_it(spark, sf001, job):
    plan = plan_text(job(spark, sf001))
    assert "Sort" not in plan and "hashpartitioning(id#" not in plan


def test_copies_of_an_id_are_dropped(spark, tmp_path):
    rows = [{"id": i, "note": str(i)} for i in (1, 2, 2, 3, 3, 3, 4)]
    ledger_rows(spark, rows).repartition(3).write.parquet(str(tmp_path / "rows"))
    stored = spark.read.parquet(str(tmp_path / "rows"))
    for result in (one_per_id(stored), one_per_id(stored, few=1), one_per_id(ledger_rows(spark, rows))):
        assert sorted((r["id"], r["note"]) for r in result.collect()) == [(i, str(i)) for i in (1, 2, 3, 4)]
    assert "Sort" not in plan_text(one_per_id(stored, few=1))


def test_rows_stay_where_they_are_though_many_ids_repeat(spark, tmp_path):
    ids = spark.range(120_000)
    ids.union(ids).repartition(4).write.parquet(str(tmp_path / "ids"))
    result = one_per_id(spark.read.parquet(str(tmp_path / "ids")))
    assert "hashpartitioning" not in plan_text(result)
    assert result.count() == result.distinct().count() == 120_000


def test_current_rows_start_at_the_last_snapshot(spark, tmp_path):
    table, seen = str(tmp_path / "table"), {}
    for batch in range(5):
        changed = {k: batch for k in range(batch, batch + 3)}
        seen.update(changed)
        for _ in range(2):  # a batch may run again
            rows = spark.createDataFrame(list(changed.items()), "k long, v long")
            jobs.write_changes(rows, table, batch, ["k"], every=2)
        current = jobs.current_rows(spark, table, ["k"])
        assert {r["k"]: r["v"] for r in current.collect()} == seen
    spark.conf.set("spark.sql.maxMetadataStringLength", 1000)  # plans cut long paths short otherwise
    try:
        plan = plan_text(jobs.current_rows(spark, table, ["k"]))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "snapshots/through=3" in plan and re.search(r"PartitionFilters: [^]]*\(batch#\d+ > 3\)", plan)


def test_messages_delivered_again_are_dropped_without_reading_output(spark, tmp_path):
    # made-up messages
    paths = jobs.StreamPaths(*[str(tmp_path / p) for p in ("in", "out", "progress")])
    history = ledger_rows(spark, [{"id": 1, "note": "tea"}])
    for delivered in ([1, 2, 2], [2, 3]):
        rows = [(i, "u1", f"tea {i}.50", dt.datetime(2026, 3, 1)) for i in delivered]
        spark.createDataFrame(rows, SCHEMAS["quick_messages"]).coalesce(1).write.mode("append").parquet(paths.source)
        jobs.start_message_ingest(spark, paths, history)
    assert sorted(r["message_id"] for r in jobs.appended_messages(spark, paths.sink).collect()) == [1, 2, 3]
    assert [f.name for f in tmp_path.glob("progress/state/0/0/*.zip")]  # the disk-backed store writes these


def test_small_files_that_wait_together_are_one_batch(spark, tmp_path):
    paths = jobs.StreamPaths(*[str(tmp_path / p) for p in ("in", "out", "progress")])
    budget = spark.createDataFrame([("u1", money(35))], SCHEMAS["budgets"])
    for first in (1, 7):
        rows = [{"id": i, "amount": i} for i in range(first, first + 6)]
        ledger_rows(spark, rows).repartition(6, "id").write.mode("append").parquet(paths.source)
        jobs.start_budget_monitor(spark, paths, budget)
    assert sorted(p.name for p in tmp_path.glob("out/changes/batch=*")) == ["batch=0", "batch=1"]
    assert [r["spent"] for r in jobs.budget_monitor_state(spark, paths.sink).collect()] == [money(78)]


def test_rows_are_written_by_month_from_where_they_lie(spark, tmp_path):
    days = [dt.date(2026, 1, 5), dt.date(2026, 2, 5)]
    ledger = ledger_rows(spark, [{"id": i, "date": days[i % 2]} for i in range(40)]).repartition(4)
    write_by_month(ledger, str(tmp_path / "ledger"))
    assert [len(list(tmp_path.glob(f"ledger/month=2026-0{m}/part-*"))) for m in (1, 2)] == [4, 4]
    assert sorted(r["id"] for r in spark.read.parquet(str(tmp_path / "ledger")).collect()) == list(range(40))
