"""Structured Streaming versions of the ledger jobs.

The app stays current by recomputing after every write; here the same work
runs continuously over arriving files. Each job reads a folder of Parquet
files as a stream, keeps its progress in a checkpoint folder, and writes
through ``foreachBatch`` in an idempotent way: a micro-batch replayed after a
restart rewrites exactly the files of its own batch id. Ids seen before are
kept in a state store on disk, so rows delivered again are dropped without
reading earlier output, and a batch takes as long however much came before.
Every job's final state equals its batch counterpart over the whole input.

Calendar months cannot be expressed with ``window()``, and any date may be
entered at any time, so the monitors keep one state row per user and month
(or category) without a watermark; no row is ever dropped for lateness.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendframe.context import durable, resolve_as_of
from spendframe.operators import budgets as bd
from spendframe.operators.imports import IMPORT_COLUMNS, import_rows
from spendframe.operators import messages as ms
from spendframe.operators import recurring as rc
from spendframe.operators.history import build_history_index, history_rows
from spendframe.sources import rates as rt
from spendframe.sources.ids import new_id, with_new_ids
from spendframe.sources.ledger import expense_rows, in_month, largest_ledger_id, lookback_start, with_defaults
from spendframe.sources.store import path_exists
from spendframe.sources.tables import SCHEMAS

MONEY = "decimal(18,2)"


@dataclass
class StreamPaths:
    """Where a streaming job reads, writes and keeps its progress."""

    source: str
    sink: str
    checkpoint: str


#: Size of the files that a batch takes in, unless a single one is larger.
BATCH_BYTES = 256 << 20


def read_stream(spark: SparkSession, table: str, source: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Rows of a table as its files arrive.

    Batches are bounded by size and not by the number of files, since every batch has a cost of its own: many small
    files that wait together are one batch.
    """
    return spark.readStream.schema(SCHEMAS[table]).option("maxBytesPerTrigger", batch_bytes).parquet(source)


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
DISK_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def run(spark: SparkSession, query_builder, available_now: bool = True):
    """Start a stream; with ``available_now`` process what has arrived, then stop.

    Its state is kept on the executors' disks instead of their memory. A stream keeps the store it began with.
    """
    writer = query_builder.trigger(availableNow=True) if available_now else query_builder
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, DISK_STORE)
    try:
        q = writer.start()
    finally:
        spark.conf.set(STATE_STORE, before)
    if available_now:
        q.awaitTermination()
    return q


def _batch_path(root: str, batch_id: int) -> str:
    return f"{root}/batch={batch_id}"


# ---------------------------------------------------------------------------
# Tables that change by key
# ---------------------------------------------------------------------------

#: Batches after which a table's current rows are written out together.
SNAPSHOT_EVERY = 16


def write_changes(changes: DataFrame, table: str, batch_id: int, key: list[str], every: int = SNAPSHOT_EVERY) -> None:
    """Record the rows a batch changed. Now and then all current rows are written too, so that readers can start there."""
    changes.write.mode("overwrite").parquet(_batch_path(f"{table}/changes", batch_id))
    if batch_id % every == every - 1:
        rows = current_rows(changes.sparkSession, table, key, before=batch_id)
        rows.write.mode("overwrite").parquet(f"{table}/snapshots/through={batch_id}")


def _newest_snapshot(spark: SparkSession, table: str, before: int | None) -> int:
    """The last batch covered by a finished snapshot, or -1."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{table}/snapshots/through=*/_SUCCESS")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path) or []
    numbers = [int(f.getPath().getParent().getName().split("=")[1]) for f in found]
    return max([n for n in numbers if before is None or n < before], default=-1)


def current_rows(spark: SparkSession, table: str, key: list[str], before: int | None = None) -> DataFrame:
    """The newest version of each key: from the last snapshot and the batches after it; older files aren't read.

    ``before`` passes over snapshots of that batch and later ones.
    """
    through = _newest_snapshot(spark, table, before)
    log = spark.read.parquet(f"{table}/changes").where(F.col("batch") > through)
    if through >= 0:
        log = log.unionByName(spark.read.parquet(f"{table}/snapshots/through={through}").withColumn("batch", F.lit(through)))
    return latest_by_key(log, key).drop("batch")


def latest_by_key(log: DataFrame, key: list[str]) -> DataFrame:
    """The newest version (highest batch id) of each key in an upsert log."""
    newest = Window.partitionBy(*key).orderBy(F.desc("batch"))
    return log.withColumn("_r", F.row_number().over(newest)).where(F.col("_r") == 1).drop("_r")


# ---------------------------------------------------------------------------
# Monthly budget monitor
# ---------------------------------------------------------------------------

def _clean_stream(raw: DataFrame) -> DataFrame:
    """Stream rows cleaned like the batch ledger; copies of an id are counted once."""
    deduped = raw.where(F.col("date").isNotNull()).dropDuplicates(["id"])
    return with_defaults(deduped)


def start_budget_monitor(spark: SparkSession, paths: StreamPaths, budgets: DataFrame,
                         available_now: bool = True):
    """Keep spend per user and month current, with the month's budget status.

    State: one row per id seen (for de-duplication) and per user and month.
    Each micro-batch writes the months it changed.
    """
    limits = budgets.select("user_id", F.col("monthly_limit").alias("limit"))
    monthly = (expense_rows(_clean_stream(read_stream(spark, "expenses", paths.source)))
               .groupBy("user_id", F.date_format("date", "yyyy-MM").alias("month"))
               .agg(F.sum(F.abs("amount")).cast(MONEY).alias("spent")))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        left = F.when(F.col("limit").isNull(), F.lit(None)).otherwise(
            F.greatest(F.col("limit") - F.col("spent"), F.lit(0))).cast(MONEY)
        out = (batch.join(limits, "user_id", "left")
               .select("user_id", "month", "spent", "limit", left.alias("left"))
               .withColumn("status", bd.budget_status(F.col("left"), F.col("limit"))))
        write_changes(out, paths.sink, batch_id, ["user_id", "month"])

    return run(spark, monthly.writeStream.outputMode("update").foreachBatch(write_batch)
               .option("checkpointLocation", paths.checkpoint), available_now)


def budget_monitor_state(spark: SparkSession, sink: str) -> DataFrame:
    """Current spend and status per user and month from the monitor's output."""
    return current_rows(spark, sink, ["user_id", "month"]).select("user_id", "month", "spent", "limit", "left", "status")


# ---------------------------------------------------------------------------
# Category budget monitor
# ---------------------------------------------------------------------------

def start_category_budget_monitor(spark: SparkSession, paths: StreamPaths, as_of=None,
                                  available_now: bool = True):
    """Keep this month's spend per user and category current as ledger rows arrive."""
    day = resolve_as_of(spark, as_of)
    rows = _clean_stream(read_stream(spark, "expenses", paths.source))
    month = (expense_rows(rows)
             .where((F.col("date") >= F.lit(lookback_start(day))) & in_month(F.col("date"), day))
             .groupBy("user_id", "category").agg(F.sum(F.abs("amount")).cast(MONEY).alias("cat_spent")))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        write_changes(batch, paths.sink, batch_id, ["user_id", "category"])

    return run(spark, month.writeStream.outputMode("update").foreachBatch(write_batch)
               .option("checkpointLocation", paths.checkpoint), available_now)


def category_budget_monitor_state(spark: SparkSession, sink: str, category_budgets: DataFrame) -> DataFrame:
    """This month's spend against each category limit, from the monitor's output."""
    spent = current_rows(spark, sink, ["user_id", "category"])
    active = spent.select("user_id").distinct()
    limits = bd.usable_category_limits(category_budgets).join(active, "user_id", "left_semi")
    s = F.coalesce(F.col("cat_spent"), F.lit(0).cast(MONEY))
    limit = F.col("monthly_limit")
    pct = F.bround(s.cast("decimal(20,2)") * 100 / limit.cast("decimal(20,2)"), 1).cast("double")
    return (limits.join(spent.select("user_id", "category", "cat_spent"), ["user_id", "category"], "left")
            .select("user_id", "category", s.alias("spent"), limit.alias("limit"),
                    F.when(limit > 0, pct).otherwise(F.lit(0.0)).alias("pct"),
                    F.when(limit > 0, s > limit).otherwise(F.lit(False)).alias("over")))


# ---------------------------------------------------------------------------
# Message ingest
# ---------------------------------------------------------------------------

def start_message_ingest(spark: SparkSession, paths: StreamPaths, history_ledger: DataFrame,
                         available_now: bool = True):
    """Parse, categorise and append messages as they arrive, once per message id.

    ``history_ledger`` is the ledger snapshot used as categorisation history
    for the whole run. Appended rows go to ``sink/appended`` (keyed by
    message id, never twice), failed messages to ``sink/failed``.
    """
    index = build_history_index(history_rows(history_ledger))
    top = largest_ledger_id(history_ledger)
    appended, failed = f"{paths.sink}/appended", f"{paths.sink}/failed"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = ms.categorize_messages(durable(spark, ms.parse_messages(batch)), index=index)
        rows = ms.messages_to_transactions(parsed).withColumn("id", new_id(top, "message", F.col("message_id")))
        rows.write.mode("overwrite").parquet(_batch_path(appended, batch_id))
        (parsed.where(~F.col("ok")).select("message_id", "user_id", "note", "received_at")
         .write.mode("overwrite").parquet(_batch_path(failed, batch_id)))

    stream = read_stream(spark, "quick_messages", paths.source).dropDuplicates(["message_id"])
    return run(spark, stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", paths.checkpoint),
               available_now)


# ---------------------------------------------------------------------------
# CSV import
# ---------------------------------------------------------------------------

def start_csv_import(spark: SparkSession, paths: StreamPaths, custom_categories: DataFrame, top: int,
                     available_now: bool = True):
    """Import CSV uploads as they arrive; each upload id is imported exactly once.

    New rows get ids above ``top``, the ledger's largest, from a range of ids of the batch's own.
    """
    appended, rejected = f"{paths.sink}/appended", f"{paths.sink}/rejected"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        accepted, bad = import_rows(batch, custom_categories)
        (with_new_ids(accepted.select(*IMPORT_COLUMNS), top, "csv")
         .write.mode("overwrite").parquet(_batch_path(appended, batch_id)))
        bad.write.mode("overwrite").parquet(_batch_path(rejected, batch_id))

    stream = read_stream(spark, "csv_uploads", paths.source).dropDuplicates(["upload_id"])
    return run(spark, stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", paths.checkpoint),
               available_now)


# ---------------------------------------------------------------------------
# Rate refresh
# ---------------------------------------------------------------------------

RATE_KEY = ["rate_date", "base", "quote"]


def start_rate_refresh(spark: SparkSession, paths: StreamPaths, available_now: bool = True):
    """Keep the daily rate table current: each batch rebuilds the days it touched.

    Raw payloads are kept under ``sink/payloads``; the days a batch touched are
    rebuilt from all payloads of those days and written to
    ``sink/rates``, so a later fetch of a day replaces its rates.
    """
    payload_store, rates_log = f"{paths.sink}/payloads", f"{paths.sink}/rates"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_path(payload_store, batch_id))
        touched = batch.select(F.to_date("fetched_at").alias("rate_date")).distinct()
        stored = spark.read.parquet(payload_store).drop("batch")
        same_days = stored.join(touched, F.to_date(stored["fetched_at"]) == touched["rate_date"], "left_semi")
        write_changes(rt.daily_rates(same_days), rates_log, batch_id, RATE_KEY)

    stream = read_stream(spark, "rate_payloads", paths.source)
    return run(spark, stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", paths.checkpoint),
               available_now)


def rate_table_state(spark: SparkSession, sink: str) -> DataFrame:
    return current_rows(spark, f"{sink}/rates", RATE_KEY).select("rate_date", "base", "quote", "rate")


# ---------------------------------------------------------------------------
# Recurring sync
# ---------------------------------------------------------------------------

#: What is kept between batches besides the subscriptions: the days that rows arrived on, and the largest id.
PROGRESS = "first date, latest date, top long"


def _append_due_charges(spark: SparkSession, sink: str, batch_id: int, number: int, first: dt.date, last: dt.date) -> None:
    """Append the charges due from ``first`` to ``last``, given the subscriptions as of a batch and earlier charges.

    They are kept under ``number``, whose earlier charges they replace.
    """
    subscriptions = spark.read.parquet(_batch_path(f"{sink}/subscriptions", batch_id))
    due = rc.charges_due(subscriptions, first, last)
    if path_exists(spark, f"{sink}/charges"):
        # a period begins less than a year and a day before any day of it
        recent = F.col("date") >= F.lit(first - dt.timedelta(days=366))
        earlier = spark.read.parquet(f"{sink}/charges").where((F.col("batch") != number) & recent)
        due = due.join(earlier.select(*rc.SUBSCRIPTION_KEY, "date"), [*rc.SUBSCRIPTION_KEY, "date"], "left_anti")
    top = spark.read.parquet(_batch_path(f"{sink}/progress", batch_id)).first()["top"]
    charges = with_new_ids(due.select(*rc.CHARGE_COLUMNS), top, "charge")
    charges.write.mode("overwrite").parquet(_batch_path(f"{sink}/charges", number))


def _last_batch(spark: SparkSession, sink: str) -> int:
    """The number of the last batch whose state is complete."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{sink}/progress/batch=*/_SUCCESS")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return max(int(f.getPath().getParent().getName().split("=")[1]) for f in found)


def sync_day(spark: SparkSession, sink: str, day: dt.date) -> None:
    """Append the charges due on ``day`` that are still missing once its rows are in.

    They are kept under a number below those of all batches, one for each day, so a second call
    replaces what the first one wrote.
    """
    _append_due_charges(spark, sink, _last_batch(spark, sink), -day.toordinal(), day, day)


def start_recurring_sync(spark: SparkSession, paths: StreamPaths, as_of=None, available_now: bool = True):
    """Follow all subscriptions in the stream and append due charges as each day passes.

    A day has passed once a row created on a later day arrives. Each batch covers all days up to
    ``as_of`` that passed since the batch before. It reads its own rows and the state that the batch
    before left, one row per subscription, but no earlier ledger rows. State is kept by batch, so a
    batch that runs again starts from the same state, covers the same days and rewrites its own
    charges. Charges appended before count as ledger rows, so a subscription is charged once a period
    at most. ``sync_day`` settles the reporting day once all its rows are in.

    Spark's own timers are not used for the days: they follow a watermark, behind which rows that
    arrive late would be dropped.
    """
    cap = resolve_as_of(spark, as_of)
    subscriptions, progress = f"{paths.sink}/subscriptions", f"{paths.sink}/progress"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        created = F.to_date("created_at")
        seen = batch.agg(F.min(created).alias("first"), F.max(created).alias("latest"), F.max("id").alias("top"))
        before = None
        if path_exists(spark, _batch_path(progress, batch_id - 1)):
            before = spark.read.parquet(_batch_path(progress, batch_id - 1)).first()
            seen = seen.unionByName(spark.createDataFrame([before], PROGRESS)).agg(
                F.min("first").alias("first"), F.max("latest").alias("latest"), F.max("top").alias("top"))
        now = seen.first()
        first = (before or now)["latest" if before else "first"] or cap
        since = min(first, cap)
        state = rc.subscription_state(with_defaults(batch.where(F.col("date").isNotNull())), since)
        if before is not None:
            state = rc.merge_subscriptions(spark.read.parquet(_batch_path(subscriptions, batch_id - 1)), state, since)
        state.write.mode("overwrite").parquet(_batch_path(subscriptions, batch_id))
        spark.createDataFrame([now], PROGRESS).write.mode("overwrite").parquet(_batch_path(progress, batch_id))
        last = min((now["latest"] or first) - dt.timedelta(days=1), cap)
        if first <= last:
            _append_due_charges(spark, paths.sink, batch_id, batch_id, first, last)

    stream = read_stream(spark, "expenses", paths.source)
    return run(spark, stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", paths.checkpoint),
               available_now)


def charges_of_day(spark: SparkSession, sink: str, day: dt.date) -> DataFrame:
    """Appended charges due on ``day`` by all rows so far; those that later rows made needless are left out."""
    due = rc.charges_due(spark.read.parquet(_batch_path(f"{sink}/subscriptions", _last_batch(spark, sink))), day, day)
    appended = spark.read.parquet(f"{sink}/charges").select(*rc.SUBSCRIPTION_KEY, "date")
    return due.join(appended, [*rc.SUBSCRIPTION_KEY, "date"], "left_semi").select(*rc.CHARGE_COLUMNS)


def appended_messages(spark: SparkSession, sink: str) -> DataFrame:
    """Rows the message stream appended (one per message id)."""
    return spark.read.parquet(f"{sink}/appended").select(*ms.MESSAGE_COLUMNS)


def imported_rows(spark: SparkSession, sink: str) -> DataFrame:
    """Rows the CSV stream accepted."""
    return spark.read.parquet(f"{sink}/appended").select(*IMPORT_COLUMNS)
