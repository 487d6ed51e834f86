"""Reading and cleaning the transaction ledger.

The stored ledger is dirty: rows exported twice under the same id, missing
dates and amounts, nulls in optional fields and legacy rows without a type.
``clean_ledger`` applies the rules every report relies on, and the row sets
below name the slices reports are computed over:

* ``L`` – the cleaned ledger, all history;
* ``B`` – ``L`` from ``as_of - LOOKBACK_DAYS`` onward, future dates included;
* ``E`` / ``I`` – the expense and income rows of ``B``.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendframe.context import LEDGER_CONF, LOOKBACK_DAYS, durable, new_run_folder, resolve_as_of
from spendframe.sources.store import write_folders
from spendframe.sources.tables import LEDGER_COLUMNS, read_table


def income_flag(type_col: Column, amount_col: Column) -> Column:
    """A row is income when its type says so or its amount is negative."""
    return (F.lower(type_col) == F.lit("income")) | (amount_col < 0)


#: Needless copies up to which every task gets a list of their places, at two bytes each.
FEW_REPEATS = 10_000_000
#: Rows of a file whose needless copies are listed together.
BLOCK_ROWS = 4096


def one_per_id(rows: DataFrame, few: int = FEW_REPEATS) -> DataFrame:
    """Rows without the copies of an id. Copies are identical, so any of them may stay.

    Few ids repeat. Needless copies are found first, from ids and places in the files alone, and their places are
    listed by block of rows. All rows are then read once and filtered where they lie, neither moved nor sorted.
    A list too long for every task is joined by block instead, which moves the rows but does not sort them
    either. Rows that don't come from files have no places; of these, copies are brought together.
    """
    row = F.col("_metadata.row_index")
    try:
        placed = rows.withColumns({"_block": F.xxhash64("_metadata.file_path", F.floor(row / BLOCK_ROWS)),
                                   "_row": (row % BLOCK_ROWS).cast("smallint")})
    except AnalysisException:
        return rows.dropDuplicates(["id"])
    copy = F.row_number().over(Window.partitionBy("id").orderBy("_block", "_row"))
    needless = durable(rows.sparkSession, placed.select("id", "_block", "_row").withColumn("copy", copy).where("copy > 1")
                       .groupBy(F.col("_block").alias("block")).agg(F.collect_list("_row").alias("needless")))
    listed = needless.agg(F.sum(F.size("needless"))).first()[0]
    if not listed:
        return rows
    needless = F.broadcast(needless) if listed <= few else needless.hint("shuffle_hash")
    here = (F.col("_block") == F.col("block")) & F.array_contains("needless", F.col("_row"))
    return placed.join(needless, here, "left_anti").select(*rows.columns)


def split_by_id(rows: DataFrame, ids: DataFrame, few: int = FEW_REPEATS) -> tuple[DataFrame, DataFrame]:
    """(rows whose id is among ``ids``, all other rows). Both are filtered as they are read, without moving.

    ``ids`` has one column. They are sent to every task as lists by block of ids, at two bytes each. With more than
    ``few`` of them, all rows count as asked for, since joining them all is then the cheaper way.
    """
    spark, bits = rows.sparkSession, 12
    place = F.col("id").bitwiseAND(F.lit((1 << bits) - 1)).cast("smallint")
    wanted = ids.toDF("id").where(F.col("id").isNotNull()).distinct()
    listed = durable(spark, wanted.groupBy(F.shiftright("id", bits).alias("_block")).agg(F.collect_list(place).alias("_places")))
    if (listed.agg(F.sum(F.size("_places"))).first()[0] or 0) > few:
        return rows, rows.where(F.lit(False))
    here = (F.shiftright("id", bits) == F.col("_block")) & F.array_contains("_places", place)
    return rows.join(F.broadcast(listed), here, "left_semi"), rows.join(F.broadcast(listed), here, "left_anti")


def clean_ledger(raw: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Cleaned ledger rows: one per id, dated, with defaults for missing fields.

    ``extra`` names more stored columns to carry along.
    """
    return with_defaults(one_per_id(raw.where(F.col("date").isNotNull())), extra)


def with_defaults(rows: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Dated ledger rows with defaults for missing fields and the type their amount tells."""
    amount = F.coalesce(F.col("amount"), F.lit(0).cast("decimal(18,2)"))
    return rows.select(
        "id",
        "user_id",
        "date",
        amount.alias("amount"),
        F.coalesce("category", F.lit("Other")).alias("category"),
        F.coalesce("currency", F.lit("EUR")).alias("currency"),
        F.coalesce("subscription", F.lit(0)).alias("subscription"),
        F.coalesce("recurrence", F.lit("monthly")).alias("recurrence"),
        F.coalesce("note", F.lit("")).alias("note"),
        F.when(income_flag(F.col("type"), amount), F.lit("income"))
        .otherwise(F.lit("expense")).alias("type"),
        *extra,
    )


def read_ledger(spark: SparkSession, tables_dir: str, since: dt.date | None = None) -> DataFrame:
    """``L``: the cleaned ledger over all history (or from ``since`` onward).

    Where the session names a ledger that ``load_ledger`` wrote, that one is
    read as it is: nothing is de-duplicated again, and only the months asked
    for are opened. Otherwise the stored rows are cleaned here. The date bound
    is then applied before the de-duplication: copies of an id are identical,
    so this changes nothing in the result, but it lets the bound reach the
    Parquet scan (a filter above the aggregate could not).
    """
    cleaned = spark.conf.get(LEDGER_CONF, None)
    if cleaned:
        rows = spark.read.parquet(cleaned)
        if since is not None:
            rows = rows.where((F.col("month") >= f"{since:%Y-%m}") & (F.col("date") >= F.lit(since)))
        return rows.select(*LEDGER_COLUMNS)
    raw = read_table(spark, tables_dir, "expenses")
    if since is not None:
        raw = raw.where(F.col("date") >= F.lit(since))
    return clean_ledger(raw)


def lookback_start(as_of: dt.date, lookback_days: int = LOOKBACK_DAYS) -> dt.date:
    return as_of - dt.timedelta(days=lookback_days)


def base_rows(ledger: DataFrame, as_of: dt.date, lookback_days: int | None = LOOKBACK_DAYS) -> DataFrame:
    """``B``: rows dated from the lookback start onward (all rows when ``lookback_days`` is None)."""
    if lookback_days is None:
        return ledger
    return ledger.where(F.col("date") >= F.lit(lookback_start(as_of, lookback_days)))


def expense_rows(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("type") == "expense")


def income_rows(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("type") == "income")


def read_base(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """``B`` for the resolved reporting day."""
    return read_ledger(spark, tables_dir, since=lookback_start(resolve_as_of(spark, as_of)))


def read_expenses(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """``E``: expense rows of ``B``."""
    return expense_rows(read_base(spark, tables_dir, as_of))


def read_income(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return income_rows(read_base(spark, tables_dir, as_of))


def month_bounds(as_of: dt.date) -> tuple[dt.date, dt.date]:
    """First day of the reporting month and first day of the next one."""
    start = as_of.replace(day=1)
    nxt = (start + dt.timedelta(days=32)).replace(day=1)
    return start, nxt


def in_month(date_col: Column, as_of: dt.date) -> Column:
    start, nxt = month_bounds(as_of)
    return (date_col >= F.lit(start)) & (date_col < F.lit(nxt))


def largest_ledger_id(rows: DataFrame) -> int:
    return int(rows.agg(F.max("id")).first()[0] or 0)


def largest_stored_id(spark: SparkSession, tables_dir: str) -> int:
    """The largest id of the stored ledger and of the one the session names instead, which may have grown."""
    top = largest_ledger_id(read_table(spark, tables_dir, "expenses"))
    current = spark.conf.get(LEDGER_CONF, None)
    return max(top, largest_ledger_id(spark.read.parquet(current))) if current else top


@dataclass
class LedgerLoad:
    """Result of a ledger load: the written, cleaned ledger and what was dropped."""

    path: str
    ledger: DataFrame
    dateless_rows: int


def load_ledger(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> LedgerLoad:
    """Read the stored ledger, clean it and write it partitioned by month.

    Set ``spendframe.ledger`` to the written folder and later jobs read it
    instead of cleaning the raw export again. Partitioning by month lets date
    filters prune whole folders. How many rows had no date is written next to them,
    in ``_dropped``, which readers of the ledger pass over.
    """
    raw = read_table(spark, tables_dir, "expenses")
    dateless = raw.where(F.col("date").isNull()).count()
    out = out_dir or new_run_folder(spark, "ledger")
    write_by_month(clean_ledger(raw), out)
    dropped = spark.createDataFrame([("no date", dateless)], "reason string, stored_rows long")
    dropped.coalesce(1).write.parquet(f"{out}/_dropped")
    return LedgerLoad(out, spark.read.parquet(out).select(*LEDGER_COLUMNS), dateless)


def write_by_month(ledger: DataFrame, path: str) -> None:
    """Write a cleaned ledger the way ``read_ledger`` expects it: one folder for each month of ``date``."""
    write_folders(ledger.withColumn("month", F.date_format("date", "yyyy-MM")), path, "month")
