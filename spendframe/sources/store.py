"""Writing job outputs: snapshots, appends and CSV exports.

Outputs go to a folder the caller names or to a fresh folder under the
session's shared checkpoint folder, never over the table being read. A job
returns what it wrote by reading it back, so later steps start from durable
files rather than from the job's lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendframe.context import new_run_folder


def output_folder(spark: SparkSession, job: str, out_dir: str | None) -> str:
    return out_dir.rstrip("/") if out_dir else new_run_folder(spark, job)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, asked of the Hadoop file system that holds it."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def write_snapshot(spark: SparkSession, rows: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write rows as a new Parquet table (failing if the path exists) and read it back."""
    writer = rows.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.parquet(path).select(*rows.columns)


#: Files that a task may write side by side. With more folders than that, its other rows are sorted.
OPEN_FILES = 120


def write_folders(rows: DataFrame, path: str, column: str) -> None:
    """Write rows as a new Parquet table with a folder for each of the column's few values.

    Rows are neither moved nor sorted: every task keeps a file open for each value it meets.
    """
    conf, setting = rows.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(setting)
    conf.set(setting, OPEN_FILES)
    try:
        rows.write.mode("errorifexists").partitionBy(column).parquet(path)
    finally:
        conf.set(setting, before)


def append_rows(spark: SparkSession, rows: DataFrame, path: str) -> None:
    """Append rows to a Parquet table, creating it on first use."""
    rows.write.mode("append").parquet(path)


CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(rows: DataFrame, path: str) -> None:
    """UTF-8 CSV with a header; cells holding commas, quotes or line breaks are quoted."""
    rows.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read CSV written by ``write_csv`` back under a schema (quoted cells may span lines)."""
    return (spark.read.schema(schema).options(**CSV_OPTIONS).option("multiLine", "true")
            .option("mode", "FAILFAST").csv(path))
