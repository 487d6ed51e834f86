"""Reporting day, shared work folders and session settings.

Every report is computed "as of" one calendar day. The day is explicit so a
job gives the same answer whenever it runs: pass ``as_of`` to a job, or set
``spendframe.asOf`` (``yyyy-MM-dd``) in the Spark conf, or rely on
``DEFAULT_AS_OF``, the day the bundled sample ledgers are current for.
"""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_AS_OF = dt.date(2026, 3, 20)
AS_OF_CONF = "spendframe.asOf"

#: Session setting naming a cleaned ledger, as ``load_ledger`` writes it, for jobs to read.
LEDGER_CONF = "spendframe.ledger"

# Reports look back this many days from the reporting day unless the whole
# history is requested.
LOOKBACK_DAYS = 730


def resolve_as_of(spark: SparkSession, as_of: dt.date | str | None = None) -> dt.date:
    """The reporting day: the argument, else the session setting, else the default."""
    if as_of is None:
        as_of = spark.conf.get(AS_OF_CONF, None) or DEFAULT_AS_OF
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    if isinstance(as_of, dt.datetime):
        as_of = as_of.date()
    return as_of


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder for job outputs and streaming checkpoints.

    It is the session's checkpoint folder (``spark.checkpoint.dir``). A local
    session without one gets a fresh folder of its own; a cluster session
    without one is an error, since a machine-local folder would not survive
    the loss of an executor.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        return folder.rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="spendframe-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the whole cluster")


def durable(spark: SparkSession, df):
    """Write a DataFrame to the shared checkpoint folder as Parquet, and read it back.

    Used after expensive parsing steps: later filters then start from the
    stored rows instead of being pushed back into (and re-running) the parse,
    and a lost executor never forces the parse to run again. Files are compressed,
    and later steps read only the columns they use.
    """
    path = new_run_folder(spark, "step")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A folder no earlier run used, for one job's outputs."""
    return f"{shared_folder(spark)}/spendframe/{job}-{uuid.uuid4().hex}"


def local_session(app: str = "spendframe", cores: int = 8, partitions: int = 8) -> SparkSession:
    """A local session with the settings the jobs assume (UTC, AQE, no web UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
