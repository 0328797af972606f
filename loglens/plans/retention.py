"""A retention period for the landed table: older rows move to an archive.

Live and archived rows lie under one root::

    live/<run>/                             the live table as the run left it
    archive/run=<run>/received_date=<day>/  the rows that the run moved

Both become visible together when the run's commit marker, a single file, is written.
Readers see the state before it or the state after it, so a stop at any point neither
loses a row nor shows one twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loglens.plans.storage import commit_run, committed_runs, latest_run, new_run_id
from loglens.schemas import LANDED_FIELDS, LANDED_SCHEMA

KEEP_DAYS = 7
_ARCHIVE_SCHEMA = T.StructType(
    LANDED_SCHEMA.fields + [T.StructField("run", T.StringType()), T.StructField("received_date", T.StringType())]
)


def live_path(spark: SparkSession, root: str) -> str:
    """Folder of the live table; deliveries can be merged into it."""
    return f"{root}/live/{latest_run(spark, root)}"


def read_live(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(LANDED_SCHEMA).parquet(live_path(spark, root))


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    """Archived rows; a filter on ``received_date`` reads only those days."""
    archive = spark.read.schema(_ARCHIVE_SCHEMA).parquet(f"{root}/archive")
    return archive.where(F.col("run").isin(committed_runs(spark, root))).drop("run")


def archive_old_logs(
    spark: SparkSession, root: str, keep_days: int = KEEP_DAYS, logs: DataFrame | None = None
) -> None:
    """Move live rows received before the last ``keep_days`` calendar days into the archive.

    The last day is the latest one on which a live row was received.  ``logs`` are the rows to
    begin with; later runs take the live table under ``root``.  A run that finds nothing to move
    leaves both tables as they are.
    """
    if keep_days < 1:
        raise ValueError("keep_days must be at least 1")
    rows = read_live(spark, root) if logs is None else logs
    first, last = rows.agg(F.min(F.to_date("received_at")), F.max(F.to_date("received_at"))).first()
    begin = F.lit(last and last - dt.timedelta(days=keep_days - 1)).cast("timestamp_ntz")
    if logs is None and (first is None or last - first < dt.timedelta(days=keep_days)):
        return
    run_id = new_run_id()
    old = F.coalesce(F.col("received_at") < begin, F.lit(False))
    moved = rows.where(old).select(*LANDED_FIELDS, F.date_format("received_at", "yyyy-MM-dd").alias("received_date"))
    moved = moved.hint("rebalance", "received_date")  # a large day is split over several tasks
    moved.write.partitionBy("received_date").parquet(f"{root}/archive/run={run_id}")
    rows.where(~old).select(*LANDED_FIELDS).write.parquet(f"{root}/live/{run_id}")
    commit_run(spark, root, run_id)
