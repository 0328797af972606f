"""Merging JSON-lines deliveries into the landed log table, and keeping a
stored daily metrics table up to date with them.

The landed table is a Parquet folder.  Its first merge writes it anew beside the
old one, partitioned by ``event_date`` (the UTC date of the parsed event time)
and with each log_id once, and swaps the two folders; the replaced folder is kept as
``<landed>.replaced-<run_id>``.  From then on a merge only appends the new records,
and a job that needs a few dates, such as the daily metrics update, reads only
those folders.  Readers accept both layouts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loglens.functions.time import event_date, event_time
from loglens.operators import dedup, reports
from loglens.operators.enrichment import bounded_broadcast
from loglens.plans.storage import new_run_id, replace_folder
from loglens.schemas import LANDED_FIELDS, LANDED_SCHEMA, METRICS_SCHEMA
from loglens.session import cut_lineage, store, use_utc
from loglens.sources import json_lines
from loglens.sources.published import path_exists, read_partitioned

DAILY_SCHEMA = T.StructType(
    [METRICS_SCHEMA["service"], METRICS_SCHEMA["env"], T.StructField("date", T.StringType())]
    + [METRICS_SCHEMA[c] for c in ("totalLogs", "avgResponseTime", "errorCount", "errorRate")]
)
QUARANTINE_SCHEMA = "file_name string, line_no bigint, arrived_at timestamp_ntz, line string"


# Landed table as stored after a merge: the record columns plus the date folder.
DATED_LANDED_SCHEMA = T.StructType(
    LANDED_SCHEMA.fields + [T.StructField("event_date", T.StringType())]
)


def read_landed_dated(spark: SparkSession, landed_path: str) -> DataFrame:
    """Landed records with ``event_date`` (NULL for a table not yet partitioned by date)."""
    return spark.read.schema(DATED_LANDED_SCHEMA).parquet(landed_path)


def read_landed(spark: SparkSession, landed_path: str) -> DataFrame:
    """Landed records with the ten record columns."""
    return read_landed_dated(spark, landed_path).select(*LANDED_FIELDS)


def quarantine_bad_lines(spark: SparkSession, parsed: DataFrame, quarantine_path: str) -> None:
    """Append bad lines not quarantined before, keyed by (file_name, line_no)."""
    bad = json_lines.bad_lines(parsed)
    if path_exists(spark, quarantine_path):
        known = spark.read.schema(QUARANTINE_SCHEMA).parquet(quarantine_path)
        bad = bad.join(known.select("file_name", "line_no"), ["file_name", "line_no"], "left_anti")
    bad.write.mode("append").parquet(quarantine_path)


def is_dated(spark: SparkSession, landed_path: str) -> bool:
    """Whether a merge has laid out the landed table by event date, with each log_id once."""
    return path_exists(spark, f"{landed_path}/event_date=*")


def unlanded(landed: DataFrame, records: DataFrame) -> DataFrame:
    """The first delivery of each record whose log_id is not landed yet (a stored table).

    The landed ids are cut down to the delivered ones first, so a small delivery never
    shuffles the ids of the whole table.
    """
    first = store(dedup.first_delivery(records), "delivered")
    known = landed.select("log_id").join(first.select("log_id"), "log_id", "left_semi")
    return store(dedup.new_records(known, first).select(*LANDED_FIELDS), "new-records")


def _land(spark: SparkSession, landed_path: str, fresh: DataFrame, run_id: str) -> None:
    """Add new records to the landed table.

    A table that is laid out by event date only gains files.  Any other is rewritten that
    way once, without its repeated copies, and swapped in.  A stopped append may have added some of
    the records; the next run with the same delivery adds the rest.
    """
    by_date = event_date(event_time(F.col("timestamp")))
    if is_dated(spark, landed_path):
        added = fresh.withColumn("event_date", by_date).hint("rebalance", "event_date")
        added.write.mode("append").partitionBy("event_date").parquet(landed_path)
        return
    kept = read_landed(spark, landed_path).where(F.col("log_id").isNotNull())
    merged = kept.unionByName(fresh).withColumn("event_date", by_date)
    # One shuffle brings copies together and splits large dates over several tasks.
    merged = dedup.deduplicate_logs(merged.repartitionByRange("event_date", "log_id"), within=["event_date"])
    beside = f"{landed_path}.merge-{run_id}"
    merged.write.mode("errorifexists").partitionBy("event_date").parquet(beside)
    replace_folder(spark, beside, landed_path, run_id)


def merge_into_landed(
    spark: SparkSession, landed_path: str, lines: DataFrame, quarantine_path: str
) -> DataFrame:
    """Upsert delivered lines into the landed table; one row per log_id afterwards.

    Running it again with the same lines adds and changes no rows.
    """
    use_utc(spark)
    parsed = json_lines.parse_lines(lines)
    quarantine_bad_lines(spark, parsed, quarantine_path)
    fresh = unlanded(read_landed(spark, landed_path), json_lines.records(parsed))
    _land(spark, landed_path, fresh, new_run_id())
    return read_landed(spark, landed_path)


def write_daily(daily: DataFrame, daily_path: str, whole: bool = False) -> None:
    """Store daily metrics partitioned by date.

    ``whole`` replaces the table; otherwise only the dates present in ``daily``
    are rewritten and every other date partition is left untouched.
    """
    writer = daily.select(*DAILY_SCHEMA.fieldNames()).repartition("date").write.mode("overwrite")
    writer = writer.option("partitionOverwriteMode", "static" if whole else "dynamic")
    writer.partitionBy("date").parquet(daily_path)


def read_daily(spark: SparkSession, daily_path: str) -> DataFrame:
    return read_partitioned(spark, daily_path, DAILY_SCHEMA, ("date",))


def update_daily_metrics(
    spark: SparkSession,
    landed_path: str,
    daily_path: str,
    lines: DataFrame,
    quarantine_path: str,
) -> DataFrame:
    """Merge a delivery, then recompute daily metrics only for the dates it changed.

    A date changes when it gains records or when the merge removes copies from
    it.  The changed dates are noted beside the daily table before the merge and
    ticked off after the update, so a run that was stopped in between is made up
    for by the next one.  The newly added records are materialised once (they are delivery-sized);
    their event dates decide which date partitions of the daily table are
    recomputed from the merged table and rewritten.  The merged table is
    partitioned by event date and semi-joined with the small set of touched
    dates, so dynamic partition pruning reads only those dates.  A repeated
    delivery adds no records, touches no date and rewrites nothing.
    """
    use_utc(spark)
    run_id = new_run_id()
    parsed = json_lines.parse_lines(lines)
    quarantine_bad_lines(spark, parsed, quarantine_path)
    landed = read_landed(spark, landed_path)
    fresh = unlanded(landed, json_lines.records(parsed))
    changed = fresh.select("timestamp")
    if not is_dated(spark, landed_path):
        copied = landed.groupBy("log_id").agg(F.count("*").alias("n"), F.min("timestamp").alias("timestamp"))
        changed = changed.union(copied.where("n > 1 or log_id is null").select("timestamp"))
    changed = changed.select(event_date(event_time(F.col("timestamp"))).alias("date"), F.lit(run_id).alias("run"))
    noted, ticked = f"{daily_path}.changed-dates", f"{daily_path}.updated-runs"
    changed.where("date is not null").distinct().write.mode("append").parquet(noted)
    touched = spark.read.schema("date string, run string").parquet(noted)
    if path_exists(spark, ticked):
        touched = touched.join(spark.read.schema("run string").parquet(ticked), "run", "left_anti")
    runs = cut_lineage(touched.select("run").distinct())
    touched = cut_lineage(touched.select("date").distinct())
    _land(spark, landed_path, fresh, run_id)
    dates = bounded_broadcast(touched.select(F.col("date").alias("event_date")))
    merged = read_landed_dated(spark, landed_path).join(dates, "event_date", "left_semi")
    write_daily(reports.daily_metrics(merged.select(*LANDED_FIELDS)), daily_path)
    runs.write.mode("append").parquet(ticked)
    return read_daily(spark, daily_path)
