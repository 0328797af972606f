"""From delivered files to refreshed reports in one run.

A run merges the delivery into the landed table and stores everything that is derived from
it in a folder of its own: cleaned logs by date and hour, metrics and anomalies published by
service and environment, and a report that joins both.  Its commit marker is written last and
makes all of them visible together, so a failed run leaves the earlier publications whole.
The merge itself can be repeated, so the failed run is simply run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loglens.operators import cleaning, metrics
from loglens.operators.detection import detect_anomalies
from loglens.operators.ordered import join_nullable
from loglens.plans import deliveries
from loglens.plans.logs import PUBLISHED_ANOMALY_COLUMNS, scored
from loglens.plans.publish import committed_table, publish_anomalies, publish_metrics
from loglens.plans.storage import commit_run, new_run_id
from loglens.schemas import CLEANED_SCHEMA, METRICS_SCHEMA
from loglens.sources.published import read_partitioned, write_partitioned

REPORT_SCHEMA = T.StructType(METRICS_SCHEMA.fields + [T.StructField("anomalies", T.LongType())])


def refresh_reports(
    spark: SparkSession, landed_path: str, lines: DataFrame, quarantine_path: str, root: str
) -> str:
    """Merge a delivery, then store and publish all reports under ``root``; return the run id."""
    merged = deliveries.merge_into_landed(spark, landed_path, lines, quarantine_path)
    run_id = new_run_id()
    out = f"{root}/runs/{run_id}"
    write_partitioned(cleaning.clean_logs(merged), f"{out}/cleaned", ("date", "hour"))
    cleaned = read_partitioned(spark, f"{out}/cleaned", CLEANED_SCHEMA, ("date", "hour"))

    metrics.service_metrics(cleaned).write.parquet(f"{out}/metrics")
    measured = spark.read.schema(METRICS_SCHEMA).parquet(f"{out}/metrics")
    publish_metrics(measured, f"{out}/published/metrics")

    found = detect_anomalies(scored(cleaned, time_col="timestamp")).select(*PUBLISHED_ANOMALY_COLUMNS)
    found.write.parquet(f"{out}/anomalies")
    found = spark.read.schema(found.schema).parquet(f"{out}/anomalies")
    publish_anomalies(found, f"{out}/published/anomalies")

    counts = found.groupBy("service", "env").agg(F.count(F.lit(1)).alias("anomalies"))
    report = join_nullable(measured, counts, ["service", "env"], "left").fillna(0, ["anomalies"])
    report.select(*REPORT_SCHEMA.fieldNames()).write.parquet(f"{out}/report")
    commit_run(spark, root, run_id)
    return run_id


def read_report(spark: SparkSession, root: str) -> DataFrame:
    """Metrics and number of anomalies per service and environment, from the last finished run."""
    return spark.read.schema(REPORT_SCHEMA).parquet(committed_table(spark, root, "report"))
