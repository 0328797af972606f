"""Publishing results as partitioned trees, drill-down over them, and the
whole-batch run that stores every result table.

Published trees are partitioned by service then env.  The drill-down readers
use the declared schema and filter on partition columns, so a slice reads only
its own folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loglens.functions.time import event_time
from loglens.operators import metrics, reports
from loglens.operators.detection import detect_anomalies
from loglens.plans.logs import ENRICHED_COLUMNS, PUBLISHED_ANOMALY_COLUMNS, scored
from loglens.plans.storage import commit_run, latest_run, new_run_id
from loglens.schemas import ENRICHED_SCHEMA, METRICS_SCHEMA
from loglens.session import new_work_folder, use_utc
from loglens.sources import tables
from loglens.sources.published import read_partitioned, write_partitioned

PUBLISHED_ANOMALY_SCHEMA = T.StructType([ENRICHED_SCHEMA[c] for c in PUBLISHED_ANOMALY_COLUMNS])
PUBLISHED_METRICS_ORDER = ["totalLogs", "avgResponseTime", "errorCount", "errorRate",
                           "service", "env"]

DEFAULT_SERVICE = "edge-gateway"
DEFAULT_ENV = "prod"


def publish_metrics(metrics_df: DataFrame, path: str) -> None:
    """Publish metrics partitioned by service then env, replacing ``path``."""
    write_partitioned(metrics_df.select(*METRICS_SCHEMA.fieldNames()), path)


def publish_anomalies(anomalies: DataFrame, path: str) -> None:
    """Publish anomaly rows partitioned by service then env, replacing ``path``."""
    write_partitioned(anomalies.select(*PUBLISHED_ANOMALY_COLUMNS), path)


def read_published_metrics(spark: SparkSession, path: str) -> DataFrame:
    """Published metrics in the order service, env, totalLogs, ..., errorRate."""
    return read_partitioned(spark, path, METRICS_SCHEMA)


def read_published_anomalies(spark: SparkSession, path: str) -> DataFrame:
    """Published anomaly rows with their declared schema."""
    return read_partitioned(spark, path, PUBLISHED_ANOMALY_SCHEMA)


def _published_metrics_path(spark: SparkSession, folder: str) -> str:
    use_utc(spark)
    path = f"{new_work_folder(spark, 'published')}/metrics"
    publish_metrics(metrics.service_metrics(tables.request_logs(spark, folder)), path)
    return path


def _published_anomalies_path(spark: SparkSession, folder: str) -> str:
    """Store the anomaly rows, then publish them from the stored copy.

    The range partitioning of the publication samples its input first, so it
    reads the small stored table instead of running the detector twice.
    """
    use_utc(spark)
    work = new_work_folder(spark, "published")
    found = detect_anomalies(scored(tables.request_logs(spark, folder)))
    found.select(*PUBLISHED_ANOMALY_COLUMNS).write.mode("overwrite").parquet(f"{work}/found")
    path = f"{work}/anomalies"
    publish_anomalies(spark.read.schema(PUBLISHED_ANOMALY_SCHEMA).parquet(f"{work}/found"), path)
    return path


def publish_metrics_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    """Service metrics published partitioned by service then env, read back."""
    path = _published_metrics_path(spark, folder)
    return read_published_metrics(spark, path).select(*PUBLISHED_METRICS_ORDER)


def publish_anomalies_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    """Anomaly rows published partitioned by service then env, read back."""
    path = _published_anomalies_path(spark, folder)
    return read_partitioned(spark, path, PUBLISHED_ANOMALY_SCHEMA)


def read_published_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The published metrics tree read with its declared schema and column order."""
    return read_published_metrics(spark, _published_metrics_path(spark, folder))


def slice_metrics(spark: SparkSession, folder: str, service: str = DEFAULT_SERVICE,
                  env: str = DEFAULT_ENV) -> DataFrame:
    """Published metrics of one service and environment; only that slice's folders are read."""
    return reports.slice_rows(read_published_tables(spark, folder), service, env)


def slice_anomalies(spark: SparkSession, folder: str, service: str = DEFAULT_SERVICE,
                    env: str = DEFAULT_ENV) -> DataFrame:
    """Published anomalies of one service and environment; only that slice's folders are read."""
    return reports.slice_rows(publish_anomalies_partitioned(spark, folder), service, env)


def dimension_values(spark: SparkSession, folder: str) -> DataFrame:
    """Services and environments to pick from, numbered in byte order."""
    return reports.dimension_values(read_published_tables(spark, folder))


def slice_kpis(spark: SparkSession, folder: str, service: str = DEFAULT_SERVICE,
               env: str = DEFAULT_ENV) -> DataFrame:
    """Total requests, mean latency and mean error rate of one slice."""
    return reports.slice_kpis(slice_metrics(spark, folder, service, env))


def anomaly_trend(spark: SparkSession, folder: str, service: str = DEFAULT_SERVICE,
                  env: str = DEFAULT_ENV) -> DataFrame:
    """Event time and latency of one slice's anomalies, numbered in time order."""
    points = slice_anomalies(spark, folder, service, env).withColumn(
        "event_time", event_time(F.col("timestamp"))
    )
    return reports.anomaly_trend(points, "event_time")


# ---------------------------------------------------------------- whole batch


def run_log_analysis(spark: SparkSession, logs: DataFrame, root: str) -> str:
    """Compute and store every result table of one batch; return the run id.

    Tables go to ``<root>/runs/<run_id>/``: ``metrics``, ``enriched``,
    ``anomalies``, ``record_counts`` and the published trees
    ``published/metrics`` and ``published/anomalies``.  Each step reads the
    previous step's stored output instead of recomputing it, and the record
    counts are observed while the metrics are computed.  The run becomes
    visible to readers only after every table is written, when its commit
    marker is created, so a failure never replaces an earlier publication with
    a partial one.
    """
    use_utc(spark)
    run_id = new_run_id()
    out = f"{root}/runs/{run_id}"
    seen = Observation("log_analysis_counts")
    kept = event_time(F.col("timestamp")).isNotNull() & F.col("service").isNotNull()
    observed = logs.observe(
        seen, F.count(F.lit(1)).alias("rows_loaded"), F.count_if(kept).alias("rows_cleaned")
    )
    metrics.service_metrics(observed).write.mode("overwrite").parquet(f"{out}/metrics")
    counts = seen.get
    loaded, cleaned = int(counts["rows_loaded"]), int(counts["rows_cleaned"])
    spark.createDataFrame(
        [(loaded, cleaned, loaded - cleaned)],
        "rows_loaded bigint, rows_cleaned bigint, rows_dropped bigint",
    ).write.mode("overwrite").parquet(f"{out}/record_counts")
    scored(logs).select(*ENRICHED_COLUMNS).write.mode("overwrite").parquet(f"{out}/enriched")
    enriched = spark.read.schema(ENRICHED_SCHEMA).parquet(f"{out}/enriched")
    detect_anomalies(enriched).write.mode("overwrite").parquet(f"{out}/anomalies")
    publish_metrics(spark.read.schema(METRICS_SCHEMA).parquet(f"{out}/metrics"),
                    f"{out}/published/metrics")
    publish_anomalies(spark.read.schema(ENRICHED_SCHEMA).parquet(f"{out}/anomalies"),
                      f"{out}/published/anomalies")
    commit_run(spark, root, run_id)
    return run_id


def committed_table(spark: SparkSession, root: str, name: str) -> str:
    """Path of a table in the newest committed run under ``root``."""
    return f"{root}/runs/{latest_run(spark, root)}/{name}"


def log_analysis_run(spark: SparkSession, folder: str) -> DataFrame:
    """One whole batch over the landed logs; returns the stored metrics."""
    root = new_work_folder(spark, "log_analysis")
    run_log_analysis(spark, tables.request_logs(spark, folder), root)
    return spark.read.schema(METRICS_SCHEMA).parquet(committed_table(spark, root, "metrics"))
