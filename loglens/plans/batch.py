"""Batch jobs over the landed log tables.

Every runner takes ``(spark, folder)``, where ``folder`` holds the
``request_logs``, ``log_lines`` and ``status_codes`` Parquet tables, and returns
a DataFrame.  Runners that store results write them under a fresh folder in the
cluster's shared work area (``spark.checkpoint.dir``) and return what they
wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loglens.functions.time import event_hour, event_time
from loglens.operators import cleaning, dedup, enrichment, layout, metrics, reports
from loglens.operators.detection import detect_anomalies, detect_spikes
from loglens.plans.logs import (
    ENRICHED_COLUMNS,
    EVENT_TIME,
    FLAG_COLUMNS,
    SPIKE_COLUMNS,
    scored,
    with_event_time,
)
from loglens.schemas import CLEANED_SCHEMA, LANDED_SCHEMA, LINE_SCHEMA, RECORD_SCHEMA
from loglens.session import new_work_folder, use_utc
from loglens.sources import json_lines, tables
from loglens.sources.published import read_partitioned, write_partitioned


# Parsed lines as stored by :func:`ingest_raw_logs`, partitioned by kind.
INGESTED_SCHEMA = T.StructType(
    LINE_SCHEMA.fields + RECORD_SCHEMA.fields + [T.StructField("_kind", T.StringType())]
)


def _logs(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return tables.request_logs(spark, folder)


# ---------------------------------------------------------------- cleaning


def clean_logs_job(spark: SparkSession, folder: str, kept: Observation | None = None) -> DataFrame:
    """Cleaned records.

    Once the result has been written or collected, ``kept.get["rows_cleaned"]``
    is the number of rows left; the count needs no pass of its own.
    """
    cleaned = cleaning.clean_logs(_logs(spark, folder))
    return cleaned.observe(kept or Observation(), F.count(F.lit(1)).alias("rows_cleaned"))


def validate_log_records(spark: SparkSession, folder: str) -> DataFrame:
    """Per record, the cleaning rules it fails; dropped records go to a quarantine table."""
    checked = cleaning.validate_records(_logs(spark, folder))
    out = new_work_folder(spark, "validate_log_records")
    checked.where(~F.col("kept")).write.mode("overwrite").parquet(f"{out}/quarantine")
    return checked


def record_counts(spark: SparkSession, folder: str) -> DataFrame:
    """One row: rows loaded, rows kept by cleaning and rows dropped."""
    return cleaning.record_counts(_logs(spark, folder))


def partition_logs_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned logs stored partitioned by date then hour, read back."""
    cleaned = cleaning.clean_logs(_logs(spark, folder))
    out = f"{new_work_folder(spark, 'partition_logs_by_date')}/cleaned"
    write_partitioned(cleaned, out, ("date", "hour"))
    return read_partitioned(spark, out, CLEANED_SCHEMA, ("date", "hour"))


# ---------------------------------------------------------------- metrics


def service_metrics_job(spark: SparkSession, folder: str) -> DataFrame:
    """Metrics per (service, env), stored as Parquet and returned by error rate."""
    result = metrics.service_metrics(_logs(spark, folder))
    out = f"{new_work_folder(spark, 'service_metrics_job')}/metrics"
    result.write.mode("overwrite").parquet(out)
    return metrics.ordered_by_error_rate(spark.read.parquet(out))


def service_metrics_compact(spark: SparkSession, folder: str) -> DataFrame:
    """Metrics per (service, env) from merged partial sums, without errorCount."""
    return metrics.service_metrics_compact(_logs(spark, folder))


def metrics_by_service(spark: SparkSession, folder: str) -> DataFrame:
    """Metrics per service across all environments."""
    return metrics.service_metrics(_logs(spark, folder), keys=("service",))


def metrics_by_env(spark: SparkSession, folder: str) -> DataFrame:
    """Metrics per environment across all services (PROD, 'prod ' and prod stay apart)."""
    return metrics.service_metrics(_logs(spark, folder), keys=("env",))


def metrics_all_grains(spark: SparkSession, folder: str) -> DataFrame:
    """Metrics per (service, env), per service, per env and overall, labelled by grain."""
    return metrics.metrics_all_grains(_logs(spark, folder))


def request_counts_by_service(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per service, counted within each task first so that a hot series stays balanced."""
    return metrics.request_counts(_logs(spark, folder))


def worst_error_rates(spark: SparkSession, folder: str) -> DataFrame:
    """The ten (service, env) pairs with the highest rounded error rate, ranked."""
    return reports.worst_error_rates(metrics.service_metrics(_logs(spark, folder)))


def metrics_on_cleaned_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Metrics per (service, env) after cleaning: envs normalised, unusable rows gone."""
    return metrics.service_metrics(cleaning.clean_logs(_logs(spark, folder)))


def deduplicated_service_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Metrics per (service, env) counting each log id once."""
    return metrics.service_metrics(dedup.deduplicate_logs(_logs(spark, folder)))


def hourly_service_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Metrics per service, cleaned env, event date and hour."""
    cleaned = cleaning.clean_logs(_logs(spark, folder))
    return reports.metrics_by(cleaned, ["service", "env", "date", "hour"])


def daily_service_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Metrics per service, env and event date over raw rows with an event time."""
    return reports.daily_metrics(_logs(spark, folder))


def error_rate_by_hour_of_day(spark: SparkSession, folder: str) -> DataFrame:
    """Metrics per service and UTC hour of day, all days pooled."""
    ts = event_time(F.col("timestamp"))
    hourly = _logs(spark, folder).withColumn("hour", event_hour(ts)).where(ts.isNotNull())
    return reports.metrics_by(hourly, ["service", "hour"])


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Per series and event date: rows, rows received over an hour late, and their share."""
    return reports.late_arrivals(with_event_time(_logs(spark, folder)), EVENT_TIME)


def throughput_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Requests and requests per second per series and minute of event time."""
    return reports.throughput_per_minute(with_event_time(_logs(spark, folder)), EVENT_TIME)


def peak_minute_per_series(spark: SparkSession, folder: str) -> DataFrame:
    """The busiest minute of each series (earliest on ties)."""
    return reports.peak_minute(throughput_per_minute(spark, folder))


def series_skew_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per series and per busiest host, to show which keys are hot."""
    return reports.series_skew(_logs(spark, folder))


def host_latency_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Hosts at least twice as slow as their series in an hour (5 or more requests)."""
    return reports.host_latency_outliers(with_event_time(_logs(spark, folder)), EVENT_TIME)


def deliveries_per_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Landing report per delivery folder and arrival date, with redelivered records."""
    use_utc(spark)
    parsed = json_lines.parse_lines(tables.log_lines(spark, folder))
    return reports.deliveries_per_folder(parsed, tables.request_logs(spark, folder))


def approx_latency_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate p50, p95 and p99 latency per series, with the exact latency count."""
    return reports.latency_quantiles(_logs(spark, folder))


def approx_distinct_hosts(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog estimate of distinct hosts per series."""
    return reports.distinct_hosts(_logs(spark, folder))


# ---------------------------------------------------------------- status labels


def label_status(spark: SparkSession, folder: str) -> DataFrame:
    """Rows with a label from the six-code status table; unlisted and NULL codes drop out."""
    return enrichment.label_status(_logs(spark, folder))


def label_status_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Every row with the catalog's label, class and retry flag (NULL when unknown)."""
    return enrichment.label_with_catalog(_logs(spark, folder), tables.status_codes(spark, folder))


def unknown_status_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Status codes missing from the catalog, with request and series counts."""
    return enrichment.unknown_status_codes(_logs(spark, folder), tables.status_codes(spark, folder))


def latency_by_status_class(spark: SparkSession, folder: str) -> DataFrame:
    """Requests, mean and max latency per series and status class."""
    return enrichment.latency_by_status_class(label_status_catalog(spark, folder))


def status_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per series, status class and label, with each label's share of the series."""
    return enrichment.status_breakdown(label_status_catalog(spark, folder))


# ---------------------------------------------------------------- detection


def anomaly_detection_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every row scored; enriched rows and anomalies stored as Parquet."""
    enriched = scored(_logs(spark, folder)).select(*ENRICHED_COLUMNS)
    out = new_work_folder(spark, "anomaly_detection_job")
    enriched.write.mode("overwrite").parquet(f"{out}/enriched")
    stored = spark.read.parquet(f"{out}/enriched")
    detect_anomalies(stored).write.mode("overwrite").parquet(f"{out}/anomalies")
    return stored


def latency_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose latency rose by more than half over the previous row; stored."""
    spikes = detect_spikes(scored(_logs(spark, folder))).select(*SPIKE_COLUMNS)
    out = f"{new_work_folder(spark, 'latency_spikes')}/spikes"
    spikes.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def latency_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Every row with both rolling z-score and spike scores."""
    return scored(_logs(spark, folder)).select(*FLAG_COLUMNS)


def _rank_order(first):
    return [
        first,
        F.col("service").asc_nulls_first(),
        F.col("env").asc_nulls_first(),
        F.col(EVENT_TIME).asc_nulls_first(),
        F.col("log_id").asc_nulls_first(),
    ]


def top_anomalies(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` strongest anomalies by |z|, ranked with a deterministic tie-break."""
    found = detect_anomalies(scored(_logs(spark, folder)))
    ranked = reports.top_k(found, _rank_order(F.abs(F.col("z_score")).desc()), k)
    return ranked.select("rank", "log_id", "service", "env", "responseTime", "timestamp", "z_score")


def top_spikes(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` largest request-to-request rises, ranked with a deterministic tie-break."""
    found = detect_spikes(scored(_logs(spark, folder)))
    ranked = reports.top_k(found, _rank_order(F.col("delta").desc()), k)
    return ranked.select("rank", "log_id", "service", "env", "responseTime", "prev_rt", "delta")


def flag_counts_by_series(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, anomalies, spikes and the anomaly share per series."""
    return reports.flag_counts(scored(_logs(spark, folder)))


def anomalies_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Anomaly counts and the largest |z| per series and hour of event time."""
    return reports.anomalies_by_hour(detect_anomalies(scored(_logs(spark, folder))), EVENT_TIME)


def anomalies_on_cleaned_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Anomalies found on cleaned logs (normalised envs, parsed times)."""
    cleaned = cleaning.clean_logs(_logs(spark, folder))
    flagged = detect_anomalies(scored(cleaned, time_col="timestamp"))
    return flagged.select(
        "log_id", "service", "env", "responseTime", "timestamp",
        "mean_rt", "std_rt", "z_score", "is_anomaly",
    )


def anomalies_deduplicated(spark: SparkSession, folder: str) -> DataFrame:
    """Every row scored with each log id counted once."""
    unique = dedup.deduplicate_logs(_logs(spark, folder))
    return scored(unique).select(
        "log_id", "service", "env", "responseTime", "timestamp",
        "mean_rt", "std_rt", "z_score", "is_anomaly",
    )


# ---------------------------------------------------------------- records and layout


def deduplicate_logs(spark: SparkSession, folder: str) -> DataFrame:
    """One row per log id; redelivered copies are identical, so any copy is kept."""
    return dedup.deduplicate_logs(_logs(spark, folder))


def export_json_lines(spark: SparkSession, folder: str, files: int = 10) -> DataFrame:
    """Landed rows written as ``files`` JSON-lines files, read back with the declared schema."""
    out = f"{new_work_folder(spark, 'export_json_lines')}/json"
    json_lines.write_json_files(_logs(spark, folder), out, files)
    return json_lines.read_json_files(spark, out)


def rebalance_logs(spark: SparkSession, folder: str, files: int = 8) -> DataFrame:
    """Landed rows rewritten as ``files`` near-equal Parquet files, read back."""
    out = f"{new_work_folder(spark, 'rebalance_logs')}/logs"
    layout.rebalance(_logs(spark, folder), files).write.mode("overwrite").parquet(out)
    return spark.read.schema(LANDED_SCHEMA).parquet(out)


def ingest_raw_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Parse delivered lines with the declared schema; land records, quarantine the rest.

    Lines are parsed once and written in one job, split by kind:
    ``parsed/_kind=record`` holds the landed records and ``parsed/_kind=bad``
    is the quarantine table (file_name, line_no, arrived_at, line).  The line
    counts are observed during that write and stored in ``counts``.
    """
    use_utc(spark)
    parsed = json_lines.parse_lines(tables.log_lines(spark, folder))
    counts = Observation("ingest_raw_logs")
    parsed = parsed.observe(
        counts,
        F.count(F.lit(1)).alias("lines_read"),
        F.count_if(F.col("_kind") == "record").alias("records_landed"),
        F.count_if(F.col("_kind") == "bad").alias("lines_quarantined"),
    )
    out = new_work_folder(spark, "ingest_raw_logs")
    kept = parsed.where(F.col("_kind") != "blank").select(
        "file_name", "line_no", "arrived_at",
        F.when(F.col("_kind") == "bad", F.col("line")).alias("line"),
        *[c for c in LANDED_SCHEMA.fieldNames() if c != "received_at"], "_kind",
    )
    kept.write.mode("overwrite").partitionBy("_kind").parquet(f"{out}/parsed")
    seen = counts.get
    names = ["lines_read", "records_landed", "lines_quarantined"]
    spark.createDataFrame(
        [tuple(int(seen[n]) for n in names)], ", ".join(f"{n} long" for n in names)
    ).write.mode("overwrite").parquet(f"{out}/counts")
    stored = spark.read.schema(INGESTED_SCHEMA).parquet(f"{out}/parsed")
    return json_lines.records(stored.where(F.col("_kind") == "record"))


def read_quarantine(spark: SparkSession, ingested: str) -> DataFrame:
    """The quarantined lines of an ingest run folder."""
    stored = spark.read.schema(INGESTED_SCHEMA).parquet(f"{ingested}/parsed")
    return json_lines.bad_lines(stored)
