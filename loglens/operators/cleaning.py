"""Cleaning and validation of landed log records.

Cleaning parses the event time, adds ``date`` and ``hour``, fills missing
latency and status with 0, maps every environment outside the allowed list to
``unknown`` and drops rows that lack an event time or a service.  Validation
reports, per record, which of those rules it fails without dropping anything.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.functions.time import event_date, event_hour, event_time

# Environments kept as they are; anything else becomes "unknown".
ALLOWED_ENVS = ("prod", "dev")
UNKNOWN_ENV = "unknown"


def normalize_env(col: Column, allowed: Sequence[str] = ALLOWED_ENVS) -> Column:
    """Keep an allowed environment (exact, case-sensitive match); else ``unknown``."""
    return F.when(col.isin(list(allowed)), col).otherwise(F.lit(UNKNOWN_ENV))


def clean_logs(
    df: DataFrame,
    allowed_envs: Sequence[str] = ALLOWED_ENVS,
    fill_latency: bool = True,
    fill_status: bool = True,
) -> DataFrame:
    """Cleaned records: ``timestamp`` becomes the parsed event time.

    Output keeps every input column in place, then ``date`` (yyyy-MM-dd text)
    and ``hour`` (int).  A NULL latency becomes 0 while NaN stays NaN; a NULL
    status becomes 0.  Repeated rows are kept.
    """
    ts = event_time(F.col("timestamp"))
    replaced = {
        "timestamp": ts,
        "env": normalize_env(F.col("env"), allowed_envs),
    }
    if fill_latency:
        replaced["responseTime"] = F.coalesce(F.col("responseTime"), F.lit(0.0))
    if fill_status:
        replaced["statusCode"] = F.coalesce(F.col("statusCode"), F.lit(0))
    out = df.withColumns(replaced)
    out = out.where(F.col("timestamp").isNotNull() & F.col("service").isNotNull())
    return out.withColumns(
        {"date": event_date(F.col("timestamp")), "hour": event_hour(F.col("timestamp"))}
    )


# Validation checks, in the order they are reported.
CHECKS = ("bad_timestamp", "no_service", "no_status", "env_not_allowed", "no_latency")


def validate_records(df: DataFrame, allowed_envs: Sequence[str] = ALLOWED_ENVS) -> DataFrame:
    """One row per input row: ``log_id``, the failed ``reasons`` and ``kept``.

    ``kept`` is true when cleaning would keep the row, i.e. it has an event time
    and a service.
    """
    failed = {
        "bad_timestamp": event_time(F.col("timestamp")).isNull(),
        "no_service": F.col("service").isNull(),
        "no_status": F.col("statusCode").isNull(),
        "env_not_allowed": ~F.coalesce(F.col("env").isin(list(allowed_envs)), F.lit(False)),
        "no_latency": F.col("responseTime").isNull() | F.isnan(F.col("responseTime")),
    }
    flags = [F.when(failed[name], F.lit(name)) for name in CHECKS]
    reasons = F.filter(F.array(*flags), lambda r: r.isNotNull())
    kept = ~(failed["bad_timestamp"] | failed["no_service"])
    return df.select("log_id", reasons.alias("reasons"), kept.alias("kept"))


def record_counts(df: DataFrame) -> DataFrame:
    """One row: rows loaded, rows left after cleaning and rows dropped (single pass)."""
    survives = event_time(F.col("timestamp")).isNotNull() & F.col("service").isNotNull()
    counts = df.agg(
        F.count(F.lit(1)).alias("rows_loaded"),
        F.count_if(survives).alias("rows_cleaned"),
    )
    return counts.select(
        "rows_loaded",
        "rows_cleaned",
        (F.col("rows_loaded") - F.col("rows_cleaned")).alias("rows_dropped"),
    )
