"""Shared preparation of landed log records for the job runners."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.functions.numeric import latency
from loglens.functions.time import event_time
from loglens.operators.detection import score_series

EVENT_TIME = "_event_time"


def with_event_time(logs: DataFrame) -> DataFrame:
    """Landed rows plus the parsed event time in ``_event_time``."""
    return logs.withColumn(EVENT_TIME, event_time(F.col("timestamp")))


#: What jobs read from scored rows, besides the event time and the scores.
SCORED_COLUMNS = ("log_id", "service", "env", "responseTime", "timestamp", "level")


def scored(logs: DataFrame, time_col: str | None = None, slot: Column | None = None) -> DataFrame:
    """Every row scored for anomalies and spikes within its (service, env) series.

    Keeps the ``SCORED_COLUMNS`` that the logs have, the event time and the scores.

    ``responseTime`` is the latency as scored, with NaN read as NULL.  Unless
    ``time_col`` names an already parsed time, rows are ordered by the parsed
    event time of ``timestamp`` (NULL first), then ``log_id``.  ``slot`` is a part of that time, such as
    its hour, by which ``score_series`` is to divide the series.
    """
    src = logs.withColumn("responseTime", latency(F.col("responseTime")))
    if time_col is None:
        src = with_event_time(src)
        time_col = EVENT_TIME
    needed = [c for c in src.columns if c in SCORED_COLUMNS or c == time_col]
    if slot is None:
        return score_series(src.select(*needed), time_col=time_col)
    return score_series(src.select(*needed, slot.alias("_slot")), time_col=time_col, slot="_slot").drop("_slot")


ENRICHED_COLUMNS = [
    "log_id", "service", "env", "responseTime", "timestamp", "level",
    "mean_rt", "std_rt", "z_score", "is_anomaly",
]
SPIKE_COLUMNS = [
    "log_id", "service", "env", "responseTime", "timestamp", "level",
    "prev_rt", "delta", "is_spike",
]
FLAG_COLUMNS = [
    "log_id", "service", "env", "responseTime", "timestamp",
    "mean_rt", "std_rt", "z_score", "is_anomaly", "prev_rt", "delta", "is_spike",
]
PUBLISHED_ANOMALY_COLUMNS = [
    "log_id", "responseTime", "timestamp", "level",
    "mean_rt", "std_rt", "z_score", "is_anomaly", "service", "env",
]
