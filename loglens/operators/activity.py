"""When series and hosts were active, failing or silent.

Functions take rows with a parsed event time in ``time_col`` and leave out those without one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.operators.metrics import is_error
from loglens.operators.ordered import join_nullable, runs

SERIES = ("service", "env")


def error_streaks(logs: DataFrame, time_col: str) -> DataFrame:
    """The longest run of consecutive ``ERROR`` rows per series; the first one on ties.

    Expects one row per ``log_id``, so that a redelivered copy never lengthens a run.
    """
    timed = logs.where(F.col(time_col).isNotNull()).withColumn("_error", is_error(F.col("level")))
    failing = runs(timed, SERIES, time_col, "log_id", state="_error").where("state")
    longest = F.min(F.struct((-F.col("rows")).alias("less"), "started_at", "ended_at")).alias("_run")
    return failing.groupBy(*SERIES).agg(longest).select(
        *SERIES, (-F.col("_run.less")).alias("errors"), "_run.started_at", "_run.ended_at"
    )


def host_sessions(logs: DataFrame, time_col: str, gap: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """Periods in which a host sent rows at most ``gap`` apart, and when it was back after each."""
    timed = logs.where(F.col(time_col).isNotNull() & F.col("host").isNotNull())
    sessions = runs(timed, ["host"], time_col, gap=gap)
    following = F.lead("started_at").over(Window.partitionBy("host").orderBy("started_at"))
    return sessions.select(
        "host", "started_at", "ended_at", F.col("rows").alias("requests"), following.alias("silent_until")
    )


def traffic_drops(logs: DataFrame, time_col: str, share: float = 0.5, minimum: float = 10) -> DataFrame:
    """Hours in which a series sent less than ``share`` of its usual requests for that hour of day.

    All hours with a row of any series are compared, so a series that was silent in one has
    0 requests there.  ``expected`` is the series' mean over the *other* compared hours with the
    same hour of day; hours that expect less than ``minimum`` requests are not reported.
    """
    hour = F.date_trunc("hour", F.col(time_col)).alias("hour_start")
    hourly = logs.where(F.col(time_col).isNotNull()).groupBy(*SERIES, hour).agg(F.count(F.lit(1)).alias("requests"))
    hourly = hourly.withColumn("_clock", F.hour("hour_start"))
    calendar = hourly.select("_clock", "hour_start").distinct()
    days = calendar.groupBy("_clock").agg((F.count(F.lit(1)) - 1).alias("_others")).where("_others > 0")
    usual = hourly.groupBy(*SERIES, "_clock").agg(F.sum("requests").alias("_sum")).join(days, "_clock")
    # A series that never reaches the minimum needs no calendar; most others have a row in each hour.
    busy = usual.where(F.col("_sum") >= F.col("_others") * minimum).join(calendar, "_clock")
    counted = join_nullable(busy, hourly.drop("_clock"), [*SERIES, "hour_start"], "left")
    requests = F.coalesce("requests", F.lit(0))
    expected = (F.col("_sum") - requests) / F.col("_others")
    drops = counted.select(*SERIES, "hour_start", requests.alias("requests"), expected.alias("expected"))
    return drops.where((F.col("expected") >= minimum) & (F.col("requests") < share * F.col("expected")))
