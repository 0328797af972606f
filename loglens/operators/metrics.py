"""Volume, latency and error-rate metrics.

All metrics share one definition:

* ``totalLogs``: rows in the group, repeats counted;
* ``avgResponseTime``: mean of non-NULL, non-NaN latencies, rounded half up to
  2 decimals, NULL when there are none;
* ``errorCount``: rows whose ``level`` is exactly ``ERROR``;
* ``errorRate``: ``errorCount / totalLogs * 100`` rounded half up to 2 decimals.

Group keys are compared exactly and NULL forms a group of its own.  Each
aggregate is a plain ``groupBy().agg()``, so Spark combines partial sums on the
map side before the shuffle and a hot key never reaches one task whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.functions.numeric import exact, latency, mean2, merged_mean2, pct

ERROR_LEVEL = "ERROR"


def is_error(level: Column) -> Column:
    """True when the level is exactly ERROR; NULL and other spellings are not errors."""
    return F.coalesce(level == F.lit(ERROR_LEVEL), F.lit(False))


def metric_aggs(latency_col: Column | None = None) -> list[Column]:
    """Aggregate expressions for the four metrics (before the final projection)."""
    rt = latency(F.col("responseTime")) if latency_col is None else latency_col
    return [
        F.count(F.lit(1)).alias("totalLogs"),
        mean2(rt).alias("avgResponseTime"),
        F.count_if(is_error(F.col("level"))).alias("errorCount"),
    ]


def with_error_rate(df: DataFrame) -> DataFrame:
    return df.withColumn("errorRate", pct(F.col("errorCount"), F.col("totalLogs")))


def service_metrics(df: DataFrame, keys: Sequence[str] = ("service", "env")) -> DataFrame:
    """Metrics per exact key combination, in no order."""
    return with_error_rate(df.groupBy(*keys).agg(*metric_aggs()))


def ordered_by_error_rate(metrics: DataFrame) -> DataFrame:
    """Metrics ordered by error rate, highest first (ties in key order)."""
    return metrics.orderBy(
        F.col("errorRate").desc(),
        F.col("service").asc_nulls_first(),
        F.col("env").asc_nulls_first(),
    )


def service_metrics_compact(df: DataFrame) -> DataFrame:
    """Metrics from merged partial sums (count, latency sum and count, errors).

    The key-value form of :func:`service_metrics`: each task folds its rows into
    ``(rows, latency sum, latency count, errors)`` per key, the partials are
    merged after the shuffle and the ratios are taken last.  No ``errorCount``.
    """
    rt = latency(F.col("responseTime"))
    partial = df.groupBy("service", "env").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(exact(rt)).alias("rt_exact"),
        F.count(exact(rt)).alias("rt_exact_n"),
        F.sum(rt).alias("rt_sum"),
        F.count(rt).alias("rt_n"),
        F.count_if(is_error(F.col("level"))).alias("errors"),
    )
    return partial.select(
        "service",
        "env",
        F.col("rows").alias("totalLogs"),
        merged_mean2(F.col("rt_exact"), F.col("rt_exact_n"), F.col("rt_sum"), F.col("rt_n")).alias(
            "avgResponseTime"
        ),
        pct(F.col("errors"), F.col("rows")).alias("errorRate"),
    )


# Grain labels of :func:`metrics_all_grains`, by Spark's grouping id over (service, env).
GRAINS = {0: "service_env", 1: "service", 2: "env", 3: "all"}


def metrics_all_grains(df: DataFrame) -> DataFrame:
    """Metrics per (service, env), per service, per env and overall in one pass.

    A cube over ``(service, env)`` expands every row once per grain before the
    partial aggregation; ``grouping_id`` tells a rolled-up NULL from a NULL key.
    """
    cubed = df.cube("service", "env").agg(*metric_aggs(), F.grouping_id().alias("gid"))
    grain = F.element_at(
        F.create_map(*[x for k, v in GRAINS.items() for x in (F.lit(k), F.lit(v))]),
        F.col("gid").cast("int"),
    )
    out = with_error_rate(cubed).withColumn("grain", grain)
    return out.select("grain", "service", "env", "totalLogs", "avgResponseTime",
                      "errorCount", "errorRate")


def request_counts(df: DataFrame, key: str = "service") -> DataFrame:
    """Rows per key.

    Every task counts its own rows before the shuffle, so a hot key reaches the
    merging task as one row for each task, however many rows it has.
    """
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("requests"))
