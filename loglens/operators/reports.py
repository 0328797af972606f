"""Rankings, drill-down slices, KPIs and time-bucketed reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions.numeric import exact, latency, mean2, round2, share
from loglens.functions.time import event_date, event_time
from loglens.operators.metrics import metric_aggs, with_error_rate


def top_k(df: DataFrame, order: Sequence[Column], k: int = 10) -> DataFrame:
    """The first ``k`` rows by ``order`` with a ``rank`` column from 1.

    ``orderBy().limit()`` plans as a per-task top-k followed by a merge of at
    most ``k`` rows per task; the rank is numbered over those ``k`` rows only.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def worst_error_rates(metrics: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` series with the highest rounded error rate."""
    order = [
        F.col("errorRate").desc(),
        F.col("service").asc_nulls_first(),
        F.col("env").asc_nulls_first(),
    ]
    return top_k(metrics, order, k).select(
        "rank", "service", "env", "totalLogs", "avgResponseTime", "errorCount", "errorRate"
    )


def slice_rows(df: DataFrame, service: str, env: str) -> DataFrame:
    """Rows of one (service, env) slice, compared exactly.

    On a published tree both are partition columns, so only that slice's folder
    is read.
    """
    return df.where((F.col("service") == F.lit(service)) & (F.col("env") == F.lit(env)))


def slice_kpis(slice_metrics: DataFrame) -> DataFrame:
    """One row: total requests, plain mean latency and plain mean error rate.

    An empty slice gives 0, NULL, NULL.
    """
    return slice_metrics.agg(
        F.coalesce(F.sum("totalLogs"), F.lit(0)).cast("long").alias("total_logs"),
        mean2(F.col("avgResponseTime")).alias("avg_response_time"),
        mean2(F.col("errorRate")).alias("error_rate"),
    )


def dimension_values(metrics: DataFrame, dims: Sequence[str] = ("service", "env")) -> DataFrame:
    """Distinct non-NULL values per dimension, numbered by their UTF-8 byte order."""
    parts = [
        metrics.where(F.col(d).isNotNull())
        .select(F.lit(d).alias("dimension"), F.col(d).alias("value"))
        .distinct()
        for d in dims
    ]
    values = parts[0]
    for p in parts[1:]:
        values = values.unionByName(p)
    pos = F.row_number().over(Window.partitionBy("dimension").orderBy("value"))
    return values.select("dimension", pos.alias("position"), "value")


def number_in_order(
    df: DataFrame, order: Sequence[Column], bucket: Column, name: str = "position"
) -> DataFrame:
    """Number rows from 1 in ``order`` without sending them all to one task.

    ``bucket`` must be a coarse, order-preserving key of the first sort column
    (rows of a lower bucket come first).  Rows are numbered inside their bucket
    in parallel and shifted by the number of rows in all lower buckets, a prefix
    sum over the small per-bucket count table.
    """
    keyed = df.withColumn("_bucket", bucket)
    sizes = keyed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        F.col("_bucket").alias("_ob"),
        F.coalesce(
            F.sum("_n").over(
                Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_offset"),
    )
    inner = F.row_number().over(Window.partitionBy("_bucket").orderBy(*order))
    numbered = keyed.withColumn("_rn", inner).join(
        offsets, F.col("_bucket").eqNullSafe(F.col("_ob")), "inner"
    )
    pos = (F.col("_offset") + F.col("_rn")).cast("int").alias(name)
    return numbered.select(pos, *df.columns)


def hour_bucket(ts: Column) -> Column:
    """Order-preserving hour bucket of a timestamp; NULL sorts first."""
    micros = F.unix_micros(ts)
    hour = F.lit(3_600_000_000)
    return F.coalesce(micros - F.pmod(micros, hour), F.lit(-(1 << 63)))


def anomaly_trend(anomalies: DataFrame, time_col: str = "event_time") -> DataFrame:
    """Anomaly points in time order, numbered from 1 (NULL times first, then log_id)."""
    order = [F.col(time_col).asc_nulls_first(), F.col("log_id").asc_nulls_first()]
    points = anomalies.select("log_id", time_col, "responseTime")
    return number_in_order(points, order, hour_bucket(F.col(time_col))).select(
        "position", "log_id", time_col, "responseTime"
    )


def metrics_by(df: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """The four service metrics grouped by arbitrary key expressions."""
    return with_error_rate(df.groupBy(*keys).agg(*metric_aggs()))


def daily_metrics(logs: DataFrame) -> DataFrame:
    """The four service metrics per (service, env, event date) over rows with an event time."""
    ts = event_time(F.col("timestamp"))
    dated = logs.withColumn("date", event_date(ts)).where(ts.isNotNull())
    return metrics_by(dated, ["service", "env", "date"])


def late_arrivals(df: DataFrame, time_col: str, threshold_seconds: int = 3600) -> DataFrame:
    """Per (service, env, date): rows, rows received more than the threshold late, share."""
    ts = F.col(time_col)
    received = F.unix_micros(F.col("received_at").cast("timestamp"))
    late = received - F.unix_micros(ts) > F.lit(threshold_seconds * 1_000_000)
    counts = df.where(ts.isNotNull()).groupBy(
        "service", "env", F.date_format(ts, "yyyy-MM-dd").alias("date")
    ).agg(F.count(F.lit(1)).alias("total"), F.count_if(late).alias("late"))
    return counts.withColumn("late_share", share(F.col("late"), F.col("total")))


def throughput_per_minute(df: DataFrame, time_col: str) -> DataFrame:
    """Requests per (service, env, minute) for minutes with at least one request."""
    ts = F.col(time_col)
    counts = df.where(ts.isNotNull()).groupBy(
        "service", "env", F.date_trunc("minute", ts).alias("minute")
    ).agg(F.count(F.lit(1)).alias("requests"))
    return counts.withColumn("requests_per_second", F.col("requests") / F.lit(60.0))


def peak_minute(throughput: DataFrame) -> DataFrame:
    """The busiest minute per series; ties go to the earliest minute.

    A max over ``(requests, -minute)`` aggregated with map-side partials.
    """
    best = throughput.groupBy("service", "env").agg(
        F.max(
            F.struct(
                F.col("requests"),
                (-F.unix_micros(F.col("minute"))).alias("neg"),
                F.col("minute"),
            )
        ).alias("_best")
    )
    return best.select("service", "env", "_best.minute", "_best.requests")


def anomalies_by_hour(anomalies: DataFrame, time_col: str) -> DataFrame:
    """Anomaly count and largest |z| per (service, env, hour of event time)."""
    ts = F.col(time_col)
    return anomalies.where(ts.isNotNull()).groupBy(
        "service", "env", F.date_trunc("hour", ts).alias("hour_start")
    ).agg(
        F.count(F.lit(1)).alias("anomalies"),
        F.max(F.abs(F.col("z_score"))).alias("max_abs_z"),
    )


def flag_counts(flags: DataFrame) -> DataFrame:
    """Rows, anomalies and spikes per series, with the anomaly share."""
    counts = flags.groupBy("service", "env").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("is_anomaly").cast("long").alias("anomalies"),
        F.sum("is_spike").cast("long").alias("spikes"),
    )
    return counts.withColumn("anomaly_share", share(F.col("anomalies"), F.col("rows")))


def latency_quantiles(
    df: DataFrame, quantiles: Sequence[float] = (0.5, 0.95, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Approximate latency quantiles per series, with the exact count of latencies.

    ``percentile_approx`` keeps a mergeable sketch per task (relative rank error
    ``1 / accuracy``), so no series is ever sorted in one place.
    """
    rt = latency(F.col("responseTime"))
    qs = F.percentile_approx(rt, list(quantiles), accuracy)
    agg = df.groupBy("service", "env").agg(F.count(rt).alias("n"), qs.alias("_q"))
    names = [f"p{round(q * 100):d}" for q in quantiles]
    return agg.select(
        "service", "env", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)]
    )


def distinct_hosts(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-NULL hosts per series."""
    return df.groupBy("service", "env").agg(
        F.approx_count_distinct("host", rsd).cast("long").alias("hosts")
    )


def series_skew(logs: DataFrame) -> DataFrame:
    """How rows spread over (service, env) series and over hosts within each series.

    Per series: ``rows``, its ``share`` of all rows, the number of distinct
    non-NULL ``hosts``, and the busiest non-NULL host (``top_host``; ties go to
    the smallest name) with its row count and share of the series.  Rows are
    folded to (series, host) counts first, so no series is ever gathered whole.
    """
    per_host = logs.groupBy("service", "env", "host").agg(F.count(F.lit(1)).alias("n"))
    busiest = F.min(F.when(F.col("host").isNotNull(), F.struct((-F.col("n")).alias("neg"), "host")))
    per_series = per_host.groupBy("service", "env").agg(
        F.sum("n").cast("long").alias("rows"),
        F.count("host").alias("hosts"),
        busiest.alias("_top"),
    )
    total = F.sum("rows").over(Window.partitionBy())
    return per_series.select(
        "service",
        "env",
        "rows",
        (F.col("rows") / total).alias("share"),
        "hosts",
        F.col("_top.host").alias("top_host"),
        (-F.col("_top.neg")).cast("long").alias("top_host_rows"),
        share(-F.col("_top.neg"), F.col("rows")).alias("top_host_share"),
    )


def host_latency_outliers(
    logs: DataFrame, time_col: str, factor: float = 2.0, min_requests: int = 5
) -> DataFrame:
    """Hosts whose hourly mean latency exceeds their series' hourly mean by ``factor``.

    Per (service, env, hour of event time, host) with at least ``min_requests``
    latencies: the host's mean and the whole series' mean in that hour (both
    exact, shown rounded to 2 decimals) and their unrounded ratio.  Two
    aggregations and a join of their small results; rows without event time,
    host or latency are left out.
    """
    rt = latency(F.col("responseTime"))
    timed = logs.where(F.col(time_col).isNotNull()).withColumns(
        {"hour_start": F.date_trunc("hour", F.col(time_col)), "_rt": exact(rt)}
    )
    per_host = timed.where(F.col("host").isNotNull()).groupBy(
        "service", "env", "hour_start", "host"
    ).agg(F.count("_rt").alias("requests"), F.avg("_rt").alias("_host_mean"))
    per_series = timed.groupBy("service", "env", "hour_start").agg(
        F.avg("_rt").alias("_series_mean")
    )
    keys = ["service", "env", "hour_start"]
    cond = [per_host[k].eqNullSafe(per_series[k]) for k in keys]
    joined = per_host.join(per_series, cond).select(
        *[per_host[k] for k in keys], "host", "requests", "_host_mean", "_series_mean"
    )
    ratio = F.col("_host_mean").cast("double") / F.col("_series_mean").cast("double")
    found = joined.where(
        (F.col("requests") >= min_requests) & (F.col("_series_mean") > 0) & (ratio > factor)
    )
    return found.select(
        *keys,
        "host",
        "requests",
        round2(F.col("_host_mean").cast("double")).alias("host_mean"),
        round2(F.col("_series_mean").cast("double")).alias("series_mean"),
        ratio.alias("ratio"),
    )


def deliveries_per_folder(parsed_lines: DataFrame, landed_ids: DataFrame) -> DataFrame:
    """Per delivery folder and arrival date: files, lines, bad lines, records, redeliveries.

    The folder is the delivered file's path without its file name.  A record
    is a redelivery when its ``log_id`` is already in ``landed_ids``; the
    check is a semi-join on the id, so both sides are shuffled by id once.
    """
    folder = F.regexp_extract(F.col("file_name"), r"^(.*)/[^/]*$", 1)
    lines = parsed_lines.withColumns(
        {"folder": folder, "arrival_date": F.date_format(F.col("arrived_at"), "yyyy-MM-dd")}
    )
    known = landed_ids.select("log_id").where(F.col("log_id").isNotNull()).distinct()
    records = lines.where(F.col("_kind") == "record")
    redelivered = records.join(known, "log_id", "left_semi").groupBy(
        "folder", "arrival_date"
    ).agg(F.count(F.lit(1)).alias("redelivered"))
    totals = lines.groupBy("folder", "arrival_date").agg(
        F.count_distinct("file_name").alias("files"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("_kind") == "bad").alias("bad_lines"),
        F.count_if(F.col("_kind") == "record").alias("records"),
    )
    joined = totals.join(redelivered, ["folder", "arrival_date"], "left")
    return joined.select(
        "folder", "arrival_date", "files", "lines", "bad_lines", "records",
        F.coalesce(F.col("redelivered"), F.lit(0)).alias("redelivered"),
    )

