"""Status-code labelling against the built-in dimension or a status catalog.

Dimension tables are tiny, so they are broadcast and the log rows are never
shuffled for the join.  A catalog read from storage is only broadcast after its
row count has been checked against a bound; above the bound the join falls
back to a regular shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions.numeric import latency, mean2
from loglens.schemas import STATUS_DIMENSION, status_dimension

# Largest catalog, in rows, that is broadcast to every task.
MAX_BROADCAST_ROWS = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def label_status(df: DataFrame) -> DataFrame:
    """Inner join with the six-code dimension; NULL and unlisted codes drop out.

    The listed codes are also applied as a filter first, so it reaches the
    Parquet reader and row groups without those codes are skipped.
    """
    dim = F.broadcast(status_dimension(df.sparkSession))
    listed = df.where(F.col("statusCode").isin([code for code, _ in STATUS_DIMENSION]))
    return listed.join(dim, on="statusCode", how="inner").select(*df.columns, "statusLabel")


def label_with_catalog(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Left join with the catalog: label, status_class and retryable, NULL when unknown."""
    cat = bounded_broadcast(
        catalog.select(
            F.col("status_code").alias("_code"), "label", "status_class", "retryable"
        )
    )
    joined = df.join(cat, df["statusCode"] == cat["_code"], "left")
    return joined.select(*[df[c] for c in df.columns], "label", "status_class", "retryable")


def unknown_status_codes(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Non-NULL codes missing from the catalog, with row count and distinct series.

    Rows are first folded to (code, service, env) counts, so the second stage
    only sees one row per series and code.
    """
    cat = bounded_broadcast(catalog.select(F.col("status_code").alias("_code")))
    unknown = df.where(F.col("statusCode").isNotNull()).join(
        cat, df["statusCode"] == cat["_code"], "left_anti"
    )
    per_series = unknown.groupBy("statusCode", "service", "env").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_series.groupBy("statusCode").agg(
        F.sum("n").cast("long").alias("requests"),
        F.count(F.lit(1)).alias("series"),
    )


def latency_by_status_class(labelled: DataFrame) -> DataFrame:
    """Requests, mean and max latency per (service, env, status_class)."""
    rt = latency(F.col("responseTime"))
    return labelled.groupBy("service", "env", "status_class").agg(
        F.count(F.lit(1)).alias("requests"),
        mean2(rt).alias("avgResponseTime"),
        F.max(rt).alias("max_response_time"),
    )


def status_breakdown(labelled: DataFrame) -> DataFrame:
    """Requests per (series, status_class, label) and each one's share of its series."""
    counts = labelled.groupBy("service", "env", "status_class", "label").agg(
        F.count(F.lit(1)).alias("requests")
    )
    total = F.sum("requests").over(Window.partitionBy("service", "env"))
    return counts.withColumn("share", F.col("requests") / total)
