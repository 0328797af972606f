"""Removing redelivered copies and merging deliveries into the landed table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.schemas import LANDED_FIELDS, RECORD_FIELDS


def deduplicate_logs(df: DataFrame, key: str = "log_id", within: Sequence[str] = ()) -> DataFrame:
    """One row per key.  Copies of a key are identical, so any copy is kept.

    ``within`` names columns by which the rows are already partitioned along with the key.  Copies
    agree in them, so the rows need not be shuffled again.

    Planned as a sort-based aggregate with a map-side partial step, so the few
    copies of a key collapse before the shuffle.
    """
    return df.dropDuplicates([*within, key])


def first_delivery(records: DataFrame) -> DataFrame:
    """The first parsed record per non-NULL ``log_id`` by (arrived_at, file_name, line_no).

    A min over a struct led by the ordering fields, aggregated with map-side
    partial results; no per-key sort or window.
    """
    order = ["arrived_at", "file_name", "line_no"]
    payload = [c for c in RECORD_FIELDS if c != "log_id"]
    best = (
        records.where(F.col("log_id").isNotNull())
        .groupBy("log_id")
        .agg(F.min(F.struct(*order, *payload)).alias("_first"))
    )
    return best.select("log_id", *[F.col(f"_first.{c}").alias(c) for c in order + payload])


def merge_deliveries(landed: DataFrame, records: DataFrame) -> DataFrame:
    """The landed table after an upsert of delivered records, one row per log_id.

    Landed rows win; a delivered id that is not landed yet adds its first
    delivered record with ``received_at`` set to the file's arrival time.
    Records without ``log_id`` are left out.  Landed rows and deliveries are
    unioned and reduced per id by a min over (source, arrival, file, line), so
    the whole upsert is one shuffle with map-side partial results.
    """
    payload = [c for c in LANDED_FIELDS if c != "log_id"]
    order = ["_src", "arrived_at", "file_name", "line_no"]
    kept = landed.where(F.col("log_id").isNotNull()).select(
        "log_id",
        F.lit(0).alias("_src"),
        F.lit(None).cast("timestamp_ntz").alias("arrived_at"),
        F.lit(None).cast("string").alias("file_name"),
        F.lit(None).cast("long").alias("line_no"),
        *payload,
    )
    delivered = records.where(F.col("log_id").isNotNull()).select(
        "log_id",
        F.lit(1).alias("_src"),
        "arrived_at",
        "file_name",
        "line_no",
        *[F.col("arrived_at").alias(c) if c == "received_at" else F.col(c) for c in payload],
    )
    best = kept.unionByName(delivered).groupBy("log_id").agg(
        F.min(F.struct(*order, *payload)).alias("_best")
    )
    return best.select("log_id", *[F.col(f"_best.{c}").alias(c) for c in payload])


def new_records(landed: DataFrame, records: DataFrame) -> DataFrame:
    """Delivered records whose log_id is not in the landed table (first delivery each)."""
    first = first_delivery(records)
    ids = landed.select("log_id").where(F.col("log_id").isNotNull())
    fresh = first.join(ids, "log_id", "left_anti")
    return fresh.withColumn("received_at", F.col("arrived_at"))
