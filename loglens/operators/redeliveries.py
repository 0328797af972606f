"""Comparing delivered records with the landed records of the same id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.schemas import RECORD_FIELDS

COMPARED = [f for f in RECORD_FIELDS if f != "log_id"]


def differing_fields(records: DataFrame, landed: DataFrame) -> DataFrame:
    """One row per record whose ``log_id`` is landed, with the names of the fields that differ.

    NULL equals NULL and NaN equals NaN.  Copies of a landed id are identical, so one of them
    is compared.  Landed rows without a redelivery are filtered out before any of them is
    shuffled for de-duplication.
    """
    records = records.where(F.col("log_id").isNotNull())
    met = landed.select(*RECORD_FIELDS).join(records.select("log_id").distinct(), "log_id", "left_semi")
    one = met.dropDuplicates(["log_id"]).select("log_id", F.struct(*COMPARED).alias("_landed"))
    # Spark's null-safe comparison also takes NaN as equal to NaN.
    names = [F.when(~F.col(f).eqNullSafe(F.col(f"_landed.{f}")), F.lit(f)) for f in COMPARED]
    return records.join(one, "log_id").select(
        "file_name", "line_no", "log_id", F.array_compact(F.array(*names)).alias("differing")
    )
