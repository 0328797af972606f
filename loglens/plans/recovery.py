"""Salvaging records from delivered lines that were cut short."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.schemas import RECORD_FIELDS
from loglens.session import store
from loglens.sources import json_lines
from loglens.sources.json_members import complete_part

_PLACE = ["file_name", "line_no", "arrived_at"]


def cut_records(lines: DataFrame, landed: DataFrame) -> DataFrame:
    """One record per log_id that only quarantined lines carry, with its ``unread`` fields.

    A line is read up to the point where it stops being a JSON object; a value counts only if a comma
    or the closing brace follows it.  Of several lines with one log_id the one with the most
    declared fields is taken, then the first delivered.  Records with an intact copy, landed or
    delivered, are left out.
    """
    parsed = json_lines.parse_lines(lines.select(*_PLACE, "line"))
    cut = json_lines.bad_lines(parsed).withColumn("line", complete_part(F.col("line")))
    cut = store(cut.where("line is not null"), "cut-lines")
    names = F.json_object_keys("line")
    read = json_lines.parse_lines(cut).where("_kind = 'record' and log_id is not null")
    read = read.withColumn("_read", F.size(F.array_intersect(names, F.lit(RECORD_FIELDS))))
    declared = F.lit([f for f in RECORD_FIELDS if f != "log_id"])
    read = read.withColumn("unread", F.array_except(declared, names))
    values = [f for f in RECORD_FIELDS if f != "log_id"]
    best = F.min(F.struct((-F.col("_read")).alias("less"), "arrived_at", "file_name", "line_no", *values, "unread"))
    found = store(read.groupBy("log_id").agg(best.alias("_best")), "cut-records")

    # Only ids that might be salvaged are looked up, so the landed ids are not shuffled.
    intact = landed.select("log_id").union(json_lines.records(parsed).select("log_id"))
    intact = intact.join(found.select("log_id"), "log_id", "left_semi")
    lost = found.join(intact, "log_id", "left_anti")
    return lost.select("log_id", *[f"_best.{c}" for c in (*values, "unread", *_PLACE)])


def recover_lines(lines: DataFrame, landed: DataFrame, recovered_path: str, quarantine_path: str) -> None:
    """Store salvaged records apart from intact ones, and all other bad lines as the quarantine table."""
    cut_records(lines, landed).write.mode("overwrite").parquet(recovered_path)
    used = lines.sparkSession.read.parquet(recovered_path).select("file_name", "line_no")
    bad = json_lines.bad_lines(json_lines.parse_lines(lines))
    bad.join(used, ["file_name", "line_no"], "left_anti").write.mode("overwrite").parquet(quarantine_path)
