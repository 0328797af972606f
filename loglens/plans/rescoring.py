"""Keeping stored anomaly scores up to date with deliveries.

A late record takes its place in its series by event time.  It needs a score of its own and
changes those of the ``lookback`` rows after it; no other score can change.  Scores are stored by
event date, so an update finds the dates that hold records without a score by comparing
row counts, reads the days around the new records, and rewrites only the dates with changes.  The
new partitions replace the old ones when the run is committed: a stop leaves the old table whole.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loglens.functions.time import event_date
from loglens.operators.detection import DEFAULT_LOOKBACK
from loglens.operators.ordered import join_nullable
from loglens.plans.deliveries import read_landed_dated
from loglens.plans.logs import EVENT_TIME, scored
from loglens.plans.storage import commit_run, new_run_id, read_parts, write_parts
from loglens.schemas import ENRICHED_SCHEMA
from loglens.session import store, use_utc

SCORE_COLUMNS = [f for f in ENRICHED_SCHEMA.fieldNames() if f != "level"]
_DATE = "event_date"
_STORED_SCHEMA = T.StructType([ENRICHED_SCHEMA[c] for c in SCORE_COLUMNS] + [T.StructField(_DATE, T.StringType())])
_CELL = ["service", "env", _DATE]


def _scored_by_date(logs: DataFrame) -> DataFrame:
    """Scores with their event date, grouped by time; ``logs`` has one row per log_id."""
    scores = scored(logs.drop("level"), slot=F.date_trunc("hour", EVENT_TIME))
    return scores.select(*SCORE_COLUMNS, event_date(F.col(EVENT_TIME)).alias(_DATE))


def store_scores(spark: SparkSession, logs: DataFrame, root: str) -> None:
    """Score all rows of ``logs`` (one per log_id) and store them as the table under ``root``."""
    use_utc(spark)
    run_id = new_run_id()
    write_parts(_scored_by_date(logs), root, _DATE, run_id)
    commit_run(spark, root, run_id)


def read_scores(spark: SparkSession, root: str) -> DataFrame:
    """All stored scores with their event date."""
    return read_parts(spark, root, _STORED_SCHEMA, _DATE)


def _on(dates: Iterable[str | None]) -> Column:
    """Whether a row lies on one of the dates; as a literal list, it prunes partitions."""
    dates = set(dates)
    return F.col(_DATE).isin([d for d in dates if d]) | (F.col(_DATE).isNull() & F.lit(None in dates))


def _dates(df: DataFrame) -> list[str | None]:
    """Distinct event dates: one value for each day of the logs."""
    return [row[_DATE] for row in df.select(_DATE).distinct().collect()]


def days_to_score(days: DataFrame, lookback: int = DEFAULT_LOOKBACK) -> DataFrame:
    """Which days of each series new records reach, and which are needed to score those.

    ``days`` has service, env, event_date, the day's rows ``n`` and whether it ``gained`` records.
    ``affected`` days hold new records or some of the ``lookback`` rows after one; the others
    returned hold rows that come up to ``lookback`` before an affected day.
    """
    order = Window.partitionBy("service", "env").orderBy(F.col(_DATE).asc_nulls_first())
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    ahead = order.rowsBetween(1, Window.unboundedFollowing)
    upto = F.col("_upto")
    days = days.withColumn("_upto", F.sum("n").over(so_far))
    days = days.withColumn("_gained", F.max(F.when(F.col("gained"), upto)).over(so_far))
    reached = F.col("gained") | F.coalesce(upto - F.col("n") - F.col("_gained") < lookback, F.lit(False))
    days = days.withColumn("affected", reached)
    following = F.min(F.when(F.col("affected"), upto - F.col("n"))).over(ahead)
    needed = F.col("affected") | F.coalesce(following - upto < lookback, F.lit(False))
    return days.withColumn("_needed", needed).where("_needed").select(*_CELL, "affected")


def update_scores(spark: SparkSession, landed_path: str, root: str) -> DataFrame:
    """Score the landed records that have no score yet, and the rows whose scores they change.

    The landed table must be one that a merge has written.  Returns all stored scores.  Without new
    records nothing is written.
    """
    use_utc(spark)
    landed, scores = read_landed_dated(spark, landed_path), read_scores(spark, root)
    counts = landed.groupBy(_DATE).agg(F.count(F.lit(1)).alias("n"))
    known = scores.groupBy(_DATE).agg(F.count(F.lit(1)).alias("_known"))
    grown = _dates(join_nullable(counts, known, [_DATE], "left").where("not (n <=> _known)"))
    if not grown:
        return scores
    scored_ids = scores.where(_on(grown)).select("log_id")
    new = landed.where(_on(grown)).join(scored_ids, "log_id", "left_anti")
    gained = new.select(*_CELL).distinct().withColumn("gained", F.lit(True))
    days = landed.groupBy(*_CELL).agg(F.count(F.lit(1)).alias("n"))
    days = join_nullable(days, gained, _CELL, "left").fillna(False, ["gained"])
    cells = store(days_to_score(days), "days-to-score")
    affected = cells.where("affected").select(*_CELL)
    changed = _dates(affected)
    if not changed:
        return scores

    rows = join_nullable(landed.where(_on(_dates(cells))), cells.select(*_CELL), _CELL, "left_semi")
    fresh = join_nullable(_scored_by_date(rows), affected, _CELL, "left_semi")
    kept = join_nullable(scores.where(_on(changed)), affected, _CELL, "left_anti")
    run_id = new_run_id()
    write_parts(fresh.unionByName(kept), root, _DATE, run_id)
    commit_run(spark, root, run_id)
    return read_scores(spark, root)
