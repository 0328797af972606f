"""Merges, scores, reports and the archive stay whole when runs are stopped or repeated."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from loglens.operators import dedup
from loglens.plans import deliveries, recovery, rescoring, retention
from loglens.schemas import RECORD_FIELDS
from loglens.sources import json_lines
from tests import oracle


def _setup(spark, data_root, work, tables="odd"):
    landed = f"{work}/landed"
    spark.read.parquet(str(data_root / tables / "request_logs.parquet")).write.parquet(landed)
    return landed, spark.read.parquet(str(data_root / tables / "log_lines.parquet"))


def _expected(spark, landed, work, name):
    """Rows of a DuckDB statement over the merged table."""
    merged = f"{work}/merged-for-{name}"
    deliveries.read_landed(spark, landed).write.parquet(merged)
    return oracle.duck_rows(work, oracle.statement(name).replace("request_logs", f"read_parquet('{merged}/*.parquet')"))


def test_later_merges_only_add_files(spark, data_root, work):
    landed, lines = _setup(spark, data_root, work)
    early = F.col("line_no") % 2 == 0
    deliveries.merge_into_landed(spark, landed, lines.where(early), f"{work}/q")
    before = {p: p.stat().st_mtime_ns for p in Path(landed).rglob("*.parquet")}
    merged = deliveries.merge_into_landed(spark, landed, lines, f"{work}/q")
    after = {p: p.stat().st_mtime_ns for p in Path(landed).rglob("*.parquet")}
    assert before.items() < after.items()
    start = spark.read.parquet(str(data_root / "odd" / "request_logs.parquet"))
    records = json_lines.records(json_lines.parse_lines(lines))
    ids = {r[0] for r in start.select("log_id").union(records.select("log_id")).collect() if r[0] is not None}
    assert sorted(r.log_id for r in merged.collect()) == sorted(ids)
    deliveries.merge_into_landed(spark, landed, lines, f"{work}/q")
    assert {p for p in Path(landed).rglob("*.parquet")} == set(after)


def test_only_days_around_new_records_are_scored(spark):
    rows = [("a", None, f"2026-03-{d:02d}", 8, d == 10) for d in range(1, 29)]
    rows += [("a", None, None, 5, False), ("b", "x", "2026-03-10", 500, False)]
    days = spark.createDataFrame(rows, "service string, env string, event_date string, n long, gained boolean")
    found = {r.event_date: r.affected for r in rescoring.days_to_score(days).collect()}
    # 20 rows after day 10 reach into day 13; the 20 rows before it begin on day 7.
    assert found == {f"2026-03-{d:02d}": d >= 10 for d in range(7, 14)}


def test_stopped_score_update_leaves_the_old_table(spark, data_root, work, monkeypatch):
    landed, lines = _setup(spark, data_root, work)
    root = f"{work}/scores"
    rescoring.store_scores(spark, dedup.deduplicate_logs(deliveries.read_landed(spark, landed)), root)
    old = sorted(map(repr, rescoring.read_scores(spark, root).collect()))
    deliveries.merge_into_landed(spark, landed, lines, f"{work}/q")
    with monkeypatch.context() as broken:
        broken.setattr(rescoring, "commit_run", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            rescoring.update_scores(spark, landed, root)
    assert sorted(map(repr, rescoring.read_scores(spark, root).collect())) == old
    assert rescoring.update_scores(spark, landed, root).count() == deliveries.read_landed(spark, landed).count()


def test_archive_survives_a_stop_and_a_second_run(spark, data_root, work, monkeypatch):
    logs = spark.read.parquet(str(data_root / "odd" / "request_logs.parquet"))
    root = f"{work}/logs"

    def tables():
        live, archive = retention.read_live(spark, root), retention.read_archive(spark, root).drop("received_date")
        return [sorted(map(repr, t.collect())) for t in (live, archive)]

    retention.archive_old_logs(spark, root, 6, logs)
    everything = sorted(map(repr, logs.collect()))
    live, archive = before = tables()
    assert sorted(live + archive) == everything and live and archive
    retention.archive_old_logs(spark, root, 6)
    assert tables() == before
    with monkeypatch.context() as broken:  # stopped after the archive is written, and before the commit
        broken.setattr(retention, "commit_run", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            retention.archive_old_logs(spark, root, 3)
    assert tables() == before
    retention.archive_old_logs(spark, root, 3)
    live, archive = tables()
    assert sorted(live + archive) == everything and set(before[1]) < set(archive)
    last = max(r.received_at.date() for r in logs.collect())
    assert {(last - r.received_at.date()).days for r in retention.read_live(spark, root).collect()} == {0, 1, 2}


def test_cut_lines_give_the_fields_that_were_complete(spark):
    # Made-up lines, cut short at different points.
    texts = [
        '{"log_id": 1, "service": "a", "level": "ERR',
        ' {"log_id": 1, "service": "a", "message": "x, }", "env": null, "host": "h"',
        '{"log_id": 2, "statusCode": 50',
        '{"log_id": 3, "service": "c"} trailing',
        '{"log_id": 4, "service": "d"',
        '{"log_id": 4, "service": "whole"}',
        '{"log_id": 5, "service": "landed", ',
        '{"log_id": 66',
        '{"service": "no id", "x": tru',
        "no object",
    ]
    rows = [("f", i, None, t) for i, t in enumerate(texts)]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, arrived_at timestamp_ntz, line string")
    landed = spark.createDataFrame([(5,)], "log_id long")
    found = {r.log_id: r for r in recovery.cut_records(lines, landed).collect()}
    assert sorted(found) == [1, 2, 3]
    assert (found[1].line_no, found[1].message, found[1].host) == (1, "x, }", None)
    assert found[1].unread == ["timestamp", "level", "responseTime", "statusCode", "host"]
    assert found[2].unread == [f for f in RECORD_FIELDS if f != "log_id"] and found[2].statusCode is None
    assert found[3].service == "c"


def test_salvaged_lines_leave_quarantine(spark, data_root, work):
    landed, lines = _setup(spark, data_root, work)
    recovery.recover_lines(lines, deliveries.read_landed(spark, landed), f"{work}/recovered", f"{work}/rest")
    bad = json_lines.bad_lines(json_lines.parse_lines(lines)).count()
    recovered, rest = (spark.read.parquet(f"{work}/{t}") for t in ("recovered", "rest"))
    assert recovered.count() > 0 and recovered.count() + rest.count() == bad
