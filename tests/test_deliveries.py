import pytest
from pyspark.sql import functions as F

from loglens.operators import reports
from loglens.plans import deliveries


def _setup(spark, data_root, work):
    folder = data_root / "odd"
    landed = f"{work}/landed"
    spark.read.parquet(str(folder / "request_logs.parquet")).write.parquet(landed)
    lines = spark.read.parquet(str(folder / "log_lines.parquet"))
    return landed, lines


def test_merge_is_idempotent(spark, data_root, work):
    landed, lines = _setup(spark, data_root, work)
    first = deliveries.merge_into_landed(spark, landed, lines, f"{work}/quarantine").collect()
    rows = len(first)
    assert rows == len({r.log_id for r in first})
    quarantined = spark.read.parquet(f"{work}/quarantine").count()
    again = deliveries.merge_into_landed(spark, landed, lines, f"{work}/quarantine")
    assert again.count() == rows
    assert spark.read.parquet(f"{work}/quarantine").count() == quarantined
    def key(r):
        return tuple((v is None, repr(v)) for v in r)
    assert sorted(map(key, again.collect())) == sorted(map(key, first))


def test_incremental_daily_equals_full_recompute(spark, data_root, work):
    landed, lines = _setup(spark, data_root, work)
    daily = f"{work}/daily"
    start = deliveries.read_landed(spark, landed)  # copies are counted until a merge removes them
    deliveries.write_daily(reports.daily_metrics(start), daily, whole=True)
    updated = deliveries.update_daily_metrics(spark, landed, daily, lines, f"{work}/q")
    full = reports.daily_metrics(deliveries.read_landed(spark, landed))
    cols = ["service", "env", "date", "totalLogs", "avgResponseTime", "errorCount", "errorRate"]
    def key(r):
        return tuple((v is None, repr(v)) for v in r)
    want = sorted(map(key, full.select(*cols).collect()))
    assert sorted(map(key, updated.select(*cols).collect())) == want
    again = deliveries.update_daily_metrics(spark, landed, daily, lines, f"{work}/q")
    assert sorted(map(key, again.select(*cols).collect())) == want
    assert updated.where(F.col("date").isNull()).count() == 0


def test_small_delivery_and_stopped_run_leave_no_stale_date(spark, data_root, work, monkeypatch):
    landed, lines = _setup(spark, data_root, work)
    daily = f"{work}/daily"
    deliveries.write_daily(reports.daily_metrics(deliveries.read_landed(spark, landed)), daily, whole=True)
    one_day = lines.where("line like '%2026-03-04T%'")
    with monkeypatch.context() as broken:
        broken.setattr(deliveries, "write_daily", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            deliveries.update_daily_metrics(spark, landed, daily, one_day, f"{work}/q")
    updated = deliveries.update_daily_metrics(spark, landed, daily, one_day, f"{work}/q")
    full = reports.daily_metrics(deliveries.read_landed(spark, landed)).select(*updated.columns)
    assert updated.exceptAll(full).count() == full.exceptAll(updated).count() == 0


def test_daily_update_reads_only_touched_dates(spark, data_root, work):
    landed, lines = _setup(spark, data_root, work)
    deliveries.merge_into_landed(spark, landed, lines, f"{work}/q")
    dated = deliveries.read_landed_dated(spark, landed)
    assert dated.where(F.col("event_date").isNotNull()).count() > 0
    touched = spark.createDataFrame([("2026-03-04",)], "event_date string")
    pruned = dated.join(F.broadcast(touched), "event_date", "left_semi")
    plan = pruned._jdf.queryExecution().executedPlan().toString()
    assert "dynamicpruning" in plan.lower() or "PartitionFilters: [isnotnull(event_date" in plan
    assert pruned.count() == dated.where(F.col("event_date") == "2026-03-04").count()


def test_failed_swap_keeps_the_old_table(spark, work):
    from pathlib import Path

    import pytest

    from loglens.plans.storage import replace_folder

    spark.range(3).write.parquet(f"{work}/table")
    with pytest.raises(OSError):
        replace_folder(spark, f"{work}/missing-fresh", f"{work}/table", "r1")
    assert Path(f"{work}/table").exists() and spark.read.parquet(f"{work}/table").count() == 3
