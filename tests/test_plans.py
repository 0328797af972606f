"""Physical-plan properties: broadcasts, pruning, no Python evaluation."""

from pyspark.sql import Observation

from loglens.operators import enrichment, metrics
from loglens.plans import batch


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_six_code_labels_are_broadcast(spark, data_root):
    plan = _plan(batch.label_status(spark, str(data_root / "sf0.001")))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert "PushedFilters: [In(statusCode, [200,400,401,403,404,500]" in plan


def test_catalog_is_broadcast_after_size_check(spark, data_root):
    folder = str(data_root / "sf0.001")
    plan = _plan(batch.label_status_catalog(spark, folder))
    assert "BroadcastHashJoin" in plan
    small = spark.read.parquet(f"{folder}/status_codes.parquet")
    assert "broadcast" not in str(enrichment.bounded_broadcast(small, max_rows=3)._jdf.queryExecution().logical()).lower()


def test_metrics_scan_reads_only_needed_columns(spark, data_root):
    logs = spark.read.parquet(str(data_root / "sf0.001" / "request_logs.parquet"))
    plan = _plan(metrics.service_metrics(logs))
    schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "message" not in schema and "host" not in schema and "responseTime" in schema
    assert "HashAggregate" in plan and "partial" in plan.lower() or plan.count("HashAggregate") >= 2


def test_batch_plans_stay_in_the_jvm(spark, data_root):
    folder = str(data_root / "sf0.001")
    for runner in (batch.clean_logs_job, batch.record_counts, batch.latency_flags,
                   batch.unknown_status_codes, batch.metrics_all_grains):
        plan = _plan(runner(spark, folder))
        assert "Python" not in plan and "ArrowEval" not in plan


def test_cleaning_hands_its_row_count_to_the_caller(spark, data_root):
    kept = Observation()
    rows = batch.clean_logs_job(spark, str(data_root / "odd"), kept).collect()
    assert kept.get["rows_cleaned"] == len(rows) > 0
