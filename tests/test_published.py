import pytest
from pyspark.sql import functions as F

from loglens.operators import metrics, reports
from loglens.plans import publish
from loglens.sources.published import MissingInputError


def _metrics(spark):
    df = spark.createDataFrame(
        [("a", "prod", "ERROR", 1.0, 1), ("a", "", "INFO", 2.0, 2), ("a", None, "INFO", 3.0, 3),
         ("PROD", "prod", "INFO", 4.0, 4), ("b", "PROD", "INFO", 5.0, 5)],
        "service string, env string, level string, responseTime double, log_id long",
    )
    return metrics.service_metrics(df)


def test_publish_round_trip_and_empty_keys(spark, work):
    path = f"{work}/metrics"
    publish.publish_metrics(_metrics(spark), path)
    back = publish.read_published_metrics(spark, path)
    assert back.columns == ["service", "env", "totalLogs", "avgResponseTime", "errorCount", "errorRate"]
    rows = sorted(((r.env or ""), r.totalLogs) for r in back.collect() if r.service == "a")
    assert rows == [("", 1), ("", 1), ("prod", 1)]
    assert sum(1 for r in back.collect() if r.service == "a" and r.env is None) == 2


def test_empty_publication_reads_back_empty(spark, work):
    path = f"{work}/empty"
    publish.publish_metrics(_metrics(spark).limit(0), path)
    back = publish.read_published_metrics(spark, path)
    assert back.count() == 0 and len(back.columns) == 6


def test_missing_tree_is_an_error(spark, work):
    with pytest.raises(MissingInputError):
        publish.read_published_metrics(spark, f"{work}/nothing-here")


def test_slice_reads_only_its_folders(spark, work):
    path = f"{work}/metrics"
    publish.publish_metrics(_metrics(spark), path)
    sliced = reports.slice_rows(publish.read_published_metrics(spark, path), "b", "PROD")
    plan = sliced._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(service" in plan and "(service#" in plan
    assert [(r.service, r.env) for r in sliced.collect()] == [("b", "PROD")]
    assert reports.slice_rows(publish.read_published_metrics(spark, path), "b", "prod").count() == 0


def test_dimension_values_by_bytes(spark, work):
    path = f"{work}/metrics"
    publish.publish_metrics(_metrics(spark), path)
    dims = reports.dimension_values(publish.read_published_metrics(spark, path))
    got = sorted((r.dimension, r.position, r.value) for r in dims.collect())
    assert got == [("env", 1, "PROD"), ("env", 2, "prod"),
                   ("service", 1, "PROD"), ("service", 2, "a"), ("service", 3, "b")]


def test_kpis_of_empty_slice(spark, work):
    path = f"{work}/metrics"
    publish.publish_metrics(_metrics(spark), path)
    empty = reports.slice_rows(publish.read_published_metrics(spark, path), "zzz", "prod")
    assert tuple(reports.slice_kpis(empty).first()) == (0, None, None)


def test_log_analysis_commits_a_whole_run(spark, data_root, work):
    logs = spark.read.parquet(str(data_root / "sf0.001" / "request_logs.parquet"))
    run = publish.run_log_analysis(spark, logs, work)
    assert publish.committed_table(spark, work, "metrics").endswith(f"{run}/metrics")
    published = publish.read_published_metrics(
        spark, publish.committed_table(spark, work, "published/metrics"))
    assert published.agg(F.sum("totalLogs")).first()[0] == logs.count()


def test_log_analysis_record_counts_match_the_query(spark, data_root, work):
    from loglens.operators import cleaning

    logs = spark.read.parquet(str(data_root / "odd" / "request_logs.parquet"))
    publish.run_log_analysis(spark, logs, work)
    stored = spark.read.parquet(publish.committed_table(spark, work, "record_counts")).first()
    assert tuple(stored) == tuple(cleaning.record_counts(logs).first())


def test_publication_replaces_old_partitions_in_any_session(spark, work):
    from loglens.sources.published import write_partitioned

    rows = lambda *names: spark.createDataFrame([(n, "prod", 1) for n in names], "service string, env string, n int")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        write_partitioned(rows("a", "b"), f"{work}/tree")
        write_partitioned(rows("b"), f"{work}/tree")
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert [r.service for r in spark.read.parquet(f"{work}/tree").collect()] == ["b"]
