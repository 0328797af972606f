from collections import Counter

from pyspark.sql import functions as F

from loglens.operators import metrics

SCHEMA = "service string, env string, level string, responseTime double, log_id long"


def _rows(df, keys):
    return {tuple(r[k] for k in keys): r for r in df.collect()}


def test_metric_definitions_on_edge_groups(spark):
    df = spark.createDataFrame(
        [
            ("b", None, "ERROR", None, 1),
            ("a", "prod", "ERROR", 100.0, 2),
            ("a", "prod", "INFO", 200.0, 3),
            ("a", "prod", "error", None, 4),
            ("a", "dev", None, 0.125, 5),
            ("c", "prod", "INFO", float("nan"), 6),
            ("c", "prod", "INFO", 3.0, 7),
        ],
        SCHEMA,
    )
    got = _rows(metrics.service_metrics(df), ["service", "env"])
    assert tuple(got[("b", None)])[2:] == (1, None, 1, 100.0)
    assert tuple(got[("a", "prod")])[2:] == (3, 150.0, 1, 33.33)
    assert tuple(got[("a", "dev")])[2:] == (1, 0.13, 0, 0.0)
    assert tuple(got[("c", "prod")])[2:] == (2, 3.0, 0, 0.0)


def test_mean_is_exact_before_rounding(spark):
    df = spark.createDataFrame([("s", "e", "INFO", 12.59, 1), ("s", "e", "INFO", 12.60, 2)], SCHEMA)
    assert metrics.service_metrics(df).first()["avgResponseTime"] == 12.6


def test_error_rate_half_up_on_shortest_form(spark):
    df = spark.createDataFrame(
        [("s", "e", "ERROR" if i < 1 else "INFO", 1.0, i) for i in range(8)], SCHEMA
    )
    assert metrics.service_metrics(df).first()["errorRate"] == 12.5


def test_all_grains_match_separate_groupings(spark, data_root):
    logs = spark.read.parquet(str(data_root / "odd" / "request_logs.parquet"))
    grains = metrics.metrics_all_grains(logs)
    cols = ["totalLogs", "avgResponseTime", "errorCount", "errorRate"]
    for grain, keys in [("service_env", ["service", "env"]), ("service", ["service"]),
                        ("env", ["env"])]:
        part = grains.where(F.col("grain") == grain)
        expect = metrics.service_metrics(logs, keys)
        got = {tuple(r[k] for k in keys): tuple(r[c] for c in cols) for r in part.collect()}
        want = {tuple(r[k] for k in keys): tuple(r[c] for c in cols) for r in expect.collect()}
        assert got == want
    overall = grains.where(F.col("grain") == "all").collect()
    assert len(overall) == 1 and overall[0]["totalLogs"] == logs.count()


def test_request_counts_are_counted_before_the_shuffle(spark, data_root):
    logs = spark.read.parquet(str(data_root / "odd" / "request_logs.parquet"))
    counts = metrics.request_counts(logs)
    assert {r["service"]: r["requests"] for r in counts.collect()} == Counter(r.service for r in logs.select("service").collect())
    assert counts.columns == ["service", "requests"]
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert "partial_count" in plan[plan.rindex("Exchange"):]


def test_compact_metrics_equal_plain_metrics(spark, data_root):
    logs = spark.read.parquet(str(data_root / "odd" / "request_logs.parquet"))
    cols = ["service", "env", "totalLogs", "avgResponseTime", "errorRate"]
    compact = {tuple(r) for r in metrics.service_metrics_compact(logs).select(*cols).collect()}
    plain = {tuple(r) for r in metrics.service_metrics(logs).select(*cols).collect()}
    assert compact == plain


def test_huge_and_infinite_latencies_stay_in_the_mean(spark):
    rows = [("a", 1e30), ("a", 10.0), ("b", float("inf")), ("b", 10.0), ("c", 12.59), ("c", 12.6), ("d", None), ("d", float("nan"))]
    logs = spark.createDataFrame([(s, "prod", "INFO", v) for s, v in rows], "service string, env string, level string, responseTime double")
    want = {"a": 5e29, "b": float("inf"), "c": 12.6, "d": None}
    for found in (metrics.service_metrics(logs), metrics.service_metrics_compact(logs)):
        assert {r.service: r.avgResponseTime for r in found.collect()} == want
