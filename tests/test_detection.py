import math

import pytest
from pyspark.sql import functions as F

from loglens.functions.time import event_time
from loglens.operators.detection import cut_into_pieces, score_series
from loglens.plans.logs import scored

SCHEMA = "service string, env string, log_id long, ts timestamp, responseTime double"


def _series(spark, values):
    rows = [("s", "e", i, None, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, SCHEMA).withColumn(
        "ts", F.timestamp_seconds(F.lit(1_700_000_000) + F.col("log_id"))
    )
    return df


def _last(spark, values, split):
    out = score_series(_series(spark, values), "ts", split=split, pieces=7)
    return out.orderBy(F.col("log_id").desc()).first()


ZSCORE_CASES = [
    ([100.0], 100.0, None, None, 0),
    ([100.0] * 5, 100.0, 0.0, None, 0),
    ([100.0, 200.0, None], 150.0, 70.710678, None, 0),
    ([100.0] * 9 + [1000.0], 190.0, 284.604989, 2.846050, 0),
    ([100.0] * 10 + [1000.0], 181.818182, 271.360210, 3.015113, 1),
    ([100.0] * 20 + [1000.0], 142.857143, 196.396101, 4.364358, 1),
    ([1000.0] * 20 + [100.0], 957.142857, 196.396101, -4.364358, 1),
    ([1000.0] + [100.0] * 20, 142.857143, 196.396101, -0.218218, 0),
    ([1000.0] + [100.0] * 21, 100.0, 0.0, None, 0),
]


def _close(a, b):
    if a is None or b is None:
        return a is b
    return math.isclose(a, b, abs_tol=1e-6)


@pytest.mark.parametrize("split", [False, True])
@pytest.mark.parametrize("values,mean,std,z,flag", ZSCORE_CASES)
def test_rolling_zscore(spark, split, values, mean, std, z, flag):
    row = _last(spark, values, split)
    assert _close(row.mean_rt, mean) and _close(row.std_rt, std) and _close(row.z_score, z)
    assert row.is_anomaly == flag


@pytest.mark.parametrize("split", [False, True])
def test_spikes(spark, split):
    values = [100.0, 150.0, 226.0, 0.0, 50.0, None, 80.0]
    out = score_series(_series(spark, values), "ts", split=split, pieces=4)
    rows = out.orderBy("log_id").collect()
    deltas = [None, 0.5, 0.506667, -1.0, None, None, None]
    assert all(_close(r.delta, d) for r, d in zip(rows, deltas))
    assert [r.is_spike for r in rows] == [0, 0, 1, 0, 0, 0, 0]
    assert [r.prev_rt for r in rows] == [None, 100.0, 150.0, 226.0, 0.0, 50.0, None]


def test_nan_is_read_as_null(spark):
    out = score_series(_series(spark, [100.0, float("nan"), 300.0]), "ts", split=False)
    rows = out.orderBy("log_id").collect()
    assert rows[1].z_score is None and rows[2].prev_rt is None and rows[1].mean_rt == 100.0


def test_unreachable_threshold_is_rejected(spark):
    with pytest.raises(ValueError):
        score_series(_series(spark, [1.0]), "ts", threshold=5.0)


def _scored_rows(df):
    cols = ["service", "env", "log_id", "mean_rt", "std_rt", "z_score", "is_anomaly",
            "prev_rt", "delta", "is_spike"]
    return sorted(
        (tuple(r[c] for c in cols) for r in df.select(*cols).collect()),
        key=lambda t: tuple((x is None, "" if x is None else str(x)) for x in t),
    )


def test_split_equals_plain_with_null_keys_times_and_copies(spark):
    # Made-up series with NULL keys, NULL times, repeated copies and a hot series.
    rows = []
    for i in range(400):
        key = ("hot", "prod") if i % 3 else (None, None if i % 2 else "dev")
        ts = None if i % 17 == 0 else 1_700_000_000 + (i * 7919) % 900
        rows.append((key[0], key[1], i, ts, float((i * 37) % 101) if i % 11 else None))
    rows += rows[:40]
    df = spark.createDataFrame(
        rows, "service string, env string, log_id long, t long, responseTime double"
    ).withColumn("ts", F.when(F.col("t").isNotNull(), F.timestamp_seconds("t")))
    plain = score_series(df, "ts", split=False)
    for pieces in (1, 5, 60):
        split = score_series(df, "ts", pieces=pieces)
        assert split.count() == plain.count()
        assert _scored_rows(split) == _scored_rows(plain)


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_split_equals_plain_on_landed_logs(spark, data_root, tables):
    logs = spark.read.parquet(str(data_root / tables / "request_logs.parquet"))
    src = logs.withColumn("_t", event_time(F.col("timestamp")))
    plain = score_series(src, "_t", split=False)
    expected = _scored_rows(plain)
    assert _scored_rows(score_series(src, "_t")) == expected
    assert _scored_rows(score_series(src, "_t", pieces=50)) == expected


@pytest.mark.parametrize(
    "seconds",
    [
        "case id when 5 then 0 when 6 then 9000000000 else 1700000000 + id * 30 end",
        "1700000000 + if(id < 12000, 0, id)",
        "if(id < 12000, null, 1700000000 + id)",
    ],
    ids=["wrong clocks", "equal times", "no times"],
)
def test_odd_times_do_not_crowd_a_piece(spark, seconds):
    # Made-up latencies of one series.
    rows = spark.range(20_000).selectExpr(
        "'s' as service", "'e' as env", "id as log_id", "double(id * 37 % 101) as responseTime",
        f"timestamp_seconds({seconds}) as ts",
    )
    pieces = cut_into_pieces(rows, [F.col("ts").asc_nulls_first(), F.col("log_id")], 20)
    assert pieces.groupBy("_piece").count().agg(F.max("count")).first()[0] < 2 * 1000
    split = score_series(rows, "ts", pieces=20)
    assert _scored_rows(split) == _scored_rows(score_series(rows, "ts", split=False))


def test_scored_plan_has_no_python(spark, data_root):
    logs = spark.read.parquet(str(data_root / "sf0.001" / "request_logs.parquet"))
    plan = scored(logs)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_slots_equal_plain_and_shuffle_whole_rows_once(spark, data_root, tables):
    logs = spark.read.parquet(str(data_root / tables / "request_logs.parquet")).dropDuplicates(["log_id"])
    src = logs.withColumn("_t", event_time(F.col("timestamp"))).withColumn("hour", F.date_trunc("hour", "_t"))
    split = score_series(src, "_t", slot="hour")
    assert _scored_rows(split) == _scored_rows(score_series(src, "_t", split=False))
    # Neither stored on the way nor shuffled again for the windows within an hour.
    plan = score_series(src.where("_t > '2000-01-01'"), "_t", slot="hour")._jdf.queryExecution().executedPlan().toString()
    assert "series-pieces" not in plan
    assert "hashpartitioning(service" in plan and "_piece" not in "".join(
        line for line in plan.splitlines() if "hashpartitioning" in line
    )
