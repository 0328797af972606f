import datetime as dt
import math

from pyspark.sql import functions as F

from loglens.sources import json_lines

ARRIVED = dt.datetime(2026, 3, 8, 14, 12, 6)

# Made-up delivered lines, several deliberately broken or wrongly typed.
LINES = [
    '{"log_id": 1, "timestamp": "2026-03-04T10:11:12", "service": "a", "level": "INFO", '
    '"message": "GET /x returned 200", "responseTime": 12.5, "statusCode": 200, "host": "10.0.0.1", '
    '"env": "prod"}',
    '  {"log_id": 2, "responseTime": "NaN", "statusCode": "500", "service": 12, "env": {"k": 1}}  ',
    '{"log_id": 3, "responseTime": "slow", "statusCode": 2.0, "region": "eu", "level": null}',
    '{"log_id": 4.5, "responseTime": "87.20"}',
    '{"log_id": 5, "timestamp": "2026-03-04T10:',
    "",
    "   ",
    "[1, 2]",
    '"just text"',
    '{"log_id": 6, "message": "caf\\u00e9 \\u2603"}',
    '{"log_id": 7, "responseTime": "Infinity", "statusCode": 99999999999}',
    '{"log_id": 8, "responseTime": 120000.0, "statusCode": 0}',
    '{"log_id": 1}{"log_id": 2}',
    '{"log_id": 1} x }',
    "{'log_id': 3}",
    '{"responseTime": NaN}',
    '{"log_id": 1},{"log_id": 2}',
]


def _parsed(spark):
    rows = [("f1", i + 1, ARRIVED, line) for i, line in enumerate(LINES)]
    df = spark.createDataFrame(rows, "file_name string, line_no long, arrived_at timestamp_ntz, line string")
    return json_lines.parse_lines(df)


def test_records_and_quarantine(spark):
    parsed = _parsed(spark)
    recs = {r.line_no: r for r in json_lines.records(parsed).collect()}
    assert sorted(recs) == [1, 2, 3, 4, 10, 11, 12]
    assert recs[11].responseTime is None and recs[11].statusCode is None
    assert recs[12].responseTime == 120000.0 and recs[12].statusCode == 0
    assert recs[1].responseTime == 12.5 and recs[1].statusCode == 200 and recs[1].env == "prod"
    assert math.isnan(recs[2].responseTime) and recs[2].statusCode is None
    assert recs[2].service == "12" and recs[2].env == '{"k": 1}'
    assert recs[3].responseTime is None and recs[3].statusCode is None and recs[3].log_id == 3
    assert recs[4].log_id is None and recs[4].responseTime is None
    assert recs[10].message == "café ☃"
    bad = sorted(r.line_no for r in json_lines.bad_lines(parsed).collect())
    assert bad == [5, 8, 9, 13, 14, 15, 16, 17]
    counts = json_lines.line_counts(parsed).first()
    assert tuple(counts) == (len(LINES), 7, 8)


def test_each_line_is_parsed_once(spark):
    plan = json_lines.records(_parsed(spark))._jdf.queryExecution().optimizedPlan().toString()
    # One parse, and the check of bare NaN values in the filter and the projection.
    assert plan.count("from_json(ArrayType(StructType") <= 3


def test_records_keep_declared_columns(spark):
    recs = json_lines.records(_parsed(spark))
    assert recs.columns == ["file_name", "line_no", "arrived_at", "log_id", "timestamp", "service",
                            "level", "message", "responseTime", "statusCode", "host", "env"]
    assert dict(recs.dtypes)["statusCode"] == "int"


def test_json_round_trip_keeps_values(spark, data_root, work):
    logs = spark.read.parquet(str(data_root / "odd" / "request_logs.parquet"))
    json_lines.write_json_files(logs, f"{work}/json", files=3)
    back = json_lines.read_json_files(spark, f"{work}/json")
    files = [p for p in (spark.sparkContext._jvm.java.io.File(f"{work}/json").list())
             if p.endswith(".json")]
    assert len(files) == 3
    def key(r):
        return tuple((v is None, repr(v)) for v in r)
    assert sorted(map(key, back.collect())) == sorted(map(key, logs.collect()))
    assert back.where(F.col("message").contains("\n")).count() == logs.where(
        F.col("message").contains("\n")).count()


def test_text_fields_keep_the_text_of_other_values(spark):
    # Made-up lines with values of unexpected types, escaped names and an imitated end marker.
    texts = [
        r'{"service": 1e3, "env": {"a": [1, "}"]}, "host": [1, "x]"], "level": true, "message": null, "x": {"env": 3}}',
        r'{"ser\u0076ice": 1.0, "env": "p\"q", "message": "say \"level\": 5", "service": -0.0}',
        '{"log_id":7},{"~end":1}] junk',
    ]
    rows = [("f", i, None, t) for i, t in enumerate(texts)]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, arrived_at timestamp_ntz, line string")
    first, second, third = json_lines.parse_lines(lines).orderBy("line_no").collect()
    assert (first.service, first.env, first.host) == ("1e3", '{"a": [1, "}"]}', '[1, "x]"]')
    assert (first.level, first.message) == ("true", None)
    assert (second.service, second.env, second.message) == ("-0.0", 'p"q', 'say "level": 5')
    assert third._kind == "bad"
