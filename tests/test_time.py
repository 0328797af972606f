import pytest
from pyspark.sql import functions as F

from loglens.functions.time import event_date, event_hour, event_time

CASES = [
    ("2026-03-04T10:11:12.345678", 1772619072345678),
    ("2026-03-04 10:11:12", 1772619072000000),
    ("2026-03-04T10:11:12.345Z", 1772619072345000),
    ("2026-03-04T10:11:12+02:00", 1772611872000000),
    ("2026-03-04T10:11:12-05:30", 1772638872000000),
    ("2026-03-04T10:11:12.5", 1772619072500000),
    ("2026-03-04", 1772582400000000),
    (" 2026-03-04T10:11:12\t", 1772619072000000),
    ("2026-03-04+02:00", 1772575200000000),
    ("2026-02-30", None),
    ("2026-02-30T01:00:00", None),
    ("2026-03-04T24:00:00", None),
    ("not-a-time", None),
    ("", None),
    ("N/A", None),
    ("1772619072", None),
    ("03/04/2026 10:11:12", None),
    ("2026-03-04T10:11:12.1234567", None),
    ("2026-3-4", None),
    ("2026-03-04T10:11", None),
    (None, None),
]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
@pytest.mark.parametrize("ansi", ["true", "false"])
def test_event_time_accepts_only_the_layout(spark, zone, ansi):
    spark.conf.set("spark.sql.session.timeZone", zone)
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = spark.createDataFrame([(c,) for c, _ in CASES], "s string")
        got = df.select(F.unix_micros(event_time(F.col("s"))).alias("us")).collect()
        assert [r.us for r in got] == [us for _, us in CASES]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        spark.conf.set("spark.sql.ansi.enabled", "true")


def test_date_and_hour_are_utc(spark):
    df = spark.createDataFrame([("2025-10-16T23:37:36.312337",), ("2024-01-01T01:02:03+02:00",)], "s string")
    ts = event_time(F.col("s"))
    rows = df.select(event_date(ts).alias("d"), event_hour(ts).alias("h")).collect()
    assert [(r.d, r.h) for r in rows] == [("2025-10-16", 23), ("2023-12-31", 23)]
