import datetime as dt
import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from loglens.streaming import jobs


def _line(log_id, ts, service="svc", env="prod", level="INFO", rt=100.0):
    return (
        f'{{"log_id": {log_id}, "timestamp": "{ts}", "service": "{service}", "level": "{level}", '
        f'"message": "GET /x returned 200", "responseTime": {rt}, "statusCode": 200, '
        f'"host": "10.0.0.1", "env": "{env}"}}'
    )


def _deliveries():
    """Made-up delivered files: repeats across files, broken and blank lines, late records."""
    base = dt.datetime(2026, 3, 4, 10, 0, 0)
    files = []
    for f in range(5):
        arrived = base + dt.timedelta(hours=f)
        lines = []
        for i in range(30):
            log_id = f * 20 + i
            ts = (base + dt.timedelta(minutes=f * 60 + i - (90 if i % 7 == 0 else 0))).isoformat()
            lines.append(_line(log_id, ts, level="ERROR" if i % 5 == 0 else "INFO",
                               rt=float(100 + (i * 13) % 50 + (400 if i == 17 else 0))))
        lines += ['{"log_id": 999, "timestamp": "2026-03-0', "", "  "]
        files.append((f"landing/c/batch-{f:03d}.jsonl", arrived, lines))
    return files


def _stage(landing: Path, files, first, last):
    landing.mkdir(parents=True, exist_ok=True)
    for n, (name, arrived, lines) in enumerate(files):
        if not first <= n <= last:
            continue
        table = pa.table(
            {
                "file_name": [name] * len(lines),
                "line_no": pa.array(range(1, len(lines) + 1), pa.int64()),
                "arrived_at": pa.array([arrived] * len(lines), pa.timestamp("us")),
                "line": lines,
            }
        )
        path = landing / f"delivery-{n:04d}.parquet"
        pq.write_table(table, path)
        os.utime(path, (1_700_000_000 + n, 1_700_000_000 + n))


def _rows(df):
    return sorted(tuple((v is None, repr(v)) for v in r) for r in df.collect())


@pytest.mark.parametrize(
    "start,read",
    [
        (lambda s, land, out, ck: jobs.start_ingest(s, land, f"{out}/landed", f"{out}/q", ck),
         lambda s, out: jobs.read_landed(s, f"{out}/landed")),
        (lambda s, land, out, ck: jobs.start_quarantine(s, land, f"{out}/q", ck),
         lambda s, out: jobs.read_stream_output(s, f"{out}/q")),
        (lambda s, land, out, ck: jobs.start_service_metrics(s, land, f"{out}/m", ck),
         lambda s, out: s.read.parquet(f"{out}/m")),
        (lambda s, land, out, ck: jobs.start_windowed_error_rate(s, land, f"{out}/w", ck),
         lambda s, out: jobs.read_windowed_error_rate(s, f"{out}/w")),
        (lambda s, land, out, ck: jobs.start_late_record_report(s, land, f"{out}/r", ck),
         lambda s, out: jobs.read_late_record_report(s, f"{out}/r")),
    ],
    ids=["ingest", "quarantine", "metrics", "windows", "late_report"],
)
def test_restart_gives_the_same_result(spark, tmp_path, start, read):
    files = _deliveries()
    once = tmp_path / "once"
    _stage(once / "landing", files, 0, len(files) - 1)
    start(spark, str(once / "landing"), str(once), str(once / "ck")).awaitTermination()
    expected = _rows(read(spark, str(once)))

    steps = tmp_path / "steps"
    for last in (1, 2, len(files) - 1):
        _stage(steps / "landing", files, 0, last)
        start(spark, str(steps / "landing"), str(steps), str(steps / "ck")).awaitTermination()
    assert _rows(read(spark, str(steps))) == expected
    assert expected


def test_ingest_lands_each_id_once_from_its_first_file(spark, tmp_path):
    files = _deliveries()
    _stage(tmp_path / "landing", files, 0, len(files) - 1)
    jobs.start_ingest(spark, str(tmp_path / "landing"), str(tmp_path / "landed"),
                      str(tmp_path / "q"), str(tmp_path / "ck")).awaitTermination()
    landed = jobs.read_landed(spark, str(tmp_path / "landed")).collect()
    ids = [r.log_id for r in landed]
    assert len(ids) == len(set(ids)) == 110
    assert {r.file_name for r in landed if r.log_id == 45} == {"landing/c/batch-001.jsonl"}
    assert {r.line_no for r in landed if r.log_id == 45} == {26}


def test_late_report_counts(spark, tmp_path):
    files = _deliveries()
    _stage(tmp_path / "landing", files, 0, len(files) - 1)
    jobs.start_late_record_report(spark, str(tmp_path / "landing"), str(tmp_path / "r"),
                                  str(tmp_path / "ck")).awaitTermination()
    rows = {r.file_name: r for r in jobs.read_late_record_report(spark, str(tmp_path / "r")).collect()}
    first = rows["landing/c/batch-000.jsonl"]
    assert (first.records, first.no_time, first.bad_lines) == (30, 0, 1)
    assert first.late == sum(1 for i in range(30) if i % 7 == 0)


def test_scoring_stream_flags_the_outlier(spark, tmp_path):
    files = _deliveries()
    _stage(tmp_path / "landing", files, 0, len(files) - 1)
    jobs.start_scoring(spark, str(tmp_path / "landing"), str(tmp_path / "s"),
                       str(tmp_path / "ck")).awaitTermination()
    scored = jobs.read_scores(spark, str(tmp_path / "s"))
    assert scored.count() == 150
    assert scored.where("is_anomaly = 1").count() >= 1
    assert scored.where("is_spike = 1 and responseTime > 400").count() >= 1


def test_throughput_stream_emits_closed_minutes(spark, tmp_path):
    files = _deliveries()
    _stage(tmp_path / "landing", files, 0, len(files) - 1)
    jobs.start_throughput(spark, str(tmp_path / "landing"), str(tmp_path / "t"),
                          str(tmp_path / "ck")).awaitTermination()
    out = jobs.read_stream_output(spark, str(tmp_path / "t"))
    assert out.columns == ["service", "env", "minute", "requests"]
    assert out.count() > 0


def _in_order_deliveries():
    """Made-up deliveries whose records arrive in event-time order within each series."""
    base = dt.datetime(2026, 3, 4, 10, 0, 0)
    files = []
    for f in range(4):
        lines = []
        for i in range(40):
            n = f * 40 + i
            ts = (base + dt.timedelta(seconds=30 * n)).isoformat()
            service = "hot" if n % 3 else "cold"
            rt = "NaN" if n % 29 == 0 else float(100 + (n * 17) % 40 + (900 if n % 23 == 0 else 0))
            rt_text = '"NaN"' if rt == "NaN" else rt
            lines.append(_line(n, ts, service=service).replace('"responseTime": 100.0',
                                                                f'"responseTime": {rt_text}'))
        files.append((f"landing/c/ordered-{f:03d}.jsonl", base + dt.timedelta(hours=f + 1), lines))
    return files


def test_streaming_scores_equal_batch_scores_for_ordered_input(spark, tmp_path):
    from pyspark.sql import functions as F

    from loglens.functions.time import event_time
    from loglens.operators.detection import score_series
    from loglens.sources import json_lines

    files = _in_order_deliveries()
    _stage(tmp_path / "landing", files, 0, len(files) - 1)
    jobs.start_scoring(spark, str(tmp_path / "landing"), str(tmp_path / "s"),
                       str(tmp_path / "ck")).awaitTermination()
    streamed = jobs.read_scores(spark, str(tmp_path / "s"))
    lines = spark.read.parquet(str(tmp_path / "landing"))
    records = json_lines.records(json_lines.parse_lines(lines)).withColumn(
        "responseTime", F.when(~F.isnan("responseTime"), F.col("responseTime"))
    ).withColumn("_t", event_time(F.col("timestamp")))
    batch = score_series(records, "_t", split=False)
    cols = ["log_id", "mean_rt", "std_rt", "z_score", "is_anomaly", "prev_rt", "delta", "is_spike"]

    def rows(df):
        out = {}
        for r in df.select(*cols).collect():
            out[r.log_id] = tuple(None if v is None else round(float(v), 6) for v in r[1:])
        return out

    got, want = rows(streamed), rows(batch)
    assert got == want and len(got) == 160


def test_watermarked_minutes_equal_batch_counts(spark, tmp_path):
    from pyspark.sql import functions as F

    from loglens.functions.time import event_time
    from loglens.sources import json_lines

    files = _in_order_deliveries()
    _stage(tmp_path / "landing", files, 0, len(files) - 1)
    jobs.start_throughput(spark, str(tmp_path / "landing"), str(tmp_path / "t"),
                          str(tmp_path / "ck"), lateness="1 minute").awaitTermination()
    emitted = {(r.service, r.minute): r.requests
               for r in jobs.read_stream_output(spark, str(tmp_path / "t")).collect()}
    records = json_lines.records(json_lines.parse_lines(spark.read.parquet(str(tmp_path / "landing"))))
    counts = records.groupBy("service", F.date_trunc("minute", event_time(F.col("timestamp"))).alias("m")).count()
    batch = {(r.service, r.m): r["count"] for r in counts.collect()}
    assert emitted and all(batch[k] == v for k, v in emitted.items())


def test_scores_continue_after_a_stop_and_keep_late_records_in_arrival_order(spark, tmp_path):
    """Made-up latencies: the second delivery holds an event older than everything in the first."""
    base = dt.datetime(2026, 3, 4, 10, 0, 0)

    def delivery(number, minutes):
        lines = [
            _line(100 * number + i, (base + dt.timedelta(minutes=m)).isoformat()).replace("100.0", str(float(rt)))
            for i, (m, rt) in enumerate(minutes)
        ]
        return f"landing/c/late-{number}.jsonl", base + dt.timedelta(hours=number), lines

    files = [delivery(1, [(10, 100), (11, 200)]), delivery(2, [(12, 300), (1, 50)]), delivery(3, [(13, 30)])]
    for number in range(3):
        _stage(tmp_path / "landing", files, number, number)
        jobs.start_scoring(spark, str(tmp_path / "landing"), str(tmp_path / "s"), str(tmp_path / "ck"),
                           lookback=2, threshold=1.0).awaitTermination()
    rows = jobs.read_scores(spark, str(tmp_path / "s")).collect()
    found = {r.log_id: (r.responseTime, r.prev_rt, round(r.mean_rt, 3)) for r in rows}
    assert found == {
        100: (100, None, 100), 101: (200, 100, 150), 201: (50, 200, 116.667), 200: (300, 50, 183.333), 300: (30, 300, 126.667)
    }


def _batches(checkpoint: Path) -> int:
    """Micro-batches that a stream has finished."""
    return sum(p.name.isdigit() for p in (checkpoint / "commits").iterdir())


@pytest.mark.parametrize(
    "start,read",
    [
        (lambda s, land, out, ck, n: jobs.start_ingest(s, land, f"{out}/landed", f"{out}/q", ck, n),
         lambda s, out: jobs.read_landed(s, f"{out}/landed")),
        (lambda s, land, out, ck, n: jobs.start_windowed_error_rate(s, land, f"{out}/w", ck, files_per_trigger=n),
         lambda s, out: jobs.read_windowed_error_rate(s, f"{out}/w")),
        (lambda s, land, out, ck, n: jobs.start_service_metrics(s, land, f"{out}/m", ck, n),
         lambda s, out: s.read.parquet(f"{out}/m")),
        (lambda s, land, out, ck, n: jobs.start_late_record_report(s, land, f"{out}/r", ck, files_per_trigger=n),
         lambda s, out: jobs.read_late_record_report(s, f"{out}/r")),
    ],
    ids=["ingest", "windows", "metrics", "late_report"],
)
def test_a_backlog_of_small_files_is_read_at_once(spark, tmp_path, start, read):
    found = []
    for files_per_trigger, batches in ((None, 1), (2, 3)):
        work = tmp_path / str(files_per_trigger)
        _stage(work / "landing", _deliveries(), 0, 4)
        start(spark, str(work / "landing"), str(work), str(work / "ck"), files_per_trigger).awaitTermination()
        assert _batches(work / "ck") == batches
        found.append(_rows(read(spark, str(work))))
    assert found[0] and found[0] == found[1]


def test_late_records_are_dropped_within_one_trigger(spark, tmp_path):
    """Made-up records: the first minute gets one more in the second file, and another, too late, in the third."""
    base = dt.datetime(2026, 3, 4, 10, 0, 0)
    files = []
    for n, minutes in enumerate([(0, 30), (0, 60), (0, 90)]):
        lines = [_line(10 * n + m, (base + dt.timedelta(minutes=m)).isoformat()) for m in minutes]
        files.append((f"landing/c/minute-{n}.jsonl", base + dt.timedelta(hours=n + 2), lines))
    _stage(tmp_path / "landing", files, 0, 2)
    jobs.start_throughput(spark, str(tmp_path / "landing"), str(tmp_path / "t"), str(tmp_path / "ck")).awaitTermination()
    assert _batches(tmp_path / "ck") == 1
    rows = jobs.read_stream_output(spark, str(tmp_path / "t")).collect()
    assert {((r.minute - base).seconds // 60, r.requests) for r in rows} == {(0, 2), (30, 1), (60, 1)}


def test_open_minutes_are_kept_between_triggers(spark, tmp_path):
    _stage(tmp_path / "landing", _in_order_deliveries(), 0, 3)
    found = []
    for steps in (1, 4):
        out = tmp_path / str(steps)
        jobs.start_throughput(spark, str(tmp_path / "landing"), str(out / "t"), str(out / "ck"),
                              steps_per_trigger=steps).awaitTermination()
        assert _batches(out / "ck") == 4 // steps
        found.append(_rows(jobs.read_stream_output(spark, str(out / "t"))))
    assert found[0] and found[0] == found[1]


def _scores_by_trigger_size(spark, tmp_path, columns):
    """Scores of the same files read one or five steps at a time."""
    _stage(tmp_path / "landing", _deliveries(), 0, 4)
    found = []
    for steps in (1, 5):
        out = tmp_path / str(steps)
        jobs.start_scoring(spark, str(tmp_path / "landing"), str(out / "s"), str(out / "ck"),
                           steps_per_trigger=steps).awaitTermination()
        assert _batches(out / "ck") == 5 // steps
        # Repeated records of one id differ in latency, so rows are compared whole.
        found.append(_rows(jobs.read_scores(spark, str(out / "s")).select("log_id", "responseTime", *columns)))
    return found


def test_spikes_do_not_depend_on_the_size_of_triggers(spark, tmp_path):
    one, five = _scores_by_trigger_size(spark, tmp_path, ["prev_rt", "delta", "is_spike"])
    assert len(one) == 150 and one == five


def test_z_scores_do_not_depend_on_the_size_of_triggers(spark, tmp_path):
    one, five = _scores_by_trigger_size(spark, tmp_path, ["mean_rt", "std_rt", "z_score", "is_anomaly"])
    assert len(one) == 150 and one == five
