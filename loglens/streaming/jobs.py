"""Streaming jobs: landing records once, quarantine, running metrics, windowed
error rates, watermarked throughput, per-file lateness and per-series scoring.

Each ``start_*`` function starts a query and returns its ``StreamingQuery``;
``available_now=True`` (the default) processes every file present and stops.
Sinks are exactly-once: either Spark's Parquet file sink, whose commit log
ignores files of unfinished batches, or a ``foreachBatch`` writer that
overwrites a folder named after the batch id, so a replayed batch replaces its
own earlier output.

A micro-batch has a fixed cost, so a backlog of small files is read many files at
a time: up to ``BYTES_PER_TRIGGER``, unless ``files_per_trigger`` sets a number of
files.  Where results depend on the order of arrival (throughput, scoring), files
count as arriving in steps of ``files_per_step``, and a trigger reads up to
``steps_per_trigger`` whole steps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from loglens.functions.numeric import exact, latency, merged_mean2, pct
from loglens.functions.time import event_time
from loglens.operators import dedup
from loglens.operators.detection import DEFAULT_LOOKBACK, DEFAULT_THRESHOLD, SPIKE_RATIO, score_series
from loglens.operators.enrichment import bounded_broadcast
from loglens.operators.metrics import is_error
from loglens.operators.ordered import join_nullable
from loglens.schemas import LINE_SCHEMA, RECORD_FIELDS
from loglens.session import cut_lineage, use_utc
from loglens.sources import json_lines
from loglens.sources.published import path_exists


BYTES_PER_TRIGGER = 64 * 1024 * 1024
STEPS_PER_TRIGGER = 100


def line_stream(spark: SparkSession, landing: str, files_per_trigger: int | None = None) -> DataFrame:
    """The landing folder as a stream of delivered lines, oldest file first."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if files_per_trigger is None:
        return reader.option("maxBytesPerTrigger", BYTES_PER_TRIGGER).parquet(landing)
    return reader.option("maxFilesPerTrigger", files_per_trigger).parquet(landing)


def _records_in_steps(batch: DataFrame, files_per_step: int) -> DataFrame:
    """A micro-batch's records with the ``step`` (from 0) in which their file arrived."""
    files = batch.groupBy("file_name").agg(F.min("arrived_at").alias("_arrived"))
    place = F.row_number().over(Window.orderBy("_arrived", "file_name")) - 1
    steps = files.select("file_name", F.floor(place / files_per_step).cast("int").alias("step"))
    records = json_lines.records(json_lines.parse_lines(batch))
    return join_nullable(records, F.broadcast(steps), ["file_name"])


def _with_event_time(records: DataFrame) -> DataFrame:
    """The records that have an event time, with it in ``_t``."""
    # Exploding the one result keeps filters and windows from repeating the parse.
    once = F.explode(F.array(event_time(F.col("timestamp"))))
    return records.withColumn("_t", once).where(F.col("_t").isNotNull())


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _batch_folder(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id}"


# ---------------------------------------------------------------- landing records once

LANDED_STREAM_COLUMNS = [*RECORD_FIELDS, "file_name", "line_no", "arrived_at"]
LANDED_STREAM_SCHEMA = T.StructType(
    [T.StructField(f.name, f.dataType) for f in json_lines.RECORD_SCHEMA.fields]
    + [LINE_SCHEMA[c] for c in ("file_name", "line_no", "arrived_at")]
    + [T.StructField("batch_id", T.LongType())]
)


def start_ingest(
    spark: SparkSession,
    landing: str,
    landed: str,
    quarantine: str,
    checkpoint: str,
    files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Land each non-NULL log_id once, as its first record by arrival, file and line.

    Each micro-batch keeps the first record per id within the batch and drops
    ids landed by earlier batches; the result goes to ``batch_id=<n>`` so a
    replayed batch rewrites only itself.  Bad lines go to ``quarantine``.
    """
    use_utc(spark)

    def land(batch: DataFrame, batch_id: int) -> None:
        parsed = json_lines.parse_lines(batch).persist()
        try:
            firsts = dedup.first_delivery(json_lines.records(parsed)).persist()
            first = firsts
            bounds = first.agg(F.min("log_id"), F.max("log_id")).first()
            if path_exists(spark, landed) and bounds[0] is not None:
                # Only ids inside this batch's range can match; the range filter
                # reaches the Parquet reader, whose row-group statistics skip
                # the rest of the (log_id-sorted) earlier batches.
                earlier = (
                    spark.read.schema(LANDED_STREAM_SCHEMA).parquet(landed)
                    .where(F.col("batch_id") < batch_id)
                    .where(F.col("log_id").between(bounds[0], bounds[1]))
                    .select("log_id")
                )
                first = first.join(earlier, "log_id", "left_anti")
            first.select(*LANDED_STREAM_COLUMNS).sortWithinPartitions("log_id").write.mode(
                "overwrite"
            ).parquet(_batch_folder(landed, batch_id))
            json_lines.bad_lines(parsed).write.mode("overwrite").parquet(
                _batch_folder(quarantine, batch_id)
            )
            firsts.unpersist()
        finally:
            parsed.unpersist()

    stream = line_stream(spark, landing, files_per_trigger)
    return _start(stream.writeStream.foreachBatch(land), checkpoint, available_now)


def read_landed(spark: SparkSession, landed: str) -> DataFrame:
    return spark.read.schema(LANDED_STREAM_SCHEMA).parquet(landed).select(*LANDED_STREAM_COLUMNS)


# ---------------------------------------------------------------- quarantine


def start_quarantine(
    spark: SparkSession,
    landing: str,
    quarantine: str,
    checkpoint: str,
    files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Append every non-blank line that is not one JSON object to ``quarantine``."""
    bad = json_lines.bad_lines(
        json_lines.parse_lines(line_stream(spark, landing, files_per_trigger))
    )
    writer = bad.writeStream.format("parquet").outputMode("append").option("path", quarantine)
    return _start(writer, checkpoint, available_now)


# ---------------------------------------------------------------- running metrics


def start_service_metrics(
    spark: SparkSession,
    landing: str,
    result: str,
    checkpoint: str,
    files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep per-(service, env) metrics current in ``result`` as files arrive.

    The aggregation state holds, per series, the row count, the latency sums
    and counts and the error count; every trigger rewrites the small result
    table from that state.
    """
    use_utc(spark)
    records = json_lines.records(json_lines.parse_lines(line_stream(spark, landing,
                                                                     files_per_trigger)))
    rt = latency(F.col("responseTime"))
    state = records.groupBy("service", "env").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(exact(rt)).alias("rt_exact"),
        F.count(exact(rt)).alias("rt_exact_n"),
        F.sum(rt).alias("rt_sum"),
        F.count(rt).alias("rt_n"),
        F.count_if(is_error(F.col("level"))).alias("errors"),
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.select(
            "service",
            "env",
            F.col("rows").alias("totalLogs"),
            merged_mean2(F.col("rt_exact"), F.col("rt_exact_n"), F.col("rt_sum"), F.col("rt_n")).alias(
                "avgResponseTime"
            ),
            F.col("errors").alias("errorCount"),
            pct(F.col("errors"), F.col("rows")).alias("errorRate"),
        ).write.mode("overwrite").parquet(result)

    writer = state.writeStream.outputMode("complete").foreachBatch(publish)
    return _start(writer, checkpoint, available_now)


# ---------------------------------------------------------------- windowed error rate

WINDOW_RESULT_SCHEMA = T.StructType(
    [
        T.StructField("service", T.StringType()),
        T.StructField("env", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("total", T.LongType()),
        T.StructField("errors", T.LongType()),
        T.StructField("error_rate", T.DoubleType()),
        T.StructField("window_date", T.StringType()),
    ]
)


def upsert_partitions(
    spark: SparkSession,
    updates: DataFrame,
    path: str,
    keys: list[str],
    partition_col: str,
    schema: T.StructType,
) -> None:
    """Replace rows of ``path`` that share ``keys`` with ``updates``; add the rest.

    Only partitions present in ``updates`` are read and rewritten.  The new
    partition contents are checkpointed before the write, so the files being
    replaced are never read while they are overwritten.
    """
    # Several jobs below read the updates; without this, each would run the stream's aggregation again.
    merged = updates = updates.persist()
    if path_exists(spark, path):
        touched = bounded_broadcast(updates.select(partition_col).distinct())
        existing = spark.read.schema(schema).parquet(path).join(touched, partition_col, "left_semi")
        cond = [existing[k].eqNullSafe(updates[k]) for k in keys]
        kept = existing.join(updates, cond, "left_anti")
        merged = kept.unionByName(updates)
    merged = cut_lineage(merged)
    updates.unpersist()
    (
        merged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )


def start_windowed_error_rate(
    spark: SparkSession,
    landing: str,
    result: str,
    checkpoint: str,
    window: str = "5 minutes",
    files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Error rate per series in event-time windows; late records still update theirs.

    No watermark: every window stays open, and each trigger upserts the
    windows it changed into ``result`` (partitioned by the window's date).
    """
    use_utc(spark)
    records = json_lines.records(json_lines.parse_lines(line_stream(spark, landing,
                                                                     files_per_trigger)))
    counts = _with_event_time(records).groupBy("service", "env", F.window("_t", window).alias("w")).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(is_error(F.col("level"))).alias("errors"),
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        updates = batch.select(
            "service",
            "env",
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "total",
            "errors",
            pct(F.col("errors"), F.col("total")).alias("error_rate"),
            F.date_format(F.col("w.start"), "yyyy-MM-dd").alias("window_date"),
        )
        upsert_partitions(spark, updates, result, ["service", "env", "window_start"],
                          "window_date", WINDOW_RESULT_SCHEMA)

    writer = counts.writeStream.outputMode("update").foreachBatch(upsert)
    return _start(writer, checkpoint, available_now)


def read_windowed_error_rate(spark: SparkSession, result: str) -> DataFrame:
    return spark.read.schema(WINDOW_RESULT_SCHEMA).parquet(result).drop("window_date")


# ---------------------------------------------------------------- watermarked throughput


_OPEN_SCHEMA = "service string, env string, minute timestamp, closes_at timestamp, requests bigint"
_LATEST_SCHEMA = "step int, latest timestamp"


def start_throughput(
    spark: SparkSession,
    landing: str,
    result: str,
    checkpoint: str,
    lateness: str = "10 minutes",
    files_per_step: int = 1,
    steps_per_trigger: int = STEPS_PER_TRIGGER,
    available_now: bool = True,
) -> StreamingQuery:
    """Final per-minute request counts per series, appended once each window closes.

    The watermark is the latest event time seen minus ``lateness``.  Files that arrive
    in one step do not make each other late: a record is dropped when the watermark
    had passed its window's end before the previous step.  At the end of a trigger the
    windows that the watermark has passed are written, and take no more records.

    The counts of open windows and the latest event time lie beside the checkpoint in
    two folders that take turns, so a replayed batch still finds what its first
    attempt started from.
    """
    use_utc(spark)

    def kept(batch_id: int) -> str:
        return f"{checkpoint}-open-windows/turn={batch_id % 2}"

    def watermark(latest: Column) -> Column:
        # Before any event the watermark stands at 1970, as Spark's own does.
        return F.greatest(latest - F.expr(f"interval '{lateness}'"), F.timestamp_seconds(F.lit(0)))

    def count(batch: DataFrame, batch_id: int) -> None:
        timed = _with_event_time(_records_in_steps(batch, files_per_step))
        rows = timed.withColumn("w", F.window("_t", "1 minute"))
        counts = rows.groupBy(
            "step", "service", "env", F.col("w.start").alias("minute"), F.col("w.end").alias("closes_at")
        ).agg(F.count(F.lit(1)).alias("requests"), F.max("_t").alias("latest")).persist()
        latest = counts.groupBy("step").agg(F.max("latest").alias("latest"))
        if batch_id > 0:
            latest = latest.unionByName(spark.read.schema(_LATEST_SCHEMA).parquet(f"{kept(batch_id - 1)}/latest"))
        steps_before = Window.orderBy("step").rangeBetween(Window.unboundedPreceding, -2)
        passed = latest.select("step", watermark(F.max("latest").over(steps_before)).alias("passed"))
        on_time = counts.join(F.broadcast(passed), "step").where("closes_at > passed").drop("step", "latest", "passed")
        if batch_id > 0:
            on_time = on_time.unionByName(spark.read.schema(_OPEN_SCHEMA).parquet(f"{kept(batch_id - 1)}/open"))
        # Events of earlier triggers count as seen before the first step of the next one.
        seen = latest.agg(F.lit(-2).alias("step"), F.max("latest").alias("latest"))
        totals = on_time.groupBy("service", "env", "minute", "closes_at").agg(F.sum("requests").alias("requests"))
        totals = totals.crossJoin(F.broadcast(seen.select(watermark(F.col("latest")).alias("passed")))).persist()
        try:
            closed = totals.where("closes_at <= passed").select("service", "env", "minute", "requests")
            closed.write.mode("overwrite").parquet(_batch_folder(result, batch_id))
            still_open = totals.where("closes_at > passed").drop("passed")
            still_open.write.mode("overwrite").parquet(f"{kept(batch_id)}/open")
            seen.write.mode("overwrite").parquet(f"{kept(batch_id)}/latest")
        finally:
            totals.unpersist()
            counts.unpersist()

    stream = line_stream(spark, landing, files_per_step * steps_per_trigger)
    return _start(stream.writeStream.foreachBatch(count), checkpoint, available_now)


# ---------------------------------------------------------------- per-file lateness

LATE_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("arrived_at", T.TimestampNTZType()),
        T.StructField("records", T.LongType()),
        T.StructField("no_time", T.LongType()),
        T.StructField("late", T.LongType()),
        T.StructField("bad_lines", T.LongType()),
    ]
)


def start_late_record_report(
    spark: SparkSession,
    landing: str,
    result: str,
    checkpoint: str,
    threshold_seconds: int = 3600,
    files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """One row per delivered file: records, records without time, late records, bad lines.

    A file is always read whole by one micro-batch, so a per-batch aggregation
    is final; it is written to ``batch_id=<n>`` so a replay replaces it.
    """
    use_utc(spark)

    def report(batch: DataFrame, batch_id: int) -> None:
        parsed = json_lines.parse_lines(batch)
        is_record = F.col("_kind") == "record"
        ts = event_time(F.col("timestamp"))
        arrived = F.unix_micros(F.col("arrived_at").cast("timestamp"))
        late = is_record & (arrived - F.unix_micros(ts) > F.lit(threshold_seconds * 1_000_000))
        parsed.groupBy("file_name").agg(
            F.max("arrived_at").alias("arrived_at"),
            F.count_if(is_record).alias("records"),
            F.count_if(is_record & ts.isNull()).alias("no_time"),
            F.count_if(F.coalesce(late, F.lit(False))).alias("late"),
            F.count_if(F.col("_kind") == "bad").alias("bad_lines"),
        ).write.mode("overwrite").parquet(_batch_folder(result, batch_id))

    stream = line_stream(spark, landing, files_per_trigger)
    return _start(stream.writeStream.foreachBatch(report), checkpoint, available_now)


def read_late_record_report(spark: SparkSession, result: str) -> DataFrame:
    schema = T.StructType(LATE_REPORT_SCHEMA.fields + [T.StructField("batch_id", T.LongType())])
    return spark.read.schema(schema).parquet(result).drop("batch_id")


# ---------------------------------------------------------------- per-series scoring

SCORED_STREAM_SCHEMA = T.StructType(
    [
        T.StructField("log_id", T.LongType()),
        T.StructField("service", T.StringType()),
        T.StructField("env", T.StringType()),
        T.StructField("responseTime", T.DoubleType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("mean_rt", T.DoubleType()),
        T.StructField("std_rt", T.DoubleType()),
        T.StructField("z_score", T.DoubleType()),
        T.StructField("is_anomaly", T.IntegerType()),
        T.StructField("prev_rt", T.DoubleType()),
        T.StructField("delta", T.DoubleType()),
        T.StructField("is_spike", T.IntegerType()),
    ]
)


_TAIL_SCHEMA = T.StructType(
    [SCORED_STREAM_SCHEMA[c] for c in ("service", "env", "responseTime")] + [T.StructField("place", T.IntegerType())]
)


def start_scoring(
    spark: SparkSession,
    landing: str,
    result: str,
    checkpoint: str,
    lookback: int = DEFAULT_LOOKBACK,
    threshold: float = DEFAULT_THRESHOLD,
    spike_ratio: float = SPIKE_RATIO,
    files_per_step: int = 1,
    steps_per_trigger: int = STEPS_PER_TRIGGER,
    available_now: bool = True,
) -> StreamingQuery:
    """Score records per (service, env) as they stream in: z-score and spike flags.

    A series is ordered by the step in which records arrived, within a step by event
    time (NULL first), then log_id.  A micro-batch comes after the last ``lookback``
    latencies of the batches before.
    A record that arrives after later events were scored is scored against what came
    before it in arrival order.  Each batch goes through the batch job's scoring, which
    spreads a busy series over tasks.

    The last latencies lie beside the checkpoint in two folders that take turns, so a
    replayed batch still finds what its first attempt started from.
    """
    use_utc(spark)
    src = line_stream(spark, landing, files_per_step * steps_per_trigger)

    def tails(batch_id: int) -> str:
        return f"{checkpoint}-tails/turn={batch_id % 2}"

    def score(batch: DataFrame, batch_id: int) -> None:
        rows = _records_in_steps(batch, files_per_step).select(
            "log_id", "service", "env",
            latency(F.col("responseTime")).alias("responseTime"),
            "timestamp",
            event_time(F.col("timestamp")).alias("event_time"),
            F.lit(0).alias("place"),
            "step",
        )
        if batch_id > 0:
            before = spark.read.schema(_TAIL_SCHEMA).parquet(tails(batch_id - 1)).select(*_TAIL_SCHEMA.names)
            rows = rows.unionByName(before, allowMissingColumns=True)
        rows = rows.withColumn("at", F.struct("place", "step", "event_time")).persist()
        try:
            scored = score_series(rows, "at", lookback=lookback, threshold=threshold, spike_ratio=spike_ratio)
            scored = scored.where("place = 0").select(*SCORED_STREAM_SCHEMA.names)
            scored.write.mode("overwrite").parquet(_batch_folder(result, batch_id))
            latest = Window.partitionBy("service", "env").orderBy(F.desc("at"), F.desc("log_id"))
            last = rows.withColumn("_n", F.row_number().over(latest)).where(F.col("_n") <= lookback)
            last = last.select("service", "env", "responseTime", (-F.col("_n")).alias("place"))
            last.write.mode("overwrite").parquet(tails(batch_id))
        finally:
            rows.unpersist()

    return _start(src.writeStream.foreachBatch(score), checkpoint, available_now)


def read_scores(spark: SparkSession, result: str) -> DataFrame:
    """All rows that ``start_scoring`` has scored."""
    return spark.read.schema(SCORED_STREAM_SCHEMA).parquet(result).select(*SCORED_STREAM_SCHEMA.names)


def read_stream_output(
    spark: SparkSession, path: str, schema: T.StructType | None = None
) -> DataFrame:
    """Rows that a stream has written (a file sink's files of unfinished batches are ignored)."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path).drop("batch_id")


__all__ = [
    "line_stream",
    "read_landed",
    "read_late_record_report",
    "read_scores",
    "read_stream_output",
    "read_windowed_error_rate",
    "start_ingest",
    "start_late_record_report",
    "start_quarantine",
    "start_scoring",
    "start_service_metrics",
    "start_throughput",
    "start_windowed_error_rate",
    "upsert_partitions",
]
