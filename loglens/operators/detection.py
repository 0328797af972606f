"""Rolling z-score anomalies and request-to-request spikes per series.

A series is the rows sharing the key columns (``service``, ``env`` by default;
NULL is a value of its own), in ascending event time with NULL first, then by
the tie-break column (``log_id``).  For every row:

* ``mean_rt`` / ``std_rt``: mean and sample standard deviation of the non-NULL
  latencies among the row and the ``lookback`` rows before it (a NULL takes a
  slot but is skipped);
* ``z_score``: ``(latency - mean_rt) / std_rt``, NULL when the latency is NULL
  or ``std_rt`` is NULL or 0;
* ``is_anomaly``: 1 when ``abs(z_score)`` is above the threshold, else 0;
* ``prev_rt``: the latency of the row just before, even when that is NULL;
* ``delta``: ``(latency - prev_rt) / prev_rt``, NULL when either is NULL or
  ``prev_rt`` is 0;
* ``is_spike``: 1 when ``delta`` is above the spike ratio, else 0.

Latency is ``responseTime`` with NaN read as NULL.

**Pieces.**  A plain ``Window.partitionBy(series)`` sends a whole series to one
task, and one series may hold a large share of all rows.  The rows are instead
range-partitioned by series, event time and tie-break value, and each range of a
series is a piece that is windowed on its own.  Spark chooses the ranges from a
sample of the rows themselves, so wrong clocks, bursts and equal times do not
crowd a piece, and a small series is simply one piece.

Rows deeper than ``lookback`` into their piece already have their whole frame and
are final.  The first ``lookback`` rows of each piece are scored once more, in a
second window over the first and last ``lookback`` rows of all pieces of the series.
The result equals the plain window: each frame holds the same rows in the same order.

Where a column already divides every series into short stretches of time, such as the hour
of the event, each stretch can be a piece (``slot``).  The rows are then shuffled once and not stored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from loglens.functions.numeric import latency
from loglens.session import new_work_folder

DEFAULT_LOOKBACK = 20
DEFAULT_THRESHOLD = 3.0
SPIKE_RATIO = 0.5


def max_abs_z(lookback: int) -> float:
    """Largest |z| a frame of ``lookback + 1`` rows that includes the scored row allows."""
    n = lookback + 1
    return (n - 1) / n**0.5


def _scores(value: Column, mean: Column, std: Column, prev: Column, threshold: float,
            spike_ratio: float) -> dict[str, Column]:
    z = F.when((std != 0) & value.isNotNull(), (value - mean) / std)
    delta = F.when(prev != 0, (value - prev) / prev)
    return {
        "z_score": z,
        "is_anomaly": F.when(F.abs(z) > threshold, 1).otherwise(0),
        "delta": delta,
        "is_spike": F.when(delta > spike_ratio, 1).otherwise(0),
    }


def cut_into_pieces(df: DataFrame, order: Sequence[Column], pieces: int | None = None) -> DataFrame:
    """Store the rows in near-equal ranges of ``order``, numbered in ``_piece``.

    ``_row`` numbers the rows, so rows that tie in ``order`` keep one order from then
    on.  Both numbers depend on how the rows were partitioned; storing them makes
    them survive a lost executor.  Without ``pieces`` there are as many ranges as
    shuffle partitions, and adaptive execution merges small ones.
    """
    ranged = df.repartitionByRange(pieces, *order) if pieces else df.repartitionByRange(*order)
    numbered = ranged.withColumns({"_piece": F.spark_partition_id(), "_row": F.monotonically_increasing_id()})
    path = new_work_folder(df.sparkSession, "series-pieces")
    numbered.write.parquet(path)
    return df.sparkSession.read.schema(numbered.schema).parquet(path)


def _frame_values(window: WindowSpec, lookback: int) -> list[Column]:
    frame = window.rowsBetween(-lookback, 0)
    return [
        F.avg("_v").over(frame).alias("mean_rt"),
        F.stddev_samp("_v").over(frame).alias("std_rt"),
        F.lag("_v", 1).over(window).alias("prev_rt"),
    ]


def score_series(
    df: DataFrame,
    time_col: str,
    value_col: str = "responseTime",
    keys: Sequence[str] = ("service", "env"),
    tie_col: str = "log_id",
    lookback: int = DEFAULT_LOOKBACK,
    threshold: float = DEFAULT_THRESHOLD,
    spike_ratio: float = SPIKE_RATIO,
    split: bool = True,
    pieces: int | None = None,
    slot: str | None = None,
) -> DataFrame:
    """Add ``mean_rt, std_rt, z_score, is_anomaly, prev_rt, delta, is_spike``.

    ``time_col`` is a timestamp or any other column that sorts by time (NULL allowed).  Every input row
    gives one output row.  All columns of ``df`` are stored on the way, so select
    the needed ones first.  ``pieces`` fixes the number of ranges that the rows are
    cut into.  ``slot`` names a column that never falls as a series goes on, NULL first, and whose
    equal values are few enough for one task per series; rows must not tie, and come out
    grouped by ranges of it.  ``split=False`` runs one plain window per series and stores nothing;
    use it only where every series fits into one task.
    """
    if lookback < 1:
        raise ValueError("lookback must be at least 1")
    if threshold >= max_abs_z(lookback):
        raise ValueError(
            f"threshold {threshold} is unreachable: a frame of {lookback + 1} rows "
            f"bounds |z| by {max_abs_z(lookback):.4f}"
        )
    src = df.withColumn("_v", latency(F.col(value_col)))
    cols = src.columns
    order = [F.col(time_col).asc_nulls_first(), F.col(tie_col).asc_nulls_first()]
    if not split:
        plain = Window.partitionBy(*keys).orderBy(*order)
        return _finish(src.select(*cols, *_frame_values(plain, lookback)), threshold, spike_ratio)

    if slot:
        # These ranges keep each piece whole, so the windows need no shuffle of their own.
        parts = src.withColumn("_piece", F.col(slot))
        parts = parts.repartitionByRange(*[F.col(c).asc_nulls_first() for c in ("_piece", *keys)])
    else:
        parts = cut_into_pieces(src, [*[F.col(k).asc_nulls_first() for k in keys], *order], pieces)
        order.append(F.col("_row"))
    piece = Window.partitionBy(*keys, "_piece")
    within = piece.orderBy(*order)
    local = parts.select(
        *cols,
        "_piece",
        F.row_number().over(within).alias("_rn"),
        F.count(F.lit(1)).over(piece).alias("_cnt"),
        *_frame_values(within, lookback),
    )
    final = [*cols, "mean_rt", "std_rt", "prev_rt"]
    settled = local.where(F.col("_rn") > lookback).select(*final)

    # Looking back from a piece's first rows meets the last rows of the pieces before
    # it and never reaches the gap in the middle of one.
    edges = local.where((F.col("_rn") <= lookback) | (F.col("_rn") > F.col("_cnt") - lookback))
    across = Window.partitionBy(*keys).orderBy("_piece", "_rn")
    heads = edges.select(*cols, "_rn", *_frame_values(across, lookback)).where(F.col("_rn") <= lookback)
    return _finish(settled.unionByName(heads.select(*final)), threshold, spike_ratio)


def _finish(df: DataFrame, threshold: float, spike_ratio: float) -> DataFrame:
    s = _scores(F.col("_v"), F.col("mean_rt"), F.col("std_rt"), F.col("prev_rt"),
                threshold, spike_ratio)
    return df.withColumns(s).drop("_v")


def detect_anomalies(scored: DataFrame) -> DataFrame:
    """Rows flagged by the rolling z-score; dips count as well as rises."""
    return scored.where(F.col("is_anomaly") == 1)


def detect_spikes(scored: DataFrame) -> DataFrame:
    """Rows whose latency rose by more than the spike ratio over the previous row."""
    return scored.where(F.col("is_spike") == 1)
