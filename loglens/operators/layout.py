"""Data layout: even rewrites and shuffle-free compaction."""

from __future__ import annotations

from pyspark.sql import DataFrame


def rebalance(df: DataFrame, files: int = 8) -> DataFrame:
    """Spread rows round-robin over ``files`` partitions of near-equal size.

    Spark sorts each input partition before the round-robin split, so a retried
    task sends every row to the same place.
    """
    return df.repartition(files)


def compact(df: DataFrame, files: int | None = None) -> DataFrame:
    """Merge partitions into at most ``files`` without a shuffle.

    By default, half the current number of input files, at least 1.  Whole
    input partitions are glued together where they are, so no row moves
    between machines.
    """
    if files is None:
        files = max(1, len(df.inputFiles()) // 2)
    return df.coalesce(max(1, files))
