"""File-system steps that Spark's writers do not cover: commit markers and swaps.

They go through Hadoop's FileSystem API, so they work on any cluster file
system (HDFS, object stores, local disk).
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from loglens.sources.published import MissingInputError


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def new_run_id() -> str:
    """Sortable run id: UTC time, then a random suffix."""
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def commit_run(spark: SparkSession, root: str, run_id: str) -> None:
    """Mark a finished run; readers only see runs with a marker."""
    fs, marker = _fs(spark, f"{root}/_committed/{run_id}")
    fs.create(marker, True).close()


def committed_runs(spark: SparkSession, root: str) -> list[str]:
    """All committed runs under ``root``, oldest first."""
    fs, folder = _fs(spark, f"{root}/_committed")
    return sorted(s.getPath().getName() for s in fs.listStatus(folder)) if fs.exists(folder) else []


def latest_run(spark: SparkSession, root: str) -> str:
    """The newest committed run under ``root``."""
    names = committed_runs(spark, root)
    if not names:
        raise MissingInputError(f"no committed run under {root}")
    return names[-1]


def write_parts(df: DataFrame, root: str, column: str, run_id: str) -> None:
    """Write whole partitions of the table under ``root``; they replace older ones once the run is committed.

    Each task writes a file for every partition it has rows of, so rows should come grouped by ``column``.
    """
    df.write.mode("errorifexists").partitionBy(column).parquet(f"{root}/parts/run={run_id}")


def read_parts(spark: SparkSession, root: str, schema: T.StructType, column: str) -> DataFrame:
    """The table under ``root``: each partition as the last committed run that wrote it left it."""
    current: dict[str, str] = {}
    for run in committed_runs(spark, root):
        fs, found = _fs(spark, f"{root}/parts/run={run}/{column}=*")
        for part in fs.globStatus(found):
            current[part.getPath().getName()] = part.getPath().toString()
    if not current:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).option("basePath", f"{root}/parts").parquet(*current.values())
    return rows.select(*schema.fieldNames())


def _rename(fs, src, dst) -> bool:
    """Rename on the cluster file system; False when it fails or raises."""
    try:
        return bool(fs.rename(src, dst))
    except Exception:
        return False


def replace_folder(spark: SparkSession, fresh: str, target: str, run_id: str) -> str | None:
    """Put ``fresh`` in place of ``target`` by two renames.

    The old ``target`` is kept beside it as ``<target>.replaced-<run_id>`` and
    its path returned; nothing is deleted.  If the second rename fails, the old
    table is moved back, so ``target`` is never left missing.
    """
    fs, tpath = _fs(spark, target)
    _, fpath = _fs(spark, fresh)
    backup = None
    if fs.exists(tpath):
        backup = f"{target}.replaced-{run_id}"
        _, bpath = _fs(spark, backup)
        if not _rename(fs, tpath, bpath):
            raise OSError(f"could not move {target} aside")
    if not _rename(fs, fpath, tpath):
        if backup is not None:
            _rename(fs, bpath, tpath)
        raise OSError(f"could not move {fresh} to {target}")
    return backup
