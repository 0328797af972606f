"""Published Parquet trees partitioned by service then environment.

Writers replace the whole target.  Readers always pass the declared schema, so
an empty publication still reads back with 0 rows, partition values stay text
(``PROD`` and ``prod`` remain apart) and a filter on a partition column reads
only the matching folders.  NULL and empty partition values both read back as
NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from loglens.schemas import partitioned_schema

PUBLISH_KEYS = ("service", "env")


class MissingInputError(FileNotFoundError):
    """A table that a job reads has not been written."""


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_cols: Sequence[str] = PUBLISH_KEYS,
) -> None:
    """Write ``df`` partitioned by ``partition_cols``, replacing ``path`` whole.

    Rows are dealt out by the partition columns, so every task writes few, large
    files; adaptive execution splits a large partition value over several tasks.
    The overwrite is static whatever the session says: no old partition stays.
    """
    writer = df.hint("rebalance", *partition_cols).write.mode("overwrite")
    writer.option("partitionOverwriteMode", "static").partitionBy(*partition_cols).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path``, which may hold wildcards, exists on its (possibly remote) file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.globStatus(hpath))


def read_partitioned(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    partition_cols: Sequence[str] = PUBLISH_KEYS,
) -> DataFrame:
    """Read a partitioned tree with its declared schema; missing trees raise.

    Columns come back in the order of ``schema``.
    """
    if not path_exists(spark, path):
        raise MissingInputError(f"published table not found: {path}")
    stored = partitioned_schema(schema, list(partition_cols))
    df = spark.read.schema(stored).parquet(path)
    return df.select(*schema.fieldNames())
