"""Helpers shared by the training-data operators: words, stored tables, running totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.session import new_work_folder

#: A word is a run of characters other than ASCII white space (Java and Python syntax).
WORD = r"[^\x20\x09-\x0D]+"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def short_batches(spark: SparkSession) -> None:
    """Send at most 1,000 texts to a Python worker at once: documents can be long, and memory is shared."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 1000)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a frame to the cluster's shared work folder and read it back.

    Cuts the lineage so that a lost executor costs a re-read, and gives the
    optimizer the table's true size for choosing join strategies.
    """
    path = new_work_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def word_count(text: Column) -> Column:
    """Number of words; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def with_running_total(df: DataFrame, order: list[Column], value: Column, name: str) -> DataFrame:
    """Add the sum of ``value`` over all rows before each row in ``order``.

    Rows are range-partitioned and summed per part; only one number per part is
    ever ordered in a single task.  Returns a stored table.
    """
    parts = stored(
        df.withColumn("_value", value.cast("long"))
        .repartitionByRange(*order)
        .withColumn("_part", F.spark_partition_id()),
        "ordered",
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        parts.groupBy("_part")
        .agg(F.sum("_value").alias("_sum"))
        .select("_part", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_offset"))
    )
    within = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        parts.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_offset") + F.coalesce(F.sum("_value").over(within), F.lit(0)))
        .drop("_part", "_value", "_offset")
    )
