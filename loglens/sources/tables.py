"""Stored Parquet tables by name inside a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def request_logs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "request_logs")


def log_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "log_lines")


def status_codes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "status_codes")
