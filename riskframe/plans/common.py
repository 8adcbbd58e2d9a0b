"""Shared helpers of the jobs: writing a result and reading it back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.session import output_path


def write_table(df: DataFrame, path: str, mode: str = "errorifexists",
                partition_by: list[str] | None = None) -> str:
    """Write ``df`` as parquet; the path must be new unless ``mode`` says otherwise."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def persist_result(spark: SparkSession, df: DataFrame, name: str,
                   partition_by: list[str] | None = None) -> DataFrame:
    """Write a job's table to the shared output folder and return it read back.

    Reading the written table back cuts the lineage: later steps and retries
    start from files on shared storage, not from a recomputation.
    """
    path = output_path(spark, name)
    write_table(df, path, partition_by=partition_by)
    return spark.read.parquet(path)


def write_case_sensitive(spark: SparkSession, df: DataFrame, path: str) -> str:
    """Write a wide table whose column names may differ only by case."""
    old = spark.conf.get("spark.sql.caseSensitive")
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set("spark.sql.caseSensitive", old)
    return path
