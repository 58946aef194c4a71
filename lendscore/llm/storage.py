"""Intermediate tables on the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendscore.session import scratch_path


def store(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write a table below ``spark.checkpoint.dir`` and return it as read back.

    Later steps read the files, so nothing is computed twice and a lost
    executor never forces earlier steps to run again.
    """
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
