"""Airport list reader."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_airports(spark: SparkSession, path: str) -> DataFrame:
    """One row per airport code: names, position and main weather station."""
    return spark.read.parquet(path)
