"""Stream readers for delivered lines."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from aloft.sources.layouts import FLIGHT_LINE_SCHEMA, WEATHER_LINE_SCHEMA


def stream_location(path: str) -> tuple[str, str | None]:
    """(folder, file-name filter) for a stream over ``path``.

    File streams watch a folder.  A path naming one local file becomes its
    folder plus a filter on the file name; any other path is the folder.
    """
    if "://" not in path and os.path.isfile(path):
        return os.path.dirname(os.path.abspath(path)), os.path.basename(path)
    return path, None


def _line_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None) -> DataFrame:
    folder, name = stream_location(path)
    reader = spark.readStream.schema(schema)
    if name:
        reader = reader.option("pathGlobFilter", name)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder)


def flight_line_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Delivered flight lines as a stream (all-text fields plus source_file and loaded_at)."""
    return _line_stream(spark, path, FLIGHT_LINE_SCHEMA, max_files_per_trigger)


def weather_line_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Delivered weather lines as a stream."""
    return _line_stream(spark, path, WEATHER_LINE_SCHEMA, max_files_per_trigger)
