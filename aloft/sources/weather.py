"""Weather line reader and the positional, typed weather scan."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aloft.functions.parsing import parse_double, parse_short_date
from aloft.sources.layouts import WEATHER_HEADER, WEATHER_LINE_SCHEMA, WEATHER_POSITIONS


def read_weather_lines(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read delivered daily weather lines as all-text columns with a fixed schema."""
    reader = spark.read.schema(WEATHER_LINE_SCHEMA)
    if fmt == "csv":
        return reader.options(header=False, quote='"', escape='"', mode="PERMISSIVE").csv(path)
    return reader.format(fmt).load(path)


def _field(lines: DataFrame, position: int) -> Column:
    return F.col(f"`{lines.columns[position]}`")


def is_weather_header(lines: DataFrame) -> Column:
    """True for repeated header lines (the date field holds its title)."""
    pos, title = WEATHER_HEADER
    return _field(lines, pos).eqNullSafe(F.lit(title))


def scan_weather(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed view of weather lines; header lines dropped, nothing else.

    ``obs_date`` parses from month/day/two-digit-year text (leading zeros
    optional, years 20yy); measurements parse from finite decimal text;
    everything else becomes null.  ``keep`` carries extra raw columns
    (such as ``station`` or ``source_file``) along.
    """
    p = WEATHER_POSITIONS

    def f(name: str) -> Column:
        return _field(lines, p[name])

    return lines.where(~is_weather_header(lines)).select(
        *[F.col(c) for c in keep],
        parse_short_date(f("obs_date")).alias("obs_date"),
        parse_double(f("awnd")).alias("awnd"),
        parse_double(f("prcp")).alias("prcp"),
        parse_double(f("snow")).alias("snow"),
        parse_double(f("tmax")).alias("tmax"),
        parse_double(f("tmin")).alias("tmin"),
        f("airport_code").alias("airport_code"),
        F.col("loaded_at"),
    )
