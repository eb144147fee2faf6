"""Flight line reader and the positional, typed flight scan."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aloft.functions.parsing import parse_double, parse_int
from aloft.sources.layouts import FLIGHT_FIELDS, FLIGHT_HEADER, FLIGHT_LINE_SCHEMA, FLIGHT_POSITIONS


def read_flight_lines(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read delivered flight lines as all-text columns with a fixed schema.

    ``fmt="csv"`` reads raw comma-separated files (quotes honored, no header
    binding: a header line is just another row, dropped by the scan);
    ``fmt="parquet"`` reads a landed table of the same layout.
    """
    reader = spark.read.schema(FLIGHT_LINE_SCHEMA)
    if fmt == "csv":
        return reader.options(header=False, quote='"', escape='"', mode="PERMISSIVE").csv(path)
    return reader.format(fmt).load(path)


def _field(lines: DataFrame, position: int) -> Column:
    """Bind a field by its position in the delivered layout, not by name."""
    return F.col(f"`{lines.columns[position]}`")


def flight_field(lines: DataFrame, name: str) -> Column:
    """A raw text field of the on-time layout, bound by its position."""
    return _field(lines, FLIGHT_FIELDS.index(name))


def is_flight_header(lines: DataFrame) -> Column:
    """True for repeated header lines (the year field holds its title)."""
    pos, title = FLIGHT_HEADER
    return _field(lines, pos).eqNullSafe(F.lit(title))


def typed_flight_columns(lines: DataFrame) -> list[Column]:
    """The typed columns of the scan, bound by position (header lines not removed)."""
    p = FLIGHT_POSITIONS

    def f(name: str) -> Column:
        return _field(lines, p[name])

    return [
        parse_int(f("year")).alias("year"),
        parse_int(f("month")).alias("month"),
        parse_int(f("day_of_month")).alias("day_of_month"),
        parse_int(f("day_of_week")).alias("day_of_week"),
        parse_int(f("crs_dep_time")).alias("crs_dep_time"),
        parse_double(f("dep_delay")).alias("dep_delay"),
        f("origin").alias("origin"),
        parse_double(f("distance")).alias("distance"),
        f("cancelled").alias("cancelled"),
        F.col("source_file"),
        F.col("loaded_at"),
    ]


def scan_flights(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed view of flight lines; header lines dropped, nothing else.

    Integers parse only from an optional minus sign and digits, doubles only
    from finite decimal text; anything else becomes null rather than failing
    the job.  ``origin`` and ``cancelled`` are kept exactly as delivered.
    Columns: year, month, day_of_month, day_of_week, crs_dep_time (INT),
    dep_delay (DOUBLE), origin, distance (DOUBLE), cancelled, source_file,
    loaded_at, and the raw text fields named in ``keep``.
    """
    return lines.where(~is_flight_header(lines)).select(
        *typed_flight_columns(lines), *[flight_field(lines, c).alias(c) for c in keep])
