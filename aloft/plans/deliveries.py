"""Delivered-line bookkeeping: exact repeats and the latest version of each flight."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aloft.plans import base
from aloft.sources.flights import flight_field, is_flight_header
from aloft.sources.layouts import FLIGHT_FIELDS

# Columns reported for a delivered line.
LINE_COLUMNS = ("source_file", "loaded_at", "year", "month", "day_of_month", "unique_carrier", "flight_num",
                "origin", "dest", "crs_dep_time", "dep_delay", "cancelled")

# Fields that identify one scheduled flight.
FLIGHT_IDENTITY = ("year", "month", "day_of_month", "unique_carrier", "flight_num", "origin", "dest",
                   "crs_dep_time")

# Tie-break order for the current version: latest load first, then the
# greatest source file, delay text and cancelled text (nulls lowest).
VERSION_ORDER = ("loaded_at", "source_file", "dep_delay", "cancelled")


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per distinct delivered line (all columns equal, nulls equal) with its copy count.

    Text columns that are not reported are compared as one text, in which each
    value follows its length, so that far fewer bytes are sorted and shuffled.
    """
    packed = [c for c, kind in lines.dtypes if kind == "string" and c not in LINE_COLUMNS]
    values = [F.coalesce(F.concat(F.length(f"`{c}`"), F.lit(":"), F.col(f"`{c}`")), F.lit("-")) for c in packed]
    keys = [F.col(f"`{c}`") for c in lines.columns if c not in packed]
    return lines.groupBy(*keys, F.concat(*values).alias("_rest")).agg(F.count(F.lit(1)).alias("copies")).select(*LINE_COLUMNS, "copies")


def flight_record_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact repeated flight lines collapsed, with how often each distinct line was delivered."""
    return distinct_lines(base.flight_lines(spark, tables_dir))


FLIGHT_RECORD_DEDUP_SQL = f"""
SELECT {", ".join(LINE_COLUMNS)}, CAST(count(*) AS BIGINT) AS copies
FROM flight_records GROUP BY {", ".join(FLIGHT_FIELDS + ("source_file", "loaded_at"))}"""


def identified_lines(lines: DataFrame) -> DataFrame:
    """Non-header lines whose identity fields are all present, with raw text fields."""
    ident = [flight_field(lines, c).isNotNull() for c in FLIGHT_IDENTITY]
    cond = ~is_flight_header(lines)
    for c in ident:
        cond = cond & c
    return lines.where(cond)


def latest_versions(lines: DataFrame) -> DataFrame:
    """One row per flight identity: the latest-loaded line's fields and the number of versions.

    ``max`` over a struct ordered (loaded_at, source_file, dep_delay,
    cancelled) picks the current version inside an ordinary
    aggregation, so a flight re-sent many times never gathers its versions
    in one place.
    """
    latest = F.max(F.struct(*VERSION_ORDER)).alias("latest")
    out = identified_lines(lines).groupBy(*FLIGHT_IDENTITY).agg(latest, F.count(F.lit(1)).alias("versions"))
    return out.select(*FLIGHT_IDENTITY, "latest.dep_delay", "latest.cancelled", "latest.source_file",
                      "latest.loaded_at", "versions")


def flight_latest_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current version of each scheduled flight: its latest-loaded line."""
    return latest_versions(base.flight_lines(spark, tables_dir))


_IDENT_SQL = ", ".join(FLIGHT_IDENTITY)
FLIGHT_LATEST_VERSION_SQL = f"""
WITH l AS (
  SELECT *, row_number() OVER (PARTITION BY {_IDENT_SQL}
           ORDER BY loaded_at DESC NULLS LAST, source_file DESC NULLS LAST, dep_delay DESC NULLS LAST,
                    cancelled DESC NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY {_IDENT_SQL}) AS versions
  FROM flight_records
  WHERE year IS DISTINCT FROM 'Year' AND {" AND ".join(f"{c} IS NOT NULL" for c in FLIGHT_IDENTITY)}
)
SELECT {_IDENT_SQL}, dep_delay, cancelled, source_file, loaded_at, CAST(versions AS BIGINT) AS versions
FROM l WHERE rn = 1"""
