"""Row filters of the study: operated flights and hub origins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aloft.config import HUB_AIRPORTS


def operated(flights: DataFrame) -> DataFrame:
    """Flights that operated: ``cancelled`` is exactly the text '0'.

    '0.0', ' 0', empty and null are not '0'; the comparison is an equality
    on the raw text, so Parquet scans receive it as a pushed filter.
    """
    return flights.where(F.col("cancelled") == F.lit("0"))


def from_airports(flights: DataFrame, airports: tuple[str, ...] = HUB_AIRPORTS) -> DataFrame:
    """Flights whose ``origin`` is exactly one of ``airports`` (case and blanks count)."""
    return flights.where(F.col("origin").isin(list(airports)))


def hub_flights(flights: DataFrame, airports: tuple[str, ...] = HUB_AIRPORTS) -> DataFrame:
    """Operated flights from the hub airports."""
    return from_airports(operated(flights), airports)
