"""Positional layouts of the delivered files.

Flight lines follow the public monthly on-time CSV layout (29 fields), and
daily weather lines the station CSV layout (9 fields, plus the airport the
station serves).  Loaders add ``source_file`` and ``loaded_at``.  Every
field is read as text with an explicit schema so that parsing and
validation happen in the jobs, never in the reader.
"""

from __future__ import annotations

from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

# Field names of the on-time flight layout, in file order (index 0 to 28).
FLIGHT_FIELDS = (
    "year", "month", "day_of_month", "day_of_week", "dep_time", "crs_dep_time", "arr_time",
    "crs_arr_time", "unique_carrier", "flight_num", "tail_num", "actual_elapsed_time",
    "crs_elapsed_time", "air_time", "arr_delay", "dep_delay", "origin", "dest", "distance",
    "taxi_in", "taxi_out", "cancelled", "cancellation_code", "diverted", "carrier_delay",
    "weather_delay", "nas_delay", "security_delay", "late_aircraft_delay",
)

# Field names of the daily weather layout, in file order (index 0 to 8).
WEATHER_FIELDS = (
    "station", "station_name", "obs_date", "awnd", "prcp", "snow", "tmax", "tmin", "airport_code",
)

LOAD_FIELDS = (
    StructField("source_file", StringType()),
    StructField("loaded_at", TimestampNTZType()),
)

FLIGHT_LINE_SCHEMA = StructType([StructField(n, StringType()) for n in FLIGHT_FIELDS] + list(LOAD_FIELDS))
WEATHER_LINE_SCHEMA = StructType([StructField(n, StringType()) for n in WEATHER_FIELDS] + list(LOAD_FIELDS))

# Positions the jobs use.
FLIGHT_POSITIONS = {
    "year": 0, "month": 1, "day_of_month": 2, "day_of_week": 3, "crs_dep_time": 5,
    "dep_delay": 15, "origin": 16, "distance": 18, "cancelled": 21,
}
WEATHER_POSITIONS = {
    "obs_date": 2, "awnd": 3, "prcp": 4, "snow": 5, "tmax": 6, "tmin": 7, "airport_code": 8,
}

# Header lines repeat the column titles; these fields identify them.
FLIGHT_HEADER = (0, "Year")
WEATHER_HEADER = (2, "DATE")


def table_path(tables_dir: str, name: str) -> str:
    """Location of a Parquet table named ``name`` in a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"
