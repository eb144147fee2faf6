"""Readers for the delivered flight and weather lines and the airport list."""

from aloft.sources.layouts import FLIGHT_LINE_SCHEMA, WEATHER_LINE_SCHEMA, table_path
from aloft.sources.flights import read_flight_lines, scan_flights
from aloft.sources.weather import read_weather_lines, scan_weather
from aloft.sources.airports import read_airports

__all__ = [
    "FLIGHT_LINE_SCHEMA", "WEATHER_LINE_SCHEMA", "table_path",
    "read_flight_lines", "scan_flights", "read_weather_lines", "scan_weather", "read_airports",
]
