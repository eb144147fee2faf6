"""Joining flights to the weather of their origin airport and day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aloft.config import WEATHER_FEATURES


def join_weather(flights: DataFrame, weather: DataFrame) -> DataFrame:
    """Inner equi-join of flight rows to weather rows on (origin, day).

    Codes compare exactly.  A flight matched by k weather rows appears k
    times; flights without weather that day are dropped.  Spark picks the
    join from the sizes it sees: a small weather side is broadcast, a large
    one is shuffled and skewed airport-days are split.
    """
    w = weather.select(
        F.col("airport_code").alias("_w_airport"), F.col("obs_date").alias("_w_date"),
        *WEATHER_FEATURES)
    cond = (flights["origin"] == w["_w_airport"]) & (flights["flight_date"] == w["_w_date"])
    return flights.join(w, cond, "inner").drop("_w_airport", "_w_date")


def daily_mean_weather(weather: DataFrame) -> DataFrame:
    """One row per (airport_code, obs_date), each measurement the mean over that day's rows."""
    return weather.groupBy("airport_code", "obs_date").agg(
        *[F.avg(c).alias(c) for c in WEATHER_FEATURES])


def weather_rows_per_day(weather: DataFrame) -> DataFrame:
    """Number of weather rows per (airport_code, obs_date)."""
    return weather.groupBy("airport_code", "obs_date").agg(F.count(F.lit(1)).alias("weather_rows"))
