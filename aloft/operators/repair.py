"""Repair of flight lines that cleaning throws away although their values can be recovered."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aloft.config import HUB_AIRPORTS
from aloft.functions.parsing import calendar_date, parse_double
from aloft.operators.features import flight_features
from aloft.operators.filters import hub_flights

# Raw text fields that repairs need beside the typed ones.
REPAIR_FIELDS = ("dest", "arr_delay", "actual_elapsed_time", "crs_elapsed_time")


def clean_airport(code: Column) -> Column:
    """An airport code without spaces at its ends, in upper case."""
    return F.upper(F.trim(code))


def usual_distances(flights: DataFrame) -> DataFrame:
    """``(from, to, usual_distance)``: the distance that most lines of a route give, the least one on ties.

    Lines are counted per distance first, so a busy route shuffles a few counts and not its lines.
    """
    counts = flights.where("distance is not null and origin is not null and dest is not null").groupBy(
        clean_airport(F.col("origin")).alias("from"), clean_airport(F.col("dest")).alias("to"), "distance").count()
    return counts.groupBy("from", "to").agg(
        F.min_by("distance", F.struct(-F.col("count"), F.col("distance"))).alias("usual_distance"))


def _changed(repaired: dict[str, Column]) -> Column:
    """Names of the fields whose repaired value differs from the delivered one."""
    return F.array_compact(F.array(*[
        F.when(~F.col(name).eqNullSafe(value), F.lit(name)) for name, value in repaired.items()]))


def repaired_flight_features(flights: DataFrame, distances: DataFrame,
                             airports: tuple[str, ...] = HUB_AIRPORTS) -> DataFrame:
    """Features of the lines that are valid only after repair, with the names of the repaired fields.

    ``flights`` is the typed scan with ``REPAIR_FIELDS``.  Airport codes lose
    spaces and lower case, any number equal to zero means "not cancelled", the
    weekday follows from the date, the departure delay from the arrival delay
    and the two flight times, and the distance from other lines of the route.
    A line that is valid as delivered needs no repair and is left out.
    """
    date = calendar_date(F.col("year"), F.col("month"), F.col("day_of_month"))
    own = {
        "origin": clean_airport(F.col("origin")),
        "cancelled": F.when(parse_double(F.trim("cancelled")) == 0, F.lit("0")).otherwise(F.col("cancelled")),
        "day_of_week": F.coalesce("day_of_week", F.weekday(date) + 1),
        "dep_delay": F.coalesce("dep_delay", parse_double(F.col("arr_delay"))
                                - parse_double(F.col("actual_elapsed_time")) + parse_double(F.col("crs_elapsed_time"))),
    }
    rows = hub_flights(flights.withColumns(own | {"repairs": _changed(own)}), airports)
    # Only lines in need of a repair meet the distances.
    rows = rows.where((F.size("repairs") > 0) | F.col("distance").isNull()).join(
        distances, (F.col("distance").isNull()) & (F.col("origin") == F.col("from"))
        & (clean_airport(F.col("dest")) == F.col("to")), "left")
    of_route = {"distance": F.coalesce("distance", "usual_distance")}
    rows = rows.withColumns(of_route | {"repairs": F.concat("repairs", _changed(of_route))})
    return flight_features(rows, keep=("repairs",))
