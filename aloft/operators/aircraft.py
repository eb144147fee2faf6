"""Aircraft from leg to leg: what an aircraft flew before it left an airport."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aloft.functions.calendar import minute_of_day
from aloft.functions.parsing import calendar_date, parse_double, parse_int
from aloft.operators.filters import operated

# Raw fields of a flight line that its arrival is read from.
ARRIVAL_FIELDS = ("tail_num", "dest", "crs_arr_time", "arr_delay")


def arrivals(flights: DataFrame) -> DataFrame:
    """Scheduled arrivals of operated flights from any airport: aircraft, airport, day, HHMM time and delay.

    ``flights`` are typed flight rows with ``ARRIVAL_FIELDS``.  A flight whose
    arrival time is earlier than its departure time arrives on the next day.
    Rows with an unreadable date, time or delay, or without aircraft, are left out.
    """
    date = calendar_date(F.col("year"), F.col("month"), F.col("day_of_month"))
    rows = operated(flights).where((F.col("tail_num") != "") & F.col("dest").isNotNull()).select(
        "tail_num", "dest", "crs_dep_time", date.alias("date"), parse_int(F.col("crs_arr_time")).alias("crs_arr_time"),
        parse_double(F.col("arr_delay")).alias("arr_delay")).dropna()
    return rows.select("tail_num", "dest", F.date_add("date", (F.col("crs_arr_time") < F.col("crs_dep_time")).cast("int"))
                       .alias("arrival_date"), "crs_arr_time", "arr_delay")


def with_latest_arrival(flights: DataFrame, legs: DataFrame, order: tuple[str, ...]) -> DataFrame:
    """Add ``inbound``: the latest earlier arrival of each flight's aircraft at its origin on its day.

    An as-of join: of the ``legs`` (``tail_num``, ``dest``, ``arrival_date``,
    ``crs_arr_time`` and the columns in ``order``), the last one scheduled to arrive by
    the flight's departure time counts, and of equal times the greatest in ``order``.
    ``inbound`` is null without one.  Flights and arrivals are dealt out together by
    aircraft, airport and day and sorted once by time of day, so a flight never meets a list of
    arrivals, however many flights share a tail number.
    """
    arrived = legs.select("tail_num", F.col("dest").alias("airport"), F.col("arrival_date").alias("date"), F.col("crs_arr_time").alias("time"),
                          F.struct("crs_arr_time", *order).alias("leg"))
    leaving = flights.select("tail_num", F.col("origin").alias("airport"), F.col("flight_date").alias("date"),
                             F.col("crs_dep_time").alias("time"), F.struct(*flights.columns).alias("flight"))
    until_now = Window.partitionBy("tail_num", "airport", "date").orderBy("time").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    events = leaving.unionByName(arrived, allowMissingColumns=True).withColumn("inbound", F.max("leg").over(until_now))
    return events.where(F.col("flight").isNotNull()).select("flight.*", "inbound")


def with_inbound_leg(flights: DataFrame, legs: DataFrame) -> DataFrame:
    """Add ``inbound_arr_delay`` and ``turn_minutes`` of the latest earlier arrival (see ``arrivals``), null without one."""
    turn = minute_of_day(F.col("crs_dep_time")) - minute_of_day(F.col("inbound.crs_arr_time"))
    return with_latest_arrival(flights, legs, ("arr_delay",)).select(
        *flights.columns, F.col("inbound.arr_delay").alias("inbound_arr_delay"), turn.alias("turn_minutes"))


def followed(nodes: DataFrame, merged: dict[str, Column], save: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Follow each row's ``up`` to the end, taking values along.

    ``nodes`` has a unique ``node``, ``up`` (the node above, or null at the
    end) and value columns.  A node above that has no row of its own is an end too.
    ``merged`` gives each value from the row's own
    columns and those of the row above, named ``above.<column>``.  Every round
    doubles the distance, so a path of n steps takes about log2(n) rounds.  Only rows
    that have not reached their end are looked up: the others share the key null and would all meet in one task.
    ``save`` writes a round's rows and reads them back, so that a lost executor repeats one round at most.
    """
    rows = save(nodes)
    while not rows.where(F.col("up").isNotNull()).isEmpty():
        going = rows.where(F.col("up").isNotNull())
        above = rows.select(F.struct(*rows.columns).alias("above"))
        found = F.col("above").isNotNull()
        moved = going.join(above, going["up"] == F.col("above.node"), "left").select(
            *[F.col("above.up").alias("up") if c == "up" else F.when(found, merged[c]).otherwise(going[c]).alias(c)
              if c in merged else going[c] for c in rows.columns])
        rows = save(moved.unionByName(rows.where(F.col("up").isNull())))
    return rows.drop("up")
