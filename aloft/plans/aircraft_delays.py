"""Delays that aircraft carry from leg to leg: chains of late departures, and what first caused them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aloft.functions.labels import is_late
from aloft.functions.parsing import calendar_date, parse_double, parse_int
from aloft.operators.aircraft import followed, with_latest_arrival
from aloft.operators.filters import operated
from aloft.plans import base
from aloft.plans.base import _sql_double, _sql_int
from aloft.session import run_id, stable_name, work_path

LEG_KEYS = ("tail_num", "flight_date", "crs_dep_time", "origin", "dest")
# Of several lines of one leg the greatest in these columns counts.
LINE_ORDER = ("loaded_at", "crs_arr_time", "dep_delay", "arr_delay")
INBOUND_ORDER = ("arr_delay", "flight_date", "crs_dep_time", "origin")
CAUSES = ("carrier", "weather", "nas", "security", "late_aircraft")


def flight_legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each operated leg of a known aircraft once, with its delays, reported ``minutes`` per cause and day of arrival.

    Minutes count as 0 for all causes if one of them is negative or no number.  Lines are dealt out by leg before
    the latest one is taken: few legs have several lines, so sorting a whole file for them first would only take memory.
    """
    fields = tuple(f"{cause}_delay" for cause in CAUSES)
    lines = operated(base.flight_scan(spark, tables_dir, ("tail_num", "dest", "crs_arr_time", "arr_delay", *fields)))
    given = [parse_double(F.col(c)) for c in fields]
    sound = F.coalesce(F.least(*[F.coalesce(m, F.lit(-1.0)) for m in given]) >= 0, F.lit(False))
    typed = lines.select(
        "tail_num", calendar_date(F.col("year"), F.col("month"), F.col("day_of_month")).alias("flight_date"), "crs_dep_time",
        "origin", "dest", "loaded_at", parse_int(F.col("crs_arr_time")).alias("crs_arr_time"), "dep_delay",
        parse_double(F.col("arr_delay")).alias("arr_delay"),
        F.when(sound, F.array(*given)).otherwise(F.array(*[F.lit(0.0)] * len(CAUSES))).alias("minutes"))
    known = typed.dropna().where("tail_num <> '' and origin <> '' and dest <> ''")
    latest = known.repartition(*LEG_KEYS).groupBy(*LEG_KEYS).agg(F.max(F.struct(*LINE_ORDER, "minutes")).alias("line")).select(
        *LEG_KEYS, "line.*")
    next_day = (F.col("crs_arr_time") <= F.col("crs_dep_time")).cast("int")
    return latest.drop("loaded_at").withColumn("arrival_date", F.date_add("flight_date", next_day))


def _saver(spark: SparkSession, tables_dir: str, name: str):
    folder = work_path(spark, "aircraft", stable_name(tables_dir), name, run_id())

    def save(rows: DataFrame) -> DataFrame:
        path = f"{folder}/{run_id()}"
        rows.write.parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    return save


def _above() -> Column:
    """Key of the inbound leg."""
    return F.struct("tail_num", F.col("inbound.flight_date").alias("flight_date"), F.col("inbound.crs_dep_time").alias("crs_dep_time"),
                    F.col("inbound.origin").alias("origin"), F.col("origin").alias("dest"))


_LEGS_SQL = f"""
typed AS (
  SELECT tail_num, try_cast(printf('%04d-%02d-%02d', {_sql_int('year')}, {_sql_int('month')}, {_sql_int('day_of_month')}) AS DATE)
           AS flight_date, {_sql_int('crs_dep_time')} AS crs_dep_time, origin, dest, loaded_at,
         {_sql_int('crs_arr_time')} AS crs_arr_time, {_sql_double('dep_delay')} AS dep_delay,
         {_sql_double('arr_delay')} AS arr_delay, [{", ".join(_sql_double(c + "_delay") for c in CAUSES)}] AS given
  FROM flight_records WHERE year IS DISTINCT FROM 'Year' AND cancelled = '0' AND tail_num <> '' AND origin <> '' AND dest <> ''
),
legs AS (
  SELECT *, flight_date + CASE WHEN crs_arr_time <= crs_dep_time THEN 1 ELSE 0 END AS arrival_date,
         CASE WHEN len([m for m in given if m >= 0]) = 5 THEN given ELSE [0.0, 0.0, 0.0, 0.0, 0.0] END AS minutes
  FROM typed WHERE flight_date IS NOT NULL AND crs_dep_time IS NOT NULL AND crs_arr_time IS NOT NULL
    AND dep_delay IS NOT NULL AND arr_delay IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY tail_num, flight_date, crs_dep_time, origin, dest
    ORDER BY loaded_at DESC, crs_arr_time DESC, dep_delay DESC, arr_delay DESC, minutes DESC) = 1
),
numbered AS (SELECT *, row_number() OVER () AS id FROM legs),
linked AS (
  SELECT l.*, i.id AS inbound, i.dep_delay AS in_dep, i.arr_delay AS in_arr FROM numbered l LEFT JOIN numbered i
    ON i.tail_num = l.tail_num AND i.dest = l.origin AND i.arrival_date = l.flight_date AND i.crs_arr_time <= l.crs_dep_time
  QUALIFY row_number() OVER (PARTITION BY l.id ORDER BY i.crs_arr_time DESC NULLS LAST, i.arr_delay DESC,
    i.flight_date DESC, i.crs_dep_time DESC, i.origin DESC) = 1
)"""

AIRCRAFT_DELAY_CHAINS_SQL = f"""WITH RECURSIVE {_LEGS_SQL},
chains AS (
  SELECT id AS first_leg, id, CAST(0 AS DOUBLE) AS passed_on FROM linked
  WHERE dep_delay >= 15 AND NOT coalesce(in_dep >= 15 AND in_arr >= 15, false)
  UNION ALL
  SELECT c.first_leg, l.id, least(l.dep_delay, l.in_arr) FROM chains c JOIN linked l ON l.inbound = c.id
  WHERE l.dep_delay >= 15 AND l.in_dep >= 15 AND l.in_arr >= 15
)
SELECT tail_num, flight_date, crs_dep_time, origin, dest, CAST(count(*) AS BIGINT) AS n_legs, sum(passed_on) AS passed_on_minutes
FROM chains c JOIN numbered n ON n.id = c.first_leg GROUP BY ALL"""


def aircraft_delay_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each chain of late departures of one aircraft: its first leg, its length and the minutes passed on from leg to leg.

    A late leg goes on with the chain of its inbound leg if that one left and arrived late too.
    """
    save = _saver(spark, tables_dir, "chains")
    legs = save(flight_legs(spark, tables_dir).drop("minutes"))
    linked = with_latest_arrival(legs.where(is_late(F.col("dep_delay"))), legs, (*INBOUND_ORDER, "dep_delay"))
    goes_on = is_late(F.col("inbound.dep_delay")) & is_late(F.col("inbound.arr_delay"))
    node, up = F.struct(*LEG_KEYS), F.when(goes_on, _above())
    passed_on = F.when(goes_on, F.least("dep_delay", "inbound.arr_delay")).otherwise(0.0)
    nodes = save(linked.select(node.alias("node"), up.alias("up"), F.coalesce(up, node).alias("first"), passed_on.alias("passed_on")))
    joined = followed(nodes.where(F.col("up").isNotNull()), {"first": F.col("above.first")}, save)
    chains = joined.unionByName(nodes.where(F.col("up").isNull()).drop("up"))
    return chains.groupBy("first").agg(F.count("*").alias("n_legs"), F.sum("passed_on").alias("passed_on_minutes")).select(
        "first.*", "n_legs", "passed_on_minutes")


DELAY_ROOT_CAUSES_SQL = f"""WITH RECURSIVE {_LEGS_SQL},
traced AS (
  SELECT l.id, l.minutes, l.minutes AS traced FROM linked l LEFT JOIN numbered i ON i.id = l.inbound
  WHERE i.id IS NULL OR list_sum(i.minutes) = 0
  UNION ALL
  SELECT l.id, l.minutes, [l.minutes[1] + l.minutes[5] * t.traced[1] / list_sum(t.minutes),
                           l.minutes[2] + l.minutes[5] * t.traced[2] / list_sum(t.minutes),
                           l.minutes[3] + l.minutes[5] * t.traced[3] / list_sum(t.minutes),
                           l.minutes[4] + l.minutes[5] * t.traced[4] / list_sum(t.minutes),
                           l.minutes[5] * t.traced[5] / list_sum(t.minutes)]
  FROM traced t JOIN linked l ON l.inbound = t.id WHERE list_sum(t.minutes) > 0
)
SELECT CAST(year(flight_date) AS INTEGER) AS year, CAST(month(flight_date) AS INTEGER) AS month, cause,
       sum(t.minutes[i]) AS reported_minutes, sum(traced[i]) AS traced_minutes
FROM traced t JOIN numbered n ON n.id = t.id,
     (VALUES {", ".join(f"({i}, '{cause}')" for i, cause in enumerate(CAUSES, 1))}) c(i, cause)
GROUP BY ALL"""


def delay_root_causes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delay minutes per month and cause, as reported and with those of late aircraft traced back to what delayed them.

    A leg's late-aircraft minutes are shared out like the traced minutes of its
    inbound leg.  So the traced minutes are the leg's own ones plus a multiple of the
    inbound leg's, and two such steps are again one, which lets ``followed`` double its steps.
    Legs without late-aircraft minutes have nothing to trace and keep theirs.
    """
    save = _saver(spark, tables_dir, "causes")
    legs = save(flight_legs(spark, tables_dir))
    late = F.element_at("minutes", len(CAUSES))
    linked = with_latest_arrival(legs.where(late > 0), legs, (*INBOUND_ORDER, "minutes"))

    def total(minutes: str) -> Column:
        return F.aggregate(minutes, F.lit(0.0), lambda a, m: a + m)

    def plus_share(above: str) -> Column:
        return F.zip_with("traced", above, lambda mine, other: mine + F.col("share") * other)

    shared = F.coalesce(total("inbound.minutes") > 0, F.lit(False))
    share = F.when(shared, late / total("inbound.minutes"))
    own = F.when(shared, F.concat(F.slice("minutes", 1, len(CAUSES) - 1), F.array(F.lit(0.0)))).otherwise(F.col("minutes"))
    # An inbound leg without late-aircraft minutes ends the path, and its minutes are at hand.
    goes_on = shared & (F.element_at("inbound.minutes", len(CAUSES)) > 0)
    nodes = linked.select(F.struct(*LEG_KEYS).alias("node"), F.when(goes_on, _above()).alias("up"), "minutes", own.alias("traced"),
                          share.alias("share"), F.when(shared & ~goes_on, F.col("inbound.minutes")).alias("last")).select(
        "node", "up", "minutes", F.when(F.col("last").isNotNull(), plus_share("last")).otherwise(F.col("traced")).alias("traced"),
        F.when(F.col("up").isNotNull(), F.col("share")).alias("share"))
    followed_legs = followed(nodes, {"traced": plus_share("above.traced"), "share": F.col("share") * F.col("above.share")}, save)
    traced = followed_legs.select("node.flight_date", "minutes", "traced").unionByName(
        legs.where(late <= 0).select("flight_date", "minutes", F.col("minutes").alias("traced")))
    date = F.col("flight_date")
    sums = traced.groupBy(F.year(date).alias("year"), F.month(date).alias("month")).agg(
        *[F.sum(F.col(c)[i]).alias(f"{c}_{i}") for c in ("minutes", "traced") for i in range(len(CAUSES))])
    return sums.select("year", "month", F.explode(F.array(*[
        F.struct(F.lit(cause).alias("cause"), F.col(f"minutes_{i}").alias("reported_minutes"), F.col(f"traced_{i}").alias("traced_minutes"))
        for i, cause in enumerate(CAUSES)])).alias("c")).select("year", "month", "c.*")
