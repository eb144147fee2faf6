"""How late flights were leaving an airport just before a given minute."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aloft.functions.calendar import minute_of_day

RECENT_MINUTES = 120
DAY = 1440


def planned_minute(date: Column, hhmm: Column) -> Column:
    """Minutes from 1970 to a scheduled departure; null unless the time is within 0 to 2400."""
    return F.when(hhmm.between(0, 2400), F.unix_date(date).cast("bigint") * DAY + minute_of_day(hhmm))


def recent_delays(departures: DataFrame, window: int = RECENT_MINUTES) -> DataFrame:
    """Delays known at each planned minute of an airport: ``origin``, ``planned``, ``recent_flights``, ``recent_mean_delay``.

    ``departures`` has ``origin``, ``planned`` (minutes, see ``planned_minute``)
    and ``dep_delay``.  A departure counts at a later planned minute once it has
    left, and for ``window`` minutes from then.  That is one stretch of minutes
    per departure, so a sweep over each airport's day adds it at its first minute
    and takes it away after its last one; no departure is compared with another.
    Equal changes are added up first, so a day's sweep has at most a few rows per minute.
    """
    known = departures.where(F.col("planned").isNotNull() & F.col("dep_delay").isNotNull())
    left = F.col("planned") + F.col("dep_delay")
    first = F.greatest(F.col("planned") + 1, F.ceil(left).cast("bigint"))
    stretches = known.select("origin", "dep_delay", first.alias("low"), F.floor(left + window).cast("bigint").alias("high")) \
        .where("low <= high")
    # A stretch that crosses midnight goes on as a second one, so that days can be swept apart.
    days = F.transform(F.sequence(F.floor(F.col("low") / DAY), F.floor(F.col("high") / DAY)), lambda d: F.struct(
        F.greatest(F.col("low"), d * DAY).alias("low"), F.least(F.col("high"), d * DAY + DAY - 1).alias("high")))
    changes = stretches.select("origin", "dep_delay", F.explode(days).alias("s")).select("origin", F.explode(F.array(
        F.struct(F.floor(F.col("s.low") / DAY).alias("day"), F.col("s.low").alias("minute"), F.lit(1).alias("n"),
                 F.col("dep_delay").alias("delay")),
        F.struct(F.floor(F.col("s.low") / DAY).alias("day"), (F.col("s.high") + 1).alias("minute"), F.lit(-1).alias("n"),
                 (-F.col("dep_delay")).alias("delay")))).alias("c")).select("origin", "c.*")
    asked = known.select("origin", F.floor(F.col("planned") / DAY).alias("day"), F.col("planned").alias("minute"),
                         F.lit(0).alias("n"), F.lit(0.0).alias("delay"), F.lit(True).alias("asked"))
    by_minute = changes.withColumn("asked", F.lit(False)).unionByName(asked).groupBy("origin", "day", "minute").agg(
        F.sum("n").alias("n"), F.sum("delay").alias("delay"), F.max("asked").alias("asked"))
    so_far = Window.partitionBy("origin", "day").orderBy("minute").rowsBetween(Window.unboundedPreceding, 0)
    return by_minute.select("origin", F.col("minute").alias("planned"), "asked", F.sum("n").over(so_far).alias("recent_flights"),
                            F.sum("delay").over(so_far).alias("delay")).where("asked and recent_flights > 0").select(
        "origin", "planned", "recent_flights", (F.col("delay") / F.col("recent_flights")).alias("recent_mean_delay"))
