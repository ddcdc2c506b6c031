"""Driver utilisation: the share of a driver's hours online in which a ride was completed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hailcast.functions.columns import hour_bucket, is_completed
from hailcast.session import checkpoint_dir


def _fraction(part: str, whole: str) -> Column:
    return F.try_divide(F.col(part).cast(T.DoubleType()), F.col(whole).cast(T.DoubleType()))


def driver_utilisation(drivers: DataFrame, shifts: DataFrame, rides: DataFrame) -> DataFrame:
    """Per roster driver: clock hours online, those with a completed ride, and their share.

    An hour is active if a session covers any part of it, however many sessions do. Sessions without
    a sign-out, or that last no time, are left out. ``city_utilisation`` is the share over all
    drivers of the home city.

    Sessions and rides become marks on (driver, hour) that one combining aggregate brings
    together, so neither table is joined to the other.
    """
    checkpoint_dir(rides.sparkSession)
    last_moment = F.col("online_to") - F.expr("INTERVAL '0.000001' SECOND")
    hours = F.sequence(hour_bucket("online_from"), hour_bucket(last_moment), F.expr("INTERVAL '1' HOUR"))
    online = shifts.where("online_to > online_from").select("driver_id", F.explode(hours).alias("hour"), F.lit(True).alias("online"))
    riding = rides.where(is_completed() & F.col("driver_id").isNotNull()).select(
        "driver_id", hour_bucket("request_ts").alias("hour"), F.lit(False).alias("online")
    )
    marks = online.union(riding).groupBy("driver_id", "hour").agg(F.max("online").alias("active"), F.min("online").alias("idle"))
    totals = marks.where("active").groupBy("driver_id").agg(
        F.count(F.lit(1)).alias("active_hours"), F.count_if(~F.col("idle")).alias("busy_hours")
    )
    roster = drivers.select("driver_id", "city").join(totals, "driver_id", "left").na.fill(0, ["active_hours", "busy_hours"]).checkpoint()
    cities = roster.groupBy(F.col("city").alias("of_city")).agg(F.sum("active_hours").alias("active"), F.sum("busy_hours").alias("busy"))
    return roster.join(cities, F.col("city").eqNullSafe(F.col("of_city"))).select(
        "driver_id", "city", "active_hours", "busy_hours",
        _fraction("busy_hours", "active_hours").alias("utilisation"),
        _fraction("busy", "active").alias("city_utilisation"),
    )


DRIVER_UTILISATION_SQL = """
WITH active AS (
  SELECT DISTINCT driver_id,
         unnest(generate_series(date_trunc('hour', online_from), online_to - INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR)) AS hour
  FROM driver_shifts WHERE online_to > online_from
), busy AS (
  SELECT DISTINCT driver_id, date_trunc('hour', request_ts) AS hour FROM rides WHERE ride_status = 'completed'
), totals AS (
  SELECT a.driver_id, count(*) AS active_hours, count(b.hour) AS busy_hours
  FROM active a LEFT JOIN busy b ON a.driver_id = b.driver_id AND a.hour = b.hour GROUP BY a.driver_id
), roster AS (
  SELECT d.driver_id, d.city, coalesce(active_hours, 0) AS active_hours, coalesce(busy_hours, 0) AS busy_hours
  FROM drivers d LEFT JOIN totals t ON d.driver_id = t.driver_id
)
SELECT *, busy_hours / nullif(active_hours, 0) AS utilisation,
       CAST(sum(busy_hours) OVER c AS DOUBLE) / nullif(sum(active_hours) OVER c, 0) AS city_utilisation
FROM roster WINDOW c AS (PARTITION BY city)
"""
