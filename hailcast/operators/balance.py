"""Drivers' online time against ride requests, per city and hour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hailcast.functions.columns import hour_bucket


def _last_hour(end: str) -> Column:
    """The clock hour that holds the last moment before ``end``."""
    return hour_bucket(F.expr(f"{end} - INTERVAL '0.000001' SECOND"))


def online_time(shifts: DataFrame) -> DataFrame:
    """``driver_id, hour, seconds, first``: drivers' online time by clock hour, overlapping sessions counted once.

    A driver has a row for each separate stretch within an hour; ``first`` marks one of them. Sessions without
    a sign-out, or that last no time, are left out. Sessions are cut at midnight and made free of overlaps
    before they are cut into hours, so that only whole stretches are sorted, those of one driver and day together.
    """
    days = F.sequence(F.to_date("online_from"), F.to_date(F.expr("online_to - INTERVAL '0.000001' SECOND")))
    cut = shifts.where("online_to > online_from").select("driver_id", "online_from", "online_to", F.explode(days).alias("day"))
    parts = cut.select("driver_id", "day", F.greatest("online_from", F.col("day").cast("timestamp_ntz")).alias("a"),
                       F.least("online_to", F.date_add("day", 1).cast("timestamp_ntz")).alias("b"))
    earlier = Window.partitionBy("driver_id", "day").orderBy("a", "b").rowsBetween(Window.unboundedPreceding, -1)
    new = parts.withColumn("until", F.max("b").over(earlier)).withColumn("a", F.greatest("a", "until")).where("b > a")
    hours = new.withColumn("hour", F.explode(F.sequence(hour_bucket("a"), _last_hour("b"), F.expr("INTERVAL '1' HOUR"))))
    time = F.least("b", F.expr("hour + INTERVAL '1' HOUR")) - F.greatest("a", "hour")
    seconds = F.expr("3600 * extract(HOUR FROM time) + 60 * extract(MINUTE FROM time) + extract(SECOND FROM time)")
    return hours.withColumn("time", time).select(
        "driver_id", "hour", seconds.alias("seconds"), F.coalesce(_last_hour("until") != F.col("hour"), F.lit(True)).alias("first")
    )


def supply_demand_balance(drivers: DataFrame, shifts: DataFrame, rides: DataFrame) -> DataFrame:
    """Per city and hour: drivers online and their hours, requests, those without a driver, and requests per driver hour.

    Drivers count for their home city; sessions of drivers outside the roster don't count.
    """
    supply = online_time(shifts).join(drivers.select("driver_id", "city"), "driver_id").groupBy("city", F.col("hour").alias("hour_bucket")).agg(
        F.count_if("first").alias("online_drivers"), (F.sum("seconds").cast("double") / 3600).alias("driver_hours")
    )
    demand = rides.groupBy("city", hour_bucket("request_ts").alias("hour_bucket")).agg(
        F.count("*").alias("requests"), F.count_if(F.col("ride_status") == "no_driver").alias("unserved")
    )
    both = supply.join(demand, ["city", "hour_bucket"], "full").na.fill(0, ["online_drivers", "driver_hours", "requests", "unserved"])
    return both.select("city", "hour_bucket", "online_drivers", "driver_hours", "requests", "unserved",
                       F.try_divide("requests", "driver_hours").alias("requests_per_driver_hour"))


SUPPLY_DEMAND_BALANCE_SQL = """
WITH sessions AS (
  SELECT driver_id, online_from AS a, online_to AS b,
         max(online_to) OVER (PARTITION BY driver_id ORDER BY online_from, online_to ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS until
  FROM driver_shifts WHERE online_to > online_from
), periods AS (
  SELECT driver_id, min(a) AS a, max(b) AS b
  FROM (SELECT *, count(*) FILTER (until IS NULL OR a > until) OVER (PARTITION BY driver_id ORDER BY a, b) AS nth FROM sessions)
  GROUP BY driver_id, nth
), cut AS (
  SELECT driver_id, a, b, unnest(generate_series(date_trunc('hour', a), b - INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR)) AS h FROM periods
), supply AS (
  SELECT city, h AS hour_bucket, count(DISTINCT driver_id) AS online_drivers,
         sum(epoch(least(b, h + INTERVAL 1 HOUR)) - epoch(greatest(a, h))) / 3600 AS driver_hours
  FROM cut JOIN drivers USING (driver_id) GROUP BY ALL
), demand AS (
  SELECT city, date_trunc('hour', request_ts) AS hour_bucket, count(*) AS requests, count(*) FILTER (ride_status = 'no_driver') AS unserved
  FROM rides GROUP BY ALL
)
SELECT city, hour_bucket, coalesce(online_drivers, 0), coalesce(driver_hours, 0), coalesce(requests, 0), coalesce(unserved, 0),
       coalesce(requests, 0) / driver_hours
FROM supply FULL JOIN demand USING (city, hour_bucket)
"""
