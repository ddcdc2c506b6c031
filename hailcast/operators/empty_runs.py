"""How far drivers travel without a passenger, between one drop and the next pickup."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hailcast.functions.columns import is_completed

EARTH_RADIUS_KM = 6371


def great_circle_km(lat: str, lng: str, to_lat: str, to_lng: str) -> Column:
    """Distance on a sphere between two points in degrees."""
    a, b = F.radians(F.col(lat).cast("double")), F.radians(F.col(to_lat).cast("double"))
    across = F.radians((F.col(to_lng) - F.col(lng)).cast("double"))
    chord = F.pow(F.sin((b - a) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin(across / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(chord > 1, 1.0).otherwise(chord)))


def online_periods(shifts: DataFrame) -> DataFrame:
    """``driver_id, online_from, online_to``: sessions that overlap or touch joined to one, those that last no time left out.

    A window holds the different sessions of one driver.
    """
    sessions = shifts.where("online_to > online_from").select("driver_id", "online_from", "online_to").distinct()
    driver = Window.partitionBy("driver_id").orderBy("online_from", "online_to")
    until = F.max("online_to").over(driver.rowsBetween(Window.unboundedPreceding, -1))
    begun = sessions.withColumn("until", until).withColumn("begun", F.when(F.col("until").isNull() | (F.col("online_from") > F.col("until")), F.col("online_from")))
    period = F.last("begun", ignorenulls=True).over(driver.rowsBetween(Window.unboundedPreceding, 0))
    return begun.withColumn("period", period).groupBy("driver_id", F.col("period").alias("online_from")).agg(F.max("online_to").alias("online_to"))


def driver_empty_distance(shifts: DataFrame, rides: DataFrame) -> DataFrame:
    """Per driver: completed rides while online, their distance, the empty distance between them and its share.

    Periods are cut into days, so that a ride meets only those of its driver and day. Empty runs don't
    cross the end of a period. A window holds one driver's rides of a period and day; the last drop of
    the days before is joined to the day's first ride.
    """
    days = F.explode(F.expr("sequence(CAST(online_from AS DATE), CAST(online_to - INTERVAL '0.000001' SECOND AS DATE))")).alias("day")
    periods = online_periods(shifts).select("driver_id", "online_from", "online_to", days)
    columns = ["driver_id", "distance_km", "pickup_lat", "pickup_lng", F.struct("drop_lat", "drop_lng").alias("drop"), F.struct("request_ts", "ride_id").alias("at")]
    paid = rides.where(is_completed()).select(*columns, F.col("request_ts").cast("date").alias("day"))
    used = paid.join(periods, ["driver_id", "day"]).where("at.request_ts >= online_from AND at.request_ts < online_to")
    key = ["driver_id", "online_from", "day"]
    before = Window.partitionBy("driver_id", "online_from").orderBy("day")
    carried = used.groupBy(*key).agg(F.max_by("drop", "at").alias("last")).select(*key, F.lag("last").over(before).alias("carried"))
    here = F.lag("drop").over(Window.partitionBy(*key).orderBy("at"))
    runs = used.withColumn("here", here).join(carried, key).withColumn("from", F.coalesce("here", "carried"))
    totals = runs.groupBy("driver_id").agg(
        F.count("*").alias("rides"), F.sum("distance_km").cast("decimal(18,2)").alias("paid_km"),
        F.coalesce(F.sum(great_circle_km("from.drop_lat", "from.drop_lng", "pickup_lat", "pickup_lng")), F.lit(0.0)).alias("empty_km"),
    )
    return totals.withColumn("empty_share", F.try_divide("empty_km", F.col("empty_km") + F.col("paid_km").cast("double")))


DRIVER_EMPTY_DISTANCE_SQL = """
WITH sessions AS (
  SELECT driver_id, online_from AS a, online_to AS b,
         max(online_to) OVER (PARTITION BY driver_id ORDER BY online_from, online_to ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS until
  FROM driver_shifts WHERE online_to > online_from
), periods AS (
  SELECT driver_id, min(a) AS a, max(b) AS b
  FROM (SELECT *, count(*) FILTER (until IS NULL OR a > until) OVER (PARTITION BY driver_id ORDER BY a, b ROWS UNBOUNDED PRECEDING) AS nth FROM sessions)
  GROUP BY driver_id, nth
), used AS (
  SELECT r.*, lag(drop_lat) OVER w AS lat, lag(drop_lng) OVER w AS lng
  FROM rides r JOIN periods p ON r.driver_id = p.driver_id AND request_ts >= a AND request_ts < b
  WHERE ride_status = 'completed' WINDOW w AS (PARTITION BY r.driver_id, a ORDER BY request_ts, ride_id)
), runs AS (
  SELECT driver_id, distance_km, 2 * 6371 * asin(sqrt(sin(radians(pickup_lat - lat) / 2) ** 2
         + cos(radians(lat)) * cos(radians(pickup_lat)) * sin(radians(pickup_lng - lng) / 2) ** 2)) AS empty
  FROM used
)
SELECT driver_id, count(*), CAST(sum(distance_km) AS DECIMAL(18, 2)), coalesce(sum(empty), 0),
       coalesce(sum(empty), 0) / nullif(coalesce(sum(empty), 0) + CAST(sum(distance_km) AS DOUBLE), 0)
FROM runs GROUP BY driver_id
"""
