"""Trips behind repeated requests: served at once, served after asking again, or lost."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hailcast.functions.columns import hour_bucket, is_completed

_DAY = ["rider_id", "city", "day"]


def _carried(rides: DataFrame, value: str, name: str) -> DataFrame:
    """For each rider, city and day: the latest non-null ``value`` of the days before, as ``name``.

    A row for each day instead of each ride, so an account with very many rides has short histories here.
    """
    last = rides.groupBy(*_DAY).agg(F.max_by(value, F.when(F.col(value).isNotNull(), F.col("at"))).alias("last"))
    before = Window.partitionBy("rider_id", "city").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    return last.select(*_DAY, F.last("last", ignorenulls=True).over(before).alias(name))


def lost_demand(rides: DataFrame, minutes: int = 30) -> DataFrame:
    """Per city and hour of a trip's first request: trips, their requests, how they ended, and the fares lost.

    A ride repeats the rider's previous one in the city if that wasn't completed and was requested at most
    ``minutes`` earlier. A trip is a ride with all repeats that follow it. Rides without a rider are trips of their own.

    Only rides of one rider, city and day share a window; what the day before left behind is joined to them.
    """
    columns = ["rider_id", "city", "ride_status", "final_fare", F.col("request_ts").cast("date").alias("day"), F.struct("request_ts", "ride_id").alias("at")]
    known = rides.where("rider_id IS NOT NULL").select(*columns, F.struct("request_ts", "ride_status").alias("one"))
    day = Window.partitionBy(*_DAY).orderBy("at")
    linked = known.withColumn("here", F.lag("one").over(day)).join(_carried(known, "one", "carried"), _DAY).withColumn("previous", F.coalesce("here", "carried"))
    repeats = (F.col("previous.ride_status") != "completed") & (F.col("at.request_ts") <= F.col("previous.request_ts") + F.expr(f"INTERVAL '{int(minutes)}' MINUTE"))
    started = linked.withColumn("start", F.when(~F.coalesce(repeats, F.lit(False)), F.col("at")))
    own = F.last("start", ignorenulls=True).over(day.rowsBetween(Window.unboundedPreceding, 0))
    placed = started.withColumn("own", own).join(_carried(started, "start", "earlier"), _DAY).withColumn("trip", F.coalesce("own", "earlier"))
    chains = placed.groupBy("rider_id", "city", "trip").agg(
        F.count("*").alias("requests"), F.min_by("ride_status", "at").alias("first"), F.max_by("ride_status", "at").alias("last"), F.max_by("final_fare", "at").alias("fare")
    ).select("city", F.col("trip.request_ts").alias("asked"), "requests", "first", "last", "fare")
    single = rides.where("rider_id IS NULL").select("city", F.col("request_ts").alias("asked"), F.lit(1).alias("requests"), F.col("ride_status").alias("first"), F.col("ride_status").alias("last"), F.col("final_fare").alias("fare"))
    # Nothing repeats a completed ride, so only a trip's last ride can be completed.
    served, at_once = F.col("last") == "completed", F.col("first") == "completed"
    return chains.union(single).groupBy("city", hour_bucket("asked").alias("hour_bucket")).agg(
        F.count("*").alias("trips"), F.sum("requests").alias("requests"), F.count_if(at_once).alias("served_first"),
        F.count_if(served & ~at_once).alias("served_later"), F.count_if(~served).alias("lost"),
        F.coalesce(F.sum(F.when(~served, F.col("fare"))), F.lit(0)).cast("decimal(18,2)").alias("lost_fare"),
    )


LOST_DEMAND_SQL = """
WITH linked AS (
  SELECT *, coalesce(lag(ride_status) OVER w <> 'completed' AND request_ts <= lag(request_ts) OVER w + INTERVAL 30 MINUTE AND rider_id IS NOT NULL, false) AS repeats
  FROM rides WINDOW w AS (PARTITION BY rider_id, city ORDER BY request_ts, ride_id)
), numbered AS (
  SELECT *, CASE WHEN rider_id IS NULL THEN ride_id ELSE count(*) FILTER (NOT repeats) OVER (PARTITION BY rider_id, city ORDER BY request_ts, ride_id) END AS trip
  FROM linked
), trips AS (
  SELECT city, min(request_ts) AS asked, count(*) AS requests, arg_min(ride_status, (request_ts, ride_id)) = 'completed' AS at_once,
         bool_or(ride_status = 'completed') AS served, arg_max(final_fare, (request_ts, ride_id)) AS fare
  FROM numbered GROUP BY rider_id, city, trip
)
SELECT city, date_trunc('hour', asked) AS hour_bucket, count(*) AS trips, CAST(sum(requests) AS BIGINT) AS requests,
       count(*) FILTER (at_once) AS served_first, count(*) FILTER (served AND NOT at_once) AS served_later,
       count(*) FILTER (NOT served) AS lost, CAST(coalesce(sum(fare) FILTER (NOT served), 0) AS DECIMAL(18, 2)) AS lost_fare
FROM trips GROUP BY 1, 2
"""
