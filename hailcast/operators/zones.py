"""Demand zones: neighbouring busy pickup cells joined to areas of any shape."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hailcast.operators.components import connected_components
from hailcast.operators.demand import pickup_cells
from hailcast.session import checkpoint_dir


def busy_cells(rides: DataFrame, factor: float = 2) -> DataFrame:
    """The pickup cells with at least ``factor`` times the rides of their city's mean cell."""
    cells = pickup_cells(rides)
    cities = cells.groupBy("city").agg(F.count("*").alias("used"), F.sum("demand_count").alias("rides"))
    busy = F.col("demand_count") * F.col("used") >= F.lit(Decimal(str(factor))) * F.col("rides")
    return cells.join(cities, "city").where(busy).select(*cells.columns)


def pickup_zones(rides: DataFrame, factor: float = 2) -> DataFrame:
    """One row per zone: its busiest cell, how many cells and rides it has, and its bounds.

    Busy cells of a city that touch, also at a corner, belong to one zone. Only busy cells are
    linked, each to at most eight others, so the graph grows with the area served, not with the rides.
    """
    checkpoint_dir(rides.sparkSession)
    name = F.concat_ws(",", "lat_bucket", "lng_bucket", "city")
    busy = busy_cells(rides, factor).withColumn("node", name).checkpoint()
    # Half of the neighbours will do, as each link is found from one of its ends.
    steps = F.explode(F.expr("array((0, 1), (1, 0), (1, 1), (1, -1))")).alias("step")
    moved = busy.select("city", "lat_bucket", "lng_bucket", F.col("node").alias("a"), steps).selectExpr(
        "city", "CAST(lat_bucket + 0.001 * step.col1 AS DECIMAL(7, 3)) AS lat_bucket", "CAST(lng_bucket + 0.001 * step.col2 AS DECIMAL(7, 3)) AS lng_bucket", "a"
    )
    links = moved.join(busy.withColumnRenamed("node", "b"), ["city", "lat_bucket", "lng_bucket"]).select("a", "b")
    placed = busy.join(connected_components(links), "node", "left").withColumn("zone", F.coalesce("component", "node"))
    first = F.max_by(F.struct("lat_bucket", "lng_bucket"), F.struct("demand_count", -F.col("lat_bucket"), -F.col("lng_bucket")))
    zones = placed.groupBy("city", "zone").agg(
        first.alias("first"), F.count("*").alias("cells"), F.sum("demand_count").alias("demand_count"),
        F.min("lat_bucket").alias("south"), F.max("lat_bucket").alias("north"), F.min("lng_bucket").alias("west"), F.max("lng_bucket").alias("east"),
    )
    return zones.select("city", "first.*", "cells", "demand_count", "south", "north", "west", "east")


PICKUP_ZONES_SQL = """
WITH RECURSIVE cells AS (
  SELECT city, CAST(round(pickup_lat, 3) AS DECIMAL(7, 3)) AS lat, CAST(round(pickup_lng, 3) AS DECIMAL(7, 3)) AS lng, count(*) AS n
  FROM rides GROUP BY ALL
), busy AS (
  SELECT * FROM cells QUALIFY n * count(*) OVER (PARTITION BY city) >= 2 * sum(n) OVER (PARTITION BY city)
), reached AS (
  SELECT city, lat, lng, lat AS to_lat, lng AS to_lng FROM busy
  UNION
  SELECT r.city, r.lat, r.lng, b.lat, b.lng
  FROM reached r JOIN busy b ON b.city = r.city AND abs(b.lat - r.to_lat) <= 0.001 AND abs(b.lng - r.to_lng) <= 0.001
), zoned AS (
  SELECT city, lat, lng, min((to_lat, to_lng)) AS zone FROM reached GROUP BY ALL
)
SELECT city, arg_max(lat, (n, -lat, -lng)), arg_max(lng, (n, -lat, -lng)), count(*), CAST(sum(n) AS BIGINT), min(lat), max(lat), min(lng), max(lng)
FROM zoned JOIN busy USING (city, lat, lng) GROUP BY city, zone
"""
