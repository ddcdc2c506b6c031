"""Demand rollups: the hourly rollup and the request-count views derived from rides."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hailcast.functions.columns import (
    city_filter,
    exact_mean,
    hour_bucket,
    is_cancelled,
    is_completed,
    weekday_monday0,
    weekday_sunday0,
)


def as_of_column(as_of) -> Column:
    """The anchor time of a look-back: a given wall-clock time, else the current local time."""
    if as_of is None:
        return F.localtimestamp()
    if isinstance(as_of, Column):
        return as_of.cast(T.TimestampNTZType())
    if isinstance(as_of, (_dt.datetime, _dt.date)):
        as_of = as_of.isoformat(sep=" ") if isinstance(as_of, _dt.datetime) else as_of.isoformat()
    return F.lit(str(as_of)).cast(T.TimestampNTZType())


def latest_request(rides: DataFrame) -> _dt.datetime | None:
    """Time of the latest ride of any city and status, as an anchor that doesn't move with the clock."""
    return rides.agg(F.max("request_ts")).first()[0]


def look_back(rides: DataFrame, days: int | None, as_of=None) -> DataFrame:
    """Rides requested at or after ``as_of`` minus ``days`` days; no upper bound.

    The bound is a plain comparison on ``request_ts``, so it is pushed to the Parquet
    scan and prunes row groups by their statistics.
    """
    if days is None:
        return rides
    cutoff = as_of_column(as_of) - F.make_dt_interval(days=F.lit(int(days)))
    return rides.where(F.col("request_ts") >= cutoff)


def hourly_demand(rides: DataFrame) -> DataFrame:
    """One row per city and hour with a request: requests, completed rides, mean surge, revenue.

    City is grouped exactly as stored. Revenue is null for an hour without a completed ride.
    The aggregate combines map-side, so a hot city or hour costs no skewed shuffle.
    """
    return (
        rides.groupBy(F.col("city"), hour_bucket("request_ts").alias("hour_bucket"))
        .agg(
            F.count(F.lit(1)).alias("ride_requests"),
            F.count_if(is_completed()).alias("completed_rides"),
            exact_mean("surge_multiplier").cast(T.DoubleType()).alias("avg_surge"),
            F.sum(F.when(is_completed(), F.col("final_fare"))).cast(T.DecimalType(18, 2)).alias("revenue"),
        )
    )


def demand_by_hour(rides: DataFrame, city: str | None = None, days: int | None = 30, as_of=None) -> DataFrame:
    """Requests per city, hour of day and weekday (Sunday 0) over a look-back window."""
    kept = look_back(city_filter(rides, city), days, as_of)
    return (
        kept.groupBy(
            F.col("city"),
            F.hour("request_ts").alias("hour_of_day"),
            weekday_sunday0("request_ts").cast(T.IntegerType()).alias("day_of_week"),
        )
        .agg(F.count(F.lit(1)).alias("total_requests"))
        .orderBy("city", "day_of_week", "hour_of_day")
    )


def demand_by_hour_all_time(rides: DataFrame, city: str | None = None) -> DataFrame:
    """Requests per city, hour of day and weekday (Monday 0) over all rides."""
    return (
        city_filter(rides, city)
        .groupBy(
            F.col("city"),
            F.hour("request_ts").alias("hour_of_day"),
            weekday_monday0("request_ts").cast(T.IntegerType()).alias("day_of_week"),
        )
        .agg(F.count(F.lit(1)).alias("total_requests"))
        .orderBy("city", "hour_of_day", "day_of_week")
    )


def demand_patterns(rides: DataFrame) -> DataFrame:
    """All-time total, completed and cancelled rides per city and hour of day."""
    return (
        rides.groupBy(F.col("city"), F.hour("request_ts").alias("hour_of_day"))
        .agg(
            F.count(F.lit(1)).alias("total_rides"),
            F.count_if(is_completed()).alias("completed_rides"),
            F.count_if(is_cancelled()).alias("cancelled_rides"),
        )
        .orderBy("city", "hour_of_day")
    )


def daily_demand(rides: DataFrame, city: str | None = None) -> DataFrame:
    """Requests, completed and cancelled rides per city and calendar day with a request."""
    day = F.col("request_ts").cast(T.DateType())
    return (
        city_filter(rides, city)
        .groupBy(F.col("city"), day.alias("day"))
        .agg(
            F.count(F.lit(1)).alias("total_requests"),
            F.count_if(is_completed()).alias("completed_rides"),
            F.count_if(is_cancelled()).alias("cancelled_rides"),
        )
        .select(
            "city", "day", F.weekday("day").cast(T.IntegerType()).alias("day_of_week"),
            "total_requests", "completed_rides", "cancelled_rides",
        )
        .orderBy("city", "day")
    )


def pickup_cells(rides: DataFrame) -> DataFrame:
    """Rides per city and pickup cell of 0.001 degrees each way."""
    return rides.groupBy(
        F.col("city"),
        F.round("pickup_lat", 3).cast(T.DecimalType(7, 3)).alias("lat_bucket"),
        F.round("pickup_lng", 3).cast(T.DecimalType(7, 3)).alias("lng_bucket"),
    ).agg(F.count(F.lit(1)).alias("demand_count"))


def demand_hotspots(rides: DataFrame, city: str | None = None, days: int | None = 7, as_of=None,
                    top_n: int = 200) -> DataFrame:
    """The ``top_n`` busiest pickup cells (coordinates rounded half away from zero to 3 places).

    Ranking is over all cities together; the sort with a limit is planned as a
    per-partition top-k (TakeOrderedAndProject), not a global sort.
    """
    kept = look_back(city_filter(rides, city), days, as_of)
    return (
        pickup_cells(kept)
        .orderBy(F.desc("demand_count"), "city", "lat_bucket", "lng_bucket")
        .limit(top_n)
    )


def demand_hotspots_all_time(rides: DataFrame, city: str | None = None, top_n: int = 200) -> DataFrame:
    """The ``top_n`` busiest pickup cells over all rides."""
    return demand_hotspots(rides, city=city, days=None, top_n=top_n)


# DuckDB statements over views named after the tables, stating each result independently.
HOURLY_DEMAND_SQL = """
SELECT city,
       date_trunc('hour', request_ts) AS hour_bucket,
       count(*) AS ride_requests,
       count(*) FILTER (WHERE ride_status = 'completed') AS completed_rides,
       sum(surge_multiplier)::DOUBLE / count(surge_multiplier) AS avg_surge,
       CAST(sum(final_fare) FILTER (WHERE ride_status = 'completed') AS DECIMAL(18,2)) AS revenue
FROM rides
GROUP BY 1, 2
"""

DEMAND_BY_HOUR_ALL_TIME_SQL = """
SELECT city,
       CAST(extract(hour FROM request_ts) AS INTEGER) AS hour_of_day,
       CAST(isodow(request_ts) - 1 AS INTEGER) AS day_of_week,
       count(*) AS total_requests
FROM rides
GROUP BY 1, 2, 3
ORDER BY 1, 2, 3
"""

DEMAND_BY_HOUR_SQL = """
SELECT city,
       CAST(extract(hour FROM request_ts) AS INTEGER) AS hour_of_day,
       CAST(dayofweek(request_ts) AS INTEGER) AS day_of_week,
       count(*) AS total_requests
FROM rides
WHERE request_ts >= CAST(current_localtimestamp() AS TIMESTAMP) - INTERVAL 30 DAY
GROUP BY 1, 2, 3
ORDER BY 1, 3, 2
"""

DEMAND_PATTERNS_SQL = """
SELECT city,
       CAST(extract(hour FROM request_ts) AS INTEGER) AS hour_of_day,
       count(*) AS total_rides,
       count(*) FILTER (WHERE ride_status = 'completed') AS completed_rides,
       count(*) FILTER (WHERE ride_status = 'cancelled') AS cancelled_rides
FROM rides
GROUP BY 1, 2
ORDER BY 1, 2
"""

DAILY_DEMAND_SQL = """
SELECT city,
       CAST(request_ts AS DATE) AS day,
       CAST(isodow(CAST(request_ts AS DATE)) - 1 AS INTEGER) AS day_of_week,
       count(*) AS total_requests,
       count(*) FILTER (WHERE ride_status = 'completed') AS completed_rides,
       count(*) FILTER (WHERE ride_status = 'cancelled') AS cancelled_rides
FROM rides
GROUP BY 1, 2, 3
ORDER BY 1, 2
"""

DEMAND_HOTSPOTS_ALL_TIME_SQL = """
SELECT city,
       CAST(round(pickup_lat, 3) AS DECIMAL(7,3)) AS lat_bucket,
       CAST(round(pickup_lng, 3) AS DECIMAL(7,3)) AS lng_bucket,
       count(*) AS demand_count
FROM rides
GROUP BY 1, 2, 3
ORDER BY demand_count DESC, city, lat_bucket, lng_bucket
LIMIT 200
"""

DEMAND_HOTSPOTS_SQL = """
SELECT city,
       CAST(round(pickup_lat, 3) AS DECIMAL(7,3)) AS lat_bucket,
       CAST(round(pickup_lng, 3) AS DECIMAL(7,3)) AS lng_bucket,
       count(*) AS demand_count
FROM rides
WHERE request_ts >= CAST(current_localtimestamp() AS TIMESTAMP) - INTERVAL 7 DAY
GROUP BY 1, 2, 3
ORDER BY demand_count DESC, city, lat_bucket, lng_bucket
LIMIT 200
"""

# The same windows, ending with the latest ride.
DEMAND_BY_HOUR_AS_OF_SQL, DEMAND_HOTSPOTS_AS_OF_SQL = (
    sql.replace("CAST(current_localtimestamp() AS TIMESTAMP)", "(SELECT max(request_ts) FROM rides)")
    for sql in (DEMAND_BY_HOUR_SQL, DEMAND_HOTSPOTS_SQL)
)
