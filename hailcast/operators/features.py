"""Time-series features over the hourly demand rollup, for every city in one pass.

A city's series is its rollup rows ordered by ``hour_bucket``. By default hours without
rides have no row, so lags and rolling windows count rows, not clock hours; the
gap-filled series adds those hours with zero demand so that they count true hours.
All windows share one specification (``partitionBy("city").orderBy("hour_bucket")``),
so Spark sorts each city's rows once and evaluates every lag and frame in one Window
node; a city's series is bounded by the hours it spans.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hailcast.functions.columns import weekday_monday0
from hailcast.schemas import HOURLY_COLUMNS

LAGS = (1, 2, 3, 24, 48, 168)
ROLLING_WINDOWS = (3, 24, 168)

CALENDAR_COLUMNS = ["hour_of_day", "day_of_week", "is_weekend"]
CYCLICAL_COLUMNS = ["hour_sin", "hour_cos", "dow_sin", "dow_cos"]
LAG_COLUMNS = [f"lag_{k}h" for k in LAGS]
ROLLING_COLUMNS = [c for n in ROLLING_WINDOWS for c in (f"rolling_mean_{n}h", f"rolling_std_{n}h")]
TARGET = "y"


def _series_window():
    return Window.partitionBy("city").orderBy("hour_bucket")


def demand_series(hourly: DataFrame, city: str | None = None, ordered: bool = True) -> DataFrame:
    """A city's (or every city's) rollup rows in time order, demand coerced to a number.

    Null or non-numeric ``ride_requests`` becomes 0; missing hours are not added.
    ``ordered=False`` skips the final sort when the series only feeds the windows,
    which partition and sort by city themselves.
    """
    if city is not None:
        hourly = hourly.where(F.col("city") == F.lit(city))
    demand = F.coalesce(F.col("ride_requests").try_cast(T.LongType()), F.lit(0)).cast(T.LongType())
    series = hourly.select(
        "city", "hour_bucket", demand.alias("ride_requests"),
        "completed_rides", "avg_surge", "revenue",
    )
    return series.orderBy("city", "hour_bucket") if ordered else series


def demand_series_gap_filled(hourly: DataFrame, city: str | None = None, ordered: bool = True) -> DataFrame:
    """The series with every hour between each city's first and last hour, added hours at zero.

    The hour spine is generated per city from its first and last hour (one row per city
    exploded), then outer-joined to the rollup on (city, hour).
    """
    series = demand_series(hourly, city, ordered=False)
    spine = (
        series.groupBy("city")
        .agg(F.min("hour_bucket").alias("first"), F.max("hour_bucket").alias("last"))
        .select(
            "city",
            F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 HOUR"))).alias("hour_bucket"),
        )
    )
    filled = spine.join(series, ["city", "hour_bucket"], "left").select(
        "city", "hour_bucket",
        F.coalesce("ride_requests", F.lit(0)).cast(T.LongType()).alias("ride_requests"),
        F.coalesce("completed_rides", F.lit(0)).cast(T.LongType()).alias("completed_rides"),
        "avg_surge", "revenue",
    )
    return filled.orderBy("city", "hour_bucket") if ordered else filled


def calendar_columns() -> list[Column]:
    dow = weekday_monday0("hour_bucket")
    return [
        F.hour("hour_bucket").cast(T.IntegerType()).alias("hour_of_day"),
        dow.cast(T.IntegerType()).alias("day_of_week"),
        (dow >= 5).cast(T.IntegerType()).alias("is_weekend"),
    ]


def cyclical_columns() -> list[Column]:
    hour = F.hour("hour_bucket").cast(T.DoubleType())
    dow = weekday_monday0("hour_bucket").cast(T.DoubleType())
    two_pi = F.lit(2.0 * math.pi)
    return [
        F.sin(two_pi * hour / F.lit(24.0)).alias("hour_sin"),
        F.cos(two_pi * hour / F.lit(24.0)).alias("hour_cos"),
        F.sin(two_pi * dow / F.lit(7.0)).alias("dow_sin"),
        F.cos(two_pi * dow / F.lit(7.0)).alias("dow_cos"),
    ]


def lag_columns(value: str = "ride_requests") -> list[Column]:
    w = _series_window()
    return [F.lag(F.col(value), k).over(w).cast(T.DoubleType()).alias(f"lag_{k}h") for k in LAGS]


def rolling_columns(value: str = "ride_requests", kinds=("mean", "std")) -> list[Column]:
    """Mean and sample standard deviation of the previous ``n`` rows, null until ``n`` precede."""
    out = []
    x = F.col(value).cast(T.DoubleType())
    for n in ROLLING_WINDOWS:
        frame = _series_window().rowsBetween(-n, -1)
        full = F.count(x).over(frame) == F.lit(n)
        if "mean" in kinds:
            out.append(F.when(full, F.avg(x).over(frame)).alias(f"rolling_mean_{n}h"))
        if "std" in kinds:
            out.append(F.when(full, F.stddev_samp(x).over(frame)).alias(f"rolling_std_{n}h"))
    return out


def calendar_features(series: DataFrame) -> DataFrame:
    return series.select("city", "hour_bucket", *calendar_columns())


def cyclical_features(series: DataFrame) -> DataFrame:
    return series.select("city", "hour_bucket", *cyclical_columns())


def lag_features(series: DataFrame) -> DataFrame:
    return series.select("city", "hour_bucket", *lag_columns())


def rolling_mean_features(series: DataFrame) -> DataFrame:
    return series.select("city", "hour_bucket", *rolling_columns(kinds=("mean",)))


def rolling_std_features(series: DataFrame) -> DataFrame:
    return series.select("city", "hour_bucket", *rolling_columns(kinds=("std",)))


def feature_columns() -> list[str]:
    """The 19 model inputs, in order."""
    return [*CALENDAR_COLUMNS, *CYCLICAL_COLUMNS, *LAG_COLUMNS, *ROLLING_COLUMNS]


def with_features(series: DataFrame) -> DataFrame:
    """The series with all 19 features and ``y``, before any row is dropped."""
    return series.select(
        *HOURLY_COLUMNS,
        *calendar_columns(),
        *cyclical_columns(),
        *lag_columns(),
        *rolling_columns(),
        F.col("ride_requests").cast(T.DoubleType()).alias(TARGET),
    )


def feature_frame(series: DataFrame) -> DataFrame:
    """Model-ready rows: features computed over the whole series, then rows with any null dropped."""
    return with_features(series).dropna(how="any")


def feature_frame_gap_filled(gap_filled: DataFrame) -> DataFrame:
    """Model-ready rows over a gap-filled series; only a null feature drops a row."""
    return with_features(gap_filled).dropna(how="any", subset=feature_columns())


# DuckDB statements for the features over the hourly rollup of rides.
_HOURLY_CTE = """
WITH h AS (
  SELECT city, date_trunc('hour', request_ts) AS hour_bucket,
         count(*) AS ride_requests,
         count(*) FILTER (WHERE ride_status = 'completed') AS completed_rides,
         sum(surge_multiplier)::DOUBLE / count(surge_multiplier) AS avg_surge,
         CAST(sum(final_fare) FILTER (WHERE ride_status = 'completed') AS DECIMAL(18,2)) AS revenue
  FROM rides GROUP BY 1, 2
)
"""

DEMAND_SERIES_SQL = _HOURLY_CTE + "SELECT * FROM h ORDER BY city, hour_bucket"

DEMAND_SERIES_GAP_FILLED_SQL = _HOURLY_CTE + """
, spine AS (
  SELECT city, unnest(generate_series(min(hour_bucket), max(hour_bucket), INTERVAL 1 HOUR)) AS hour_bucket
  FROM h GROUP BY city
)
SELECT s.city, s.hour_bucket,
       coalesce(h.ride_requests, 0) AS ride_requests,
       coalesce(h.completed_rides, 0) AS completed_rides,
       h.avg_surge, h.revenue
FROM spine s LEFT JOIN h ON s.city = h.city AND s.hour_bucket = h.hour_bucket
ORDER BY 1, 2
"""

CALENDAR_FEATURES_SQL = _HOURLY_CTE + """
SELECT city, hour_bucket,
       CAST(extract(hour FROM hour_bucket) AS INTEGER) AS hour_of_day,
       CAST(isodow(hour_bucket) - 1 AS INTEGER) AS day_of_week,
       CAST(CASE WHEN isodow(hour_bucket) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS is_weekend
FROM h
"""

CYCLICAL_FEATURES_SQL = _HOURLY_CTE + """
SELECT city, hour_bucket,
       sin(2 * pi() * extract(hour FROM hour_bucket) / 24) AS hour_sin,
       cos(2 * pi() * extract(hour FROM hour_bucket) / 24) AS hour_cos,
       sin(2 * pi() * (isodow(hour_bucket) - 1) / 7) AS dow_sin,
       cos(2 * pi() * (isodow(hour_bucket) - 1) / 7) AS dow_cos
FROM h
"""

LAG_FEATURES_SQL = _HOURLY_CTE + """
SELECT city, hour_bucket,
       (lag(ride_requests, 1) OVER w)::DOUBLE AS lag_1h,
       (lag(ride_requests, 2) OVER w)::DOUBLE AS lag_2h,
       (lag(ride_requests, 3) OVER w)::DOUBLE AS lag_3h,
       (lag(ride_requests, 24) OVER w)::DOUBLE AS lag_24h,
       (lag(ride_requests, 48) OVER w)::DOUBLE AS lag_48h,
       (lag(ride_requests, 168) OVER w)::DOUBLE AS lag_168h
FROM h WINDOW w AS (PARTITION BY city ORDER BY hour_bucket)
"""

ROLLING_MEAN_FEATURES_SQL = _HOURLY_CTE + """
SELECT city, hour_bucket,
       CASE WHEN count(*) OVER w3 = 3 THEN avg(ride_requests) OVER w3 END AS rolling_mean_3h,
       CASE WHEN count(*) OVER w24 = 24 THEN avg(ride_requests) OVER w24 END AS rolling_mean_24h,
       CASE WHEN count(*) OVER w168 = 168 THEN avg(ride_requests) OVER w168 END AS rolling_mean_168h
FROM h WINDOW
  w3 AS (PARTITION BY city ORDER BY hour_bucket ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING),
  w24 AS (PARTITION BY city ORDER BY hour_bucket ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING),
  w168 AS (PARTITION BY city ORDER BY hour_bucket ROWS BETWEEN 168 PRECEDING AND 1 PRECEDING)
"""

ROLLING_STD_FEATURES_SQL = _HOURLY_CTE + """
SELECT city, hour_bucket,
       CASE WHEN count(*) OVER w3 = 3 THEN stddev_samp(ride_requests) OVER w3 END AS rolling_std_3h,
       CASE WHEN count(*) OVER w24 = 24 THEN stddev_samp(ride_requests) OVER w24 END AS rolling_std_24h,
       CASE WHEN count(*) OVER w168 = 168 THEN stddev_samp(ride_requests) OVER w168 END AS rolling_std_168h
FROM h WINDOW
  w3 AS (PARTITION BY city ORDER BY hour_bucket ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING),
  w24 AS (PARTITION BY city ORDER BY hour_bucket ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING),
  w168 AS (PARTITION BY city ORDER BY hour_bucket ROWS BETWEEN 168 PRECEDING AND 1 PRECEDING)
"""

_FEATURE_SELECT = """
SELECT city, hour_bucket, ride_requests, completed_rides, avg_surge, revenue,
       CAST(extract(hour FROM hour_bucket) AS INTEGER) AS hour_of_day,
       CAST(isodow(hour_bucket) - 1 AS INTEGER) AS day_of_week,
       CAST(CASE WHEN isodow(hour_bucket) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS is_weekend,
       sin(2 * pi() * extract(hour FROM hour_bucket) / 24) AS hour_sin,
       cos(2 * pi() * extract(hour FROM hour_bucket) / 24) AS hour_cos,
       sin(2 * pi() * (isodow(hour_bucket) - 1) / 7) AS dow_sin,
       cos(2 * pi() * (isodow(hour_bucket) - 1) / 7) AS dow_cos,
       (lag(ride_requests, 1) OVER w)::DOUBLE AS lag_1h,
       (lag(ride_requests, 2) OVER w)::DOUBLE AS lag_2h,
       (lag(ride_requests, 3) OVER w)::DOUBLE AS lag_3h,
       (lag(ride_requests, 24) OVER w)::DOUBLE AS lag_24h,
       (lag(ride_requests, 48) OVER w)::DOUBLE AS lag_48h,
       (lag(ride_requests, 168) OVER w)::DOUBLE AS lag_168h,
       CASE WHEN count(*) OVER w3 = 3 THEN avg(ride_requests) OVER w3 END AS rolling_mean_3h,
       CASE WHEN count(*) OVER w3 = 3 THEN stddev_samp(ride_requests) OVER w3 END AS rolling_std_3h,
       CASE WHEN count(*) OVER w24 = 24 THEN avg(ride_requests) OVER w24 END AS rolling_mean_24h,
       CASE WHEN count(*) OVER w24 = 24 THEN stddev_samp(ride_requests) OVER w24 END AS rolling_std_24h,
       CASE WHEN count(*) OVER w168 = 168 THEN avg(ride_requests) OVER w168 END AS rolling_mean_168h,
       CASE WHEN count(*) OVER w168 = 168 THEN stddev_samp(ride_requests) OVER w168 END AS rolling_std_168h,
       ride_requests::DOUBLE AS y
FROM {src} WINDOW
  w AS (PARTITION BY city ORDER BY hour_bucket),
  w3 AS (PARTITION BY city ORDER BY hour_bucket ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING),
  w24 AS (PARTITION BY city ORDER BY hour_bucket ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING),
  w168 AS (PARTITION BY city ORDER BY hour_bucket ROWS BETWEEN 168 PRECEDING AND 1 PRECEDING)
"""

FEATURE_FRAME_SQL = _HOURLY_CTE + ", f AS (" + _FEATURE_SELECT.format(src="h") + """)
SELECT * FROM f WHERE COLUMNS(*) IS NOT NULL ORDER BY city, hour_bucket
"""

FEATURE_FRAME_GAP_FILLED_SQL = _HOURLY_CTE + """
, spine AS (
  SELECT city, unnest(generate_series(min(hour_bucket), max(hour_bucket), INTERVAL 1 HOUR)) AS hour_bucket
  FROM h GROUP BY city
), g AS (
  SELECT s.city, s.hour_bucket,
         coalesce(h.ride_requests, 0) AS ride_requests,
         coalesce(h.completed_rides, 0) AS completed_rides,
         h.avg_surge, h.revenue
  FROM spine s LEFT JOIN h ON s.city = h.city AND s.hour_bucket = h.hour_bucket
), f AS (""" + _FEATURE_SELECT.format(src="g") + """)
SELECT * FROM f WHERE lag_168h IS NOT NULL AND rolling_mean_168h IS NOT NULL AND rolling_std_168h IS NOT NULL
ORDER BY city, hour_bucket
"""
