"""Surge pricing views: per city-hour surge and cancellation, peaks, curve and correlation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hailcast.functions.columns import (
    city_filter,
    exact_mean,
    hour_bucket,
    is_cancelled,
    pct,
    rounded_pct,
)


def surge_by_hour(rides: DataFrame, city: str | None = None) -> DataFrame:
    """Per city and hour: exact mean surge (decimal), rides and cancelled rides.

    The shared aggregate behind the surge views; it keeps the exact decimal mean so
    each view can round or compare it without binary error.
    """
    return (
        city_filter(rides, city)
        .groupBy(F.col("city"), hour_bucket("request_ts").alias("hour_bucket"))
        .agg(
            exact_mean("surge_multiplier").alias("surge_mean"),
            F.count(F.lit(1)).alias("total_rides"),
            F.count_if(is_cancelled()).alias("cancelled_rides"),
        )
    )


def surge_analysis(rides: DataFrame, city: str | None = None, limit: int = 500) -> DataFrame:
    """Mean surge and cancellation share, both rounded to 2 places, for the latest city-hours."""
    return (
        surge_by_hour(rides, city)
        .orderBy(F.desc("hour_bucket"), "city")
        .limit(limit)
        .select(
            "city", "hour_bucket",
            F.round("surge_mean", 2).cast(T.DoubleType()).alias("avg_surge"),
            rounded_pct(F.col("cancelled_rides"), F.col("total_rides")).alias("cancel_rate_pct"),
        )
    )


def surge_analysis_detail(rides: DataFrame, city: str | None = None, limit: int | None = 500) -> DataFrame:
    """Unrounded mean surge, ride counts and cancellation share for the latest city-hours.

    ``limit=None`` returns every city-hour.
    """
    agg = surge_by_hour(rides, city)
    if limit is not None:
        agg = agg.orderBy(F.desc("hour_bucket"), "city").limit(limit)
    return agg.select(
        "city", "hour_bucket",
        F.col("surge_mean").cast(T.DoubleType()).alias("avg_surge"),
        "total_rides", "cancelled_rides",
        pct(F.col("cancelled_rides"), F.col("total_rides")).alias("cancel_rate_pct"),
    )


def surge_peak_hours(rides: DataFrame, threshold: float = 1.2) -> DataFrame:
    """City-hours whose exact mean surge is strictly above ``threshold``, highest first."""
    limit = F.lit(str(threshold)).cast(T.DecimalType(10, 4))
    return (
        surge_by_hour(rides)
        .where(F.col("surge_mean") > limit)
        .select(
            "city", "hour_bucket",
            F.round("surge_mean", 2).cast(T.DoubleType()).alias("avg_surge"),
            pct(F.col("cancelled_rides"), F.col("total_rides")).alias("cancel_rate_pct"),
        )
        .orderBy(F.desc("avg_surge"), "city", "hour_bucket")
    )


def surge_cancellation_curve(rides: DataFrame, step: float = 0.1) -> DataFrame:
    """Rides and cancellation rate (a fraction) per surge level floored to ``step``."""
    step_dec = F.lit(str(step)).cast(T.DecimalType(10, 4))
    level = (F.floor(F.col("surge_multiplier") / step_dec) * step_dec).cast(T.DecimalType(3, 2))
    return (
        rides.where(F.col("surge_multiplier").isNotNull())
        .groupBy(level.alias("surge_multiplier"))
        .agg(
            F.count(F.lit(1)).alias("rides"),
            F.avg(is_cancelled().cast(T.DoubleType())).alias("cancellation_rate"),
        )
        .orderBy("surge_multiplier")
    )


def surge_cancellation_corr(rides: DataFrame) -> DataFrame:
    """Per city, Pearson correlation of hourly mean surge with hourly cancellation rate.

    Computed from the sums of the paired values (one combining aggregate, no collect).
    Null below two pairs or when either side is constant.
    """
    hours = surge_analysis_detail(rides, limit=None)
    x = F.when(F.col("avg_surge").isNotNull(), F.col("avg_surge"))
    y = F.when(F.col("avg_surge").isNotNull(), F.col("cancel_rate_pct"))
    stats = hours.groupBy("city").agg(
        F.count(x).alias("hours"),
        F.covar_samp(x, y).alias("cov"),
        F.var_samp(x).alias("vx"),
        F.var_samp(y).alias("vy"),
    )
    denom = F.sqrt(F.col("vx")) * F.sqrt(F.col("vy"))
    corr = F.when(
        (F.col("hours") >= 2) & (F.col("vx") > 0) & (F.col("vy") > 0),
        F.least(F.lit(1.0), F.greatest(F.lit(-1.0), F.try_divide(F.col("cov"), denom))),
    )
    return stats.select("city", "hours", corr.alias("corr")).orderBy("city")


SURGE_ANALYSIS_SQL = """
WITH g AS (
  SELECT city, date_trunc('hour', request_ts) AS hour_bucket,
         CAST(round(sum(surge_multiplier * 100)) AS BIGINT) AS p,
         count(surge_multiplier) AS q,
         count(*) AS total,
         count(*) FILTER (WHERE ride_status = 'cancelled') AS c
  FROM rides GROUP BY 1, 2
)
SELECT city, hour_bucket,
       CASE WHEN q = 0 THEN NULL
            ELSE sign(p) * ((2 * abs(p) + q) // (2 * q)) / 100.0 + 0.0 END AS avg_surge,
       ((20000 * c + total) // (2 * total)) / 100.0 + 0.0 AS cancel_rate_pct
FROM g
ORDER BY hour_bucket DESC, city
LIMIT 500
"""

SURGE_ANALYSIS_DETAIL_SQL = """
SELECT city, date_trunc('hour', request_ts) AS hour_bucket,
       sum(surge_multiplier)::DOUBLE / count(surge_multiplier) AS avg_surge,
       count(*) AS total_rides,
       count(*) FILTER (WHERE ride_status = 'cancelled') AS cancelled_rides,
       100.0 * count(*) FILTER (WHERE ride_status = 'cancelled') / count(*) AS cancel_rate_pct
FROM rides GROUP BY 1, 2
ORDER BY hour_bucket DESC, city
LIMIT 500
"""

SURGE_PEAK_HOURS_SQL = """
WITH g AS (
  SELECT city, date_trunc('hour', request_ts) AS hour_bucket,
         CAST(round(sum(surge_multiplier * 100)) AS BIGINT) AS p,
         count(surge_multiplier) AS q,
         count(*) AS total,
         count(*) FILTER (WHERE ride_status = 'cancelled') AS c
  FROM rides GROUP BY 1, 2
)
SELECT city, hour_bucket,
       sign(p) * ((2 * abs(p) + q) // (2 * q)) / 100.0 + 0.0 AS avg_surge,
       100.0 * c / total AS cancel_rate_pct
FROM g
WHERE q > 0 AND p > 120 * q
ORDER BY avg_surge DESC, city, hour_bucket
"""

SURGE_CANCELLATION_CURVE_SQL = """
SELECT CAST(floor(surge_multiplier * 10) / 10 AS DECIMAL(3,2)) AS surge_multiplier,
       count(*) AS rides,
       avg(CASE WHEN ride_status = 'cancelled' THEN 1.0 ELSE 0.0 END)::DOUBLE AS cancellation_rate
FROM rides
WHERE surge_multiplier IS NOT NULL
GROUP BY 1
ORDER BY 1
"""

SURGE_CANCELLATION_CORR_SQL = """
WITH h AS (
  SELECT city, date_trunc('hour', request_ts) AS hour_bucket,
         sum(surge_multiplier)::DOUBLE / count(surge_multiplier) AS s,
         100.0 * count(*) FILTER (WHERE ride_status = 'cancelled') / count(*) AS r
  FROM rides GROUP BY 1, 2
)
SELECT city,
       count(s) AS hours,
       CASE WHEN count(s) >= 2 AND var_samp(s) > 0 AND var_samp(CASE WHEN s IS NOT NULL THEN r END) > 0
            THEN greatest(-1.0, least(1.0, corr(CASE WHEN s IS NOT NULL THEN s END, CASE WHEN s IS NOT NULL THEN r END)))
       END AS corr
FROM h GROUP BY city ORDER BY city
"""
