"""Revenue views: per-city revenue, daily trend with growth, and headline KPIs.

Revenue is always the sum of ``final_fare`` over rides whose status is exactly
``completed``; unfinished rides carry fares too and must not count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hailcast.functions.columns import city_filter, day_start, exact_mean, is_completed


def revenue_by_city(rides: DataFrame) -> DataFrame:
    """Revenue, mean fare and mean driver rating of completed rides, highest revenue first."""
    return (
        rides.where(is_completed())
        .groupBy("city")
        .agg(
            F.sum("final_fare").cast(T.DecimalType(18, 2)).alias("total_revenue"),
            exact_mean("final_fare").cast(T.DoubleType()).alias("avg_fare"),
            exact_mean("driver_rating").cast(T.DoubleType()).alias("avg_driver_rating"),
        )
        .orderBy(F.desc("total_revenue"), "city")
    )


def _daily_revenue(rides: DataFrame) -> DataFrame:
    return rides.groupBy(day_start("request_ts").alias("day"), F.col("city")).agg(
        F.sum(F.when(is_completed(), F.col("final_fare"))).cast(T.DecimalType(18, 2)).alias("revenue")
    )


def revenue_trend(rides: DataFrame, city: str | None = None) -> DataFrame:
    """Daily revenue per city and its percent change from the city's previous row.

    The previous row is the city's preceding day with any ride, not the preceding
    calendar day. Growth is rounded to 2 places (halves away from zero) and null on the
    first row, next to a null revenue, or after a zero revenue. The window is
    partitioned by city over a one-row-per-day rollup, so each task holds one
    city's days.
    """
    daily = _daily_revenue(city_filter(rides, city))
    prev = F.lag("revenue").over(Window.partitionBy("city").orderBy("day"))
    # Whole-cent integers keep the quotient exact before rounding.
    num = ((F.col("revenue") - prev) * F.lit(10000)).cast(T.DecimalType(20, 0))
    den = (prev * F.lit(100)).cast(T.DecimalType(20, 0))
    growth = F.round(F.try_divide(num, den), 2).cast(T.DoubleType())
    return daily.select("day", "city", "revenue", growth.alias("pct_growth_dod")).orderBy("city", "day")


def revenue_trend_completed_days(rides: DataFrame, city: str | None = None) -> DataFrame:
    """Daily revenue over days with a completed ride, unrounded growth bridging other days."""
    daily = _daily_revenue(city_filter(rides, city).where(is_completed()))
    prev = F.lag("revenue").over(Window.partitionBy("city").orderBy("day"))
    ratio = F.try_divide(F.col("revenue").cast(T.DoubleType()), prev.cast(T.DoubleType()))
    growth = F.lit(100.0) * (ratio - F.lit(1.0))
    return daily.select("day", "city", "revenue", growth.alias("pct_growth_dod")).orderBy("city", "day")


def platform_kpis(rides: DataFrame, city: str | None = None) -> DataFrame:
    """One row: revenue of the selected city (or all) and the number of distinct cities."""
    selected = is_completed()
    if city not in (None, "", "All"):
        selected = selected & (F.col("city") == F.lit(city))
    return rides.agg(
        F.sum(F.when(selected, F.col("final_fare"))).cast(T.DecimalType(18, 2)).alias("total_revenue"),
        F.count_distinct("city").alias("active_cities"),
    )


REVENUE_BY_CITY_SQL = """
SELECT city,
       CAST(sum(final_fare) AS DECIMAL(18,2)) AS total_revenue,
       sum(final_fare)::DOUBLE / count(final_fare) AS avg_fare,
       sum(driver_rating)::DOUBLE / count(driver_rating) AS avg_driver_rating
FROM rides
WHERE ride_status = 'completed'
GROUP BY city
ORDER BY total_revenue DESC, city
"""

REVENUE_TREND_SQL = """
WITH d AS (
  SELECT date_trunc('day', request_ts) AS day, city,
         CAST(sum(final_fare) FILTER (WHERE ride_status = 'completed') AS DECIMAL(18,2)) AS revenue
  FROM rides GROUP BY 1, 2
), l AS (
  SELECT day, city, revenue,
         CAST(round(revenue * 100) AS BIGINT) AS a,
         CAST(round(lag(revenue) OVER (PARTITION BY city ORDER BY day) * 100) AS BIGINT) AS b
  FROM d
)
SELECT day, city, revenue,
       CASE WHEN a IS NULL OR b IS NULL OR b = 0 THEN NULL
            ELSE sign((a - b) * sign(b)) * ((2 * 10000 * abs(a - b) + abs(b)) // (2 * abs(b))) / 100.0 + 0.0
       END AS pct_growth_dod
FROM l
ORDER BY city, day
"""

REVENUE_TREND_COMPLETED_DAYS_SQL = """
WITH d AS (
  SELECT date_trunc('day', request_ts) AS day, city,
         CAST(sum(final_fare) AS DECIMAL(18,2)) AS revenue
  FROM rides WHERE ride_status = 'completed' GROUP BY 1, 2
), l AS (
  SELECT day, city, revenue, lag(revenue) OVER (PARTITION BY city ORDER BY day) AS prev FROM d
)
SELECT day, city, revenue,
       CASE WHEN prev IS NULL OR prev = 0 THEN NULL
            ELSE 100.0 * (revenue::DOUBLE / prev::DOUBLE - 1.0) END AS pct_growth_dod
FROM l
ORDER BY city, day
"""

PLATFORM_KPIS_SQL = """
SELECT CAST(sum(final_fare) FILTER (WHERE ride_status = 'completed') AS DECIMAL(18,2)) AS total_revenue,
       count(DISTINCT city) AS active_cities
FROM rides
"""


def payment_mix(rides: DataFrame, city: str | None = None) -> DataFrame:
    """Per city and payment type: rides, completed rides, revenue and the share of the city's revenue.

    A null payment type is its own group. The share is a window over the small
    per-city result, not over rides.
    """
    per_type = (
        city_filter(rides, city)
        .groupBy("city", "payment_type")
        .agg(
            F.count(F.lit(1)).alias("rides"),
            F.count_if(is_completed()).alias("completed_rides"),
            F.sum(F.when(is_completed(), F.col("final_fare"))).cast(T.DecimalType(18, 2)).alias("revenue"),
        )
    )
    city_total = F.sum("revenue").over(Window.partitionBy("city"))
    share = F.try_divide(F.lit(100.0) * F.col("revenue").cast(T.DoubleType()), city_total.cast(T.DoubleType()))
    return per_type.select(
        "city", "payment_type", "rides", "completed_rides", "revenue", share.alias("revenue_share_pct")
    ).orderBy("city", F.asc_nulls_first("payment_type"))


PAYMENT_MIX_SQL = """
WITH g AS (
  SELECT city, payment_type, count(*) AS rides,
         count(*) FILTER (WHERE ride_status = 'completed') AS completed_rides,
         CAST(sum(final_fare) FILTER (WHERE ride_status = 'completed') AS DECIMAL(18,2)) AS revenue
  FROM rides GROUP BY 1, 2
)
SELECT city, payment_type, rides, completed_rides, revenue,
       CASE WHEN sum(revenue) OVER (PARTITION BY city) = 0 THEN NULL
            ELSE 100.0 * revenue::DOUBLE / (sum(revenue) OVER (PARTITION BY city))::DOUBLE END AS revenue_share_pct
FROM g ORDER BY city, payment_type NULLS FIRST
"""
