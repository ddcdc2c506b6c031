"""Driver views: performance per roster driver or per driver and city, and the charts over them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hailcast.functions.columns import city_filter, is_completed, pct, rounded_pct, wants_all_cities
from hailcast.operators.quantiles import exact_quantiles
from hailcast.session import checkpoint_dir


def driver_ride_stats(rides: DataFrame) -> DataFrame:
    """Per driver id: ride count, rating sum and count, earnings and completed count.

    Aggregating before the join shrinks rides to one row per driver, so the roster
    join shuffles (or broadcasts, when AQE finds it small) only that, and a driver with
    a huge share of rides is combined map-side instead of skewing a join task.
    """
    return (
        rides.where(F.col("driver_id").isNotNull())
        .groupBy("driver_id")
        .agg(
            F.count(F.lit(1)).alias("total_rides"),
            F.sum("driver_rating").alias("rating_sum"),
            F.count("driver_rating").alias("rating_n"),
            F.sum(F.when(is_completed(), F.col("final_fare"))).cast(T.DecimalType(18, 2)).alias("total_earnings"),
            F.count_if(is_completed()).alias("completed"),
        )
    )


def _performance(drivers: DataFrame, rides: DataFrame, city: str | None) -> DataFrame:
    roster = drivers.select("driver_id", "driver_name", "city")
    if not wants_all_cities(city):
        roster = roster.where(F.col("city") == F.lit(city))
    joined = roster.join(driver_ride_stats(rides), "driver_id", "left")
    rides_n = F.coalesce(F.col("total_rides"), F.lit(0)).cast(T.LongType())
    avg_rating = F.round(F.try_divide(F.col("rating_sum"), F.col("rating_n").cast(T.DecimalType(20, 0))), 2)
    rate = F.coalesce(rounded_pct(F.coalesce(F.col("completed"), F.lit(0)), rides_n), F.lit(0.0))
    return joined.select(
        "driver_id", "driver_name", "city",
        rides_n.alias("total_rides"),
        avg_rating.cast(T.DoubleType()).alias("avg_rating"),
        "total_earnings",
        rate.alias("completion_rate_pct"),
    )


def driver_performance(drivers: DataFrame, rides: DataFrame, city: str | None = None,
                       top_n: int | None = 50) -> DataFrame:
    """Top roster drivers by earnings; ``city`` selects the driver's home city.

    Rides count in any city. A driver without rides has 0 rides, null rating and
    earnings, and a completion rate of 0.00.
    """
    out = _performance(drivers, rides, city).orderBy(F.desc_nulls_last("total_earnings"), "driver_id")
    return out.limit(top_n) if top_n is not None else out


def driver_performance_all(drivers: DataFrame, rides: DataFrame) -> DataFrame:
    """Every roster driver, idle drivers included, by earnings."""
    return driver_performance(drivers, rides, city=None, top_n=None)


def driver_city_performance(rides: DataFrame, city: str | None = None, top_n: int | None = 50) -> DataFrame:
    """Top (driver, ride city) pairs by earnings, from rides alone, unrounded."""
    stats = (
        city_filter(rides, city)
        .where(F.col("driver_id").isNotNull())
        .groupBy("driver_id", "city")
        .agg(
            F.count(F.lit(1)).alias("total_rides"),
            F.try_divide(F.sum("driver_rating"), F.count("driver_rating").cast(T.DecimalType(20, 0)))
            .cast(T.DoubleType()).alias("avg_rating"),
            F.coalesce(F.sum(F.when(is_completed(), F.col("final_fare"))), F.lit(0))
            .cast(T.DecimalType(18, 2)).alias("total_earnings"),
            F.count_if(is_completed()).alias("completed_rides"),
        )
        .select(
            "driver_id", "city", "total_rides", "avg_rating", "total_earnings", "completed_rides",
            pct(F.col("completed_rides"), F.col("total_rides")).alias("completion_rate_pct"),
        )
        .orderBy(F.desc("total_earnings"), "driver_id", "city")
    )
    return stats.limit(top_n) if top_n is not None else stats


def driver_rating_histogram(drivers: DataFrame, rides: DataFrame, bins: int = 8) -> DataFrame:
    """Drivers per mean-rating bin: ``bins`` equal-width bins from the lowest to the highest rating.

    The last bin includes the maximum; empty bins report 0. Bin numbers are computed in
    exact decimal arithmetic so a value on an edge falls in the upper bin.
    """
    spark = drivers.sparkSession
    checkpoint_dir(spark)
    # Stored once, a row per driver, so that rides are read a single time.
    values = (
        driver_performance_all(drivers, rides)
        .select(F.col("avg_rating").cast(T.DecimalType(10, 2)).alias("v"))
        .where(F.col("v").isNotNull())
        .checkpoint()
    )
    bounds = values.agg(F.min("v").alias("lo"), F.max("v").alias("hi"), F.count("v").alias("n")).collect()[0]
    schema = "bin int, lo double, hi double, drivers bigint"
    if bounds["n"] == 0:
        return spark.createDataFrame([], schema)
    lo, hi = bounds["lo"], bounds["hi"]
    if lo == hi:
        return values.agg(
            F.lit(1).alias("bin"), F.lit(float(lo)).alias("lo"), F.lit(float(lo)).alias("hi"),
            F.count(F.lit(1)).alias("drivers"),
        )
    lo_c, span = F.lit(lo), F.lit(hi - lo)
    bin_no = F.least(F.floor((F.col("v") - lo_c) * F.lit(bins) / span) + F.lit(1), F.lit(bins)).cast(T.IntegerType())
    counts = values.groupBy(bin_no.alias("bin")).agg(F.count(F.lit(1)).alias("drivers"))
    width = (float(hi) - float(lo)) / bins
    all_bins = spark.range(1, bins + 1).select(F.col("id").cast(T.IntegerType()).alias("bin"))
    return (
        all_bins.join(counts, "bin", "left")
        .select(
            "bin",
            (F.lit(float(lo)) + (F.col("bin") - 1) * F.lit(width)).alias("lo"),
            F.when(F.col("bin") == bins, F.lit(float(hi)))
            .otherwise(F.lit(float(lo)) + F.col("bin") * F.lit(width)).alias("hi"),
            F.coalesce(F.col("drivers"), F.lit(0)).cast(T.LongType()).alias("drivers"),
        )
        .orderBy("bin")
    )


def _earnings(drivers: DataFrame, rides: DataFrame) -> DataFrame:
    return (
        driver_performance_all(drivers, rides)
        .select(F.col("total_earnings").cast(T.DoubleType()).alias("v"))
        .where(F.col("v").isNotNull())
    )


def driver_earnings_spread(drivers: DataFrame, rides: DataFrame) -> DataFrame:
    """Box-plot figures of driver earnings: exact quartiles, 1.5 IQR whiskers, outlier count."""
    spark = drivers.sparkSession
    checkpoint_dir(spark)
    values = _earnings(drivers, rides).checkpoint()
    head = values.agg(F.count("v").alias("n"), F.min("v").alias("mn"), F.max("v").alias("mx")).collect()[0]
    n = int(head["n"])
    schema = ("n bigint, min double, q1 double, median double, q3 double, max double, "
              "lower_whisker double, upper_whisker double, outliers bigint")
    if n == 0:
        return spark.createDataFrame([(0, None, None, None, None, None, None, None, None)], schema)
    q1, med, q3 = exact_quantiles(values, "v", [0.25, 0.5, 0.75], n)
    iqr = q3 - q1
    low_fence, high_fence = q1 - 1.5 * iqr, q3 + 1.5 * iqr
    v = F.col("v")
    return values.agg(
        F.lit(n).cast(T.LongType()).alias("n"),
        F.lit(float(head["mn"])).alias("min"),
        F.lit(q1).alias("q1"),
        F.lit(med).alias("median"),
        F.lit(q3).alias("q3"),
        F.lit(float(head["mx"])).alias("max"),
        F.min(F.when(v >= F.lit(low_fence), v)).alias("lower_whisker"),
        F.max(F.when(v <= F.lit(high_fence), v)).alias("upper_whisker"),
        F.count_if((v < F.lit(low_fence)) | (v > F.lit(high_fence))).cast(T.LongType()).alias("outliers"),
    )


def driver_earnings_spread_approx(drivers: DataFrame, rides: DataFrame, rank_error: float = 0.01) -> DataFrame:
    """Exact count and extremes with sketch-based quartiles whose rank error is within ``rank_error * n``.

    ``percentile_approx`` keeps a bounded summary per partition and merges the summaries,
    so the cost does not grow with the number of drivers beyond one scan.
    """
    accuracy = max(100, int(10 / rank_error))
    q = F.percentile_approx("v", [0.25, 0.5, 0.75], accuracy)
    return _earnings(drivers, rides).agg(
        F.count("v").alias("n"), F.min("v").alias("min"), q.alias("q"), F.max("v").alias("max")
    ).select(
        "n", "min",
        F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"),
        "max",
    )


_DRIVER_STATS_SQL = """
WITH s AS (
  SELECT driver_id, count(*) AS total_rides,
         CAST(round(sum(driver_rating) * 10) AS BIGINT) AS rp, count(driver_rating) AS rq,
         CAST(sum(final_fare) FILTER (WHERE ride_status = 'completed') AS DECIMAL(18,2)) AS total_earnings,
         count(*) FILTER (WHERE ride_status = 'completed') AS completed
  FROM rides WHERE driver_id IS NOT NULL GROUP BY driver_id
), perf AS (
  SELECT d.driver_id, d.driver_name, d.city,
         coalesce(s.total_rides, 0) AS total_rides,
         CASE WHEN coalesce(s.rq, 0) = 0 THEN NULL
              ELSE ((2 * 10 * s.rp + s.rq) // (2 * s.rq)) / 100.0 + 0.0 END AS avg_rating,
         s.total_earnings,
         CASE WHEN coalesce(s.total_rides, 0) = 0 THEN 0.0
              ELSE ((2 * 10000 * s.completed + s.total_rides) // (2 * s.total_rides)) / 100.0 + 0.0 END
           AS completion_rate_pct
  FROM drivers d LEFT JOIN s ON d.driver_id = s.driver_id
)
"""

DRIVER_PERFORMANCE_SQL = _DRIVER_STATS_SQL + """
SELECT * FROM perf ORDER BY total_earnings DESC NULLS LAST, driver_id LIMIT 50
"""

DRIVER_PERFORMANCE_ALL_SQL = _DRIVER_STATS_SQL + """
SELECT * FROM perf ORDER BY total_earnings DESC NULLS LAST, driver_id
"""

DRIVER_CITY_PERFORMANCE_SQL = """
SELECT driver_id, city, count(*) AS total_rides,
       sum(driver_rating)::DOUBLE / count(driver_rating) AS avg_rating,
       CAST(coalesce(sum(final_fare) FILTER (WHERE ride_status = 'completed'), 0) AS DECIMAL(18,2)) AS total_earnings,
       count(*) FILTER (WHERE ride_status = 'completed') AS completed_rides,
       100.0 * count(*) FILTER (WHERE ride_status = 'completed') / count(*) AS completion_rate_pct
FROM rides WHERE driver_id IS NOT NULL
GROUP BY driver_id, city
ORDER BY total_earnings DESC, driver_id, city
LIMIT 50
"""

DRIVER_EARNINGS_SPREAD_SQL = _DRIVER_STATS_SQL + """
, v AS (SELECT total_earnings::DOUBLE AS v FROM perf WHERE total_earnings IS NOT NULL)
, q AS (
  SELECT count(*) AS n, min(v) AS mn, max(v) AS mx,
         quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS med, quantile_cont(v, 0.75) AS q3
  FROM v
)
SELECT q.n, q.mn AS min, q.q1, q.med AS median, q.q3, q.mx AS max,
       (SELECT min(v) FROM v WHERE v >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
       (SELECT max(v) FROM v WHERE v <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
       (SELECT count(*) FROM v WHERE v < q.q1 - 1.5 * (q.q3 - q.q1) OR v > q.q3 + 1.5 * (q.q3 - q.q1)) AS outliers
FROM q
"""

DRIVER_RATING_HISTOGRAM_SQL = _DRIVER_STATS_SQL + """
, v AS (SELECT CAST(avg_rating AS DECIMAL(10,2)) AS v FROM perf WHERE avg_rating IS NOT NULL)
, b AS (SELECT min(v) AS lo, max(v) AS hi, count(*) AS n FROM v)
, bins AS (SELECT CAST(range + 1 AS INTEGER) AS bin FROM range(8))
, counted AS (
  SELECT CAST(least(floor((v.v - b.lo) * 8 / (b.hi - b.lo)) + 1, 8) AS INTEGER) AS bin, count(*) AS c
  FROM v, b WHERE b.hi > b.lo GROUP BY 1
)
SELECT bins.bin,
       b.lo::DOUBLE + (bins.bin - 1) * ((b.hi::DOUBLE - b.lo::DOUBLE) / 8) AS lo,
       CASE WHEN bins.bin = 8 THEN b.hi::DOUBLE ELSE b.lo::DOUBLE + bins.bin * ((b.hi::DOUBLE - b.lo::DOUBLE) / 8) END AS hi,
       coalesce(counted.c, 0) AS drivers
FROM bins CROSS JOIN b LEFT JOIN counted ON bins.bin = counted.bin
WHERE b.n > 0 AND b.hi > b.lo
UNION ALL
SELECT 1, b.lo::DOUBLE, b.lo::DOUBLE, b.n FROM b WHERE b.n > 0 AND b.hi = b.lo
ORDER BY 1
"""
