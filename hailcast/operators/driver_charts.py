"""The dashboard's driver charts for every home city: rating histogram and earnings box plot."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hailcast.operators.drivers import DRIVER_PERFORMANCE_ALL_SQL, driver_performance_all
from hailcast.session import checkpoint_dir

BINS = 8


def city_quartiles(earnings: DataFrame) -> DataFrame:
    """``of_city, q1, median, q3`` over ``earnings`` (city, v), interpolated between order statistics.

    One distributed sort ranks the values of all cities, so a city with very many drivers is spread
    over many tasks. A row's rank in its city is its place in the sorted partition plus the city's
    rows in earlier partitions.
    """
    ordered = (
        earnings.where(F.col("v").isNotNull()).orderBy("city", "v")
        .select("city", "v", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at")).checkpoint()
    )
    pieces = ordered.groupBy(F.col("city").alias("of_city"), F.col("part").alias("of_part")).agg(
        F.min("at").alias("first"), F.count(F.lit(1)).alias("rows")
    )
    city = Window.partitionBy("of_city")
    pieces = pieces.withColumn("n", F.sum("rows").over(city)).withColumn("before", F.sum("rows").over(city.orderBy("of_part")) - F.col("rows"))
    ranked = ordered.join(pieces, F.col("city").eqNullSafe(F.col("of_city")) & (F.col("part") == F.col("of_part")))
    rank = F.col("before") + F.col("at") - F.col("first")

    def quantile(share: float) -> Column:
        place = F.lit(share) * (F.col("n") - 1)
        low, high = (F.max(F.when(rank == edge(place), F.col("v"))) for edge in (F.floor, F.ceil))
        return low + F.max(place - F.floor(place)) * (high - low)

    return ranked.groupBy("of_city").agg(quantile(0.25).alias("q1"), quantile(0.5).alias("median"), quantile(0.75).alias("q3"))


def driver_charts_by_city(drivers: DataFrame, rides: DataFrame) -> DataFrame:
    """One row per home city: its drivers, ratings in eight bins and the box plot of earnings.

    Rating bins have equal widths from the city's lowest to its highest mean rating; a rating on an
    edge belongs to the upper bin. Whiskers reach 1.5 interquartile ranges. A city without
    ratings or earnings has zero counts and null figures.

    Rides are read once and shrink to one stored row per driver, from which every figure comes.
    """
    checkpoint_dir(rides.sparkSession)
    people = driver_performance_all(drivers, rides).select(
        "city", F.col("avg_rating").cast(T.DecimalType(10, 2)).alias("rating"), F.col("total_earnings").cast(T.DoubleType()).alias("v")
    ).checkpoint()
    quartiles = city_quartiles(people)
    edges = people.groupBy(F.col("city").alias("rated_city")).agg(F.min("rating").alias("lo"), F.max("rating").alias("hi"))
    joined = people.join(edges, F.col("city").eqNullSafe(F.col("rated_city"))).join(quartiles, F.col("city").eqNullSafe(F.col("of_city")), "left")

    place = F.floor(F.try_divide((F.col("rating") - F.col("lo")) * BINS, F.col("hi") - F.col("lo")))
    slot = F.when(F.col("rating").isNotNull(), F.least(F.coalesce(place, F.lit(0)), F.lit(BINS - 1)))
    reach = 1.5 * (F.col("q3") - F.col("q1"))
    low, high, v = F.col("q1") - reach, F.col("q3") + reach, F.col("v")
    return joined.groupBy("city").agg(
        F.count(F.lit(1)).alias("drivers"),
        F.min("lo").cast(T.DoubleType()).alias("rating_lo"),
        F.max("hi").cast(T.DoubleType()).alias("rating_hi"),
        F.array(*(F.count_if(slot == i) for i in range(BINS))).alias("rating_counts"),
        F.count("v").alias("n"),
        F.min("v").alias("min"),
        *(F.max(q).alias(q) for q in ("q1", "median", "q3")),
        F.max("v").alias("max"),
        F.min(F.when(v >= low, v)).alias("lower_whisker"),
        F.max(F.when(v <= high, v)).alias("upper_whisker"),
        F.count_if((v < low) | (v > high)).alias("outliers"),
    ).withColumn("outliers", F.when(F.col("n") > 0, F.col("outliers")))


DRIVER_CHARTS_BY_CITY_SQL = f"""
WITH people AS (
  SELECT city, CAST(round(100 * avg_rating) AS BIGINT) AS rating, CAST(total_earnings AS DOUBLE) AS v
  FROM ({DRIVER_PERFORMANCE_ALL_SQL})
), stats AS (
  SELECT city, min(rating) AS lo, max(rating) AS hi, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
  FROM people GROUP BY city
), placed AS (
  SELECT p.*, s.* EXCLUDE (city), 1.5 * (q3 - q1) AS reach,
         CASE WHEN rating IS NOT NULL THEN least(coalesce((rating - lo) * 8 // nullif(hi - lo, 0), 0), 7) END AS slot
  FROM people p JOIN stats s ON p.city = s.city
)
SELECT city, count(*) AS drivers, min(lo) / 100 AS rating_lo, max(hi) / 100 AS rating_hi,
       [{", ".join(f"count(*) FILTER (WHERE slot = {i})" for i in range(BINS))}] AS rating_counts,
       count(v) AS n, min(v) AS min, max(q1) AS q1, max(median) AS median, max(q3) AS q3, max(v) AS max,
       min(v) FILTER (WHERE v >= q1 - reach) AS lower_whisker, max(v) FILTER (WHERE v <= q3 + reach) AS upper_whisker,
       CASE WHEN count(v) > 0 THEN count(*) FILTER (WHERE v < q1 - reach OR v > q3 + reach) END AS outliers
FROM placed GROUP BY city
"""
