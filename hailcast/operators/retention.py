"""Rider retention: how many riders of a weekly cohort ride again in later weeks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hailcast.functions.columns import is_completed
from hailcast.session import checkpoint_dir


def rider_retention(riders: DataFrame, rides: DataFrame) -> DataFrame:
    """Per home city, first week and later week: the cohort's riders and how many of them rode.

    Only completed rides of listed riders count. Weeks start on Monday. Every cohort has a row
    for each week up to the last one with such a ride, also where nobody rode.

    Rides shrink to one row per rider before the join, with a set of at most as many weeks as the
    table spans, so an account with very many rides costs no large task.
    """
    checkpoint_dir(rides.sparkSession)
    week = F.trunc(F.col("request_ts").cast(T.DateType()), "week")
    weeks = (
        rides.where(is_completed() & F.col("rider_id").isNotNull())
        .groupBy("rider_id").agg(F.min(week).alias("cohort_week"), F.collect_set(week).alias("weeks"))
    )
    active = (
        riders.select("rider_id", "city").join(weeks, "rider_id")
        .select("city", "cohort_week", F.explode("weeks").alias("week"))
        .groupBy("city", "cohort_week", "week").agg(F.count(F.lit(1)).alias("riders")).checkpoint()
    )
    last_week = F.lit(active.agg(F.max("week")).first()[0]).cast(T.DateType())

    def weeks_until(day):
        return (F.datediff(day, "cohort_week") / 7).cast(T.IntegerType())

    by_week = F.map_from_entries(F.collect_list(F.struct(weeks_until(F.col("week")), "riders"))).alias("by_week")
    return (
        active.groupBy("city", "cohort_week").agg(by_week)
        .select("city", "cohort_week", "by_week", F.explode(F.sequence(F.lit(0), weeks_until(last_week))).alias("weeks_later"))
        .select(
            "city", "cohort_week", "weeks_later",
            F.try_element_at("by_week", F.lit(0)).alias("cohort_riders"),
            F.coalesce(F.try_element_at("by_week", F.col("weeks_later")), F.lit(0)).cast(T.LongType()).alias("active_riders"),
        )
        .withColumn("retention", F.col("active_riders") / F.col("cohort_riders"))
    )


RIDER_RETENTION_SQL = """
WITH used AS (
  SELECT DISTINCT rider_id, riders.city, CAST(date_trunc('week', request_ts) AS DATE) AS week
  FROM rides JOIN riders USING (rider_id) WHERE ride_status = 'completed'
), cohorts AS (
  SELECT *, min(week) OVER (PARTITION BY rider_id) AS cohort_week FROM used
), grid AS (
  SELECT city, cohort_week, count(DISTINCT rider_id) AS cohort_riders,
         unnest(range(1 + date_diff('day', cohort_week, (SELECT max(week) FROM used)) // 7)) AS weeks_later
  FROM cohorts GROUP BY city, cohort_week
)
SELECT g.city, g.cohort_week, CAST(g.weeks_later AS INTEGER) AS weeks_later, g.cohort_riders,
       count(c.rider_id) AS active_riders, count(c.rider_id) / g.cohort_riders AS retention
FROM grid g LEFT JOIN cohorts c
  ON c.city = g.city AND c.cohort_week = g.cohort_week AND date_diff('day', g.cohort_week, c.week) = 7 * g.weeks_later
GROUP BY g.city, g.cohort_week, g.weeks_later, g.cohort_riders
"""
