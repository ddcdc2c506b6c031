"""Pricing and demand-regime rules applied to real ride tables.

The demand multiplier of an hour, the surge band it implies, and the fare formula are
fixed business rules; these operators tag, audit and compare rides against them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hailcast.functions.columns import weekday_monday0
from hailcast.session import checkpoint_dir

# Demand multipliers: weekend 20-23h 2.0, 11-14h 1.4, else 0.7;
# weekday 8-10h and 18-21h 2.2, 0-5h 0.2, else 1.0 (inclusive whole hours, Monday 0).
WEEKEND_MULTIPLIERS = ((20, 23, 2.0), (11, 14, 1.4))
WEEKEND_DEFAULT = 0.7
WEEKDAY_MULTIPLIERS = ((8, 10, 2.2), (18, 21, 2.2), (0, 5, 0.2))
WEEKDAY_DEFAULT = 1.0

# Surge bands by demand multiplier: above 1.8 gives 1.50-2.80, above 1.3 gives 1.10-1.60,
# otherwise 1.00-1.10 (bounds inclusive).
SURGE_BANDS = ((1.8, "1.50", "2.80"), (1.3, "1.10", "1.60"))
SURGE_BAND_DEFAULT = ("1.00", "1.10")

# Fare formula: base fare 35 plus 11 per km; final fare is base times surge, both to cents.
BASE_FARE = 35
PER_KM = 11


def demand_multiplier(hour: Column, dow: Column) -> Column:
    """Demand multiplier of an hour of day and a weekday (Monday 0)."""
    weekend = F.lit(WEEKEND_DEFAULT)
    for lo, hi, m in reversed(WEEKEND_MULTIPLIERS):
        weekend = F.when(hour.between(lo, hi), F.lit(m)).otherwise(weekend)
    weekday = F.lit(WEEKDAY_DEFAULT)
    for lo, hi, m in reversed(WEEKDAY_MULTIPLIERS):
        weekday = F.when(hour.between(lo, hi), F.lit(m)).otherwise(weekday)
    return F.when(dow >= 5, weekend).otherwise(weekday).cast(T.DoubleType())


def demand_regime(rides: DataFrame) -> DataFrame:
    """Every ride tagged with its request hour, weekday (Monday 0) and demand multiplier."""
    hour = F.hour("request_ts").cast(T.IntegerType())
    dow = weekday_monday0("request_ts").cast(T.IntegerType())
    return rides.select(
        "ride_id", hour.alias("hour_of_day"), dow.alias("day_of_week"),
        demand_multiplier(hour, dow).alias("demand_multiplier"),
    )


def _band(mult: Column) -> tuple[Column, Column]:
    lo = F.lit(SURGE_BAND_DEFAULT[0]).cast(T.DecimalType(3, 2))
    hi = F.lit(SURGE_BAND_DEFAULT[1]).cast(T.DecimalType(3, 2))
    for above, b_lo, b_hi in reversed(SURGE_BANDS):
        lo = F.when(mult > F.lit(above), F.lit(b_lo).cast(T.DecimalType(3, 2))).otherwise(lo)
        hi = F.when(mult > F.lit(above), F.lit(b_hi).cast(T.DecimalType(3, 2))).otherwise(hi)
    return lo, hi


def surge_band_audit(rides: DataFrame) -> DataFrame:
    """Per city, rides whose surge lies outside the band of their hour's demand multiplier."""
    hour = F.hour("request_ts")
    mult = demand_multiplier(hour, weekday_monday0("request_ts"))
    lo, hi = _band(mult)
    surge = F.col("surge_multiplier")
    outside = (surge < lo) | (surge > hi)
    return (
        rides.where(surge.isNotNull())
        .groupBy("city")
        .agg(F.count(F.lit(1)).alias("rides_checked"), F.count_if(outside).alias("out_of_band"))
        .select(
            "city", "rides_checked", "out_of_band",
            (F.lit(100.0) * F.col("out_of_band") / F.col("rides_checked")).alias("out_of_band_pct"),
        )
        .orderBy("city")
    )


def fare_pricing(rides: DataFrame, base: float = BASE_FARE, per_km: float = PER_KM) -> DataFrame:
    """Each ride repriced from distance and surge, with the gaps to its stored fares.

    Exact decimal arithmetic, rounded half away from zero to cents. A gap over one cent
    either way is a mismatch (stored fares may be a cent off through float rounding).
    """
    dec = T.DecimalType(10, 2)
    expected_base = F.round(
        F.lit(str(base)).cast(T.DecimalType(10, 4)) + F.lit(str(per_km)).cast(T.DecimalType(10, 4)) * F.col("distance_km"), 2
    ).cast(dec)
    expected_final = F.round(expected_base * F.col("surge_multiplier"), 2).cast(dec)
    base_gap = (F.col("base_fare") - expected_base).cast(dec)
    final_gap = (F.col("final_fare") - expected_final).cast(dec)
    cent = F.lit("0.01").cast(dec)
    mismatch = (F.abs(base_gap) > cent) | F.coalesce(F.abs(final_gap) > cent, F.lit(False))
    return rides.select(
        "ride_id",
        expected_base.alias("expected_base"),
        expected_final.alias("expected_final"),
        base_gap.alias("base_gap"),
        final_gap.alias("final_gap"),
        F.coalesce(mismatch, F.lit(False)).alias("mismatch"),
    )


def expected_vs_actual_demand(hourly: DataFrame, cities: DataFrame, n_rides: int | None = None,
                              rides: DataFrame | None = None) -> DataFrame:
    """Observed hourly demand per city against the demand expected from weight and hour.

    The span runs from the first to the last hour of the rollup, all cities alike.
    ``expected = floor(n_rides / days / c * weight) / 24 * multiplier`` with ``days`` the
    calendar days spanned and ``c`` the number of cities. The cities table is small and
    fixed; each of its rows expands into the hours of the span, then the rollup is
    joined on (city, hour).
    """
    checkpoint_dir(hourly.sparkSession)
    # Stored once: the span, the totals and the join below all come from these rows.
    hourly = hourly.select("city", "hour_bucket", "ride_requests").checkpoint()
    if n_rides is None:
        n_rides = rides.count() if rides is not None else hourly.agg(F.sum("ride_requests")).collect()[0][0]
    span = hourly.agg(F.min("hour_bucket").alias("first"), F.max("hour_bucket").alias("last")).collect()[0]
    n_cities = cities.count()
    spark = hourly.sparkSession
    if span["first"] is None or n_cities == 0:
        return spark.createDataFrame(
            [], "city string, hour_bucket timestamp_ntz, expected_requests double, actual_requests bigint, "
                "difference double")
    days = (span["last"].date() - span["first"].date()).days + 1
    first = F.lit(span["first"]).cast(T.TimestampNTZType())
    last = F.lit(span["last"]).cast(T.TimestampNTZType())
    # Each city row expands into the hours of the span: one row per output row, no join.
    grid = cities.select(
        "city", "demand_weight",
        F.explode(F.sequence(first, last, F.expr("INTERVAL 1 HOUR"))).alias("hour_bucket"),
    )
    mult = demand_multiplier(F.hour("hour_bucket"), weekday_monday0("hour_bucket"))
    base = F.floor(F.lit(float(n_rides)) / F.lit(float(days)) / F.lit(float(n_cities)) * F.col("demand_weight"))
    actual = hourly.select("city", "hour_bucket", "ride_requests")
    return (
        grid.join(actual, ["city", "hour_bucket"], "left")
        .select(
            "city", "hour_bucket",
            (base.cast(T.DoubleType()) / F.lit(24.0) * mult).alias("expected_requests"),
            F.coalesce(F.col("ride_requests"), F.lit(0)).cast(T.LongType()).alias("actual_requests"),
        )
        .withColumn("difference", F.col("actual_requests") - F.col("expected_requests"))
        .orderBy("city", "hour_bucket")
    )


def rush_hours(gap_filled: DataFrame, factor: float = 1.5) -> DataFrame:
    """Hour-of-day slots per city and day kind whose mean demand exceeds ``factor`` times the day kind's mean."""
    dow = weekday_monday0("hour_bucket")
    tagged = gap_filled.select(
        "city", (dow >= 5).alias("is_weekend"), F.hour("hour_bucket").cast(T.IntegerType()).alias("hour_of_day"),
        F.col("ride_requests").cast(T.DoubleType()).alias("x"),
    )
    slots = tagged.groupBy("city", "is_weekend", "hour_of_day").agg(
        F.sum("x").alias("sx"), F.count("x").alias("nx")
    )
    kind = Window.partitionBy("city", "is_weekend")
    day_type_avg = F.sum("sx").over(kind) / F.sum("nx").over(kind)
    return (
        slots.select(
            "city", "is_weekend", "hour_of_day",
            (F.col("sx") / F.col("nx")).alias("avg_requests"),
            day_type_avg.alias("day_type_avg"),
        )
        .withColumn("is_rush", F.col("avg_requests") > F.lit(factor) * F.col("day_type_avg"))
        .orderBy("city", "is_weekend", "hour_of_day")
    )


DEMAND_REGIME_SQL = """
WITH t AS (
  SELECT ride_id, CAST(extract(hour FROM request_ts) AS INTEGER) AS h, CAST(isodow(request_ts) - 1 AS INTEGER) AS d
  FROM rides
)
SELECT ride_id, h AS hour_of_day, d AS day_of_week,
       CASE WHEN d >= 5 THEN (CASE WHEN h BETWEEN 20 AND 23 THEN 2.0 WHEN h BETWEEN 11 AND 14 THEN 1.4 ELSE 0.7 END)
            ELSE (CASE WHEN h BETWEEN 8 AND 10 OR h BETWEEN 18 AND 21 THEN 2.2 WHEN h BETWEEN 0 AND 5 THEN 0.2 ELSE 1.0 END)
       END::DOUBLE AS demand_multiplier
FROM t
"""

SURGE_BAND_AUDIT_SQL = """
WITH t AS (
  SELECT city, surge_multiplier AS s, extract(hour FROM request_ts) AS h, isodow(request_ts) - 1 AS d
  FROM rides WHERE surge_multiplier IS NOT NULL
), m AS (
  SELECT city, s,
         CASE WHEN d >= 5 THEN (CASE WHEN h BETWEEN 20 AND 23 THEN 2.0 WHEN h BETWEEN 11 AND 14 THEN 1.4 ELSE 0.7 END)
              ELSE (CASE WHEN h BETWEEN 8 AND 10 OR h BETWEEN 18 AND 21 THEN 2.2 WHEN h BETWEEN 0 AND 5 THEN 0.2 ELSE 1.0 END)
         END AS mult
  FROM t
)
SELECT city, count(*) AS rides_checked,
       count(*) FILTER (WHERE NOT (CASE WHEN mult > 1.8 THEN s BETWEEN 1.50 AND 2.80
                                        WHEN mult > 1.3 THEN s BETWEEN 1.10 AND 1.60
                                        ELSE s BETWEEN 1.00 AND 1.10 END)) AS out_of_band,
       100.0 * count(*) FILTER (WHERE NOT (CASE WHEN mult > 1.8 THEN s BETWEEN 1.50 AND 2.80
                                        WHEN mult > 1.3 THEN s BETWEEN 1.10 AND 1.60
                                        ELSE s BETWEEN 1.00 AND 1.10 END)) / count(*) AS out_of_band_pct
FROM m GROUP BY city ORDER BY city
"""

FARE_PRICING_SQL = """
WITH t AS (
  SELECT ride_id, base_fare, final_fare,
         CAST(round(35 + 11 * distance_km, 2) AS DECIMAL(10,2)) AS expected_base, surge_multiplier
  FROM rides
), u AS (
  SELECT ride_id, expected_base,
         CAST(round(expected_base * surge_multiplier, 2) AS DECIMAL(10,2)) AS expected_final,
         base_fare, final_fare
  FROM t
)
SELECT ride_id, expected_base, expected_final,
       CAST(base_fare - expected_base AS DECIMAL(10,2)) AS base_gap,
       CAST(final_fare - expected_final AS DECIMAL(10,2)) AS final_gap,
       abs(base_fare - expected_base) > 0.01 OR coalesce(abs(final_fare - expected_final) > 0.01, false) AS mismatch
FROM u
"""

RUSH_HOURS_SQL = """
WITH h AS (
  SELECT city, date_trunc('hour', request_ts) AS hour_bucket, count(*) AS n FROM rides GROUP BY 1, 2
), g AS (
  SELECT city, unnest(generate_series(min(hour_bucket), max(hour_bucket), INTERVAL 1 HOUR)) AS hour_bucket
  FROM h GROUP BY city
), f AS (
  SELECT g.city, isodow(g.hour_bucket) >= 6 AS is_weekend, CAST(extract(hour FROM g.hour_bucket) AS INTEGER) AS hour_of_day,
         coalesce(h.n, 0)::DOUBLE AS x
  FROM g LEFT JOIN h ON g.city = h.city AND g.hour_bucket = h.hour_bucket
), s AS (
  SELECT city, is_weekend, hour_of_day, avg(x) AS avg_requests FROM f GROUP BY 1, 2, 3
), k AS (
  SELECT city, is_weekend, avg(x) AS day_type_avg FROM f GROUP BY 1, 2
)
SELECT s.city, s.is_weekend, s.hour_of_day, s.avg_requests, k.day_type_avg,
       s.avg_requests > 1.5 * k.day_type_avg AS is_rush
FROM s JOIN k USING (city, is_weekend)
ORDER BY 1, 2, 3
"""

EXPECTED_VS_ACTUAL_DEMAND_SQL = """
WITH h AS (
  SELECT city, date_trunc('hour', request_ts) AS hour_bucket, count(*) AS n FROM rides GROUP BY 1, 2
), span AS (
  SELECT min(hour_bucket) AS first, max(hour_bucket) AS last,
         datediff('day', CAST(min(hour_bucket) AS DATE), CAST(max(hour_bucket) AS DATE)) + 1 AS days
  FROM h
), p AS (
  SELECT (SELECT count(*) FROM rides) AS n_rides, (SELECT count(*) FROM cities) AS c, days, first, last FROM span
), hrs AS (
  SELECT unnest(generate_series(first, last, INTERVAL 1 HOUR)) AS hour_bucket FROM p
), grid AS (
  SELECT c.city, c.demand_weight, hrs.hour_bucket,
         extract(hour FROM hrs.hour_bucket) AS hh, isodow(hrs.hour_bucket) - 1 AS d
  FROM cities c, hrs
)
SELECT grid.city, grid.hour_bucket,
       floor(p.n_rides::DOUBLE / p.days / p.c * grid.demand_weight) / 24.0 *
       CASE WHEN d >= 5 THEN (CASE WHEN hh BETWEEN 20 AND 23 THEN 2.0 WHEN hh BETWEEN 11 AND 14 THEN 1.4 ELSE 0.7 END)
            ELSE (CASE WHEN hh BETWEEN 8 AND 10 OR hh BETWEEN 18 AND 21 THEN 2.2 WHEN hh BETWEEN 0 AND 5 THEN 0.2 ELSE 1.0 END)
       END AS expected_requests,
       coalesce(h.n, 0) AS actual_requests,
       coalesce(h.n, 0) - floor(p.n_rides::DOUBLE / p.days / p.c * grid.demand_weight) / 24.0 *
       CASE WHEN d >= 5 THEN (CASE WHEN hh BETWEEN 20 AND 23 THEN 2.0 WHEN hh BETWEEN 11 AND 14 THEN 1.4 ELSE 0.7 END)
            ELSE (CASE WHEN hh BETWEEN 8 AND 10 OR hh BETWEEN 18 AND 21 THEN 2.2 WHEN hh BETWEEN 0 AND 5 THEN 0.2 ELSE 1.0 END)
       END AS difference
FROM grid CROSS JOIN p LEFT JOIN h ON grid.city = h.city AND grid.hour_bucket = h.hour_bucket
ORDER BY 1, 2
"""
