import datetime as dt

import pytest
from pyspark.sql import functions as F

from hailcast import jobs
from hailcast.operators import features
from hailcast.operators.demand import hourly_demand
from hailcast.schemas import HOURLY_SCHEMA
from tests.conftest import assert_same, duck, sf_dir

CASES = [
    ("demand_series", features.DEMAND_SERIES_SQL),
    ("demand_series_gap_filled", features.DEMAND_SERIES_GAP_FILLED_SQL),
    ("calendar_features", features.CALENDAR_FEATURES_SQL),
    ("cyclical_features", features.CYCLICAL_FEATURES_SQL),
    ("lag_features", features.LAG_FEATURES_SQL),
    ("rolling_mean_features", features.ROLLING_MEAN_FEATURES_SQL),
    ("rolling_std_features", features.ROLLING_STD_FEATURES_SQL),
    ("feature_frame", features.FEATURE_FRAME_SQL),
    ("feature_frame_gap_filled", features.FEATURE_FRAME_GAP_FILLED_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, scale, name, sql):
    d = sf_dir(scale)
    assert_same(getattr(jobs, name + "_job")(spark, d), duck(d), sql)


def _consecutive(spark, n=200):
    start = dt.datetime(2026, 1, 1)
    return spark.createDataFrame(
        [("Delhi", start + dt.timedelta(hours=i), i + 1, i + 1, 1.0, None) for i in range(n)], HOURLY_SCHEMA
    ).withColumn("revenue", F.lit("10.00").cast("decimal(18,2)"))


def test_two_hundred_consecutive_hours(spark):
    frame = features.feature_frame(features.demand_series(_consecutive(spark)))
    rows = frame.orderBy("hour_bucket").collect()
    assert len(rows) == 32
    first = rows[0]
    assert first["y"] == 169 and first["lag_168h"] == 1 and first["rolling_mean_3h"] == 167
    assert first["rolling_std_3h"] == 1 and first["rolling_mean_168h"] == 84.5
    assert features.feature_columns() == [
        "hour_of_day", "day_of_week", "is_weekend", "hour_sin", "hour_cos", "dow_sin", "dow_cos",
        "lag_1h", "lag_2h", "lag_3h", "lag_24h", "lag_48h", "lag_168h", "rolling_mean_3h", "rolling_std_3h",
        "rolling_mean_24h", "rolling_std_24h", "rolling_mean_168h", "rolling_std_168h",
    ]


def test_no_leakage_from_the_future(spark):
    base = _consecutive(spark)
    changed = base.withColumn(
        "ride_requests", F.when(F.col("hour_bucket") == F.lit(dt.datetime(2026, 1, 8, 10)), F.lit(9999))
        .otherwise(F.col("ride_requests"))
    )
    cut = dt.datetime(2026, 1, 8, 10)
    cols = features.LAG_COLUMNS + features.ROLLING_COLUMNS
    a = features.with_features(features.demand_series(base)).where(F.col("hour_bucket") <= cut).select("hour_bucket", *cols)
    b = features.with_features(features.demand_series(changed)).where(F.col("hour_bucket") <= cut).select("hour_bucket", *cols)
    assert a.exceptAll(b).count() == 0


def test_gap_filled_laws(spark):
    rides = jobs.read_rides(spark, sf_dir("sf0.01"))
    g = features.demand_series_gap_filled(hourly_demand(rides))
    per_city = g.groupBy("city").agg(
        F.count(F.lit(1)).alias("n"), F.sum("ride_requests").alias("s"),
        F.min("hour_bucket").alias("a"), F.max("hour_bucket").alias("b"),
    ).collect()
    counts = {r["city"]: r["count"] for r in rides.groupBy("city").count().collect()}
    for r in per_city:
        assert r["n"] == int((r["b"] - r["a"]).total_seconds() // 3600) + 1
        assert r["s"] == counts[r["city"]]
