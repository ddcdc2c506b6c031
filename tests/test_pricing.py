import pytest

from hailcast import jobs
from hailcast.operators import pricing
from tests.conftest import assert_same, duck, sf_dir

CASES = [
    ("demand_regime", pricing.DEMAND_REGIME_SQL),
    ("surge_band_audit", pricing.SURGE_BAND_AUDIT_SQL),
    ("fare_pricing", pricing.FARE_PRICING_SQL),
    ("rush_hours", pricing.RUSH_HOURS_SQL),
    ("expected_vs_actual_demand", pricing.EXPECTED_VS_ACTUAL_DEMAND_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, scale, name, sql):
    d = sf_dir(scale)
    assert_same(getattr(jobs, name + "_job")(spark, d), duck(d), sql)


def test_regime_bounds_are_inclusive(spark):
    import datetime as dt

    df = spark.createDataFrame(
        [(1, dt.datetime(2026, 1, 5, 21, 59)), (2, dt.datetime(2026, 1, 5, 22, 0)), (3, dt.datetime(2026, 1, 10, 23, 59)),
         (4, dt.datetime(2026, 1, 10, 15, 0)), (5, dt.datetime(2026, 1, 6, 5, 59))],
        "ride_id bigint, request_ts timestamp_ntz",
    )
    got = {r["ride_id"]: r["demand_multiplier"] for r in pricing.demand_regime(df).collect()}
    assert got == {1: 2.2, 2: 1.0, 3: 2.0, 4: 0.7, 5: 0.2}
