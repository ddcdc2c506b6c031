import datetime as dt
from decimal import Decimal

import pytest

from hailcast import jobs
from hailcast.operators import demand, driver_charts, drivers, retention, revenue, surge, utilisation
from hailcast.schemas import DRIVERS_SCHEMA, RIDES_SCHEMA
from tests.conftest import assert_same, duck, sf_dir

CASES = [
    ("hourly_demand", demand.HOURLY_DEMAND_SQL),
    ("demand_by_hour_all_time", demand.DEMAND_BY_HOUR_ALL_TIME_SQL),
    ("demand_patterns", demand.DEMAND_PATTERNS_SQL),
    ("daily_demand", demand.DAILY_DEMAND_SQL),
    ("demand_hotspots_all_time", demand.DEMAND_HOTSPOTS_ALL_TIME_SQL),
    ("revenue_by_city", revenue.REVENUE_BY_CITY_SQL),
    ("revenue_trend", revenue.REVENUE_TREND_SQL),
    ("revenue_trend_completed_days", revenue.REVENUE_TREND_COMPLETED_DAYS_SQL),
    ("platform_kpis", revenue.PLATFORM_KPIS_SQL),
    ("payment_mix", revenue.PAYMENT_MIX_SQL),
    ("surge_analysis", surge.SURGE_ANALYSIS_SQL),
    ("surge_analysis_detail", surge.SURGE_ANALYSIS_DETAIL_SQL),
    ("surge_peak_hours", surge.SURGE_PEAK_HOURS_SQL),
    ("surge_cancellation_curve", surge.SURGE_CANCELLATION_CURVE_SQL),
    ("surge_cancellation_corr", surge.SURGE_CANCELLATION_CORR_SQL),
    ("driver_performance", drivers.DRIVER_PERFORMANCE_SQL),
    ("driver_performance_all", drivers.DRIVER_PERFORMANCE_ALL_SQL),
    ("driver_city_performance", drivers.DRIVER_CITY_PERFORMANCE_SQL),
    ("driver_rating_histogram", drivers.DRIVER_RATING_HISTOGRAM_SQL),
    ("driver_earnings_spread", drivers.DRIVER_EARNINGS_SPREAD_SQL),
    ("demand_by_hour_as_of", demand.DEMAND_BY_HOUR_AS_OF_SQL),
    ("demand_hotspots_as_of", demand.DEMAND_HOTSPOTS_AS_OF_SQL),
    ("driver_charts_by_city", driver_charts.DRIVER_CHARTS_BY_CITY_SQL),
    ("driver_utilisation", utilisation.DRIVER_UTILISATION_SQL),
    ("rider_retention", retention.RIDER_RETENTION_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, scale, name, sql):
    d = sf_dir(scale)
    assert_same(getattr(jobs, name + "_job")(spark, d), duck(d), sql)


def test_look_back_with_explicit_as_of(spark):
    d = sf_dir("sf0.01")
    rides = jobs.read_rides(spark, d)
    con = duck(d)
    got = demand.demand_by_hour(rides, days=30, as_of="2026-04-11 00:00:00")
    sql = demand.DEMAND_BY_HOUR_SQL.replace("CAST(current_localtimestamp() AS TIMESTAMP)", "TIMESTAMP '2026-04-11 00:00:00'")
    assert_same(got, con, sql)
    hot = demand.demand_hotspots(rides, days=7, as_of="2026-04-11 00:00:00")
    sql = demand.DEMAND_HOTSPOTS_SQL.replace("CAST(current_localtimestamp() AS TIMESTAMP)", "TIMESTAMP '2026-04-11 00:00:00'")
    assert_same(hot, con, sql)
    assert got.count() > 0


def _ride(ride_id, driver_id, city, ts, surge, fare, status, rating):
    return (ride_id, 1, driver_id, city, Decimal("28.600000"), Decimal("77.200000"), Decimal("28.610000"),
            Decimal("77.210000"), dt.datetime.fromisoformat(ts), Decimal("5.00"), Decimal("90.00"),
            Decimal(surge), Decimal(fare), "UPI", "Go", status, None,
            None if rating is None else Decimal(rating))


@pytest.fixture(scope="module")
def worked(spark):
    """Seven hand-made rides and four roster drivers (invented for the test)."""
    rides = spark.createDataFrame([
        _ride(1, 1, "Delhi", "2026-01-04 08:05:00", "1.20", "100.00", "completed", "4.0"),
        _ride(2, 1, "Delhi", "2026-01-04 08:40:00", "1.21", "50.00", "cancelled", "4.5"),
        _ride(3, 2, "Delhi", "2026-01-05 09:00:00", "1.20", "80.00", "cancelled", None),
        _ride(4, 1, "Mumbai", "2026-01-05 09:10:00", "2.00", "200.00", "completed", "5.0"),
        _ride(5, 99, "Mumbai", "2026-01-05 09:50:00", "1.50", "60.00", "no_driver", "3.9"),
        _ride(6, 3, "Delhi", "2026-01-06 10:00:00", "1.00", "150.00", "completed", "4.2"),
        _ride(7, None, "Delhi", "2026-01-08 10:00:00", "1.00", "75.00", "completed", None),
    ], RIDES_SCHEMA)
    roster = spark.createDataFrame([
        (1, "A", "Delhi", "Go", None, dt.date(2025, 1, 1), True),
        (2, "B", "Delhi", "Go", None, dt.date(2025, 1, 1), True),
        (3, "C", "Mumbai", "Go", None, dt.date(2025, 1, 1), True),
        (4, "D", "Mumbai", "Go", None, dt.date(2025, 1, 1), True),
    ], DRIVERS_SCHEMA)
    return rides, roster


def test_weekday_conventions(worked):
    rides, _ = worked
    sun0 = {r["day_of_week"] for r in demand.demand_by_hour(rides, days=None).where("hour_of_day = 8").collect()}
    mon0 = {r["day_of_week"] for r in demand.demand_by_hour_all_time(rides).where("hour_of_day = 8").collect()}
    assert sun0 == {0} and mon0 == {6}


def test_surge_rounding_and_peaks(worked):
    rides, _ = worked
    got = {(r["city"], r["hour_bucket"].isoformat()): (r["avg_surge"], r["cancel_rate_pct"])
           for r in surge.surge_analysis(rides).collect()}
    assert got[("Delhi", "2026-01-04T08:00:00")] == (1.21, 50.0)
    assert got[("Mumbai", "2026-01-05T09:00:00")] == (1.75, 0.0)
    peaks = {(r["city"], r["hour_bucket"].isoformat()) for r in surge.surge_peak_hours(rides).collect()}
    assert peaks == {("Delhi", "2026-01-04T08:00:00"), ("Mumbai", "2026-01-05T09:00:00")}


def test_driver_performance_outer_join(worked):
    rides, roster = worked
    got = {r["driver_id"]: (r["total_rides"], r["avg_rating"], r["total_earnings"], r["completion_rate_pct"])
           for r in drivers.driver_performance_all(roster, rides).collect()}
    assert got == {
        1: (3, 4.5, Decimal("300.00"), 66.67),
        3: (1, 4.2, Decimal("150.00"), 100.0),
        2: (1, None, None, 0.0),
        4: (0, None, None, 0.0),
    }
    pairs = {(r["driver_id"], r["city"]): r["total_earnings"] for r in drivers.driver_city_performance(rides).collect()}
    assert pairs == {(1, "Mumbai"): Decimal("200.00"), (3, "Delhi"): Decimal("150.00"),
                     (1, "Delhi"): Decimal("100.00"), (2, "Delhi"): Decimal("0.00"), (99, "Mumbai"): Decimal("0.00")}


def test_revenue_trend_rows_not_days(worked):
    rides, _ = worked
    got = [(r["day"].date().isoformat(), r["revenue"], r["pct_growth_dod"])
           for r in revenue.revenue_trend(rides, "Delhi").collect()]
    assert got == [("2026-01-04", Decimal("100.00"), None), ("2026-01-05", None, None),
                   ("2026-01-06", Decimal("150.00"), None), ("2026-01-08", Decimal("75.00"), -50.0)]
    got = [(r["day"].date().isoformat(), r["pct_growth_dod"])
           for r in revenue.revenue_trend_completed_days(rides, "Delhi").collect()]
    assert got == [("2026-01-04", None), ("2026-01-06", 50.0), ("2026-01-08", -50.0)]


def test_hotspot_tie_rounds_away_from_zero(spark, worked):
    rides, _ = worked
    tie = rides.limit(1).selectExpr("*").drop("pickup_lat").selectExpr("*", "CAST(28.6125 AS DECIMAL(9,6)) AS pickup_lat")
    cells = demand.demand_hotspots_all_time(tie).collect()
    assert str(cells[0]["lat_bucket"]) == "28.613"


def test_rollup_laws(spark):
    rides = jobs.read_rides(spark, sf_dir("odd"))
    h = demand.hourly_demand(rides)
    total = h.agg({"ride_requests": "sum"}).collect()[0][0]
    assert total == rides.count()
    assert h.where("completed_rides > ride_requests").count() == 0


def test_approx_quartiles_within_rank_error(spark):
    d = sf_dir("sf0.1")
    roster, rides = jobs.read_drivers(spark, d), jobs.read_rides(spark, d)
    approx = drivers.driver_earnings_spread_approx(roster, rides).collect()[0]
    values = sorted(r[0] for r in drivers._earnings(roster, rides).collect())
    n = len(values)
    assert approx["n"] == n and approx["min"] == values[0] and approx["max"] == values[-1]
    for p, q in ((0.25, approx["q1"]), (0.5, approx["median"]), (0.75, approx["q3"])):
        ranks = [i for i, v in enumerate(values) if v == q]
        assert ranks and min(abs(r - p * (n - 1)) for r in ranks) <= 0.01 * n + 1
