"""Supply against demand, repeated requests, landed records, empty runs and pickup zones, against DuckDB and small made-up cases."""

import datetime as dt
from decimal import Decimal

import pytest

from hailcast import jobs
from hailcast.operators import balance, empty_runs, lost_demand, reconciliation, zones
from tests.conftest import assert_same, duck, sf_dir


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_reports_match_duckdb(spark, scale):
    d = sf_dir(scale)
    con = duck(d)
    assert_same(jobs.supply_demand_balance_job(spark, d), con, balance.SUPPLY_DEMAND_BALANCE_SQL)
    assert_same(jobs.lost_demand_job(spark, d), con, lost_demand.LOST_DEMAND_SQL)
    assert_same(jobs.delivery_reconciliation_job(spark, d), con, reconciliation.DELIVERY_RECONCILIATION_SQL)
    assert_same(jobs.driver_empty_distance_job(spark, d), con, empty_runs.DRIVER_EMPTY_DISTANCE_SQL)
    assert_same(jobs.pickup_zones_job(spark, d), con, zones.PICKUP_ZONES_SQL)


def test_chain_of_requests_goes_on_over_midnight(spark):
    at = lambda day, hour, minute: dt.datetime(2026, 3, day, hour, minute)
    asked = [(1, 7, at(1, 23, 40), "no_driver"), (2, 7, at(1, 23, 59), "cancelled"), (3, 7, at(2, 0, 29), "no_driver"), (4, 7, at(2, 0, 50), "completed"),
             (5, 7, at(2, 0, 55), "cancelled"), (6, 7, at(4, 0, 10), "cancelled"), (7, None, at(1, 23, 41), "cancelled"), (8, None, at(1, 23, 42), "completed")]
    rides = spark.createDataFrame([(*r, "A", Decimal(10 + r[0])) for r in asked], "ride_id long, rider_id long, request_ts timestamp_ntz, ride_status string, city string, final_fare decimal(8,2)")
    got = {r.hour_bucket: tuple(r)[2:7] + (float(r.lost_fare),) for r in lost_demand.lost_demand(rides).collect()}
    assert got == {at(1, 23, 0): (3, 6, 1, 1, 1, 17.0), at(2, 0, 0): (1, 1, 0, 0, 1, 15.0), at(4, 0, 0): (1, 1, 0, 0, 1, 16.0)}


def test_overlapping_sessions_count_once(spark):
    at = lambda hour, minute: dt.datetime(2026, 3, 1, hour, minute)
    shifts = [(1, at(8, 30), at(10, 0)), (1, at(8, 45), at(9, 15)), (1, at(9, 0), at(9, 10)), (1, at(11, 0), None), (1, at(12, 0), at(12, 0)), (9, at(8, 0), at(9, 0))]
    online = balance.online_time(spark.createDataFrame(shifts, "driver_id long, online_from timestamp_ntz, online_to timestamp_ntz")).collect()
    assert {(r.driver_id, r.hour.hour): float(r.seconds) for r in online} == {(1, 8): 1800, (1, 9): 3600, (9, 8): 3600}


def test_separate_stretches_of_an_hour_are_one_driver(spark):
    at = lambda day, hour, minute: dt.datetime(2026, 3, day, hour, minute)
    shifts = [(1, at(1, 8, 0), at(1, 8, 10)), (1, at(1, 8, 10), at(1, 8, 20)), (1, at(1, 8, 40), at(1, 9, 5)), (1, at(1, 23, 30), at(2, 0, 30)), (1, at(2, 0, 0), at(2, 0, 45))]
    online = balance.online_time(spark.createDataFrame(shifts, "driver_id long, online_from timestamp_ntz, online_to timestamp_ntz")).collect()
    hours = {}
    for r in online:
        drivers, seconds = hours.get(r.hour, (0, 0))
        hours[r.hour] = drivers + r.first, seconds + float(r.seconds)
    assert hours == {at(1, 8, 0): (1, 2400), at(1, 9, 0): (1, 300), at(1, 23, 0): (1, 1800), at(2, 0, 0): (1, 2700)}


def test_only_sessions_are_sorted_not_their_hours(spark):
    # A session of many hours is one row until overlaps are gone.
    shifts = spark.range(1).selectExpr("id AS driver_id", "TIMESTAMP_NTZ'2026-03-01 00:00:00' AS online_from", "TIMESTAMP_NTZ'2026-03-02 00:00:00' AS online_to")
    plan = balance.online_time(shifts)._jdf.queryExecution().optimizedPlan().toString()
    assert "hour" not in plan[plan.index("Window"):].replace("INTERVAL '1' HOUR", "")


def test_empty_runs_stay_within_a_period(spark):
    at = lambda day, hour: dt.datetime(2026, 3, day, hour)
    shifts = [(1, at(1, 20), at(2, 2)), (1, at(2, 2), at(2, 6)), (1, at(1, 20), at(2, 2)), (1, at(2, 8), at(2, 9)), (1, at(2, 9), None)]
    # Each ride goes one degree north from where it starts; on the equator's sphere that is 111.19 km.
    asked = [(1, at(1, 21), 0), (2, at(2, 1), 2), (3, at(2, 3), 3), (4, at(2, 8), 9), (5, at(2, 9), 20)]
    rides = spark.createDataFrame(
        [(i, 1, ts, "completed", Decimal(10), Decimal(lat), Decimal(0), Decimal(lat + 1), Decimal(0)) for i, ts, lat in asked],
        "ride_id long, driver_id long, request_ts timestamp_ntz, ride_status string, distance_km decimal(6,2), pickup_lat decimal(9,6), pickup_lng decimal(9,6), drop_lat decimal(9,6), drop_lng decimal(9,6)",
    )
    periods = spark.createDataFrame(shifts, "driver_id long, online_from timestamp_ntz, online_to timestamp_ntz")
    [got] = empty_runs.driver_empty_distance(periods, rides).collect()
    assert (got.rides, got.paid_km, round(got.empty_km, 2), round(got.empty_share, 4)) == (4, 40, 111.19, 0.7354)


def test_zone_follows_a_long_bent_chain(spark):
    path = [(k, k % 2) for k in range(40)] + [(40 + k, 2 + k) for k in range(5)]
    spots = {cell: 5 for cell in path} | {(60, 60): 9} | {(100 + 3 * k, 0): 1 for k in range(200)}
    rides = spark.createDataFrame([("A", Decimal(a) / 1000, Decimal(b) / 1000) for (a, b), n in spots.items() for _ in range(n)], "city string, pickup_lat decimal(9,6), pickup_lng decimal(9,6)")
    got = {(r.cells, r.demand_count, float(r.lat_bucket), float(r.south), float(r.north), float(r.west), float(r.east)) for r in zones.pickup_zones(rides).collect()}
    assert got == {(45, 225, 0, 0, 0.044, 0, 0.006), (1, 9, 0.06, 0.06, 0.06, 0.06, 0.06)}
