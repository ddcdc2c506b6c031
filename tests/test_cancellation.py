"""Cancellation risk: better than the base rate where there is something to learn, and blind to what came after."""

import datetime as dt
import random
from math import exp, log

import pytest
from pyspark.sql import functions as F

from hailcast.plans.cancellation import cancellation_risk
from hailcast.sources.tables import read_rides
from tests.conftest import sf_dir

SCHEMA = "ride_id long, city string, vehicle_type string, request_ts timestamp_ntz, surge_multiplier double, distance_km double, final_fare double, ride_status string"


@pytest.fixture(scope="module")
def rides(spark):
    draw, rows = random.Random(1), []
    for i in range(8000):
        surge = draw.choice([1.0, 1.5, 2.0, 2.5, None])
        cancelled = draw.random() < 1 / (1 + exp(4 - 2 * (surge or 1)))
        asked = dt.datetime(2026, 1, 1) + dt.timedelta(minutes=10 * i)
        city = "new" if i == 7999 else draw.choice("AB")
        rows.append((i, city, draw.choice(["Go", None]), asked, surge, draw.uniform(0, 20), 100.0, "cancelled" if cancelled else draw.choice(["completed", "no_driver"])))
    return spark.createDataFrame(rows, SCHEMA).cache()


def test_better_than_the_past_share(rides):
    scored = cancellation_risk(rides).collect()
    past = [r.ride_status == "cancelled" for r in rides.filter("ride_id < 5984").select("ride_status").collect()]
    assert {r.ride_id for r in scored} == set(range(5984, 8000))
    share = sum(past) / len(past)
    loss = lambda chance: -sum(log(p if r.cancelled else 1 - p) for r, p in zip(scored, chance)) / len(scored)
    assert loss([r.cancel_probability for r in scored]) < 0.9 * loss([share] * len(scored))


def test_outcomes_of_scored_rides_are_not_used(rides):
    changed = rides.withColumn("ride_status", F.when(F.col("ride_id") < 5984, F.col("ride_status")).otherwise("cancelled"))
    risks = lambda frame: {r.ride_id: r.cancel_probability for r in cancellation_risk(frame).collect()}
    assert risks(changed) == pytest.approx(risks(rides), abs=1e-9)


def test_nothing_to_learn_from(spark, rides):
    assert cancellation_risk(rides.filter("ride_status != 'cancelled'")).count() == 0
    assert cancellation_risk(rides.limit(0)).count() == 0
    odd = read_rides(spark, sf_dir("odd"))
    assert cancellation_risk(odd).filter("cancel_probability IS NULL OR cancelled IS NULL").count() == 0
