import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from hailcast import jobs
from hailcast.operators.demand import hourly_demand
from hailcast.plans import arima
from tests.conftest import  sf_dir


def _frame_of(spark, n):
    start = dt.datetime(2026, 1, 1)
    data = [("C", start + dt.timedelta(hours=i), float(i % 24)) for i in range(n)]
    return spark.createDataFrame(data, "city string, hour_bucket timestamp_ntz, y double")


def test_arima_predicts_from_earlier_hours_alone():
    draw, hours = np.random.default_rng(5), np.arange(1500)
    level = np.zeros(len(hours))
    for t in hours[1:]:
        level[t] = 0.8 * level[t - 1] + draw.normal()
    demand = 20 + 8 * np.sin(hours * 2 * np.pi / 24) + 5 * (hours // 24 % 7 > 4) + level
    got = arima.one_step_predictions(demand, 1200)
    assert np.abs(got - demand)[1200:].mean() < 0.8 * np.abs(demand[1200 - 168 : -168] - demand[1200:]).mean()
    for t in (1200, 1350):
        changed = demand.copy()
        changed[t] += 100
        again = arima.one_step_predictions(changed, 1200)
        assert (again[: t + 1] == got[: t + 1]).all() and again[t + 1] != got[t + 1]


def test_every_fitting_job_at_full_size(spark):
    d = sf_dir("sf0.01")
    eligible = {r.city for r in jobs.trainable_cities_job(spark, d).collect() if r.eligible}
    for job in (jobs.train_demand_model_job, jobs.training_run_log_job, jobs.model_roundtrip_job,
                jobs.holdout_predictions_job, jobs.training_summary_job, jobs.demand_forecast_job):
        assert {r.city for r in job(spark, d).select("city").distinct().collect()} == eligible
    naive = jobs.forecast_metrics_job(spark, d).agg(F.avg("mae")).first()[0]
    assert jobs.training_run_log_job(spark, d).agg(F.avg("mae")).first()[0] < naive
