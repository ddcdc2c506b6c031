"""Seasonal ARIMA models of hourly demand, and how they compare with the boosted trees.

A model takes the change of demand since the same hour of the day or week before, a weighted sum of
its recent changes, and moving averages of its earlier errors:

    (1 - phi(B)) (1 - B^s) y = c + (1 - theta B) (1 - Theta B^s) e

With theta and Theta given, the rest is a linear regression on the filtered series. So all pairs of a
grid are filtered side by side, and the pair and period with the smallest squared error are taken.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hailcast.operators.features import feature_frame_gap_filled
from hailcast.plans.training import MIN_ROWS, forecast_metrics, holdout_predictions, train_cities
from hailcast.plans.trees import TreeSettings

DAY, WEEK = 24, 168
LAGS = (1, 2, 3, 24)
SHORT = np.linspace(-0.6, 0.9, 6)
SEASONAL = np.array([0.0, 0.2, 0.4, 0.6, 0.7, 0.8, 0.9, 0.95])


def _earlier(series: np.ndarray, hours: int) -> np.ndarray:
    """``series`` moved ``hours`` later, with zeros before it."""
    return np.concatenate([np.zeros_like(series[:hours]), series[:-hours]])


def one_step_predictions(demand: np.ndarray, known: int) -> np.ndarray:
    """Each hour's demand predicted from the true demand of all hours before it.

    The model is fitted on the first ``known`` hours alone, which must be more than a week. The first
    week's predictions have no meaning.
    """
    best, chosen = np.inf, np.full(len(demand), demand[:known].mean())
    short, seasonal = (g.ravel() for g in np.meshgrid(SHORT, SEASONAL))
    for period in (DAY, WEEK):
        change = demand - _earlier(demand, period)
        change[:period] = 0
        # The first rows stand for the time before the series.
        filtered = np.zeros((period + 1 + len(demand), len(short)))
        for t, value in enumerate(change, period + 1):
            filtered[t] = value + short * filtered[t - 1] + seasonal * filtered[t - period] - short * seasonal * filtered[t - period - 1]
        for i in range(len(short)):
            u = filtered[period + 1 :, i]
            averages = short[i] * _earlier(u, 1) + seasonal[i] * _earlier(u, period) - short[i] * seasonal[i] * _earlier(u, period + 1)
            recent = np.stack([np.ones(len(u)), *(_earlier(u, lag) for lag in LAGS)], 1)
            weights = np.linalg.lstsq(recent[WEEK:known], u[WEEK:known], rcond=None)[0]
            error = np.square(u[WEEK:known] - recent[WEEK:known] @ weights).sum()
            if error < best:
                best, chosen = error, _earlier(demand, period) - averages + recent @ weights
    return chosen


def arima_predictions(gap_filled: DataFrame, tests: DataFrame) -> DataFrame:
    """``city, hour_bucket, arima`` of the hours in ``tests``, one model per city fitted on the hours before them.

    A city has one row an hour, so each city is one group.
    """

    def predict_city(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("hour_bucket")
        tested = rows["tested"].to_numpy(bool)
        predicted = one_step_predictions(rows["demand"].to_numpy(float), int(tested.argmax()))
        return rows.assign(arima=predicted.clip(min=0)).loc[tested, ["city", "hour_bucket", "arima"]]

    marks = tests.select("city", "hour_bucket", F.lit(True).alias("tested"))
    series = gap_filled.join(tests.select("city").distinct(), "city", "left_semi").join(marks, ["city", "hour_bucket"], "left")
    series = series.select("city", "hour_bucket", F.col("ride_requests").cast("double").alias("demand"), F.coalesce("tested", F.lit(False)).alias("tested"))
    # A stated number of partitions keeps adaptive execution from putting these small groups into one task.
    tasks = 2 * gap_filled.sparkSession.sparkContext.defaultParallelism
    return series.repartition(tasks, "city").groupBy("city").applyInPandas(predict_city, "city string, hour_bucket timestamp_ntz, arima double")


def forecast_model_comparison(gap_filled: DataFrame, settings: TreeSettings = TreeSettings()) -> DataFrame:
    """Errors of each city's boosted trees, its ARIMA model and last week's demand over the same test hours.

    ``best`` names the one with the smallest mean absolute error: 'trees', 'arima' or 'naive'.
    """
    run = train_cities(feature_frame_gap_filled(gap_filled), settings, MIN_ROWS)
    tests = run.rows("test")
    naive = tests.select("city", "hour_bucket", F.col(f"lag_{WEEK}h").alias("naive"))
    scored = (
        holdout_predictions(run).withColumnRenamed("prediction", "tree")
        .join(arima_predictions(gap_filled, tests), ["city", "hour_bucket"]).join(naive, ["city", "hour_bucket"]).checkpoint()
    )
    tree, arima, naive = (
        forecast_metrics(scored, name).select("city", F.col("n_test").alias(f"{name}_hours"), F.col("mae").alias(f"{name}_mae"), F.col("mape").alias(f"{name}_mape"))
        for name in ("tree", "arima", "naive")
    )
    least = F.least("tree_mae", "arima_mae", "naive_mae")
    best = F.when(F.col("tree_mae") == least, "trees").when(F.col("arima_mae") == least, "arima").otherwise("naive")
    return tree.join(arima, "city").join(naive, "city").select(
        "city", F.col("tree_hours").alias("test_hours"), "tree_mae", "tree_mape", "arima_mae", "arima_mape", "naive_mae", "naive_mape", best.alias("best")
    ).orderBy("city")
