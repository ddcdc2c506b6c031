"""Recursive multi-hour demand forecasts per city.

History is each city's gap-filled hourly series, so one step is one clock hour. The
state is one row per city: the last hour and the last 168 demand values. A step builds
the 19 features of the next hour from that array with built-in array functions (exactly
as the feature frame defines them), scores it with the city's model, clips at 0, and
shifts the prediction into the array. Steps are sequential in the horizon but every
city advances in the same job; the state is checkpointed each step so the lineage
stays one step long.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hailcast.functions.columns import weekday_monday0
from hailcast.operators.features import LAGS, ROLLING_WINDOWS, feature_frame_gap_filled
from hailcast.plans.training import MIN_ROWS, TrainingRun, score, train_cities
from hailcast.plans.trees import TreeSettings
from hailcast.session import checkpoint_dir

HISTORY = max(max(LAGS), max(ROLLING_WINDOWS))
MIN_HORIZON, MAX_HORIZON = 6, 48


def initial_state(gap_filled: DataFrame) -> DataFrame:
    """Per city: its last hour and its last ``HISTORY`` demand values, oldest first."""
    ordered = F.array_sort(F.collect_list(F.struct("hour_bucket", F.col("ride_requests").cast(T.DoubleType()).alias("v"))))
    last = gap_filled.groupBy("city").agg(F.max("hour_bucket").alias("last_hour"))
    window = gap_filled.join(last, "city").where(
        F.col("hour_bucket") > F.col("last_hour") - F.make_dt_interval(hours=F.lit(HISTORY))
    )
    return window.groupBy("city", "last_hour").agg(ordered.alias("h")).select(
        "city", "last_hour", F.transform("h", lambda s: s["v"]).alias("history")
    )


def _mean(values: Column, n: int) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x) / F.lit(float(n))


def _std(values: Column, n: int) -> Column:
    m = _mean(values, n)
    ss = F.aggregate(values, F.lit(0.0), lambda acc, x: acc + (x - m) * (x - m))
    return F.sqrt(ss / F.lit(float(n - 1)))


def next_hour_features(state: DataFrame) -> DataFrame:
    """The 19 features of the hour after each city's last hour, from its history array."""
    ts = F.col("last_hour") + F.make_dt_interval(hours=F.lit(1))
    hour = F.hour(ts)
    dow = weekday_monday0(ts)
    cols = [
        F.col("city"), ts.alias("hour_bucket"),
        hour.cast(T.IntegerType()).alias("hour_of_day"),
        dow.cast(T.IntegerType()).alias("day_of_week"),
        (dow >= 5).cast(T.IntegerType()).alias("is_weekend"),
        F.sin(F.lit(2 * math.pi) * hour / F.lit(24.0)).alias("hour_sin"),
        F.cos(F.lit(2 * math.pi) * hour / F.lit(24.0)).alias("hour_cos"),
        F.sin(F.lit(2 * math.pi) * dow / F.lit(7.0)).alias("dow_sin"),
        F.cos(F.lit(2 * math.pi) * dow / F.lit(7.0)).alias("dow_cos"),
    ]
    hist = F.col("history")
    cols += [F.element_at(hist, -k).alias(f"lag_{k}h") for k in LAGS]
    for n in ROLLING_WINDOWS:
        recent = F.slice(hist, -n, n)
        cols += [_mean(recent, n).alias(f"rolling_mean_{n}h"), _std(recent, n).alias(f"rolling_std_{n}h")]
    cols.append(F.col("history"))
    return state.select(*cols)


def predict_ahead(models: DataFrame, state: DataFrame, hours_ahead: int) -> DataFrame:
    """``city, hour_bucket, prediction`` of the hours after each row of ``state``, fed back one by one.

    A city may have several rows, each with its own last hour and history; ``step`` counts from 1.
    """
    if not MIN_HORIZON <= hours_ahead <= MAX_HORIZON:
        raise ValueError(f"hours_ahead must be between {MIN_HORIZON} and {MAX_HORIZON}")
    outputs = []
    for k in range(1, hours_ahead + 1):
        step = score(models, next_hour_features(state)).select("city", "hour_bucket", "history", "prediction").checkpoint()
        outputs.append(step.select("city", "hour_bucket", "prediction", F.lit(k).alias("step")))
        state = step.select(
            "city", F.col("hour_bucket").alias("last_hour"),
            F.concat(F.slice("history", 2, HISTORY - 1), F.array(F.col("prediction"))).alias("history"),
        )
    return reduce(DataFrame.unionByName, outputs)


def recursive_forecast(run: TrainingRun, gap_filled: DataFrame, hours_ahead: int = 24) -> DataFrame:
    """``hours_ahead`` one-step predictions per modelled city, each fed back into the history."""
    checkpoint_dir(gap_filled.sparkSession)
    state = initial_state(gap_filled.join(run.models.select("city"), "city", "left_semi")).checkpoint()
    return predict_ahead(run.models, state, hours_ahead).select(
        "city", F.col("hour_bucket").alias("timestamp"), F.col("prediction").alias("predicted_demand")
    ).orderBy("city", "timestamp")


def forecast_backtest(gap_filled: DataFrame, hours_ahead: int = 24, settings: TreeSettings = TreeSettings()) -> DataFrame:
    """Error of each city's forecasts over its test hours, per hour ahead.

    A forecast starts at the first test hour and every ``hours_ahead`` hours after it, with a model
    fitted on the hours before the test and the true demand up to its start. So each test hour is
    predicted once. ``naive_mae`` is the error of taking the demand one week earlier instead.
    """
    run = train_cities(feature_frame_gap_filled(gap_filled), settings, MIN_ROWS)
    hours = Window.partitionBy("city").orderBy("hour_bucket")
    tests = run.rows("test").select("city", "hour_bucket", "y", F.col(f"lag_{HISTORY}h").alias("week_before"))
    starts = tests.withColumn("place", F.row_number().over(hours) - 1).where(F.col("place") % hours_ahead == 0)
    known = F.collect_list(F.col("ride_requests").cast(T.DoubleType())).over(hours.rowsBetween(-HISTORY, -1))
    histories = gap_filled.select("city", "hour_bucket", known.alias("history"))
    state = starts.join(histories, ["city", "hour_bucket"]).select(
        "city", (F.col("hour_bucket") - F.make_dt_interval(hours=F.lit(1))).alias("last_hour"), "history"
    ).checkpoint()
    return predict_ahead(run.models, state, hours_ahead).join(tests, ["city", "hour_bucket"]).groupBy("city", "step").agg(
        F.count(F.lit(1)).alias("hours"),
        F.avg(F.abs(F.col("y") - F.col("prediction"))).alias("mae"),
        F.avg(F.abs(F.col("y") - F.col("week_before"))).alias("naive_mae"),
    )


def demand_forecast(gap_filled: DataFrame, hours_ahead: int = 24, city: str | None = None,
                    settings: TreeSettings = TreeSettings(), run: TrainingRun | None = None) -> DataFrame:
    """Train on the gap-filled feature frame (unless ``run`` is given) and forecast every eligible city."""
    if city is not None:
        gap_filled = gap_filled.where(F.col("city") == F.lit(city))
    if run is None:
        run = train_cities(feature_frame_gap_filled(gap_filled), settings, MIN_ROWS)
    return recursive_forecast(run, gap_filled, hours_ahead)
