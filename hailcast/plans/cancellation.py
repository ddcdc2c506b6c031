"""How likely a ride request is to be cancelled, learned from past rides."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import RFormula
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hailcast.functions.columns import is_cancelled, weekday_monday0
from hailcast.operators.demand import latest_request

#: What is known when a ride is requested. Hours and weekdays are texts, so that each gets a weight of its own.
FORMULA = "label ~ city + vehicle_type + hour + weekday + surge + surge_squared + surge_unknown + distance + fare"


def request_features(rides: DataFrame) -> DataFrame:
    """``ride_id``, ``label`` (1 if cancelled) and the columns that ``FORMULA`` names, without nulls."""
    surge = F.coalesce(F.col("surge_multiplier").cast("double"), F.lit(1.0))
    amount = lambda column: F.log1p(F.greatest(F.lit(0.0), F.coalesce(F.col(column).cast("double"), F.lit(0.0))))
    text = lambda value: F.coalesce(value.cast("string"), F.lit("unknown"))
    return rides.select(
        "ride_id", F.coalesce(is_cancelled(), F.lit(False)).cast("double").alias("label"),
        text(F.col("city")).alias("city"), text(F.col("vehicle_type")).alias("vehicle_type"),
        text(F.hour("request_ts")).alias("hour"), text(weekday_monday0("request_ts")).alias("weekday"),
        surge.alias("surge"), (surge * surge).alias("surge_squared"), F.col("surge_multiplier").isNull().cast("double").alias("surge_unknown"),
        amount("distance_km").alias("distance"), amount("final_fare").alias("fare"),
    )


def cancellation_risk(rides: DataFrame, hours: int = 336) -> DataFrame:
    """``ride_id, cancel_probability, cancelled`` of the requests in the latest ``hours``.

    A logistic regression is fitted on all earlier rides. What happened to the scored rides isn't
    used. Without both cancelled and other rides to learn from there are no rows.
    """
    since = F.lit(latest_request(rides)).cast("timestamp_ntz") - F.make_dt_interval(hours=F.lit(hours))
    past, recent = request_features(rides.where(F.col("request_ts") <= since)), request_features(rides.where(F.col("request_ts") > since))
    if past.select("label").distinct().count() < 2:
        return recent.limit(0).select("ride_id", F.lit(0.0).alias("cancel_probability"), (F.col("label") == 1).alias("cancelled"))
    steps = [RFormula(formula=FORMULA, handleInvalid="keep"), LogisticRegression(maxIter=50, regParam=1e-4)]
    scored = Pipeline(stages=steps).fit(past).transform(recent)
    return scored.select("ride_id", vector_to_array("probability")[1].alias("cancel_probability"), (F.col("label") == 1).alias("cancelled"))
