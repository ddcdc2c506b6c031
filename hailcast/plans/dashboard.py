"""Every figure of the dashboard for one selected city, as one long table.

Rows are (figure, label, x, value): KPIs, the daily revenue trend, the demand
forecast, pickup hotspots, the surge-cancellation curve, the driver rating histogram
and the driver earnings box plot. Each figure is its own small query over the ride
tables; the dashboard reads this one table instead of calling each query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hailcast.operators.demand import demand_hotspots, hourly_demand
from hailcast.operators.drivers import driver_earnings_spread, driver_rating_histogram
from hailcast.operators.features import demand_series_gap_filled
from hailcast.operators.revenue import platform_kpis, revenue_trend
from hailcast.operators.surge import surge_cancellation_curve
from hailcast.plans.forecast import demand_forecast
from hailcast.plans.training import TrainingRun
from hailcast.plans.trees import TreeSettings

SNAPSHOT_SCHEMA = "figure string, label string, x string, value double"


def _rows(df: DataFrame, figure: str, label, x, value) -> DataFrame:
    return df.select(
        F.lit(figure).alias("figure"), label.cast(T.StringType()).alias("label"),
        x.cast(T.StringType()).alias("x"), value.cast(T.DoubleType()).alias("value"),
    )


def dashboard_snapshot(rides: DataFrame, drivers: DataFrame, city: str | None = None, hours_ahead: int = 24,
                       settings: TreeSettings = TreeSettings(), hotspot_days: int | None = None,
                       run: TrainingRun | None = None) -> DataFrame:
    """All dashboard figures for ``city`` (None for every city); driver charts show its home drivers.

    ``run`` may hold already fitted gap-filled models (for example the ones used by the
    forecast job) so the forecast figure does not fit them again.
    """
    selected = rides if city is None else rides.where(F.col("city") == F.lit(city))
    roster = drivers if city is None else drivers.where(F.col("city") == F.lit(city))
    kpis = platform_kpis(rides, city)
    parts = [
        _rows(kpis, "kpi", F.lit("total_revenue"), F.lit(None), F.col("total_revenue")),
        _rows(kpis, "kpi", F.lit("active_cities"), F.lit(None), F.col("active_cities")),
        _rows(revenue_trend(rides, city), "revenue_trend", F.col("city"), F.col("day"), F.col("revenue")),
        _rows(demand_hotspots(rides, city, days=hotspot_days), "hotspots",
              F.concat_ws(",", F.col("lat_bucket").cast("string"), F.col("lng_bucket").cast("string")),
              F.col("city"), F.col("demand_count")),
        _rows(surge_cancellation_curve(selected), "surge_curve", F.lit("cancellation_rate"),
              F.col("surge_multiplier"), F.col("cancellation_rate")),
        _rows(driver_rating_histogram(roster, rides), "rating_histogram", F.col("bin"),
              F.format_string("%.2f-%.2f", F.col("lo"), F.col("hi")), F.col("drivers")),
    ]
    spread = driver_earnings_spread(roster, rides)
    stats = ("min", "q1", "median", "q3", "max", "lower_whisker", "upper_whisker", "outliers")
    box = spread.select(F.explode(F.array(*(F.struct(F.lit(s).alias("stat"), F.col(s).cast("double").alias("v")) for s in stats))).alias("b"))
    parts.append(_rows(box, "earnings_box", F.col("b.stat"), F.lit(None), F.col("b.v")))
    gap_filled = demand_series_gap_filled(hourly_demand(selected), ordered=False)
    forecast = demand_forecast(gap_filled, hours_ahead, city=city, settings=settings, run=run)
    parts.append(_rows(forecast, "forecast", F.col("city"), F.col("timestamp"), F.col("predicted_demand")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
