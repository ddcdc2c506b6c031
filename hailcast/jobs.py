"""Ready-to-run jobs: each reads the tables of a warehouse folder and returns one result.

Every job has the signature ``job(spark, data_dir) -> DataFrame`` and uses the default
parameters of the operator it runs. Jobs that store tables write them under a fresh
folder inside the session's shared checkpoint location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hailcast.operators import balance, demand, driver_charts, drivers, empty_runs, lost_demand, reconciliation, retention, revenue, surge, utilisation, zones
from hailcast.operators import conform as _conform
from hailcast.operators import dimensions as _dims
from hailcast.operators import features as _features
from hailcast.operators import pricing as _pricing
from hailcast.plans import arima, cancellation
from hailcast.plans import dashboard as _dashboard
from hailcast.plans import forecast as _forecast
from hailcast.plans import training as _training
from hailcast.session import shared_work_dir
from hailcast.sources import csv_files as _csv
from hailcast.sources import exports as _exports
from hailcast.sources import fallback as _fallback
from hailcast.sources import store as _store
from hailcast.sources.tables import read_cities, read_export_lines
from hailcast.sources.tables import read_driver_shifts, read_drivers, read_riders, read_rides
from hailcast.sources.tables import table_path


def hourly_demand_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.hourly_demand(read_rides(spark, data_dir))


def demand_by_hour_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.demand_by_hour(read_rides(spark, data_dir))


def demand_by_hour_all_time_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.demand_by_hour_all_time(read_rides(spark, data_dir))


def demand_patterns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.demand_patterns(read_rides(spark, data_dir))


def daily_demand_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.daily_demand(read_rides(spark, data_dir))


def demand_hotspots_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.demand_hotspots(read_rides(spark, data_dir))


def demand_hotspots_all_time_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.demand_hotspots_all_time(read_rides(spark, data_dir))


def pickup_zones_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return zones.pickup_zones(read_rides(spark, data_dir))


def driver_empty_distance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return empty_runs.driver_empty_distance(read_driver_shifts(spark, data_dir), read_rides(spark, data_dir))


def demand_by_hour_as_of_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand by hour over the 30 days that end with the latest ride."""
    rides = read_rides(spark, data_dir)
    return demand.demand_by_hour(rides, as_of=demand.latest_request(rides))


def demand_hotspots_as_of_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The busiest pickup cells over the 7 days that end with the latest ride."""
    rides = read_rides(spark, data_dir)
    return demand.demand_hotspots(rides, as_of=demand.latest_request(rides))


def revenue_by_city_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.revenue_by_city(read_rides(spark, data_dir))


def revenue_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.revenue_trend(read_rides(spark, data_dir))


def revenue_trend_completed_days_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.revenue_trend_completed_days(read_rides(spark, data_dir))


def payment_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.payment_mix(read_rides(spark, data_dir))


def platform_kpis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.platform_kpis(read_rides(spark, data_dir))


def surge_analysis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return surge.surge_analysis(read_rides(spark, data_dir))


def surge_analysis_detail_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return surge.surge_analysis_detail(read_rides(spark, data_dir))


def surge_peak_hours_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return surge.surge_peak_hours(read_rides(spark, data_dir))


def surge_cancellation_curve_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return surge.surge_cancellation_curve(read_rides(spark, data_dir))


def surge_cancellation_corr_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return surge.surge_cancellation_corr(read_rides(spark, data_dir))


def driver_performance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return drivers.driver_performance(read_drivers(spark, data_dir), read_rides(spark, data_dir))


def driver_performance_all_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return drivers.driver_performance_all(read_drivers(spark, data_dir), read_rides(spark, data_dir))


def driver_city_performance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return drivers.driver_city_performance(read_rides(spark, data_dir))


def driver_rating_histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return drivers.driver_rating_histogram(read_drivers(spark, data_dir), read_rides(spark, data_dir))


def driver_earnings_spread_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return drivers.driver_earnings_spread(read_drivers(spark, data_dir), read_rides(spark, data_dir))


def driver_earnings_spread_approx_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return drivers.driver_earnings_spread_approx(read_drivers(spark, data_dir), read_rides(spark, data_dir))


def driver_charts_by_city_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return driver_charts.driver_charts_by_city(read_drivers(spark, data_dir), read_rides(spark, data_dir))


def driver_utilisation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return utilisation.driver_utilisation(read_drivers(spark, data_dir), read_driver_shifts(spark, data_dir), read_rides(spark, data_dir))


def rider_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention.rider_retention(read_riders(spark, data_dir), read_rides(spark, data_dir))


def supply_demand_balance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return balance.supply_demand_balance(read_drivers(spark, data_dir), read_driver_shifts(spark, data_dir), read_rides(spark, data_dir))


def lost_demand_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return lost_demand.lost_demand(read_rides(spark, data_dir))


def delivery_reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconciliation.delivery_reconciliation(read_export_lines(spark, data_dir), read_rides(spark, data_dir))


# --- dimensions, exports, features ---------------------------------------------------------


def dim_riders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _dims.dim_riders(read_rides(spark, data_dir))


def dim_drivers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _dims.dim_drivers(read_rides(spark, data_dir))


def csv_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _exports.csv_scan(read_export_lines(spark, data_dir))


def conform_rides_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _conform.conform_rides(_exports.csv_scan(read_export_lines(spark, data_dir)))


def constraint_violations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _conform.constraint_violations(_exports.csv_scan(read_export_lines(spark, data_dir)))


def _series(spark: SparkSession, data_dir: str, ordered: bool = False) -> DataFrame:
    return _features.demand_series(demand.hourly_demand(read_rides(spark, data_dir)), ordered=ordered)


def _gap_filled(spark: SparkSession, data_dir: str, ordered: bool = False) -> DataFrame:
    return _features.demand_series_gap_filled(demand.hourly_demand(read_rides(spark, data_dir)), ordered=ordered)


def demand_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _series(spark, data_dir, ordered=True)


def demand_series_gap_filled_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _gap_filled(spark, data_dir, ordered=True)


def calendar_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _features.calendar_features(_series(spark, data_dir))


def cyclical_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _features.cyclical_features(_series(spark, data_dir))


def lag_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _features.lag_features(_series(spark, data_dir))


def rolling_mean_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _features.rolling_mean_features(_series(spark, data_dir))


def rolling_std_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _features.rolling_std_features(_series(spark, data_dir))


def feature_frame_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _features.feature_frame(_series(spark, data_dir))


def feature_frame_gap_filled_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _features.feature_frame_gap_filled(_gap_filled(spark, data_dir))


def demand_regime_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _pricing.demand_regime(read_rides(spark, data_dir))


def surge_band_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _pricing.surge_band_audit(read_rides(spark, data_dir))


def fare_pricing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _pricing.fare_pricing(read_rides(spark, data_dir))


def rush_hours_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _pricing.rush_hours(_gap_filled(spark, data_dir))


def expected_vs_actual_demand_job(spark: SparkSession, data_dir: str) -> DataFrame:
    rides = read_rides(spark, data_dir)
    return _pricing.expected_vs_actual_demand(demand.hourly_demand(rides), read_cities(spark, data_dir), rides=rides)


# --- stores, sources ------------------------------------------------------------------------


def csv_sink_job(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = shared_work_dir(spark, "rides-csv")
    return _csv.csv_round_trip(read_rides(spark, data_dir), folder)


def table_append_job(spark: SparkSession, data_dir: str) -> DataFrame:
    path = shared_work_dir(spark, "rides-table") + "/rides"
    return _store.append_rides(read_rides(spark, data_dir), path)


def source_fallback_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fallback.load_rides(spark, table_path(data_dir, "rides"), f"{data_dir.rstrip('/')}/rides_csv")


def refresh_hourly_demand_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from hailcast.plans.etl import refresh_hourly_demand

    path = shared_work_dir(spark, "rollup") + "/hourly_demand"
    rides = read_rides(spark, data_dir)
    refresh_hourly_demand(rides, path)
    return refresh_hourly_demand(rides, path)


# --- training and forecasting ---------------------------------------------------------------


def training_run(spark: SparkSession, data_dir: str) -> _training.TrainingRun:
    """Models of every eligible city, fitted on the stored rides as they are now."""
    return _training.train_cities(_features.feature_frame(_series(spark, data_dir)))


def trainable_cities_job(spark: SparkSession, data_dir: str) -> DataFrame:
    hourly = demand.hourly_demand(read_rides(spark, data_dir))
    return _training.trainable_cities(_features.feature_frame(_features.demand_series(hourly, ordered=False)), hourly)


def holdout_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _training.holdout_split(_features.feature_frame(_series(spark, data_dir)))


def forecast_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _training.seasonal_naive_metrics(_features.feature_frame(_series(spark, data_dir)))


def train_demand_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _training.train_summary_rows(training_run(spark, data_dir))


def holdout_predictions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _training.holdout_predictions(training_run(spark, data_dir))


def training_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = training_run(spark, data_dir)
    work = shared_work_dir(spark, "training")
    _training.log_training_run(run, work + "/runs")
    _training.save_models(run, work + "/models")
    return _training.training_summary(run)


def training_run_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = training_run(spark, data_dir)
    return _training.log_training_run(run, shared_work_dir(spark, "training") + "/runs")


def model_roundtrip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = training_run(spark, data_dir)
    return _training.model_roundtrip(run, shared_work_dir(spark, "training") + "/models")


def demand_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _forecast.demand_forecast(_gap_filled(spark, data_dir), hours_ahead=24)


def forecast_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _forecast.forecast_backtest(_gap_filled(spark, data_dir))


def forecast_model_comparison_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return arima.forecast_model_comparison(_gap_filled(spark, data_dir))


def cancellation_risk_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cancellation.cancellation_risk(read_rides(spark, data_dir))


def dashboard_snapshot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard for the city with the most rides."""
    rides = read_rides(spark, data_dir)
    top = rides.groupBy("city").count().orderBy(F.desc("count"), "city").limit(1).collect()
    return _dashboard.dashboard_snapshot(rides, read_drivers(spark, data_dir), top[0]["city"] if top else None)
