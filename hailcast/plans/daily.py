"""The scheduled daily run: ingest newly landed exports, then retrain every city's model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hailcast.operators.features import demand_series, feature_frame
from hailcast.plans.etl import table_paths
from hailcast.plans.training import log_training_run, save_models, train_cities, training_summary
from hailcast.plans.trees import TreeSettings
from hailcast.sources.store import path_exists, read_rollup
from hailcast.streaming.ingest import ingest_landed


def daily_ingest_and_retrain(spark: SparkSession, landing: str, warehouse: str,
                             settings: TreeSettings = TreeSettings()) -> DataFrame:
    """Ingest deliveries landed since the last run, then train, log and save every eligible city.

    The ingest commits (rides appended, touched days of the rollup rewritten) before
    training reads the rollup; a stopped run resumes its ingest from the stream
    checkpoint and trains once on the complete data. Run log rows go to
    ``<warehouse>/model_runs`` and models to ``<warehouse>/models``.
    """
    ingest_landed(spark, landing, warehouse)
    rollup = read_rollup(spark, table_paths(warehouse)["hourly_demand"])
    run = train_cities(feature_frame(demand_series(rollup, ordered=False)), settings)
    base = warehouse.rstrip("/")
    # Runs are numbered by those completed before, so a run repeated after a stop is logged once.
    completed = f"{base}/_progress/training"
    number = spark.read.parquet(completed).count() if path_exists(spark, completed) else 0
    log_training_run(run, f"{base}/model_runs", run_key=f"run-{number}")
    save_models(run, f"{base}/models")
    spark.range(number, number + 1, numPartitions=1).write.mode("append").parquet(completed)
    return training_summary(run)
