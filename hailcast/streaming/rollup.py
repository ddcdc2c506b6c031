"""The hourly demand rollup kept current over a stream of rides.

A streaming aggregation keeps, per (city, hour), the request and completed counts and
the surge sum and count in its state store. No watermark is set: late rows for any hour
are accepted, and the state is bounded by the number of city-hours, not by rides. In
update mode each micro-batch emits only the hours it changed, with their full
aggregates, and those rows replace the stored rows of their days (dynamic partition
overwrite), so re-applying a retried batch gives the same table. Progress and state
live in the checkpoint, so a restart counts no ride twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hailcast.functions.columns import hour_bucket, is_completed
from hailcast.schemas import HOURLY_COLUMNS, RIDES_SCHEMA
from hailcast.session import checkpoint_dir
from hailcast.sources.store import has_data_files, read_rollup, write_rollup


def rollup_updates(rides_stream: DataFrame) -> DataFrame:
    """Streaming per-hour aggregate with the rollup's columns."""
    agg = rides_stream.groupBy(F.col("city"), hour_bucket("request_ts").alias("hour_bucket")).agg(
        F.count(F.lit(1)).alias("ride_requests"),
        F.count_if(is_completed()).alias("completed_rides"),
        F.sum("surge_multiplier").alias("surge_sum"),
        F.count("surge_multiplier").alias("surge_n"),
        F.sum(F.when(is_completed(), F.col("final_fare"))).alias("revenue"),
    )
    return agg.select(
        "city", "hour_bucket", "ride_requests", "completed_rides",
        F.try_divide(F.col("surge_sum"), F.col("surge_n").cast(T.DecimalType(20, 0))).cast(T.DoubleType())
        .alias("avg_surge"),
        F.col("revenue").cast(T.DecimalType(18, 2)).alias("revenue"),
    )


def merge_into_rollup(spark: SparkSession, updates: DataFrame, rollup_path: str) -> None:
    """Replace the stored rows of the updated hours; other hours of those days are kept."""
    updates = updates.select(*HOURLY_COLUMNS).checkpoint(eager=True)
    days = [r[0] for r in updates.select(F.col("hour_bucket").cast(T.DateType())).distinct().collect()]
    if not days:
        return
    merged = updates
    if has_data_files(spark, rollup_path):
        kept = (
            spark.read.parquet(rollup_path)
            .where(F.col("day").isin(days))
            .select(*HOURLY_COLUMNS)
            .join(updates.select("city", "hour_bucket"), ["city", "hour_bucket"], "left_anti")
        )
        merged = kept.unionByName(updates).checkpoint(eager=True)
    write_rollup(merged, rollup_path, only_days=True)


def run_rollup_stream(spark: SparkSession, source: str, rollup_path: str, checkpoint: str | None = None,
                      files_per_batch: int | None = None) -> DataFrame:
    """Fold every ride file under ``source`` into the stored rollup; returns the rollup read back.

    Progress and aggregation state default to ``<rollup_path>_progress``, beside the table, so
    replacing the table keeps them and a restarted run resumes where the last one stopped.
    """
    checkpoint_dir(spark)
    checkpoint = checkpoint or f"{rollup_path.rstrip('/')}_progress"
    reader = spark.readStream.schema(RIDES_SCHEMA).option("maxFileAge", "36500d")  # late files count too
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    updates = rollup_updates(reader.parquet(source))
    query = (
        updates.writeStream.outputMode("update")
        .foreachBatch(lambda batch, _id: merge_into_rollup(spark, batch, rollup_path))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return read_rollup(spark, rollup_path)
