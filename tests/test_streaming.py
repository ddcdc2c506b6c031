import glob
import os
import time

import pytest
from pyspark.sql import functions as F

from hailcast import jobs
from hailcast.operators.demand import HOURLY_DEMAND_SQL, hourly_demand
from hailcast.session import shared_work_dir
from hailcast.streaming.rollup import run_rollup_stream
from tests.conftest import rows, sf_dir


def _land(spark, lines, landing, deliveries, first=0):
    for i, d in enumerate(deliveries, first):
        lines.where((F.col("export_file") == d["export_file"]) & (F.col("landed_at") == d["landed_at"])) \
            .coalesce(1).write.mode("overwrite").parquet(f"{landing}/delivery-{i:06d}")


def test_rollup_stream_equals_batch_rollup(spark):
    rides = jobs.read_rides(spark, sf_dir("sf0.001"))
    source = shared_work_dir(spark, "test-stream-src")
    for i in (2, 0, 1):
        rides.where(F.pmod(F.col("ride_id"), F.lit(3)) == i).write.mode("overwrite").parquet(f"{source}/p{i}")
    rollup = shared_work_dir(spark, "test-stream-out") + "/hourly_demand"
    out = run_rollup_stream(spark, source + "/*", rollup, files_per_batch=1)
    assert rows(out.collect()) == rows(hourly_demand(rides).collect())


def test_old_files_count(spark):
    rides = jobs.read_rides(spark, sf_dir("sf0.001"))
    source = shared_work_dir(spark, "test-stream-old").replace("file:", "", 1)
    for i in range(2):
        rides.where(F.col("ride_id") % 2 == i).coalesce(1).write.mode("overwrite").parquet(f"{source}/p{i}")
    for file in glob.glob(f"{source}/p0/*.parquet"):
        os.utime(file, (time.time() - 10 * 86400,) * 2)
    out = run_rollup_stream(spark, source + "/*", shared_work_dir(spark, "test-stream-old-out") + "/hourly_demand")
    assert rows(out.collect()) == rows(hourly_demand(rides).collect())
