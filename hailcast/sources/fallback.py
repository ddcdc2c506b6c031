"""Loading rides from the first available source: primary store, CSV folder, or nothing."""

from __future__ import annotations

import logging

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from hailcast.schemas import RIDES_SCHEMA
from hailcast.sources.csv_files import read_rides_csv
from hailcast.sources.store import path_exists, read_rides_table

log = logging.getLogger(__name__)


#: Java errors that mean a store isn't there. Others, such as a refused permission, are faults to report.
UNREACHABLE = (
    "java.net.ConnectException", "java.net.NoRouteToHostException", "java.net.SocketTimeoutException", "java.net.UnknownHostException",
    "org.apache.hadoop.fs.UnsupportedFileSystemException",
)


def _causes(error) -> list[str]:
    """Class names of a Java error and what caused it."""
    names = []
    while error is not None:
        names.append(error.getClass().getName())
        error = error.getCause()
    return names


def reachable(spark: SparkSession, path: str | None) -> bool:
    """Whether ``path`` is there, empty or not; a store that doesn't answer isn't."""
    try:
        return bool(path) and path_exists(spark, path)
    except Py4JJavaError as error:
        if not set(_causes(error.java_exception)) & set(UNREACHABLE):
            raise
        log.warning("%s can't be reached: %s", path, error.java_exception)
        return False


def resolve_source(spark: SparkSession, primary: str | None, csv_folder: str | None) -> str:
    """Which source to read, decided once before reading: 'primary', 'csv' or 'none'."""
    if reachable(spark, primary):
        return "primary"
    if reachable(spark, csv_folder):
        return "csv"
    return "none"


def load_rides(spark: SparkSession, primary: str | None, csv_folder: str | None) -> DataFrame:
    """Rides from the primary Parquet store if reachable, else the CSV export folder, else empty.

    Only a missing or unreachable source causes a fallback, an empty one doesn't; an error while reading a source that
    exists is raised.
    """
    choice = resolve_source(spark, primary, csv_folder)
    log.info("rides source: %s", {"primary": primary, "csv": csv_folder, "none": None}[choice] or "none")
    if choice == "primary":
        return read_rides_table(spark, primary)
    if choice == "csv":
        return read_rides_csv(spark, csv_folder)
    return spark.createDataFrame([], RIDES_SCHEMA)
