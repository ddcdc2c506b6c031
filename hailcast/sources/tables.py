"""Reading the stored Parquet tables of a warehouse folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = ("rides", "ride_exports", "drivers", "riders", "driver_shifts", "cities")


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``data_dir`` (one Parquet file or folder per table)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazily scan one table; later selects and filters reach the Parquet reader."""
    return spark.read.parquet(table_path(data_dir, name))


def read_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rides")


def read_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "drivers")


def read_riders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "riders")


def read_driver_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "driver_shifts")


def read_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cities")


def read_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ride_exports")
