"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hailcast.session import checkpoint_dir
from hailcast.session import stored as stored
from hailcast.sources.tables import table_path

#: Slots of the filter that tells which keys may matter: a table of 2 MB at most, safe to broadcast.
FILTER_WORDS = 1 << 17


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def saved(frame: DataFrame) -> DataFrame:
    """The same rows, stored once in the shared checkpoint folder.

    Later steps reread them instead of repeating the work, also after an executor is lost.
    """
    checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def _slot(key: str) -> tuple[Column, Column]:
    mixed = F.xxhash64(F.col(key), F.lit(1))
    return F.pmod(mixed, F.lit(FILTER_WORDS)), F.shiftright(mixed, 20).bitwiseAND(63).cast("int")


def may_match(frame: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """Add ``maybe``: false only where ``key`` is surely not in ``wanted``'s column of that name."""
    slot, bit = _slot(key)
    one = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
    table = saved(wanted.select(slot.alias("slot"), one.alias("one")).groupBy("slot").agg(F.bit_or("one").alias("bits")))
    marked = frame.withColumn("slot", slot).join(F.broadcast(table), "slot", "left")
    return marked.withColumn("maybe", F.coalesce(F.getbit("bits", bit) == 1, F.lit(False))).drop("slot", "bits")
