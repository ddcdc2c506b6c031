"""Exact and approximate quantiles without gathering the values in one task.

Exact quantiles rank the values with a distributed sort: the sort range-partitions the
values, every row gets ``monotonically_increasing_id`` (partition index in the high bits,
position in the low bits), and a per-partition count turns that into a global rank. Only
the partition counts and the few order statistics needed reach the Spark driver.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hailcast.session import checkpoint_dir

_LOW_BITS = 33


def order_statistics(values: DataFrame, column: str, ranks: list[int]) -> dict[int, float]:
    """Values at the given 0-based ranks of ``column`` sorted ascending (nulls excluded)."""
    if not ranks:
        return {}
    spark = values.sparkSession
    checkpoint_dir(spark)
    ranked = (
        values.select(F.col(column).alias("v"))
        .where(F.col("v").isNotNull())
        .orderBy("v")
        .select("v", F.monotonically_increasing_id().alias("mid"))
        # A reliable checkpoint pins the sort's partition boundaries for both passes
        # below and survives the loss of an executor.
        .checkpoint(eager=True)
    )
    part = F.shiftright(F.col("mid"), _LOW_BITS)
    counts = ranked.groupBy(part.alias("pid")).count().orderBy("pid").collect()
    offsets, running = {}, 0
    for row in counts:
        offsets[int(row["pid"])] = running
        running += int(row["count"])
    offset_map = F.create_map(*[x for pid, off in offsets.items() for x in (F.lit(pid), F.lit(off))])
    rank = offset_map[part] + F.col("mid").bitwiseAND(F.lit((1 << _LOW_BITS) - 1))
    picked = ranked.where(rank.isin([int(r) for r in ranks])).select(rank.alias("r"), "v").collect()
    return {int(row["r"]): float(row["v"]) for row in picked}


def exact_quantiles(values: DataFrame, column: str, probs: list[float], n: int) -> list[float | None]:
    """Quantiles by linear interpolation between order statistics at position ``p * (n - 1)``."""
    if n == 0:
        return [None for _ in probs]
    positions = [p * (n - 1) for p in probs]
    needed = sorted({int(math.floor(x)) for x in positions} | {int(math.ceil(x)) for x in positions})
    stats = order_statistics(values, column, needed)
    out = []
    for x in positions:
        lo, hi = int(math.floor(x)), int(math.ceil(x))
        out.append(stats[lo] + (x - lo) * (stats[hi] - stats[lo]))
    return out
