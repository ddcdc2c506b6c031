"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hailcast.session import checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` of every node in ``links`` (a, b); a component is named for its smallest node.

    Large-star and small-star steps alternate until nothing changes, so that long chains take
    few rounds. Neighbours' minima are stored before they are joined, which leaves the join free to
    split the links of a node that has very many.
    """
    checkpoint_dir(links.sparkSession)
    edges = links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy(F.col("a").alias("centre")).agg(F.min("b").alias("low")).withColumn("low", F.least("centre", "low")).checkpoint()
        large = both.filter("b > a").join(least, F.col("a") == F.col("centre")).select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.union(edges.join(least, F.col("a") == F.col("centre")).select("a", F.col("low").alias("b")).filter("a != b")).distinct().checkpoint()
        least = large.groupBy(F.col("a").alias("centre")).agg(F.min("b").alias("low")).checkpoint()
        small = large.join(least, F.col("a") == F.col("centre")).filter("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = small.union(least.select("centre", "low")).distinct().checkpoint()
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
        state = now
