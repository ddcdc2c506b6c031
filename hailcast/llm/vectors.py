"""Vectors packed into matrices, so that a task compares thousands of them at once.

A search compares a stated set of query vectors with all rows. The rows are packed and stored once;
the queries pass by in blocks of bounded size, each broadcast, compared and released in turn.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hailcast.llm.tables import stored
from hailcast.session import shared_work_dir

#: Rows in one stored pack, and queries in one broadcast block.
PACK_ROWS, BLOCK_QUERIES = 8192, 8192


def all_finite(vector: str) -> Column:
    """True for vectors without null, infinite or NaN components; false for null."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))), F.lit(False))


def _matrix(vectors: pa.ListArray, width: int, kind: type) -> np.ndarray:
    """One row for each vector, shorter ones filled with zeros."""
    lengths = np.diff(np.asarray(vectors.offsets))
    out = np.zeros((len(vectors), width), kind)
    out[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def packed(rows: DataFrame, vector: str, size: int, index: Callable[[np.ndarray], dict[str, np.ndarray]]) -> DataFrame:
    """``rows`` in packs of about ``size``, stored: each column and each array of ``index(matrix)`` as one binary value.

    Columns beside ``vector`` are long integers without nulls.
    """
    count, width = rows.agg(F.count("*"), F.max(F.size(vector))).first()
    width, keys = max(1, width or 0), [c for c in rows.columns if c != vector]
    kind = np.float32 if isinstance(rows.schema[vector].dataType.elementType, T.FloatType) else np.float64
    names = [*keys, *index(np.zeros((1, width), kind))]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [batch for batch in batches if batch.num_rows]
        if held:
            columns = [np.concatenate([batch.column(k).to_numpy() for batch in held]) for k in keys]
            columns += index(np.concatenate([_matrix(batch.column(vector), width, kind) for batch in held])).values()
            yield pa.RecordBatch.from_arrays([pa.array([c.tobytes()], pa.binary()) for c in columns], names=names)

    even = rows.select(*keys, vector).repartition(max(1, -(-count // size)))
    return stored(even.mapInArrow(pack, ", ".join(f"`{n}` binary" for n in names)))


def arrays(pack: Mapping[str, bytes], kinds: dict[str, type]) -> dict[str, np.ndarray]:
    """The arrays of one pack; those that aren't one value a row get one line a row."""
    found = {name: np.frombuffer(pack[name], kind) for name, kind in kinds.items()}
    count = len(next(iter(found.values())))
    return {name: a if len(a) == count else a.reshape(count, -1) for name, a in found.items()}


def packs_of(batches: Iterator[pa.RecordBatch], kinds: dict[str, type]) -> Iterator[dict[str, np.ndarray]]:
    for batch in batches:
        for row in range(batch.num_rows):
            yield arrays({name: batch.column(name)[row].as_buffer() for name in kinds}, kinds)


def search_blocks(blocks: DataFrame, kinds: dict[str, type], schema: str, search: Callable[[dict[str, np.ndarray]], DataFrame]) -> DataFrame:
    """The rows that ``search`` finds for each block of queries; each block's are stored before the next one starts."""
    spark = blocks.sparkSession
    path = shared_work_dir(spark, "search") + "/rows"
    spark.createDataFrame([], schema).write.parquet(path)
    for row in blocks.toLocalIterator():
        search(arrays(row.asDict(), kinds)).write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)


def first_of(group: np.ndarray, score: np.ndarray, name: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores in each group, best first; ties go to the smaller name."""
    order = np.lexsort((name, -score, group))
    ordered = group[order]
    first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(ordered) else np.zeros(0, int)
    rank = np.arange(len(ordered)) - np.repeat(first, np.diff(np.append(first, len(ordered))))
    return order[rank < k]


def best_ranked(found: DataFrame, group: list[str], score: str, name: str, k: int) -> DataFrame:
    """The ``k`` best rows of each group with their ``rank``, cut to ``k`` in each task before the shuffle."""
    order = Window.partitionBy(*group).orderBy(F.col(score).desc(), name)
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
