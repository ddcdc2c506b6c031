"""Approximate nearest neighbours by cosine, by counting collisions in sorted projections.

Vectors, scaled to length one, are projected on random directions, and each pack of rows keeps its
projections sorted, one array a direction. A query opens a window around its own projection in each
array. A row collides once for each window that holds it; rows near the query collide often. From
radius to radius the windows widen, in the same arrays, so only their new ends are counted. Rows with enough
collisions are verified by their exact cosine, and a query stops once its ``k`` best lie within the radius.

At that point a row within the radius was missed with the probability ``MISS`` at most, in each pack.

Vectors that are null or zero, or have a null or non-finite component, and rows without an id take no part.
Shorter vectors count as filled up with zeros. Of equal scores the smaller id comes first. Repeated rows
count one by one; a row with the query's own id is none of its neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb, erf, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hailcast.llm.vectors import BLOCK_QUERIES, PACK_ROWS, all_finite, best_ranked, packed, packs_of, search_blocks

PROJECTIONS = 64
#: Half the width of a window, in radii.
REACH = 1.4
#: The first radius, and by how much the next one is larger.
NEAR, WIDER = 0.2, 1.5
MISS = 0.01

_KINDS = {"vec_id": np.int64, "order": np.int32, "sorted": np.float32}


def collision_threshold() -> int:
    """The most collisions that a row at exactly the radius reaches with probability ``1 - MISS``."""
    chance, below = erf(REACH / sqrt(2)), 0.0
    for count in range(PROJECTIONS + 1):
        below += comb(PROJECTIONS, count) * chance**count * (1 - chance) ** (PROJECTIONS - count)
        if below > MISS:
            return count
    return PROJECTIONS


def _units(matrix: np.ndarray) -> np.ndarray:
    wide = matrix.astype(np.float64)
    wide /= np.abs(wide).max(1, keepdims=True, initial=1e-300)
    return wide / np.maximum(np.sqrt((wide**2).sum(1, keepdims=True)), 1e-300)


def _project(matrix: np.ndarray) -> np.ndarray:
    """A line for each direction."""
    directions = np.random.default_rng(7).standard_normal((matrix.shape[1], PROJECTIONS))
    return (_units(matrix) @ directions).T.astype(np.float32)


def _index(matrix: np.ndarray) -> dict[str, np.ndarray]:
    projected = _project(matrix)
    order = np.argsort(projected, axis=1, kind="stable")
    return {"vector": matrix, "order": order.astype(np.int32), "sorted": np.take_along_axis(projected, order, 1)}


def _cosines(query: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Row by row, so that equal vectors get equal scores."""
    query, rows = query.astype(np.float64), rows.astype(np.float64)
    return (rows * query).sum(1) / (np.sqrt((rows * rows).sum(1)) * np.sqrt((query * query).sum()))


class _Pack:
    """The sorted projections of one pack, laid end to end with gaps between the directions."""

    def __init__(self, pack: dict[str, np.ndarray]) -> None:
        self.names, self.vectors, self.order = pack["vec_id"], pack["vector"], pack["order"].ravel()
        lines = pack["sorted"].reshape(PROJECTIONS, -1).astype(np.float64)
        self.gaps = np.arange(PROJECTIONS) * 4 * (1 + np.abs(lines).max())
        self.places = (lines + self.gaps[:, None]).ravel()
        self.starts = np.arange(PROJECTIONS) * len(self.names)

    def window(self, projected: np.ndarray, half: float) -> tuple[np.ndarray, np.ndarray]:
        """First place in the window and first one behind it, for each direction."""
        if half == np.inf:
            return self.starts, self.starts + len(self.names)
        at = projected + self.gaps
        low = np.maximum(np.searchsorted(self.places, at - half), self.starts)
        return low, np.maximum(low, np.minimum(np.searchsorted(self.places, at + half, "right"), self.starts + len(self.names)))

    def near(self, projected: np.ndarray, query: np.ndarray, own: int, best: tuple[np.ndarray, np.ndarray], k: int, threshold: int):
        """Names and scores of the ``k`` best rows, from ``best`` and this pack."""
        collisions, seen = np.zeros(len(self.names), np.int64), self.names == own
        names, scores = best
        radius, low = NEAR, self.window(projected, 0)[0]
        high = low
        while True:
            new_low, new_high = self.window(projected, REACH * radius)
            ends = [self.order[a:b] for pair in ((new_low, low), (high, new_high)) for a, b in zip(*(x.tolist() for x in pair)) if a < b]
            if ends:
                collisions += np.bincount(np.concatenate(ends), minlength=len(collisions))
            low, high = new_low, new_high
            found = np.flatnonzero((collisions >= threshold) & ~seen)
            if len(found):
                seen[found] = True
                names, scores = np.append(names, self.names[found]), np.append(scores, _cosines(query, self.vectors[found]))
                chosen = np.lexsort((names, -scores))[:k]
                names, scores = names[chosen], scores[chosen]
            farthest = sqrt(max(0.0, 2 - 2 * scores[-1])) if len(scores) == k else np.inf
            if farthest <= radius or radius == np.inf:
                return names, scores
            # The next radius needn't be larger than that of the k best so far.
            radius = min(WIDER * radius, farthest) if WIDER * radius < 2 or farthest < 2 else np.inf


def nearest_neighbours(vectors: DataFrame, queries: Column, k: int = 5) -> DataFrame:
    """The ``k`` nearest other rows of each row that ``queries`` marks, from ``vec_id`` and ``embedding``.

    Returns ``query_id, rank, vec_id, score``; the score is the cosine of the two vectors.
    """
    context, threshold = vectors.sparkSession.sparkContext, collision_threshold()
    usable = vectors.filter(F.col("vec_id").isNotNull() & all_finite("embedding") & F.exists("embedding", lambda x: x != 0))
    kinds = _KINDS | {"vector": np.float32 if "float" in vectors.schema["embedding"].dataType.simpleString() else np.float64}
    chosen = [F.col("vec_id").cast("long"), "embedding"]
    packs = packed(usable.select(*chosen), "embedding", PACK_ROWS, _index)

    def search(block: dict[str, np.ndarray]) -> DataFrame:
        sent = context.broadcast(block)

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            names, wanted = sent.value["vec_id"], sent.value["vector"]
            projected = _project(wanted).T.astype(np.float64)
            best = [(np.zeros(0, np.int64), np.zeros(0))] * len(names)
            for pack in map(_Pack, packs_of(batches, kinds)):
                best = [pack.near(p, q, own, b, k, threshold) for p, q, own, b in zip(projected, wanted, names, best)]
            slots = np.repeat(np.arange(len(names)), [len(found) for found, _ in best])
            columns = [slots, names[slots], *(np.concatenate([b[i] for b in best]) for i in (0, 1))]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["slot", "query_id", "vec_id", "score"])

        found = packs.mapInArrow(find, "slot long, query_id long, vec_id long, score double")
        return best_ranked(found, ["slot"], "score", "vec_id", k).select("query_id", "rank", "vec_id", "score")

    blocks = packed(usable.filter(queries).select(*chosen), "embedding", BLOCK_QUERIES, lambda matrix: {"vector": matrix})
    return search_blocks(blocks, {"vec_id": np.int64, "vector": kinds["vector"]}, "query_id long, rank int, vec_id long, score double", search)
