"""Hard negatives for contrastive training: rows of other labels that score nearly as high as a positive.

Scores are exact integers: inner products of components rounded down to steps of ``1 / scale``. Most
pairs needn't be scored. A vector is cut into segments, and each segment's mean and deviation are
stored. For two vectors the products of the means, plus or minus the products of the deviations, bound
their score (Cauchy-Schwarz). Few long segments are tried first, then shorter ones for the rows and
anchors that are still open, and only what is left is scored.

Rows without an id or a label, and vectors that are null or have a null or non-finite component, take no
part. Shorter vectors count as filled up with zeros. Of equal scores the smaller id comes first; repeated
rows count one by one, and rows with an anchor's own id are none of its positives. Scores must fit a long.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hailcast.llm.vectors import BLOCK_QUERIES, PACK_ROWS, all_finite, best_ranked, first_of, packed, packs_of, search_blocks

#: Segments of a vector, level by level.
SEGMENTS = (4, 16)
#: Rows and anchors compared at once.
TILE = 1024
#: Above this size of a score, doubles don't hold it exactly.
EXACT = 2.0**52
LEAST = np.iinfo(np.int64).min

_KINDS = {"vec_id": np.int64, "label": np.int64, "values": np.int64, **{f"{part}{n}": np.float64 for n in SEGMENTS for part in ("mean", "spread")}}


def summaries(values: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean and deviation of each segment, both times the root of its length, so that products add up to scores."""
    width = -(-values.shape[1] // segments)
    parts = np.zeros((len(values), segments * width))
    parts[:, : values.shape[1]] = values
    parts = parts.reshape(len(values), segments, width)
    mean = parts.mean(2, keepdims=True)
    return mean[..., 0] * width**0.5, np.sqrt(((parts - mean) ** 2).sum(2))


def _index(scale: int):
    def build(matrix: np.ndarray) -> dict[str, np.ndarray]:
        values = np.floor(matrix.astype(np.float64) * scale).astype(np.int64)
        levels = {n: summaries(values, n) for n in SEGMENTS}
        return {"values": values, **{f"{part}{n}": a for n, pair in levels.items() for part, a in zip(("mean", "spread"), pair)}}

    return build


def _part(pack: dict[str, np.ndarray], chosen: np.ndarray | slice) -> dict[str, np.ndarray]:
    return {name: a[chosen] for name, a in pack.items()}


def _tiles(pack: dict[str, np.ndarray]) -> Iterator[tuple[int, dict[str, np.ndarray]]]:
    for start in range(0, len(pack["vec_id"]), TILE):
        yield start, _part(pack, slice(start, start + TILE))


def open_scores(rows: dict, anchors: dict, least: np.ndarray, most: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows and anchors that may have a score from ``least`` to ``most`` (by anchor), and all scores between them."""
    r, a = np.arange(len(rows["vec_id"])), np.arange(len(anchors["vec_id"]))
    for n in SEGMENTS:
        middle = rows[f"mean{n}"][r] @ anchors[f"mean{n}"][a].T
        reach = rows[f"spread{n}"][r] @ anchors[f"spread{n}"][a].T
        # Scores are whole numbers: half a step covers the rounding of the bounds.
        slack = 0.5 + 1e-9 * (np.abs(middle) + reach)
        possible = (middle + reach + slack >= least[a]) & (middle - reach - slack <= most[a])
        r, a = r[possible.any(1)], a[possible.any(0)]
    x, y = rows["values"][r], anchors["values"][a]
    if len(r) and len(a) and np.sqrt((x.astype(float) ** 2).sum(1).max() * (y.astype(float) ** 2).sum(1).max()) < EXACT:
        return r, a, (x.astype(float) @ y.T.astype(float)).astype(np.int64)
    return r, a, x @ y.T


class _Best:
    """The best ``k`` rows of each slot so far."""

    def __init__(self, slots: int, k: int) -> None:
        self.k, self.floor = k, np.full(slots, LEAST)
        self.slot, self.name, self.score = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, slots: np.ndarray, names: np.ndarray, scores: np.ndarray, fits: np.ndarray) -> None:
        """``scores`` has a line for each of ``names`` and a column for each of ``slots``; only those that fit count."""
        fits = fits & (scores >= self.floor[slots])
        if len(names) > self.k and np.count_nonzero(fits) > 4 * self.k * len(slots):
            fits &= scores >= np.partition(np.where(fits, scores, LEAST), -self.k, axis=0)[-self.k]
        row, column = np.nonzero(fits)
        slot, name, score = np.append(self.slot, slots[column]), np.append(self.name, names[row]), np.append(self.score, scores[row, column])
        best = first_of(slot, score, name, self.k)
        self.slot, self.name, self.score = slot[best], name[best], score[best]
        full = np.flatnonzero(np.bincount(self.slot, minlength=len(self.floor)) == self.k)
        self.floor[full] = self.score[np.searchsorted(self.slot, full, "right") - 1]


def _find_positives(packs: DataFrame, block: Broadcast, k: int) -> DataFrame:
    """The best rows of each anchor's own label; ``slot`` is the anchor's place in its block."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = block.value
        best = _Best(len(anchors["vec_id"]), k)
        for pack in packs_of(batches, _KINDS):
            for label in np.intersect1d(pack["label"], anchors["label"]):
                places = np.flatnonzero(anchors["label"] == label)
                for start, some in _tiles(_part(anchors, places)):
                    slots = places[start : start + TILE]
                    for _, rows in _tiles(_part(pack, pack["label"] == label)):
                        r, a, scores = open_scores(rows, some, best.floor[slots], np.full(len(slots), np.inf))
                        names = rows["vec_id"][r]
                        best.add(slots[a], names, scores, names[:, None] != some["vec_id"][a])
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (best.slot, best.name, best.score)], names=["slot", "name", "score"])

    return packs.mapInArrow(find, "slot long, name long, score long")


def _find_negatives(packs: DataFrame, block: Broadcast, k: int, percent: int) -> DataFrame:
    """The best rows of other labels for each positive; ``slot`` is the positive's place in the block."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, of, positive, limit = block.value
        best, lowest = _Best(len(of), k), -(-percent * limit // 100)
        count = len(anchors["vec_id"])
        # An anchor's positives go to different lists.
        order = np.argsort(of, kind="stable")
        nth = np.zeros(len(of), np.int64)
        nth[order] = np.arange(len(of)) - np.searchsorted(of[order], of[order])
        lists = [np.flatnonzero(nth == i) for i in range(nth.max(initial=-1) + 1)]
        for pack in packs_of(batches, _KINDS):
            for start, some in _tiles(anchors):
                here = [slots[(of[slots] >= start) & (of[slots] < start + TILE)] for slots in lists]
                for _, rows in _tiles(pack):
                    least, most = np.full(count, np.inf), np.full(count, -np.inf)
                    for slots in here:
                        least[of[slots]] = np.minimum(least[of[slots]], np.maximum(best.floor[slots], lowest[slots]))
                        most[of[slots]] = np.maximum(most[of[slots]], limit[slots])
                    r, a, scores = open_scores(rows, some, least[start : start + TILE], most[start : start + TILE])
                    column = np.full(count, -1)
                    column[start + a] = np.arange(len(a))
                    other = rows["label"][r][:, None] != some["label"][a]
                    for slots in here:
                        slots = slots[column[of[slots]] >= 0]
                        at = column[of[slots]]
                        best.add(slots, rows["vec_id"][r], scores[:, at], other[:, at] & (scores[:, at] >= lowest[slots]) & (scores[:, at] <= limit[slots]))
        columns = (best.slot, anchors["vec_id"][of[best.slot]], positive[best.slot], best.name, limit[best.slot], best.score)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=names)

    names = ["slot", "anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"]
    return packs.mapInArrow(find, ", ".join(f"{name} long" for name in names))


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, percent: int = 80, scale: int = 256) -> DataFrame:
    """Hard negatives of the rows that ``anchors`` marks, from ``vec_id``, ``label`` and ``embedding``.

    An anchor's positives are the ``positives`` best other rows of its label. The negatives of a positive
    are the ``negatives`` best rows of other labels with at least ``percent`` % of its score and at most all
    of it. Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.
    """
    context = vectors.sparkSession.sparkContext
    usable = vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & all_finite("embedding"))
    chosen = [F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding"]
    packs = packed(usable.select(*chosen), "embedding", PACK_ROWS, _index(scale))

    def search(block: dict[str, np.ndarray]) -> DataFrame:
        sent = context.broadcast(block)
        # At most ``positives`` rows for each anchor of the block.
        known = best_ranked(_find_positives(packs, sent, positives), ["slot"], "score", "name", positives).toPandas()
        of, positive, limit = (known[c].to_numpy(np.int64) for c in ("slot", "name", "score"))
        found = _find_negatives(packs, context.broadcast((block, of, positive, limit)), negatives, percent)
        return best_ranked(found, ["slot"], "negative_score", "negative_id", negatives).select(*result)

    result = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    schema = ", ".join(f"{name} {'int' if name == 'rank' else 'long'}" for name in result)
    return search_blocks(packed(usable.filter(anchors).select(*chosen), "embedding", BLOCK_QUERIES, _index(scale)), _KINDS, schema, search)
