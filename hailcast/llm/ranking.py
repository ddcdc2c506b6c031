"""A quality classifier learned from preferences (Bradley-Terry model).

Every pair of a good and a poor labelled document says that the first is preferred. The model
gives each document a score, linear in its style statistics, and is fitted by logistic loss on
the differences between the two documents' features. The score quantile at the poor
documents' share of the labels separates the classes.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hailcast.llm.statistics import style_vector, text_statistics
from hailcast.operators.quantiles import exact_quantiles
from hailcast.session import stored

#: Documents whose score is below this are predicted to be poor.
ACCEPT = 0.3
#: Scores are told apart to this part of the weights' sum while preferences are fitted.
LEVELS = 256


def _features() -> list[Column]:
    """The style statistics and their squares, since both very low and very high values can be bad."""
    plain = [*style_vector().values(), F.log1p("n_words")]
    return [*plain, *(column * column for column in plain)]


def _standard(feature: Column, centre: float, spread: float) -> Column:
    return F.greatest(F.lit(-8.0), F.least(F.lit(8.0), (feature - centre) / spread))


def _weighted(features: Iterable[Column], weights: Iterable[float]) -> Column:
    return reduce(add, (float(weight) * feature for feature, weight in zip(features, weights)))


@dataclass(frozen=True)
class Ranker:
    """A fitted linear score; ``threshold`` is the score that maps to ``ACCEPT``."""

    centre: list[float]
    spread: list[float]
    weights: list[float]
    threshold: float

    def score(self) -> Column:
        """Score from 0 to 1 over the text counts."""
        features = (_standard(*feature) for feature in zip(_features(), self.centre, self.spread))
        return 1 / (1 + F.exp(self.threshold - math.log(ACCEPT / (1 - ACCEPT)) - _weighted(features, self.weights)))


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Which rows are good, and the features of all."""
    for batch in batches:
        yield batch.column(0).to_numpy(zero_copy_only=False), np.column_stack([column.to_numpy() for column in batch.columns[1:]])


def _level_sums(rows: DataFrame, weights: np.ndarray) -> dict[bool, np.ndarray]:
    """For good and poor rows: row count and feature sums of each level of the score."""
    width = float(np.abs(weights).sum()) / LEVELS or 1.0
    names = ["n", *rows.columns[1:]]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for good, x in _batches(batches):
            keys, place = np.unique(np.column_stack([good, np.rint(x @ weights / width)]), axis=0, return_inverse=True)
            sums = np.zeros((len(keys), len(names)))
            np.add.at(sums, place.ravel(), np.column_stack([np.ones(len(x)), x]))
            yield pa.RecordBatch.from_arrays([pa.array(keys[:, 0] == 1), *map(pa.array, (keys[:, 1], *sums.T))], names=["good", "level", *names])

    sums = rows.mapInArrow(add_up, "good boolean, level double, " + ", ".join(f"{c} double" for c in names))
    found = sorted(sums.groupBy("good", "level").agg(*map(F.sum, names)).collect())
    return {side: np.array([r[2:] for r in found if r.good == side], float) for side in (True, False)}


def _products(rows: DataFrame, weights: np.ndarray, curves: dict[bool, tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Sum of every row's features times themselves, weighted by the curve of its class over the score."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(weights), len(weights)))
        for good, x in _batches(batches):
            bend = np.where(good, np.interp(x @ weights, *curves[True]), np.interp(x @ weights, *curves[False]))
            total += (x * bend[:, None]).T @ x
        yield pa.RecordBatch.from_arrays([pa.array([total.ravel().tolist()], pa.list_(pa.float64()))], names=["total"])

    parts = rows.mapInArrow(multiply, "total array<double>").toLocalIterator()
    return sum(np.array(part.total) for part in parts).reshape(len(weights), -1)


def fit_preferences(labelled: DataFrame, ridge: float = 1e-3, steps: int = 30) -> Ranker:
    """Fit by Newton steps on every preference of a good over a poor row of ``labelled`` (``good`` and the features).

    The loss of a pair depends on the two scores alone, so rows of nearly equal scores are compared
    with the other class together: the work grows with the rows, not with the pairs. Without rows of
    both classes there is no preference, and every document scores the same.
    """
    names = labelled.columns[1:]
    stats = labelled.agg(F.count(F.lit(1)), F.count_if("good"), *map(F.avg, names), *map(F.stddev_pop, names)).first()
    (n, n_good), found = stats[:2], stats[2:]
    if n_good in (0, n):
        zeros = [0.0] * len(names)
        return Ranker(zeros, [1.0] * len(zeros), zeros, 0.0 if n_good == n else 2.0)
    centre, spread = found[:len(names)], [s + 1e-3 for s in found[len(names):]]
    rows = labelled.select("good", *(_standard(F.col(c), m, s).alias(c) for c, m, s in zip(names, centre, spread)))
    n_poor, weights = n - n_good, np.zeros(len(names))
    for _ in range(steps):
        sums = _level_sums(rows, weights)
        (n_won, won), (n_lost, lost) = ((sums[side][:, 0] / sums[side][:, 0].sum(), sums[side][:, 1:]) for side in (True, False))
        scores = {side: table[:, 1:] @ weights / table[:, 0] for side, table in sums.items()}
        right = 1 / (1 + np.exp(scores[False] - scores[True][:, None]))
        bend = right * (1 - right)
        slope = (1 - right) @ n_lost @ won / n_good - n_won @ (1 - right) @ lost / n_poor - ridge * weights
        own = _products(rows, weights, {True: (scores[True], bend @ n_lost / n_good), False: (scores[False], n_won @ bend / n_poor)})
        across = won.T @ bend @ lost / n_good / n_poor
        step = np.linalg.solve(own - across - across.T + ridge * np.eye(len(weights)), slope)
        weights += step
        if np.abs(step).max() < 1e-3:
            break
    scores = rows.select(_weighted(map(F.col, names), weights).alias("score"))
    threshold = exact_quantiles(scores, "score", [1 - n_good / n], n)[0]
    return Ranker(list(centre), spread, weights.tolist(), threshold)


def train_ranker(documents: DataFrame, labels: DataFrame) -> Ranker:
    """Learn from all ``labels`` (doc_id, quality 0 or 1) of ``documents``.

    Labels that are null or of no document are ignored; a document labelled both good and poor
    counts as poor. Only counts are joined to the labels, so no text is shuffled.
    """
    chosen = (
        labels.filter(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1))
        .groupBy("doc_id").agg((F.min("quality") == 1).alias("good"))
    )
    labelled = text_statistics(documents, ["doc_id"]).join(chosen, "doc_id")
    return fit_preferences(stored(labelled.select("good", *(x.alias(f"x{i}") for i, x in enumerate(_features())))))


def score_documents(documents: DataFrame, ranker: Ranker) -> DataFrame:
    """All of ``documents``' columns in the struct ``document``, with ``score`` and ``predicted`` (1 good, 0 poor).

    A null text scores as an empty one.
    """
    scored = text_statistics(documents, [F.struct(*(F.col(f"`{c}`") for c in documents.columns)).alias("document")])
    return scored.select("document", ranker.score().alias("score")).withColumn("predicted", (F.col("score") >= ACCEPT).cast("int"))


def keep_good(documents: DataFrame, ranker: Ranker) -> DataFrame:
    """The documents that the ranker doesn't call poor, with their own columns."""
    return score_documents(documents, ranker).filter("predicted = 1").select("document.*")
