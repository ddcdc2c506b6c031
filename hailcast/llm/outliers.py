"""Robust outlier rules for text quality.

Every document becomes a vector of transformed style statistics. For each language and
source, the minimum-covariance-determinant method looks for the centre and covariance of
the most concentrated part of its vectors, so that the outliers sought can't distort them;
documents at a large Mahalanobis distance are rejected. Estimates of small groups lean on those of
their language, and these on the corpus.

The estimates use all documents. Each concentration step is one distributed aggregation of
sums and products, combined before the shuffle, so a source of any size costs no large task.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce
from operator import add

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hailcast.llm.statistics import style_vector, text_statistics
from hailcast.llm.tables import saved

#: Spread that each statistic of ordinary text may have at least. It keeps covariances
#: invertible where nearly all documents share one value, such as no symbols at all.
LEAST_SPREAD = {
    "word_length": 0.05, "symbols": 0.1, "capitals": 0.05, "digits": 0.05, "sentence_marks": 0.1,
    "other_marks": 0.1, "stutters": 0.1, "repeated_words": 0.15, "repeated_lines": 0.15,
}
NAMES = list(LEAST_SPREAD)
PAIRS = [(i, j) for i in range(len(NAMES)) for j in range(i, len(NAMES))]

#: Squared distance that one in 10,000 normally distributed vectors of nine statistics exceeds.
CUTOFF = 33.72


#: Groups whose estimates, of 800 bytes each, are broadcast together; above it they are joined by a shuffle.
BROADCAST_GROUPS = 20_000


def fails_base_rules(min_words: int = 20, max_repeated_percent: int = 30) -> Column:
    """True for texts that are too short, or mostly made of repeated runs of words."""
    return (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words"))


def _distance() -> Column:
    """Squared Mahalanobis distance of the statistics from ``centre`` under ``precision``."""
    off = [F.col(name) - F.col("centre")[i] for i, name in enumerate(NAMES)]
    return reduce(add, [(1 if i == j else 2) * F.col("precision")[k] * off[i] * off[j] for k, (i, j) in enumerate(PAIRS)])


def _families(vectors: DataFrame) -> DataFrame:
    """The groups that each language and source belongs to: the corpus, its language and itself, with their ``level``."""
    sizes = vectors.groupBy("lang", "source").agg(F.count("*").alias("n"))
    families = F.array(F.array().cast("array<string>"), F.array("lang"), F.array("lang", "source"))
    return sizes.select("lang", "source", "n", F.posexplode(families).alias("level", "family"))


def _share_within(distance: float, dimensions: int) -> float:
    """Share of normal vectors up to a squared Mahalanobis distance."""
    a, x = dimensions / 2, distance / 2
    term = total = 1.0
    for n in range(1, 1000):
        term *= x / (a + n)
        total += term
    return total * math.exp(a * math.log(x) - x - math.lgamma(a + 1))


def _correction(coverage: float) -> float:
    """How much larger the covariance of all normal vectors is than that of the innermost ``coverage`` of them."""
    low, high = 0.0, 200.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if _share_within(middle, len(NAMES)) < coverage else (low, middle)
    return coverage / _share_within(high, len(NAMES) + 2)


def _precision(covariance: np.ndarray) -> list[float]:
    """Upper half of the inverse of the matrix with the upper half ``covariance``."""
    whole = np.zeros((len(NAMES), len(NAMES)))
    for (i, j), value in zip(PAIRS, covariance):
        whole[i, j] = whole[j, i] = value
    inverse = np.linalg.inv(whole)
    return [float(inverse[i, j]) for i, j in PAIRS]


def _inverter(correction: float) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Centre, covariance and precision (upper halves) of each family from the means and mean products of its core."""
    least = np.array([LEAST_SPREAD[NAMES[i]] ** 2 if i == j else 0.0 for i, j in PAIRS])

    def invert(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for family, means, products in zip(frame.family, frame.means, frame.products):
                centre = np.array(means, float)
                covariance = correction * (np.array(products, float) - [centre[i] * centre[j] for i, j in PAIRS]) + least
                rows.append((list(family), centre.tolist(), covariance.tolist(), _precision(covariance)))
            yield pd.DataFrame(rows, columns=["family", "centre", "covariance", "precision"])

    return invert


def _blend(levels: DataFrame, own_weight: int) -> DataFrame:
    """Centre and precision per language and source, from its estimates and those of the groups around it.

    From the corpus down, each group's own estimates weigh as much as its number of documents, and
    those around it as much as ``own_weight`` documents.
    """

    def blend(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for lang, source, *estimates in zip(frame.lang, frame.source, frame.sizes, frame.centres, frame.covariances):
                centre, covariance = estimates[1][0], estimates[2][0]
                for n, own_centre, own_covariance in list(zip(*estimates))[1:]:
                    own = n / (n + own_weight)
                    centre = own * own_centre + (1 - own) * centre
                    covariance = own * own_covariance + (1 - own) * covariance
                rows.append((lang, source, centre.tolist(), _precision(covariance)))
            yield pd.DataFrame(rows, columns=["lang", "source", "centre", "precision"])

    ordered = levels.groupBy("lang", "source").agg(F.sort_array(F.collect_list(F.struct("level", "size", "centre", "covariance"))).alias("all"))
    columns = ordered.select("lang", "source", F.col("all.size").alias("sizes"), F.col("all.centre").alias("centres"), F.col("all.covariance").alias("covariances"))
    return columns.mapInPandas(blend, "lang string, source string, centre array<double>, precision array<double>")


def _beside(groups: DataFrame) -> DataFrame:
    """Stored ``groups``, broadcast if they are few, so that the documents of a large one needn't meet in one task."""
    return F.broadcast(groups) if groups.count() <= BROADCAST_GROUPS else groups


def _estimates(vectors: DataFrame, families: DataFrame, coverage: float, steps: int, own_weight: int) -> DataFrame:
    """Centre and precision per language and source after ``steps`` concentration steps."""
    schema = "family array<string>, centre array<double>, covariance array<double>, precision array<double>"
    grouped = vectors.join(_beside(families.select("lang", "source", "family")), ["lang", "source"])

    def spread(name: str) -> Column:
        return F.pow((F.col(name)[2] - F.col(name)[0]) / 1.349, 2) + LEAST_SPREAD[name] ** 2

    # Rounded values keep exact percentiles to a few hundred counters a group.
    quartiles = [F.percentile(F.round(name, 2), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias(name) for name in NAMES]
    current = saved(grouped.groupBy("family").agg(*quartiles).select(
        "family",
        F.array(*(F.col(name)[1] for name in NAMES)).alias("centre"),
        F.array(*(spread(NAMES[i]) if i == j else F.lit(0.0) for i, j in PAIRS)).alias("covariance"),
        F.array(*(1 / spread(NAMES[i]) if i == j else F.lit(0.0) for i, j in PAIRS)).alias("precision"),
    ))
    for _ in range(steps):
        measured = grouped.join(_beside(current), "family").withColumn("step", F.round(100 * F.log1p(_distance())))
        core = saved(measured.groupBy("family").agg(F.percentile("step", coverage).alias("edge")))
        moments = measured.join(_beside(core), "family").filter("step <= edge").groupBy("family").agg(
            F.array(*(F.avg(name) for name in NAMES)).alias("means"),
            F.array(*(F.avg(F.col(NAMES[i]) * F.col(NAMES[j])) for i, j in PAIRS)).alias("products"),
        )
        current = saved(moments.mapInPandas(_inverter(_correction(coverage)), schema))
    sizes = families.groupBy("family").agg(F.sum("n").alias("size"))
    return saved(_blend(families.join(sizes, "family").join(current, "family"), own_weight))


def robust_outliers(
    documents: DataFrame, cutoff: float = CUTOFF, coverage: float = 0.75, steps: int = 4, own_weight: int = 200
) -> DataFrame:
    """Judge every document by base rules and by its distance from its language and source.

    Returns ``doc_id``, the text counts, ``base_failed``, ``distance`` (squared) and ``kept``.
    Each row is judged by itself, so repeated rows get equal verdicts. A null text counts as
    empty and fails the base rules; null languages and sources each form a group of their own.
    The fewer documents a language and source has, against ``own_weight``, the more the rest of its
    language and of the corpus count in its estimates.
    """
    named = documents.select("doc_id", "text", *(F.coalesce(F.col(c).cast("string"), F.lit("\0")).alias(c) for c in ("lang", "source")))
    counts = saved(text_statistics(named, ["doc_id", "lang", "source"]).withColumns(style_vector()))
    vectors = counts.select("lang", "source", *NAMES)
    estimates = _estimates(vectors, saved(_families(vectors)), coverage, steps, own_weight)
    judged = counts.join(_beside(estimates), ["lang", "source"]).withColumn("distance", _distance())
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        fails_base_rules().alias("base_failed"),
        (~fails_base_rules() & (F.col("distance") <= cutoff)).alias("kept"),
        "distance",
    )
