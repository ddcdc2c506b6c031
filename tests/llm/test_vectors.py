"""Vector searches against brute force, with null, short, empty and repeated vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from hailcast.llm import hard_negatives, neighbours, vectors

# The last column clashes with a name that the searches use.
SCHEMA = "vec_id long, label int, embedding array<float>, score string"


@pytest.fixture(scope="module")
def rows():
    draw = np.random.default_rng(8)
    centres = draw.standard_normal((6, 20))
    many = [(i, int(i % 5), (centres[i % 6] + draw.standard_normal(20) * draw.choice([0.1, 1])).tolist(), "x") for i in range(700)]
    same = [(1000 + i, i % 3, many[0][2], "x") for i in range(120)]
    odd = [(2000, None, many[1][2], "x"), (2010, 1, None, "x"), (2020, 1, [*many[2][2][:19], None], "x"), (2030, 1, [float("nan")] * 20, "x"), (2040, 1, [float("inf")] * 20, "x"),
           (2050, 1, many[3][2][:7], None), (2060, 2, [], "x"), (2070, 2, [0.0] * 20, "x"), (None, 1, many[4][2], "x"), (10, 2, many[5][2], "x"), (20, 0, many[20][2], "x")]
    return many + same + odd


def matrix(rows, usable):
    chosen = [r for r in rows if r[0] is not None and r[2] is not None and all(x is not None and np.isfinite(x) for x in r[2]) and usable(r)]
    return np.array([r[0] for r in chosen]), np.array([-1 if r[1] is None else r[1] for r in chosen]), np.array([r[2] + [0.0] * (20 - len(r[2])) for r in chosen], np.float32).astype(float)


@pytest.mark.parametrize("size", [100, 8192])
def test_hard_negatives(spark, rows, size, monkeypatch):
    monkeypatch.setattr(hard_negatives, "PACK_ROWS", size)
    monkeypatch.setattr(hard_negatives, "BLOCK_QUERIES", size // 4)
    monkeypatch.setattr(hard_negatives, "TILE", size // 2)
    ids, labels, values = matrix(rows, lambda r: r[1] is not None)
    values, expected = np.floor(values * 256).astype(int), []
    for a in np.flatnonzero(ids % 10 == 0):
        scores = values @ values[a]
        order = np.lexsort((ids, -scores))
        for p in [j for j in order if labels[j] == labels[a] and ids[j] != ids[a]][:5]:
            fits = [j for j in order if labels[j] != labels[a] and 80 * scores[p] <= 100 * scores[j] <= 100 * scores[p]][:5]
            expected += [(ids[a], ids[p], k, ids[j], scores[p], scores[j]) for k, j in enumerate(fits, 1)]
    got = hard_negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == sorted(tuple(map(int, e)) for e in expected) and len(expected) > 300


def test_segments_bound_every_score():
    draw = np.random.default_rng(1)
    a, b = draw.integers(-300, 300, (40, 21)), draw.integers(-300, 300, (30, 21))
    width = np.inf
    for n in (1, 4, 16, 21):
        (mean, spread), (other, reach) = hard_negatives.summaries(a, n), hard_negatives.summaries(b, n)
        gap = (spread @ reach.T) - np.abs(a @ b.T - mean @ other.T)
        assert gap.min() > -1e-6 and (spread @ reach.T).mean() <= width
        width = (spread @ reach.T).mean()


@pytest.mark.parametrize("size", [150, 8192])
def test_nearest_neighbours(spark, rows, size, monkeypatch):
    monkeypatch.setattr(neighbours, "PACK_ROWS", size)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", size // 4)
    ids, _, values = matrix(rows, lambda r: any(r[2]))
    got = {}
    for r in neighbours.nearest_neighbours(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 7 == 0).collect():
        got.setdefault(r.query_id, []).append(r)
    hits = total = 0
    for q in np.flatnonzero(ids % 7 == 0):
        scores = (values * values[q]).sum(1) / (np.sqrt((values * values).sum(1)) * np.sqrt((values[q] * values[q]).sum()))
        best = [j for j in np.lexsort((ids, -scores)) if ids[j] != ids[q]][:5]
        found = sorted(got.pop(ids[q]), key=lambda r: r.rank)
        assert [r.rank for r in found] == [1, 2, 3, 4, 5]
        assert [(-r.score, r.vec_id) for r in found] == sorted((-r.score, r.vec_id) for r in found)
        hits, total = hits + len({ids[j] for j in best} & {r.vec_id for r in found}), total + 5
        assert all(abs(r.score - scores[ids == r.vec_id].max()) < 1e-12 for r in found if (ids == r.vec_id).sum() == 1)
    assert not got and hits / total >= 0.98


def test_few_or_no_vectors(spark, rows):
    every = F.col("vec_id") >= 0
    few = spark.createDataFrame(rows[:3], SCHEMA)
    assert neighbours.nearest_neighbours(few, every).count() == 6
    assert neighbours.nearest_neighbours(few.limit(0), every).count() == 0
    assert hard_negatives.hard_negatives(few, every).count() == 0
    assert hard_negatives.hard_negatives(few.limit(0), every).count() == 0


def test_first_of_each_group():
    group, score, name = np.array([1, 0, 1, 1, 0]), np.array([5, 2, 5, 7, 3]), np.array([9, 8, 4, 6, 5])
    assert vectors.first_of(group, score, name, 2).tolist() == [4, 1, 3, 2]
