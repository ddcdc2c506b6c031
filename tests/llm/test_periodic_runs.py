"""Periodic runs against a plain search of every period. The texts are made up for the test."""

import random

import numpy as np

from hailcast.llm.periodic_runs import STEP, CommonLengths, collapse_runs, find_runs


def plain_runs(words):
    found = {}
    for p in range(1, len(words) // 4 + 1):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            if j - i + p >= max(6, 4 * p):
                found.setdefault((i, j - i + p), p)
            i = max(j, i + 1)
    return sorted(([start, length, p] for (start, length), p in found.items()), key=lambda run: (run[0], run[2]))


def made_up_texts(draw):
    for _ in range(draw.randint(1, 6)):
        words = [draw.randrange(draw.choice([1, 2, 3, 50])) for _ in range(draw.choice([0, 1, 5, 6, 7, 30, 80]))]
        for _ in range(draw.randint(0, 3)):
            block = [draw.randrange(4) for _ in range(draw.choice([1, 2, 3, 5, 9, 40]))]
            words += block * draw.randint(1, 7) + block[: draw.randrange(len(block) + 1)]
        yield words


def test_runs_of_many_small_texts():
    draw = random.Random(1)
    for _ in range(150):
        texts = list(made_up_texts(draw))
        assert [runs.tolist() for runs in find_runs([np.array(t, np.int64) for t in texts])] == [plain_runs(t) for t in texts]
    assert find_runs([]) == []


def test_common_lengths():
    draw = np.random.default_rng(2)
    words = np.concatenate([np.tile(draw.integers(0, 3, 70), 9), draw.integers(0, 2, 200), -1 - np.arange(STEP)])
    a, b = draw.integers(0, len(words) - STEP, (2, 3000))
    a, b = a[a != b], b[a != b]
    plain = [next(k for k in range(len(words)) if words[min(x + k, len(words) - 1)] != words[min(y + k, len(words) - 1)] or max(x, y) + k >= len(words)) for x, y in zip(a, b)]
    assert CommonLengths(words)(a, b).tolist() == plain


def test_documents_are_cut_down_to_one_period(spark):
    long = [f"w{i}" for i in range(30_000)]
    rows = [(1, "so  we go\non on on on on on on home", "x"), (2, "a b c " * 5 + "a", "x"), (3, None, "x"), (4, "", "x"), (5, " ".join(long + long[:7000] * 4), "x"),
            (None, "é é é é é é", None), (6, "on on on on on", "x"), (6, "on on on on on", "x")]
    got = collapse_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string")).collect()
    by_id = {r.doc_id: (r.text, [tuple(run) for run in r.runs], r.strongest and tuple(r.strongest)) for r in got}
    assert len(got) == len(rows) and by_id[6] == ("on on on on on", [], None)
    assert by_id[1] == ("so we go on home", [(3, 7, 1)], (3, 7, 1)) and by_id[2] == ("a b c", [(0, 16, 3)], (0, 16, 3))
    assert by_id[3] == by_id[4] == ("", [], None) and by_id[None][0] == "é"
    assert by_id[5] == (" ".join(long + long[:7000]), [(30_000, 28_000, 7000)], (30_000, 28_000, 7000))
    assert collapse_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
