"""Text that repeats itself over and over: all maximal runs of words with a period, and text without them.

A run is a stretch of words that equals itself shifted by its period. One that lasts four periods holds a
pair of places ``i`` and ``i + p`` with ``i`` a multiple of ``3 p``. So for every period ``p`` only the places
of that grid are tried, about ``n log n / 3`` for ``n`` words, and each pair is extended to both sides as far as
the words agree.

Most pairs differ within a few words. For the others, the suffixes that start at a difference cover (6 of
every 31 places) are sorted, with the common lengths of neighbours in a sparse table. Any two places reach
such suffixes together within 30 words, and the table's minimum between them tells how far these agree.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

STEP = 31
#: Every distance modulo 31 is the difference of two of these.
COVER = np.array([0, 1, 3, 8, 12, 18])
#: Words handled together, unless one text has more.
BATCH_WORDS = 200_000

_SLOT = np.full(STEP, -1)
_SLOT[COVER] = np.arange(len(COVER))
_AHEAD = np.arange(STEP)
_BOTH = (_SLOT[(_AHEAD[:, None, None] + _AHEAD) % STEP] >= 0) & (_SLOT[(_AHEAD[None, :, None] + _AHEAD) % STEP] >= 0)
#: Words from two places (modulo 31) to the next ones that are both in the cover.
MEETING = _BOTH.argmax(2)


def agreeing(words: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many of the next ``STEP`` words from ``a`` and ``b`` agree; ``words`` ends with ``STEP`` unlike ones."""
    out = np.zeros(len(a), np.int64)
    still = np.arange(len(a))
    for ahead in range(STEP):
        still = still[words[a[still] + ahead] == words[b[still] + ahead]]
        if not len(still):
            break
        out[still] = ahead + 1
    return out


class CommonLengths:
    """How far the words from any two places agree."""

    def __init__(self, words: np.ndarray) -> None:
        """``words`` ends with ``STEP`` numbers that occur nowhere else."""
        self.words, n = words, len(words) - STEP
        lines = [np.arange(start, n, STEP) for start in COVER]
        starts = np.concatenate(lines)
        self.first = np.concatenate([[0], np.cumsum([len(line) + 1 for line in lines])])
        windows = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(words, STEP)[starts])
        names = np.unique(windows.view(f"V{windows.itemsize * STEP}").ravel(), return_inverse=True)[1]
        # Each line of blocks ends with a name of its own, so that no suffix runs on into the next line.
        level = np.zeros(self.first[-1], np.int64)
        inside = np.ones(len(level), bool)
        inside[self.first[1:] - 1] = False
        level[inside] = names + len(lines)
        level[~inside] = np.arange(len(lines))
        levels, size = [level], 1
        while level.max() + 1 < len(level):
            beyond = np.append(level[size:], np.zeros(min(size, len(level)), np.int64))
            level = np.unique(level * (len(level) + len(lines) + 1) + beyond, return_inverse=True)[1]
            levels.append(level)
            size *= 2
        self.rank = level
        order = np.argsort(level)
        shared = self._shared(levels, order[:-1], order[1:])
        self.table = [shared]
        while 2 ** len(self.table) <= len(shared):
            half = 2 ** (len(self.table) - 1)
            self.table.append(np.minimum(self.table[-1][:-half], self.table[-1][half:]))

    @staticmethod
    def _shared(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Blocks that neighbouring suffixes share, from the ranks of 1, 2, 4, ... blocks."""
        out, last = np.zeros(len(a), np.int64), len(levels[0]) - 1
        for power in range(len(levels) - 1, -1, -1):
            level = levels[power]
            same = level[np.minimum(a + out, last)] == level[np.minimum(b + out, last)]
            out += same * 2**power
        return out

    def _blocks(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Blocks shared by the sampled suffixes at two different places."""
        a, b = (self.rank[self.first[_SLOT[x % STEP]] + x // STEP] for x in (a, b))
        low, high = np.minimum(a, b), np.maximum(a, b)
        power = np.frexp(high - low)[1] - 1
        out = np.zeros(len(a), np.int64)
        for p in np.unique(power):
            at = power == p
            out[at] = np.minimum(self.table[p][low[at]], self.table[p][high[at] - 2**p])
        return out

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        ahead = MEETING[a % STEP, b % STEP]
        out = agreeing(self.words, a, b)
        far = np.flatnonzero(out == STEP)
        a, b, ahead = a[far], b[far], ahead[far]
        ahead = ahead + STEP * self._blocks(a + ahead, b + ahead)
        out[far] = ahead + agreeing(self.words, a + ahead, b + ahead)
        return out


def _joined(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All texts' words in a row, a number of its own behind each text and ``STEP`` more at the end; the texts' starts."""
    ends = -1 - np.arange(len(texts) + STEP)
    words = np.concatenate([part for i, text in enumerate(texts) for part in (text, ends[i : i + 1])] + [ends[len(texts) :]])
    return words, np.cumsum([0, *(len(text) + 1 for text in texts[:-1])])


def _reversed(words: np.ndarray) -> np.ndarray:
    return np.concatenate([words[: len(words) - STEP][::-1], words[len(words) - STEP :]])


def _grid(sizes: np.ndarray, periods: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, place and period of every pair of places to try."""
    most = sizes // periods
    text = np.repeat(np.arange(len(sizes)), most)
    period = np.arange(len(text)) - np.repeat(np.cumsum(most) - most, most) + 1
    tries = -(-(sizes[text] - period) // ((periods - 1) * period))
    nth = np.arange(tries.sum()) - np.repeat(np.cumsum(tries) - tries, tries)
    text, period = np.repeat(text, tries), np.repeat(period, tries)
    return text, nth * (periods - 1) * period, period


def find_runs(texts: list[np.ndarray], periods: int = 4, least: int = 6) -> list[np.ndarray]:
    """Start, length and smallest period of each text's runs, sorted by start and period.

    A run lasts ``periods`` periods and ``least`` words at least and can't be extended. Words are numbers from 0.
    """
    if not texts:
        return []
    words, starts = _joined(texts)
    text, place, period = _grid(np.array([len(t) for t in texts]), periods)
    same = words[starts[text] + place] == words[starts[text] + place + period]
    text, place, period = text[same], place[same], period[same]
    at, size = starts[text] + place, len(words) - STEP
    ahead, behind = agreeing(words, at, at + period), agreeing(_reversed(words), size - at, size - at - period)
    long = (ahead == STEP) | (behind == STEP)
    if long.any():
        far = np.unique(text[long])
        words, starts = _joined([texts[i] for i in far])
        at, size = starts[np.searchsorted(far, text[long])] + place[long], len(words) - STEP
        ahead[long] = CommonLengths(words)(at, at + period[long])
        behind[long] = CommonLengths(_reversed(words))(size - at, size - at - period[long])
    start, length = place - behind, ahead + behind + period
    found = length >= np.maximum(least, periods * period)
    text, start, length, period = text[found], start[found], length[found], period[found]
    # The same stretch turns up with multiples of its period too; the smallest one comes first.
    order = np.lexsort((period, length, start, text))
    table = np.stack([text, start, length, period], 1)[order]
    table = table[np.concatenate([[True], (table[1:, :3] != table[:-1, :3]).any(1)])[: len(table)]]
    table = table[np.lexsort((table[:, 3], table[:, 1], table[:, 0]))]
    return np.split(table[:, 1:], np.searchsorted(table[:, 0], np.arange(1, len(texts))))


def collapse(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words, joined by spaces, without those that only repeat a run's first period."""
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(edges)[:-1] == 0
    return b" ".join(words if kept.all() else [words[i] for i in np.flatnonzero(kept).tolist()])


def collapse_runs(documents: DataFrame, periods: int = 4, least: int = 6) -> DataFrame:
    """Every document's periodic runs, and its text with each run cut down to its first period.

    Returns ``doc_id``; ``runs`` with the ``start`` (word number), ``length`` and ``period`` of each; ``strongest``,
    the run with the most periods (ties: the first one, then the shortest period), null if there is none; and
    ``text``, the remaining words joined by spaces. A null text has no words and gives an empty one. Each row
    is judged by itself, so repeated rows give repeated results.
    """
    run = T.StructType([T.StructField(c, T.LongType()) for c in ("start", "length", "period")])
    schema = T.StructType([documents.schema["doc_id"], T.StructField("runs", T.ArrayType(run)), T.StructField("strongest", run), T.StructField("text", T.StringType())])
    names = run.fieldNames()

    def judge(ids: pa.Array, texts: list[list[bytes]]) -> pa.RecordBatch:
        number = defaultdict(count().__next__)
        found = find_runs([np.fromiter(map(number.__getitem__, words), np.int64, len(words)) for words in texts], periods, least)
        listed = [[dict(zip(names, one)) for one in runs.tolist()] for runs in found]
        best = [max(runs, key=lambda r: (Fraction(r["length"], r["period"]), -r["start"], -r["period"]), default=None) for runs in listed]
        kind = pa.struct([(c, pa.int64()) for c in names])
        kept = pa.array(map(collapse, texts, found), pa.binary()).cast(pa.string())
        return pa.RecordBatch.from_arrays([ids, pa.array(listed, pa.list_(kind)), pa.array(best, kind), kept], names=schema.names)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, size, held = 0, 0, []
            for row, text in enumerate(batch.column("text"), 1):
                held.append(text.as_buffer().to_pybytes().split())
                size += len(held[-1])
                if size >= BATCH_WORDS or row == batch.num_rows:
                    yield judge(batch.column("doc_id").slice(first, len(held)), held)
                    first, size, held = row, 0, []

    return documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(read, schema)
