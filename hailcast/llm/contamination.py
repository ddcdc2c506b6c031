"""Benchmark passages in training documents, found in suffix arrays of the training text.

Each batch of documents is a shard. Its words become numbers in the benchmark's vocabulary, and
its suffix array lists, in order, every position where a benchmark window could start: one that is
followed by enough words of that vocabulary. Each suffix of the benchmark is then looked up by
bisection, which gives the range of all places where its first words occur, and its longest
verbatim match there. The benchmark is broadcast in blocks of bounded size, one pass each.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Bytes that aren't part of a word; all of them are ASCII.
BREAKS = bytes(b for b in range(128) if not (0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A))
_TO_SPACE = bytes(0x20 if b in BREAKS else b for b in range(256))

#: Words of the benchmark that one pass over the documents looks for.
BLOCK_WORDS = 2_000_000

FOUND = T.StructType([
    T.StructField("words", T.LongType()),
    T.StructField("spans", T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))),
    T.StructField("items", T.ArrayType(T.StringType())),
    T.StructField("longest", T.LongType()),
])


def split_words(raw: bytes) -> list[bytes]:
    """Lower-cased runs of digits, a to z and characters beyond ASCII."""
    return raw.lower().translate(_TO_SPACE).split()


class Passages:
    """Benchmark items as rows of word numbers, with their windows' lengths."""

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int) -> None:
        self.vocabulary = {word: i for i, word in enumerate(sorted({w for _, words in items for w in words}), 1)}
        self.names, self.window = [name for name, _ in items], window
        self.numbers = np.array([self.vocabulary[w] for _, words in items for w in words], np.int32)
        lengths = np.array([len(words) for _, words in items], np.int64)
        ends = np.cumsum(lengths)
        item = np.repeat(np.arange(len(items)), lengths)
        at, size = np.arange(len(item)), np.minimum(lengths, window)[item]
        starts = at + size <= ends[item]
        self.item, self.at, self.size, self.end = item[starts], at[starts], size[starts], ends[item][starts]
        self.least = int(self.size.min()) if len(self.size) else 0


def _pair_slots(words: np.ndarray) -> np.ndarray:
    """A number below 2**24 for each two neighbouring words."""
    mixed = words[:-1].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + words[1:].astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)
    return (mixed >> np.uint64(40)).astype(np.int64)


def _possible(words: np.ndarray, passages: Passages) -> np.ndarray:
    """The passages' windows without those that have two neighbouring words which ``words`` has nowhere side by side."""
    there = np.zeros(1 << 24, bool)
    there[_pair_slots(words)] = True
    missing = np.append(0, np.cumsum(~there[_pair_slots(passages.numbers)]))
    return np.flatnonzero(missing[passages.at + passages.size - 1] == missing[passages.at])


def search(words: np.ndarray, ends: np.ndarray, passages: Passages) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Matches of the passages' windows in ``words``: which window, where, and how far the words agree.

    ``ends`` holds for each word where its document ends.
    """
    known = np.append(words, 0) > 0
    unknown = np.flatnonzero(~known)
    run = np.minimum(unknown[np.searchsorted(unknown, np.arange(len(words)))], ends) - np.arange(len(words))
    suffixes = np.flatnonzero(run >= passages.least)
    if not len(suffixes) or not len(passages.at):
        return (np.zeros(0, np.int64),) * 3
    windows = _possible(words, passages)
    at, size, end = passages.at[windows], passages.size[windows], passages.end[windows]
    padded = np.append(words, np.zeros(passages.window, np.int32))
    depth = lambda k: np.where(run[suffixes] > k, padded[suffixes + k], 0)
    suffixes = suffixes[np.lexsort([depth(k) for k in range(passages.window - 1, -1, -1)])]

    def edge(after: bool) -> np.ndarray:
        """For every window, the first suffix that isn't below it, or that is above it."""
        low, high = np.zeros(len(at), np.int64), np.full(len(at), len(suffixes))
        while (open_ := low < high).any():
            middle = np.minimum((low + high) // 2, len(suffixes) - 1)
            order = np.zeros(len(low), np.int8)
            for k in range(passages.window):
                place = suffixes[middle]
                there = np.where(run[place] > k, padded[place + k], 0)
                wanted = passages.numbers[np.minimum(at + k, len(passages.numbers) - 1)]
                order = np.where((order == 0) & (k < size), np.sign(there - wanted), order)
            right = (order <= 0) if after else (order < 0)
            low, high = np.where(open_ & right, middle + 1, low), np.where(open_ & ~right, middle, high)
        return low

    first, last = edge(False), edge(True)
    count = last - first
    which = np.repeat(np.arange(len(count)), count)
    place = suffixes[np.repeat(first - np.cumsum(count) + count, count) + np.arange(len(which))]
    length = size[which].copy()
    growing = np.arange(len(which))
    while len(growing):
        mine, theirs = at[which[growing]] + length[growing], place[growing] + length[growing]
        fits = (mine < end[which[growing]]) & (theirs < ends[place[growing]])
        growing, mine, theirs = growing[fits], mine[fits], theirs[fits]
        growing = growing[passages.numbers[mine] == words[theirs]]
        length[growing] += 1
    return windows[which], place, length


def _scan(documents: DataFrame, passages: Passages) -> DataFrame:
    """Add what ``passages`` matches in each row's ``text`` to its column ``found``."""
    shared = documents.sparkSession.sparkContext.broadcast(passages)
    columns = documents.columns

    def mark(raws: list[bytes]) -> list[tuple[int, list[tuple[int, int]], set[str], int]]:
        look_up, split = shared.value.vocabulary.get, [split_words(raw) for raw in raws]
        lengths = np.array([len(words) for words in split], np.int64)
        numbers = np.array([look_up(word, 0) for words in split for word in words], np.int32)
        firsts = np.cumsum(lengths) - lengths
        owner = np.repeat(np.arange(len(raws)), lengths)
        which, place, length = search(numbers, (firsts + lengths)[owner], shared.value)
        spans, items, longest = defaultdict(set), defaultdict(set), defaultdict(int)
        for w, p, n in zip(which.tolist(), place.tolist(), length.tolist()):
            row, start = int(owner[p]), p - int(firsts[owner[p]])
            spans[row].add((start, start + int(shared.value.size[w])))
            items[row].add(shared.value.names[shared.value.item[w]])
            longest[row] = max(longest[row], n)
        return [(n, sorted(spans[i]), items[i], longest[i]) for i, n in enumerate(lengths.tolist())]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            sizes = np.cumsum([text.as_buffer().size if text.is_valid else 0 for text in whole.column("text")])
            cuts = [0, *np.flatnonzero(np.diff(sizes // 8_000_000)) + 1, whole.num_rows]
            for start, end in zip(cuts, cuts[1:]):
                batch = whole.slice(start, end - start)
                marked = mark([text.as_buffer().to_pybytes() if text.is_valid else b"" for text in batch.column("text")])
                found = [
                    {
                        "words": n, "spans": [{"start": a, "end": b} for a, b in spans] + (old["spans"] if old else []),
                        "items": sorted(items | set(old["items"] if old else [])), "longest": max(longest, old["longest"] if old else 0),
                    }
                    for (n, spans, items, longest), old in zip(marked, batch.column("found").to_pylist())
                ]
                kind = batch.schema.field("found").type
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns if c != "found"), pa.array(found, kind)], names=columns)

    return documents.mapInArrow(scan, documents.schema)


def _blocks(benchmark: DataFrame, window: int, block_words: int) -> Iterator[Passages]:
    """The benchmark in blocks of about ``block_words`` words; items without a word are left out."""
    items, size = [], 0
    for row in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        words = split_words((row.text or "").encode())
        if words:
            items.append((row.item_id or "", words))
            size += len(words)
        if size >= block_words:
            yield Passages(items, window)
            items, size = [], 0
    yield Passages(items, window)


def _hit_words() -> Column:
    """Number of words inside any of the spans."""
    ordered = F.array_sort("found.spans")
    start = F.struct(F.lit(0).cast("long").alias("hit"), F.lit(0).cast("long").alias("until"))
    step = lambda done, span: F.struct(
        (done.hit + F.greatest(F.lit(0), span.end - F.greatest(span.start, done.until))).alias("hit"), F.greatest(done.until, span.end).alias("until")
    )
    return F.aggregate(ordered, start, step, lambda done: done.hit)


def benchmark_matches(documents: DataFrame, benchmark: DataFrame, window: int = 13, percent: int = 5, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Search whole ``documents`` for the passages of ``benchmark`` (item_id, text).

    A passage is a run of ``window`` words of an item, or all words of a shorter item. Returns the
    documents' columns in the struct ``document``; ``n_words``; ``n_hit``, the words inside any
    passage; ``items``, the sorted ids of the items found; ``spans`` of words; ``longest``, the
    longest verbatim match; and ``contaminated``, true if ``percent`` of the words are hit or more.
    Null texts have no words; each row is judged by itself.
    """
    row = F.struct(*(F.col(f"`{c}`") for c in documents.columns)).alias("document")
    scanned = documents.select(row, "text", F.lit(None).cast(FOUND).alias("found"))
    for passages in _blocks(benchmark, window, block_words):
        scanned = _scan(scanned, passages)
    judged = scanned.select("document", F.col("found.words").alias("n_words"), _hit_words().alias("n_hit"), "found.items", "found.spans", "found.longest")
    return judged.withColumn("contaminated", (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= percent * F.col("n_words")))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, **options: object) -> DataFrame:
    """The documents that aren't contaminated, with their own columns."""
    return benchmark_matches(documents, benchmark, **options).filter("NOT contaminated").select("document.*")
