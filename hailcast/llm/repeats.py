"""Removing windows of text that occur more than once in a corpus, exactly.

A window is a run of ``length`` symbols (bytes or words). Its anchor is the short run of symbols in
it with the smallest hash, so equal windows have equal anchors wherever they stand. Neighbouring
windows mostly share their anchor; the text that they cover together is called a stretch.

1. Count anchors. Most occur once, and so do their windows.
2. Of the others, compare whole stretches by digest. All windows of a repeated stretch are repeated.
3. Only where one anchor lies in different stretches, at the edges of repeated text, compare the
   windows themselves, once for each different stretch.

Counts combine before they are shuffled, so a passage in a third of all documents is a few rows.
Texts travel only if a fixed-size filter says that their document is concerned.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hailcast.llm.tables import may_match, saved, stored

_BASE = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(5).integers(0, 2**64, 256, np.uint64)


def symbols_of_bytes(raw: bytes) -> np.ndarray:
    """A 64-bit number for each byte."""
    return _BYTES[np.frombuffer(raw, np.uint8)]


def run_hashes(symbols: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` symbols, from hashes of runs of 1, 2, 4, ... symbols."""
    if len(symbols) < length:
        return np.zeros(0, np.uint64)
    count, total, done, run, size = len(symbols) - length + 1, None, 0, symbols, 1
    while True:
        if length & size:
            part = run[done : done + count]
            total = part.copy() if total is None else total * np.uint64(pow(_BASE, size, 1 << 64)) + part
            done += size
        if done == length:
            break
        run = run[:-size] * np.uint64(pow(_BASE, size, 1 << 64)) + run[size:]
        size *= 2
    total ^= total >> np.uint64(32)
    total *= np.uint64(0xD6E8FEB86659FD93)
    return total ^ (total >> np.uint64(29))


def stretches(symbols: np.ndarray, length: int, anchor: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, first window and last window of each stretch of windows with one anchor."""
    grams = run_hashes(symbols, anchor)
    width = length - anchor + 1
    if len(grams) < width:
        return (np.zeros(0, np.uint64), *(np.zeros(0, np.int64),) * 2)
    # Hash above, position below: of equal runs the first one wins.
    least = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    size = 1
    while 2 * size <= width:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    least = np.minimum(least[: len(grams) - width + 1], least[width - size :]) if width > size else least
    place = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.concatenate([[0], np.flatnonzero(np.diff(place)) + 1])
    return grams[place[first]], first, np.append(first[1:], len(place)) - 1


@dataclass(frozen=True)
class Unit:
    """How texts become symbols: ``split`` the UTF-8 text, ``number`` its parts, and ``join`` parts again."""

    split: Callable[[bytes], bytes | list[bytes]]
    number: Callable[[bytes | list[bytes]], np.ndarray]
    join: Callable[[bytes | list[bytes]], bytes]


BYTES = Unit(bytes, symbols_of_bytes, bytes)
WORDS = Unit(bytes.split, lambda words: np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)), b" ".join)

#: Different stretches around one anchor that a task compares by itself. Each has ``length`` windows at most,
#: of 40 bytes in the arrays, so those of 200 bytes take 160 MB. Larger crowds are compared window by window.
CROWD = 20_000
#: Rows of one number each that are few enough to broadcast.
SMALL = 1_000_000

_SPAN = T.StructType([T.StructField("first", T.LongType()), T.StructField("last", T.LongType())])
_MORE = T.StructField("more", T.ArrayType(T.LongType()))


def _places() -> Column:
    """First windows of all the places where a document has a stretch."""
    return F.concat(F.array("first"), F.coalesce("more", F.array().cast("array<long>")))


def _texts(batch: pa.RecordBatch, column: str = "text") -> Iterator[bytes]:
    return (text.as_buffer().to_pybytes() for text in batch.column(column))


def _anchors(read: DataFrame, unit: Unit, length: int, anchor: int) -> DataFrame:
    """The anchor of every stretch, to be counted."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [stretches(unit.number(unit.split(raw)), length, anchor)[0] for raw in _texts(batch)]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view(np.int64))], names=["anchor"])

    return read.select("text").mapInArrow(find, "anchor long")


def _stretches(read: DataFrame, unit: Unit, length: int, anchor: int) -> DataFrame:
    """Every different stretch of each document: ``doc_id, row, anchor, digest, first, last, more``.

    ``first`` and ``last`` are its windows. Where the document repeats it, ``more`` has the other first windows.
    """
    longs = [T.StructField(c, T.LongType()) for c in ("row", "anchor", "digest", "first", "last")]
    schema = T.StructType([read.schema["doc_id"], *longs, _MORE])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, parts = [], []
            for raw in _texts(batch):
                symbols = unit.number(unit.split(raw))
                anchors, first, last = stretches(symbols, length, anchor)
                view = memoryview(symbols.tobytes())
                digests = [xxhash.xxh3_64_intdigest(view[8 * a : 8 * b]) for a, b in zip(first.tolist(), (last + length).tolist())]
                digests, more = np.array(digests, np.uint64).view(np.int64), np.full(len(digests), None)
                different, one, which = np.unique(digests, return_index=True, return_inverse=True)
                if len(different) < len(digests):
                    again = np.setdiff1d(np.arange(len(digests)), one)
                    for i, place in zip(one[which[again]].tolist(), first[again].tolist()):
                        more[i] = [*(more[i] or ()), place]
                    anchors, digests, first, last, more = (column[one] for column in (anchors, digests, first, last, more))
                counts.append(len(anchors))
                parts.append((anchors.view(np.int64), digests, first, last, more))
            rows = pa.array(np.repeat(np.arange(batch.num_rows), counts))
            kinds = [pa.int64()] * 4 + [pa.list_(pa.int64())]
            columns = [pa.array(np.concatenate(part), kind) for part, kind in zip(zip(*parts), kinds)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(rows), batch.column("row").take(rows), *columns], names=schema.names)

    return read.select("doc_id", "row", "text").mapInArrow(find, schema)


def _cut_out(documents: DataFrame, unit: Unit, length: int) -> DataFrame:
    """The text of each of ``documents``' ``wanted`` stretches."""
    wanted = documents.schema["wanted"].dataType.elementType
    schema = T.StructType([T.StructField("stretch", wanted), T.StructField("content", T.BinaryType())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents = []
            for raw, places in zip(_texts(batch), batch.column("wanted").to_pylist()):
                parts = unit.split(raw)
                contents += [unit.join(parts[p["first"] : p["last"] + length]) for p in places]
            yield pa.RecordBatch.from_arrays([batch.column("wanted").flatten(), pa.array(contents, pa.binary())], names=schema.names)

    return documents.select("text", "wanted").mapInArrow(cut, schema)


def _compare(crowds: DataFrame, unit: Unit, length: int, earlier: bool) -> DataFrame:
    """Spans of repeated windows in stretches that share an anchor; all stretches of an anchor meet in one task."""

    def judge(held: list[tuple]) -> pa.RecordBatch:
        order, orders = 0, []
        for i, (anchor, doc, *_) in enumerate(held):
            order = order + 1 if i and held[i - 1][:2] != (anchor, doc) else order
            orders.append(order)
        hashes = [run_hashes(unit.number(unit.split(content)), length) for *_, content in held]
        sizes = [len(h) for h in hashes]
        rank, weight = np.repeat(orders, sizes), np.repeat([row[4] for row in held], sizes)
        _, where = np.unique(np.concatenate(hashes), return_inverse=True)
        if earlier:
            least = np.full(where.max() + 1, order)
            np.minimum.at(least, where, rank)
            repeated = least[where] < rank
        else:
            repeated = np.bincount(where, weight)[where] > 1
        rows, starts = [], np.cumsum(sizes) - sizes
        for (_, _, row, first, _, more, _), start, size in zip(held, starts, sizes):
            edges = np.flatnonzero(np.diff(np.concatenate([[0], repeated[start : start + size], [0]])))
            for place in (first, *(more or ())):
                rows += [{"row": row, "first": place + int(a), "last": place + int(b) - 1} for a, b in edges.reshape(-1, 2)]
        return pa.RecordBatch.from_pylist(rows, pa.schema([(c, pa.int64()) for c in ("row", "first", "last")]))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for batch in batches:
            for start in range(0, batch.num_rows, CROWD):
                held += zip(*(column.to_pylist() for column in batch.slice(start, CROWD).columns))
                whole = next((i for i in range(len(held) - 1, 0, -1) if held[i][0] != held[i - 1][0]), 0)
                if whole:
                    yield judge(held[:whole])
                    held = held[whole:]
        if held:
            yield judge(held)

    chosen = crowds.select("anchor", "doc_id", "row", "first", "n", "more", "content")
    ordered = chosen.repartition("anchor").sortWithinPartitions("anchor", F.col("doc_id").asc_nulls_last())
    return ordered.mapInArrow(compare, "row long, first long, last long")


def _compare_apart(crowds: DataFrame, unit: Unit, length: int, earlier: bool) -> DataFrame:
    """The same spans where very many stretches share an anchor: a row for each window, grouped by its hash."""

    def list_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = [run_hashes(unit.number(unit.split(raw)), length) for raw in _texts(batch, "content")]
            rows = pa.array(np.repeat(np.arange(batch.num_rows), [len(h) for h in hashes]))
            at = np.concatenate([np.arange(len(h)) for h in hashes])
            kept = [batch.column(c).take(rows) for c in ("doc_id", "row", "n", "places")]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(at), pa.array(np.concatenate(hashes).view(np.int64))], names=schema.names)

    chosen = crowds.select("doc_id", "row", "n", _places().alias("places"), "content")
    schema = T.StructType([*chosen.schema.fields[:4], T.StructField("at", T.LongType()), T.StructField("window", T.LongType())])
    windows = saved(chosen.mapInArrow(list_windows, schema))
    totals = saved(windows.groupBy("window").agg(F.sum("n").alias("total"), F.min("doc_id").alias("least")))
    repeated = ~F.col("doc_id").eqNullSafe(F.col("least")) if earlier else F.col("total") > 1
    # Neighbouring windows become one run before the stretch's places are listed. A stretch has ``length`` windows at most.
    stretch = [F.col("row"), F.element_at("places", 1).alias("place")]
    found = windows.join(totals, "window").filter(repeated).select(*stretch, "places", "at")
    nth = F.row_number().over(Window.partitionBy("row", "place").orderBy("at"))
    runs = found.withColumn("run", F.col("at") - nth).groupBy("row", "place", "run").agg(F.min("at").alias("a"), F.max("at").alias("b"), F.any_value("places").alias("places"))
    return runs.select("row", "a", "b", F.explode("places").alias("start")).select("row", (F.col("start") + F.col("a")).alias("first"), (F.col("start") + F.col("b")).alias("last"))


def _of_twins(spans: DataFrame, places: DataFrame, known: DataFrame, shared: DataFrame) -> DataFrame:
    """``spans`` for the other rows with the id of the row that was compared, where different texts share an id or have none."""
    same = (F.col("anchor") == F.col("a")) & (F.col("digest") == F.col("d")) & F.col("doc_id").eqNullSafe(F.col("place.doc_id")) & (F.col("row") != F.col("place.row"))
    twins = places.join(F.broadcast(shared) if shared.count() < SMALL else shared, F.col("row") == F.col("shared_row"), "left_semi").join(known, same)
    twins = twins.select(F.col("row").alias("twin"), F.explode(_places()).alias("start"), F.col("place.row").alias("row"), F.col("place.first").alias("low"), F.col("place.last").alias("high"))
    moved = spans.join(twins, "row").filter("first >= low AND last <= high")
    return moved.select(F.col("twin").alias("row"), (F.col("first") - F.col("low") + F.col("start")).alias("first"), (F.col("last") - F.col("low") + F.col("start")).alias("last"))


def repeated_windows(read: DataFrame, unit: Unit, length: int, anchor: int, earlier: bool) -> DataFrame:
    """``row`` and ``spans`` (first and last window) of the rows that have repeated windows.

    ``read`` has ``doc_id``, ``text`` and ``row``, a number for each different id and text. With
    ``earlier`` a window counts as repeated if it is in a document with a smaller id too, else if it
    starts at two places or more.
    """
    often = _anchors(read, unit, length, anchor).groupBy("anchor").count().filter("count > 1")
    places = stored(may_match(_stretches(read, unit, length, anchor), "anchor", often).filter("maybe").drop("maybe"))
    different = saved(places.groupBy("anchor", "digest").agg(
        F.sum(F.size(_places())).alias("n"),
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row", "first", "last", "more")).alias("place"),
    ))
    again = ~F.col("doc_id").eqNullSafe(F.col("place.doc_id")) if earlier else F.col("n") > 1
    known = different.filter("n > 1").select(F.col("anchor").alias("a"), F.col("digest").alias("d"), "n", "place")
    whole = places.join(known, (F.col("anchor") == F.col("a")) & (F.col("digest") == F.col("d"))).filter(again)
    whole = whole.select("row", (F.col("last") - F.col("first")).alias("width"), F.explode(_places()).alias("first")).select("row", "first", (F.col("first") + F.col("width")).alias("last"))

    crowds = saved(different.groupBy("anchor").agg(F.count("*").alias("crowd")).filter("crowd > 1"))
    edges = different.join(crowds, "anchor").select(F.col("place.row").alias("row"), F.struct("anchor", "place.doc_id", "place.row", "place.first", "place.last", "place.more", "n", "crowd").alias("stretch"))
    wanted = saved(edges.groupBy("row").agg(F.collect_list("stretch").alias("wanted")))
    texts = may_match(read.select("row", "text"), "row", wanted).filter("maybe").join(wanted, "row").dropDuplicates(["row"])
    contents = stored(_cut_out(texts, unit, length).select("stretch.*", "content"))
    compared = _compare(contents.filter(F.col("crowd") <= CROWD), unit, length, earlier).union(
        _compare_apart(contents.filter(F.col("crowd") > CROWD), unit, length, earlier)
    )
    spans = whole.union(compared)
    if earlier:
        texts_of = read.groupBy("doc_id").agg(F.min("row").alias("one"), F.max("row").alias("other")).filter("one != other").select(F.col("doc_id").alias("id"))
        shared = saved(read.select("doc_id", "row").join(texts_of, F.col("doc_id").eqNullSafe(F.col("id")), "left_semi").select(F.col("row").alias("shared_row")).distinct())
        if not shared.isEmpty():
            compared = saved(compared)
            spans = whole.union(compared).union(_of_twins(compared, places, known, shared))
    return saved(spans.groupBy("row").agg(F.collect_set(F.struct("first", "last")).alias("spans")))


def remove_repeats(documents: DataFrame, unit: Unit, length: int, anchor: int, earlier: bool) -> DataFrame:
    """Remove every symbol that a repeated window covers.

    Returns ``doc_id``; ``n_symbols``; ``n_removed``; ``n_spans``, the number of runs removed; and
    ``kept``, the remaining UTF-8 bytes. Windows are judged on the input. Null texts are empty.
    """
    read = documents.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    read = read.withColumn("row", F.xxhash64(F.col("doc_id").cast("string"), "text"))
    found = repeated_windows(read, unit, length, anchor, earlier)
    marked = may_match(read, "row", found)
    concerned = marked.filter("maybe").join(found, "row", "left").select("doc_id", "text", "spans")
    others = marked.filter("NOT maybe").select("doc_id", "text", F.lit(None).cast(T.ArrayType(_SPAN)).alias("spans"))
    counts = [T.StructField(c, T.LongType()) for c in ("n_symbols", "n_removed", "n_spans")]
    schema = T.StructType([read.schema["doc_id"], *counts, T.StructField("kept", T.BinaryType())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for raw, spans in zip(_texts(batch), batch.column("spans").to_pylist()):
                parts, removed, runs, kept, at = unit.split(raw), 0, 0, [], 0
                for first, last in sorted((s["first"], s["last"] + length) for s in spans or ()):
                    if first > at or not runs:
                        kept.append(parts[at:first])
                        runs, removed, at = runs + 1, removed + last - first, last
                    elif last > at:
                        removed, at = removed + last - at, last
                kept.append(parts[at:])
                rows.append((len(parts), removed, runs, unit.join([w for part in kept for w in part]) if unit is WORDS else b"".join(kept)))
            columns = [pa.array(c, kind) for c, kind in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names=schema.names)

    return concerned.union(others).mapInArrow(cut, schema)


def remove_repeated_bytes(documents: DataFrame, length: int = 200) -> DataFrame:
    """Remove bytes covered by a string of ``length`` bytes that also starts elsewhere in the corpus."""
    return remove_repeats(documents, BYTES, length, max(1, length * 4 // 25), False)


def remove_repeated_passages(documents: DataFrame, length: int = 50) -> DataFrame:
    """Remove words covered by a run of ``length`` words that a document with a smaller id has too."""
    return remove_repeats(documents, WORDS, length, max(1, length * 4 // 25), True)
