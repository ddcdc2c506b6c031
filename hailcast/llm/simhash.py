"""Near-duplicate documents by SimHash fingerprints and the generalised pigeonhole principle.

A fingerprint's bits are split into parts. If two fingerprints differ in at most ``distance``
bits, then for any limits per part that sum to ``distance - parts + 1`` they differ by no more
than the limit in some part; a limit of -1 means that the part needn't be probed. Correlated bits
go to the same part, and dynamic programming picks the limits with the fewest estimated
candidates. Every candidate pair is verified on all 64 bits.

A part's value can be shared by very many fingerprints. Instead of comparing all of those, each
lists the 65 values within one bit of it: two fingerprints are within two bits of each other
exactly if they have such a value in common. That grows with the number of fingerprints only.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hailcast.llm.tables import saved
from hailcast.operators.components import connected_components

BITS = 64
#: Fingerprints that share a part's value and are still compared pair by pair.
BUCKET = 64


def fingerprint(raw: bytes, shingle: int, seed: int) -> int:
    """SimHash of a UTF-8 text's lower-cased word shingles, repeats included; 0 without words."""
    words = raw.lower().split()
    if not words:
        return 0
    if len(words) <= shingle:
        hashes = [xxhash.xxh64_intdigest(b" ".join(words), seed)]
    else:
        digest, join = xxhash.xxh64_intdigest, b" ".join
        hashes = [digest(join(run), seed) for run in zip(*(words[i:] for i in range(shingle)))]
    total = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 255 * 256):
        bits = np.unpackbits(np.array(hashes[at : at + 255 * 256], ">u8").view(np.uint8).reshape(-1, 8), axis=1)
        full = len(bits) // 255 * 255  # so many ones fit a byte
        total += bits[:full].reshape(-1, 255, BITS).sum(1, dtype=np.uint8).sum(0, dtype=np.int64) + bits[full:].sum(0, dtype=np.uint8)
    return int.from_bytes(np.packbits(2 * total > len(hashes)).tobytes(), "big")


def fingerprints(documents: DataFrame, shingle: int = 3, seed: int = 42) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a long with the 64 bits) of every row; null texts have no words."""
    read = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    schema = T.StructType([read.schema["doc_id"], T.StructField("fingerprint", T.LongType())])

    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text.as_buffer().to_pybytes(), shingle, seed) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.array(found, np.uint64).view(np.int64))], names=schema.names)

    return read.mapInArrow(hash_texts, schema)


def _bits(values: np.ndarray) -> np.ndarray:
    return np.unpackbits(values.astype("<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def group_bits(sample: np.ndarray, parts: int) -> list[list[int]]:
    """Split the bits into ``parts`` of about equal size that keep correlated bits together."""
    bits = _bits(sample).astype(float)
    spread = np.where(bits.std(0) > 0, bits.std(0), 1)
    alike = np.abs((bits - bits.mean(0)).T @ (bits - bits.mean(0)) / max(1, len(bits)) / np.outer(spread, spread))
    left, groups = list(range(BITS)), []
    for k in range(parts):
        group = [left.pop(0)]
        while len(group) < (BITS + k) // parts:
            group.append(left.pop(int(np.argmax(alike[np.ix_(left, group)].sum(1)))))
        groups.append(sorted(group))
    return groups


def allocate_limits(sample: np.ndarray, total: int, groups: list[list[int]], distance: int) -> tuple[float, list[int]]:
    """Limits per part with the least estimated work (candidates and probes), and that work.

    The sample's pairs estimate how often two fingerprints are close in a part, never taken to be
    rarer than for random bits. It guides the cost only; any limits find all pairs.
    """
    some = _bits(sample[:1000]).astype(np.float32)
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for group in groups:
        part = some[:, group]
        apart = part.sum(1)[:, None] + part.sum(1)[None] - 2 * part @ part.T
        pairs = apart[np.triu_indices(len(part), 1)]
        after: dict[int, tuple[float, list[int]]] = {}
        for spent, (cost, limits) in best.items():
            for limit in range(-1, distance - spent + 1):
                probes = sum(comb(len(group), k) for k in range(limit + 1))
                close = max(probes / 2 ** len(group), float((pairs < limit + 0.5).mean()) if len(pairs) else 0)
                now = cost + (total * probes + total * total / 2 * close if limit >= 0 else 0)
                if now < after.get(spent + limit + 1, (np.inf, []))[0]:
                    after[spent + limit + 1] = (now, [*limits, limit])
        best = after
    return best[distance + 1]


def _value(column: str, group: list[int]) -> Column:
    mask = sum(1 << bit for bit in group)
    return F.col(column).bitwiseAND(F.lit(mask - (1 << 64) if mask >> 63 else mask))


def _flips(bits: list[int], most: int) -> Column:
    masks = [sum(1 << b for b in chosen) for k in range(most + 1) for chosen in combinations(bits, k)]
    return F.explode(F.array(*(F.lit(m - (1 << 64) if m >> 63 else m).cast("long") for m in masks)))


def close_pairs(nodes: DataFrame, distance: int, bucket: int = BUCKET) -> DataFrame:
    """Links (a, b) between ``nodes`` (node, fingerprint) that join all fingerprints within ``distance`` bits.

    Within crowded buckets the links lead to one member each, which keeps the components whole.
    """
    if distance % 2:
        raise ValueError("distance must be even")
    sample = np.array([r[0] for r in nodes.select("fingerprint").orderBy(F.xxhash64("fingerprint")).limit(2000).collect()], np.int64)
    total = nodes.count()
    plans = [(allocate_limits(sample, total, groups, distance), groups) for groups in (group_bits(sample, n) for n in range(1, distance + 3))]
    (_, limits), groups = min(plans, key=lambda plan: plan[0][0])

    probed = [(k, group, limit) for k, (group, limit) in enumerate(zip(groups, limits)) if limit >= 0]
    stored = nodes.withColumn("key", F.explode(F.array(*(F.struct(F.lit(k).alias("part"), _value("fingerprint", g).alias("value")) for k, g, _ in probed))))
    probes = None
    for k, group, limit in probed:
        flipped = nodes.withColumn("flip", _flips(group, limit))
        one = flipped.select("node", "fingerprint", F.struct(F.lit(k).alias("part"), _value("fingerprint", group).bitwiseXOR(F.col("flip")).alias("value")).alias("key"))
        probes = one if probes is None else probes.union(one)
    crowded = saved(stored.groupBy("key").count().filter(F.col("count") > bucket).select("key"))
    other = stored.join(crowded, "key", "left_anti").select("key", F.col("node").alias("b"), F.col("fingerprint").alias("other"))
    near = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other"))) <= distance
    plain = probes.join(crowded, "key", "left_anti").join(other, (probes["key"] == other["key"]) & (F.col("node") != F.col("b")) & near)

    members = probes.join(crowded, "key", "left_semi").select("node", "fingerprint").distinct()
    around = members.withColumn("flip", _flips(list(range(BITS)), distance // 2)).select("node", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("point"))
    shared = saved(around.groupBy("point").agg(F.min("node").alias("b"), F.count("*").alias("n")).filter("n > 1").drop("n"))
    hubs = around.join(shared, "point").filter("node != b")
    return plain.select(F.col("node").alias("a"), "b").union(hubs.select(F.col("node").alias("a"), "b"))


def near_duplicates(documents: DataFrame, shingle: int = 3, distance: int = 2, seed: int = 42) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id``, the smallest id that links of close fingerprints reach.

    Documents with equal fingerprints are one node of the graph. Rows that repeat an id are kept. Rows
    without an id link others too; a component without any id is named null.
    """
    hashed = saved(fingerprints(documents, shingle, seed))
    nodes = saved(hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("least")))
    linked = connected_components(close_pairs(nodes.select(F.col("fingerprint").alias("node"), "fingerprint"), distance))
    members = saved(nodes.join(linked, F.col("fingerprint") == F.col("node"), "left").select(
        F.col("fingerprint").alias("print"), "least", F.coalesce("component", "fingerprint").alias("component")
    ))
    names = members.groupBy("component").agg(F.min("least").alias("component_id"))
    named = saved(members.join(names, "component").select("print", "component_id"))
    return hashed.join(named, F.col("fingerprint") == F.col("print")).select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(documents: DataFrame, **options: object) -> DataFrame:
    """One row of each component of near duplicates; repeated rows count as copies.

    Rows are told apart by id and text, so different texts under one id, or without an id, are judged apart.
    """
    row = F.xxhash64("doc_id", "text")
    grouped = saved(near_duplicates(documents.select(row.alias("doc_id"), "text"), **options).groupBy("doc_id", "component_id").count())
    extra = grouped.filter("doc_id != component_id").select(F.col("doc_id").alias("extra_row"))
    kept = documents.join(extra, row == F.col("extra_row"), "left_anti")
    repeated = grouped.filter("doc_id = component_id AND count > 1").select(F.col("doc_id").alias("repeated_row"))
    again = row == F.col("repeated_row")
    return kept.join(repeated, again, "left_anti").union(kept.join(repeated, again, "left_semi").dropDuplicates(["doc_id", "text"]))
