"""Token counts with a cache of what was counted before.

Counts are stored under two digests: of the text and of the tokenizer's file. Texts are encoded
only if no count is stored, and only once however often they occur; new counts are appended.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hailcast.llm.tables import saved

#: Words whose counts a task keeps at a time.
WORDS_KEPT = 500_000

CACHE = "text_digest binary, tokenizer_digest string, n_tokens long"


def read_cache(documents: DataFrame, cache: str) -> DataFrame:
    """The stored counts; none where nothing has been stored yet."""
    spark = documents.sparkSession
    path = spark._jvm.org.apache.hadoop.fs.Path(cache)
    there = path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)
    return spark.read.schema(CACHE).parquet(cache) if there else spark.createDataFrame([], CACHE)


def splits_at_spaces(tokenizer: str) -> bool:
    """Whether texts may be encoded word by word.

    A byte-level tokenizer with the usual pattern starts a new piece at every single space, so a
    text's tokens are those of its words, each with the space before it.
    """
    given = json.loads(tokenizer)
    before = given.get("pre_tokenizer") or {}
    plain = before.get("type") == "ByteLevel" and before.get("use_regex", True) and not before.get("add_prefix_space")
    whole = all(" " not in t["content"] and not (t["lstrip"] or t["rstrip"] or t["single_word"]) for t in given.get("added_tokens", []))
    return bool(plain and whole and not given.get("normalizer"))


class WordCounts(dict):
    """Tokens of a word with a space before it, encoded when first asked for."""

    def __init__(self, encode: Callable[[str], int]) -> None:
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> int:
        if len(self) >= WORDS_KEPT:
            self.clear()
        self[word] = count = self.encode(" " + word)
        return count

    def of(self, text: str) -> int:
        if "  " in text or text.endswith(" "):  # runs of spaces are pieces of their own
            return self.encode(text)
        first, *rest = text.split(" ")
        return self.encode(first) + sum(map(self.__getitem__, rest))


def _encode(texts: DataFrame, tokenizer: str) -> DataFrame:
    """``text_digest`` and ``n_tokens`` of each text, by the tokenizer given as JSON."""
    shared = texts.sparkSession.sparkContext.broadcast(tokenizer)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Tokenizer.from_str(shared.value)
        encoder.no_truncation()
        encoder.no_padding()
        encode = lambda text: len(encoder.encode(text, add_special_tokens=False))
        tokens = WordCounts(encode).of if splits_at_spaces(shared.value) else encode
        for batch in batches:
            counts = [tokens(text) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64())], names=["text_digest", "n_tokens"])

    return texts.select("text_digest", "text").mapInArrow(count, "text_digest binary, n_tokens long")


def count_tokens(documents: DataFrame, tokenizer_file: str, cache: str) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` of every row's whole text, as the ``tokenizers`` library gives them.

    ``cache`` is a folder on shared storage, made on first use. A null text counts as an empty one.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = file.read()
    version = hashlib.sha256(tokenizer.encode()).hexdigest()
    known = read_cache(documents, cache).filter(F.col("tokenizer_digest") == version).select("text_digest", "n_tokens").distinct()

    text = F.coalesce("text", F.lit("")).alias("text")
    read = documents.select("doc_id", text).withColumn("text_digest", F.unhex(F.sha2("text", 256)))
    digests = saved(read.select("doc_id", "text_digest", F.octet_length("text").cast("long").alias("n_bytes")))
    missing = read.join(known, "text_digest", "left_anti").groupBy("text_digest").agg(F.first("text").alias("text"))
    fresh = saved(_encode(missing, tokenizer))
    fresh.select("text_digest", F.lit(version).alias("tokenizer_digest"), "n_tokens").write.mode("append").parquet(cache)
    counts = saved(known.union(fresh)).withColumnRenamed("text_digest", "digest")
    return digests.join(counts, F.col("text_digest") == F.col("digest")).select("doc_id", "n_bytes", "n_tokens")
