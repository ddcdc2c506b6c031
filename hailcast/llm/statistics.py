"""Style statistics of whole texts: word, line, symbol and repetition counts.

``text_statistics`` reads each text once, as UTF-8 bytes in Arrow batches, and adds no
shuffle. Words are runs of anything but the six ASCII white-space characters, which is
how ``bytes.split()`` splits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPACES = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"
UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
DIGITS = b"0123456789"
SENTENCE_MARKS = b".,;:"
OTHER_MARKS = b"!?\"'()[]{}=/\\_-+~^`@"

#: Words in a window whose second occurrence in a text marks its words as repeated.
REPEAT_WINDOW = 8

COUNTS = [
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_lines", "n_stutters", "n_upper", "n_digits", "n_sentence_marks", "n_other_marks",
]

_MIX = [np.uint64(m) for m in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]


def repetitions(words: list[bytes]) -> tuple[int, int]:
    """Words inside any run of eight words that occurs twice or more, and words equal to the one before."""
    n = len(words)
    run = np.fromiter(map(hash, words), np.int64, n).view(np.uint64)
    stutters = int(np.count_nonzero(run[1:] == run[:-1]))
    if n <= REPEAT_WINDOW:
        return 0, stutters
    for step, mix in zip((1, 2, 4), _MIX):
        run = run[:-step] * mix + run[step:]
    ordered = np.sort(run)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0, stutters
    starts = np.flatnonzero(np.isin(run, twice))
    edges = np.zeros(n + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + REPEAT_WINDOW, -1)
    return int(np.count_nonzero(np.cumsum(edges)[:n])), stutters


def count_text(raw: bytes, characters: int) -> tuple[int, ...]:
    """The ``COUNTS`` of one text given as UTF-8 and its length in characters."""

    def among(characters: bytes) -> int:
        return len(raw) - len(raw.translate(None, characters))

    words = raw.split()
    repeated, stutters = repetitions(words)
    lines = [line for line in raw.split(b"\n") if line and not line.isspace()]
    return (
        len(words), characters - among(SPACES), among(SYMBOLS), len(lines) - len(set(lines)), repeated,
        len(lines), stutters, among(UPPER), among(DIGITS), among(SENTENCE_MARKS), among(OTHER_MARKS),
    )


def text_statistics(documents: DataFrame, keep: list[str | Column]) -> DataFrame:
    """The ``keep`` columns and the ``COUNTS`` (long) of each row's ``text``; null counts as empty."""
    read = documents.select(*keep, F.coalesce("text", F.lit("")).alias("text"))
    schema = T.StructType([*read.schema.fields[:-1], *(T.StructField(c, T.LongType()) for c in COUNTS)])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.num_columns - 1)
            lengths = pc.utf8_length(texts).to_pylist()
            raws = (value.as_buffer().to_pybytes() for value in texts)
            table = np.array([count_text(raw, n) for raw, n in zip(raws, lengths)], np.int64).reshape(-1, len(COUNTS))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], *(pa.array(table[:, i]) for i in range(len(COUNTS)))], names=schema.names
            )

    return read.mapInArrow(count, schema)


def _root_share(part: str, whole: str, prior: int) -> Column:
    """Square root of a share, shrunk towards zero by ``prior`` so that short texts don't swing."""
    return F.sqrt(F.col(part) / (F.col(whole) + prior))


def style_vector() -> dict[str, Column]:
    """Transformed statistics over the ``COUNTS`` columns: comparable spreads, and no text length among them."""
    return {
        "word_length": F.log((F.col("word_chars") + 50) / (F.col("n_words") + 10)),
        "symbols": _root_share("n_symbols", "n_words", 10),
        "capitals": _root_share("n_upper", "word_chars", 50),
        "digits": _root_share("n_digits", "word_chars", 50),
        "sentence_marks": _root_share("n_sentence_marks", "n_words", 10),
        "other_marks": _root_share("n_other_marks", "n_words", 10),
        "stutters": _root_share("n_stutters", "n_words", 10),
        "repeated_words": _root_share("n_repeat_words", "n_words", 10),
        "repeated_lines": _root_share("n_dup_lines", "n_lines", 5),
    }
