"""From raw documents to a training mixture, stage by stage.

Each stage takes ``(spark, docs, sf_dir)``, works on every document that the stage before it
kept, and returns the documents that go on; ``run`` stores each stage's result as Parquet in the
session's shared folder and reads it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hailcast.llm import contamination, mixing, ranking, simhash, templates
from hailcast.llm.tables import read_table, stored


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a ranker trained on the labelled ones calls poor."""
    return ranking.keep_good(docs, ranking.train_ranker(docs, read_table(spark, sf_dir, "labels")))


def drop_template_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines whose template recurs across documents, and update the texts' lengths."""
    cleaned = templates.drop_template_lines(docs).select("document.*").select(*docs.columns)
    return cleaned.selectExpr(*("CAST(length(text) AS BIGINT) AS n_chars" if c == "n_chars" else f"`{c}`" for c in docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle=3, distance=2)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents contaminated with benchmark passages."""
    return contamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Choose the mixture's documents and the words taken of each, repeats counted."""
    return mixing.mixed_documents(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", drop_template_lines),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_copies),
    ("mixing sources to target weights", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
