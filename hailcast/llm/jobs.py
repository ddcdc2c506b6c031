"""Corpus jobs over a folder of Parquet tables: ``job(spark, data_dir)`` returns one result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hailcast.llm import captures, contamination, hard_negatives, mixing, neighbours, outliers, periodic_runs, ranking, repeats, simhash, templates, token_counts
from hailcast.llm.tables import read_table
from hailcast.session import shared_work_dir


def robust_outliers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it is kept."""
    return outliers.robust_outliers(read_table(spark, data_dir, "documents"))


def held_out() -> Column:
    """True for the fifth of the documents whose labels serve to test the classifier, never to train it."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def quality_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document by a ranker trained on the labels that aren't held out."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").filter(~held_out())
    scored = ranking.score_documents(documents, ranking.train_ranker(documents, labels))
    return scored.select("document.doc_id", "score", "predicted").select("doc_id", held_out().alias("held_out"), "score", "predicted")


def web_captures_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page as a WARC record, index the archives and read each record back."""
    pages = read_table(spark, data_dir, "pages")
    folder = shared_work_dir(spark, "captures")
    index = captures.build_index(captures.write_captures(pages, folder), folder)
    kind = pages.schema["page_id"].dataType
    return captures.read_captures(pages, index).select(
        F.col("page").try_cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").try_cast(kind).alias("refers_to")
    )


def source_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mixture of all sources takes of every document."""
    return mixing.mix_sources(read_table(spark, data_dir, "documents"))


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near duplicates that it belongs to."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_contamination_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that lie in benchmark passages, and whether the document is contaminated."""
    found = contamination.benchmark_matches(read_table(spark, data_dir, "documents").select("doc_id", "text"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "document.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated"
    )


def token_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 512; starts with an empty cache."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counts = token_counts.count_tokens(read_table(spark, data_dir, "documents"), tokenizer, shared_work_dir(spark, "tokens") + "/cache")
    return counts.withColumn("over_limit", F.col("n_tokens") > 512)


def _without_repeats(found: DataFrame) -> DataFrame:
    return found.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def repeated_bytes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes left of every document once strings of 200 bytes that occur elsewhere are removed."""
    found = _without_repeats(repeats.remove_repeated_bytes(read_table(spark, data_dir, "documents")))
    return found.withColumnRenamed("n_symbols", "n_bytes")


def repeated_passages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words left of every document once passages of 50 words from earlier documents are removed."""
    found = _without_repeats(repeats.remove_repeated_passages(read_table(spark, data_dir, "documents")))
    return found.withColumnRenamed("n_symbols", "n_words").drop("n_spans")


def template_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without template lines, with the number of lines it had and lost."""
    found = templates.drop_template_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("document.doc_id", "n_lines", "n_dropped", "document.text")


def hard_negative_pairs(vectors: DataFrame) -> DataFrame:
    """Hard negatives of every hundredth vector."""
    return hard_negatives.hard_negatives(vectors, F.col("vec_id") % 100 == 0)


def nearest_neighbours_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector among all vectors."""
    return neighbours.nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def periodic_run_report(documents: DataFrame) -> DataFrame:
    """Each document's periodic runs, counted and listed as a digest, the strongest one, and a digest of the text left."""
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    best = [F.col(f"strongest.{c}").alias(c) for c in ("start", "length", "period")]
    return periodic_runs.collapse_runs(documents).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), *best,
        F.expr("1000 * strongest.length div strongest.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )
