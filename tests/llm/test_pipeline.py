"""The corpus pipeline's stages over a folder of tables."""

from pyspark.sql import functions as F

import corpus_pipeline
from hailcast.llm import contamination, simhash
from hailcast.llm.tables import read_table, stored
from tests.conftest import sf_dir


def test_stages_hand_on_documents(spark):
    folder = sf_dir("sf0.001")
    documents = docs = read_table(spark, folder, "documents")
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, stored(stage(spark, docs, folder))
        assert 0 < docs.count() <= before.count(), name
        assert docs.join(documents, "doc_id", "left_anti").isEmpty(), name
        if stage is not corpus_pipeline.mix_sources:
            assert docs.columns == documents.columns, name
        if stage is corpus_pipeline.drop_near_duplicates:
            assert simhash.near_duplicates(docs).filter("doc_id != component_id").isEmpty()
        if stage is corpus_pipeline.drop_benchmark_copies:
            assert contamination.benchmark_matches(docs, read_table(spark, folder, "benchmark")).filter("contaminated").isEmpty()
    assert docs.agg(F.min("taken_words")).first()[0] > 0
