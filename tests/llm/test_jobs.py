"""The ready-made corpus jobs over a small folder of tables with odd rows."""

import hashlib

import pytest

from hailcast.llm import jobs
from hailcast.session import shared_work_dir


@pytest.fixture(scope="module")
def folder(spark):
    path = shared_work_dir(spark, "test-jobs")
    page = "<p>same</p>" * 20
    pages = [(1, "http://a.org/b%20c", page), (2, None, page), (None, "http://a.org/", None), (4, "http://a.org/", "é"), (4, "http://a.org/", "é")]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{path}/pages.parquet")
    words = " ".join(f"w{k}" for k in range(90))
    texts = [(1, f"start {words}"), (2, f"{words} end"), (None, None), (3, ""), (4, "Some words, alone.")]
    spark.createDataFrame(texts, "doc_id long, text string").write.parquet(f"{path}/documents.parquet")
    items = [(7, " ".join(f"w{k}" for k in range(20))), (12, "some words"), (None, None)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_captures_without_an_id(spark, folder):
    got = sorted(jobs.web_captures_job(spark, folder).collect(), key=repr)
    assert {r.page_id for r in got} == {1, 2, 4, None}
    assert {(r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in got} == {(1, 220, "response", None), (2, 220, "revisit", 1), (4, 2, "response", None), (None, 0, "response", None)}
    assert all(len(r.payload_digest) == 64 for r in got)


def test_repeated_text_digests(spark, folder):
    words = b" ".join(b"w%d" % k for k in range(90))
    kept = {1: b"start " + words, 2: b"end", 3: b"", None: b"", 4: b"Some words, alone."}
    got = {r.doc_id: r for r in jobs.repeated_passages_job(spark, folder).collect()}
    assert {i: r.kept_sha256 for i, r in got.items()} == {i: hashlib.sha256(t).hexdigest() for i, t in kept.items()} and got[2].n_removed == 90
    got = {r.doc_id: r for r in jobs.repeated_bytes_job(spark, folder).collect()}
    assert (got[1].n_bytes, got[1].n_removed, got[1].kept_sha256) == (len(words) + 6, len(words), hashlib.sha256(b"start ").hexdigest())


def test_contamination_report(spark, folder):
    got = {r.doc_id: r for r in jobs.benchmark_contamination_job(spark, folder).collect()}
    assert (got[1].n_hit, got[1].n_items, got[1].contaminated, got[1].items_sha256) == (20, 1, True, hashlib.sha256(b"7").hexdigest())
    assert (got[4].n_words, got[4].n_hit, got[4].items_sha256, got[4].contaminated) == (3, 2, hashlib.sha256(b"12").hexdigest(), True)
    assert (got[None].n_words, got[None].items_sha256) == (0, hashlib.sha256(b"").hexdigest())
