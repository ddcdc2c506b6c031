"""Corpus operators against brute force, on small tables with nulls, repeats, empty and long texts.

All texts are made up for the tests.
"""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
import xxhash
from pyspark.sql import functions as F

from hailcast.llm import captures, contamination, mixing, outliers, ranking, repeats, simhash, templates, token_counts
from hailcast.session import shared_work_dir

SCHEMA = "doc_id bigint, text string, lang string, source string, n_words string"


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdeé", k=draw.randint(1, 6))) for _ in range(300)]
    plain = [" ".join(draw.choices(words, k=draw.randint(1, 160))) for _ in range(40)]
    passage = " ".join(draw.choices(words, k=70))
    mixed = [f"{draw.choice(plain)} {passage} {draw.choice(plain)}" for _ in range(8)]
    return [*plain, *plain[:5], *mixed, None, "", " \n ", "la " * 300, "word " * 20_000, "Ünï   code\n\nx "]


@pytest.fixture(scope="module")
def documents(spark, texts):
    # The last column clashes with a name that the operators use.
    rows = [(i, t, [None, "en", "de"][i % 3], [None, "a", "b", "c"][i % 4], "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).cache()


def raw(texts):
    return [(t or "").encode() for t in texts]


def test_repeated_passages_and_bytes(documents, texts):
    split = [t.split() for t in raw(texts)]
    seen, expected = {}, {}
    for i, words in enumerate(split):
        windows = [tuple(words[k : k + 50]) for k in range(len(words) - 49)]
        gone = {p for k, w in enumerate(windows) if seen.get(w, i) < i for p in range(k, k + 50)}
        expected[i] = (len(gone), b" ".join(w for p, w in enumerate(words) if p not in gone))
        for w in windows:
            seen.setdefault(w, i)
    got = {r.doc_id: (r.n_removed, bytes(r.kept)) for r in repeats.remove_repeated_passages(documents).collect()}
    assert got == expected and any(n for n, _ in got.values())

    short = [t[:3000] for t in raw(texts)]
    counts = Counter(t[k : k + 200] for t in short for k in range(len(t) - 199))
    got = {r.doc_id: (r.n_removed, r.n_spans) for r in repeats.remove_repeated_bytes(documents.withColumn("text", F.decode(F.substring(F.encode("text", "utf-8"), 1, 3000), "utf-8"))).collect()}
    for i, text in enumerate(short):
        marks = np.zeros(len(text) + 1, bool)
        for k in range(len(text) - 199):
            if counts[text[k : k + 200]] > 1:
                marks[k : k + 200] = True
        assert got[i] == (marks.sum(), (np.diff(np.concatenate([[0], marks.astype(int)])) > 0).sum())


@pytest.mark.parametrize("remove", [repeats.remove_repeated_passages, repeats.remove_repeated_bytes])
def test_crowded_anchors_give_the_same_result(documents, monkeypatch, remove):
    rows = lambda: sorted((r.doc_id, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove(documents).collect())
    usual = rows()
    monkeypatch.setattr(repeats, "CROWD", 1)
    assert rows() == usual


@pytest.mark.parametrize("crowd", [1, 2000])
@pytest.mark.parametrize("later", [None, 7])
def test_passages_of_texts_that_share_an_id_or_have_none(spark, monkeypatch, later, crowd):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    words = lambda name, n: " ".join(f"{name}{k}" for k in range(n))
    passage = words("p", 80)
    rows = [(1, f"{words('a', 20)} {passage} {words('b', 20)}"), (later, f"{words('c', 30)} {passage} {words('d', 9)}"), (later, f"{words('e', 4)} {passage} {words('f', 30)}"),
            (later, f"{words('g', 4)} {passage} {words('f', 30)} {passage}")]
    got = repeats.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.n_removed for r in got) == [0, 80, 80, 160] and all(b"p5 " not in bytes(r.kept) for r in got if r.doc_id != 1)


def test_simhash_components(documents, texts):
    prints = [simhash.fingerprint(t, 3, 42) for t in raw(texts)]
    assert prints[texts.index("")] == 0 and simhash.fingerprint(b"One", 3, 42) == xxhash.xxh64_intdigest(b"one", 42)
    group = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 2:
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    got = {r.doc_id: r.component_id for r in simhash.near_duplicates(documents).collect()}
    assert got == dict(enumerate(group))


def test_texts_without_an_id_link_others(spark):
    draw = random.Random(6)
    chain = ["".join(draw.choices("abcdefgh", k=6)) for _ in range(2000)]
    prints, texts = [simhash.fingerprint(" ".join(chain).encode(), 3, 42)], [" ".join(chain)]
    for _ in range(1000):
        changed = list(chain)
        changed[draw.randrange(len(changed))] = "other"
        new = simhash.fingerprint(" ".join(changed).encode(), 3, 42)
        if [(new ^ old).bit_count() for old in prints] in ([1], [2], [3, 1], [3, 2], [4, 2]):
            chain, prints, texts = changed, [*prints, new], [*texts, " ".join(changed)]
    chain = texts
    assert len(chain) == 3
    rows = [(5, chain[0]), (None, chain[1]), (9, chain[2]), (None, "alone without an id")]
    got = {r.doc_id: r.component_id for r in simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).filter("doc_id IS NOT NULL").collect()}
    assert got == {5: 5, 9: 5}


def test_one_row_of_each_group_stays(spark):
    base = " ".join(f"w{i}" for i in range(40))
    rows = [(1, base), (1, base), (1, "another text under the same id"), (2, base.upper()), (None, base), (3, "a text alone"), (None, None), (4, "")]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.text or "").lower() for r in kept) == sorted(["", base, "another text under the same id", "a text alone"])


@pytest.mark.parametrize("bucket", [0, 64])
def test_close_pairs_lose_no_link(spark, bucket):
    draw = random.Random(5)
    seeds = [draw.getrandbits(63) for _ in range(30)]
    prints = sorted({s ^ (1 << draw.randrange(63)) ^ (1 << draw.randrange(63)) for s in seeds for _ in range(6)})
    nodes = spark.createDataFrame(list(enumerate(prints)), "node int, fingerprint long")
    links = simhash.close_pairs(nodes, 2, bucket)
    got = {r.node: r.component for r in simhash.connected_components(links).collect()}
    group = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 2:
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    assert {i: got.get(i, i) for i in range(len(prints))} == dict(enumerate(group))


@pytest.mark.parametrize("block_words", [30, 10_000])
def test_benchmark_matches(spark, documents, texts, block_words):
    word = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
    split = [word.findall((t or "").lower()) for t in texts]
    items = [(1, " ".join(split[3][:40])), (2, " ".join(split[41][5:8])), (3, None), (4, "zz yy xx"), (5, " ".join(split[46][-30:]))]
    found = contamination.benchmark_matches(documents, spark.createDataFrame(items, "item_id int, text string"), block_words=block_words)
    got = {r.document.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found.collect()}
    for i, words in enumerate(split):
        hit, names = set(), set()
        for name, text in items:
            item = word.findall(text or "")
            n = min(13, len(item))
            windows = {tuple(item[k : k + n]) for k in range(len(item) - n + 1)} if n else set()
            for k in range(len(words) - n + 1):
                if tuple(words[k : k + n]) in windows:
                    hit.update(range(k, k + n))
                    names.add(str(name))
        assert got[i] == (len(words), len(hit), sorted(names))


def test_token_counts_and_cache(spark, documents, texts):
    from tokenizers import Tokenizer

    path, cache = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), shared_work_dir(spark, "test-tokens") + "/cache"
    odd = documents.select("doc_id", "text").union(spark.createDataFrame([(900, "a  b \n c<|endoftext|> d's "), (901, "a\n  b")], "doc_id bigint, text string"))
    encoder = Tokenizer.from_file(path)
    expected = {r.doc_id: len(encoder.encode(r.text or "", add_special_tokens=False)) for r in odd.collect()}
    for _ in range(2):
        assert {r.doc_id: r.n_tokens for r in token_counts.count_tokens(odd, path, cache).collect()} == expected
        assert spark.read.parquet(cache).count() == len({r.text or "" for r in odd.collect()})


def test_captures_round_trip(spark):
    page = "<p>same</p>" * 20
    rows = [(1, "http://b.example.com/x", page), (2, "https://a.example.com:80/ü?q=1", page), (3, None, None), (4, "http://b.example.com/x", "short"),
            (5, "http://b.example.com/x", "short"), (7, "http://d.org/a%20b c?%C3%BC", "x"), (8, "http://d.org/%0A\nz", "y"), (6, "http://c.org/" + "y" * 900, page + "é")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    folder = shared_work_dir(spark, "test-captures")
    index = captures.build_index(captures.write_captures(pages, folder), folder, least_block=2)
    got = {r.page: r for r in captures.read_captures(pages, index).collect()}
    assert len(index.blocks) >= 3 and [b[0] for b in index.blocks] == sorted(b[0] for b in index.blocks)
    for i, url, html in rows:
        content, r = (html or "").encode(), got[str(i)]
        assert (r.url, r.payload_bytes, r.payload_digest) == (url or "", len(content), hashlib.sha256(content).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", "1") if i == 2 else ("response", None))


def test_mixture_meets_targets(documents):
    chosen = documents.filter("length(text) < 20000 OR text IS NULL")
    rows = sorted(mixing.mix_sources(chosen).collect())
    assert rows == sorted(mixing.mix_sources(chosen.repartition(7)).collect())
    taken, target = Counter(), {}
    for r in rows:
        assert 0 <= r.taken <= 3 * r.size
        taken[r.source_size] += r.taken
        target[r.source_size] = r.target
    assert all(abs(taken[s] - target[s]) <= 2 for s in target)
    assert abs(sum(target.values()) - sum(target)) < 1e-6 * sum(target)


def test_mixed_rows_keep_their_own_words(spark):
    words = lambda n, name: " ".join(f"{name}{k}" for k in range(n))
    rows = [(None, words(30 + i, f"n{i}x"), "en", "a", None) for i in range(5)] + [(7, words(400, "long"), "en", "b", None), (7, words(3, "short"), "en", "b", None)]
    rows += [(8, words(50, "same"), "en", "b", None)] * 3 + [(None, None, "en", None, None), (9, words(60, "c"), "en", None, None)]
    documents = spark.createDataFrame(rows, SCHEMA)
    got = mixing.mixed_documents(documents).collect()
    expected = [(r.doc_id, r.size, r.taken) for r in mixing.mix_sources(documents).collect() if r.taken]
    assert Counter((r.doc_id, len(r.text.split()), r.taken_words) for r in got) == Counter(expected)
    assert any(r.doc_id is None for r in got)
    for r in got:
        size = len(r.text.split())
        assert r.taken_words == r.whole_copies * size + sum(p.end - p.start for p in r.parts)
        assert all(0 <= p.start < p.end <= size for p in r.parts)


def test_template_lines(spark):
    draw = random.Random(9)
    prose = lambda: " ".join("".join(draw.choices("abcdefghij", k=5)) for _ in range(12))
    rows = [(i, f"{prose()}\nCopyright 20{i:02d} by the example press office\n{prose()}") for i in range(20)]
    copy = f"{prose()}\n{prose()}\n{prose()}"
    rows += [(100 + i, copy) for i in range(20)] + [(200, None), (201, "")]
    got = {r.document.doc_id: r for r in templates.drop_template_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(got[i].n_dropped == 1 and "Copyright" not in got[i].document.text for i in range(20))
    assert all(got[100 + i].document.text == copy for i in range(20)) and got[200].document.text is None


def test_template_lines_count_different_documents(spark):
    draw = random.Random(10)
    prose = lambda n=12: " ".join("".join(draw.choices("abcdefghij", k=5)) for _ in range(n))
    licence = "\n".join(f"{name} clause of the example press licence" for name in ("First", "Second", "Third"))
    notice = "Written for the example press by hand"
    rows = [(i, f"{prose()}\n{prose()}\n{licence}") for i in range(12)] + [(20 + i, f"{prose()}\n{notice}\n{prose()}") for i in range(12)]
    rows += [(100 + i, rows[12][1]) for i in range(200)]
    story = [prose(30) for _ in range(3)]
    near = [(400 + i, "\n".join([*story, prose(8)])) for i in range(40)]
    got = {r.document.doc_id: r for r in templates.drop_template_lines(spark.createDataFrame(rows + near, "doc_id long, text string")).collect()}
    assert all(got[i].n_dropped == 3 and "clause" not in got[i].document.text for i in range(12))
    assert all(r.n_dropped == 1 and notice not in r.document.text for i, r in got.items() if 20 <= i < 400)
    assert all(got[i].document.text == text for i, text in near)


def test_pages_that_are_mostly_template_lose_it(spark):
    draw = random.Random(12)
    word = lambda: "".join(draw.choices("abcdefghij", k=6))
    licence = "This page is provided under the terms of the example press licence"
    rows = [(i, f"{licence}\n{word()} {word()} {word()} {word()}") for i in range(50)]
    assert all(r.n_dropped == 1 and licence not in r.document.text for r in templates.drop_template_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect())


def test_short_template_lines_need_all_their_words(spark):
    draw = random.Random(11)
    prose = lambda: " ".join("".join(draw.choices("abcdefghij", k=5)) for _ in range(12))
    rows = [(i, f"Home\n{prose()}\nSee also {prose()[:5]}\n\nAll rights reserved.") for i in range(12)]
    for r in templates.drop_template_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        assert r.document.text.split("\n") == dict(rows)[r.document.doc_id].split("\n")[1:4] and r.n_dropped == 2


def test_outliers_and_ranking(spark):
    draw = random.Random(2)
    prose = lambda: " ".join("".join(draw.choices("abcdefghij", k=draw.randint(2, 8))) for _ in range(60)) + "."
    rows = [(i, prose() if i % 8 else " ".join(w + "###" for w in prose().split()), "en", None if i % 2 else "a", None) for i in range(240)]
    documents = spark.createDataFrame(rows, SCHEMA)
    kept = {r.doc_id: r.kept for r in outliers.robust_outliers(documents).collect()}
    assert all(kept[i] == bool(i % 8) for i in kept)
    labels = spark.createDataFrame([(i, int(bool(i % 8))) for i in range(120)], "doc_id long, quality int")
    scored = ranking.score_documents(documents, ranking.train_ranker(documents, labels)).collect()
    assert all(r.predicted == bool(r.document.doc_id % 8) and 0 <= r.score <= 1 for r in scored)


def test_ranker_learns_from_every_preference(spark):
    draw = np.random.default_rng(8)
    good = np.arange(400) % 4 > 0
    x = draw.normal(size=(400, 3)) + good[:, None] * [0.8, -0.4, 0.0]
    rows = spark.createDataFrame([(bool(g), *map(float, r)) for g, r in zip(good, x)], "good boolean, x0 double, x1 double, x2 double")
    ranker = ranking.fit_preferences(rows)
    z = (x - ranker.centre) / ranker.spread
    gaps = (z[good][:, None] - z[~good]).reshape(-1, 3)
    weights = np.array(ranker.weights)
    slope = gaps.T @ (1 / (1 + np.exp(gaps @ weights))) / len(gaps) - 1e-3 * weights
    assert np.abs(slope).max() < 1e-4  # 50,000 random pairs leave about 1e-3
    assert ranker.threshold == pytest.approx(np.quantile(z @ weights, 0.25))


def test_outlier_distance_is_to_scale(spark):
    draw = np.random.default_rng(5)
    vectors = spark.createDataFrame(pd.DataFrame(draw.normal(size=(30_000, len(outliers.NAMES))), columns=outliers.NAMES))
    vectors = vectors.withColumns({"lang": F.lit("en"), "source": F.lit("a")}).cache()
    estimates = outliers._estimates(vectors, outliers._families(vectors), coverage=0.75, steps=4, own_weight=200)
    far = vectors.join(estimates, ["lang", "source"]).filter(outliers._distance() > outliers.CUTOFF).count()
    assert far <= 10  # 3 are expected, and 50 if the core's covariance stood for that of all


def test_windows_that_a_shard_lacks_are_not_searched():
    draw = np.random.default_rng(6)
    items = [(str(i), [b"%d" % w for w in draw.integers(0, 3000, 40)]) for i in range(500)] + [("short", [b"1"])]
    passages = contamination.Passages(items, 13)
    text = [*items[3][1], b"1", *items[7][1][5:30]]
    words = np.array([passages.vocabulary.get(w, 0) for w in text], np.int32)
    assert len(contamination._possible(words, passages)) == 28 + 13 + 1
    which, place, length = contamination.search(words, np.full(len(words), len(words)), passages)
    assert {passages.names[passages.item[w]] for w in which} == {"3", "7", "short"} and length.max() == 40


def test_small_sources_are_judged_with_their_language(spark):
    draw = random.Random(4)
    prose = lambda: " ".join("".join(draw.choices("abcdefghij", k=draw.randint(2, 8))) for _ in range(60)) + "."
    marked = lambda: " ".join(w + "###" for w in prose().split())
    rows = [(i, prose(), "en", "large", None) for i in range(600)] + [(600, marked(), "en", "single", None)]
    rows += [(601 + i, marked(), "en", "few", None) for i in range(4)] + [(605, prose(), "en", "other", None), (606, marked(), "de", "large", None)]
    kept = {r.doc_id: r.kept for r in outliers.robust_outliers(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [i for i in range(600, 607) if kept[i]] == [605] and sum(kept.values()) > 590


def test_empty_tables(spark, documents):
    none, folder = documents.limit(0), shared_work_dir(spark, "test-empty")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    for frame in (
        outliers.robust_outliers(none), ranking.keep_good(none, ranking.train_ranker(none, labels)), mixing.mix_sources(none),
        simhash.near_duplicates(none), templates.drop_template_lines(none), repeats.remove_repeated_bytes(none),
        contamination.drop_contaminated(none, none.select(F.col("doc_id").alias("item_id"), "text")),
        captures.read_captures(pages, captures.build_index(captures.write_captures(pages, folder), folder)),
    ):
        assert frame.count() == 0
