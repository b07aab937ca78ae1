"""Archives against an exact round trip, and the pipeline on the small corpus."""

from __future__ import annotations

import hashlib
import os
import random

import corpus_pipeline
from moodflow.llm import warc


def test_loser_tree_merges_sorted_runs():
    rng = random.Random(3)
    row = lambda i: {"url_key": rng.choice("abc"), "captured_at": str(rng.randint(1, 5)), "page_id": str(i)}
    for k in (0, 1, 2, 5, 8):
        runs = [sorted((row(i) for i in range(rng.randint(0, 9))), key=warc._order) for _ in range(k)]
        assert list(map(warc._order, warc.merge_runs([iter(r) for r in runs]))) == sorted(warc._order(x) for r in runs for x in r)


def test_pages_survive_the_round_trip(spark, monkeypatch):
    monkeypatch.setattr(warc, "RANGE", 10)
    monkeypatch.setattr(warc, "_SAMPLE", 100)
    long = "<p>é</p>\r\n\r\n" * 50
    rows = [(i, f"http://www.host{i % 3}.example.com/{i % 7}", long if i % 4 == 0 else f"<i>{i}</i>" * (i % 20)) for i in range(40)]
    rows += [(100, None, None), (101, "", ""), (102, "http://[broken", "short"), (103, "http://a b\n/c: d", "short"), (3, rows[3][1], rows[3][2])]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, digest string").repartition(4)
    got = warc.archive_pages(pages).collect()
    first = {}
    for i, _, html in sorted(rows, key=lambda r: r[0]):
        first.setdefault(html or "", i)
    want = []
    for i, _, html in rows:
        payload = (html or "").encode()
        to = first[html or ""] if len(payload) >= 100 and first[html or ""] != i else None
        want.append((i, len(payload), hashlib.sha256(payload).hexdigest(), "revisit" if to is not None else "response", to))
    columns = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    assert sorted((tuple(r[c] for c in columns) for r in got), key=str) == sorted(want, key=str)
    keys = [(r.url_key, r.captured_at, r.page_id) for r in sorted(got, key=lambda r: r.position)]
    assert keys == sorted(keys) and len({r.position for r in got}) == len(rows)
    assert warc.archive_pages(pages.limit(0)).count() == 0


def test_pipeline_keeps_clean_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before, columns = docs.count(), docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns
        docs = spark.createDataFrame(docs.collect(), docs.schema)
        assert before * 0.5 < docs.count() <= before
        assert stage(spark, docs.limit(0), folder).count() == 0
    assert corpus_pipeline.pack_sequences(spark, docs, folder).select("doc_id").distinct().count() == docs.count()


def test_pipeline_judges_rows_of_one_id_apart(spark):
    """Texts and contacts are made up for the test."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    passage = next(r.text for r in spark.read.parquet(f"{folder}/benchmark.parquet").select("text").collect() if len((r.text or "").split()) > 15)
    texts = ["Harbour lights went out one after the other while boats came home", "Nobody had seen the old bridge since rivers changed their way", f"so {passage} indeed"]
    table = lambda rows: spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    for i in (None, 7):
        docs = table([(i, t) for t in texts])
        assert {r.text for r in corpus_pipeline.drop_benchmark_passages(spark, docs, folder).collect()} == set(texts[:2])
        assert sorted(r.text for r in corpus_pipeline.keep_one_of_near_duplicates(spark, docs.union(docs), folder).collect()) == sorted(texts)
        private = table([(i, "ask a@b.org today"), (i, "do not ask"), (i, "or ask at c@d.org"), (i, "or ask at c@d.org")])
        assert sorted(r.text for r in corpus_pipeline.mask_personal_data(spark, private, folder).collect()) == [
            "ask [email] today", "do not ask", "or ask at [email]", "or ask at [email]"]
