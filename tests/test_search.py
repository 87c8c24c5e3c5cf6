"""Text index, BM25 ranking and trends checked against direct computation."""

from __future__ import annotations

import datetime as dt
import math
import random
import re

from pyspark.sql import functions as F

from tidewater.operators import search
from tidewater.operators.search import STOP_WORDS
from tidewater.plans import textindex

DOCS = [
    ("d1", "The cat's toys and the dog's bowl; cats chase dogs."),
    ("d2", "Dogs, dogs and more DOGS!"),
    ("d3", "An apple a day keeps it away"),
    ("d4", None),
    ("d5", "cat"),
]


def analyse(text):
    out = []
    for t in re.findall(r"(?:[^\W_]|')+", text.lower()):
        t = re.sub(r"'s$", "", t).replace("'", "")
        if t and t not in STOP_WORDS:
            out.append(t)
    return out


def test_index_unstemmed_matches_direct(spark):
    df = spark.createDataFrame([("f", d, t) for d, t in DOCS], "field string, doc_id string, text string")
    got = {(r.doc_id, r.term): (r.tf, r.doc_len) for r in search.build_index(df, stem=False).collect()}
    want = {}
    for d, t in DOCS:
        if t is None:
            continue
        toks = analyse(t)
        for term in set(toks):
            want[(d, term)] = (toks.count(term), len(toks))
    assert got == want


def test_index_stems_the_vocabulary(spark):
    df = spark.createDataFrame([("f", "d", "Running runs easily")], "field string, doc_id string, text string")
    assert sorted(r.term for r in search.build_index(df).collect()) == ["easili", "run"]


def test_bm25_matches_direct(spark):
    df = spark.createDataFrame([("f", d, t) for d, t in DOCS], "field string, doc_id string, text string")
    postings = search.build_index(df, stem=False)
    queries = spark.createDataFrame([("q1", "dogs cat cat"), ("q2", "apple zebra")], "query_id string, text string")
    qterms = search.query_terms(queries, stem=False)
    got = {(r.query_id, r.doc_id): r.score for r in search.bm25(postings, qterms, k=10).collect()}
    docs = {d: analyse(t) for d, t in DOCS if t is not None}
    n = len(docs)
    avgdl = sum(len(v) for v in docs.values()) / n
    want = {}
    for qid, qtext in [("q1", "dogs cat cat"), ("q2", "apple zebra")]:
        for d, toks in docs.items():
            s = 0.0
            for t in set(analyse(qtext)):
                tf = toks.count(t)
                if not tf:
                    continue
                nt = sum(1 for v in docs.values() if t in v)
                idf = math.log(1 + (n - nt + 0.5) / (nt + 0.5))
                s += idf * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * len(toks) / avgdl))
            if s > 0:
                want[(qid, d)] = s
    assert got.keys() == want.keys()
    for k in want:
        assert abs(got[k] - want[k]) < 1e-9


def test_trending_terms_counts(spark):
    base = dt.datetime(2024, 3, 2, 0, 0)
    rows = [("a", "rise", base + dt.timedelta(hours=1)), ("b", "rise", base + dt.timedelta(hours=2)),
            ("c", "rise", base - dt.timedelta(hours=3)), ("d", "fall", base - dt.timedelta(hours=5))]
    df = spark.createDataFrame(rows, "doc_id string, term string, timestamp timestamp")
    out = search.trending_terms(df).where(F.col("window_start") == F.lit(base)).collect()
    assert [(r["rank"], r["term"], r["count"], r["prev_count"], r["growth"]) for r in out] == [(1, "rise", 2, 1, 1.5)]


def test_stored_index_takes_new_documents_and_reads_only_its_terms(spark, scratch):
    words = ["river", "stone", "cloud", "ember", "forest", "signal", "harbour", "copper", "meadow", "lantern"]
    rng = random.Random(3)
    start = dt.datetime(2024, 2, 20)
    rows = [("news", f"n{i}", " ".join(rng.choices(words, k=rng.randint(0, 12))), start + dt.timedelta(hours=5 * i)) for i in range(200)]
    rows += [("news", "without text", None, start), ("other", "n150", "stone stone", start + dt.timedelta(days=31)), ("news", "no time", "stone", None)]
    docs = spark.createDataFrame(rows, "field string, doc_id string, text string, timestamp timestamp")
    path = f"{scratch}/index"
    queries = spark.createDataFrame([("q1", "stone"), ("q2", "embers stones"), ("q3", "absent")], "query_id string, text string")
    args = (["news"], "2024-03-05 00:00:00", "2024-04-01 00:00:00", 5)
    assert textindex.search_index(spark, path, queries, *args).count() == 0
    textindex.add_documents(docs.where("doc_id < 'n5'"), path)
    textindex.add_documents(docs.where("doc_id < 'n7'").unionByName(docs.where("doc_id = 'n60'")), path)  # partly known, one row twice
    textindex.add_documents(docs, path)
    textindex.add_documents(docs, path)
    got = textindex.search_index(spark, path, queries, *args).collect()
    recent = docs.where("field = 'news' AND timestamp >= '2024-03-05' AND timestamp < '2024-04-01'")
    want = search.bm25(search.build_index(recent), queries, k=5).collect()
    key = lambda r: (r["query_id"], r["rank"], r["doc_id"], round(r["score"], 9))
    assert sorted(map(key, got)) == sorted(map(key, want)) and len(got) == 10

    one = queries.where("query_id = 'q1'").select(F.lit("stone").alias("term"))
    files = textindex.postings_of(spark, path, one, F.col("month") == "2024-03").inputFiles()
    shelf = one.select(textindex.shelf_of(F.col("term"))).first()[0]
    assert files and all(f"/month=2024-03/shelf={shelf}/" in name for name in files)
