"""News and research-paper feeds on hand-built landed pages."""

from __future__ import annotations

import datetime as dt
import hashlib
import json

import pytest
from pyspark.sql import functions as F

from tidewater.operators import arxiv as ax
from tidewater.operators import news as nw
from tidewater.schemas import LANDED_PAGES

T0 = dt.datetime(2024, 3, 30, 12, 0, 0)


def art(url, published, author="A. Writer", title="T", content="C", source={"id": None, "name": "Daily"}, **drop):
    a = {"source": source, "author": author, "title": title, "description": "d", "url": url,
         "urlToImage": None, "publishedAt": published, "content": content}
    for k in drop:
        a.pop(k, None)
    return a


def news_page(pid, fetched, category, articles, status=200, language="en"):
    req = json.dumps({"category": category, "language": language, "from": "x", "sortBy": "publishedAt", "pageSize": "100"})
    body = articles if isinstance(articles, str) else json.dumps({"status": "ok", "totalResults": len(articles), "articles": articles})
    return (pid, fetched, req, status, body)


@pytest.fixture(scope="module")
def news_pages(spark):
    # Made-up news pages for the test.
    rows = [
        news_page(1, T0, "science", [
            art("https://x.example/a", "2024-03-30T11:59:00Z"),
            art("https://x.example/b", "2024-3-30T1:2:3Z", author=None, content=None),
            art(None, "2024-03-30T11:00:00Z", author=""),
            art("https://x.example/c", "2024-03-30T11:00:00.1Z"),
            art("https://x.example/d", "2024-03-30T11:00:00Z", author=["P", "Q"]),
            art("https://x.example/e", "2024-03-30T11:00:00Z", source=None),
            art("https://x.example/f", "2024-03-30T11:00:00Z", author_missing=1) | {},
            "not an object",
        ]),
        news_page(2, T0 - dt.timedelta(hours=2), "business", [art("https://x.example/a", "2024-03-30T11:59:00Z")]),
        news_page(3, T0 - dt.timedelta(hours=2), "health", [art("https://x.example/a", "2024-03-30T11:59:00Z")]),
        news_page(4, T0, "general", '{"status": "error", "code": "rateLimited"}', status=429),
        news_page(5, T0, "general", '{"status": "ok", "articles": [{"title": '),
        news_page(6, T0, "general", '{"status": "ok"}'),
    ]
    pages = list(rows)
    # drop the author key of article f
    body = json.loads(pages[0][4])
    del body["articles"][6]["author"]
    pages[0] = pages[0][:4] + (json.dumps(body),)
    return spark.createDataFrame(pages, LANDED_PAGES)


def test_article_id_golden_values(spark):
    df = spark.createDataFrame([("https://example.com/a", "2024-01-05T03:04:05Z"), (None, "2024-01-05T03:04:05Z")], "u string, p string")
    got = [r[0] for r in df.select(nw.article_id(F.col("u"), F.col("p"))).collect()]
    assert got[0] == hashlib.sha256(b"https://example.com/a2024-01-05T03:04:05Z").hexdigest()
    assert got[1] == hashlib.sha256(b"None2024-01-05T03:04:05Z").hexdigest()


def test_news_validation_and_law(news_pages):
    q = {(r.page_id, r.position): r.reason for r in nw.quarantine(news_pages).collect()}
    assert q == {
        (1, 3): "bad_timestamp",
        (1, 5): "missing_field",
        (1, 6): "missing_field",
        (1, 7): "malformed",
        (5, None): "malformed",
    }
    items = nw.unwrap_pages(news_pages).count()
    accepted = nw.normalize_articles(news_pages).count()
    assert accepted + sum(1 for k in q if k[1] is not None) == items


def test_news_values_and_dedup(news_pages):
    rows = {(r.page_id, r.url): r for r in nw.normalize_articles(news_pages).collect()}
    assert rows[(1, "https://x.example/b")].author == "Unknown"
    assert rows[(1, "https://x.example/b")].content is None
    assert rows[(1, None)].author == "Unknown"
    assert json.loads(rows[(1, "https://x.example/d")].author) == ["P", "Q"]
    assert rows[(1, "https://x.example/a")].category == "science"
    d = {r.url: (r.page_id, r.category) for r in nw.dedup_articles(nw.normalize_articles(news_pages)).collect()}
    # earliest fetch wins, then the lowest category name
    assert d["https://x.example/a"] == (2, "business")


def test_legacy_coercion(news_pages):
    arts = nw.dedup_articles(nw.normalize_articles(news_pages, keep_item=True))
    rows = {r.url: r for r in nw.legacy_text_coercion(arts).collect()}
    assert rows["https://x.example/b"].content == "null"
    assert rows["https://x.example/b"].author == "Unknown"
    assert rows["https://x.example/d"].author == ""
    assert rows["null"].author == "Unknown"


def test_sentiment_and_categories(spark):
    arts = spark.createDataFrame(
        [("a1", "Good news", "good GOOD bad", "x"), ("a2", None, None, "y"), ("a3", "plain", "words", "z")],
        "article_id string, title string, content string, category string",
    )
    lex = spark.createDataFrame([("good", 1.0), ("bad", -2.0)], "term string, weight double")
    s = {r.article_id: (r.matched, round(r.score, 6), r.label) for r in nw.article_sentiment(arts, lex).collect()}
    assert s == {"a1": (4, 0.25, "positive"), "a2": (0, 0.0, "neutral"), "a3": (0, 0.0, "neutral")}
    terms = spark.createDataFrame(
        [("news", "beta", "good"), ("news", "alpha", "good"), ("news", "alpha", "words"), ("arxiv", "zeta", "plain")],
        "scope string, topic string, term string",
    )
    c = {r.article_id: (r.category, r.best_hits) for r in nw.article_categories(arts, terms).collect()}
    assert c == {"a1": ("alpha", 3), "a2": ("y", 0), "a3": ("alpha", 1)}


def atom(entries: str) -> str:
    return (
        '<?xml version="1.0" encoding="UTF-8"?>\n<feed xmlns="http://www.w3.org/2005/Atom" '
        'xmlns:arxiv="http://preprints.example/schemas/atom"><title>q</title>' + entries + "</feed>"
    )


def entry(pid, published="2024-03-30T10:00:00Z", title="A  title\n  here", authors=("Ann  Lee", " Doe, John "), cat="cs.DB"):
    auth = "".join(f"<author><name>{a}</name></author>" for a in authors)
    pub = f"<published>{published}</published>" if published else ""
    tit = f"<title>{title}</title>" if title is not None else ""
    return (
        f"<entry><id>http://preprints.example/abs/{pid}</id>{pub}{tit}<summary> Sum &amp; more\n text </summary>"
        f'{auth}<arxiv:primary_category term="{cat}"/><category term="{cat}"/><category term="x.Y"/></entry>'
    )


@pytest.fixture(scope="module")
def arxiv_pages(spark):
    # Made-up Atom listings for the test.
    req = json.dumps({"search_query": "cat:cs.DB", "start": "0"})
    rows = [
        (1, T0, req, 200, atom(entry("2403.00001v2") + entry("2403.00002v1", published=None) + entry("2403.00003", title=None))),
        (2, T0 - dt.timedelta(days=1), req, 200, atom(entry("2403.00001v1"))),
        (3, T0, req, 200, atom(entry("2403.00004v1"))[:-30]),
        (4, T0, req, 503, "<html>busy</html>"),
    ]
    return spark.createDataFrame(rows, LANDED_PAGES)


def test_atom_parse_and_quarantine(arxiv_pages):
    parsed = {(r.page_id, r.id, r.version): r for r in ax.parse_atom(arxiv_pages).collect()}
    r = parsed[(1, "2403.00001", 2)]
    assert r.title == "A title here"
    assert r.abstract == "Sum & more text"
    assert r.authors == ["Ann Lee", "Doe, John"]
    assert r.category == "cs.DB"
    assert (r.year, r.month, r.day) == (2024, 3, 30)
    assert (2, "2403.00001", 1) in parsed
    q = {(r.page_id, r.entry_index): (r.reason, r.entry) for r in ax.quarantine(arxiv_pages).collect()}
    assert q[(3, None)] == ("malformed", None)
    assert q[(1, 1)][0] == "bad_timestamp"
    assert q[(1, 2)][0] == "missing_field"
    assert (4, None) not in q
    kept = {r.id: r for r in ax.dedup_papers(ax.parse_atom(arxiv_pages)).collect()}
    assert kept["2403.00001"].page_id == 2


def test_normalize_authors_law(spark):
    df = spark.createDataFrame(
        [("p1", [" Doe,  John ", "Ann   Lee", "John Doe", "", "  ", "A, B, C"]), ("p2", None)],
        "id string, authors array<string>",
    )
    out = {r.id: r.normalized_authors for r in ax.normalize_authors(df).collect()}
    assert out["p1"] == ["John Doe", "Ann Lee", "A, B, C"]
    assert out["p2"] == []
    again = ax.normalize_authors(ax.normalize_authors(df).select("id", F.col("normalized_authors").alias("authors")))
    assert {r.id: r.normalized_authors for r in again.collect()} == out


def test_trends(spark):
    rows = [
        ("a", "cs.DB", dt.datetime(2023, 1, 5)),
        ("b", "cs.DB", dt.datetime(2023, 2, 5)),
        ("c", "cs.DB", dt.datetime(2024, 5, 5)),
        ("d", None, dt.datetime(2024, 5, 6)),
    ]
    df = spark.createDataFrame(rows, "id string, category string, timestamp timestamp").withColumn(
        "year", F.year("timestamp")
    )
    p = {(r.category, r.year, r.quarter, r.month, r.level): r.papers for r in ax.period_trends(df).collect()}
    assert p[("cs.DB", 2023, 1, 1, "month")] == 1
    assert p[("cs.DB", 2023, 1, None, "quarter")] == 2
    assert p[("cs.DB", 2023, None, None, "year")] == 2
    assert p[("cs.DB", None, None, None, "all")] == 3
    assert p[(None, None, None, None, "all")] == 1
    y = {(r.category, r.year): (r.papers, r.share, r.prev_papers, r.change) for r in ax.category_year_over_year(df).collect()}
    assert y[("cs.DB", 2024)] == (1, 0.5, 2, -1)
    assert y[(None, 2024)] == (1, 0.5, None, None)
