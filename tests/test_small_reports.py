"""Lookups, filters and top lists on rows whose result can be read off."""

from __future__ import annotations

import datetime as dt

import pytest

from test_dns import message
from tidewater.operators import arxiv, dns, github, news
from tidewater.schemas import DNS_CAPTURES, GITHUB_RECORD

NOON = dt.datetime(2024, 3, 31, 12)


@pytest.fixture()
def events(spark):
    rows = [("1", "a/x", "u", 0), ("2", "a/x", "v", 0), ("3", "A/x", "u", 0), ("4", "b/y", "u", 1), ("5", None, "u", 0), ("6", "c/z", "u", 0)]
    return spark.createDataFrame([(k, "WatchEvent", repo, user, NOON - dt.timedelta(days=age), None, 2024, 3, 31 - age) for k, repo, user, age in rows], GITHUB_RECORD)


@pytest.fixture()
def repos(spark):
    rows = [("a/x", "Go", 5, True), ("b/y", None, 7, True), ("c/z", "Go", 1, False)]
    return spark.createDataFrame(rows, "repository string, language string, stars long, watched boolean")


def test_watched_and_described_repositories(events, repos):
    assert sorted(r.event_id for r in github.watchlist_events(events, repos).collect()) == ["1", "2", "4"]
    described = github.add_repository_metadata(events, repos)
    assert {r.event_id: (r.language, r.stars, r.watched) for r in described.collect()} == {
        "1": ("Go", 5, True), "2": ("Go", 5, True), "3": (None, None, None), "4": (None, 7, True), "5": (None, None, None), "6": ("Go", 1, False),
    }
    daily = {(r.day.day, r.language): (r.events, r.repositories, r.users) for r in github.language_daily_activity(described).collect()}
    assert daily == {(31, "Go"): (3, 2, 2), (31, None): (2, 1, 1), (30, None): (1, 1, 1)}


def test_top_headlines(spark):
    # Made-up articles around the edges of the last fifteen minutes.
    rows = [("late", 0, "en", "science"), ("edge", 15, "en", "science"), ("old", 16, "en", "science"), ("tie", 0, "en", "science"), ("fr", 1, "fr", "science"), ("odd", 1, "en", "gossip"), ("biz", 3, "en", "business")]
    articles = spark.createDataFrame(
        [(k, k, "s", NOON - dt.timedelta(minutes=age), language, category) for k, age, language, category in rows],
        "article_id string, title string, source string, timestamp timestamp, language string, category string",
    )
    got = [(r.category, r["rank"], r.article_id) for r in news.top_headlines(articles, as_of=str(NOON)).collect()]
    assert sorted(got) == [("business", 1, "biz"), ("science", 1, "late"), ("science", 2, "tie"), ("science", 3, "edge")]
    assert len(news.top_headlines(articles, as_of=str(NOON), n=1).collect()) == 2


def test_recent_papers(spark):
    day = dt.datetime(2024, 3, 31)
    times = {"before": day - dt.timedelta(days=1, seconds=1), "first": day - dt.timedelta(days=1), "b": day, "a": day, "last": day + dt.timedelta(hours=23, minutes=59), "next": day + dt.timedelta(days=1)}
    papers = spark.createDataFrame([(k, k, "c", t) for k, t in times.items()], "id string, title string, category string, timestamp timestamp")
    assert [(r["rank"], r.id) for r in arxiv.recent_papers(papers, as_of=str(NOON)).collect()] == [(1, "last"), (2, "a"), (3, "b"), (4, "first")]
    assert [r.id for r in arxiv.recent_papers(papers, as_of=str(NOON), n=2).collect()] == ["last", "a"]


def test_questions_and_answers(spark):
    answers = [(None, 1, 60, bytes([192, 0, 2, k])) for k in (1, 2)]
    wires = [message(1, 0x0100, "A.test"), message(1, 0x8180, "A.test", answers=answers), message(2, 0x8180, ""), b"junk"]
    messages = dns.decode_messages(spark.createDataFrame([(k, NOON, "10.0.0.1", "udp", wire) for k, wire in enumerate(wires)], DNS_CAPTURES))
    asked = sorted((r.capture_id, r.position, r.is_response, r["name"], r.type, r["class"]) for r in dns.questions(messages).collect())
    assert asked == [(0, 0, False, "A.test.", "A", "IN"), (1, 0, True, "A.test.", "A", "IN")]
    given = sorted((r.capture_id, r.position, r["name"], r.ttl, r.data) for r in dns.answers(messages).collect())
    assert given == [(1, 0, "A.test.", 60, "192.0.2.1"), (1, 1, "A.test.", 60, "192.0.2.2")]


def test_latency_quantiles(spark):
    rows = [("A", k, k / 100) for k in range(1, 101)] + [("A", None, None), ("MX", None, None), ("TXT", 7, 2.0)]
    pairs = spark.createDataFrame(rows, "record_type string, response_capture_id long, latency_seconds double")
    got = {r.record_type: (r.answered, r.p50, r.p90, r.p99) for r in dns.latency_quantiles(pairs).collect()}
    assert got == {"A": (100, 0.5, 0.9, 0.99), "TXT": (1, 2.0, 2.0, 2.0)}


def test_received_articles_and_paper_topics(spark):
    articles = spark.createDataFrame([("a", "two words", NOON, NOON + dt.timedelta(seconds=90, milliseconds=999))], "article_id string, content string, timestamp timestamp, fetched_at timestamp")
    (row,) = news.ingest_metadata(articles).collect()
    assert (row.feed, row.ingested_at, row.delay_seconds, row.word_count) == ("news", NOON + dt.timedelta(seconds=90, milliseconds=999), 90, 2)
    terms = spark.createDataFrame([("arxiv", "graphs", "Node"), ("arxiv", "trees", "node"), ("arxiv", "trees", "leaf"), ("news", "other", "node")], "scope string, topic string, term string")
    papers = spark.createDataFrame([("1", "A NODE, a leaf"), ("2", "nodes"), ("3", None)], "id string, abstract string")
    assert {r.id: r.topics for r in arxiv.paper_topics(papers, terms).collect()} == {"1": ["graphs", "trees"], "2": [], "3": []}
