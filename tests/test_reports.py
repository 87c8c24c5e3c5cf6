"""Reports over several records of a feed, on small rows whose results are worked out by hand."""

from __future__ import annotations

import datetime as dt
import json
import re

from tidewater.operators import arxiv, dns, github, news, similarity
from tidewater.plans.ingest import ARXIV, load_paper_export, read_cold, read_quarantine
from tidewater.schemas import PAPER_EXPORT, PARTNER_ARTICLES


def at(minute):
    return dt.datetime(2024, 3, 30, 12, minute)


def test_related_repositories(spark):
    rows = [("a", "Ann"), ("a", "bob"), ("a", "ann"), ("b", "ANN"), ("b", "bob"), ("b", "cy"), ("c", "cy"), ("c", "x[bot]"),
            ("a", "x[BOT]"), (None, "ann"), ("d", None), ("e", "eve")]
    events = spark.createDataFrame([(str(k), *r) for k, r in enumerate(rows)], "event_id string, repository string, user string")
    got = {tuple(r) for r in github.related_repositories(events).collect()}
    assert got == {("a", 1, "b", 2, 2 / 3), ("b", 1, "a", 2, 2 / 3), ("b", 2, "c", 1, 1 / 3), ("c", 1, "b", 1, 1 / 3)}
    assert github.related_repositories(events, n=1).count() == 3


def test_related_repositories_exchange_no_pairs_of_names(spark, capsys):
    rows = [("1", "b/z", "u"), ("2", "a/y", "U"), ("3", "c/é", "u"), ("4", "b/z", "v")]
    related = github.related_repositories(spark.createDataFrame(rows, "event_id string, repository string, user string"), n=1)
    related.explain()
    assert not re.search(r"hashpartitioning\(repository#\d+, related#", capsys.readouterr().out)
    assert sorted(map(tuple, related.collect())) == [("a/y", 1, "c/é", 1, 1.0), ("b/z", 1, "a/y", 1, 0.5), ("c/é", 1, "a/y", 1, 1.0)]


def test_paper_revisions(spark):
    rows = [("p", 1, at(5), 2, "T", "late copy"), ("p", 1, at(1), 9, "T", "A"), ("p", 3, at(7), 3, "T", None),
            ("p", 4, at(8), 4, "U", None), ("q", 2, at(2), 1, "Q", "B")]
    papers = spark.createDataFrame(rows, "id string, version int, fetched_at timestamp, page_id long, title string, abstract string")
    got = {(r.id, r.version): tuple(r)[2:] for r in arxiv.paper_revisions(papers).collect()}
    assert got == {
        ("p", 1): (at(1), "T", "A", None, None, None, False),
        ("p", 3): (at(7), "T", None, 1, False, True, False),
        ("p", 4): (at(8), "U", None, 3, True, False, True),
        ("q", 2): (at(2), "Q", "B", None, None, None, True),
    }


def test_risky_clients(spark):
    asked = [("h1", 1, "x.bad.example."), ("h1", 2, "X.BAD.example."), ("h1", 3, "good.example."), ("h2", 4, "ok.bad.example."),
             ("h3", 5, None)]
    kind = "client string, captured_at timestamp, is_response boolean, questions array<struct<name: string, type: string, class: string>>, answers array<struct<data: string>>"
    rows = [(c, at(m), False, [(name, "A", "IN")] if name else [], []) for c, m, name in asked]
    rows.append(("h4", at(6), True, [("x.bad.example.", "A", "IN")], []))
    messages = spark.createDataFrame([(k, *r) for k, r in enumerate(rows)], f"capture_id long, {kind}")
    rules = spark.createDataFrame([("bad.example", "malware", None), ("ok.bad.example", "cdn", 0.5)], "suffix string, category string, reputation double")
    assert [tuple(r) for r in dns.risky_clients(messages, rules).collect()] == [("h1", 3, 2, 1, at(1), at(2))]


def test_stories(spark):
    text = " ".join(f"word{k}" for k in range(60))
    rows = [("b", "S1", at(1), text), ("a", "S2", at(2), text), ("c", "S3", at(3), text + " more"), ("d", "S4", at(0), "too short"),
            ("e", "S5", at(0), " ".join(f"other{k}" for k in range(60))), ("f", "S6", at(0), None)]
    articles = spark.createDataFrame(rows, "article_id string, source string, timestamp timestamp, content string")
    got = sorted(tuple(r) for r in similarity.stories(articles).collect())
    assert got == [("b", "a", "S2", at(2), 60), ("b", "b", "S1", at(1), 0), ("b", "c", "S3", at(3), 120)]


def test_partner_articles(spark):
    # Made-up deliveries in the two providers' forms.
    bulletin = {"headline": "H", "body": "B", "outlet": "O", "byline": "", "section": "science", "link": "u", "published": "2024-03-30T12:00:00Z"}
    gazette = {"name": "H", "text": "B2", "publisher": "P", "creators": ["Ann", "Bob"], "desk": "health", "permalink": "u", "issued": 1711800000}
    records = [("bulletin", bulletin), ("gazette", gazette), ("gazette", gazette | {"issued": None}), ("gazette", gazette | {"issued": 10**17}),
               ("bulletin", {k: v for k, v in bulletin.items() if k != "link"}), ("other", bulletin), (None, bulletin)]
    rows = [(k, at(k), p, json.dumps(r)) for k, (p, r) in enumerate(records)] + [(7, at(7), "gazette", '{"name": "cut'), (8, at(8), "gazette", None)]
    deliveries = spark.createDataFrame(rows, PARTNER_ARTICLES)
    good = {r.page_id: r for r in news.accepted(news.stage_partner_articles(deliveries)).collect()}
    assert sorted(good) == [0, 1] and good[0].article_id == good[1].article_id
    assert (good[0].author, good[1].author, good[1].category, good[1].timestamp) == ("Unknown", "Ann, Bob", "health", at(0))
    bad = {r.item_id: r.reason for r in news.partner_quarantine(deliveries).collect()}
    assert bad == {2: "bad_timestamp", 3: "bad_timestamp", 4: "missing_field", 5: "unknown_provider", 6: "unknown_provider",
                   7: "malformed", 8: "malformed"}


def test_paper_export_is_loaded_once(spark, scratch):
    old = dt.datetime(2015, 5, 4, 3, 2)
    rows = [(1, "1505.1", 2, "Later", "x", ["A"], "cs.LG", old), (2, "1505.1", 1, " First\n one ", None, [" B  C ", "B C"], "cs.AI cs.LG", old),
            (3, None, 1, "No id", "x", [], None, old), (4, "1505.2", 1, "No date", "x", [], "", None)]
    export = spark.createDataFrame(rows, PAPER_EXPORT)
    for _ in range(2):
        load_paper_export(spark, export, scratch)
        assert [tuple(r) for r in read_cold(spark, scratch, ARXIV).collect()] == [
            ("1505.1", "First one", None, ["B C", "B C"], "cs.AI", old, 2015, 5, 4)
        ]
        assert sorted((r.page_id, r.reason) for r in read_quarantine(spark, scratch, ARXIV).collect()) == [(3, "missing_field"), (4, "missing_field")]
