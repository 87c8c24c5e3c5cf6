"""Rules on single fields that ordinary input rarely exercises."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from test_dns import message
from tidewater.functions.text import clean_markup
from tidewater.operators import dns, github, news
from tidewater.schemas import DNS_CAPTURES, LANDED_PAGES

T0 = dt.datetime(2024, 3, 30, 12)


def test_an_id_never_rejects_an_event(spark):
    ids = [None, True, {"n": 1}, 7, "x"]
    events = [{"id": i, "type": "T", "actor": {"login": "u"}, "repo": {"name": "r"}, "payload": {}, "created_at": "2024-03-30T1:2:3Z"} for i in ids]
    landed = spark.createDataFrame([(1, T0, "{}", 200, json.dumps(events))], LANDED_PAGES)
    assert [r.event_id for r in github.normalize_events(landed).collect()] == [None, "true", '{"n":1}', "7", "x"]
    assert github.quarantine(landed).count() == 0


def test_authors_that_name_nobody(spark):
    authors = {None: "Unknown", "": "Unknown", " ": " ", "[]": "[]", "Ann": "Ann"}
    cases = [*authors.items(), ([], "Unknown"), (["A", "B"], '["A","B"]')]
    articles = [
        {"title": "t", "content": "c", "source": {"name": "s"}, "author": author, "url": str(k), "publishedAt": "2024-03-30T01:02:03Z"}
        for k, (author, _) in enumerate(cases)
    ]
    landed = spark.createDataFrame([(1, T0, "{}", 200, json.dumps({"articles": articles}))], LANDED_PAGES)
    got = {r.url: r.author for r in news.normalize_articles(landed).collect()}
    assert got == {str(k): want for k, (_, want) in enumerate(cases)}


def test_declarations_are_tags(spark):
    cases = {"a<![CDATA[x]]>b": "ab", "a<!>b": "ab", "1 < 2 <3> x": "1 < 2 <3> x", "a </b >c": "a c"}
    rows = spark.createDataFrame([(k,) for k in cases], "t string")
    assert {r.t: r.c for r in rows.select("t", clean_markup(F.col("t")).alias("c")).collect()} == cases


def test_the_longest_rule_wins_without_a_category(spark):
    captures = [(k, T0, "10.0.0.1", "udp", message(1, 0x0100, name)) for k, name in enumerate(["a.shop.test", "shop.test", "test", "other.org", "eshop.test"])]
    messages = dns.decode_messages(spark.createDataFrame(captures, DNS_CAPTURES))
    rules = spark.createDataFrame([("Shop.Test.", None, None), ("test", "tld", 0.5)], "suffix string, category string, reputation double")
    got = {r.domain: (r.matched_suffix, r.reputation) for r in dns.domain_reputation(messages, rules).collect()}
    assert got == {"a.shop.test": ("shop.test", None), "shop.test": ("shop.test", None), "test": ("test", 0.5), "other.org": (None, None), "eshop.test": ("test", 0.5)}
    assert {r.domain: r.category for r in dns.domain_categories(messages, rules).collect()}["a.shop.test"] is None
    assert dns.domain_reputation(messages, rules.limit(0)).count() == 5


def test_only_the_paper_prefix_matches_in_any_case(spark):
    texts = ["ARXIV:2401.00001", "preprints.example/abs/2401.00002v3", "Preprints.Example/abs/2401.00003"]
    payload = json.dumps({"commits": [{"sha": str(k), "message": text} for k, text in enumerate(texts)]})
    events = spark.createDataFrame([("1", "PushEvent", "r", T0, payload)], "event_id string, event_type string, repository string, timestamp timestamp, payload string")
    known = spark.createDataFrame([("2401.00002",)], "id string")
    got = {(r.paper_id, r.known) for r in github.commits_citing_papers(events, known).collect()}
    assert got == {("2401.00001", False), ("2401.00002", True)}
