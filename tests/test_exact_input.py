"""Input at the edges of JSON and markup, and stored tables over several runs."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from tidewater.functions.text import clean_markup
from tidewater.operators import github, news
from tidewater.plans import ingest, tiers
from tidewater.schemas import LANDED_PAGES
from tidewater.session import ensure_utc

AT = dt.datetime(2024, 3, 31, 12)

# All events, articles and markup below are made up for the tests.


def event(key, day="2024-03-30", **more):
    base = {"id": str(key), "type": "PushEvent", "repo": {"name": "a/b"}, "actor": {"login": "u"}, "created_at": f"{day}T10:00:00Z", "payload": {"b": 1, "a": [2]}}
    return base | more


def pages(spark, *bodies, first=1):
    rows = [(first + k, AT, "{}", 200, b if isinstance(b, str) else json.dumps(b)) for k, b in enumerate(bodies)]
    return spark.createDataFrame(rows, LANDED_PAGES)


def test_github_json_is_exact(spark):
    ensure_utc(spark)
    landed = pages(
        spark,
        "\n " + json.dumps([event(1, payload="x"), "7", 7, None, json.dumps(event(2)), event(3)]),
        "[1] <html>",
        '[{"id": "4", "type": "T", "repo": {"name": "r"}, "actor": {"login": "u"}, "created_at": "2024-03-30T10:00:00Z", "payload": 1, "payload": {"z": 1, "a": 2}}]',
        '{"message": "limit"}',
    )
    items = [r.item for r in github.unwrap_pages(landed).orderBy("page_id", "position").collect()]
    assert items[1:4] == ['"7"', "7", "null"] and json.loads(items[4]) == json.dumps(event(2))
    good = {r.event_id: r.payload for r in github.normalize_events(landed).collect()}
    assert good == {"1": '"x"', "3": '{"b":1,"a":[2]}', "4": '{"z":1,"a":2}'}
    bad = [(r.page_id, r.position, r.reason) for r in github.quarantine(landed).orderBy("page_id", "position").collect()]
    assert bad == [(1, k, "malformed") for k in (1, 2, 3, 4)] + [(2, None, "malformed"), (4, None, "malformed")]


def test_news_body_may_begin_with_blanks_but_not_go_on(spark):
    ensure_utc(spark)
    article = {"source": {"name": ""}, "author": None, "title": "t", "url": "u", "publishedAt": "2024-03-30T10:00:00Z", "content": "c"}
    body = json.dumps({"articles": [article, "7"]})
    landed = pages(spark, "\r\n " + body, body + " <html>", "[]")
    assert [(r.page_id, r.item) for r in news.unwrap_pages(landed).where("position = 1").collect()] == [(1, '"7"')]
    assert [r.page_id for r in news.normalize_articles(landed).collect()] == [1]
    assert sorted((r.page_id, r.reason) for r in news.quarantine(landed).collect()) == [(1, "malformed"), (2, "malformed")]


def test_unclosed_markup_hides_nothing(spark):
    cases = {
        "a <script>x<b></script >b": "a b",
        "a <script>never closed": "a never closed",
        "a <!-- x > y -->b": "a b",
        "a <!-- open": "a <!-- open",
        "<style-guide>kept</style-guide> <style>p{}</style>": "kept",
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    assert {r.t: r.c for r in df.select("t", clean_markup(F.col("t")).alias("c")).collect()} == cases


def test_compaction_keeps_null_partitions(spark, scratch):
    schema = "id long, event_type string, year int, month int, day int"
    spark.createDataFrame([(1, None, 2024, 3, 1), (2, "A", 2024, 3, 1)], schema).write.partitionBy("year", "month", "day", "event_type").parquet(f"{scratch}/in")
    kind = spark.createDataFrame([], schema).schema
    got = tiers.compact_partitions(spark, f"{scratch}/in", f"{scratch}/out", kind, ["year", "month", "day", "event_type"])
    assert sorted((r.id, r.event_type) for r in got.collect()) == [(1, None), (2, "A")]


def stored(spark, folder, **options):
    spec = ingest.GITHUB
    cold = sorted(r.event_id for r in ingest.read_cold(spark, folder, spec).collect())
    hot = sorted(r.event_id for r in ingest.read_hot(spark, folder, spec, **options).collect())
    bad = sorted((r.page_id, r.position) for r in ingest.read_quarantine(spark, folder, spec).collect())
    return cold, hot, bad


def test_runs_without_new_records_keep_their_rejects(spark, scratch):
    ensure_utc(spark)
    for k in range(3):
        ingest.run_feed_ingest(spark, pages(spark, [event(1), k], first=10 + k), scratch, "github")
    assert stored(spark, scratch)[2] == [(10, 1), (11, 1), (12, 1)]
    grown = pages(spark, [event(1), 0], [event(1), 1], [event(1), 2], [event(4), 3], first=10)
    ingest.run_feed_ingest(spark, grown, scratch, "github")
    assert stored(spark, scratch) == (["1", "4"], ["1", "4"], [(10, 1), (11, 1), (12, 1), (13, 1)])


def test_hot_rows_follow_as_of(spark, scratch):
    ensure_utc(spark)
    landed = pages(spark, [event(1, "2024-03-23"), event(2, "2024-03-30"), event(3, "2024-04-05"), event(4, "2024-03-01", type="")])
    ingest.run_feed_ingest(spark, landed, scratch, "github", as_of="2024-04-01 00:00:00")
    assert stored(spark, scratch)[1] == ["1", "2"]
    ingest.run_feed_ingest(spark, landed, scratch, "github", as_of="2024-04-08 00:00:00")
    assert stored(spark, scratch, as_of="2024-04-08 00:00:00")[1] == ["2", "3"]
    assert {r.event_id: r.event_type for r in ingest.read_cold(spark, scratch, ingest.GITHUB).collect()}["4"] == ""
