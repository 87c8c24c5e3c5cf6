"""Code-hosting feed: unwrap, validation, dedup and event analytics on hand-built pages."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tidewater.operators import github as gh
from tidewater.schemas import LANDED_PAGES


def ev(i, typ="PushEvent", repo="o/r", login="alice", created="2024-03-20T10:00:00Z", payload=None, **drop):
    e = {
        "id": str(i),
        "type": typ,
        "actor": {"id": 1, "login": login},
        "repo": {"id": 2, "name": repo},
        "payload": payload if payload is not None else {"z": 1, "a": [1, 2]},
        "public": True,
        "created_at": created,
    }
    for k in drop:
        e.pop(k, None)
    return e


def page(pid, fetched, body, status=200, repo="o/r"):
    return (pid, fetched, json.dumps({"repository": repo, "per_page": "30", "page": "1"}), status, body)


T0 = dt.datetime(2024, 3, 21, 0, 0, 0)


@pytest.fixture(scope="module")
def pages(spark):
    # Made-up pages for the test: repeats, missing keys, null leaves and bad bodies.
    rows = [
        page(1, T0, json.dumps([ev(100), ev(101, login=None), ev(102, actor=1), ev(103, created="2024-03-20T10:00:00.5Z")])),
        page(2, T0 + dt.timedelta(hours=1), json.dumps([ev(100), ev(104, created="2024-3-2T1:2:3Z"), "text", None, 7])),
        page(3, T0 - dt.timedelta(hours=1), json.dumps([ev(105, typ="WatchEvent", login="Bot[BOT]"), {"id": None}])),
        page(4, T0, '[{"id": "106", "type": "PushEvent"'),
        page(5, T0, json.dumps({"message": "API rate limit exceeded"}), status=200),
        page(6, T0, "<html>502</html>", status=502),
        page(7, T0, "[]"),
        page(8, T0, json.dumps([ev(107, repo_drop=1, payload=None) | {"repo": None}, ev(108, payload={"b": 1, "a": 2}) | {"payload": None}])),
    ]
    return spark.createDataFrame(rows, LANDED_PAGES)


def test_unwrap_counts_and_positions(pages):
    items = gh.unwrap_pages(pages).collect()
    by_page = {}
    for r in items:
        by_page.setdefault(r.page_id, []).append(r.position)
    assert by_page == {1: [0, 1, 2, 3], 2: [0, 1, 2, 3, 4], 3: [0, 1], 8: [0, 1]}
    texts = {(r.page_id, r.position): r.item for r in items}
    assert json.loads(texts[(2, 2)]) == "text"
    assert texts[(2, 3)] == "null"
    assert json.loads(texts[(2, 4)]) == 7
    # key order of objects is kept
    assert list(json.loads(texts[(1, 0)]).keys())[:3] == ["id", "type", "actor"]


def test_quarantine_reasons_and_law(pages):
    q = {(r.page_id, r.position): r.reason for r in gh.quarantine(pages).collect()}
    assert q[(4, None)] == "malformed"
    assert q[(5, None)] == "malformed"
    assert q[(1, 2)] == "missing_field"  # actor not an object
    assert q[(1, 3)] == "bad_timestamp"  # fraction
    assert q[(2, 2)] == "malformed" and q[(2, 3)] == "malformed" and q[(2, 4)] == "malformed"
    assert q[(3, 1)] == "missing_field"  # a null id is an id, but nothing else is there
    assert q[(8, 0)] == "missing_field"  # repo null
    assert (6, None) not in q and (7, None) not in q
    items = gh.unwrap_pages(pages).count()
    accepted = gh.normalize_events(pages).count()
    element_rows = sum(1 for k in q if k[1] is not None)
    assert accepted + element_rows == items


def test_normalize_values(pages):
    rows = {(r.page_id, r.event_id): r for r in gh.normalize_events(pages).collect()}
    assert rows[(1, "101")].user is None
    assert rows[(2, "104")].timestamp == dt.datetime(2024, 3, 2, 1, 2, 3)
    assert (rows[(2, "104")].year, rows[(2, "104")].month, rows[(2, "104")].day) == (2024, 3, 2)
    assert rows[(1, "100")].payload == '{"z":1,"a":[1,2]}'
    assert rows[(8, "108")].payload is None


def test_dedup_keeps_earliest_copy_and_is_idempotent(pages):
    d = gh.dedup_events(gh.normalize_events(pages))
    kept = {r.event_id: r.page_id for r in d.collect()}
    assert kept["100"] == 1
    assert len(kept) == d.count()
    again = gh.dedup_events(d)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, d.collect()))


def test_facets_and_guard(pages):
    ev_ = gh.dedup_events(gh.normalize_events(pages))
    f = gh.repo_event_facets(ev_, as_of="2024-04-01 00:00:00").collect()
    total = sum(r.n_events for r in f)
    in_window = ev_.where(F.col("timestamp") >= F.lit("2024-03-22").cast("timestamp")).count()
    assert total == in_window
    with pytest.raises(ValueError):
        gh.repo_event_facets(ev_, as_of="2024-03-25 00:00:00", max_buckets=0)


def test_logins_and_categories(spark):
    rows = [("1", "Bot[BOT]", "PushEvent"), ("2", " Alice ", "GollumEvent"), ("3", None, None), ("4", "x", "pushevent")]
    df = spark.createDataFrame(rows, "event_id string, user string, event_type string")
    logins = {r.event_id: (r.login, r.is_bot) for r in gh.normalize_logins(df).collect()}
    assert logins == {"1": ("bot", True), "2": (" alice ", False), "3": (None, None), "4": ("x", False)}
    cats = {r.event_id: r.category for r in gh.categorize_events(df).collect()}
    assert cats == {"1": "code", "2": "community", "3": "other", "4": "other"}


def test_sessions_gap_is_inclusive(spark):
    base = dt.datetime(2024, 3, 1, 0, 0)
    rows = [
        ("u", base, "a"),
        ("u", base + dt.timedelta(minutes=30), "b"),
        ("u", base + dt.timedelta(minutes=60, microseconds=1), "a"),
        ("w", base, "a"),
        ("w", base + dt.timedelta(minutes=30, microseconds=1), "a"),
        ("v", base, None),
        (None, base, "z"),
    ]
    df = spark.createDataFrame(rows, "user string, timestamp timestamp, repository string")
    s = sorted((r.user, r.session_start, r.events, r.repositories) for r in gh.user_activity_sessions(df).collect())
    assert s == [
        ("u", base, 2, 2),
        ("u", base + dt.timedelta(minutes=60, microseconds=1), 1, 1),
        ("v", base, 1, 0),
        ("w", base, 1, 1),
        ("w", base + dt.timedelta(minutes=30, microseconds=1), 1, 1),
    ]


def test_commit_counts_and_citations(spark):
    payloads = [
        json.dumps({"commits": [{"sha": "a", "message": "see arXiv:2401.00001v2 and ARXIV:2401.00001"}, {"sha": "b", "message": "https://preprints.example/abs/2312.12345"}]}),
        json.dumps({"size": 0}),
        None,
    ]
    rows = [(str(i), "PushEvent", "o/r", dt.datetime(2024, 3, 1, i), p) for i, p in enumerate(payloads)]
    df = spark.createDataFrame(rows, "event_id string, event_type string, repository string, timestamp timestamp, payload string")
    c = gh.daily_commit_counts(df).collect()
    assert [(r.pushes, r.commits) for r in c] == [(3, 2)]
    papers = spark.createDataFrame([("2401.00001",)], "id string")
    cites = sorted((r.event_id, r.position, r.paper_id, r.known) for r in gh.commits_citing_papers(df, papers).collect())
    assert cites == [("0", 0, "2401.00001", True), ("0", 1, "2312.12345", False)]


def test_repeated_keys_keep_the_last_value(spark):
    from tidewater.session import ensure_utc

    ensure_utc(spark)
    # A made-up item whose type key appears twice.
    body = '[{"id": "9", "type": "X", "type": "PushEvent", "actor": {"login": "a"}, "repo": {"name": "o/r"}, "payload": {}, "created_at": "2024-03-01T00:00:00Z"}]'
    df = spark.createDataFrame([(1, T0, "{}", 200, body)], LANDED_PAGES)
    assert [r.event_type for r in gh.normalize_events(df).collect()] == ["PushEvent"]
