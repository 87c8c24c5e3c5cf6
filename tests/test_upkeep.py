"""Gaps between polls, resolution history, replay of rejected items and the volume forecast."""

from __future__ import annotations

import datetime as dt
import json
import random
import struct

import pytest

from tidewater.functions.times import other_utc_timestamp, strict_utc_timestamp
from tidewater.operators import forecast, github
from tidewater.plans import ingest, resolutions
from tidewater.schemas import DNS_CAPTURES, LANDED_PAGES

START = dt.datetime(2024, 3, 1)

# All pages, events, articles and DNS messages below are made up for the tests.


def event(key, created, repo="a/b"):
    return {"id": key, "type": "PushEvent", "repo": {"name": repo}, "actor": {"login": "u"}, "created_at": created, "payload": {}}


def page(key, body, **request):
    return (key, dt.datetime(2024, 3, 31, 12), json.dumps(request), 200, json.dumps(body))


def test_gaps_equal_a_sweep_over_all_spans(spark):
    rng, spans, want = random.Random(3), [], set()
    for repo, n in (("busy", 300), ("calm", 12), ("once", 1)):
        starts = [START + dt.timedelta(minutes=rng.randrange(20 * 24 * 60)) for _ in range(n)]
        mine = sorted((s, s + dt.timedelta(minutes=rng.choice([0, 5, 60, 3000 if n < 20 else 90]))) for s in starts)
        reached = mine[0][1]
        for start, end in mine:
            if start > reached:
                want.add((repo, reached, start, int((start - reached).total_seconds())))
            reached = max(reached, end)
        spans += [(repo, *s) for s in mine + mine[:3]]
    rng.shuffle(spans)
    got = github.uncovered_times(spark.createDataFrame(spans, "repository string, start timestamp, end timestamp"))
    rows = [tuple(r) for r in got.collect()]
    assert len(want) > 50 and len(rows) == len(want) and set(rows) == want


def test_page_covers_its_valid_events(spark):
    rows = [
        page(1, [event("1", "2024-03-02T10:00:00Z"), event("2", "2024-03-01T09:00:00Z", "moved/b"), event("3", "2024-02-01T00:00:00.5Z")], repository="a/b"),
        page(2, [event("4", "2024-03-02T10:00:00Z")]),
        page(3, [], repository="a/b"),
        page(4, "no list", repository="a/b"),
    ]
    got = github.poll_spans(spark.createDataFrame(rows, LANDED_PAGES)).collect()
    assert [tuple(r) for r in got] == [("a/b", dt.datetime(2024, 3, 1, 9), dt.datetime(2024, 3, 2, 10))]


def named(text):
    return b"".join(bytes([len(label)]) + label.encode() for label in text.split(".") if label) + b"\x00"


def response(owner, *records):
    """A wire message with ``(type, data)`` records of ``owner``."""
    head = struct.pack(">HHHHHH", 1, 0x8180, 1, len(records), 0, 0) + named(owner) + struct.pack(">HH", 1, 1)
    return head + b"".join(named(owner) + struct.pack(">HHIH", kind, 1, 60, len(data)) + data for kind, data in records)


def test_resolution_history_grows_by_days(spark, scratch):
    one, two = bytes([192, 0, 2, 1]), bytes([192, 0, 2, 2])
    hour = lambda n: START + dt.timedelta(hours=n)
    wires = [
        (hour(1), response("Www.Example", (1, one), (1, one), (5, named("Edge.Example")))),
        (hour(23), response("www.example", (1, one))),
        (hour(24), response("WWW.example", (5, named("edge.EXAMPLE")), (1, two))),
        (hour(50), response("", (1, one))),
        (hour(51), b"cut"),
    ]
    captures = spark.createDataFrame([(k, when, "c", "udp", wire) for k, (when, wire) in enumerate(wires)], DNS_CAPTURES)
    captures = captures.select(*DNS_CAPTURES.fieldNames())
    want = {
        ("www.example", "A", "192.0.2.1", hour(1), hour(23), 2),
        ("www.example", "CNAME", "edge.example.", hour(1), hour(24), 2),
        ("www.example", "A", "192.0.2.2", hour(24), hour(24), 1),
        (".", "A", "192.0.2.1", hour(50), hour(50), 1),
    }
    assert resolutions.read_history(spark, scratch).count() == 0
    for day in (1, 2, 3, 4, 2, 1):  # the fourth has no captures, the first two run again
        resolutions.add_day(spark, captures, scratch, dt.date(2024, 3, day))
    rows = [tuple(r) for r in resolutions.read_history(spark, scratch).collect()]
    assert len(rows) == len(want) and set(rows) == want


def test_other_forms_of_time(spark):
    read = {
        "2024-03-01T10:00:00.5Z": dt.datetime(2024, 3, 1, 10, 0, 0, 500_000),
        "2024-3-1T1:2:3.123456+02:30": dt.datetime(2024, 2, 29, 22, 32, 3, 123_456),
        "2024-03-01T23:30:00-01:00": dt.datetime(2024, 3, 2, 0, 30),
        "2024-03-01T10:00:00-00:00": dt.datetime(2024, 3, 1, 10),
    }
    refused = ["2024-03-01T10:00:00Z", "2024-02-30T10:00:00.5Z", "2024-03-01T10:00:00", "2024-03-01T10:00:00.1234567Z", "2024-03-01 10:00:00.5Z",
               "2024-03-01T10:00:00+0100", "2024-03-01T10:00:00.Z", "2024-03-01T10:00:00+99:00", "", None]
    rows = spark.createDataFrame([(t,) for t in [*read, *refused]], "t string")
    got = {r.t: (r.other, r.strict) for r in rows.select("t", other_utc_timestamp(rows.t).alias("other"), strict_utc_timestamp(rows.t).alias("strict")).collect()}
    assert {t: other for t, (other, _) in got.items()} == {**read, **dict.fromkeys(refused)}
    assert [t for t, (_, strict) in got.items() if strict] == ["2024-03-01T10:00:00Z"]


@pytest.mark.parametrize("feed", ["github", "news"])
def test_replay_adds_each_recovered_record_once(spark, scratch, feed):
    times = {"1": "2024-03-30T10:00:00Z", "2": "2024-03-30T23:30:00.25-01:00", "3": "2024-03-01T10:00:00.5Z", "4": "yesterday"}
    if feed == "github":
        items = [event(k, t) for k, t in times.items()]
        # Stored already with a plain time, and a second copy of a recovered event.
        bodies = [items, [event("1", "2024-03-30T10:00:00.5Z"), items[1]]]
    else:
        items = [{"title": k, "content": "c", "source": {"name": "S"}, "author": None, "url": k, "publishedAt": t} for k, t in times.items()]
        bodies = [{"articles": items}, {"articles": items[:2]}]
    landed = spark.createDataFrame([page(k, body, category="science", language="en") for k, body in enumerate(bodies)], LANDED_PAGES)
    spec = ingest.FEEDS[feed]
    ingest.run_feed_ingest(spark, landed, scratch, feed)
    rejected = ingest.read_quarantine(spark, scratch, spec).count()
    added = {r.timestamp for r in ingest.replay_quarantine(spark, landed, scratch, feed).collect()}
    late, old = dt.datetime(2024, 3, 31, 0, 30, 0, 250_000), dt.datetime(2024, 3, 1, 10, 0, 0, 500_000)
    assert added == {late, old}
    assert ingest.replay_quarantine(spark, landed, scratch, feed).count() == 0
    stored = ingest.read_cold(spark, scratch, spec).collect()
    assert sorted((r.timestamp, r.month, r.day) for r in stored) == [(old, 3, 1), (dt.datetime(2024, 3, 30, 10), 3, 30), (late, 3, 31)]
    assert {r.timestamp for r in ingest.read_hot(spark, scratch, spec).collect()} == {dt.datetime(2024, 3, 30, 10), late}
    assert ingest.read_quarantine(spark, scratch, spec).count() == rejected


def test_forecast_continues_days_and_weeks(spark):
    """Counts that are a daily shape times a weekly one are forecast exactly, whatever comes later."""
    expected = lambda hour: (hour.hour % 5) * (1 + hour.weekday())
    hours = [START + dt.timedelta(hours=k) for k in range(5 * 168)]
    rows = [("a", h, expected(h) if h < hours[4 * 168] else 999) for h in hours if expected(h)]
    rows += [("late", h, 6) for h in hours[25 * 24 : 4 * 168]] + [("new", hours[-1], 5)]
    counts = spark.createDataFrame(rows, "feed string, hour timestamp, records long")
    until = str(hours[4 * 168])
    got = {(r.feed, r.hour): r.forecast for r in forecast.forecast(forecast.fit(counts, until), ["a", "late", "new"], until).collect()}
    assert len(got) == 3 * 168
    assert all(got["a", h] == pytest.approx(expected(h)) and got["new", h] == 0 for h in hours[4 * 168 :])
    assert {round(got["late", h], 9) for h in hours[4 * 168 :]} == {6}  # also on days of the week it hasn't had yet
