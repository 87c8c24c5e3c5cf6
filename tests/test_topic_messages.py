"""Topic messages streamed into the stored tables, and streaming counts."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from tidewater.functions.sketches import distinct_estimate
from tidewater.plans import feeds, ingest

# Made-up event records; one has empty and null fields, one is older than the recent table keeps.
RECORDS = [
    ("1", "PushEvent", "o/r", "ann", dt.datetime(2024, 3, 30, 5), '{"n":1}', 2024, 3, 30),
    ("2", "", None, "", dt.datetime(2024, 3, 31, 6), None, 2024, 3, 31),
    ("3", "WatchEvent", "o/r", "bob", dt.datetime(2024, 2, 1, 7), "{}", 2024, 2, 1),
]
BROKEN = ["{oops", json.dumps({"event_type": "PushEvent"}), json.dumps({"event_id": "9", "timestamp": "soon"})]


def test_distinct_estimate_counts_empty_text_but_no_nulls(spark):
    rows = [("a", "x"), ("a", ""), ("a", None), ("a", "x"), ("b", None)] + [("c", str(k % 5000)) for k in range(20000)]
    got = dict(spark.createDataFrame(rows, "k string, v string").groupBy("k").agg(distinct_estimate("v")).collect())
    assert (got["a"], got["b"]) == (2, 0)
    assert abs(got["c"] - 5000) < 250


def test_records_meet_the_recent_table_in_parts_of_bounded_size(spark, scratch, monkeypatch):
    records = spark.createDataFrame(RECORDS, ingest.GITHUB.record)
    ingest.store_records(spark, records, scratch, ingest.GITHUB, 1, in_cold=F.lit(True), in_hot=F.col("event_id") != "3")
    monkeypatch.setattr(feeds, "parts_of", lambda rows: 9)
    found = feeds.records_in_tiers(spark, scratch)
    assert "hashpartitioning(_key" in (plan := found._jdf.queryExecution().executedPlan().toString()) and ", 9), REPARTITION_BY_NUM" in plan
    assert sorted((r.record_id, r.in_hot) for r in found.collect()) == [("1", True), ("2", True), ("3", False)]
