"""Continuous jobs give what their batch forms give, also when stopped and started again."""

from __future__ import annotations

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from test_dns import message
from tidewater.operators import dns
from tidewater.schemas import DNS_CAPTURES
from tidewater.streaming import alerts, pairing

T0 = dt.datetime(2024, 3, 30, 12)


def test_pairing_stream_equals_batch_after_a_restart(spark, scratch):
    # Made-up traffic: few names and message ids, so keys collide; some answers come late or never.
    rng = random.Random(6)
    rows, at = [], 0.0
    for k in range(900):
        at += rng.choice([0, 0.5, 3, 20, 150])
        wire = message(rng.randint(1, 3), rng.choice([0x0100, 0x8180, 0x8183]), rng.choice(["a.test", "b.test", ""]))
        rows.append((k, T0 + dt.timedelta(seconds=at), rng.choice(["10.0.0.1", "10.0.0.2"]), "udp", wire))
    rows.insert(400, (5000, rows[399][1] + dt.timedelta(seconds=300), *rows[399][2:]))
    rows.sort(key=lambda r: r[1])
    closing = (-1, rows[-1][1] + dt.timedelta(days=1), "0.0.0.0", "udp", bytes(12))
    landing = os.path.join(scratch, "landing")
    for files in (rows[:300], rows[300:450]), (rows[450:],), ([closing],), ([(-2, closing[1] + dt.timedelta(days=1), *closing[2:])],):
        for part in files:
            spark.createDataFrame(part, DNS_CAPTURES).coalesce(1).write.mode("append").parquet(landing)
        source = spark.readStream.schema(DNS_CAPTURES).parquet(landing)
        writer = pairing.pair_stream(source).writeStream.format("parquet").option("path", f"{scratch}/pairs")
        writer.option("checkpointLocation", f"{scratch}/checkpoint").trigger(availableNow=True).start().awaitTermination()
    want = dns.pair_messages(dns.decode_messages(spark.createDataFrame(rows, DNS_CAPTURES)))
    got = spark.read.parquet(f"{scratch}/pairs").select(*want.columns)
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
    assert want.where(F.col("rcode").isNull()).count() > 10 and want.where(F.col("rcode") == 3).count() > 10


def test_alert_stream_aggregates_samples_without_sorting_them(spark, scratch, capsys):
    rules = [{"name": "lagging", "metric": "lag", "matchers": {"group": "0"}, "op": ">", "threshold": 40.0, "for_seconds": 30, "severity": "warn"}]
    samples = spark.readStream.schema("ts timestamp, metric string, labels string, value double").parquet(scratch)
    alerts.alert_stream(samples, rules).explain()
    plan = capsys.readouterr().out
    assert "HashAggregate" in plan and "SortAggregate" not in plan
