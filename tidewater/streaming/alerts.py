"""Continuous evaluation of alert rules over monitoring samples as they arrive.

Three steps follow each other in one query.  The first keeps the latest value of each
series in the lookback window of each evaluation step, the second combines the values
of the series that a service-health rule reads, and the third follows the episodes of
each rule and series.  Spark holds the first two as aggregates over sliding windows, so
no task gathers all series of a step; an episode's state is three numbers.

A step is evaluated once event time has passed it by the lookback.  Each episode emits
one row when it fires and one when it resolves.  The final row per (rule, series,
pending_at) equals the batch result of
:func:`tidewater.operators.metrics.sustained_alerts` for episodes that fire.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.streaming.stateful_processor import ExpiredTimerInfo, TimerValues

from tidewater.operators.metrics import END, HEALTH_JOBS, LOOKBACK_SECONDS, RANGE_SECONDS, STEP_SECONDS, holds, match, with_series

HEALTH = "service_health"
RULES_PER_NUMBER = 62
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE = "pending_us long, firing_us long, last_us long"
OUT = "rule string, severity string, series string, pending_us long, firing_us long, ended_us long, resolved boolean"


class Episodes(StatefulProcessor):
    """Follows the steps at which one rule holds for one series; its state is the open episode."""

    def __init__(self, rules: list[dict], step_us: int, end_us: int) -> None:
        self.rules, self.step_us, self.end_us = rules, step_us, end_us

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.open = handle.getValueState("episode", STATE)

    def _row(self, key: tuple, pending: int, firing: int, ended: int | None = None) -> Row:
        rule = self.rules[key[0]]
        return Row(rule=rule["name"], severity=rule["severity"], series=key[1], pending_us=pending, firing_us=firing, ended_us=ended, resolved=ended is not None)

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues: TimerValues) -> Iterator[Row]:
        pending, firing, last = self.open.get() if self.open.exists() else (None, None, None)
        for t in sorted(row.step_us for row in rows):
            if last is not None and t > last + self.step_us:
                if firing is not None:
                    yield self._row(key, pending, firing, last + self.step_us)
                pending = firing = None
            pending, last = t if pending is None else pending, t
            if firing is None and t - pending >= self.rules[key[0]]["for_seconds"] * 1_000_000:
                firing = t
                yield self._row(key, pending, firing)
        for timer in list(self.handle.listTimers()):
            self.handle.deleteTimer(timer)
        following = last + self.step_us
        if following > self.end_us:  # open at the end of the evaluated range
            self.open.clear()
        elif following < timerValues.getCurrentWatermarkInMs() * 1000:  # that step has been evaluated and didn't hold
            self.open.clear()
            if firing is not None:
                yield self._row(key, pending, firing, following)
        else:
            self.open.update((pending, firing, last))
            self.handle.registerTimer(following // 1000 + 1)

    def handleExpiredTimer(self, key: tuple, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo) -> Iterator[Row]:
        if self.open.exists():
            pending, firing, last = self.open.get()
            self.open.clear()
            if firing is not None:
                yield self._row(key, pending, firing, last + self.step_us)


def alert_stream(
    samples: DataFrame,
    rules: list[dict],
    end: str = END,
    range_seconds: int = RANGE_SECONDS,
    step_seconds: int = STEP_SECONDS,
    lookback_seconds: int = LOOKBACK_SECONDS,
) -> DataFrame:
    """Firing and resolution rows of alert episodes from a stream of samples (append mode).

    ``rules`` is the small rule list (see :func:`load_rules`).  The filter on the samples
    that a rule reads also names the event time, which keeps the optimizer from moving it
    below the watermark: every sample advances event time.  Timers need the RocksDB state
    store, which is set for the streams that the session starts from here on.
    """
    samples.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    end_us = int(dt.datetime.fromisoformat(end).replace(tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    step_us, first_us = step_seconds * 1_000_000, end_us - range_seconds * 1_000_000
    gauges = sorted({r["metric"] for r in rules if r["metric"] != HEALTH})
    wants_health = F.lit(len(gauges) < len({r["metric"] for r in rules}))
    is_health = wants_health & (F.col("metric") == "up") & match({"job": ("=~", HEALTH_JOBS)})
    is_gauge = F.col("metric").isin(gauges)

    s = with_series(samples.withWatermark("ts", f"{lookback_seconds} seconds"))
    read = s.where(F.when(F.col("ts").isNotNull(), is_health | is_gauge))
    # The rules that read a series go along as the bits of numbers: Spark aggregates numbers in a hash table,
    # texts only after sorting every sample once for each of its steps.
    readers = {n: (F.col("metric") == r["metric"]) & match({k: ("=", v) for k, v in r["matchers"].items()}) for n, r in enumerate(rules) if r["metric"] != HEALTH}
    flags = {"for_health": is_health.cast("long")}
    for first in range(0, len(rules), RULES_PER_NUMBER):
        bits = [F.when(readers[n], F.lit(1 << n - first)).otherwise(F.lit(0)).cast("long") for n in range(first, min(first + RULES_PER_NUMBER, len(rules))) if n in readers]
        flags[f"rules_{first}"] = reduce(Column.bitwiseOR, bits, F.lit(0).cast("long"))
    # A step t sees the samples in (t - lookback, t]; windows include their start and exclude their end.
    offset = (first_us - lookback_seconds * 1_000_000 + 1) % step_us
    steps = F.window("ts", f"{lookback_seconds} seconds", f"{step_seconds} seconds", f"{offset} microseconds").alias("window")
    read = read.select("ts", "series", "value", *[flag.alias(name) for name, flag in flags.items()])
    latest = read.groupBy(steps, "series").agg(*[F.max_by(c, "ts").alias(c) for c in ("value", *flags)])

    gauge_rules = [c for c in flags if c != "for_health"]
    wanted = reduce(Column.__or__, [F.col(c) != 0 for c in gauge_rules], F.lit(False))
    target = F.explode(F.array_compact(F.array(F.when(F.col("for_health") == 1, F.lit(HEALTH)), F.when(wanted, F.col("series")))))
    known = F.when(~F.isnan("value"), F.col("value"))
    values = (
        latest.select("window", target.alias("target"), "value", *gauge_rules, known.alias("known"))
        .groupBy("window", "target")
        .agg((100.0 * F.sum("known") / F.count("known")).alias("health"), *[F.max(c).alias(c) for c in ("value", *gauge_rules)])
    )

    def holding(n: int, rule: dict) -> Column:
        if rule["metric"] == HEALTH:
            applies, value = F.col("target") == HEALTH, F.col("health")
        else:
            bit = F.lit(1 << n % RULES_PER_NUMBER).cast("long")
            applies = (F.col("target") != HEALTH) & (F.col(f"rules_{n - n % RULES_PER_NUMBER}").bitwiseAND(bit) != 0)
            value = F.col("value")
        return F.when(applies & holds(F.lit(rule["op"]), value, F.lit(rule["threshold"])), F.lit(n))

    t = F.unix_micros("window.end") - 1
    rule_numbers = F.explode(F.array_compact(F.array(*[holding(n, r) for n, r in enumerate(rules)])))
    held = values.where(t.between(first_us, end_us)).select("window", t.alias("step_us"), "target", rule_numbers.alias("n"))
    out = held.groupBy("n", "target").transformWithState(Episodes(rules, step_us, end_us), OUT, "Append", "EventTime")
    return out.select(
        "rule",
        "severity",
        "series",
        F.timestamp_micros("pending_us").alias("pending_at"),
        F.timestamp_micros("firing_us").alias("firing_at"),
        F.timestamp_micros("ended_us").alias("ended_at"),
        "resolved",
    )


def load_rules(rules: DataFrame) -> list[dict]:
    """The alert rule list (a small configuration table) as Python values."""
    out = []
    for r in rules.collect():
        out.append(
            {
                "name": r["name"],
                "metric": r["metric"],
                "matchers": json.loads(r["matchers"] or "{}"),
                "op": r["op"],
                "threshold": float(r["threshold"]),
                "for_seconds": int(r["for_seconds"]),
                "severity": r["severity"],
            }
        )
    return out


def final_episodes(updates: DataFrame) -> DataFrame:
    """The last state of every episode: its resolution row if it resolved, else its firing row."""
    w = Window.partitionBy("rule", "series", "pending_at").orderBy(F.col("resolved").desc())
    return (
        updates.withColumn("_n", F.row_number().over(w))
        .where(F.col("_n") == 1)
        .select("rule", "severity", "series", "pending_at", "firing_at", "ended_at")
    )
