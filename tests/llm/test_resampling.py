"""Importance resampling against a direct computation."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

from pyspark.sql import functions as F

from tidewater.llm import resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text, longest):
    words = WORD.findall((text or "").encode().lower().decode())
    runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(run.encode()) % 50 for run in runs]


def reference(rows, target, percent, longest):
    corpus, wanted = Counter(), Counter()
    for _, text in rows:
        corpus.update(features(text, longest)[1])
    for text in target:
        wanted.update(features(text, longest)[1])
    s, t = sum(corpus.values()), sum(wanted.values())
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (s + 50) / ((corpus[b] + 1) * (t + 50)))) for b in range(50)]
    scored, ready = [], []
    for key, text in rows:
        n, found = features(text, longest)
        weight = sum(gain[b] for b in found)
        h = int(hashlib.sha256(f"2024:{key}".encode()).hexdigest()[:8], 16)
        scored.append([key, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None])
        if n >= 3:
            ready.append(scored[-1])
    for rank, row in enumerate(sorted(ready, key=lambda r: (-r[3], r[0]))[: percent * len(ready) // 100], 1):
        row[4] = rank
    return sorted(map(tuple, scored), key=str)


def test_draws_equal_a_direct_computation(spark):
    rng = random.Random(3)
    words = ["Spark", "query", "été", "x1", "plan-B", "中文", "a_b", "JOIN"]
    rows = [(k - 50, " ".join(rng.choice(words) for _ in range(rng.randint(0, 12)))) for k in range(400)]
    rows += [(900, None), (901, ""), (902, "query plan " * 500)] + [(903, "the same row again")] * 40
    target = ["query plan", "join JOIN query", None]
    docs = spark.createDataFrame([(*row, 1) for row in rows], "doc_id long, text string, rank int")
    goal = spark.createDataFrame([(t,) for t in target], "text string")
    for percent, longest in ((10, 1), (60, 2), (100, 1)):
        got = resampling.resample(docs, goal, percent, least_words=3, longest_run=longest, buckets=50)
        assert sorted(map(tuple, got.collect()), key=str) == reference(rows, target, percent, longest)
    assert resampling.resample(docs.limit(0), goal).count() == 0
    assert resampling.resample(docs, goal.limit(0)).count() == len(rows)
    assert resampling.resample(docs.withColumn("doc_id", F.lit(None)), goal, 50, least_words=3).where("rank > 0").count() > 0


def test_cutoff_is_the_nth_highest(spark):
    values = sorted([5] * 30 + [-(2**62), 2**62, 0, 7, 7] + [*range(-20, 20)], reverse=True)
    table = spark.createDataFrame([(v,) for v in values], "v long")
    for wanted in (1, 2, 5, 30, len(values)):
        lowest = values[wanted - 1]
        assert resampling.cutoff(table, F.col("v"), wanted) == (lowest, sum(v > lowest for v in values))
