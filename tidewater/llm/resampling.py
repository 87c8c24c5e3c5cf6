"""Draw documents that resemble a target set, by importance resampling.

Documents are described by hashed word features: every run of up to
``longest_run`` words falls into one of a fixed number of buckets.  A bucket's gain
is the logarithm of how much more frequent it is in the target texts than in the
corpus, and a document's weight is the sum of its features' gains.  Adding
Gumbel noise to the weights and keeping the highest scores draws without
replacement in proportion to the weights.

Feature counts of the whole corpus are exact and fit one array, which scores
documents by array lookup.  Scores are written once.  The lowest drawn score is
found by halving the range of scores and counting the rows above each middle, and
the same on the ids of rows tied at that score, so nothing is sorted to find it.
Only drawn rows are then sorted, in ranges, to number them.

Noise is a hash of the seed and the id, so a repeated run draws the same rows.

Defined results: a text that is null or has no words has weight 0; a row without an
id has the noise of an empty one and comes last among ties; repeated rows are scored
alike and drawn one by one; without documents the result is empty, and without
target texts the buckets rare in the corpus gain most.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.session import stored

BUCKETS = 10_000
HALVINGS = 4  # halvings of the score range that one count job answers

# Words are digits, Latin letters in lower case and everything beyond ASCII; other bytes part them.
WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def buckets_of(text: str | None, longest_run: int, buckets: int) -> tuple[int, np.ndarray]:
    """Number of words, and the bucket of every feature of a text."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()
    runs = words + [b" ".join(words[i : i + n]) for n in range(2, longest_run + 1) for i in range(len(words) - n + 1)]
    return len(words), np.fromiter(map(zlib.crc32, runs), np.int64, len(runs)) % buckets


def feature_counts(texts: DataFrame, text_col: str, longest_run: int, buckets: int) -> list[int]:
    """How many features of all texts fall into each bucket; a task returns one row per bucket at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                total += np.bincount(buckets_of(text.as_py(), longest_run, buckets)[1], minlength=buckets)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["bucket", "n"])

    counted = texts.select(F.col(text_col).cast("string")).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    total = [0] * buckets
    for row in counted.collect():
        total[row.bucket] = row.n
    return total


def gains(corpus: list[int], target: list[int]) -> np.ndarray:
    """Thousandths of the log ratio between a bucket's smoothed share of the target and of the corpus."""
    all_corpus, all_target, buckets = float(sum(corpus)), float(sum(target)), len(corpus)
    return np.array(
        [math.floor(1000 * math.log((t + 1.0) * (all_corpus + buckets) / ((s + 1.0) * (all_target + buckets)))) for s, t in zip(corpus, target)],
        np.int64,
    )


def noise(seed: int, key: int | None) -> int:
    """Thousandths of a Gumbel variate that depends on the seed and the key alone."""
    drawn = int(hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 4294967296)))


def score_documents(docs: DataFrame, gain: np.ndarray, id_col: str, text_col: str, longest_run: int, seed: int) -> DataFrame:
    """``doc_id, n_words, n_features, weight, score`` for every document."""
    names = ["doc_id", "n_words", "n_features", "weight", "score"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words, found = buckets_of(text.as_py(), longest_run, len(gain))
                weight = int(gain[found].sum())
                rows.append((key, words, len(found), weight, weight + noise(seed, key)))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in zip(*rows)], names)

    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return source.mapInArrow(score, ", ".join(f"{name} long" for name in names))


def cutoff(rows: DataFrame, value: Column, wanted: int) -> tuple[int, int]:
    """The ``wanted``-th highest value, and how many rows lie above it.

    ``rows`` has at least ``wanted`` rows.  Each job counts the rows at or above
    evenly spaced values, which answers several halvings at once.
    """
    rows = rows.select(value.alias("value"))
    low, high = rows.agg(F.min("value"), F.max("value")).first()
    above = 0  # rows beyond ``high``
    while low < high:
        step = -(-(high - low) // (1 << HALVINGS))
        middles = list(range(low + step, high + 1, step))
        counts = rows.agg(*[F.count(F.when(F.col("value") >= middle, 1)) for middle in middles]).first()
        enough = sum(n >= wanted for n in counts)
        if enough < len(middles):
            high, above = middles[enough] - 1, counts[enough]
        if enough:
            low = middles[enough - 1]
    return low, above


def numbered(rows: DataFrame, order: list[Column]) -> DataFrame:
    """``rows`` with their ``rank`` in ``order``; ranges are sorted apart and continue each other's numbers."""
    spark = rows.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranges = rows.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    written = stored(ranges.withColumn("_place", F.monotonically_increasing_id()), "ranked")  # the range number is in the bits from 33 on
    part = F.shiftright("_place", 33).alias("_part")
    before, offsets = 0, []
    for row in sorted(written.groupBy(part).count().collect()):  # one row per range
        offsets.append((row["_part"], before))
        before += row["count"]
    starts = spark.createDataFrame(offsets, "_part long, _before long")
    place = F.col("_before") + F.col("_place").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return written.withColumn("_part", part).join(F.broadcast(starts), "_part").withColumn("rank", place).drop("_part", "_place", "_before")


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    least_words: int = 20,
    longest_run: int = 1,
    buckets: int = BUCKETS,
    seed: int = 2024,
    id_col: str = "doc_id",
    text_col: str = "text",
    target_col: str = "text",
) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` for every document.

    ``percent`` of the documents with at least ``least_words`` words are drawn;
    ``rank`` numbers them from the highest score on and is null for all others.
    """
    corpus_counts = feature_counts(docs, text_col, longest_run, buckets)
    gain = gains(corpus_counts, feature_counts(target, target_col, longest_run, buckets))
    scored = score_documents(docs, gain, id_col, text_col, longest_run, seed)
    scored = stored(scored.withColumn("_row", F.monotonically_increasing_id()), "scored")
    result = ["doc_id", "n_features", "weight", "score"]
    undrawn = F.lit(None).cast("long").alias("rank")
    long_enough = scored.where(F.col("n_words") >= least_words)
    wanted = percent * long_enough.count() // 100
    if not wanted:
        return scored.select(*result, undrawn)
    lowest, above = cutoff(long_enough, F.col("score"), wanted)
    tie = F.coalesce(F.bitwise_not("doc_id"), F.lit(-(1 << 63)))  # smaller ids first, none last
    last, _ = cutoff(long_enough.where(F.col("score") == lowest), tie, wanted - above)
    reached = (F.col("n_words") >= least_words) & ((F.col("score") > lowest) | ((F.col("score") == lowest) & (tie >= last)))
    # Repeated rows tie in full, so the last of them may lie beyond the wanted number.
    ranked = numbered(scored.where(reached), [F.desc("score"), tie.desc(), F.col("_row").asc()])
    drawn = ranked.select(*result, F.when(F.col("rank") <= wanted, F.col("rank")).alias("rank"))
    return drawn.unionByName(scored.where(~reached).select(*result, undrawn))
