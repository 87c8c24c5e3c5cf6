"""Remove passages that earlier documents already have, wherever they start and end.

Words are compared without regard to case, white space and the sentence marks at
their end.  Of every ``w`` neighbouring windows of ``k`` words, the one with the
smallest hash is an anchor, with ``k + w - 1 = min_words``: two texts that share
``min_words`` words in a row therefore share an anchor, whatever surrounds them.
Anchors are counted over the whole corpus and the earliest occurrence, by
document id and place, is kept.  Later occurrences that follow one another cover
the text without gaps and are joined into one run, which is then extended word by
word in both directions as long as it equals the kept document.  That takes fewer
than ``w`` words on either side, as there would be another shared anchor otherwise.
Runs of at least ``min_words`` words are removed: shorter ones are common phrases
that clean documents share by chance.  Spans keep the character offsets of the
original text.

Counts are combined before they are shuffled, and the anchors are joined to the
repeated ones only, so a line found in a third of all documents is one row on
one side of a join whose other side can be split.

Defined results: null and empty texts have no words; documents with a null id
take no part and stay as they are; rows that repeat an id and its text are the
same occurrence; an empty table has no spans.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tidewater.session import stored

MIN_WORDS = 25
TEXT_BLOCK = 1 << 20  # characters hashed at a time
BASE = np.uint64(0x9E3779B97F4A7C15)
WEIGHTS = np.cumprod(np.full(1024, BASE))
PLANE = 1 << 16  # no character beyond it changes its length or is white space
FOLDED = np.array([len(chr(c).casefold()) for c in range(PLANE)], np.uint8)
BLANK = np.array([chr(c).isspace() for c in range(PLANE)])
MARK = np.isin(np.arange(PLANE), [ord(c) for c in ".!?"])


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(32))) * BASE
    return hashes ^ (hashes >> np.uint64(29))


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")


def _block_words(text: str) -> tuple[np.ndarray, np.ndarray]:
    codes = _codes(text.casefold())
    plane = np.minimum(codes, PLANE - 1)
    blank = BLANK[plane]
    edge = np.flatnonzero(np.diff(np.r_[True, blank, True]))
    start, end = edge[::2], edge[1::2]
    if not len(start):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    place = np.arange(len(codes))
    # Where each word ends without its marks; words of nothing but marks go.
    bare = np.maximum.accumulate(np.where(MARK[plane] | blank, 0, place + 1))[end - 1]
    some = bare > start
    start, end, bare = start[some], end[some], bare[some]
    if not len(start):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    size = bare - start
    inside = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    values = codes[np.repeat(start, size) + inside].astype(np.uint64) * WEIGHTS[inside % len(WEIGHTS)]
    hashes = _mixed(np.add.reduceat(values, np.cumsum(size) - size))
    if len(codes) != len(text):  # some letters fold to several
        source = np.repeat(np.arange(len(text)), FOLDED[np.minimum(_codes(text), PLANE - 1)])
        end = source[end - 1] + 1
    return hashes, end


def words_of(text: str) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word, and the offset in ``text`` at which it ends, marks included."""
    hashes, ends, at = [], [], 0
    while at < len(text):
        to = at + TEXT_BLOCK
        while to < len(text) and not text[to].isspace():
            to += 1
        found, end = _block_words(text[at:to])
        hashes.append(found)
        ends.append(end + at)
        at = to
    return (np.concatenate(hashes), np.concatenate(ends)) if hashes else (np.zeros(0, np.uint64), np.zeros(0, np.int64))


def window_sizes(min_words: int) -> tuple[int, int]:
    """Words ``k`` of a window, and ``w`` neighbouring windows that have an anchor; ``w <= k`` leaves no gaps."""
    k = min_words // 2 + 1
    return k, min_words - k + 1


def anchors_of(hashes: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and digest of each anchor, in order."""
    k, w = window_sizes(min_words)
    n = len(hashes) - k + 1
    if n < w:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    windows = np.zeros(n, np.uint64)
    for j in range(k):
        windows = windows * BASE + hashes[j : j + n]
    windows = _mixed(windows)
    last_least = w - 1 - np.lib.stride_tricks.sliding_window_view(windows, w)[:, ::-1].argmin(axis=1)
    at = np.unique(np.arange(n - w + 1) + last_least)
    return at, windows[at].view(np.int64)


def text_anchors(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """``(doc_id, anchor, at, digest)``: the anchors of every document, numbered, with the place of their first word."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1024):
                some = batch.slice(at, 1024)
                rows = []
                for doc, text in zip(some.column(0).to_pylist(), some.column(1).to_pylist()):
                    first, digest = anchors_of(words_of(text)[0], min_words)
                    rows.append((np.full(len(first), doc, np.int64), np.arange(len(first), dtype=np.int32), first.astype(np.int32), digest))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*rows)], ["doc_id", "anchor", "at", "digest"])

    source = docs.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull())
    return source.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(cut, "doc_id long, anchor int, at int, digest long")


def surroundings(docs: DataFrame, places: DataFrame, id_col: str, text_col: str, min_words: int) -> DataFrame:
    """``(doc_id, at, left, near, bounds)``: the words next to each anchor in ``places``, the nearest first.

    ``bounds`` has the character offset that a passage reaches with none, one, two ... of them.
    """
    k, w = window_sizes(min_words)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("doc_id", pa.int64()), ("at", pa.int32()), ("left", pa.bool_()), ("near", pa.list_(pa.int64())), ("bounds", pa.list_(pa.int32()))])
        for batch in batches:
            for row in range(len(batch)):
                doc, text, wanted = (batch.column(c)[row].as_py() for c in range(3))
                hashes, ends = words_of(text)
                hashes, ends = hashes.view(np.int64), np.r_[0, ends]
                rows = []
                for place in wanted:
                    at, left = place["at"], place["left"]
                    if left:
                        low = max(0, at - w + 1)
                        near, bounds = hashes[low:at][::-1], ends[low : at + 1][::-1]
                    else:
                        near, bounds = hashes[at + k : at + k + w - 1], ends[at + k : at + k + w]
                    rows.append((doc, at, left, near, bounds))
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    wanted = places.groupBy(F.col("doc_id").alias("_of")).agg(F.collect_set(F.struct("at", "left")).alias("_places"))
    texts = docs.where(F.col(text_col).isNotNull()).select(F.col(id_col).cast("long").alias("_id"), F.col(text_col).alias("_text"))
    found = texts.join(wanted, F.col("_id") == F.col("_of")).select("_id", "_text", "_places")
    return found.mapInArrow(read, "doc_id long, at int, left boolean, near array<long>, bounds array<int>").dropDuplicates(["doc_id", "at", "left"])


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """``(doc_id, start, end, words, kept_doc_id)`` for every repeated passage to remove.

    ``start`` and ``end`` are character offsets in the original text;
    ``kept_doc_id`` is a document that keeps the passage's first words.  Passages
    from different documents may share a few words where they meet.
    """
    anchors = stored(text_anchors(docs, id_col, text_col, min_words), "anchors")
    place = F.struct("doc_id", "at")
    # Stored, so that both sides of the join are dealt out anew and a frequent digest can be split.
    repeated = stored(
        anchors.groupBy("digest").agg(F.min(place).alias("kept"), F.max(place).alias("last")).where("kept != last").select("digest", "kept"),
        "repeated-anchors",
    )
    later = anchors.join(repeated, "digest").where(place != F.col("kept")).drop("digest")
    in_order = Window.partitionBy("doc_id").orderBy("anchor")
    once = later.repartition("doc_id").dropDuplicates(["doc_id", "anchor"])
    runs = once.withColumn("run", F.col("anchor") - F.row_number().over(in_order)).groupBy("doc_id", "run")
    ends = runs.agg(F.min(F.struct("at", "kept")).alias("first"), F.max(F.struct("at", "kept")).alias("last"))
    sides = F.array(*[F.struct(F.lit(side == "first").alias("left"), f"{side}.at", f"{side}.kept") for side in ("first", "last")])
    edges = stored(ends.select("doc_id", "run", F.explode(sides).alias("edge")).select("doc_id", "run", "edge.left", "edge.at", F.col("edge.kept.doc_id").alias("kept_doc_id"), F.col("edge.kept.at").alias("kept_at")), "passage-edges")
    places = edges.select("doc_id", "at", "left").union(edges.select("kept_doc_id", "kept_at", "left")).distinct()
    around = stored(surroundings(docs, places, id_col, text_col, min_words), "passage-surroundings")
    kept = around.select(F.col("doc_id").alias("kept_doc_id"), F.col("at").alias("kept_at"), "left", F.col("near").alias("kept_near"))
    both = edges.join(kept, ["kept_doc_id", "kept_at", "left"]).join(around, ["doc_id", "at", "left"])
    # Words that equal the kept document's, up to the first that doesn't.
    differs = F.array_position(F.zip_with("near", "kept_near", lambda a, b: F.coalesce(a != b, F.lit(True))), True).cast("int")
    more = F.when(differs > 0, differs - 1).otherwise(F.size("near"))
    reached = both.withColumn("more", more).select(
        "doc_id",
        "run",
        "left",
        "kept_doc_id",
        F.element_at("bounds", F.col("more") + 1).alias("bound"),
        F.when(F.col("left"), F.col("at") - F.col("more")).otherwise(F.col("at") + window_sizes(min_words)[0] + F.col("more")).alias("word"),
    )
    return (
        reached.groupBy("doc_id", "run")
        .agg(
            F.min("bound").alias("start"),
            F.max("bound").alias("end"),
            (F.max("word") - F.min("word")).alias("words"),
            F.max_by("kept_doc_id", "left").alias("kept_doc_id"),
        )
        .where(F.col("words") >= min_words)
        .drop("run")
    )


@F.pandas_udf(StringType())
def without(texts: pd.Series, spans: pd.Series) -> pd.Series:
    """Each text without its ``(start, end)`` spans."""

    def cut(text: str | None, gone: list | None) -> str | None:
        if text is None or gone is None:
            return text
        out, at = [], 0
        for span in sorted(gone, key=lambda s: s["start"]):
            out.append(text[at : span["start"]])
            at = max(at, span["end"])
        return "".join([*out, text[at:]])

    return pd.Series([cut(t, g) for t, g in zip(texts, spans)], dtype=object)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with repeated passages cut from the text, all other columns unchanged.

    Documents of which nothing but white space is left go.
    """
    gone = (
        repeated_spans(docs, id_col, text_col, min_words)
        .groupBy(F.col("doc_id").alias("_of"))
        .agg(F.collect_list(F.struct("start", "end")).alias("_gone"))
    )
    joined = docs.join(gone, docs[id_col] == gone["_of"], "left")
    left = joined.withColumn(text_col, F.when(F.col("_gone").isNull(), F.col(text_col)).otherwise(without(text_col, "_gone")))
    return left.where(F.col("_gone").isNull() | F.col(text_col).rlike(r"\S")).drop("_of", "_gone")
