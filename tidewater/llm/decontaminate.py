"""Find benchmark items inside documents, edits included, by the q-gram lemma.

If a passage is within ``e`` edits of an item of ``m`` characters, the two share at
least ``m - q + 1 - q * e`` character q-grams, and all of them lie on diagonals no
further apart than ``e``.  Each document's q-grams are looked up in the items'
q-grams; hits are counted per item and diagonal band.  Bands overlap by half, so
one of them holds all hits of a passage.  Bands that reach the bound are aligned
with the item inside the band, and the passage is reported when the alignment
stays within the item's edit budget.

Text is compared in lower case with white space runs as one blank; offsets refer
to the original text.  The items are a stated query set: they are compared with
all documents, in blocks whose index has a fixed size limit, one pass per block.

Items shorter than ``SHORT_ITEM`` characters count only as whole words, so that
"art of war" isn't found in "smart of war".

Defined results: items shorter than ``Q`` characters have no q-gram, are a word or
two and say nothing about a document: they are left out, as are null texts on either side; repeated rows report
repeated matches; rows with a null id are reported with the null; an empty table
gives no matches.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Q = 10
MAX_ERROR = 0.08  # edits per character of an item
SHORT_ITEM = 40
BLOCK_CHARS = 2_000_000  # characters of items indexed for one pass
TEXT_BLOCK = 1 << 20  # characters of a document searched at a time
BASE = 0x9E3779B97F4A7C15
FILTER_BITS = 20


def normalised(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case code points with single blanks, and the offset of each in ``text``."""
    low = text.lower()
    if len(low) != len(text):  # a few capitals become two characters
        low = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
    codes = np.frombuffer(low.encode("utf-32-le", "surrogatepass"), "<u4")
    blank = (codes <= 32) | (codes == 0xA0)
    again = blank[1:] & blank[:-1]
    one = np.where(blank, np.uint32(32), codes)
    if not again.any():
        return one, np.arange(len(one))
    at = np.flatnonzero(~np.r_[False, again])
    return one[at], at


def grams(codes: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the ``Q`` characters from each position on."""
    if len(codes) < Q:
        return np.zeros(0, np.uint64)
    # Hashes of runs of 1, 2, 4, ... characters; those that add up to Q are joined.
    run, width, out, done = codes.astype(np.uint64), 1, None, 0
    while done < Q:
        if Q & width:
            n = len(codes) - done - width + 1
            out = run[:n] if out is None else out[:n] * np.uint64(pow(BASE, width, 2**64)) + run[done : done + n]
            done += width
        if done < Q:
            run = run[:-width] * np.uint64(pow(BASE, width, 2**64)) + run[width:]
            width *= 2
    return out * np.uint64(BASE)


def edit_budget(length: int) -> int:
    """Edits allowed for an item; small enough for the bound to stay above zero."""
    return min(int(length * MAX_ERROR), (length - Q) // Q)


def alignment(item: np.ndarray, text: np.ndarray, shift: int, width: int, budget: int) -> tuple[int, int, int] | None:
    """Fewest edits between the item and a part of ``text``, with the part's start and end.

    Only diagonals ``shift`` to ``shift + width`` are visited; None if ``budget``
    edits aren't enough.
    """
    far = 1 << 20
    low, high = max(0, shift), min(len(text), shift + width + len(item))
    if high - low >= len(item):  # without edits the item lies on one diagonal
        same = (np.lib.stride_tricks.sliding_window_view(text[low:high], len(item)) == item).all(axis=1)
        if same.any():
            start = low + int(same.argmax())
            return 0, start, start + len(item)
    band = np.arange(width + 1)
    place = shift + band  # text position that the item's next character would meet
    cost = np.where((place >= 0) & (place <= len(text)), 0, far)
    start = place.copy()
    for k, char in enumerate(item):
        place = shift + k + band
        inside = (place >= 0) & (place < len(text))
        differs = np.ones(width + 1, bool)
        differs[inside] = text[place[inside]] != char
        across = np.where(inside, cost + differs, far)
        down = np.full(width + 1, far)  # the item has a character that the text lacks
        down[:-1] = cost[1:] + 1
        best = np.minimum(down, across)
        if best.min() > budget:
            return None
        begun = start.copy()
        np.copyto(begun[:-1], start[1:], where=(down < across)[:-1])
        # The text may have characters that the item lacks: the cheapest way from the left.
        lead = best - band
        low = np.minimum.accumulate(lead)
        source = np.maximum.accumulate(np.where(lead == low, band, 0))
        cost, start = low + band, begun[source]
    cost = np.where(shift + len(item) + band <= len(text), cost, far)
    end = int(np.argmin(cost))
    return (int(cost[end]), int(start[end]), shift + len(item) + end) if cost[end] <= budget else None


def whole_words(text: np.ndarray, start: int, end: int) -> bool:
    """Whether no word goes on beyond either end of a passage."""
    edges = [(start - 1, start)] * (start > 0) + [(end - 1, end)] * (end < len(text))
    return not any(chr(text[a]).isalnum() and chr(text[b]).isalnum() for a, b in edges)


class Items:
    """The q-gram index of one block of benchmark items."""

    def __init__(self, items: list[tuple[int, np.ndarray]]) -> None:
        self.names = [name for name, _ in items]
        self.codes = [codes for _, codes in items]
        lengths = np.array([len(c) for c in self.codes])
        self.budget = np.array([edit_budget(n) for n in lengths])
        self.bound = lengths - Q + 1 - Q * self.budget
        self.overlap = int((lengths + 2 * self.budget).max()) + 2
        hashes = [grams(c) for c in self.codes]
        all_hashes = np.concatenate(hashes)
        order = np.argsort(all_hashes, kind="stable")
        self.hashes = all_hashes[order]
        self.item = np.repeat(np.arange(len(items)), [len(h) for h in hashes])[order]
        self.offset = np.concatenate([np.arange(len(h)) for h in hashes])[order]
        self.distinct, self.first, self.copies = np.unique(self.hashes, return_index=True, return_counts=True)
        self.known = np.zeros(1 << FILTER_BITS, bool)
        self.known[self.hashes >> np.uint64(64 - FILTER_BITS)] = True

    def _bands(self, codes: np.ndarray) -> list[tuple[int, int]]:
        """``(item, band)`` that reach the item's bound of shared q-grams."""
        hashes = grams(codes)
        at = np.flatnonzero(self.known[hashes >> np.uint64(64 - FILTER_BITS)])
        low = np.searchsorted(self.distinct, hashes[at])
        low[low == len(self.distinct)] = 0
        same = self.distinct[low] == hashes[at]
        at, low = at[same], low[same]
        low, count = self.first[low], self.copies[low]
        if not len(at):
            return []
        entry = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        item = self.item[entry]
        diagonal = np.repeat(at, count) - self.offset[entry] + self.overlap
        band = diagonal // (self.budget[item] + 1)
        span = len(codes) + 2 * self.overlap
        keys, shared = np.unique(np.concatenate([item * span + band, item * span + band - 1]), return_counts=True)
        keys = keys[shared >= self.bound[keys // span]]
        return [(int(k // span), int(k % span)) for k in keys]

    def search(self, codes: np.ndarray) -> set[tuple[int, int, int, int]]:
        """``(item, start, end, edits)`` of the passages found, in places of ``codes``."""
        best: dict[int, list[tuple[int, int, int]]] = {}
        for at in range(0, max(1, len(codes) - self.overlap), TEXT_BLOCK):
            text = codes[at : at + TEXT_BLOCK + self.overlap]
            for item, band in self._bands(text):
                width = int(self.budget[item]) + 1
                passage = alignment(self.codes[item], text, band * width - self.overlap, 2 * width, int(self.budget[item]))
                if passage and (len(self.codes[item]) >= SHORT_ITEM or whole_words(text, *passage[1:])):
                    edits, start, end = passage
                    best.setdefault(item, []).append((edits, start + at, end + at))
        found = set()
        for item, passages in best.items():
            taken: list[tuple[int, int]] = []
            for edits, start, end in sorted(passages):  # neighbouring bands find the same passage
                if all(end <= a or start >= b for a, b in taken):
                    taken.append((start, end))
                    found.add((item, start, end, edits))
        return found


def item_blocks(benchmark: DataFrame, id_col: str, text_col: str, limit: int = BLOCK_CHARS) -> Iterator[Items]:
    """The benchmark read in order, as indexes of at most about ``limit`` characters."""
    block, size = [], 0
    for name, text in benchmark.where(F.length(text_col) >= Q).select(id_col, text_col).toLocalIterator():
        codes = normalised(text.strip())[0]
        if len(codes) < Q:
            continue
        if block and size + len(codes) > limit:
            yield Items(block)
            block, size = [], 0
        block.append((name, codes))
        size += len(codes)
    if block:
        yield Items(block)


def benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """``(doc_id, item_id, start, end, edits)`` for every benchmark item found in a document."""
    schema = "doc_id long, item_id long, start long, end long, edits long"
    source = docs.where(F.col(text_col).isNotNull()).select(F.col(id_col).cast("long"), F.col(text_col))

    def matches(items: Items) -> DataFrame:
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = []
                for at in range(0, len(batch), 256):
                    some = batch.slice(at, 256)
                    for doc, text in zip(some.column(0).to_pylist(), some.column(1).to_pylist()):
                        codes, offsets = normalised(text)
                        for item, start, end, edits in sorted(items.search(codes)):
                            rows.append((doc, items.names[item], int(offsets[start]), int(offsets[end - 1]) + 1, edits))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], ["doc_id", "item_id", "start", "end", "edits"])

        return source.mapInArrow(search, schema)

    found = [matches(items) for items in item_blocks(benchmark, item_col, item_text_col)]
    return reduce(DataFrame.unionByName, found) if found else docs.sparkSession.createDataFrame([], schema)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; columns unchanged."""

    def holds(items: Items) -> Column:
        @F.pandas_udf("boolean")
        def search(texts: pd.Series) -> pd.Series:
            return pd.Series([t is not None and bool(items.search(normalised(t)[0])) for t in texts], dtype=bool)

        return search(F.col(text_col))

    # Each row is decided by its own text, so rows without an id go as well.
    for items in item_blocks(benchmark, item_col, item_text_col):
        docs = docs.where(~holds(items))
    return docs
