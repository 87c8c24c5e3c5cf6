"""Group spelling variants: rare words one edit away from a much more frequent one.

A word's letters fall into ``GROUPS`` groups, and the number of letters in each
group is its frequency vector.  One inserted, deleted or replaced letter changes a
vector by at most one surplus and one deficit.  A trie over the vectors has one level
per group; a depth-first search goes down it with that budget of one each, and only
the words in the leaves it reaches are compared letter by letter.

The trie is cut into subtrees that are searched as separate tasks.  A subtree is
named by the first counts of its vectors; each word goes to its own subtree and asks
in all those within the budget.  The more words there are, the more counts name a
subtree.  One that still holds many words is cut into blocks of words to search
in and blocks of words that ask, and every pair of blocks is searched, so that a
task's memory is bounded and no pair of words is missed.

Words are counted over all documents before the search, so a frequent word costs no
more than a rare one.

Defined results: null texts and texts without letters have no words; repeated
documents count as often as they occur; without any words the result is empty.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import stored

GROUPS = 12
BITS = 5  # of one count in a vector
MOST = (1 << BITS) - 2  # larger counts are taken as this one, so that a surplus still fits
SHIFTS = BITS * np.arange(GROUPS - 1, -1, -1)
WIDTH = 32  # letters of a word that are compared as an array; longer words are compared as text
LEAF = 6  # a node with so few words isn't divided further
PAIRS = 50_000  # leaves whose words are compared at a time
BLOCK = 50_000  # words of one subtree that a task holds or that ask in it at a time
COUNTED = 200_000  # distinct words a task counts before it hands them on
RATIO = 5  # a form is at least so many times as frequent as its variant

# Latin letters up to U+00FF in UTF-8; only A to Z are lower-cased.
RUN = re.compile(rb"(?:[a-z]|\xc3[\x80-\xbf])+")


def count_words(docs: DataFrame, text_col: str = "text", least_letters: int = 6, least_count: int = 5) -> DataFrame:
    """``(word, n)`` for the words of all texts with enough letters and occurrences."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()

        def counted() -> pa.RecordBatch:
            words = [(word.decode(), n) for word, n in found.items()]
            words = [pair for pair in words if len(pair[0]) >= least_letters]
            found.clear()
            return pa.RecordBatch.from_arrays([pa.array([w for w, _ in words], pa.string()), pa.array([n for _, n in words], pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                if text.is_valid:
                    found.update(RUN.findall(text.as_py().encode().lower()))
                if len(found) >= COUNTED:
                    yield counted()
        yield counted()

    texts = docs.select(F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def fixed(words: list[bytes]) -> np.ndarray:
    """Words as rows of ``WIDTH`` letters; longer ones are cut, shorter ones end in zeros."""
    return np.array(words, f"S{WIDTH}").view(np.uint8).reshape(-1, WIDTH)


def one_edit(a: str, b: str) -> bool:
    """Whether exactly one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    short, long = sorted((a, b), key=len)
    at = next((k for k, (x, y) in enumerate(zip(short, long)) if x != y), len(short))
    rest = long[at + 1 :]
    return a != b and (short[at:] == rest or short[at + 1 :] == rest)


class Words:
    """Words with their letters from both ends, lengths and frequency vectors."""

    def __init__(self, words: pa.Array, counts: pa.Array) -> None:
        self.words, self.n = words.to_pylist(), counts.to_numpy()
        letters = [word.encode("latin-1") for word in self.words]
        self.length = np.fromiter(map(len, letters), np.int64, len(letters))
        self.left, self.right = fixed(letters), fixed([word[: -WIDTH - 1 : -1] for word in letters])
        group = np.where(self.left > 0, self.left % GROUPS, GROUPS)
        self.counts = np.stack([(group == k).sum(1) for k in range(GROUPS)], 1)
        for k in np.flatnonzero(self.length > WIDTH):
            self.counts[k] = np.bincount(np.frombuffer(letters[k], np.uint8) % GROUPS, minlength=GROUPS)
        self.counts = np.minimum(self.counts, MOST)  # near words stay near; the letters decide in the end
        self.vector = (self.counts << SHIFTS).sum(1)


class Trie(Words):
    """Words in the order of their frequency vectors, where every node of a trie is a range."""

    def __init__(self, words: pa.Array, counts: pa.Array) -> None:
        super().__init__(words, counts)
        self.order = np.argsort(self.vector, kind="stable")
        self.keys = self.vector[self.order]

    def _leaves(self, asking: Words, rows: np.ndarray, node: np.ndarray, level: int, used: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Leaves within the budget as ``(asking row, first, end)``, for all rows that go the same way down.

        ``used`` is 0 on the word's own path, 1 after a surplus and 2 after a
        surplus and a deficit.  Where the deficit comes first, the other word of the
        pair finds it.
        """
        low = np.searchsorted(self.keys, node)
        high = np.searchsorted(self.keys, node + (1 << BITS * (GROUPS - level)))
        leaf = (high - low <= LEAF) | (level == GROUPS)
        here = leaf & (high > low)
        yield rows[here], low[here], high[here]
        rows, node = rows[~leaf], node[~leaf]
        if len(rows):
            own, shift = asking.counts[rows, level], SHIFTS[level]
            yield from self._leaves(asking, rows, node + (own << shift), level + 1, used)
            if used == 0:
                yield from self._leaves(asking, rows, node + (own + 1 << shift), level + 1, 1)
            elif used == 1:
                less = own > 0
                yield from self._leaves(asking, rows[less], node[less] + (own[less] - 1 << shift), level + 1, 2)

    def near(self, asking: Words) -> tuple[np.ndarray, np.ndarray]:
        """Pairs ``(asking row, own row)`` of words one edit apart; a pair found from both sides is returned once."""
        one, two = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        start = np.zeros(len(asking.words), np.int64)
        for rows, low, high in self._leaves(asking, np.arange(len(start)), start, 0, 0):
            size = high - low
            for at in range(0, len(rows), PAIRS):
                some = slice(at, at + PAIRS)
                ask = np.repeat(rows[some], size[some])
                own = self.order[np.repeat(high[some] - np.cumsum(size[some]), size[some]) + np.arange(len(ask))]
                hit = self._one_edit(asking, ask, own)
                one.append(ask[hit])
                two.append(own[hit])
        return np.concatenate(one), np.concatenate(two)

    def _one_edit(self, asking: Words, ask: np.ndarray, own: np.ndarray) -> np.ndarray:
        """Which pairs are one edit apart: all but one letter lie in what both words begin and end with."""
        longer = np.maximum(asking.length[ask], self.length[own])
        close = np.flatnonzero(np.abs(asking.length[ask] - self.length[own]) <= 1)
        ask, own, longer = ask[close], own[close], longer[close]
        same = np.zeros(len(close), np.int64)
        for a, b in ((asking.left, self.left), (asking.right, self.right)):
            differs = a[ask] != b[own]
            same += np.where(differs.any(1), differs.argmax(1), WIDTH)
        hit = (same >= longer - 1) & (same < 2 * WIDTH)
        for k in np.flatnonzero(longer > WIDTH):
            hit[k] = one_edit(asking.words[ask[k]], self.words[own[k]])
        # Words in one leaf meet from both sides; the one with the smaller vector keeps the pair.
        here, there = asking.vector[ask], self.vector[own]
        hit &= here <= there
        for k in np.flatnonzero(hit & (here == there)):
            hit[k] = asking.words[ask[k]] < self.words[own[k]]
        return close[hit]


def subtrees(words: Words, levels: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(rows, subtree)``: where each word has to ask, its own subtree first."""
    rows = np.arange(len(words.words))
    own = words.vector >> SHIFTS[levels - 1] << SHIFTS[levels - 1]
    yield rows, own
    for more in range(levels):
        wide = own + (1 << SHIFTS[more])
        yield rows, wide
        for less in range(more + 1, levels):
            has = words.counts[:, less] > 0
            yield rows[has], wide[has] - (1 << SHIFTS[less])


def links(words: DataFrame, block: int = BLOCK) -> DataFrame:
    """``(word, near, near_n)`` for all pairs of words one edit apart, in both directions."""
    levels = min(GROUPS, 1 + math.ceil(math.log(words.count() / block + 1, 3)))  # a count has about three frequent values

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 5000):
                some = batch.slice(at, 5000)
                for k, (rows, subtree) in enumerate(subtrees(Words(*some.columns), levels)):
                    for asks in (False, True) if k == 0 else (True,):
                        columns = [pa.array(subtree), pa.array(np.full(len(rows), asks)), *(c.take(pa.array(rows)) for c in some.columns)]
                        yield pa.RecordBatch.from_arrays(columns, ["subtree", "asks", "word", "n"])

    routed = words.select("word", "n").mapInArrow(route, "subtree long, asks boolean, word string, n long")
    sizes = routed.groupBy("subtree").agg(
        F.ceil(F.count_if(~F.col("asks")) / block).cast("int").alias("blocks"), F.ceil(F.count_if("asks") / block).cast("int").alias("rounds")
    )
    both = [F.col("rounds"), F.col("blocks")]
    own, other = (F.when(F.col("asks"), a).otherwise(b) for a, b in (both, both[::-1]))
    dealt = (
        routed.join(sizes.where("blocks > 0"), "subtree")
        .withColumn("own", F.pmod(F.xxhash64("word"), own).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), other - 1)))
        .withColumn("round", F.when(F.col("asks"), F.col("own")).otherwise(F.col("other")))
        .withColumn("block", F.when(F.col("asks"), F.col("other")).otherwise(F.col("own")))
        .select(F.xxhash64("subtree", "block", "round").alias("cell"), "asks", "word", "n")
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, held, trie = None, [], None
        for batch in batches:
            cells, asks = (batch.column(k).to_numpy(zero_copy_only=False) for k in (0, 1))
            edges = np.flatnonzero(np.r_[True, (cells[1:] != cells[:-1]) | (asks[1:] != asks[:-1]), True][: len(cells) + 1])
            for first, end in zip(edges, edges[1:]):
                part = pa.Table.from_batches([batch.slice(first, end - first)])
                if cells[first] != cell:
                    cell, held, trie = cells[first], [], None
                if not asks[first]:
                    held.append(part)
                    continue
                if trie is None:
                    index = pa.concat_tables(held).combine_chunks()
                    trie = Trie(index["word"], index["n"])
                asking = Words(part["word"], part["n"])
                one, two = trie.near(asking)
                here, there = [asking.words[k] for k in one], [trie.words[k] for k in two]
                counts = np.concatenate([trie.n[two], asking.n[one]])
                yield pa.RecordBatch.from_arrays([pa.array(here + there, pa.string()), pa.array(there + here, pa.string()), pa.array(counts)], ["word", "near", "near_n"])

    return dealt.repartition("cell").sortWithinPartitions("cell", "asks").mapInArrow(search, "word string, near string, near_n long")


def follow(forms: DataFrame) -> DataFrame:
    """``(word, root)`` for ``(word, form)`` links without circles; each round doubles the length of the steps."""
    reached = forms.select("word", F.col("form").alias("root"))
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        reached = stored(reached.join(onward, "root", "left").select("word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("moved")), "roots")
        if reached.where("moved").isEmpty():
            return reached.select("word", "root")
        reached = reached.select("word", "root")


def spelling_variants(words: DataFrame, ratio: int = RATIO) -> DataFrame:
    """``word, n, n_near, form, form_n, root`` for every row of ``(word, n)``.

    A word's form is its most frequent near word, if that is at least ``ratio``
    times as frequent; its root is where the forms lead in the end, or the word
    itself.
    """
    words = stored(words, "words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))  # of equally frequent ones the first in code-point order
    near = words.join(links(words).groupBy("word").agg(F.count("near").alias("n_near"), best.alias("best")), "word", "left")
    has_form = -F.col("best.less") >= ratio * F.col("n")
    near = near.select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(has_form, F.col("best.near")).alias("form"),
        F.when(has_form, -F.col("best.less")).alias("form_n"),
    )
    near = stored(near, "near-words")
    roots = follow(near.where("form IS NOT NULL"))
    return near.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
