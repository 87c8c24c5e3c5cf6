"""Near-duplicate groups by SimHash with pigeonring candidate filtering.

A document's fingerprint has 64 bits; a bit is set when it is set in more than
half of the hashes of the document's word shingles.  Two fingerprints are linked
when they differ in at most ``max_distance`` bits, and a group is everything
reachable over links.

Cut the 64 bits into ``max_distance + 1`` segments laid on a ring.  If two
fingerprints are linked, there is a segment to start from where, for every chain
of consecutive segments, the differences add up to no more than the chain's
proportional share of the budget: none in the first segment, at most one in the
first two, two in the first three, and so on.  So one half of the second segment
is equal as well, and the first segment plus that half is an exact join key.
Candidates that share a key must then pass the chain budgets one after the other
before their full distance is taken.

Equal fingerprints are merged before the search, so a group of exact copies
costs one row however large it is.  Keys shared by many fingerprints are cut
into blocks, and every pair of blocks is one unit of work: no task holds more
than two blocks and no pair is skipped.  Inside a block pair only the links that
hold a group together are returned, not all of its pairs.

Defined results: null and blank texts have fingerprint zero and are linked like
any other; every input row returns one row, so repeated rows repeat; a row with
a null id gets its group's component but never names one (null if no member has
an id); an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators.graph import component_stars
from tidewater.session import stored

BITS = 64
HASH_SEED = 42
SHINGLE_BLOCK = 1 << 16  # shingles hashed at a time, to bound memory on long texts
BLOCK = 4096  # fingerprints of one key compared as one block
SMALL_RUN = 32  # groups up to this size return each of their few links


def fingerprint_of(text: str | None, shingle: int = 3) -> int:
    """The unsigned 64-bit fingerprint of one text."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # bytes: only A-Z and ASCII white space
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    ones = np.zeros(BITS, np.int64)
    for lo in range(0, n, SHINGLE_BLOCK):
        hashes = np.array(
            [xxhash.xxh64_intdigest(b" ".join(words[i : i + shingle]), HASH_SEED) for i in range(lo, min(n, lo + SHINGLE_BLOCK))],
            "<u8",
        )
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, BITS)
        for part in range(0, len(bits), 255):  # sums of up to 255 bits fit a byte
            ones += bits[part : part + 255].sum(axis=0, dtype=np.uint8)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """The fingerprint of a text column as a signed 64-bit integer."""

    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint_of(t, shingle) for t in texts], np.uint64).view(np.int64))

    return prints(text)


class Ring:
    """Masks of the segments, their chains and the join keys for one distance budget."""

    def __init__(self, max_distance: int) -> None:
        if not 1 <= max_distance <= 15:
            raise ValueError("max_distance must lie between 1 and 15")
        self.budget = max_distance
        self.segments = max_distance + 1
        edges = np.linspace(0, BITS, self.segments + 1).astype(int)
        spans = [(int(a), int(b)) for a, b in zip(edges, edges[1:])]
        self.chains: list[list[int]] = []  # by start: masks of the first two, three, ... segments
        self.keys: list[int] = []  # two per start: the first segment with one half of the second
        for start in range(self.segments):
            ring = spans[start:] + spans[:start]
            masks, total = [], 0
            for a, b in ring:
                total |= self._mask(a, b)
                masks.append(total)
            self.chains.append(masks[1:])
            a, b = ring[1]
            middle = (a + b) // 2
            self.keys += [masks[0] | self._mask(a, middle), masks[0] | self._mask(middle, b)]

    @staticmethod
    def _mask(low: int, high: int) -> int:
        return (1 << high) - (1 << low)

    def linked(self, key: np.ndarray | int, difference: np.ndarray) -> np.ndarray:
        """Positions of the differences that pass every chain budget; ``key`` may be one number or one per row."""
        left = np.arange(len(difference))
        chains = np.array(self.chains, np.uint64)
        for length in range(self.segments - 1):
            masks = chains[key // 2, length] if np.isscalar(key) else chains[key[left] // 2, length]
            left = left[np.bitwise_count(difference[left] & masks) <= length + 1]
        return left


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _links(keys: np.ndarray, groups: np.ndarray, prints: np.ndarray, ids: np.ndarray, ring: Ring) -> tuple[list, list]:
    """Links inside each run of equal ``groups``; enough of them to connect what is connected."""
    starts = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]])
    sizes = np.diff(np.r_[starts, len(groups)])
    one, two = [], []
    small = np.repeat(sizes <= SMALL_RUN, sizes)
    for step in range(1, min(SMALL_RUN, int(sizes.max(initial=1)))):
        at = np.flatnonzero(small[:-step] & (groups[step:] == groups[:-step]))
        if not len(at):
            break
        hit = at[ring.linked(keys[at], prints[at] ^ prints[at + step])]
        one.append(ids[hit])
        two.append(ids[hit + step])
    for start, size in zip(starts[sizes > SMALL_RUN], sizes[sizes > SMALL_RUN]):
        rest, key = np.arange(start, start + size), int(keys[start])
        while len(rest):
            waiting, rest = [rest[0]], rest[1:]
            while waiting and len(rest):
                at = waiting.pop()
                hit = ring.linked(key, prints[rest] ^ prints[at])
                found = rest[hit]
                rest = np.delete(rest, hit)
                waiting.extend(found)
                one.append(np.full(len(found), ids[at]))
                two.append(ids[found])
    return one, two


def link_fingerprints(prints: DataFrame, max_distance: int = 3) -> DataFrame:
    """``(one, two)`` id pairs that connect all linked fingerprints.

    ``prints`` has a distinct ``fp`` and its ``id`` per row.
    """
    ring = Ring(max_distance)
    keyed = prints.select(
        "id",
        "fp",
        F.explode(
            F.array(*[F.struct(F.lit(k).alias("key"), F.col("fp").bitwiseAND(F.lit(_signed(m))).alias("bits")) for k, m in enumerate(ring.keys)])
        ).alias("k"),
    ).select("id", "fp", "k.key", "k.bits")
    shared = keyed.groupBy("key", "bits").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("fp"), F.col("blocks")).cast("int")
    others = F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(
        F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: other != F.col("own"))
    )
    work = (
        keyed.join(shared, ["key", "bits"])
        .withColumn("blocks", blocks)
        .withColumn("own", own)
        .select("key", "bits", "id", "fp", "own", F.explode(others).alias("other"))
        .select("key", "id", "fp", F.xxhash64("key", "bits", F.least("own", "other"), F.greatest("own", "other")).alias("part"))
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: pa.Table | None = None

        def answer(table: pa.Table) -> pa.RecordBatch:
            column = {c: table.column(c).to_numpy() for c in ("key", "part", "fp", "id")}
            one, two = _links(column["key"], column["part"], column["fp"].view(np.uint64), column["id"], ring)
            none = np.zeros(0, np.int64)
            return pa.RecordBatch.from_arrays([pa.array(np.concatenate([none, *x]), pa.int64()) for x in (one, two)], ["one", "two"])

        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if kept is None else pa.concat_tables([kept, table])
            part = table.column("part").to_numpy()
            last = int(np.searchsorted(part, part[-1])) if len(part) else 0  # the last run may go on
            kept = table.slice(last)
            if last:
                yield answer(table.slice(0, last))
        if kept is not None and len(kept):
            yield answer(kept)

    return work.repartition("part").sortWithinPartitions("part", "key", "fp").mapInArrow(compare, "one long, two long")


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, max_distance: int = 3
) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every document.

    ``fingerprint`` is 16 lowercase hex digits; ``component_id`` is the smallest
    id reachable over links.  Ids are integers.
    """
    prints = stored(docs.select(F.col(id_col).cast("long").alias("id"), fingerprint(F.col(text_col), shingle).alias("fp")), "fingerprints")
    distinct = prints.groupBy("fp").agg(F.min("id").alias("id"))
    links = link_fingerprints(distinct.where("id IS NOT NULL"), max_distance)
    groups = distinct.join(component_stars(links).withColumnRenamed("node", "id"), "id", "left").select(
        "fp", F.coalesce("component", "id").alias("component_id")
    )
    return prints.join(groups, "fp").select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options: int) -> DataFrame:
    """``docs`` with one row of every near-duplicate group, all columns unchanged.

    The row with the smallest id stays; rows without an id come last.  Rows are
    told apart by id and text, so different texts that share an id are judged each
    on its own, and repeated rows count as one.
    """
    keyed = docs.withColumn("_row", F.xxhash64(id_col, text_col))
    groups = near_duplicate_groups(keyed, "_row", text_col, **options).select(F.col("doc_id").alias("_row"), "component_id")
    first = F.min(F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"), "_row"))
    keep = keyed.select(id_col, "_row").join(groups.distinct(), "_row").groupBy("component_id").agg(first.alias("first"))
    return keyed.join(keep.select(F.col("first._row").alias("_row")), "_row", "left_semi").dropDuplicates(["_row"]).drop("_row")
