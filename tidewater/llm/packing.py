"""Pack tokenised documents into fixed windows by best-fit decreasing.

A document's ids end with an end-of-document id.  Documents longer than a window
are first cut into full windows; what is left of them and all shorter documents
are pieces to place.  Pieces are dealt out by a hash of their document, sorted by
falling length, and each goes to the open window with the least room that still
holds it.  A segment tree over the possible amounts of room finds that window in
a number of steps that depends on the window length only.  A task keeps one
number per open window and emits each piece as it is placed, so no set of
documents is held in memory and a rerun of a task gives the same windows.

Defined results: a null text is an empty one and yields its end id alone;
repeated rows are packed as often as they occur; rows with a null id are packed
and keep the null; an empty table gives an empty result.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.tokens import Encoder

WINDOW = 2048
END_ID = 1


class Room:
    """Open windows by the room they have left; a segment tree finds the tightest fit."""

    def __init__(self, window: int) -> None:
        self.leaves = 1 << window.bit_length()
        self.filled = bytearray(2 * self.leaves)  # whether any window lies below a node
        self.windows: list[list[int]] = [[] for _ in range(window + 1)]

    def add(self, room: int, window: int) -> None:
        self.windows[room].append(window)
        node = room + self.leaves
        while node and not self.filled[node]:
            self.filled[node] = 1
            node >>= 1

    def take(self, length: int) -> tuple[int, int] | None:
        """The window with the least room of at least ``length``, and that room."""
        node = length + self.leaves
        while not self.filled[node]:
            while node & 1:  # no larger room to the right below this parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.filled[2 * node] else 2 * node + 1
        room = node - self.leaves
        window = self.windows[room].pop()
        if not self.windows[room]:
            self.filled[node] = 0
            node >>= 1
            while node and not (self.filled[2 * node] or self.filled[2 * node + 1]):
                self.filled[node] = 0
                node >>= 1
        return window, room


def best_fit(lengths: Iterator[int], window: int = WINDOW) -> Iterator[tuple[int, int]]:
    """``(window number, offset)`` for each length; falling lengths pack best."""
    room, opened = Room(window), 0
    for length in lengths:
        found = room.take(length)
        if found is None:
            found = opened, window
            opened += 1
        number, left = found
        if left > length:
            room.add(left - length, number)
        yield number, window - left


def token_pieces(docs: DataFrame, vocabulary: str, id_col: str, text_col: str, window: int, with_ids: bool) -> DataFrame:
    """Each document's ids with the end id, cut into full windows and a rest."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder.open(vocabulary)
        end = np.array([END_ID], encoder.dtype).tobytes()
        size = encoder.dtype.itemsize
        for batch in batches:
            for at in range(0, len(batch), 256):
                some = batch.slice(at, 256)
                rows = []
                for doc, ids in zip(some.column(0).to_pylist(), encoder.encode([t or "" for t in some.column(1).to_pylist()])):
                    ids += end
                    total = len(ids) // size
                    for start in range(0, total, window):
                        piece = ids[start * size : (start + window) * size]
                        crc = zlib.crc32(np.frombuffer(piece, encoder.dtype).astype("<u4").tobytes())
                        rows.append((doc, start, len(piece) // size, crc, total, piece if with_ids else None))
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    kinds = [pa.int64()] * 5 + [pa.binary()]
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids"]
    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return source.mapInArrow(cut, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, ids binary")


def pack_documents(
    docs: DataFrame,
    vocabulary: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = WINDOW,
    with_ids: bool = False,
) -> DataFrame:
    """One row per piece: ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset``.

    ``vocabulary`` is the path of a tokenizers file that every executor can
    read.  ``with_ids`` adds the piece's ids as little-endian integers (two bytes
    each for vocabularies of up to 65,536 ids, else four).
    """
    pieces = token_pieces(docs, vocabulary, id_col, text_col, window, with_ids)
    pieces = pieces if with_ids else pieces.drop("ids")
    falling: list[str | Column] = [F.desc("length"), "doc_id", "start", "ids_crc32"]
    dealt = pieces.repartition(F.xxhash64("doc_id", "start")).sortWithinPartitions(*falling)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []

        def lengths() -> Iterator[int]:
            for batch in batches:
                waiting.append(batch)
                yield from batch.column(2).to_pylist()

        first = TaskContext.get().partitionId() << 40
        placed = best_fit(lengths(), window)
        for number, offset in placed:
            batch = waiting.pop()
            spots = [(number, offset)] + [next(placed) for _ in range(len(batch) - 1)]
            numbers, offsets = zip(*spots)
            columns = [pa.array(numbers, pa.int64()), pa.array(offsets, pa.int64())]
            columns[0] = pa.array(columns[0].to_numpy() + first)
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, "sequence_id", "offset"])

    return dealt.mapInArrow(place, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in dealt.schema) + ", sequence_id long, offset long")
