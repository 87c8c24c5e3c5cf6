"""Pack tokenised documents into as few sequences as possible by bulk-synchronous best-fit.

A document longer than a sequence is cut into full sequences and a shorter first
piece; every other document stays whole.  Pieces longer than half a sequence can't
share one with each other, so each begins its own and leaves a gap.  All others are
placed in supersteps, long ones first.  A superstep takes the documents of one band
of lengths and sweeps twice:

1. Documents and gaps are range-sorted together by size, so a task holds documents
   and gaps of nearly equal size.  It goes through its documents by falling length
   and gives each the smallest gap that holds it (its successor).
2. What the ranges have left over is dealt out by hash and swept in the same way,
   now against all larger gaps; a document without a gap begins a new sequence.

Where several documents want one gap, the first in rank (longer, then smaller key)
takes it, and the others go on to the next larger one.  A filled gap returns with
the room it has left.  Every sweep is written as a table before the next one reads
it, so a lost executor costs at most one sweep, and a task holds one number per gap
of its range.

Defined results: a null text is an empty one and yields its end id alone; repeated
rows are packed as often as they occur; a null id stays null; an empty table gives
an empty result.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.tokens import Encoder
from tidewater.session import stored

WINDOW = 1024
END_ID = 2
SWEEP_ROWS = 20_000  # documents and gaps that one task sweeps, about
SMALLEST_BAND = 1 / 8  # documents up to this part of a sequence form the last band

PLACED, WAITING, GAP = 0, 1, 2
PIECE = {"doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64()}
SWEPT = {"kind": pa.int32(), "id": pa.int64(), "size": pa.int32(), "sequence_id": pa.int64()}


def _batch(rows: list[tuple], columns: dict[str, pa.DataType]) -> pa.RecordBatch:
    values = zip(*rows) if rows else [()] * len(columns)
    return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, columns.values())], list(columns))


def document_pieces(docs: DataFrame, vocabulary: str, id_col: str, text_col: str, window: int, end_id: int) -> DataFrame:
    """Documents as token counts and checksums; those longer than ``window`` in pieces, the first one the shorter."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder.open(vocabulary)
        end = np.array([end_id], encoder.dtype).tobytes()
        for batch in batches:
            for at in range(0, len(batch), 256):
                names, texts = (column.to_pylist() for column in batch.slice(at, 256).columns)
                rows = []
                for name, ids in zip(names, encoder.encode([text or "" for text in texts])):
                    wide = np.frombuffer(ids + end, encoder.dtype).astype("<u4")
                    edges = [0, *range(len(wide) % window or window, len(wide) + 1, window)]
                    for piece, (a, b) in enumerate(zip(edges, edges[1:])):
                        rows.append((name, piece, a, b - a, zlib.crc32(wide[a:b].tobytes())))
                yield _batch(rows, PIECE)

    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return source.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def sweep(window: int, begin_new: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Give every document the smallest gap that holds it.

    Rows are ``(kind, id, size)``: first all gaps, then documents by falling
    length.  The result has a placed document's offset as its ``size``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gaps: dict[int, list[int]] = defaultdict(list)
        rooms = 0  # bit r is set while there is a gap with room r
        for batch in batches:
            rows: list[tuple] = []
            for kind, key, size in zip(*(column.to_pylist() for column in batch.columns)):
                if kind == GAP:
                    sequence, room = key, size
                else:
                    fitting = rooms >> size
                    if fitting:
                        room = size + (fitting & -fitting).bit_length() - 1
                        sequence = gaps[room].pop()
                        if not gaps[room]:
                            rooms ^= 1 << room
                    elif begin_new:
                        sequence, room = key, window
                    else:
                        rows.append((WAITING, key, size, None))
                        continue
                    rows.append((PLACED, key, window - room, sequence))
                    room -= size
                if room:
                    gaps[room].append(sequence)
                    rooms |= 1 << room
            yield _batch(rows, SWEPT)
        for room, sequences in gaps.items():
            for at in range(0, len(sequences), 10_000):
                yield _batch([(GAP, sequence, room, None) for sequence in sequences[at : at + 10_000]], SWEPT)

    return run


def place(pieces: DataFrame, window: int = WINDOW, sweep_rows: int = SWEEP_ROWS) -> DataFrame:
    """``(id, sequence_id, offset)`` for pieces given as ``(id, size)`` with unique ids and sizes from 1 to ``window``.

    A sequence has the id of its first piece.
    """
    large = pieces.where(F.col("size") > window // 2)
    placed = [large.select("id", F.col("id").alias("sequence_id"), F.lit(0).alias("offset"))]
    gaps = large.where(F.col("size") < window).select("id", (window - F.col("size")).alias("size"))
    tasks = pieces.count() // sweep_rows + 1
    upper = window // 2
    while upper:
        lower = upper // 2 if upper > window * SMALLEST_BAND else 0
        waiting = pieces.where((F.col("size") > lower) & (F.col("size") <= upper))
        for begin_new in (False, True):
            near = (F.col("size") > lower) & (F.lit(begin_new) | (F.col("size") <= upper))
            items = waiting.select(F.lit(WAITING).alias("kind"), "id", "size").unionByName(
                gaps.where(near).select(F.lit(GAP).alias("kind"), "id", "size")
            )
            dealt = items.repartition(tasks, F.xxhash64("id")) if begin_new else items.repartitionByRange(tasks, "size", F.xxhash64("id"))
            ordered = dealt.sortWithinPartitions(F.desc("kind"), F.desc("size"), "id")
            swept = stored(ordered.mapInArrow(sweep(window, begin_new), "kind int, id long, size int, sequence_id long"), "packing-sweep")
            placed.append(swept.where(F.col("kind") == PLACED).select("id", "sequence_id", F.col("size").alias("offset")))
            waiting = swept.where(F.col("kind") == WAITING).select("id", "size")
            gaps = gaps.where(~near).unionByName(swept.where(F.col("kind") == GAP).select("id", "size"))
        upper = lower
    return reduce(DataFrame.unionByName, placed)


def pack_documents(
    docs: DataFrame,
    vocabulary: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = WINDOW,
    end_id: int = END_ID,
) -> DataFrame:
    """One row per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.

    ``vocabulary`` is the path of a tokenizers file that every executor can read.
    ``start`` counts the document's ids before the piece, ``offset`` those before it
    in its sequence, and ``ids_crc32`` is a checksum of the ids as 32-bit integers.
    """
    pieces = document_pieces(docs, vocabulary, id_col, text_col, window, end_id)
    pieces = stored(pieces.withColumn("_key", F.monotonically_increasing_id()), "token-pieces")
    places = place(pieces.select(F.col("_key").alias("id"), F.col("length").cast("int").alias("size")), window)
    return pieces.join(places.withColumnRenamed("id", "_key"), "_key").select(*PIECE, "sequence_id", F.col("offset").cast("long").alias("offset"))
