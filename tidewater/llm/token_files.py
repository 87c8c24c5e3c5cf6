"""Binary token files with constant-time access by document key.

Documents are encoded in ascending key order and their ids written to raw
little-endian ``.bin`` shards, one per task, without any framing.  An index maps
each key to its shard, offset and length.  It is a minimal perfect hash: keys are
dealt into parts, and inside a part every level hashes the keys still left to as
many slots as there are keys; a key alone in its slot takes it, the others go on
to the next level.  A key's entry is the number of taken slots before its own, so
the entries have no gaps and no key is stored.  A stored 32-bit fingerprint tells
unknown keys apart.

Shards are written to new names and listed in the manifest by the task attempt
that succeeded, so lost executors and repeated attempts leave no trace in the
result.  Folders are opened through ``pyarrow.fs`` and may lie in any store it
knows.

Defined results: a null text is an empty one and has its end id alone; rows that
repeat a key (or have none) are all written, next to each other, and keyed access
finds the first of them; an unknown key has no entry; an empty table gives an
empty index.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.tokens import Encoder
from tidewater.session import shared_dir, stored

END_ID = 1
PART_KEYS = 50_000  # keys of one index part on average
LEVELS = 64


@dataclass
class TokenFiles:
    """A written set: raw shards in ``folder``, per-document ``manifest``, keyed ``index``."""

    folder: str
    manifest: DataFrame
    index: DataFrame
    parts: int
    item_bytes: int


def _mixed(low: np.ndarray, high: np.ndarray, level: int) -> np.ndarray:
    """A new 64-bit hash of the 128-bit keys for every level."""
    x = low + high * np.uint64(2 * level + 1)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xFF51AFD7ED558CCD)
    return x ^ (x >> np.uint64(33))


def build_slots(low: np.ndarray, high: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Levels of taken-slot bits, and each distinct key's entry number."""
    entry, left, before, levels = np.zeros(len(low), np.int64), np.arange(len(low)), 0, []
    while len(left):
        if len(levels) == LEVELS:
            raise ValueError("keys repeat")
        slots = (_mixed(low[left], high[left], len(levels)) % np.uint64(len(left))).astype(np.int64)
        taken = np.bincount(slots, minlength=len(left)) == 1
        placed = taken[slots]
        entry[left[placed]] = before + np.cumsum(taken)[slots[placed]] - 1
        before += int(taken.sum())
        left = left[~placed]
        levels.append(taken)
    return levels, entry


def find_slots(levels: list[np.ndarray], low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Entry numbers of keys, -1 where no level has a slot for one."""
    entry, left, before = np.full(len(low), -1, np.int64), np.arange(len(low)), 0
    for level, taken in enumerate(levels):
        slots = (_mixed(low[left], high[left], level) % np.uint64(len(taken))).astype(np.int64)
        hit = taken[slots]
        entry[left[hit]] = before + np.cumsum(taken)[slots[hit]] - 1
        before += int(taken.sum())
        left = left[~hit]
    return entry


def _with_hashes(df: DataFrame, parts: int) -> DataFrame:
    return df.withColumns({"low": F.xxhash64("doc_id"), "high": F.xxhash64("doc_id", F.lit("second"))}).withColumn(
        "part", F.pmod(F.xxhash64("low", "high"), F.lit(parts)).cast("int")
    )


def write_token_files(
    docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text", folder: str | None = None
) -> TokenFiles:
    """Encode ``docs`` in ascending key order into raw shards and index them.

    ``vocabulary`` is the path of a tokenizers file that every executor can read.
    """
    spark = docs.sparkSession
    folder = folder or shared_dir(spark, "token-files")
    ordered = (
        docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder.open(vocabulary)
        end = np.array([END_ID], encoder.dtype).tobytes()
        shard = TaskContext.get().partitionId()
        name = f"shard-{shard:06d}-{uuid.uuid4().hex[:8]}.bin"
        store, root = fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")
        out, offset = None, 0
        for batch in batches:
            if out is None:
                store.create_dir(root, recursive=True)
                out = store.open_output_stream(f"{root}/{name}")
            for at in range(0, len(batch), 256):
                some = batch.slice(at, 256)
                encoded = [ids + end for ids in encoder.encode(some.column(1).to_pylist())]
                out.write(b"".join(encoded))
                lengths = np.array([len(ids) // encoder.dtype.itemsize for ids in encoded], np.int64)
                offsets = offset + np.cumsum(lengths) - lengths
                offset += int(lengths.sum())
                columns = [some.column(0), pa.array([shard] * len(some), pa.int32()), pa.array([name] * len(some)), pa.array(offsets), pa.array(lengths)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "shard", "file", "offset", "n_tokens"])
        if out is not None:
            out.close()

    manifest = stored(ordered.mapInArrow(write, "doc_id long, shard int, file string, offset long, n_tokens long"), "token-manifest")
    parts = max(1, round(manifest.count() / PART_KEYS))

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["shard", "offset"]).drop_duplicates(["low", "high"])
        low, high = (rows[c].to_numpy().view(np.uint64) for c in ("low", "high"))
        levels, entry = build_slots(low, high)
        order = np.argsort(entry)
        entries = {"fingerprint": (high >> np.uint64(32)).astype("<u4"), "shard": rows["shard"].to_numpy("<i4"), "offset": rows["offset"].to_numpy("<i8"), "n_tokens": rows["n_tokens"].to_numpy("<i8")}
        return pd.DataFrame(
            {
                "part": [rows["part"].iloc[0]],
                "sizes": [[len(x) for x in levels]],
                "levels": [[np.packbits(x).tobytes() for x in levels]],
                **{k: [v[order].tobytes()] for k, v in entries.items()},
            }
        )

    index = stored(
        _with_hashes(manifest.drop("file"), parts)
        .groupBy("part")
        .applyInPandas(build, "part int, sizes array<int>, levels array<binary>, fingerprint binary, shard binary, offset binary, n_tokens binary"),
        "token-index",
    )
    return TokenFiles(folder, manifest, index, parts, Encoder.open(vocabulary).dtype.itemsize)


def locate(files: TokenFiles, keys: DataFrame) -> DataFrame:
    """``(doc_id, shard, offset, n_tokens)`` of the ``doc_id`` keys that the index knows."""

    def find(rows: pd.DataFrame, index: pd.DataFrame) -> pd.DataFrame:
        names = ["doc_id", "shard", "offset", "n_tokens"]
        if not len(index) or not len(rows):
            return pd.DataFrame({n: [] for n in names})
        of = index.iloc[0]
        levels = [np.unpackbits(np.frombuffer(b, np.uint8), count=n).astype(bool) for n, b in zip(of["sizes"], of["levels"])]
        low, high = (rows[c].to_numpy().view(np.uint64) for c in ("low", "high"))
        entry = find_slots(levels, low, high)
        known = (entry >= 0) & (np.frombuffer(of["fingerprint"], "<u4")[entry] == (high >> np.uint64(32)))
        at = entry[known]
        found = {"shard": "<i4", "offset": "<i8", "n_tokens": "<i8"}
        return pd.DataFrame({"doc_id": rows["doc_id"][known], **{k: np.frombuffer(of[k], t)[at] for k, t in found.items()}})

    hashed = _with_hashes(keys.select(F.col("doc_id").cast("long")), files.parts)
    return hashed.groupBy("part").cogroup(files.index.groupBy("part")).applyInPandas(find, "doc_id long, shard int, offset long, n_tokens long")


def read_documents(files: TokenFiles, keys: DataFrame) -> DataFrame:
    """Read the ids of the given keys back from the shards.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``
    and ``ids_crc32`` (of the ids as little-endian 32-bit integers).
    """
    # One row per shard, as many as the writing job had tasks.
    shards = files.manifest.groupBy("shard", "file").agg(F.sum("n_tokens").alias("n")).orderBy("shard").collect()
    names, starts, total = {}, {}, 0
    for row in shards:
        names[row["shard"]], starts[row["shard"]] = row["file"], total
        total += row["n"]
    folder, size = files.folder, files.item_bytes

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")
        opened, file = None, None
        for batch in batches:
            crcs, begins = [], []
            for shard, offset, n in zip(*(batch.column(c).to_pylist() for c in (1, 2, 3))):
                if shard != opened:
                    if file is not None:
                        file.close()
                    file, opened = store.open_input_file(f"{root}/{names[shard]}"), shard
                file.seek(offset * size)
                crcs.append(zlib.crc32(np.frombuffer(file.read(n * size), f"<u{size}").astype("<u4").tobytes()))
                begins.append(starts[shard] + offset)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(begins, pa.int64()), batch.column(3), pa.array(crcs, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])
        if file is not None:
            file.close()

    found = locate(files, keys).repartitionByRange("shard", "offset").sortWithinPartitions("shard", "offset")
    return found.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
