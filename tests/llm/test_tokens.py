"""Token ids, packed windows, token files and shards by exact round trips."""

from __future__ import annotations

import functools
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidewater.llm import packing, sharding, token_files
from tidewater.llm.tokens import Encoder

VOCABULARIES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
ODD = ["", " ", " a", "a ", "a  b", "a\n b", "a \nb\tc", "don't we'll  go", "<|endoftext|> hi", "a<|endoftext|>b  c", "<|startoftext|>", "ΑΣ ΟΣ", "e ́a", "\x1c a", "日本 語", "x" * 500]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@functools.cache
def library(name):
    return Tokenizer.from_file(path(name))


def whole(name, text):
    """Ids of a text encoded in one piece, with the end id."""
    return library(name).encode(text or "", add_special_tokens=False).ids + [1]


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize("name", VOCABULARIES)
def test_parts_encode_like_whole_texts(name):
    rng = random.Random(3)
    texts = ODD + ["".join(rng.choice(" \n\t'aeB.1²́s") for _ in range(rng.randint(0, 14))) for _ in range(3000)]
    texts += ["".join(rng.choice("aZéÉßİıſΣςσяЖԯ԰ա語ªŉ K\u0301") for _ in range(rng.randint(1, 9))) for _ in range(3000)]
    encoder = Encoder.open(path(name))
    got = [np.frombuffer(ids, encoder.dtype).tolist() + [1] for ids in encoder.encode(texts)]
    assert got == [whole(name, t) for t in texts]


def documents(spark):
    rng = random.Random(8)
    rows = [(k * 3 - 40, " ".join(rng.choice(["alpha", "beta", "gamma,", "Delta."]) for _ in range(rng.randint(0, 90))), "x") for k in range(120)]
    rows += [(1000, "word " * 900, None), (1001, None, None), (None, "no id", "y"), (6, "five", "z"), (6, "five", "z")]
    return rows, spark.createDataFrame(rows, "doc_id long, text string, length string")


def test_packed_pieces_cover_every_id(spark):
    rows, docs = documents(spark)
    got = packing.pack_documents(docs, path(VOCABULARIES[0]), window=128, with_ids=True).collect()
    rebuilt = {}
    for r in sorted(got, key=lambda r: r.start):
        ids = np.frombuffer(r.ids, "<u2").tolist()
        assert (len(ids), crc(ids)) == (r.length, r.ids_crc32)
        rebuilt.setdefault(r.doc_id, []).extend(ids)
    for doc in {r[0] for r in rows if r[0] != 6}:
        assert rebuilt[doc] == whole(VOCABULARIES[0], next(t for d, t, _ in rows if d == doc))
    assert sorted(rebuilt[6]) == sorted(whole(VOCABULARIES[0], "five") * 2)
    windows = {}
    for r in got:
        windows.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in windows.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 128
    assert packing.pack_documents(docs.limit(0), path(VOCABULARIES[0])).count() == 0


def test_best_fit_takes_the_tightest_window():
    rng = random.Random(2)
    lengths = sorted((rng.randint(1, 100) for _ in range(800)), reverse=True)
    room, want = [], []
    for n in lengths:
        fitting = [(left, k) for k, left in enumerate(room) if left >= n]
        if fitting:
            left = min(fitting)[0]
        else:
            room.append(100)
            left = 100
        want.append(100 - left)
        room[room.index(left)] -= n
    placed = list(packing.best_fit(iter(lengths), 100))
    assert [offset for _, offset in placed] == want
    assert len({number for number, _ in placed}) == len(room)


def test_token_files_read_back(spark):
    rows, docs = documents(spark)
    files = token_files.write_token_files(docs, path(VOCABULARIES[1]))
    got = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in token_files.read_documents(files, docs).collect()}
    start = 0
    for doc, text, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = whole(VOCABULARIES[1], text)
        if doc != 6:
            assert got[doc] == (start, len(ids), crc(ids))
        start += len(ids)
    unknown = spark.createDataFrame([(k,) for k in range(2000, 2400)], "doc_id long")
    assert token_files.locate(files, unknown).count() == 0
    empty = token_files.write_token_files(docs.limit(0), path(VOCABULARIES[1]))
    assert token_files.read_documents(empty, docs).count() == 0


def test_index_is_minimal_and_perfect():
    rng = np.random.default_rng(1)
    low, high = (rng.integers(0, 2**64, 5000, np.uint64) for _ in range(2))
    levels, entry = token_files.build_slots(low, high)
    assert sorted(entry) == list(range(5000))
    assert np.array_equal(token_files.find_slots(levels, low, high), entry)


def test_shards_hold_everything_within_the_limit(spark):
    rng = random.Random(4)
    rows = [(k, "x" * rng.randint(0, 400), "s") for k in range(600)] + [(7, "y" * k, "hot") for k in range(300)] + [(900, "z" * 9000, None), (None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string")
    got = sharding.write_shards(docs.withColumnRenamed("shard", "source").withColumn("cell", F.lit("own")), limit=4000).collect()
    assert sorted((str(r.doc_id), r.text or "", r.source or "") for r in got) == sorted((str(a), b or "", c or "") for a, b, c in rows)
    shards = {}
    for r in got:
        shards.setdefault((r.shard, r.shard_bytes), []).append(len(r.text or ""))
    assert len(shards) == len({name for name, _ in shards})
    for (_, size), texts in shards.items():
        assert sum(texts) == size and (size <= 4000 or 9000 in texts)
    names = sorted(name[1:] for name, _ in shards)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:]))
    # Only full buckets are split: two neighbours never fit one shard.
    sizes = {name[1:]: size for name, size in shards}
    assert all(sizes[n] + sizes.get(n[:-1] + "10"[int(n[-1])], 4001) > 4000 for n in sizes)
    assert sharding.write_shards(docs.limit(0)).count() == 0
    assert sharding.write_shards(docs, limit=10**9).where(F.col("shard") != "all").count() == 0
