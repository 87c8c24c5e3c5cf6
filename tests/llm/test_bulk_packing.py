"""Packing into few sequences: every token in its place, and as few sequences as plain best-fit needs."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from tidewater.llm import bulk_packing


def test_pieces_cover_every_token(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    rng = random.Random(4)
    texts = [" ".join(rng.choice(["alpha", "beta,", "Gamma"]) for _ in range(rng.randint(0, 60))) for _ in range(200)]
    texts += [None, "", "word " * 900, "x " * 127, "<|endoftext|> is text here"]
    rows = [(k, text, 5) for k, text in enumerate(texts)] + [(None, "no id", 5), (7, texts[7], 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, piece int")
    got = bulk_packing.pack_documents(docs, path, window=128).collect()
    ids = {k: library.encode(text or "", add_special_tokens=False).ids + [2] for k, text, _ in rows}
    found = {k: 0 for k in ids}
    for r in got:
        own = np.array(ids[r.doc_id][r.start : r.start + r.length], "<u4")
        assert (len(own), zlib.crc32(own.tobytes())) == (r.length, r.ids_crc32)
        assert r.length == 128 or r.piece == 0
        found[r.doc_id] += r.length
    assert found == {k: len(v) * (2 if k == 7 else 1) for k, v in ids.items()}
    sequences = {}
    for r in got:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in sequences.values():
        ends = [a + n for a, n in sorted(pieces)]
        assert [a for a, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= 128
    assert bulk_packing.pack_documents(docs.limit(0), path).count() == 0


def test_as_few_sequences_as_best_fit_decreasing(spark):
    rng = random.Random(9)
    sizes = [rng.choice([1, 3, 17, 40, 55, 60, 99, rng.randint(1, 100)]) for _ in range(3000)] + [37] * 1500
    pieces = spark.createDataFrame([*enumerate(sizes)], "id long, size int")
    got = bulk_packing.place(pieces, window=100, sweep_rows=900).collect()
    assert sorted(r.id for r in got) == [*range(len(sizes))]
    rooms = []
    for size in sorted(sizes, reverse=True):
        fitting = [room for room in rooms if room >= size]
        if fitting:
            rooms.remove(min(fitting))
        rooms.append((min(fitting) if fitting else 100) - size)
    assert len({r.sequence_id for r in got}) <= 1.02 * len(rooms)
