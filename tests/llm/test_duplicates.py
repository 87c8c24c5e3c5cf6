"""Near-duplicate groups, repeated passages and sketches against brute-force versions."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from tidewater.llm import repeats, simhash, sketch

rng = random.Random(5)
WORDS = ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(400)]


def words(n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def components(ids, linked):
    """Smallest reachable id of each, by comparing all pairs."""
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if linked(a, b) and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


def test_fingerprint_by_counting_bits():
    text = "One two\tTHREE four\x0bfive Été two"
    parts = text.replace("\t", " ").replace("\x0b", " ").split(" ")
    low = ["".join(c.lower() if "A" <= c <= "Z" else c for c in w) for w in parts]
    hashes = [xxhash.xxh64_intdigest(" ".join(low[i : i + 3]).encode(), 42) for i in range(len(low) - 2)]
    want = sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint_of(text) == want
    assert simhash.fingerprint_of("Two words") == xxhash.xxh64_intdigest(b"two words", 42)
    assert simhash.fingerprint_of(None) == simhash.fingerprint_of(" \n") == 0


@pytest.mark.parametrize("distance", [1, 3, 5])
def test_links_match_all_pairs(spark, distance):
    """Random fingerprints, chains just within the budget, and a dense group larger than a block."""
    prints = [rng.getrandbits(64) for _ in range(60)]
    for _ in range(150):
        near = rng.choice(prints)
        for bit in rng.sample(range(64), rng.randint(1, distance + 2)):
            near ^= 1 << bit
        prints.append(near)
    prints += [prints[0] ^ bits for bits in range(1, 200)]
    prints = sorted(set(prints))
    rows = [(i, simhash._signed(p)) for i, p in enumerate(prints)]
    block, simhash.BLOCK = simhash.BLOCK, 64
    try:
        links = [tuple(r) for r in simhash.link_fingerprints(spark.createDataFrame(rows, "id long, fp long"), distance).collect()]
    finally:
        simhash.BLOCK = block
    near = lambda a, b: bin(prints[a] ^ prints[b]).count("1") <= distance
    assert all(near(a, b) for a, b in links)
    pairs = set(links) | {(b, a) for a, b in links}
    ids = range(len(prints))
    assert components(ids, lambda a, b: (a, b) in pairs) == components(ids, near)


def test_groups_and_keeping_one(spark):
    base = words(300)
    edited = base.replace(base.split()[150], "changed", 1)
    rows = [(9, base, "a"), (4, base, "b"), (7, edited, "c"), (2, None, None), (3, "", "d"), (3, "", "d"), (8, words(300), None), (None, words(9), "x"), (None, base, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fp string")
    got = sorted(((r.doc_id, r.component_id) for r in simhash.near_duplicate_groups(docs).collect()), key=str)
    close = bin(simhash.fingerprint_of(base) ^ simhash.fingerprint_of(edited)).count("1") <= 3
    assert got == sorted([(9, 4), (4, 4), (7, 4 if close else 7), (2, 2), (3, 2), (3, 2), (8, 8), (None, None), (None, 4)], key=str)
    docs = docs.unionByName(spark.createDataFrame([(4, words(80), "another text with that id")], docs.schema))
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted((str(r.doc_id) for r in kept.collect())) == sorted(["2", "4", "4", "8", "None"] + ([] if close else ["7"]))
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0


def test_repeated_passages(spark):
    passage = ". ".join(words(9) for _ in range(7))
    head, tail = words(20), words(20)
    rows = [
        (5, f"{words(12)}. {passage}. {words(12)}", "a"),
        (6, f"{head}. {passage.upper()}.\n{tail}", "b"),  # other case, other neighbours
        (7, f"{words(30)}. Of course. {words(30)}", "c"),
        (8, f"{words(30)}. Of course. {words(30)}", None),  # a short phrase both have
        (9, None, "d"), (10, "", "e"), (None, passage, "f"), (11, passage, "g"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, unit string")
    spans = {r.doc_id: r for r in repeats.repeated_spans(docs).collect()}
    assert set(spans) == {6, 11} and spans[6].kept_doc_id == 5
    assert rows[1][1][spans[6].start : spans[6].end].split() == f"{passage.upper()}.".split()
    cleaned = {r.doc_id: r.text for r in repeats.remove_repeats(docs).collect()}
    assert cleaned == {**{r[0]: r[1] for r in rows if r[0] != 11}, 6: f"{head}.\n{tail}"}
    assert repeats.remove_repeats(docs).columns == docs.columns
    assert repeats.repeated_spans(docs.limit(0)).count() == 0


def test_passages_pasted_inside_sentences(spark):
    """The passage starts and ends in the middle of sentences, of which none, one or several are whole."""
    rows, want = [], {}
    for k, sizes in enumerate([(60,), (13, 12), (20, 20), (12, 14, 12), (20, 10, 9, 21), (12, 12)]):
        passage = ". ".join(words(n) for n in sizes)
        before, after = f"{words(30)} Straße eins{k}", f"zwei{k} {words(30)}"
        rows += [(2 * k, f"{words(40)} drei{k} {passage} vier{k} {words(40)}"), (2 * k + 1, f"{before} {passage.title()} {after}")]
        if sum(sizes) >= repeats.MIN_WORDS:
            want[2 * k + 1] = (len(before), len(before) + 1 + len(passage), sum(sizes), 2 * k)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: (r.start, r.end, r.words, r.kept_doc_id) for r in repeats.repeated_spans(docs).collect()} == want


def test_sketch_estimates_containment(spark):
    long = words(4000)
    part = long[5000:9000]
    grams = lambda t: {t[i : i + sketch.SHINGLE] for i in range(len(t) - sketch.SHINGLE + 1)}
    one, two = sketch.sketch_of(long), sketch.sketch_of(part)
    assert abs(len(one) / len(grams(long)) - sketch.KEPT_FRACTION) < 0.01
    assert sketch.containment(one, two) == 1.0
    assert sketch.containment(one, sketch.sketch_of(words(500))) < 0.05
    half = part[:2000] + words(400)[:2000]
    true = len(grams(part) & grams(half)) / min(len(grams(part)), len(grams(half)))
    assert abs(sketch.containment(two, sketch.sketch_of(half)) - true) < 0.12
    # A text's sketch is the merged sketch of overlapping parts.
    assert np.array_equal(sketch.merged(sketch.sketch_of(long[:9000]), sketch.sketch_of(long[9000 - sketch.SHINGLE + 1 :])), one)
    block, sketch.BLOCK = sketch.BLOCK, 1000
    assert np.array_equal(sketch.sketch_of(long), one)
    sketch.BLOCK = block


def test_sketch_report(spark):
    rows = [(1, "a\U0001f600b", "a", None), (2, None, "", ""), (3, "same text again", "same text again", "x"), (None, "", None, "y")]
    got = {r.doc_id: r for r in sketch.compare_versions(spark.createDataFrame(rows, "doc_id long, text string, edited string, other string")).collect()}
    assert (got[1].n_chars, got[2].n_chars, got[None].n_chars) == (3, 0, 0)
    assert (got[2].near_edited, got[2].near_next, got[3].near_edited, got[3].near_next) == (1.0, 1.0, 1.0, 0.0)
    assert got[3].fingerprint == got[3].edited_fingerprint != got[1].fingerprint
