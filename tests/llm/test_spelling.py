"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
from collections import Counter

from tidewater.llm import spelling


def reference(words: dict[str, int], ratio: int = 5) -> dict[str, tuple]:
    letters = {letter for word in words for letter in word}

    def near(word):
        cuts = [(word[:k], word[k:]) for k in range(len(word) + 1)]
        edits = {a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters} | {a + c + b[1:] for a, b in cuts if b for c in letters}
        return sorted((edits - {word}) & words.keys(), key=lambda other: (-words[other], other))

    around = {word: near(word) for word in words}
    form = {word: found[0] if found and words[found[0]] >= ratio * words[word] else None for word, found in around.items()}

    def root(word):
        while form[word]:
            word = form[word]
        return word

    return {word: (words[word], len(around[word]), form[word], words.get(form[word]), root(word)) for word in words}


def test_variants_equal_all_pairs(spark):
    rng = random.Random(5)
    words = {"".join(rng.choice("abmé") for _ in range(rng.randint(1, 7))): rng.choice([1, 2, 7, 40, 300, 2000]) for _ in range(900)}
    words |= {"ab" * 30: 5, "ab" * 29 + "a": 90, "ab" * 15 + "z" + "ab" * 15: 700, "a" * 32: 1, "a" * 33: 5, "a" * 31: 30, "a" * 70: 2, "a" * 71: 20}
    table = spark.createDataFrame([*words.items()], "word string, n long")
    got = {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in spelling.spelling_variants(table).collect()}
    assert got == reference(words)


def test_crowded_subtrees_are_cut_into_blocks(spark):
    words = {"".join(order): 1 for order in {tuple(random.Random(k).sample("aaammmyy", 8)) for k in range(400)}}
    words |= {word[:-1]: 9 for word in words}
    table = spark.createDataFrame([*words.items()], "word string, n long")
    got = Counter((r.word, r.near) for r in spelling.links(table, block=40).collect())
    assert max(got.values()) == 1
    near = Counter(word for word, _ in got)
    assert {word: near[word] for word in words} == {word: found[1] for word, found in reference(words).items()}


def test_words_of_texts(spark):
    texts = ["Résumé résumé RÉSUMÉ", "naïve-NAÏVE naive", None, "", "12 ×÷ßÿß", "zebra " * 3]
    docs = spark.createDataFrame([(k, t, "w") for k, t in enumerate(texts)], "doc_id long, text string, word string")
    got = {r.word: r.n for r in spelling.count_words(docs, least_letters=5, least_count=1).collect()}
    assert got == {"résumé": 2, "rÉsumÉ": 1, "naïve": 1, "naÏve": 1, "naive": 1, "×÷ßÿß": 1, "zebra": 3}
    assert spelling.spelling_variants(spelling.count_words(docs.limit(0))).count() == 0
