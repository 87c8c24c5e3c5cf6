"""Co-author components against union-find, and near-duplicate search on built texts."""

from __future__ import annotations

import random

from tidewater.operators import graph, similarity


def union_find(papers):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for authors in papers:
        for a in authors:
            find(a)
        for a, b in zip(authors, authors[1:]):
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    comps = {}
    for a in parent:
        comps.setdefault(find(a), []).append(a)
    return {a: (min(c), len(c)) for c in comps.values() for a in c}


def test_components_match_union_find(spark):
    rng = random.Random(4)
    names = [f"Author {i:03d}" for i in range(120)]
    papers = [rng.sample(names, rng.randint(1, 4)) for _ in range(90)]
    df = spark.createDataFrame([(f"p{i}", p) for i, p in enumerate(papers)], "id string, normalized_authors array<string>")
    got = {r.author: (r.component, r.component_size) for r in graph.coauthor_components(df).collect()}
    assert got == union_find(papers)


def test_long_chain_is_one_component(spark):
    """Paths far longer than the number of rounds still end in one component."""
    names = [f"Author {i:03d}" for i in range(250)]
    random.Random(7).shuffle(names)
    papers = [[a, b] for a, b in zip(names, names[1:])] + [["Zoe Alone"]]
    df = spark.createDataFrame([(f"p{i}", p) for i, p in enumerate(papers)], "id string, normalized_authors array<string>")
    got = {r.author: (r.component, r.component_size) for r in graph.coauthor_components(df).collect()}
    assert got == {**{n: ("Author 000", 250) for n in names}, "Zoe Alone": ("Zoe Alone", 1)}


def test_near_duplicates(spark):
    rng = random.Random(9)
    words = [f"w{i}" for i in range(500)]
    base = [rng.choice(words) for _ in range(200)]
    near = list(base)
    near[100] = "changed"
    other = [rng.choice(words) for _ in range(200)]
    rows = [
        ("a", " ".join(base)),
        ("b", " ".join(near)),
        ("c", " ".join(base)),  # an exact copy
        ("d", " ".join(other)),
        ("e", "too short"),
    ]
    df = spark.createDataFrame(rows, "doc_id string, text string")
    got = {(r.article_a, r.article_b): r.similarity for r in similarity.near_duplicates(df).collect()}
    assert set(got) == {("a", "b"), ("a", "c"), ("b", "c")}
    assert got[("a", "c")] == 1.0
    def shingles(t):
        return {tuple(t[i:i + 5]) for i in range(len(t) - 4)}

    sa, sb = shingles(base), shingles(near)
    assert abs(got[("a", "b")] - len(sa & sb) / len(sa | sb)) < 1e-9
