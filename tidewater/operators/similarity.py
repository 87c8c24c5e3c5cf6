"""Near-duplicate articles by MinHash with banding (locality-sensitive hashing).

Shingles are the sets of 5 consecutive word tokens, hashed to 64 bits.
Articles with identical shingle sets are collapsed first, so mass-syndicated
copies are handled exactly (every pair among them has similarity 1) without
entering the candidate search.  Remaining distinct sets get ``bands * rows``
MinHash values; sets that agree on all values of some band become candidate
pairs, and every candidate's Jaccard similarity is then computed exactly from
the two shingle sets, so reported similarities are exact and no pair below the
threshold is returned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.text import word_tokens
from tidewater.operators.graph import component_stars


def shingle_hashes(text: Column, size: int = 5) -> Column:
    """Distinct 64-bit hashes of the ``size``-token shingles of ``text``."""
    toks = word_tokens(text)
    n = F.size(toks) - F.lit(size - 1)
    grams = F.transform(F.sequence(F.lit(1), n), lambda i: F.array_join(F.slice(toks, i, size), " "))
    return F.when(n >= 1, F.array_sort(F.array_distinct(F.transform(grams, lambda g: F.xxhash64(g)))))


def minhash(hashes: Column, count: int) -> Column:
    """``count`` MinHash values: the minimum of a seeded re-hash of every shingle hash."""
    return F.transform(
        F.sequence(F.lit(0), F.lit(count - 1)),
        lambda i: F.array_min(F.transform(hashes, lambda h: F.xxhash64(h, i))),
    )


def similar_sets(
    docs: DataFrame,
    bands: int = 16,
    rows: int = 4,
    threshold: float = 0.7,
    shingle: int = 5,
) -> tuple[DataFrame, DataFrame]:
    """The shingle set of every document, and the pairs of different sets with Jaccard >= threshold.

    Returns ``(set_key, doc_id)`` and ``(ka, kb, similarity)`` with two set keys.

    With 16 bands of 4 rows, a pair with similarity 0.9 is a candidate with
    probability above 0.999; candidates are verified exactly.
    """
    sets = docs.select("doc_id", shingle_hashes(F.col("text"), shingle).alias("sh")).where(F.col("sh").isNotNull())
    sets = sets.withColumn("set_key", F.xxhash64(F.col("sh")))
    # One representative per identical shingle set.
    groups = sets.groupBy("set_key").agg(F.min("doc_id").alias("rep"), F.first("sh").alias("sh"))
    members = sets.select("set_key", "doc_id")

    sig = groups.select("rep", "sh", minhash(F.col("sh"), bands * rows).alias("mh"))
    banded = sig.select(
        "rep",
        F.posexplode(
            F.transform(F.sequence(F.lit(0), F.lit(bands - 1)), lambda b: F.xxhash64(F.slice("mh", b * rows + 1, rows)))
        ).alias("band", "bucket"),
    )
    cand = (
        banded.alias("x")
        .join(banded.alias("y"), ["band", "bucket"])
        .where(F.col("x.rep") < F.col("y.rep"))
        .select(F.col("x.rep").alias("a"), F.col("y.rep").alias("b"))
        .distinct()
    )
    sets_a = groups.select(F.col("rep").alias("a"), F.col("sh").alias("sa"), F.col("set_key").alias("ka"))
    sets_b = groups.select(F.col("rep").alias("b"), F.col("sh").alias("sb"), F.col("set_key").alias("kb"))
    inter = F.size(F.array_intersect("sa", "sb"))
    jac = inter / (F.size("sa") + F.size("sb") - inter)
    verified = cand.join(sets_a, "a").join(sets_b, "b").select("ka", "kb", jac.alias("similarity")).where(
        F.col("similarity") >= threshold
    )
    return members, verified


def near_duplicates(
    docs: DataFrame,
    bands: int = 16,
    rows: int = 4,
    threshold: float = 0.7,
    shingle: int = 5,
) -> DataFrame:
    """Pairs ``(article_a < article_b, similarity)`` of ``docs(doc_id, text)`` with Jaccard >= threshold."""
    members, verified = similar_sets(docs, bands, rows, threshold, shingle)
    # Expand representative pairs to their members, and add pairs inside identical sets.
    ma = members.select(F.col("set_key").alias("ka"), F.col("doc_id").alias("da"))
    mb = members.select(F.col("set_key").alias("kb"), F.col("doc_id").alias("db"))
    across = verified.join(ma, "ka").join(mb, "kb").select(
        F.least("da", "db").alias("article_a"), F.greatest("da", "db").alias("article_b"), "similarity"
    )
    within = (
        members.alias("m1")
        .join(members.alias("m2"), "set_key")
        .where(F.col("m1.doc_id") < F.col("m2.doc_id"))
        .select(F.col("m1.doc_id").alias("article_a"), F.col("m2.doc_id").alias("article_b"), F.lit(1.0).alias("similarity"))
    )
    return across.unionByName(within)


def stories(articles: DataFrame) -> DataFrame:
    """Groups of near-identical articles with the delay of each behind the group's first.

    ``articles`` has article_id, source, timestamp and content.  Articles with
    equal shingles hang on one of them instead of forming pairs, so a widely
    copied story costs a row per copy.
    """
    docs = articles.where(F.col("content").isNotNull()).select(F.col("article_id").alias("doc_id"), F.col("content").alias("text"))
    members, verified = similar_sets(docs)
    links = verified.select("ka", "kb")
    stars = component_stars(links)
    group = F.coalesce("component", "set_key").alias("story")
    grouped = members.join(stars, F.col("set_key") == F.col("node"), "left").select(F.col("doc_id").alias("article_id"), group)
    placed = grouped.join(articles.select("article_id", "source", "timestamp"), "article_id")
    first = placed.groupBy("story").agg(F.min(F.struct("timestamp", "article_id")).alias("first"), F.count(F.lit(1)).alias("n"))
    lag = F.unix_seconds("timestamp") - F.unix_seconds("first.timestamp")
    return placed.join(first.where(F.col("n") > 1), "story").select(
        F.col("first.article_id").alias("story_id"), "article_id", "source", "timestamp", lag.alias("lag_seconds")
    )
