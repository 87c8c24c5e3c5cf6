"""Full-text index, BM25 ranking, retrieval for question answering, keywords and trends.

The index is an ordinary table of postings ``(field, doc_id, term, tf, doc_len)``.
Tokens come from JVM-side regular expressions; a pandas UDF stems and counts them
document by document.  :mod:`tidewater.plans.textindex` keeps such an index stored.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.porter import stem as porter_stem
from tidewater.functions.times import as_of_literal

# English stop words removed by the analyser.
STOP_WORDS = [
    "a", "an", "and", "are", "as", "at", "be", "but", "by", "for", "if", "in", "into", "is", "it",
    "no", "not", "of", "on", "or", "such", "that", "the", "their", "then", "there", "these",
    "they", "this", "to", "was", "will", "with",
]

K1 = 1.2
B = 0.75


TERM_COUNTS = T.ArrayType(T.StructType([T.StructField("term", T.StringType()), T.StructField("tf", T.IntegerType())]))


def _counts(texts: Iterator[pd.Series], to_term: Callable[[str], str]) -> Iterator[pd.Series]:
    for tokens in texts:
        yield tokens.map(lambda ts: None if ts is None else list(Counter(map(to_term, ts)).items()))


@F.pandas_udf(TERM_COUNTS)
def stem_counts(tokens: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """The distinct Porter stems of each text's tokens with their counts; a frequent token is stemmed once."""
    return _counts(tokens, lru_cache(maxsize=100_000)(porter_stem))


@F.pandas_udf(TERM_COUNTS)
def token_counts(tokens: Iterator[pd.Series]) -> Iterator[pd.Series]:
    return _counts(tokens, str)


def raw_tokens(text: Column) -> Column:
    """Lower-cased tokens: runs of letters, digits and apostrophes, a trailing 's
    dropped and other apostrophes removed; empty tokens and stop words dropped."""
    runs = F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}']+"), 0)
    cleaned = F.transform(runs, lambda t: F.regexp_replace(F.regexp_replace(t, r"'s$", ""), "'", ""))
    stop = F.array(*[F.lit(w) for w in STOP_WORDS])
    return F.filter(cleaned, lambda t: (t != "") & ~F.array_contains(stop, t))


def build_index(docs: DataFrame, stem: bool = True) -> DataFrame:
    """Postings ``(field, doc_id, term, tf, doc_len)`` of ``docs(field, doc_id, text)``, and any further columns.

    Each document is analysed where it lies, so nothing is shuffled.  NULL text and
    texts without terms give no rows.
    """
    others = [c for c in docs.columns if c not in ("field", "doc_id", "text")]
    tokens = docs.where(F.col("text").isNotNull()).select("field", "doc_id", *others, raw_tokens(F.col("text")).alias("_tokens"))
    counted = tokens.select(
        "field", "doc_id", *others, F.size("_tokens").alias("doc_len"), (stem_counts if stem else token_counts)("_tokens").alias("_terms")
    )
    return counted.select("field", "doc_id", *others, "doc_len", F.inline("_terms")).select("field", "doc_id", "term", "tf", "doc_len", *others)


def query_terms(queries: DataFrame, stem: bool = True) -> DataFrame:
    """Distinct analysed terms of each ``(query_id, text)``."""
    q = queries.select(F.lit("query").alias("field"), F.col("query_id").alias("doc_id"), "text")
    return build_index(q, stem=stem).select(F.col("doc_id").alias("query_id"), "term").distinct()


def bm25(postings: DataFrame, queries: DataFrame, k: int = 10, doc_key: list[str] | None = None, lengths: DataFrame | None = None) -> DataFrame:
    """Top-``k`` documents per query by BM25 (k1 = 1.2, b = 0.75) over ``postings``.

    ``postings(doc_id, term, tf, doc_len)`` is the corpus (one field).  With
    ``lengths(doc_len)``, one row per document, they may lack other terms.  The
    corpus size and mean length are two scalars; document frequencies are an
    aggregate joined on term; scores are a join of query terms to postings and
    a sum per (query, document).  Ties break on ``doc_key`` (default doc_id).
    """
    doc_key = doc_key or ["doc_id"]
    docs = postings.select(*doc_key, "doc_len").distinct() if lengths is None else lengths
    stats = docs.agg(F.count(F.lit(1)).alias("n"), F.avg("doc_len").alias("avgdl")).first()
    n, avgdl = int(stats["n"]), float(stats["avgdl"] or 0.0)
    if n == 0:
        return _empty_bm25(postings, doc_key)
    dfreq = postings.groupBy("term").agg(F.count(F.lit(1)).alias("n_t"))
    idf = F.log(F.lit(1.0) + (F.lit(float(n)) - F.col("n_t") + F.lit(0.5)) / (F.col("n_t") + F.lit(0.5)))
    norm = F.col("tf") + F.lit(K1) * (F.lit(1 - B) + F.lit(B) * F.col("doc_len") / F.lit(avgdl))
    part = idf * F.col("tf") * F.lit(K1 + 1) / norm
    scored = (
        query_terms_frame(queries)
        .join(dfreq, "term")
        .join(postings, "term")
        .groupBy("query_id", *doc_key)
        .agg(F.sum(part).alias("score"))
        .where(F.col("score") > 0)
    )
    w = Window.partitionBy("query_id").orderBy(F.col("score").desc(), *[F.col(c).asc() for c in doc_key])
    return scored.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)


def _empty_bm25(postings: DataFrame, doc_key: list[str]) -> DataFrame:
    cols = ["query_id string", "rank int"] + [f"{c} string" for c in doc_key] + ["score double"]
    return postings.sparkSession.createDataFrame([], ", ".join(cols))


def query_terms_frame(queries: DataFrame) -> DataFrame:
    """Accepts either analysed ``(query_id, term)`` or raw ``(query_id, text)`` queries."""
    return queries if "term" in queries.columns else query_terms(queries)


def topic_queries(topic_terms: DataFrame, scope: str | None = None) -> DataFrame:
    """One search query per listed topic: the topic's terms joined by spaces."""
    t = topic_terms if scope is None else topic_terms.where(F.col("scope") == scope)
    qid = F.col("topic") if scope is not None else F.concat_ws(":", "scope", "topic")
    return t.groupBy(qid.alias("query_id")).agg(F.concat_ws(" ", F.array_sort(F.collect_set("term"))).alias("text"))


def tfidf_keywords(postings: DataFrame, n_docs: int, k: int = 5) -> DataFrame:
    """Top-``k`` terms per document by ``tf * ln(N / df)``, score > 0, ties by term."""
    dfreq = postings.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    scored = postings.join(dfreq, "term").select(
        "doc_id", "term", (F.col("tf") * F.log(F.lit(float(n_docs)) / F.col("df"))).alias("score")
    ).where(F.col("score") > 0)
    w = Window.partitionBy("doc_id").orderBy(F.col("score").desc(), F.col("term").asc())
    return scored.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)



def trending_terms(
    title_terms: DataFrame,
    base: str = "2024-03-01 00:00:00",
    first: str = "2024-03-02 00:00:00",
    last: str = "2024-03-31 00:00:00",
    window_hours: int = 24,
    slide_hours: int = 6,
    k: int = 10,
) -> DataFrame:
    """Top-``k`` terms per sliding window by growth ``(c + 1) / (p + 1)`` over the previous window.

    ``title_terms(doc_id, term, timestamp)`` holds one row per document and
    distinct term.  Each row is counted in the ``window/slide`` windows that
    contain it; the previous window of the same length starts exactly
    ``window`` earlier on the same grid, so its counts come from an equi-join
    on the shifted start.
    """
    per = window_hours // slide_hours
    slide = slide_hours * 3600
    base_s = as_of_literal(base)
    j = F.floor((F.unix_seconds("timestamp") - F.unix_seconds(base_s)) / F.lit(slide)).cast("long")
    rows = title_terms.where(F.col("timestamp") >= base_s).select(
        "term", F.explode(F.sequence(j - F.lit(per - 1), j)).alias("j")
    ).where(F.col("j") >= 0)
    counts = rows.groupBy("j", "term").agg(F.count(F.lit(1)).alias("count"))
    prev = counts.select((F.col("j") + F.lit(per)).alias("j"), "term", F.col("count").alias("prev_count"))
    start = F.timestamp_seconds(F.unix_seconds(base_s) + F.col("j") * F.lit(slide))
    lo = F.unix_seconds(as_of_literal(first))
    hi = F.unix_seconds(as_of_literal(last))
    cur = counts.where(
        (F.unix_seconds(base_s) + F.col("j") * F.lit(slide) >= lo) & (F.unix_seconds(base_s) + F.col("j") * F.lit(slide) <= hi)
    )
    joined = cur.join(prev, ["j", "term"], "left").select(
        start.alias("window_start"),
        "term",
        F.col("count").cast("long").alias("count"),
        F.coalesce(F.col("prev_count"), F.lit(0)).cast("long").alias("prev_count"),
    )
    growth = (F.col("count") + F.lit(1)).cast("double") / (F.col("prev_count") + F.lit(1)).cast("double")
    w = Window.partitionBy("window_start").orderBy(F.col("growth").desc(), F.col("count").desc(), F.col("term").asc())
    out = joined.withColumn("growth", growth).withColumn("rank", F.row_number().over(w).cast("int"))
    return out.where(F.col("rank") <= k).select("window_start", "rank", "term", "count", "prev_count", "growth")
