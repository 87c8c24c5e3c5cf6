"""Runnable search jobs over the stored papers and articles.

Search queries are derived from the listed topics (one query per topic, its
terms as the text), so every job reads only the landed tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.times import as_of_literal
from tidewater.operators import search
from tidewater.plans import textindex
from tidewater.plans.arxiv import stored_papers
from tidewater.plans.news import deduplicated_articles
from tidewater.session import shared_dir
from tidewater.sources.landed import read_table

AS_OF = "2024-04-01 00:00:00"


def _docs(spark: SparkSession, root: str) -> DataFrame:
    papers = stored_papers(spark, root)
    articles = deduplicated_articles(spark, root)
    return (
        papers.select(F.lit("arxiv.title").alias("field"), F.col("id").alias("doc_id"), F.col("title").alias("text"))
        .unionByName(papers.select(F.lit("arxiv.abstract").alias("field"), F.col("id").alias("doc_id"), F.col("abstract").alias("text")))
        .unionByName(articles.select(F.lit("news.title").alias("field"), F.col("article_id").alias("doc_id"), F.col("title").alias("text")))
        .unionByName(articles.select(F.lit("news.content").alias("field"), F.col("article_id").alias("doc_id"), F.col("content").alias("text")))
    )


def text_index(spark: SparkSession, root: str) -> DataFrame:
    return search.build_index(_docs(spark, root)).select("field", "doc_id", "term", "tf", "doc_len")


def _recent(df: DataFrame, as_of: str) -> DataFrame:
    end = as_of_literal(as_of)
    return df.where((F.col("timestamp") >= end - F.expr("INTERVAL 10 DAYS")) & (F.col("timestamp") < end))


def bm25_search(spark: SparkSession, root: str, as_of: str = AS_OF, k: int = 10) -> DataFrame:
    """Top recent news articles for each news-topic query, by BM25 over article content."""
    recent = _recent(deduplicated_articles(spark, root), as_of)
    docs = recent.select(F.lit("news.content").alias("field"), F.col("article_id").alias("doc_id"), F.col("content").alias("text"))
    postings = search.build_index(docs)
    queries = search.topic_queries(read_table(spark, root, "topic_terms"), scope="news")
    ranked = search.bm25(postings, queries, k=k)
    return ranked.select("query_id", "rank", F.col("doc_id").alias("article_id"), "score")


def rag_recent_retrieval(spark: SparkSession, root: str, as_of: str = AS_OF, k: int = 5) -> DataFrame:
    """Most relevant recent news contents and paper abstracts per topic question, with their text."""
    articles = _recent(deduplicated_articles(spark, root), as_of).select(
        F.lit("news").alias("feed"), F.col("article_id").alias("doc_id"), F.col("content").alias("text")
    )
    papers = _recent(stored_papers(spark, root), as_of).select(
        F.lit("arxiv").alias("feed"), F.col("id").alias("doc_id"), F.col("abstract").alias("text")
    )
    corpus = articles.unionByName(papers)
    docs = corpus.select(F.col("feed").alias("field"), "doc_id", "text")
    postings = search.build_index(docs).withColumnRenamed("field", "feed")
    queries = search.topic_queries(read_table(spark, root, "topic_terms"))
    ranked = search.bm25(postings, queries, k=k, doc_key=["feed", "doc_id"])
    return ranked.join(corpus, ["feed", "doc_id"]).select(
        "query_id", "rank", "feed", "doc_id", "score", F.col("text").alias("passage")
    )


def stored_index_search(spark: SparkSession, root: str, as_of: str = AS_OF, k: int = 10) -> DataFrame:
    """Top recent articles and abstracts for each listed topic, from a stored index that grew in two additions.

    The second addition delivers all documents again, as overlapping polls do; only new ones are added.
    """
    articles = deduplicated_articles(spark, root).select(F.lit("news.content").alias("field"), F.col("article_id").alias("doc_id"), F.col("content").alias("text"), "timestamp")
    papers = stored_papers(spark, root).select(F.lit("arxiv.abstract").alias("field"), F.col("id").alias("doc_id"), F.col("abstract").alias("text"), "timestamp")
    docs, path = articles.unionByName(papers), shared_dir(spark, "text-index")
    end = as_of_literal(as_of)
    textindex.add_documents(docs.where(F.col("timestamp") < end - F.expr("INTERVAL 5 DAYS")), path)
    textindex.add_documents(docs, path)
    queries = search.topic_queries(read_table(spark, root, "topic_terms"))
    since = (dt.datetime.fromisoformat(as_of) - dt.timedelta(days=10)).isoformat(sep=" ")
    return textindex.search_index(spark, path, queries, ["news.content", "arxiv.abstract"], since, as_of, k)


def article_keywords(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Top TF-IDF terms of each stored article's content."""
    articles = deduplicated_articles(spark, root)
    n_docs = articles.where(F.col("content").isNotNull()).count()
    docs = articles.select(F.lit("news.content").alias("field"), F.col("article_id").alias("doc_id"), F.col("content").alias("text"))
    postings = search.build_index(docs)
    top = search.tfidf_keywords(postings, n_docs, k=k)
    return top.select(F.col("doc_id").alias("article_id"), "rank", "term", "score")


def trending_terms(spark: SparkSession, root: str) -> DataFrame:
    """Top growing news title terms per 24-hour window sliding every 6 hours."""
    articles = deduplicated_articles(spark, root)
    docs = articles.select(F.lit("news.title").alias("field"), F.col("article_id").alias("doc_id"), F.col("title").alias("text"), "timestamp")
    return search.trending_terms(search.build_index(docs).select("doc_id", "term", "timestamp"))
