"""Runnable news jobs: each takes a session and the folder of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import news
from tidewater.session import ensure_utc
from tidewater.sources.landed import read_table


def _pages(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, root, "news_pages")


def deduplicated_articles(spark: SparkSession, root: str, keep_item: bool = False) -> DataFrame:
    return news.dedup_articles(news.normalize_articles(_pages(spark, root), keep_item=keep_item))


def unwrap_news_pages(spark: SparkSession, root: str) -> DataFrame:
    return news.unwrap_pages(_pages(spark, root))


def normalize_news(spark: SparkSession, root: str) -> DataFrame:
    return news.normalize_articles(_pages(spark, root))


def news_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return news.quarantine(_pages(spark, root))


DEDUP_COLUMNS = [
    "article_id", "page_id", "fetched_at", "title", "content", "source", "author", "category", "language",
    "url", "timestamp", "year", "month", "day",
]


def news_article_dedup(spark: SparkSession, root: str) -> DataFrame:
    return deduplicated_articles(spark, root).select(*DEDUP_COLUMNS)


def legacy_text_coercion(spark: SparkSession, root: str) -> DataFrame:
    return news.legacy_text_coercion(deduplicated_articles(spark, root, keep_item=True))


def clean_article_text(spark: SparkSession, root: str) -> DataFrame:
    return news.clean_article_text(deduplicated_articles(spark, root))


def ingest_metadata(spark: SparkSession, root: str) -> DataFrame:
    return news.ingest_metadata(deduplicated_articles(spark, root))


def top_headlines(spark: SparkSession, root: str) -> DataFrame:
    return news.top_headlines(deduplicated_articles(spark, root))


def article_sentiment(spark: SparkSession, root: str) -> DataFrame:
    return news.article_sentiment(deduplicated_articles(spark, root), read_table(spark, root, "lexicon"))


def article_categories(spark: SparkSession, root: str) -> DataFrame:
    return news.article_categories(deduplicated_articles(spark, root), read_table(spark, root, "topic_terms"))


def news_source_adapter(spark: SparkSession, root: str) -> DataFrame:
    """Articles of the main feed and of the other providers, one row per article."""
    partners = news.stage_partner_articles(read_table(spark, root, "partner_articles"))
    return news.combine_sources(news.normalize_articles(_pages(spark, root)), news.accepted(partners))


def partner_quarantine(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    return news.partner_quarantine(read_table(spark, root, "partner_articles"))
