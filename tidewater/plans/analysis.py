"""Runnable graph, similarity and learned-model jobs over the stored feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import arxiv as ax
from tidewater.operators import dns as dn
from tidewater.operators import graph, models, similarity
from tidewater.plans.arxiv import stored_papers
from tidewater.plans.dns import decoded
from tidewater.plans.news import deduplicated_articles
from tidewater.session import shared_dir, stored


def coauthor_components(spark: SparkSession, root: str) -> DataFrame:
    return graph.coauthor_components(ax.normalize_authors(stored_papers(spark, root)))


def near_duplicate_articles(spark: SparkSession, root: str) -> DataFrame:
    articles = deduplicated_articles(spark, root).where(F.col("content").isNotNull())
    return similarity.near_duplicates(articles.select(F.col("article_id").alias("doc_id"), F.col("content").alias("text")))


def news_category_classifier(spark: SparkSession, root: str) -> DataFrame:
    articles = deduplicated_articles(spark, root)
    model = models.train_category_classifier(articles, model_path=f"{shared_dir(spark, 'models')}/news_category")
    return models.predict_categories(model, articles)


def paper_topic_model(spark: SparkSession, root: str) -> DataFrame:
    return models.topic_model(stored_papers(spark, root), model_path=f"{shared_dir(spark, 'models')}/paper_topics")


def dns_anomaly_model(spark: SparkSession, root: str, train_until: str = "2024-03-22 00:00:00") -> DataFrame:
    """Per-domain baselines learned before ``train_until``; later domain-hours scored against them."""
    msgs = decoded(spark, root).select("*", *dn.flat_columns(), F.expr("flags & 15").alias("rcode"))
    queries = msgs.where(~F.col("is_response") & F.col("domain").isNotNull())
    responses = msgs.where(F.col("is_response") & F.col("domain").isNotNull())
    features = models.dns_hourly_features(queries, responses)
    return models.dns_anomaly_scores(features, train_until)


def syndicated_stories(spark: SparkSession, root: str) -> DataFrame:
    return similarity.stories(stored(deduplicated_articles(spark, root).select("article_id", "source", "timestamp", "content"), "articles"))
