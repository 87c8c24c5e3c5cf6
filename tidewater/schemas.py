"""Declared schemas of the landed inputs, lookup lists and stored records.

Nothing is inferred: every reader passes one of these, so a partition value or
an odd file never changes a column's type.
"""

from __future__ import annotations

from pyspark.sql import types as T

LANDED_PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("request", T.StringType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

DNS_CAPTURES = T.StructType(
    [
        T.StructField("capture_id", T.LongType()),
        T.StructField("captured_at", T.TimestampType()),
        T.StructField("client", T.StringType()),
        T.StructField("transport", T.StringType()),
        T.StructField("wire", T.BinaryType()),
    ]
)

METRIC_SAMPLES = T.StructType(
    [
        T.StructField("ts", T.TimestampType()),
        T.StructField("metric", T.StringType()),
        T.StructField("labels", T.StringType()),
        T.StructField("value", T.DoubleType()),
    ]
)

PARTNER_ARTICLES = T.StructType(
    [
        T.StructField("item_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("provider", T.StringType()),
        T.StructField("record", T.StringType()),
    ]
)

PAPER_EXPORT = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("paper_id", T.StringType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("title", T.StringType()),
        T.StructField("abstract", T.StringType()),
        T.StructField("authors", T.ArrayType(T.StringType())),
        T.StructField("categories", T.StringType()),
        T.StructField("submitted_at", T.TimestampType()),
    ]
)

REPOS = T.StructType(
    [
        T.StructField("repository", T.StringType()),
        T.StructField("language", T.StringType()),
        T.StructField("stars", T.LongType()),
        T.StructField("watched", T.BooleanType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

DOMAIN_RULES = T.StructType(
    [
        T.StructField("suffix", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("reputation", T.DoubleType()),
    ]
)

IP_RANGES = T.StructType(
    [
        T.StructField("ip_start", T.LongType()),
        T.StructField("ip_end", T.LongType()),
        T.StructField("country", T.StringType()),
    ]
)

TOPIC_TERMS = T.StructType(
    [
        T.StructField("scope", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("term", T.StringType()),
    ]
)

LEXICON = T.StructType(
    [T.StructField("term", T.StringType()), T.StructField("weight", T.DoubleType())]
)

ALERT_RULES = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("metric", T.StringType()),
        T.StructField("matchers", T.StringType()),
        T.StructField("op", T.StringType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("for_seconds", T.IntegerType()),
        T.StructField("severity", T.StringType()),
    ]
)

TABLES = {
    "gh_pages": LANDED_PAGES,
    "news_pages": LANDED_PAGES,
    "arxiv_pages": LANDED_PAGES,
    "dns_captures": DNS_CAPTURES,
    "metric_samples": METRIC_SAMPLES,
    "partner_articles": PARTNER_ARTICLES,
    "paper_export": PAPER_EXPORT,
    "repos": REPOS,
    "domain_rules": DOMAIN_RULES,
    "ip_ranges": IP_RANGES,
    "topic_terms": TOPIC_TERMS,
    "lexicon": LEXICON,
    "alert_rules": ALERT_RULES,
}

# Stored records of the four feeds (historical-tier column order).
GITHUB_RECORD = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("repository", T.StringType()),
        T.StructField("user", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("payload", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
    ]
)

NEWS_RECORD = T.StructType(
    [
        T.StructField("article_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("content", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("author", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
    ]
)

ARXIV_RECORD = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("abstract", T.StringType()),
        T.StructField("authors", T.ArrayType(T.StringType())),
        T.StructField("category", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
    ]
)

DNS_QUESTION = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("class", T.StringType()),
    ]
)

DNS_ANSWER = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("ttl", T.LongType()),
        T.StructField("data", T.StringType()),
    ]
)

DNS_RECORD = T.StructType(
    [
        T.StructField("capture_id", T.LongType()),
        T.StructField("query_id", T.StringType()),
        T.StructField("domain", T.StringType()),
        T.StructField("record_type", T.StringType()),
        T.StructField("response", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
    ]
)

QUARANTINE = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("reason", T.StringType()),
        T.StructField("item", T.StringType()),
    ]
)
