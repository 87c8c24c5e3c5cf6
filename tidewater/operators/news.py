"""News feed: landed API pages to article records, and article analytics.

A 200 body is ``{"status", "totalResults", "articles": [...]}``; the category
and language of a poll come from its request.  One article can appear in
several polls and in two categories, so analytics start from
:func:`dedup_articles`.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.jsontext import (
    explode_elements,
    is_object,
    key_present,
    kind,
    parsed_elements,
    stage_elements,
    text_at,
    whole_document,
)
from tidewater.functions.text import clean_markup, count_words, word_tokens
from tidewater.functions.times import as_of_literal, date_parts, strict_utc_timestamp
from tidewater.operators.github import earliest_copy

RECORD_COLUMNS = [
    "article_id",
    "title",
    "content",
    "source",
    "author",
    "category",
    "url",
    "timestamp",
    "year",
    "month",
    "day",
]

NORMALIZED_COLUMNS = [
    "page_id",
    "fetched_at",
    "article_id",
    "title",
    "content",
    "source",
    "author",
    "category",
    "language",
    "url",
    "timestamp",
    "year",
    "month",
    "day",
]

# The five polled categories of the headline report.
HEADLINE_CATEGORIES = ["technology", "science", "business", "health", "general"]


def _ok_pages(pages: DataFrame) -> DataFrame:
    """Successful pages with the articles of a body that is a JSON object, as texts and as variants."""
    parsed = pages.where(F.col("http_status") == 200).withColumn("_document", whole_document(F.col("body")))
    values = F.when(is_object(F.col("_document"), "$"), F.try_variant_get("_document", "$.articles", "array<variant>"))
    return parsed.select(
        "page_id",
        "fetched_at",
        "body",
        F.get_json_object("request", "$.category").alias("category"),
        F.get_json_object("request", "$.language").alias("language"),
        F.col("_document").isNotNull().alias("_valid_json"),
        values.alias("_values"),
        F.when(values.isNotNull(), F.from_json("body", "articles array<string>")["articles"]).alias("_items"),
    )


def unwrap_pages(pages: DataFrame) -> DataFrame:
    """One row per element of each successful page's ``articles`` array.

    Columns: page_id, position, fetched_at, category, language, item.
    """
    keep = ["page_id", "fetched_at", "category", "language"]
    items = explode_elements(_ok_pages(pages), parsed_elements(F.col("_items"), F.col("_values"), None), keep)
    return items.select("page_id", "position", "fetched_at", "category", "language", "item")


def _author(v: Column) -> Column:
    """Author text: a string as is, other JSON values as JSON text; NULL, empty text and an empty list are Unknown."""
    k = kind(v, "$.author")
    raw = F.when(k == "STRING", text_at(v, "$.author")).when(
        k.isNotNull() & (k != "VOID"), F.to_json(F.try_variant_get(v, "$.author", "variant"))
    )
    nobody = raw.isNull() | (raw == "") | (k.startswith("ARRAY") & (raw == "[]"))
    return F.when(nobody, F.lit("Unknown")).otherwise(raw)


def article_id(url: Column, published_at: Column) -> Column:
    """Lower-case hex SHA-256 of the URL (``None`` when null) followed by the raw date text."""
    return F.sha2(F.concat(F.coalesce(url, F.lit("None")), published_at), 256)


def _article_fields(v: Column, raw: Column, read_time: Callable[[Column], Column] = strict_utc_timestamp) -> list[Column]:
    """Validity reason (NULL when valid) and record fields of one parsed article."""
    item_is_object = is_object(v, "$")
    missing = (
        ~key_present(v, "$.title")
        | ~key_present(v, "$.content")
        | ~is_object(v, "$.source")
        | ~key_present(v, "$.source.name")
        | ~key_present(v, "$.author")
        | ~key_present(v, "$.url")
        | ~key_present(v, "$.publishedAt")
    )
    published = text_at(v, "$.publishedAt")
    ts = read_time(published)
    reason = (
        F.when(~item_is_object, F.lit("malformed"))
        .when(missing, F.lit("missing_field"))
        .when(ts.isNull(), F.lit("bad_timestamp"))
    )
    url = text_at(v, "$.url")
    return [
        reason.alias("reason"),
        article_id(url, published).alias("article_id"),
        text_at(v, "$.title").alias("title"),
        text_at(v, "$.content").alias("content"),
        text_at(v, "$.source.name").alias("source"),
        _author(v).alias("author"),
        url.alias("url"),
        ts.alias("timestamp"),
    ]


def stage_items(pages: DataFrame, read_time: Callable[[Column], Column] = strict_utc_timestamp) -> DataFrame:
    """Every article of the successful pages, plus one row per page whose body is not
    valid JSON, each with its reason; bodies and articles are parsed once.

    Columns: page_id, fetched_at, category, language, position, reason, item
    and the record fields.  ``read_time`` gives the time of an accepted
    ``publishedAt``, NULL for any other.
    """
    ok = _ok_pages(pages)
    elements = parsed_elements(F.col("_items"), F.col("_values"), lambda v, raw: _article_fields(v, raw, read_time))
    keep = ["page_id", "fetched_at", "category", "language"]
    return stage_elements(ok, elements, ~F.col("_valid_json"), F.col("body"), keep)


def _classified(pages: DataFrame) -> DataFrame:
    """Articles only (no page rows), each with its reason (NULL if valid)."""
    return stage_items(pages).where(F.col("position").isNotNull())


def accepted(staged: DataFrame, keep_item: bool = False, keep_position: bool = False) -> DataFrame:
    """Valid articles of a staging mapped to news records (columns of NORMALIZED_COLUMNS), repeats kept."""
    cols = [c for c in NORMALIZED_COLUMNS if c not in ("year", "month", "day")]
    extra = (["item"] if keep_item else []) + (["position"] if keep_position else [])
    return staged.where(F.col("reason").isNull()).select(*cols, *date_parts(F.col("timestamp")), *extra)


def rejected(staged: DataFrame) -> DataFrame:
    """Rejected pages and articles of a staging: page_id, position, reason, item."""
    return staged.where(F.col("reason").isNotNull()).select("page_id", "position", "reason", "item")


def normalize_articles(pages: DataFrame, keep_item: bool = False, keep_position: bool = False) -> DataFrame:
    """Valid articles mapped to news records, repeats kept (columns of NORMALIZED_COLUMNS)."""
    return accepted(stage_items(pages), keep_item, keep_position)


def quarantine(pages: DataFrame) -> DataFrame:
    """Rejected pages (invalid JSON body) and articles with their first failing reason."""
    return rejected(stage_items(pages))


def dedup_articles(normalized: DataFrame) -> DataFrame:
    """One row per article_id: earliest fetched_at, then lowest category, then lowest page_id."""
    return earliest_copy(normalized, "article_id", ["fetched_at", "category", "page_id"])


def records(articles: DataFrame) -> DataFrame:
    return articles.select(*RECORD_COLUMNS)


def _legacy_text(v: Column, path: str) -> Column:
    """A JSON value as the original sink stored it: strings as is, null or absent as
    the text ``null``, containers as the empty string, numbers and booleans as JSON."""
    k = kind(v, path)
    return (
        F.when(k.isNull() | (k == "VOID"), F.lit("null"))
        .when(k == "STRING", text_at(v, path))
        .when(k.startswith("ARRAY") | k.startswith("OBJECT"), F.lit(""))
        .otherwise(F.to_json(F.try_variant_get(v, path, "variant")))
    )


def legacy_text_coercion(articles_with_item: DataFrame) -> DataFrame:
    """Compatibility mode: text fields as the original sink wrote them (JSON null as ``null``)."""
    v = F.try_parse_json("item")
    author_kind = kind(v, "$.author")
    author_text = text_at(v, "$.author")
    author = (
        F.when(
            author_kind.isNull()
            | (author_kind == "VOID")
            | ((author_kind == "STRING") & (author_text == ""))
            | (F.to_json(F.try_variant_get(v, "$.author", "variant")) == "[]"),
            F.lit("Unknown"),
        )
        .otherwise(_legacy_text(v, "$.author"))
    )
    return articles_with_item.select(
        "article_id",
        _legacy_text(v, "$.title").alias("title"),
        _legacy_text(v, "$.content").alias("content"),
        _legacy_text(v, "$.source.name").alias("source"),
        author.alias("author"),
        _legacy_text(v, "$.url").alias("url"),
        "category",
        "timestamp",
    )


def clean_article_text(articles: DataFrame) -> DataFrame:
    """Content with markup removed, entities decoded and white space collapsed."""
    return articles.select("article_id", "content", clean_markup(F.col("content")).alias("clean_content"))


def ingest_metadata(articles: DataFrame) -> DataFrame:
    """Feed name, receipt time, receipt delay (whole seconds) and word count per article."""
    delay = F.expr("CAST((unix_micros(fetched_at) - unix_micros(timestamp)) DIV 1000000 AS BIGINT)")
    return articles.select(
        "article_id",
        F.lit("news").alias("feed"),
        F.col("fetched_at").alias("ingested_at"),
        delay.alias("delay_seconds"),
        count_words(F.col("content")).alias("word_count"),
    )


def top_headlines(
    articles: DataFrame,
    as_of: str = "2024-04-01 00:00:00",
    lookback_minutes: int = 15,
    n: int = 100,
) -> DataFrame:
    """The newest ``n`` English articles of the lookback per headline category.

    ``row_number() <= n`` is planned as a per-partition group limit before the
    shuffle on category, so only ``n`` rows per category and partition move.
    """
    end = as_of_literal(as_of)
    start = end - F.expr(f"INTERVAL {int(lookback_minutes)} MINUTES")
    cand = articles.where(
        (F.col("language") == "en")
        & F.col("category").isin(HEADLINE_CATEGORIES)
        & F.col("timestamp").between(start, end)
    )
    w = Window.partitionBy("category").orderBy(F.col("timestamp").desc(), F.col("article_id").asc())
    return (
        cand.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("category", F.col("rank").cast("int").alias("rank"), "article_id", "title", "source", "timestamp")
    )


def _article_tokens(articles: DataFrame) -> DataFrame:
    """(article_id, token) for every token of title then content."""
    return articles.select(
        "article_id",
        F.explode(F.concat(word_tokens(F.col("title")), word_tokens(F.col("content")))).alias("token"),
    )


def article_sentiment(articles: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Mean lexicon weight of matched tokens, its sign label and the match count."""
    lex = lexicon.select(F.lower("term").alias("token"), "weight")
    per_article = (
        _article_tokens(articles)
        .join(lex, "token")
        .groupBy("article_id")
        .agg(F.count(F.lit(1)).alias("matched"), F.avg("weight").alias("score"))
    )
    out = articles.select("article_id").join(per_article, "article_id", "left")
    score = F.coalesce(F.col("score"), F.lit(0.0))
    return out.select(
        "article_id",
        F.coalesce(F.col("matched"), F.lit(0)).cast("int").alias("matched"),
        score.alias("score"),
        F.when(score > 0, "positive").when(score < 0, "negative").otherwise("neutral").alias("label"),
    )


def article_categories(articles: DataFrame, topic_terms: DataFrame) -> DataFrame:
    """The news topic with most term hits per article (ties to the smallest name), else the feed's."""
    terms = topic_terms.where(F.col("scope") == "news").select("topic", F.col("term").alias("token")).distinct()
    hits = (
        _article_tokens(articles)
        .join(terms, "token")
        .groupBy("article_id", "topic")
        .agg(F.count(F.lit(1)).alias("hits"))
        .groupBy("article_id")
        .agg(F.min(F.struct((-F.col("hits")).alias("neg"), F.col("topic"))).alias("_best"))
    )
    out = articles.select("article_id", F.col("category").alias("feed_category")).join(hits, "article_id", "left")
    return out.select(
        "article_id",
        "feed_category",
        F.coalesce(F.col("_best.topic"), F.col("feed_category")).alias("category"),
        F.coalesce(-F.col("_best.neg"), F.lit(0)).cast("int").alias("best_hits"),
    )


# Field names of the other providers' article records.
PROVIDER_FIELDS = {
    "bulletin": {
        "title": "headline",
        "content": "body",
        "source": "outlet",
        "author": "byline",
        "category": "section",
        "url": "link",
        "published_at": "published",
    },
    "gazette": {
        "title": "name",
        "content": "text",
        "source": "publisher",
        "author": "creators",
        "category": "desk",
        "url": "permalink",
        "published_at": "issued",
    },
}
LAST_SECOND = 253402300799  # the end of year 9999


def _publish_text(v: Column, path: str) -> Column:
    """Publish time as the main feed writes it; whole numbers are seconds since 1970."""
    seconds = F.when(kind(v, path) == "BIGINT", F.try_variant_get(v, path, "bigint"))
    moment = F.timestamp_seconds(F.when(seconds.between(0, LAST_SECOND), seconds))
    return F.when(seconds.isNotNull(), F.date_format(moment, "yyyy-MM-dd'T'HH:mm:ss'Z'")).otherwise(text_at(v, path))


def stage_partner_articles(deliveries: DataFrame) -> DataFrame:
    """Other providers' deliveries as news records, each with the reason it is rejected (NULL if valid).

    Id, author default and time rules are those of the main feed, so an article
    that both deliver gets one id.  A list of authors is joined with commas.
    Records of a provider without listed field names are ``unknown_provider``.
    """
    v = F.col("_v")

    def field(name: str, read: Callable[[Column, str], Column]) -> Column:
        found = F.lit(None)
        for provider, names in PROVIDER_FIELDS.items():
            found = F.when(F.col("provider") == provider, read(v, f"$.{names[name]}")).otherwise(found)
        return found

    def author(v: Column, path: str) -> Column:
        names = F.array_join(F.try_variant_get(v, path, "array<string>"), ", ")
        return F.when(kind(v, path).startswith("ARRAY"), names).otherwise(text_at(v, path))

    required = [name for name in PROVIDER_FIELDS["bulletin"] if name != "category"]
    missing = reduce(or_, [~F.coalesce(field(name, key_present), F.lit(False)) for name in required])
    rows = deliveries.withColumn("_v", F.try_parse_json("record")).withColumn("_published", field("published_at", _publish_text))
    by, ts = field("author", author), strict_utc_timestamp(F.col("_published"))
    reason = (
        F.when(~F.coalesce(F.col("provider").isin(*PROVIDER_FIELDS), F.lit(False)), F.lit("unknown_provider"))
        .when(~is_object(v, "$"), F.lit("malformed"))
        .when(missing, F.lit("missing_field"))
        .when(ts.isNull(), F.lit("bad_timestamp"))
    )
    return rows.select(
        "item_id",
        "provider",
        "record",
        reason.alias("reason"),
        F.col("item_id").alias("page_id"),
        F.col("received_at").alias("fetched_at"),
        article_id(field("url", text_at), F.col("_published")).alias("article_id"),
        field("title", text_at).alias("title"),
        field("content", text_at).alias("content"),
        field("source", text_at).alias("source"),
        F.when(by.isNull() | (by == ""), F.lit("Unknown")).otherwise(by).alias("author"),
        field("category", text_at).alias("category"),
        F.lit(None).cast("string").alias("language"),
        field("url", text_at).alias("url"),
        ts.alias("timestamp"),
    )


def partner_quarantine(deliveries: DataFrame) -> DataFrame:
    """Other providers' deliveries that aren't valid articles, with the first reason."""
    return stage_partner_articles(deliveries).where(F.col("reason").isNotNull()).select("item_id", "provider", "reason", "record")


def combine_sources(main: DataFrame, *others: DataFrame) -> DataFrame:
    """The main feed's normalized rows plus adapted provider rows, one row per article id."""
    combined = main.select(*NORMALIZED_COLUMNS)
    for other in others:
        combined = combined.unionByName(other.select(*NORMALIZED_COLUMNS))
    return records(dedup_articles(combined))
