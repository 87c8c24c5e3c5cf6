"""Research-paper feed: landed Atom listings to paper records, and paper analytics.

Listings overlap and re-list papers as later versions, so analytics start from
:func:`dedup_papers`, which keeps one row per bare id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.text import collapse_space, word_tokens
from tidewater.functions.times import as_of_literal, date_parts, strict_utc_timestamp
from tidewater.operators.github import earliest_copy

RECORD_COLUMNS = [
    "id",
    "title",
    "abstract",
    "authors",
    "category",
    "timestamp",
    "year",
    "month",
    "day",
]

ATOM_SCHEMA = (
    "entry array<struct<id: string, title: string, summary: string, published: string, "
    "author: array<struct<name: string>>, category: array<struct<_term: string>>>>, "
    "_corrupt_record string"
)


def _ok_pages(pages: DataFrame) -> DataFrame:
    feed = F.from_xml(
        "body",
        ATOM_SCHEMA,
        {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"},
    )
    return pages.where(F.col("http_status") == 200).select(
        "page_id",
        "fetched_at",
        "body",
        F.when(F.trim(F.coalesce("body", F.lit(""))) != "", feed).alias("_feed"),
    ).withColumn(
        "_malformed", F.col("_feed").isNull() | F.col("_feed._corrupt_record").isNotNull()
    )


def stage_entries(pages: DataFrame) -> DataFrame:
    """Every entry of the well-formed 200 pages, plus one row per malformed page,
    each with its first failing reason (NULL if valid); bodies are parsed once.

    Columns: page_id, fetched_at, entry_index, reason, entry and the paper fields.
    """
    ok = _ok_pages(pages)
    pre = ok.select(
        "page_id", "fetched_at", "_malformed", F.when(~F.col("_malformed"), F.col("_feed.entry")).alias("_arr")
    )
    e = pre.select(
        "page_id", "fetched_at", "_malformed", F.posexplode_outer("_arr").alias("entry_index", "e")
    ).where(F.col("entry_index").isNotNull() | F.col("_malformed"))
    published = F.trim(F.col("e.published"))
    ts = strict_utc_timestamp(published)
    reason = (
        F.when(F.col("_malformed"), F.lit("malformed"))
        .when(F.col("e.id").isNull() | F.col("e.title").isNull(), F.lit("missing_field"))
        .when(ts.isNull(), F.lit("bad_timestamp"))
    )
    after_abs = F.substring_index(F.trim(F.col("e.id")), "/abs/", -1)
    version = F.expr("try_cast(nullif(regexp_extract(_after_abs, 'v([0-9]+)$', 1), '') AS INT)")
    return e.withColumn("_after_abs", after_abs).select(
        "page_id",
        "fetched_at",
        F.col("entry_index").cast("int").alias("entry_index"),
        reason.alias("reason"),
        F.col("e.id").alias("entry"),
        F.regexp_replace("_after_abs", r"v[0-9]+$", "").alias("id"),
        F.coalesce(version, F.lit(1)).alias("version"),
        collapse_space(F.col("e.title")).alias("title"),
        collapse_space(F.col("e.summary")).alias("abstract"),
        F.filter(
            F.transform(F.coalesce(F.col("e.author"), F.array()), lambda a: collapse_space(a["name"])),
            lambda n: n.isNotNull(),
        ).alias("authors"),
        F.col("e.category")[0]["_term"].alias("category"),
        ts.alias("timestamp"),
    )


def _entries(pages: DataFrame) -> DataFrame:
    """Entries only (no page rows), each with its reason (NULL if valid)."""
    return stage_entries(pages).where(F.col("entry_index").isNotNull())


def accepted(staged: DataFrame) -> DataFrame:
    """Valid entries of a staging as paper rows, repeats kept."""
    return staged.where(F.col("reason").isNull()).select(
        "page_id",
        "fetched_at",
        "id",
        "version",
        "title",
        "abstract",
        "authors",
        "category",
        "timestamp",
        *date_parts(F.col("timestamp")),
    )


def rejected(staged: DataFrame) -> DataFrame:
    """Malformed pages (entry_index NULL) and rejected entries of a staging."""
    return staged.where(F.col("reason").isNotNull()).select(
        "page_id", "entry_index", "reason", F.when(F.col("reason") != "malformed", F.col("entry")).alias("entry")
    )


def parse_atom(pages: DataFrame) -> DataFrame:
    """One paper row per valid Atom entry of well-formed 200 pages, repeats kept.

    Columns: page_id, fetched_at, id, version, title, abstract, authors,
    category, timestamp, year, month, day.
    """
    return accepted(stage_entries(pages))


def quarantine(pages: DataFrame) -> DataFrame:
    """Malformed 200 pages (entry_index NULL) and rejected entries with their first reason."""
    return rejected(stage_entries(pages))


def dedup_papers(parsed: DataFrame) -> DataFrame:
    """One row per bare id: earliest fetched_at, then lowest page_id, then lowest version."""
    return earliest_copy(parsed, "id", ["fetched_at", "page_id", "version"])


def records(papers: DataFrame) -> DataFrame:
    return papers.select(*RECORD_COLUMNS)


def _normalize_name(name: Column) -> Column:
    one_comma = F.size(F.split(name, ",")) == 2
    parts = F.split(name, ",")
    swapped = F.concat_ws(" ", F.trim(parts[1]), F.trim(parts[0]))
    return F.when(one_comma, swapped).otherwise(name)


def normalize_authors(papers: DataFrame) -> DataFrame:
    """Author names trimmed, white space collapsed, ``Last, First`` turned to ``First Last``,
    empty names and later repeats dropped (first-occurrence order kept)."""
    cleaned = F.transform(
        F.coalesce(F.col("authors"), F.array().cast("array<string>")),
        lambda a: collapse_space(_normalize_name(collapse_space(a))),
    )
    normalized = F.array_distinct(F.filter(cleaned, lambda a: a.isNotNull() & (a != "")))
    return papers.select("id", "authors", normalized.alias("normalized_authors"))


def paper_topics(papers: DataFrame, topic_terms: DataFrame) -> DataFrame:
    """Sorted distinct research topics having a term among each abstract's tokens."""
    terms = topic_terms.where(F.col("scope") == "arxiv").select("topic", F.lower("term").alias("token")).distinct()
    tokens = papers.select("id", F.explode(F.array_distinct(word_tokens(F.col("abstract")))).alias("token"))
    hits = tokens.join(terms, "token").groupBy("id").agg(F.array_sort(F.collect_set("topic")).alias("topics"))
    return papers.select("id").join(hits, "id", "left").select(
        "id", F.coalesce("topics", F.array().cast("array<string>")).alias("topics")
    )


def recent_papers(papers: DataFrame, as_of: str = "2024-04-01 00:00:00", n: int = 100) -> DataFrame:
    """The ``n`` newest papers from the start of yesterday to the end of today (UTC days of as_of)."""
    day = F.to_date(as_of_literal(as_of))
    start = F.to_timestamp(F.date_sub(day, 1))
    end = F.to_timestamp(F.date_add(day, 1))
    cand = papers.where((F.col("timestamp") >= start) & (F.col("timestamp") < end))
    w = Window.orderBy(F.col("timestamp").desc(), F.col("id").asc())
    top = cand.orderBy(F.col("timestamp").desc(), F.col("id").asc()).limit(n)
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "id", "title", "category", "timestamp"
    )


def category_year_over_year(papers: DataFrame) -> DataFrame:
    """Papers per category and year, share of the year, and change from the previous year."""
    counts = papers.groupBy("category", "year").agg(F.count(F.lit(1)).alias("papers"))
    year_total = Window.partitionBy("year")
    cur = counts.withColumn("share", F.col("papers") / F.sum("papers").over(year_total)).alias("cur")
    prev = counts.select(
        F.col("category").alias("p_category"),
        (F.col("year") + 1).alias("p_year"),
        F.col("papers").alias("prev_papers"),
    )
    joined = cur.join(
        prev, (F.col("year") == F.col("p_year")) & F.col("category").eqNullSafe(F.col("p_category")), "left"
    )
    return joined.select(
        "category",
        F.col("year").cast("int").alias("year"),
        "papers",
        "share",
        "prev_papers",
        (F.col("papers") - F.col("prev_papers")).alias("change"),
    )


def period_trends(papers: DataFrame) -> DataFrame:
    """Paper counts per category by month with quarter, year and all-time subtotals."""
    base = papers.select(
        "category",
        F.year("timestamp").cast("int").alias("year"),
        F.quarter("timestamp").cast("int").alias("quarter"),
        F.month("timestamp").cast("int").alias("month"),
    )
    rolled = base.rollup("category", "year", "quarter", "month").agg(
        F.count(F.lit(1)).alias("papers"), F.grouping_id().alias("_g")
    )
    level = (
        F.when(F.col("_g") == 0, "month")
        .when(F.col("_g") == 1, "quarter")
        .when(F.col("_g") == 3, "year")
        .when(F.col("_g") == 7, "all")
    )
    return rolled.where(F.col("_g") < 15).select(
        "category", "year", "quarter", "month", level.alias("level"), "papers"
    )


def paper_revisions(papers: DataFrame) -> DataFrame:
    """Every version of every paper: when it was first seen and what changed from the version before.

    ``papers`` are parsed entries with repeats; the earliest copy of a version
    counts.  A null text equals a null text.
    """
    first = F.min(F.struct("fetched_at", "page_id", "title", "abstract")).alias("first")
    versions = papers.groupBy("id", "version").agg(first).select("id", "version", "first.*")
    history = Window.partitionBy("id").orderBy("version")
    before = F.lag(F.struct("version", "title", "abstract")).over(history)
    seen = versions.withColumn("_before", before).withColumn("is_current", F.lead("version").over(history).isNull())

    def changed(text: str) -> Column:
        differs = ~F.col(text).eqNullSafe(F.col(f"_before.{text}"))
        return F.when(F.col("_before").isNotNull(), differs).alias(f"{text}_changed")

    return seen.select(
        "id",
        "version",
        F.col("fetched_at").alias("first_seen"),
        "title",
        "abstract",
        F.col("_before.version").alias("previous_version"),
        changed("title"),
        changed("abstract"),
        "is_current",
    )


def stage_export(export: DataFrame) -> DataFrame:
    """Rows of a bulk paper export as paper records, each with the reason it is incomplete (NULL if it isn't)."""
    incomplete = F.col("paper_id").isNull() | F.col("title").isNull() | F.col("submitted_at").isNull()
    return export.select(
        "record_id",
        "version",
        F.when(incomplete, F.lit("missing_field")).alias("reason"),
        F.to_json(F.struct(*export.columns)).alias("entry"),
        F.col("paper_id").alias("id"),
        collapse_space(F.col("title")).alias("title"),
        collapse_space(F.col("abstract")).alias("abstract"),
        F.transform("authors", collapse_space).alias("authors"),
        F.when(F.trim("categories") != "", F.split(F.trim("categories"), r"\s+")[0]).alias("category"),
        F.col("submitted_at").alias("timestamp"),
        *date_parts(F.col("submitted_at")),
    )


def accepted_export(staged: DataFrame) -> DataFrame:
    return staged.where(F.col("reason").isNull()).select("record_id", "version", *RECORD_COLUMNS)


def rejected_export(staged: DataFrame) -> DataFrame:
    """Incomplete export rows in the feed's quarantine columns; entry index -1 marks a row of an export."""
    return staged.where(F.col("reason").isNotNull()).select(
        F.col("record_id").alias("page_id"), F.lit(-1).alias("entry_index"), "reason", "entry"
    )
