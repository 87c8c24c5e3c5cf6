"""Whole-feed batch jobs and cross-feed reports.

Each ``*_feed_ingest`` job validates, deduplicates and stores one landed table
in a fresh folder under the shared checkpoint root and returns the historical
table read back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import arxiv, dns, forecast, github, news
from tidewater.operators.github import earliest_copy
from tidewater.plans.ingest import FEEDS, load_paper_export, read_cold, read_hot, replay_quarantine, run_feed_ingest
from tidewater.session import ensure_utc, parts_of, shared_dir, shuffle_tasks, stored
from tidewater.sources.landed import read_table

AS_OF = "2024-04-01 00:00:00"
LANDED = {"github": "gh_pages", "news": "news_pages", "arxiv": "arxiv_pages", "dns": "dns_captures"}


def feed_ingest(spark: SparkSession, root: str, feed: str, as_of: str = AS_OF, out_dir: str | None = None) -> DataFrame:
    ensure_utc(spark)
    out = out_dir or shared_dir(spark, f"{feed}-ingest")
    return run_feed_ingest(spark, read_table(spark, root, LANDED[feed]), out, feed, as_of=as_of)


def github_feed_ingest(spark: SparkSession, root: str) -> DataFrame:
    return feed_ingest(spark, root, "github")


def news_feed_ingest(spark: SparkSession, root: str) -> DataFrame:
    return feed_ingest(spark, root, "news")


def arxiv_feed_ingest(spark: SparkSession, root: str) -> DataFrame:
    return feed_ingest(spark, root, "arxiv")


def dns_feed_ingest(spark: SparkSession, root: str) -> DataFrame:
    return feed_ingest(spark, root, "dns")


def paper_history_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Load the bulk export of older papers beside the papers the feed has stored."""
    out = shared_dir(spark, "paper-history")
    feed_ingest(spark, root, "arxiv", out_dir=out)
    load_paper_export(spark, read_table(spark, root, "paper_export"), out)
    return read_cold(spark, out, FEEDS["arxiv"])


def stored_records(spark: SparkSession, root: str, feed: str) -> DataFrame:
    """The rows a fresh ingest of ``feed`` stores, computed without writing them."""
    ensure_utc(spark)
    landed = read_table(spark, root, LANDED[feed])
    if feed == "github":
        return github.records(github.events_from_pages(landed))
    if feed == "news":
        return news.records(news.dedup_articles(news.normalize_articles(landed)))
    if feed == "arxiv":
        return arxiv.records(arxiv.dedup_papers(arxiv.parse_atom(landed)))
    return dns.stored_records(dns.decode_messages(landed))


def stored_times(spark: SparkSession, root: str, feed: str) -> DataFrame:
    """Key and time of the rows a fresh ingest stores; no text is shuffled to find repeats."""
    spec = FEEDS[feed]
    if spec.unique_key:
        return stored_records(spark, root, feed).select(spec.key, "timestamp")
    ensure_utc(spark)
    valid = spec.accept(spec.stage(read_table(spark, root, LANDED[feed])))
    return earliest_copy(valid.select(spec.key, *spec.order, "timestamp"), spec.key, spec.order).select(spec.key, "timestamp")


def feed_daily_volume(spark: SparkSession, root: str) -> DataFrame:
    """Stored records per feed and UTC event day across the four feeds."""
    parts = [
        stored_times(spark, root, feed).select(F.lit(feed).alias("feed"), F.to_date("timestamp").alias("day"))
        for feed in ("github", "news", "arxiv", "dns")
    ]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy("feed", "day").agg(F.count(F.lit(1)).alias("records"))


ZONED = "yyyy-MM-dd'T'HH:mm:ss'Z'"
TIME_FORMATS = {"github": ZONED, "news": ZONED, "arxiv": ZONED, "dns": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def message_text(df: DataFrame, feed: str) -> Column:
    """A record as the JSON text of its topic message, with null fields."""
    time = F.date_format("timestamp", TIME_FORMATS[feed]).alias("timestamp")
    return F.to_json(F.struct(*[time if c == "timestamp" else F.col(c) for c in df.columns]), {"ignoreNullFields": "false"})


def feed_topic_messages(spark: SparkSession, root: str) -> DataFrame:
    """Every stored record of the four feeds as an unkeyed UTF-8 JSON message for its topic."""
    out = None
    for feed, key in (("github", "event_id"), ("news", "article_id"), ("arxiv", "id"), ("dns", "query_id")):
        rows = stored_records(spark, root, feed)
        msgs = rows.select(
            F.lit(FEEDS[feed].topic).alias("topic"), F.col(key).cast("string").alias("record_id"), message_text(rows, feed).alias("value")
        )
        out = msgs if out is None else out.unionByName(msgs)
    return out


def records_in_tiers(spark: SparkSession, tables: str, as_of: str = AS_OF) -> DataFrame:
    """Every record in the historical tables of all feeds, and whether the recent table holds it too."""
    out = None
    for feed, spec in FEEDS.items():
        cold = read_cold(spark, tables, spec)
        recent = read_hot(spark, tables, spec, as_of).select(F.col(spec.key).alias("_recent"))
        rows = cold.select(
            F.lit(spec.topic).alias("topic"),
            F.col(spec.key).alias("_key"),
            F.col(spec.key).cast("string").alias("record_id"),
            "timestamp",
            message_text(cold, feed).alias("record"),
        )
        if (parts := parts_of(cold)) > shuffle_tasks(spark):
            rows = rows.repartition(parts, "_key")  # the join keeps these parts, so a task's share doesn't grow
        rows = rows.join(recent, F.col("_key") == F.col("_recent"), "left")
        rows = rows.withColumn("in_hot", F.col("_recent").isNotNull()).drop("_key", "_recent")
        out = rows if out is None else out.unionByName(rows)
    return out


def _audit_rows(spark: SparkSession, root: str, feed: str) -> tuple[DataFrame, DataFrame]:
    """(pages per day, per-item rows with day, reason and kept flag) for one feed."""
    landed = read_table(spark, root, LANDED[feed])
    when = "captured_at" if feed == "dns" else "fetched_at"
    pages = landed.select(F.lit(feed).alias("feed"), F.to_date(when).alias("day"))
    if feed == "github":
        items = github._classified(landed).select("page_id", "position", "fetched_at", "reason", "event_id")
        kept = github.dedup_events(github.normalize_events(landed, keep_position=True)).select(
            "page_id", "position", F.lit(True).alias("kept")
        )
        items = items.join(kept, ["page_id", "position"], "left")
    elif feed == "news":
        items = news._classified(landed).select("page_id", "position", "fetched_at", "reason", "article_id")
        normalized = news._classified(landed).where(F.col("reason").isNull()).select(
            "page_id", "position", "fetched_at", "category", "article_id"
        )
        kept = news.dedup_articles(normalized).select("page_id", "position", F.lit(True).alias("kept"))
        items = items.join(kept, ["page_id", "position"], "left")
    elif feed == "arxiv":
        entries = arxiv._entries(landed)
        items = entries.select("page_id", F.col("entry_index").alias("position"), "fetched_at", "reason")
        valid = entries.where(F.col("reason").isNull()).select(
            "page_id", "fetched_at", "version", "id", F.col("entry_index").alias("position")
        )
        kept = arxiv.dedup_papers(valid).select("page_id", "position", F.lit(True).alias("kept"))
        items = items.join(kept, ["page_id", "position"], "left")
    else:
        decoded = dns.decode_all(landed)
        items = decoded.select(
            F.col("captured_at").alias("fetched_at"),
            F.when(~F.col("ok"), F.lit("malformed")).alias("reason"),
            F.col("ok").alias("kept"),
        )
    rows = items.select(
        F.lit(feed).alias("feed"), F.to_date("fetched_at").alias("day"), "reason", F.coalesce("kept", F.lit(False)).alias("kept")
    )
    return pages, rows


def ingest_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per feed and landing day: pages, items, accepted, rejected by reason, and duplicates dropped."""
    ensure_utc(spark)
    totals = None
    for feed in ("github", "news", "arxiv", "dns"):
        pages, rows = _audit_rows(spark, root, feed)
        p = pages.groupBy("feed", "day").agg(F.count(F.lit(1)).alias("pages"))
        r = rows.groupBy("feed", "day").agg(
            F.count(F.lit(1)).alias("items"),
            F.count(F.when(F.col("reason").isNull(), 1)).alias("accepted"),
            F.count(F.when(F.col("reason") == "malformed", 1)).alias("malformed"),
            F.count(F.when(F.col("reason") == "missing_field", 1)).alias("missing_field"),
            F.count(F.when(F.col("reason") == "bad_timestamp", 1)).alias("bad_timestamp"),
            F.count(F.when(F.col("reason").isNull() & ~F.col("kept"), 1)).alias("duplicates"),
        )
        t = p.join(r, ["feed", "day"], "full")
        totals = t if totals is None else totals.unionByName(t)
    counts = ["pages", "items", "accepted", "malformed", "missing_field", "bad_timestamp", "duplicates"]
    return totals.select("feed", "day", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts])


def feed_freshness(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Receipt delay of the stored records per feed and event day: approximate
    median, 90th and 99th percentile of (first fetch - event time) in seconds.

    Shows how far behind real time each poller runs; the kept copy of each
    record is its first receipt.
    """
    ensure_utc(spark)
    parts = []
    for feed, kept in (
        ("github", github.events_from_pages(read_table(spark, root, "gh_pages"))),
        ("news", news.dedup_articles(news.normalize_articles(read_table(spark, root, "news_pages")))),
        ("arxiv", arxiv.dedup_papers(arxiv.parse_atom(read_table(spark, root, "arxiv_pages")))),
    ):
        delay = (F.unix_micros("fetched_at") - F.unix_micros("timestamp")) / F.lit(1_000_000.0)
        parts.append(kept.select(F.lit(feed).alias("feed"), F.to_date("timestamp").alias("day"), delay.alias("delay")))
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2])
    q = F.percentile_approx("delay", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("feed", "day").agg(F.count(F.lit(1)).alias("records"), q.alias("_q")).select(
        "feed",
        "day",
        "records",
        F.col("_q")[0].alias("p50_delay_seconds"),
        F.col("_q")[1].alias("p90_delay_seconds"),
        F.col("_q")[2].alias("p99_delay_seconds"),
    )


def quarantine_replay(spark: SparkSession, root: str) -> DataFrame:
    """Add the rejected events and articles whose only fault is another valid form of time to the stored ones."""
    out, added = shared_dir(spark, "replay"), []
    for feed in ("github", "news"):
        feed_ingest(spark, root, feed, out_dir=out)
        added.append(replay_quarantine(spark, read_table(spark, root, LANDED[feed]), out, feed))
    return added[0].unionByName(added[1])


def feed_volume_forecast(spark: SparkSession, root: str, start: str = "2024-03-25 00:00:00") -> DataFrame:
    """Expected and true records per feed and hour in the week from ``start`` on, learned from the weeks before."""
    times = [stored_times(spark, root, feed).select(F.lit(feed).alias("feed"), "timestamp") for feed in FEEDS]
    counts = stored(forecast.hourly_counts(reduce(DataFrame.unionByName, times)), "hourly-counts")
    model = stored(forecast.fit(counts, start), "volume-model")
    ahead = forecast.forecast(model, list(FEEDS), start).join(counts, ["feed", "hour"], "left")
    return ahead.select("feed", "hour", F.coalesce("records", F.lit(0)).alias("records"), "forecast")
