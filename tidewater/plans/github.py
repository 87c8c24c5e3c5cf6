"""Runnable code-hosting jobs: each takes a session and the folder of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import github as gh
from tidewater.session import ensure_utc
from tidewater.sources.landed import read_table

AS_OF = "2024-04-01 00:00:00"


def _pages(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, root, "gh_pages")


def deduplicated_events(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """One row per event; with ``columns``, only these are shuffled beside the key and the receipt."""
    events = gh.normalize_events(_pages(spark, root))
    return gh.dedup_events(events.select("event_id", "fetched_at", "page_id", *columns) if columns else events)


def unwrap_github_pages(spark: SparkSession, root: str) -> DataFrame:
    return gh.unwrap_pages(_pages(spark, root))


def normalize_github(spark: SparkSession, root: str) -> DataFrame:
    return gh.normalize_events(_pages(spark, root))


def github_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return gh.quarantine(_pages(spark, root))


DEDUP_COLUMNS = [
    "event_id", "page_id", "fetched_at", "event_type", "repository", "user", "timestamp", "payload",
    "year", "month", "day",
]


def github_event_dedup(spark: SparkSession, root: str) -> DataFrame:
    return deduplicated_events(spark, root).select(*DEDUP_COLUMNS)


def repo_event_facets(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    return gh.repo_event_facets(
        deduplicated_events(spark, root, "timestamp", "repository", "event_type", "user"), as_of=as_of
    )


def event_categories(spark: SparkSession, root: str) -> DataFrame:
    return gh.categorize_events(deduplicated_events(spark, root, "event_type"))


def normalize_logins(spark: SparkSession, root: str) -> DataFrame:
    return gh.normalize_logins(deduplicated_events(spark, root, "user"))


def watchlist_events(spark: SparkSession, root: str) -> DataFrame:
    return gh.watchlist_events(deduplicated_events(spark, root), read_table(spark, root, "repos"))


def repository_metadata_join(spark: SparkSession, root: str) -> DataFrame:
    return gh.add_repository_metadata(
        deduplicated_events(spark, root, "event_type", "repository", "user", "timestamp"), read_table(spark, root, "repos")
    )


def language_daily_activity(spark: SparkSession, root: str) -> DataFrame:
    return gh.language_daily_activity(repository_metadata_join(spark, root))


def daily_commit_counts(spark: SparkSession, root: str) -> DataFrame:
    return gh.daily_commit_counts(deduplicated_events(spark, root))


def approx_daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    return gh.approx_daily_active_users(deduplicated_events(spark, root, "repository", "timestamp", "user"))


def user_activity_sessions(spark: SparkSession, root: str) -> DataFrame:
    return gh.user_activity_sessions(deduplicated_events(spark, root, "user", "timestamp", "repository"))


def commits_citing_papers(spark: SparkSession, root: str, n: int = 1000) -> DataFrame:
    from tidewater.plans import arxiv

    papers = arxiv.stored_papers(spark, root)
    return gh.commits_citing_papers(deduplicated_events(spark, root), papers, n=n)


def related_repositories(spark: SparkSession, root: str) -> DataFrame:
    return gh.related_repositories(deduplicated_events(spark, root, "repository", "user"))


def missed_event_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Times between the polls of a repository whose events no page lists, to be fetched again."""
    return gh.uncovered_times(gh.poll_spans(_pages(spark, root)))
