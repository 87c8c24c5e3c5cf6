"""Code-hosting event feed: landed API pages to event records, and event analytics.

A landed page is one poll of one repository; a 200 body is a JSON array of
event objects, newest first.  Overlapping polls and re-landed pages repeat
events, so every analytic here starts from :func:`dedup_events`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.jsontext import (
    explode_elements,
    is_object,
    key_present,
    kind,
    parsed_elements,
    quoted,
    stage_elements,
    text_at,
    whole_document,
)
from tidewater.functions.sketches import distinct_estimate
from tidewater.functions.times import as_of_literal, date_parts, strict_utc_timestamp
from tidewater.session import stored

RECORD_COLUMNS = [
    "event_id",
    "event_type",
    "repository",
    "user",
    "timestamp",
    "payload",
    "year",
    "month",
    "day",
]

# Event type groups of the dashboards; any other value (and NULL) is "other".
EVENT_CATEGORIES = {
    "PushEvent": "code",
    "CreateEvent": "code",
    "DeleteEvent": "code",
    "ReleaseEvent": "code",
    "PullRequestEvent": "review",
    "PullRequestReviewEvent": "review",
    "PullRequestReviewCommentEvent": "review",
    "IssuesEvent": "issue",
    "IssueCommentEvent": "issue",
    "WatchEvent": "community",
    "ForkEvent": "community",
    "MemberEvent": "community",
    "PublicEvent": "community",
    "GollumEvent": "community",
}

MAX_FACET_BUCKETS = 100_000


def _ok_pages(pages: DataFrame) -> DataFrame:
    values = F.try_variant_get(whole_document(F.col("body")), "$", "array<variant>")
    return pages.where(F.col("http_status") == 200).withColumns(
        {"_values": values, "_items": F.when(values.isNotNull(), F.from_json("body", "array<string>"))}
    )


def unwrap_pages(pages: DataFrame) -> DataFrame:
    """One row per element of each successful page's top-level JSON array.

    Columns: page_id, position, fetched_at, polled_repository, item.
    """
    ok = _ok_pages(pages).withColumn("polled_repository", F.get_json_object("request", "$.repository"))
    items = explode_elements(ok, parsed_elements(F.col("_items"), F.col("_values"), None), ["page_id", "fetched_at", "polled_repository"])
    return items.select("page_id", "position", "fetched_at", "polled_repository", "item")


def _event_fields(v: Column, raw: Column, read_time: Callable[[Column], Column] = strict_utc_timestamp) -> list[Column]:
    """Validity reason (NULL when valid) and record fields of one parsed event item."""
    item_is_object = is_object(v, "$")
    missing = (
        ~key_present(v, "$.id")
        | ~key_present(v, "$.type")
        | ~is_object(v, "$.repo")
        | ~key_present(v, "$.repo.name")
        | ~is_object(v, "$.actor")
        | ~key_present(v, "$.actor.login")
        | ~key_present(v, "$.created_at")
        | ~key_present(v, "$.payload")
    )
    ts = read_time(text_at(v, "$.created_at"))
    reason = (
        F.when(~item_is_object, F.lit("malformed"))
        .when(missing, F.lit("missing_field"))
        .when(ts.isNull(), F.lit("bad_timestamp"))
    )
    payload = F.from_json(raw, "payload string")["payload"]
    return [
        reason.alias("reason"),
        text_at(v, "$.id").alias("event_id"),
        text_at(v, "$.type").alias("event_type"),
        text_at(v, "$.repo.name").alias("repository"),
        text_at(v, "$.actor.login").alias("user"),
        ts.alias("timestamp"),
        F.when(kind(v, "$.payload") == "STRING", quoted(payload)).otherwise(payload).alias("payload"),
    ]


def stage_items(pages: DataFrame, read_time: Callable[[Column], Column] = strict_utc_timestamp) -> DataFrame:
    """Every item of the successful pages, plus one row per malformed page, each with its reason.

    Bodies and items are parsed once; :func:`accepted` and :func:`rejected`
    read the two outcomes from this one staging.  Columns: page_id,
    fetched_at, position, reason, item and the record fields.  ``read_time``
    gives the time of an accepted ``created_at``, NULL for any other.
    """
    ok = _ok_pages(pages)
    elements = parsed_elements(F.col("_items"), F.col("_values"), lambda v, raw: _event_fields(v, raw, read_time))
    return stage_elements(ok, elements, F.col("_items").isNull(), F.col("body"), ["page_id", "fetched_at"])


def _classified(pages: DataFrame) -> DataFrame:
    """Items only (no page rows), each with its reason (NULL if valid)."""
    return stage_items(pages).where(F.col("position").isNotNull())


def accepted(staged: DataFrame, keep_position: bool = False) -> DataFrame:
    """Valid items of a staging mapped to event records, repeats kept."""
    cols = [
        "page_id",
        "fetched_at",
        "event_id",
        "event_type",
        "repository",
        "user",
        "timestamp",
        "payload",
        *date_parts(F.col("timestamp")),
    ]
    if keep_position:
        cols.insert(1, "position")
    return staged.where(F.col("reason").isNull()).select(*cols)


def rejected(staged: DataFrame) -> DataFrame:
    """Rejected pages and items of a staging: page_id, position, reason, item."""
    return staged.where(F.col("reason").isNotNull()).select("page_id", "position", "reason", "item")


def normalize_events(pages: DataFrame, keep_position: bool = False) -> DataFrame:
    """Valid items mapped to event records, repeats kept.

    Columns: page_id, fetched_at, event_id, event_type, repository, user,
    timestamp, payload, year, month, day.
    """
    return accepted(stage_items(pages), keep_position)


def quarantine(pages: DataFrame) -> DataFrame:
    """Rejected pages and items with the first reason each fails.

    A 200 page whose body is not a JSON array gives one row with NULL position
    and the body as item; a rejected element gives its position and JSON text.
    Columns: page_id, position, reason, item.
    """
    return rejected(stage_items(pages))


def earliest_copy(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """One row per non-NULL ``key``: the copy that sorts first by ``order``, then by all columns.

    A min over a struct is a declarative aggregate, so copies are combined
    map-side before the shuffle on ``key``.
    """
    rest = [c for c in df.columns if c != key and c not in order]
    best = F.min(F.struct(*[F.col(c) for c in order + rest])).alias("_best")
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(best)
        .select(key, *[F.col(f"_best.{c}").alias(c) for c in order + rest])
        .select(*df.columns)
    )


def dedup_events(normalized: DataFrame) -> DataFrame:
    """One row per event_id: the copy with the earliest fetched_at, then lowest page_id."""
    return earliest_copy(normalized, "event_id", ["fetched_at", "page_id"])


def events_from_pages(pages: DataFrame) -> DataFrame:
    """Deduplicated event records (with page_id and fetched_at of the kept copy)."""
    return dedup_events(normalize_events(pages))


def records(events: DataFrame) -> DataFrame:
    """The stored record columns of deduplicated events."""
    return events.select(*RECORD_COLUMNS)


def repo_event_facets(
    events: DataFrame,
    as_of: str = "2024-04-01 00:00:00",
    repository: str | None = None,
    event_type: str | None = None,
    max_buckets: int = MAX_FACET_BUCKETS,
) -> DataFrame:
    """Events and distinct users per day, repository and event type over the last ten days.

    Fails when more than ``max_buckets`` groups would be returned.
    """
    end = as_of_literal(as_of)
    cond = (F.col("timestamp") >= end - F.expr("INTERVAL 10 DAYS")) & (F.col("timestamp") < end)
    if repository is not None:
        cond = cond & (F.col("repository") == repository)
    if event_type is not None:
        cond = cond & (F.col("event_type") == event_type)
    facets = (
        events.where(cond)
        .groupBy(
            F.to_date("timestamp").alias("event_date"),
            "repository",
            "event_type",
        )
        .agg(
            F.count(F.lit(1)).alias("n_events"),
            F.count_distinct("user").alias("n_users"),
        )
    )
    return guard_bucket_count(facets, max_buckets)


def guard_bucket_count(df: DataFrame, max_buckets: int) -> DataFrame:
    """Materialise a grouped result once and fail if it has more than ``max_buckets`` rows.

    The returned DataFrame stays cached; call ``unpersist()`` when done with it.
    """
    df = df.persist()
    if df.limit(max_buckets + 1).count() > max_buckets:
        df.unpersist()
        raise ValueError(f"facet query would return more than {max_buckets} buckets")
    return df


def categorize_events(events: DataFrame) -> DataFrame:
    """event_id, event_type and its group (code, review, issue, community, other)."""
    mapping = F.create_map(*[F.lit(x) for kv in EVENT_CATEGORIES.items() for x in kv])
    return events.select(
        "event_id",
        "event_type",
        F.coalesce(F.try_element_at(mapping, F.col("event_type")), F.lit("other")).alias("category"),
    )


def normalize_logins(events: DataFrame, *keep: str) -> DataFrame:
    """Lower-cased login with a trailing ``[bot]`` (any case) split off into ``is_bot``; ``keep`` names further columns."""
    user = F.col("user")
    is_bot = F.lower(user).endswith("[bot]")
    login = F.lower(F.when(is_bot, F.expr("substring(user, 1, char_length(user) - 5)")).otherwise(user))
    return events.select("event_id", "user", login.alias("login"), is_bot.alias("is_bot"), *keep)


def watchlist_events(events: DataFrame, repos: DataFrame) -> DataFrame:
    """Events of repositories on the monitoring list (exact, case-sensitive match).

    The list is a small lookup table; the semi join lets the planner broadcast
    it when its size allows and shuffle otherwise.
    """
    watched = repos.where(F.col("watched")).select("repository").distinct()
    return records(events).join(watched, "repository", "left_semi").select(*RECORD_COLUMNS)


def add_repository_metadata(events: DataFrame, repos: DataFrame) -> DataFrame:
    """Every event with its repository's language, stars and watch flag (NULL when unknown)."""
    meta = repos.select("repository", "language", "stars", "watched")
    return events.join(meta, "repository", "left").select(
        "event_id",
        "event_type",
        "repository",
        "user",
        "timestamp",
        "language",
        "stars",
        "watched",
    )


def language_daily_activity(enriched: DataFrame) -> DataFrame:
    """Events, distinct repositories and distinct users per UTC day and repository language."""
    return enriched.groupBy(F.to_date("timestamp").alias("day"), "language").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("repository").alias("repositories"),
        F.count_distinct("user").alias("users"),
    )


def _commit_count(payload: Column) -> Column:
    """Number of elements of the payload's ``commits`` array; 0 when absent or not an array."""
    commits = F.get_json_object(payload, "$.commits")
    return F.coalesce(
        F.when(commits.startswith("["), F.json_array_length(commits)), F.lit(0)
    ).cast("long")


def daily_commit_counts(events: DataFrame) -> DataFrame:
    """Pushes and pushed commits per repository and UTC day."""
    return (
        events.where(F.col("event_type") == "PushEvent")
        .groupBy("repository", F.to_date("timestamp").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("pushes"),
            F.sum(_commit_count(F.col("payload"))).alias("commits"),
        )
    )


def approx_daily_active_users(events: DataFrame) -> DataFrame:
    """Events and a HyperLogLog estimate of distinct users per repository and day."""
    return events.groupBy("repository", F.to_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        distinct_estimate("user").alias("est_users"),
    )


def user_activity_sessions(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Per-user sessions split by more than ``gap_minutes`` of silence.

    Sessions are an aggregate over ``session_window``; a session setting merges
    events into partial sessions before the shuffle on user.  Spark merges a session
    with the next event when that event starts at or before the session's end,
    so an event exactly ``gap_minutes`` after the previous one continues it.
    """
    events.sparkSession.conf.set("spark.sql.sessionWindow.merge.sessions.in.local.partition", "true")
    gap = f"{int(gap_minutes)} minutes"
    return (
        events.where(F.col("user").isNotNull())
        .groupBy("user", F.session_window("timestamp", gap).alias("_s"))
        .agg(
            F.min("timestamp").alias("session_start"),
            F.max("timestamp").alias("session_end"),
            F.count(F.lit(1)).alias("events"),
            F.size(F.collect_set("repository")).cast("long").alias("repositories"),
        )
        .select("user", "session_start", "session_end", "events", "repositories")
    )


# A paper citation in a commit message: "arxiv:" (any case) or ".../abs/" on the
# preprint host, then YYMM.NNNN(N) and an optional version.
CITATION_PATTERN = r"(?:(?i:arxiv:)|preprints\.example/abs/)([0-9]{4}\.[0-9]{4,5})(?:v[0-9]+)?"


def commits_citing_papers(events: DataFrame, paper_ids: DataFrame, n: int = 1000) -> DataFrame:
    """The latest ``n`` commits whose messages cite a paper id, one row per cited id.

    ``known`` tells whether the id is stored in the paper table.  The top-n cut
    is the report's purpose; Spark plans it as a per-partition top-k.
    """
    commits = events.where(F.col("event_type") == "PushEvent").select(
        "event_id",
        "repository",
        "timestamp",
        F.posexplode(
            F.from_json(
                F.get_json_object("payload", "$.commits"),
                "array<struct<sha: string, message: string>>",
            )
        ).alias("position", "c"),
    )
    citing = commits.select(
        "event_id",
        F.col("position").cast("int").alias("position"),
        F.col("c.sha").alias("sha"),
        "repository",
        "timestamp",
        F.array_distinct(F.regexp_extract_all(F.col("c.message"), F.lit(CITATION_PATTERN), 1)).alias(
            "paper_ids"
        ),
    ).where(F.size("paper_ids") > 0)
    latest = citing.orderBy(
        F.col("timestamp").desc(), F.col("event_id").desc(), F.col("position").asc()
    ).limit(n)
    cited = latest.select(
        "event_id", "position", "sha", "repository", "timestamp", F.explode("paper_ids").alias("paper_id")
    )
    known = paper_ids.select(F.col("id").alias("paper_id")).distinct().withColumn("known", F.lit(True))
    return cited.join(known, "paper_id", "left").select(
        "event_id",
        "position",
        "sha",
        "repository",
        "timestamp",
        "paper_id",
        F.coalesce("known", F.lit(False)).alias("known"),
    )


def related_repositories(events: DataFrame, n: int = 10) -> DataFrame:
    """For every repository, the ``n`` others that share the largest part of its users.

    Similarity is the number of shared users over the number of users of either
    repository; bots don't count.  Users are joined with themselves on the login,
    so the work grows with the square of the repositories one user is active in,
    not with the number of events; users of a single repository are left out of it.
    Pairs are counted and ranked by numbers that follow the order of the names, and
    only the related repositories that are kept get their names back.
    """
    people = normalize_logins(events.where(F.col("repository").isNotNull() & F.col("user").isNotNull()), "repository")
    active = stored(people.where(~F.col("is_bot")).select("repository", "login").distinct(), "active-users")
    sizes = active.groupBy("repository").agg(F.count(F.lit(1)).alias("users"))
    numbered = stored(sizes.orderBy("repository").withColumn("number", F.monotonically_increasing_id()), "repositories")
    several = active.groupBy("login").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select("login")
    linking = active.join(several, "login", "left_semi").join(numbered, "repository").select("login", "number", "users")
    others = linking.select("login", F.col("number").alias("other"), F.col("users").alias("other_users"))
    shared = (
        linking.join(others, "login")
        .where(F.col("number") < F.col("other"))
        .groupBy("number", "other", "users", "other_users")
        .agg(F.count(F.lit(1)).alias("shared_users"))
    )
    union = F.col("users") + F.col("other_users") - F.col("shared_users")
    scored = shared.select("number", "other", "shared_users", (F.col("shared_users") / union).alias("similarity"))
    both = scored.unionByName(scored.select(F.col("other").alias("number"), F.col("number").alias("other"), "shared_users", "similarity"))
    best = Window.partitionBy("number").orderBy(F.desc("similarity"), "other")
    kept = both.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)
    return (
        kept.join(numbered.select("number", "repository"), "number")
        .join(numbered.select(F.col("number").alias("other"), F.col("repository").alias("related")), "other")
        .select("repository", "rank", "related", "shared_users", "similarity")
    )


def poll_spans(pages: DataFrame) -> DataFrame:
    """``repository, start, end``: the time between the first and the last event of every page.

    A page lists the events of the polled repository without gaps.  Pages that
    name no repository or hold no valid event cover nothing.
    """
    polled = _ok_pages(pages).withColumn("polled", F.get_json_object("request", "$.repository"))
    events = explode_elements(polled, parsed_elements(F.col("_items"), F.col("_values"), _event_fields), ["page_id", "polled"])
    valid = events.where(F.col("reason").isNull() & F.col("polled").isNotNull())
    return valid.groupBy("page_id", F.col("polled").alias("repository")).agg(
        F.min("timestamp").alias("start"), F.max("timestamp").alias("end")
    ).drop("page_id")


def uncovered_times(spans: DataFrame) -> DataFrame:
    """``repository, gap_start, gap_end, gap_seconds``: times between a repository's spans that none of them covers.

    A gap ends where a span starts after all earlier ones have ended.  How far
    the spans of earlier days reach is one value a day, so a task orders the
    spans of one repository and day, never a repository's whole history.
    """
    spans = spans.withColumn("day", F.to_date("start"))
    days = spans.groupBy("repository", "day").agg(F.max("end").alias("end"))
    earlier = Window.partitionBy("repository").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    reached = days.select("repository", "day", F.max("end").over(earlier).alias("reached"))
    within = Window.partitionBy("repository", "day").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    covered = spans.join(reached, ["repository", "day"]).withColumn("covered", F.greatest("reached", F.max("end").over(within)))
    return covered.where(F.col("start") > F.col("covered")).select(
        "repository",
        F.col("covered").alias("gap_start"),
        F.col("start").alias("gap_end"),
        (F.unix_seconds("start") - F.unix_seconds("covered")).alias("gap_seconds"),
    )
