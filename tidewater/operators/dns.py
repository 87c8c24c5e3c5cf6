"""DNS feed: captured wire messages to decoded and flattened records, and DNS analytics.

Decoding runs the per-message helper of :mod:`tidewater.functions.dnswire` over
Arrow batches (``mapInArrow``); everything after it is built-in expressions,
joins, windows and aggregates.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.dnswire import Malformed, decode
from tidewater.functions.sketches import distinct_estimate
from tidewater.functions.times import date_parts
from tidewater.schemas import DNS_ANSWER, DNS_QUESTION

DECODED_SCHEMA = T.StructType(
    [
        T.StructField("capture_id", T.LongType()),
        T.StructField("captured_at", T.TimestampType()),
        T.StructField("client", T.StringType()),
        T.StructField("transport", T.StringType()),
        T.StructField("ok", T.BooleanType()),
        T.StructField("is_response", T.BooleanType()),
        T.StructField("message_id", T.IntegerType()),
        T.StructField("flags", T.IntegerType()),
        T.StructField("questions", T.ArrayType(DNS_QUESTION)),
        T.StructField("answers", T.ArrayType(DNS_ANSWER)),
    ]
)

_Q_ARROW = pa.list_(pa.struct([("name", pa.string()), ("type", pa.string()), ("class", pa.string())]))
_A_ARROW = pa.list_(
    pa.struct([("name", pa.string()), ("type", pa.string()), ("ttl", pa.int64()), ("data", pa.string())])
)


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        wires = batch.column("wire").to_pylist()
        transports = batch.column("transport").to_pylist()
        ok, resp, mid, flags, qs, ans = [], [], [], [], [], []
        for wire, transport in zip(wires, transports):
            try:
                if wire is None:
                    raise Malformed("no bytes")
                r, m, f, q, a = decode(wire, transport)
            except Malformed:
                ok.append(False)
                resp.append(None)
                mid.append(None)
                flags.append(None)
                qs.append(None)
                ans.append(None)
                continue
            ok.append(True)
            resp.append(r)
            mid.append(m)
            flags.append(f)
            qs.append([{"name": n, "type": t, "class": c} for n, t, c in q])
            ans.append([{"name": n, "type": t, "ttl": ttl, "data": d} for n, t, ttl, d in a])
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("capture_id"),
                batch.column("captured_at"),
                batch.column("client"),
                batch.column("transport"),
                pa.array(ok, pa.bool_()),
                pa.array(resp, pa.bool_()),
                pa.array(mid, pa.int32()),
                pa.array(flags, pa.int32()),
                pa.array(qs, _Q_ARROW),
                pa.array(ans, _A_ARROW),
            ],
            schema=pa.schema(
                [
                    ("capture_id", pa.int64()),
                    ("captured_at", batch.schema.field("captured_at").type),
                    ("client", pa.string()),
                    ("transport", pa.string()),
                    ("ok", pa.bool_()),
                    ("is_response", pa.bool_()),
                    ("message_id", pa.int32()),
                    ("flags", pa.int32()),
                    ("questions", _Q_ARROW),
                    ("answers", _A_ARROW),
                ]
            ),
        )


def decode_all(captures: DataFrame) -> DataFrame:
    """Every capture with ``ok`` and, when decodable, its header, questions and answers."""
    cols = captures.select("capture_id", "captured_at", "client", "transport", "wire")
    return cols.mapInArrow(_decode_batches, DECODED_SCHEMA)


MESSAGE_COLUMNS = [
    "capture_id",
    "captured_at",
    "client",
    "is_response",
    "message_id",
    "flags",
    "questions",
    "answers",
]


def decode_messages(captures: DataFrame) -> DataFrame:
    """Decoded messages (one row per capture that decodes)."""
    return decode_all(captures).where("ok").select(*MESSAGE_COLUMNS)


def quarantine(captures: DataFrame) -> DataFrame:
    """Captures that cannot be decoded, with reason ``malformed``."""
    return decode_all(captures).where(~F.col("ok")).select(
        "capture_id", "captured_at", "client", "transport", F.lit("malformed").alias("reason")
    )


def questions(messages: DataFrame) -> DataFrame:
    """One row per question with its position, is_response and captured_at."""
    return messages.select(
        "capture_id", "is_response", "captured_at", F.posexplode("questions").alias("position", "q")
    ).select(
        "capture_id",
        F.col("position").cast("int").alias("position"),
        "is_response",
        "captured_at",
        F.col("q.name").alias("name"),
        F.col("q.type").alias("type"),
        F.col("q.class").alias("class"),
    )


def answers(messages: DataFrame) -> DataFrame:
    """One row per answer record of every response, with its position and captured_at."""
    return messages.where("is_response").select(
        "capture_id", "captured_at", F.posexplode("answers").alias("position", "a")
    ).select(
        "capture_id",
        F.col("position").cast("int").alias("position"),
        "captured_at",
        F.col("a.name").alias("name"),
        F.col("a.type").alias("type"),
        F.col("a.ttl").alias("ttl"),
        F.col("a.data").alias("data"),
    )


def bare_name(name: Column) -> Column:
    """A DNS name lower-cased (ASCII letters) without its trailing dot."""
    return F.regexp_replace(F.translate(name, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), r"\.$", "")


def flat_columns() -> list[Column]:
    """domain, record_type and response derived from a decoded message."""
    first = F.try_element_at(F.col("questions"), F.lit(1))
    data = F.transform("answers", lambda a: a["data"])
    return [
        bare_name(first["name"]).alias("domain"),
        first["type"].alias("record_type"),
        F.when(F.size("answers") > 0, F.array_join(F.array_sort(data), ",")).alias("response"),
    ]


def flatten(messages: DataFrame) -> DataFrame:
    """capture_id, is_response and the stored fields domain, record_type, response."""
    return messages.select("capture_id", "is_response", *flat_columns())


def stored_records(messages: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Historical-tier rows: flattened fields, a deterministic query_id and UTC date parts.

    query_id is a SHA-256 of the capture's time, client and bytes' identity
    (its capture id), so every run gives every capture the same id.
    """
    query_id = F.sha2(
        F.concat_ws(
            "|",
            F.col("capture_id").cast("string"),
            F.date_format("captured_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"),
            F.col("client"),
        ),
        256,
    )
    return messages.select(
        "capture_id",
        query_id.alias("query_id"),
        *flat_columns(),
        F.col("captured_at").alias("timestamp"),
        *date_parts(F.col("captured_at")),
        *extra,
    )


def _with_flat(messages: DataFrame) -> DataFrame:
    return messages.select("*", *flat_columns(), F.expr("flags & 15").alias("rcode"))


def pair_messages(messages: DataFrame, timeout_seconds: int = 300) -> DataFrame:
    """Each query with its earliest matching response within ``timeout_seconds`` (inclusive).

    A response matches on client, message id, domain and record type.  Queries
    and responses of a key are cut into ``timeout_seconds`` time buckets; each
    response is also copied into the previous bucket, so a query only needs its
    own bucket.  Within a bucket, rows are ordered newest first and a running
    ``last(..., ignorenulls)`` gives each query the nearest response at or after
    it: one sort, linear in the rows, and no pairs are ever formed.
    """
    window_us = timeout_seconds * 1_000_000
    m = _with_flat(messages).where(F.size("questions") > 0)
    key = ["client", "message_id", "domain", "record_type"]
    bucket = F.expr(f"unix_micros(captured_at) DIV {window_us}")
    q = m.where(~F.col("is_response")).select(
        *key,
        bucket.alias("bucket"),
        F.lit(1).alias("kind"),
        "capture_id",
        "captured_at",
        F.lit(None).cast("struct<t: timestamp, id: bigint, rcode: int>").alias("resp"),
    )
    r = m.where("is_response").select(
        *key,
        F.explode(F.array(bucket, bucket - 1)).alias("bucket"),
        F.lit(0).alias("kind"),
        "capture_id",
        "captured_at",
        F.struct(
            F.col("captured_at").alias("t"), F.col("capture_id").alias("id"), F.col("rcode").alias("rcode")
        ).alias("resp"),
    )
    w = (
        Window.partitionBy(*key, "bucket")
        .orderBy(F.col("captured_at").desc(), F.col("kind").asc(), F.col("capture_id").desc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    nearest = q.unionByName(r).withColumn("_next", F.last("resp", ignorenulls=True).over(w))
    matched = F.col("_next.t") <= F.col("captured_at") + F.expr(f"INTERVAL {int(timeout_seconds)} SECONDS")
    return nearest.where(F.col("kind") == 1).select(
        F.col("capture_id").alias("query_capture_id"),
        "client",
        "message_id",
        "domain",
        "record_type",
        F.col("captured_at").alias("query_time"),
        F.when(matched, F.col("_next.id")).alias("response_capture_id"),
        F.when(matched, F.col("_next.t")).alias("response_time"),
        F.when(
            matched,
            (F.expr("unix_micros(_next.t)") - F.expr("unix_micros(captured_at)")) / F.lit(1_000_000.0),
        ).alias("latency_seconds"),
        F.when(matched, F.col("_next.rcode")).alias("rcode"),
    )


def longest_rule(domains: DataFrame, domain_rules: DataFrame) -> DataFrame:
    """``domains`` with ``_rule``, the listed rule with the longest suffix of ``domain`` (NULL if none matches).

    Suffixes match on label boundaries.  Rules are joined by their number of
    labels, one join each, so no row is multiplied or regrouped; a rule counts as a
    match whether or not it has a category or a reputation.
    """
    plain = F.regexp_replace(F.lower("suffix"), r"\.+$", "")
    rules = domain_rules.select(plain.alias("suffix"), "category", "reputation").groupBy("suffix").agg(F.min(F.struct("category", "reputation")).alias("r"))
    rules = rules.select("suffix", F.size(F.split("suffix", r"\.")).alias("labels"), F.struct("suffix", "r.*").alias("rule"))
    sizes = sorted((row.labels for row in rules.select("labels").distinct().collect()), reverse=True)  # a name has at most 127 labels
    found, matches = domains, []
    for labels in sizes:
        some = rules.where(F.col("labels") == labels).select(F.col("suffix").alias(f"_s{labels}"), F.col("rule").alias(f"_r{labels}"))
        ending = F.substring_index(F.regexp_replace(F.lower("domain"), r"\.+$", ""), ".", -labels)
        found = found.join(some, ending == F.col(f"_s{labels}"), "left")
        matches.append(F.col(f"_r{labels}"))
    rule = F.coalesce(*matches) if matches else F.lit(None).cast("struct<suffix: string, category: string, reputation: double>")
    return found.select(*[F.col(c) for c in domains.columns], rule.alias("_rule"))


def domain_reputation(messages: DataFrame, domain_rules: DataFrame) -> DataFrame:
    """Each record with a domain and the reputation of its longest listed suffix."""
    rows = flatten(messages).where(F.col("domain").isNotNull()).select("capture_id", "domain")
    return longest_rule(rows, domain_rules).select(
        "capture_id", "domain", F.col("_rule.suffix").alias("matched_suffix"), F.col("_rule.reputation").alias("reputation")
    )


def domain_categories(messages: DataFrame, domain_rules: DataFrame) -> DataFrame:
    """Each distinct queried domain with its top-level label, depth and longest-rule category."""
    domains = flatten(messages).where(F.col("domain").isNotNull()).select("domain").distinct()
    return longest_rule(domains, domain_rules).select(
        "domain",
        F.substring_index("domain", ".", -1).alias("tld"),
        F.size(F.split("domain", r"\.")).cast("int").alias("depth"),
        F.col("_rule.category").alias("category"),
    )


def ipv4_number(ip: Column) -> Column:
    """a.b.c.d as a*2^24 + b*2^16 + c*2^8 + d; NULL unless a dotted quad."""
    parts = F.split(ip, r"\.")
    valid = ip.rlike(r"^[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}$")
    num = (
        parts[0].cast("long") * 16777216
        + parts[1].cast("long") * 65536
        + parts[2].cast("long") * 256
        + parts[3].cast("long")
    )
    return F.when(valid, num)


def answer_geolocation(messages: DataFrame, ip_ranges: DataFrame) -> DataFrame:
    """Country of each A-record address from non-overlapping ranges (range join on /16 buckets).

    Each range is expanded into the /16 blocks it touches, so the join is an
    equi-join on the block followed by a ``between`` check; there is no
    nested-loop join.
    """
    a = answers(messages).where(F.col("type") == "A").select(
        "capture_id", "position", F.col("data").alias("ip"), ipv4_number(F.col("data")).alias("ip_number")
    )
    ranges = ip_ranges.select(
        "ip_start",
        "ip_end",
        "country",
        F.explode(F.sequence(F.shiftright("ip_start", 16), F.shiftright("ip_end", 16))).alias("r_block"),
    )
    joined = a.withColumn("block", F.shiftright("ip_number", 16)).join(
        ranges,
        (F.col("block") == F.col("r_block")) & F.col("ip_number").between(F.col("ip_start"), F.col("ip_end")),
        "left",
    )
    return joined.select("capture_id", "position", "ip", "ip_number", "country")


def rcode_summary(messages: DataFrame) -> DataFrame:
    """Responses and answered responses per UTC day, record type and response code."""
    m = _with_flat(messages).where("is_response")
    return m.groupBy(F.to_date("captured_at").alias("day"), "record_type", F.col("rcode").cast("int").alias("rcode")).agg(
        F.count(F.lit(1)).alias("responses"),
        F.count(F.when(F.size("answers") > 0, 1)).alias("answered"),
    )


def latency_quantiles(pairs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 response latency per record type (rank error 1/accuracy)."""
    answered = pairs.where(F.col("response_capture_id").isNotNull())
    q = F.percentile_approx("latency_seconds", [0.5, 0.9, 0.99], accuracy)
    return answered.groupBy("record_type").agg(F.count(F.lit(1)).alias("answered"), q.alias("_q")).select(
        "record_type",
        "answered",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def _queries(messages: DataFrame) -> DataFrame:
    return messages.where(~F.col("is_response")).select("capture_id", "captured_at", "client", *flat_columns()).where(
        F.col("domain").isNotNull()
    )


def approx_domain_clients(messages: DataFrame) -> DataFrame:
    """Queries and a HyperLogLog estimate of distinct clients per domain and UTC day."""
    return _queries(messages).groupBy("domain", F.to_date("captured_at").alias("day")).agg(
        F.count(F.lit(1)).alias("queries"), distinct_estimate("client").alias("est_clients")
    )


def _misra_gries(capacity: int):
    """Per-partition Misra-Gries summary of domain counts in at most ``capacity`` counters."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import pyarrow.compute as pc

        counters: dict[str, int] = {}
        for batch in batches:
            vc = pc.value_counts(batch.column("domain"))
            for d, c in zip(vc.field("values").to_pylist(), vc.field("counts").to_pylist()):
                if d is not None:
                    counters[d] = counters.get(d, 0) + c
            if len(counters) > capacity:
                cut = sorted(counters.values(), reverse=True)[capacity]
                counters = {d: c - cut for d, c in counters.items() if c > cut}
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(counters.keys()), pa.string()), pa.array(list(counters.values()), pa.int64())],
            names=["domain", "count"],
        )

    return run


def heavy_hitter_domains(messages: DataFrame, k: int = 20, capacity: int = 2000) -> DataFrame:
    """Approximate top-``k`` queried domains in one pass with bounded memory.

    Each partition keeps a Misra-Gries summary of ``capacity`` counters (an
    undercount of at most rows/capacity per domain); the mergeable summaries
    are summed per domain, so the total error stays within N/capacity.
    """
    summaries = _queries(messages).select("domain").mapInArrow(
        _misra_gries(capacity), "domain string, count bigint"
    )
    merged = summaries.groupBy("domain").agg(F.sum("count").alias("est_queries"))
    top = merged.orderBy(F.col("est_queries").desc(), F.col("domain").asc()).limit(k)
    w = Window.orderBy(F.col("est_queries").desc(), F.col("domain").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "domain", "est_queries")


def hourly_anomalies(messages: DataFrame, trailing_hours: int = 24, z: float = 3.0) -> DataFrame:
    """Domain-hours whose queries exceed the trailing mean plus ``z`` population standard deviations.

    Hours without queries count 0, so only hours with queries are materialised:
    a range frame over the hour number sums the counts and squared counts of
    the previous ``trailing_hours`` grid hours exactly (integers), and the mean
    and deviation follow from those sums.
    """
    q = _queries(messages)
    hourly = q.groupBy("domain", F.date_trunc("hour", "captured_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("queries")
    )
    start_no = q.agg(F.min(F.expr("unix_seconds(captured_at) DIV 3600"))).first()[0]
    if start_no is None:
        return hourly.select(
            "domain", "hour", "queries",
            F.lit(None).cast("double").alias("trailing_mean"),
            F.lit(None).cast("double").alias("trailing_std"),
        ).limit(0)
    hour_no = F.expr("CAST(unix_seconds(hour) DIV 3600 AS BIGINT)")
    w = Window.partitionBy("domain").orderBy("_h").rangeBetween(-trailing_hours, -1)
    n = float(trailing_hours)
    s1 = F.coalesce(F.sum("queries").over(w), F.lit(0))
    s2 = F.coalesce(F.sum(F.col("queries") * F.col("queries")).over(w), F.lit(0))
    stats = hourly.withColumn("_h", hour_no).select(
        "domain", "hour", "queries", "_h", s1.alias("s1"), s2.alias("s2")
    )
    mean = F.col("s1") / F.lit(n)
    std = F.sqrt(F.greatest(F.lit(0.0), (F.lit(n) * F.col("s2") - F.col("s1") * F.col("s1")).cast("double"))) / F.lit(n)
    out = stats.where(F.col("_h") >= F.lit(start_no + trailing_hours)).select(
        "domain", "hour", "queries", mean.alias("trailing_mean"), std.alias("trailing_std")
    )
    return out.where(F.col("queries") > F.col("trailing_mean") + F.lit(z) * F.col("trailing_std"))


def cname_chains(messages: DataFrame) -> DataFrame:
    """Follow CNAME answers from the question name to the final name and its addresses.

    The walk is an ``aggregate`` over at most one step per answer, so it stays
    a JVM-side expression; a repeated name stops it with a NULL final name.
    """
    m = messages.where(F.col("is_response") & (F.size("questions") > 0) & (F.size("answers") > 0))
    start = bare_name(F.col("questions")[0]["name"])
    init = F.struct(
        start.alias("cur"),
        F.lit(0).alias("hops"),
        F.array(start).alias("seen"),
        F.lit(False).alias("done"),
        F.lit(False).alias("loop"),
    )

    def step(acc: Column, _i: Column) -> Column:
        nxt = F.filter(
            F.col("answers"), lambda a: (a["type"] == "CNAME") & (bare_name(a["name"]) == acc["cur"])
        )
        target = bare_name(F.try_element_at(nxt, F.lit(1))["data"])
        stop = acc["done"] | target.isNull()
        repeat = F.array_contains(acc["seen"], target)
        return F.when(stop, F.struct(acc["cur"].alias("cur"), acc["hops"].alias("hops"), acc["seen"].alias("seen"), F.lit(True).alias("done"), acc["loop"].alias("loop"))).otherwise(
            F.struct(
                target.alias("cur"),
                (acc["hops"] + 1).alias("hops"),
                F.array_append(acc["seen"], target).alias("seen"),
                repeat.alias("done"),
                repeat.alias("loop"),
            )
        )

    walk = F.aggregate(F.sequence(F.lit(0), F.size("answers")), init, step)
    w = m.select("capture_id", start.alias("domain"), walk.alias("_w"), "answers")
    final = F.when(~F.col("_w.loop"), F.col("_w.cur"))
    addrs = F.array_sort(
        F.array_distinct(
            F.transform(
                F.filter(
                    "answers",
                    lambda a: a["type"].isin("A", "AAAA") & (bare_name(a["name"]) == F.col("_w.cur")),
                ),
                lambda a: a["data"],
            )
        )
    )
    return w.select(
        "capture_id",
        "domain",
        final.alias("final_name"),
        F.col("_w.hops").cast("int").alias("hops"),
        F.when(F.col("_w.loop"), F.array().cast("array<string>")).otherwise(addrs).alias("addresses"),
    )


def nxdomain_clients(messages: DataFrame, k: int = 10) -> DataFrame:
    """Per UTC day, the ``k`` clients receiving the most NXDOMAIN responses (ties by client).

    Many failed lookups from one host often mean a misconfiguration or
    generated domain names.  The per-day top-k is a group limit planned before
    the shuffle on day.
    """
    nx = _with_flat(messages).where(F.col("is_response") & (F.col("rcode") == 3))
    counts = nx.groupBy(F.to_date("captured_at").alias("day"), "client").agg(
        F.count(F.lit(1)).alias("nxdomain"), F.count_distinct("domain").alias("domains")
    )
    w = Window.partitionBy("day").orderBy(F.col("nxdomain").desc(), F.col("client").asc())
    return counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k).select(
        "day", "rank", "client", "nxdomain", "domains"
    )


def risky_clients(messages: DataFrame, domain_rules: DataFrame, risky: tuple[str, ...] = ("malware", "phishing")) -> DataFrame:
    """Clients that asked for a domain whose longest listed suffix has a risky category.

    Queries are counted per client and domain before anything is joined, so a
    domain with much traffic is one row per client.
    """
    asked = (
        messages.select("client", "captured_at", "is_response", *flat_columns())
        .where(~F.col("is_response") & F.col("domain").isNotNull())
        .groupBy("client", "domain")
        .agg(F.count(F.lit(1)).alias("n"), F.min("captured_at").alias("first"), F.max("captured_at").alias("last"))
    )
    listed = domain_categories(messages, domain_rules).where(F.col("category").isin(*risky)).select("domain", "category")
    hit = F.col("category").isNotNull()
    return (
        asked.join(listed, "domain", "left")
        .groupBy("client")
        .agg(
            F.sum("n").alias("queries"),
            F.sum(F.when(hit, F.col("n"))).alias("risky_queries"),
            F.count("category").alias("risky_domains"),
            F.min(F.when(hit, F.col("first"))).alias("first_seen"),
            F.max(F.when(hit, F.col("last"))).alias("last_seen"),
        )
        .where(F.col("risky_queries") > 0)
    )


NAMED_DATA = ("CNAME", "NS", "PTR", "MX")


def resolutions(messages: DataFrame) -> DataFrame:
    """``name, type, data, first_seen, last_seen, responses``: what each name resolved to, and when.

    Letter case doesn't matter in names, also where the data is one.  A response
    that repeats a record counts once; repeats go before any row is shuffled.
    """
    small = lambda text: F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    record = lambda a: F.struct(
        F.when(a["name"] == ".", ".").otherwise(bare_name(a["name"])).alias("name"),
        a["type"].alias("type"),
        F.when(a["type"].isin(*NAMED_DATA), small(a["data"])).otherwise(a["data"]).alias("data"),
    )
    seen = messages.where("is_response").select("captured_at", F.explode(F.array_distinct(F.transform("answers", record))).alias("r"))
    return seen.select("r.*", "captured_at").groupBy("name", "type", "data").agg(
        F.min("captured_at").alias("first_seen"), F.max("captured_at").alias("last_seen"), F.count(F.lit(1)).alias("responses")
    )
