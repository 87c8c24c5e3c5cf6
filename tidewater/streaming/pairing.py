"""Continuous pairing of DNS queries with their responses.

A stream-to-stream outer join matches each query with the responses of its key
within the timeout, and an aggregate keeps the earliest one.  Spark holds one state
row per open query and per response that may still be wanted, spread over all tasks
by key, and drops them as the watermark passes.  A query is emitted exactly once,
when event time has passed its window: by then every response inside it has arrived,
and an unanswered query is reported as such.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators import dns

KEY = ["client", "message_id", "domain", "record_type"]


def pair_stream(captures: DataFrame, timeout_seconds: int = 300, delay: str = "0 seconds") -> DataFrame:
    """Final query/response pairs from a stream of captures (append mode).

    Event time is what both sides have reached: any message moves the query side on,
    any message the response side as well.  So the two row filters also name the
    event time, which keeps the optimizer from moving them below the watermark, where
    dropped rows would no longer count.
    """
    messages = dns.decode_messages(captures).select(
        "capture_id", "captured_at", "client", "message_id", "is_response", F.size("questions").alias("asked"), *dns.flat_columns(), F.expr("flags & 15").alias("rcode")
    )
    timed = messages.withWatermark("captured_at", delay)

    def side(wanted: str) -> DataFrame:
        return timed.where(F.when(F.col("captured_at").isNotNull(), F.expr(f"asked > 0 AND {wanted}")))

    queries = side("NOT is_response").select(F.col("capture_id").alias("query_capture_id"), *KEY, F.col("captured_at").alias("query_time"))
    responses = side("is_response").select(
        *[F.col(c).alias(f"_{c}") for c in KEY], F.col("captured_at").alias("_at"), F.struct(F.col("captured_at").alias("t"), F.col("capture_id").alias("id"), "rcode").alias("_response")
    )
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in KEY]
    inside = [F.col("_at") >= F.col("query_time"), F.col("_at") <= F.col("query_time") + F.expr(f"INTERVAL {int(timeout_seconds)} SECONDS")]
    earliest = queries.join(responses, [*same, *inside], "left").groupBy("query_time", "query_capture_id", *KEY).agg(F.min("_response").alias("r"))
    return earliest.select(
        "query_capture_id",
        *KEY,
        "query_time",
        F.col("r.id").alias("response_capture_id"),
        F.col("r.t").alias("response_time"),
        ((F.unix_micros("r.t") - F.unix_micros("query_time")) / F.lit(1_000_000.0)).alias("latency_seconds"),
        F.col("r.rcode").alias("rcode"),
    )
