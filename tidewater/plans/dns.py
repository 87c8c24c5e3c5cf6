"""Runnable DNS jobs: each takes a session and the folder of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import dns
from tidewater.plans import resolutions
from tidewater.session import ensure_utc, shared_dir
from tidewater.sources.landed import read_table, table_path


def _captures(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, root, "dns_captures")


def decoded(spark: SparkSession, root: str) -> DataFrame:
    return dns.decode_messages(_captures(spark, root))


def decode_dns_messages(spark: SparkSession, root: str) -> DataFrame:
    return decoded(spark, root)


def dns_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return dns.quarantine(_captures(spark, root))


def dns_questions(spark: SparkSession, root: str) -> DataFrame:
    return dns.questions(decoded(spark, root))


def dns_answers(spark: SparkSession, root: str) -> DataFrame:
    return dns.answers(decoded(spark, root))


def flatten_dns(spark: SparkSession, root: str) -> DataFrame:
    return dns.flatten(decoded(spark, root))


def pair_dns_messages(spark: SparkSession, root: str) -> DataFrame:
    return dns.pair_messages(decoded(spark, root))


def cname_chain_resolution(spark: SparkSession, root: str) -> DataFrame:
    return dns.cname_chains(decoded(spark, root))


def domain_reputation(spark: SparkSession, root: str) -> DataFrame:
    return dns.domain_reputation(decoded(spark, root), read_table(spark, root, "domain_rules")).select(
        "capture_id", "domain", "matched_suffix", "reputation"
    )


def domain_categories(spark: SparkSession, root: str) -> DataFrame:
    return dns.domain_categories(decoded(spark, root), read_table(spark, root, "domain_rules"))


def answer_geolocation(spark: SparkSession, root: str) -> DataFrame:
    return dns.answer_geolocation(decoded(spark, root), read_table(spark, root, "ip_ranges"))


def dns_rcode_summary(spark: SparkSession, root: str) -> DataFrame:
    return dns.rcode_summary(decoded(spark, root))


def dns_latency_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return dns.latency_quantiles(pair_dns_messages(spark, root))


def heavy_hitter_domains(spark: SparkSession, root: str) -> DataFrame:
    return dns.heavy_hitter_domains(decoded(spark, root))


def approx_domain_clients(spark: SparkSession, root: str) -> DataFrame:
    return dns.approx_domain_clients(decoded(spark, root))


def dns_hourly_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return dns.hourly_anomalies(decoded(spark, root))


def dns_nxdomain_clients(spark: SparkSession, root: str) -> DataFrame:
    return dns.nxdomain_clients(decoded(spark, root))


def risky_domain_clients(spark: SparkSession, root: str) -> DataFrame:
    return dns.risky_clients(decoded(spark, root), read_table(spark, root, "domain_rules"))


def passive_dns_history(spark: SparkSession, root: str) -> DataFrame:
    """What every name resolved to and when, from one run per day of captures."""
    captures, history = _captures(spark, root), shared_dir(spark, "resolutions")
    landed = spark.read.parquet(table_path(root, "dns_captures"))
    days = landed.select(F.to_date("captured_at").alias("day")).distinct().dropna().orderBy("day").collect()  # bounded by the calendar
    for row in days:
        resolutions.add_day(spark, captures, history, row.day)
    return resolutions.read_history(spark, history)
