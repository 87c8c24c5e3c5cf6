"""Read the landed feed tables and lookup lists with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.schemas import TABLES

# Landed tables whose rows carry heavy parsing work (JSON, XML, DNS wire), with
# the unique key used to spread them.
PARSE_HEAVY = {
    "gh_pages": "page_id",
    "news_pages": "page_id",
    "arxiv_pages": "page_id",
    "dns_captures": "capture_id",
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame, key: str) -> DataFrame:
    """Hash-distribute ``df`` on ``key`` when its scan has fewer partitions than
    the cluster has cores.

    A landed table stored as a few large row groups would otherwise be parsed
    by a few tasks; a large table already arrives in many splits and is left
    as it is, so no shuffle is added at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, key)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One landed table or lookup list under ``root``, read with its schema."""
    df = spark.read.schema(TABLES[name]).parquet(table_path(root, name))
    key = PARSE_HEAVY.get(name)
    return spread(df, key) if key else df
