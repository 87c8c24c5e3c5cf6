"""Session settings and shared storage locations.

Every job works in UTC: feed timestamps are UTC instants and day partitions are
UTC days, so each public job pins the session time zone before it plans.

Jobs that write tables (ingest, layout rewrites, stream sinks) need a folder
every executor can reach.  On a cluster that is the folder named by
``spark.checkpoint.dir``; it is read from the session and never replaced.  Only
when it is unset on a local master (tests, a laptop) does :func:`shared_dir`
create a scratch folder and register it as the checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

UTC = "UTC"
PART_BYTES = 16_000_000


def ensure_utc(spark: SparkSession) -> None:
    """Session settings every job relies on.

    The time zone is UTC (feed times and day parts are UTC), and a JSON object
    that repeats a key keeps its last value when parsed, as JSON readers do,
    instead of failing to parse.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)
    if spark.conf.get("spark.sql.variant.allowDuplicateKeys", None) != "true":
        spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def bound_python_batches(spark: SparkSession, size: str = "4m") -> None:
    """Limit the bytes of one batch handed to Python, so that long texts don't fill a worker's memory."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", size)


def parts_of(rows: DataFrame, part_bytes: int = PART_BYTES) -> int:
    """How many parts of about ``part_bytes`` of text and binary values ``rows`` make; reads them once."""
    texts = [F.coalesce(F.octet_length(f.name), F.lit(0)) for f in rows.schema if isinstance(f.dataType, (T.StringType, T.BinaryType))]
    total = rows.agg(F.sum(reduce(Column.__add__, texts, F.lit(0)).cast("long"))).first()[0] or 0
    return -(-total // part_bytes)


def shuffle_tasks(spark: SparkSession) -> int:
    """How many tasks the session deals the rows of a shuffle out to."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def shuffled_in_parts(spark: SparkSession, parts: int) -> Iterator[None]:
    """Deal the rows of each shuffle planned inside out to ``parts`` tasks, or to the session's own number if that is higher.

    With a fixed number, a task reads more with every larger input.
    """
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(max(int(before), parts)))
    try:
        yield
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def _checkpoint_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        if spark.sparkContext.getCheckpointDir() is None:
            # The folder was named as a setting only; checkpoint() needs it
            # registered with the context as well.
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder on a cluster; "
            "jobs that write tables keep their output under it"
        )
    root = tempfile.mkdtemp(prefix="tidewater-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def shared_dir(spark: SparkSession, name: str) -> str:
    """The path of a new folder under the shared checkpoint root; its first writer creates it."""
    root = _checkpoint_root(spark)
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet under the shared folder and read back.

    For results that several later steps read: their lineage is cut, they
    survive lost executors, and the planner knows their size.
    """
    path = shared_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder and cut its lineage."""
    _checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
