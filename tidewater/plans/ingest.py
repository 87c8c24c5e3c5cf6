"""Feed ingest: landed input to a historical (cold) table, a ten-day recent (hot)
table and a quarantine table, idempotently.

One :class:`FeedSpec` describes each feed; :func:`ingest_batch` is the whole
job for one batch of landed rows and is also what every micro-batch of the
streaming job runs (see :mod:`tidewater.streaming.ingest`).

Idempotence: every table carries ``_batch_id`` as its last partition level and
a batch writes with dynamic partition overwrite, so running a batch again
replaces exactly its own files.  A small log gives each piece of work (a stream
and its epoch, or one batch run) an id that is unique in the store; a replay finds
its old id, and a new stream over a filled store never meets another's ids.

Copies that arrive in a later batch add nothing: a table of stored keys, apart from
the records, is laid out in shelves.  A key's shelf is its event day where a copy
must have the same one (a news id hashes the publish time; a DNS capture is its own
row), and a share of the hash values otherwise.  A batch looks its keys up on their
own shelves and opens no other stored file.  Rejected items are matched on their
page and position in the same way.  A batch that broke off before its keys were
written has them added from its stored rows when the next one starts.  One job at a
time may write to a feed's tables.

:func:`compact` merges the files of past days while ingest goes on with the same
table: it writes merged days beside the batches' own files, then lists them, and
readers take a listed day from there plus what later batches added to it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from tidewater import schemas
from tidewater.functions.times import as_of_literal, date_parts, other_utc_timestamp
from tidewater.operators import arxiv, dns, github, news
from tidewater.operators.github import earliest_copy
from tidewater.plans.tiers import encoded, hot_window, in_few_files
from tidewater.session import PART_BYTES, parts_of, shuffled_in_parts
from tidewater.session import stored as written

BATCH = "_batch_id"
QUARANTINE_PLACE = ("page_id", "position", "entry_index", "capture_id", "message")
BATCH_LOG = T.StructType(
    [T.StructField("source", T.StringType()), T.StructField("epoch", T.LongType()), T.StructField(BATCH, T.LongType()), T.StructField("finished", T.BooleanType())]
)
STORED_KEYS = T.StructType([T.StructField("_key", T.StringType()), T.StructField("_shelf", T.StringType()), T.StructField(BATCH, T.LongType())])
SHELVES = 32
MERGED_DAYS = T.StructType(
    [T.StructField("date", T.IntegerType()), T.StructField("merge", T.StringType()), T.StructField("through", T.LongType())]
)
HOT_DAYS = 10
HOT_FILE_ROWS = 1_000_000


@dataclass(frozen=True)
class FeedSpec:
    """How one feed is validated, deduplicated and laid out."""

    name: str
    topic: str
    key: str
    order: list[str]
    record: T.StructType
    cold_partitions: list[str]
    hot_partitions: list[str]
    accept: Callable[[DataFrame], DataFrame]
    reject: Callable[[DataFrame], DataFrame]
    quarantine_schema: T.StructType
    hot_extra: list[str] = field(default_factory=list)
    dated_key: bool = True
    stage: Callable[[DataFrame], DataFrame] | None = None
    unique_key: bool = False
    quarantine: str = "quarantine"

    @property
    def record_columns(self) -> list[str]:
        return [f.name for f in self.record]


def _dns_accept(decoded: DataFrame) -> DataFrame:
    return dns.stored_records(decoded.where("ok"), extra=("questions", "answers"))


def _dns_reject(decoded: DataFrame) -> DataFrame:
    return decoded.where(~F.col("ok")).select(
        "capture_id", "captured_at", "client", "transport", F.lit("malformed").alias("reason")
    )


GITHUB_QUARANTINE = schemas.QUARANTINE
NEWS_QUARANTINE = schemas.QUARANTINE
ARXIV_QUARANTINE = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("entry_index", T.IntegerType()),
        T.StructField("reason", T.StringType()),
        T.StructField("entry", T.StringType()),
    ]
)
DNS_QUARANTINE = T.StructType(
    [
        T.StructField("capture_id", T.LongType()),
        T.StructField("captured_at", T.TimestampType()),
        T.StructField("client", T.StringType()),
        T.StructField("transport", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)

GITHUB = FeedSpec(
    name="github",
    topic="github_events",
    key="event_id",
    order=["fetched_at", "page_id"],
    record=schemas.GITHUB_RECORD,
    cold_partitions=["year", "month", "day", "event_type"],
    hot_partitions=["year", "month", "day"],
    accept=github.accepted,
    reject=github.rejected,
    stage=github.stage_items,
    quarantine_schema=GITHUB_QUARANTINE,
    # A repeated event id carries no promise of the same created_at, so copies
    # are matched on the id alone.
    dated_key=False,
)

NEWS = FeedSpec(
    name="news",
    topic="news_feed",
    key="article_id",
    order=["fetched_at", "category", "page_id"],
    record=schemas.NEWS_RECORD,
    cold_partitions=["year", "month", "day", "source"],
    hot_partitions=["year", "month", "day"],
    accept=news.accepted,
    reject=news.rejected,
    stage=news.stage_items,
    quarantine_schema=NEWS_QUARANTINE,
)

ARXIV = FeedSpec(
    name="arxiv",
    topic="arxiv_raw",
    key="id",
    order=["fetched_at", "page_id", "version"],
    record=schemas.ARXIV_RECORD,
    cold_partitions=["year", "month", "day"],
    hot_partitions=["year", "month", "day"],
    accept=arxiv.accepted,
    reject=arxiv.rejected,
    stage=arxiv.stage_entries,
    quarantine_schema=ARXIV_QUARANTINE,
    dated_key=False,
)

DNS = FeedSpec(
    name="dns",
    topic="dns_data",
    key="capture_id",
    order=["timestamp"],
    record=schemas.DNS_RECORD,
    cold_partitions=["year", "month", "day"],
    hot_partitions=["year", "month", "day"],
    accept=_dns_accept,
    reject=_dns_reject,
    quarantine_schema=DNS_QUARANTINE,
    hot_extra=["questions", "answers"],
    stage=dns.decode_all,
    unique_key=True,
)

FEEDS = {spec.name: spec for spec in (GITHUB, NEWS, ARXIV, DNS)}


def table_paths(out_dir: str, spec: FeedSpec) -> dict[str, str]:
    base = f"{out_dir.rstrip('/')}/{spec.name}"
    return {
        "cold": f"{base}/cold",
        "hot": f"{base}/hot",
        "quarantine": f"{base}/{spec.quarantine}",
        "batches": f"{base}/batches",
        "keys": f"{base}/keys",
        "quarantine_keys": f"{base}/{spec.quarantine}_keys",
        "merged": f"{base}/merged",
        "merged_days": f"{base}/merged_days",
    }


def _hot_schema(spec: FeedSpec) -> T.StructType:
    fields = list(spec.record.fields)
    if "questions" in spec.hot_extra:
        fields += [
            T.StructField("questions", T.ArrayType(schemas.DNS_QUESTION)),
            T.StructField("answers", T.ArrayType(schemas.DNS_ANSWER)),
        ]
    return T.StructType(fields)


def _with_batch(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(BATCH, T.LongType())])


def _read_if_there(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """A table written by this module (with its ``_batch_id``), or None if none exists yet."""
    return _read_if_there(spark, path, _with_batch(schema))


def date_number() -> Column:
    """The event day as the number yyyymmdd."""
    return F.col("year") * 10_000 + F.col("month") * 100 + F.col("day")


def merged_days(spark: SparkSession, out_dir: str, spec: FeedSpec) -> dict[int, tuple[int, str]]:
    """Per compacted day (as the number yyyymmdd) the last batch it covers and the merge that holds it."""
    listed = _read_if_there(spark, table_paths(out_dir, spec)["merged_days"], MERGED_DAYS)
    if listed is None:
        return {}
    latest = listed.groupBy("date").agg(F.max(F.struct("through", "merge")).alias("m"))
    return {row.date: (row.m.through, row.m.merge) for row in latest.collect()}  # bounded by the calendar


def _after_merge(days: dict[int, tuple[int, str]]) -> Column:
    """Whether a row of the batches' own files isn't in a merged day yet."""
    if not days:
        return F.lit(True)
    through = F.create_map(*[F.lit(x) for date, (last, _) in days.items() for x in (date, last)])
    return F.coalesce(F.col(BATCH) > F.try_element_at(through, date_number()), F.lit(True))


def read_batched(spark: SparkSession, out_dir: str, spec: FeedSpec) -> DataFrame:
    """The historical table with the batch that first stored each record in ``_batch_id``."""
    paths = table_paths(out_dir, spec)
    columns = [*spec.record_columns, BATCH]
    live = read_stored(spark, paths["cold"], spec.record)
    if live is None:
        return spark.createDataFrame([], _with_batch(spec.record))
    days = merged_days(spark, out_dir, spec)
    if not days:
        return live.select(*columns)
    schema = T.StructType([*_with_batch(spec.record).fields, T.StructField("merge", T.StringType())])
    current = F.concat_ws("/", "merge", date_number().cast("string")).isin([f"{merge}/{date}" for date, (_, merge) in days.items()])
    merged = spark.read.schema(schema).parquet(paths["merged"]).where(current)
    return live.where(_after_merge(days)).select(*columns).unionByName(merged.select(*columns))


def read_cold(spark: SparkSession, out_dir: str, spec: FeedSpec) -> DataFrame:
    return read_batched(spark, out_dir, spec).select(*spec.record_columns)


def read_hot(spark: SparkSession, out_dir: str, spec: FeedSpec, as_of: str = "2024-04-01 00:00:00") -> DataFrame:
    """The rows of the last ten days before ``as_of``; the day partitions bound what is read."""
    schema = _hot_schema(spec)
    df = read_stored(spark, table_paths(out_dir, spec)["hot"], schema)
    if df is None:
        return spark.createDataFrame([], schema)
    return hot_window(df, as_of, HOT_DAYS)[0].select(*[f.name for f in schema.fields])


def read_quarantine(spark: SparkSession, out_dir: str, spec: FeedSpec) -> DataFrame:
    df = read_stored(spark, table_paths(out_dir, spec)["quarantine"], spec.quarantine_schema)
    if df is None:
        return spark.createDataFrame([], spec.quarantine_schema)
    return df.select(*spec.quarantine_schema.fieldNames())


def with_shelf(df: DataFrame, spec: FeedSpec) -> DataFrame:
    """Records with the text of their key and the shelf that a copy's key is on as well."""
    spread = F.concat(F.lit("h"), F.pmod(F.xxhash64(spec.key), F.lit(SHELVES)).cast("string"))
    return df.withColumns({"_key": F.col(spec.key).cast("string"), "_shelf": date_number().cast("string") if spec.dated_key else spread})


def with_place_shelf(df: DataFrame, spec: FeedSpec) -> DataFrame:
    """Rejected items with a digest of their page and position as the key."""
    place = F.sha2(F.to_json(F.struct(*[c for c in spec.quarantine_schema.fieldNames() if c in QUARANTINE_PLACE])), 256)
    return df.withColumn("_key", place).withColumn("_shelf", F.concat(F.lit("h"), F.pmod(F.xxhash64("_key"), F.lit(SHELVES)).cast("string")))


def unseen(spark: SparkSession, rows: DataFrame, path: str, batch_id: int) -> DataFrame:
    """The rows whose ``_key`` no other batch has stored; only their own shelves are listed and read."""
    shelves = sorted(row[0] for row in rows.select("_shelf").distinct().collect())  # bounded by the calendar or SHELVES
    if not shelves:
        return rows
    reader = spark.read.schema(STORED_KEYS).option("basePath", path)
    try:
        stored = reader.parquet(f"{path}/_shelf={{{','.join(shelves)}}}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return rows
    others = stored.where(~F.col(BATCH).eqNullSafe(F.lit(batch_id))).select(F.col("_key").alias("_other"), F.col("_shelf").alias("_at"))
    return rows.join(others, (F.col("_shelf") == F.col("_at")) & F.col("_key").eqNullSafe(F.col("_other")), "left_anti")


def new_records(spark: SparkSession, accepted: DataFrame, out_dir: str, spec: FeedSpec, batch_id: int) -> DataFrame:
    """Deduplicated accepted rows of this batch that no other batch stored.

    The landed table promises unique capture ids for DNS, so only the other
    feeds need the in-batch dedup (a shuffle on the key).
    """
    batch = accepted if spec.unique_key else earliest_copy(accepted, spec.key, spec.order)
    return unseen(spark, with_shelf(batch, spec), table_paths(out_dir, spec)["keys"], batch_id)


def new_rejects(spark: SparkSession, rejected: DataFrame, out_dir: str, spec: FeedSpec, batch_id: int) -> DataFrame:
    """Rejected items whose page and position no other batch has in quarantine."""
    return unseen(spark, with_place_shelf(rejected, spec), table_paths(out_dir, spec)["quarantine_keys"], batch_id)


def _write_keys(rows: DataFrame, path: str) -> None:
    _write(rows.select(*STORED_KEYS.fieldNames()).hint("rebalance", "_shelf"), path, ["_shelf"], encode=False)


def _write(df: DataFrame, path: str, partitions: list[str], max_rows: int | None = None, encode: bool = True) -> None:
    if encode:
        df, partitions = encoded(df, partitions)
    w = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", "snappy")
    if max_rows:
        w = w.option("maxRecordsPerFile", max_rows)
    w.partitionBy(*partitions, BATCH).parquet(path)


def enrich(df: DataFrame, steps: Sequence[Callable[[DataFrame], DataFrame]] = ()) -> DataFrame:
    """Apply user transforms in order (identity when there are none); errors propagate.

    A step is any function from DataFrame to DataFrame, e.g. one of the
    enrichment operators (``normalize_logins``-style column additions) or a
    ``mapInArrow`` wrapper for custom Python logic.  Steps run between
    validation and the sinks, on every batch and micro-batch.
    """
    for step in steps:
        df = df.transform(step)
    return df


def in_parts(landed: DataFrame, part_bytes: int = PART_BYTES, parts: int | None = None) -> DataFrame:
    """Landed rows dealt out so that a task parses and caches about ``part_bytes`` of text.

    Landed files are packed many times smaller than their items, so a task for each
    split of a file would hold more with every larger file.  ``parts`` is their number
    where it is known already.
    """
    parts = parts_of(landed, part_bytes) if parts is None else parts
    return landed if landed.rdd.getNumPartitions() >= parts else landed.repartition(parts, landed.columns[0])


def ingest_batch(
    spark: SparkSession,
    landed: DataFrame,
    out_dir: str,
    spec: FeedSpec,
    batch_id: int,
    as_of: str = "2024-04-01 00:00:00",
    steps: Sequence[Callable[[DataFrame], DataFrame]] = (),
) -> dict[str, int]:
    """Validate, deduplicate and store one batch of landed rows for ``spec``'s feed.

    Writes the batch's partitions of the cold, hot and quarantine tables.
    Re-running the same ``batch_id`` replaces its own partitions, so a retried
    or replayed batch neither loses nor repeats rows.  ``steps`` are user
    transforms applied to the accepted records (see :func:`enrich`).
    """
    parts = parts_of(landed)
    with shuffled_in_parts(spark, parts):
        return _store_batch(spark, in_parts(landed, parts=parts), out_dir, spec, batch_id, as_of, steps)


def _store_batch(
    spark: SparkSession,
    landed: DataFrame,
    out_dir: str,
    spec: FeedSpec,
    batch_id: int,
    as_of: str,
    steps: Sequence[Callable[[DataFrame], DataFrame]],
) -> dict[str, int]:
    paths = table_paths(out_dir, spec)
    cached: list[DataFrame] = []
    try:
        staged = (spec.stage(landed) if spec.stage else landed).persist()
        cached.append(staged)
        accepted = enrich(spec.accept(staged), steps).persist()
        cached.append(accepted)
        keep = spec.record_columns + spec.hot_extra
        add_missing_keys(spark, out_dir, spec, batch_id)
        fresh = new_records(spark, accepted, out_dir, spec, batch_id).select(*keep, "_key", "_shelf")
        fresh = fresh.withColumn(BATCH, F.lit(batch_id).cast("long")).persist()
        cached.append(fresh)
        # Clustering on the partition columns gives few files per partition;
        # the rebalance hint lets adaptive execution split a hot partition.
        cold = fresh.select(*spec.record_columns, BATCH).hint("rebalance", *spec.cold_partitions)
        _write(cold, paths["cold"], spec.cold_partitions)
        # Later rows are kept as well: they are recent once as_of has moved on.
        start = as_of_literal(as_of) - F.expr(f"INTERVAL {HOT_DAYS} DAYS")
        hot = fresh.where(F.col("timestamp") >= start)
        hot = hot.drop("_key", "_shelf")
        _write(hot.hint("rebalance", *spec.hot_partitions), paths["hot"], spec.hot_partitions, HOT_FILE_ROWS)
        rejected = new_rejects(spark, spec.reject(staged), out_dir, spec, batch_id).withColumn(BATCH, F.lit(batch_id).cast("long")).persist()
        cached.append(rejected)
        _write(rejected.drop("_key", "_shelf").hint("rebalance"), paths["quarantine"], [])
        # Keys follow the rows they stand for: a batch that breaks off in between is completed by the next one.
        _write_keys(fresh, paths["keys"])
        _write_keys(rejected, paths["quarantine_keys"])
        _log(spark, paths, "finished", batch_id, batch_id, True)
        return {"batch_id": batch_id}
    finally:
        for df in reversed(cached):
            df.unpersist()


def _log(spark: SparkSession, paths: dict[str, str], source: str, epoch: int, batch_id: int, finished: bool) -> None:
    spark.createDataFrame([(source, epoch, batch_id, finished)], BATCH_LOG).coalesce(1).write.mode("append").parquet(paths["batches"])


def last_batch(spark: SparkSession, out_dir: str, spec: FeedSpec) -> int:
    """The highest batch id of the store, from the log alone."""
    log = _read_if_there(spark, table_paths(out_dir, spec)["batches"], BATCH_LOG)
    return (log is not None and log.agg(F.max(BATCH)).first()[0]) or 0


def claim_batch(spark: SparkSession, out_dir: str, spec: FeedSpec, source: str, epoch: int) -> int:
    """The store-wide id of ``epoch`` of ``source``: the one it had before, or the next after all ids in the log."""
    paths = table_paths(out_dir, spec)
    log = _read_if_there(spark, paths["batches"], BATCH_LOG)
    if log is not None:
        mine = log.where((F.col("source") == source) & (F.col("epoch") == epoch)).first()
        if mine:
            return mine[BATCH]
    batch_id = last_batch(spark, out_dir, spec) + 1
    _log(spark, paths, source, epoch, batch_id, False)
    return batch_id


def add_missing_keys(spark: SparkSession, out_dir: str, spec: FeedSpec, batch_id: int) -> None:
    """Complete batches before ``batch_id`` that broke off: the rows they stored get their keys."""
    paths = table_paths(out_dir, spec)
    log = _read_if_there(spark, paths["batches"], BATCH_LOG)
    if log is None:
        return
    broken = log.groupBy(BATCH).agg(F.max("finished").alias("finished")).where(~F.col("finished") & (F.col(BATCH) != batch_id))
    for (broken_id,) in broken.select(BATCH).collect():
        for name, schema, shelf in (("cold", spec.record, with_shelf), ("quarantine", spec.quarantine_schema, with_place_shelf)):
            stored = read_stored(spark, paths[name], schema)
            if stored is not None:
                keys = paths["keys" if name == "cold" else "quarantine_keys"]
                _write_keys(shelf(stored.where(F.col(BATCH) == broken_id), spec), keys)
        _log(spark, paths, "finished", broken_id, broken_id, True)


def compact(spark: SparkSession, out_dir: str, spec: FeedSpec, before: str, target_rows: int = 1_000_000) -> None:
    """Merge the files of all event days before the UTC date of ``before`` in the historical table.

    Each partition of such a day then has at most ``ceil(rows / target_rows)``
    files, and every record keeps its batch.  Only days that got rows since their
    last merge are written anew.  Readers change over when the merged days are
    listed, in one small file; files that are no longer read can be deleted then.
    """
    paths = table_paths(out_dir, spec)
    live = read_stored(spark, paths["cold"], spec.record)
    if live is None:
        return
    through = last_batch(spark, out_dir, spec)
    closed = F.make_date("year", "month", "day") < F.to_date(as_of_literal(before))
    added = live.where(closed & _after_merge(merged_days(spark, out_dir, spec)))
    days = sorted(row[0] for row in added.select(date_number()).distinct().collect())  # bounded by the calendar
    if not days:
        return
    merge = uuid.uuid4().hex
    rows = in_few_files(read_batched(spark, out_dir, spec).where(date_number().isin(days)), spec.cold_partitions, target_rows)
    rows, folders = encoded(rows.withColumn("merge", F.lit(merge)), spec.cold_partitions)
    rows.write.mode("append").partitionBy("merge", *folders).parquet(paths["merged"])
    listed = spark.createDataFrame([(day, merge, through) for day in days], MERGED_DAYS)
    listed.coalesce(1).write.mode("append").parquet(paths["merged_days"])


def store_records(spark: SparkSession, records: DataFrame, out_dir: str, spec: FeedSpec, batch_id: int, in_cold: Column, in_hot: Column) -> None:
    """Write finished records to the tables that the two conditions name, as the batch ``batch_id``."""
    paths, rows = table_paths(out_dir, spec), records.withColumn(BATCH, F.lit(batch_id).cast("long"))
    cold = rows.where(in_cold).select(*spec.record_columns, BATCH)
    _write(cold.hint("rebalance", *spec.cold_partitions), paths["cold"], spec.cold_partitions)
    _write(rows.where(in_hot).select(*spec.record_columns, BATCH).hint("rebalance", *spec.hot_partitions), paths["hot"], spec.hot_partitions)
    _write_keys(with_shelf(cold, spec), paths["keys"])
    _log(spark, paths, "finished", batch_id, batch_id, True)


def repair_tiers(spark: SparkSession, out_dir: str, spec: FeedSpec, as_of: str = "2024-04-01 00:00:00") -> DataFrame:
    """Copy each record of the last ten days that only one of the two tables has to the other.

    A failed write can leave a record in one table, as no transaction spans both.
    The tables are compared by the number of records and a digest of their keys per
    day, and then key by key on the days that differ.  Returns ``feed, record_id,
    timestamp, missing_from`` of the copied records; a second run copies nothing.
    """
    tables = {
        "cold": hot_window(read_cold(spark, out_dir, spec), as_of, HOT_DAYS)[0],
        "hot": read_hot(spark, out_dir, spec, as_of),
    }
    digests = [
        {row[0]: row[1:] for row in table.groupBy(date_number()).agg(F.count(spec.key), F.bit_xor(F.xxhash64(spec.key))).collect()}  # one row per day
        for table in tables.values()
    ]
    days = sorted(day for day in digests[0].keys() | digests[1].keys() if digests[0].get(day) != digests[1].get(day))
    if not days:
        return spark.createDataFrame([], "feed string, record_id string, timestamp timestamp, missing_from string")
    batch_id = claim_batch(spark, out_dir, spec, f"repair-{uuid.uuid4()}", 0)
    found = []
    for name, other in (("cold", "hot"), ("hot", "cold")):
        here, there = (tables[t].where(date_number().isin(days)) for t in (name, other))
        lacking = there.join(here.select(spec.key), spec.key, "left_anti")
        with shuffled_in_parts(spark, parts_of(there)):
            lacking = written(lacking.withColumn(BATCH, F.lit(batch_id).cast("long")), "lacking")
        found.append((name, lacking))
    (_, no_cold), (_, no_hot) = found
    both = no_cold.select(*spec.record_columns, F.lit("cold").alias("_to")).unionByName(no_hot.select(*spec.record_columns, F.lit("hot").alias("_to")))
    store_records(spark, both, out_dir, spec, batch_id, in_cold=F.col("_to") == "cold", in_hot=F.col("_to") == "hot")
    cold, hot = (
        lacking.select(F.lit(spec.name).alias("feed"), F.col(spec.key).cast("string").alias("record_id"), "timestamp", F.lit(name).alias("missing_from"))
        for name, lacking in found
    )
    return cold.unionByName(hot)


def run_feed_ingest(
    spark: SparkSession,
    landed: DataFrame,
    out_dir: str,
    feed: str,
    as_of: str = "2024-04-01 00:00:00",
    batch_id: int | None = None,
    steps: Sequence[Callable[[DataFrame], DataFrame]] = (),
) -> DataFrame:
    """Run one batch ingest for ``feed`` and return the cold table read back."""
    spec = FEEDS[feed]
    bid = batch_id if batch_id is not None else claim_batch(spark, out_dir, spec, f"run-{uuid.uuid4()}", 0)
    ingest_batch(spark, landed, out_dir, spec, bid, as_of=as_of, steps=steps)
    return read_cold(spark, out_dir, spec)


PAPER_EXPORT = replace(
    ARXIV,
    order=["version", "record_id"],
    stage=arxiv.stage_export,
    accept=arxiv.accepted_export,
    reject=arxiv.rejected_export,
)


def load_paper_export(spark: SparkSession, export: DataFrame, out_dir: str) -> None:
    """Add a bulk paper export to the paper feed's tables.

    Papers that are stored already stay as they are, so loading an export again
    adds nothing; incomplete rows go to quarantine.
    """
    batch = claim_batch(spark, out_dir, PAPER_EXPORT, f"export-{uuid.uuid4()}", 0)
    ingest_batch(spark, export, out_dir, PAPER_EXPORT, batch)


def replay_quarantine(spark: SparkSession, landed: DataFrame, out_dir: str, feed: str, as_of: str = "2024-04-01 00:00:00") -> DataFrame:
    """Store the landed events or articles that are valid but for a fraction or an offset in their time.

    Ingest rejected them for their time alone.  Other rejected items stay in
    quarantine, and records whose id is stored already are left as they are.  Returns
    ``feed, record_id, timestamp`` of the added records; a second run adds none.
    """
    items = {"github": github.stage_items, "news": news.stage_items}[feed]
    nothing = lambda staged: FEEDS[feed].reject(staged).where(F.lit(False))
    spec = replace(FEEDS[feed], stage=lambda pages: items(pages, other_utc_timestamp), reject=nothing)
    batch = claim_batch(spark, out_dir, spec, f"replay-{uuid.uuid4()}", 0)
    ingest_batch(spark, landed, out_dir, spec, batch, as_of=as_of)
    added = read_batched(spark, out_dir, spec).where(F.col(BATCH) == batch)
    return added.select(F.lit(feed).alias("feed"), F.col(spec.key).alias("record_id"), "timestamp")


MESSAGE_QUARANTINE = T.StructType([T.StructField("message", T.StringType()), T.StructField("reason", T.StringType())])


def of_messages(spec: FeedSpec) -> FeedSpec:
    """``spec`` for input with one record a row, as the JSON text of a topic message in ``value``.

    A message is stored in the same tables as a landed record.  Messages without
    a valid object, key or time are kept beside the quarantine of landed pages.
    """
    text_time = [T.StructField(f.name, T.StringType()) if f.name == "timestamp" else f for f in spec.record]
    schema = T.StructType([*text_time, T.StructField("_malformed", T.StringType())])

    def parse(messages: DataFrame) -> DataFrame:
        parsed = F.from_json("value", schema, {"columnNameOfCorruptRecord": "_malformed"})
        rows = messages.select(F.col("value").alias("message"), parsed.alias("_r")).select("message", "_r.*")
        rows = rows.withColumn("timestamp", F.col("timestamp").try_cast("timestamp"))
        year, month, day = date_parts(F.col("timestamp"))
        reason = (
            F.when(F.col("_malformed").isNotNull() | F.col("message").isNull(), "malformed")
            .when(F.col(spec.key).isNull(), "missing_field")
            .when(F.col("timestamp").isNull(), "bad_timestamp")
        )
        return rows.withColumns({"year": year, "month": month, "day": day, "reason": reason})

    def accept(parsed: DataFrame) -> DataFrame:
        valid = parsed.where(F.col("reason").isNull())
        return valid.select(*spec.record_columns, F.xxhash64("message").alias("_order"))

    def reject(parsed: DataFrame) -> DataFrame:
        return parsed.where(F.col("reason").isNotNull()).select("message", "reason").distinct()

    return replace(
        spec,
        order=["_order"],
        stage=parse,
        accept=accept,
        reject=reject,
        hot_extra=[],
        unique_key=False,
        quarantine="rejected_messages",
        quarantine_schema=MESSAGE_QUARANTINE,
    )


MESSAGES = {name: of_messages(spec) for name, spec in FEEDS.items()}
