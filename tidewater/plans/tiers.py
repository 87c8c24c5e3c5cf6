"""Tiering and table-layout jobs over the stored feed tables.

All of them read and write plain partitioned Parquet.  Rewrites always go to a
new folder, so a reader of the old table never sees a partition half-written;
the caller switches readers to the new folder when the job has finished.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.times import as_of_literal
from tidewater.session import parts_of, shuffle_tasks

HOT_DAYS = 10


def _partition_date() -> Column:
    return F.make_date("year", "month", "day")


def hot_window(stored: DataFrame, as_of: str = "2024-04-01 00:00:00", days: int = HOT_DAYS) -> tuple[DataFrame, DataFrame]:
    """Rows of the last ``days`` days and the day partitions that have fully expired.

    The time filter is paired with the same bound on the day partition columns,
    so a partitioned table is pruned to the kept days before any file is read.
    Returns ``(kept_rows, expired_partitions)``; the second lists the
    ``(year, month, day)`` values whose whole day ends at or before the cutoff.
    """
    end = as_of_literal(as_of)
    cutoff = end - F.expr(f"INTERVAL {int(days)} DAYS")
    day_ok = (_partition_date() >= F.to_date(cutoff)) & (_partition_date() <= F.to_date(end))
    kept = stored.where(day_ok & (F.col("timestamp") >= cutoff) & (F.col("timestamp") < end))
    expired = (
        stored.select("year", "month", "day")
        .where(F.to_timestamp(F.date_add(_partition_date(), 1)) <= cutoff)
        .distinct()
    )
    return kept, expired


def unified_view(hot: DataFrame, cold: DataFrame, as_of: str = "2024-04-01 00:00:00", days: int = HOT_DAYS) -> DataFrame:
    """One table over both tiers: hot rows from the cutoff on, cold rows before it.

    The two filters are disjoint, so a row stored in both tiers appears once.
    """
    cutoff = as_of_literal(as_of) - F.expr(f"INTERVAL {int(days)} DAYS")
    recent = hot.where(F.col("timestamp") >= cutoff).withColumn("tier", F.lit("hot"))
    older = cold.where(F.col("timestamp") < cutoff).withColumn("tier", F.lit("cold"))
    return recent.unionByName(older, allowMissingColumns=True)


def archive_aged(
    spark: SparkSession,
    hot_path: str,
    cold_path: str,
    schema: T.StructType,
    key: str,
    partitions: list[str],
    as_of: str = "2024-04-01 00:00:00",
    days: int = HOT_DAYS,
) -> DataFrame:
    """Append to the cold table the aged hot rows whose key it lacks; returns the cold table.

    Only days that have aged out are read from the hot table, and the same days
    from the cold one; the anti join makes a second run append nothing.
    """
    cutoff = as_of_literal(as_of) - F.expr(f"INTERVAL {int(days)} DAYS")
    hot = spark.read.schema(schema).parquet(hot_path)
    aged = hot.where((_partition_date() <= F.to_date(cutoff)) & (F.col("timestamp") < cutoff))
    cold = spark.read.schema(schema).parquet(cold_path)
    days = [row[0] for row in aged.select(_partition_date()).distinct().collect()]  # bounded by the calendar
    missing = aged.join(cold.where(_partition_date().isin(days)).select(key), key, "left_anti").dropDuplicates([key])
    missing.select(*schema.fieldNames()).write.mode("append").partitionBy(*partitions).parquet(cold_path)
    return spark.read.schema(schema).parquet(cold_path).select(*schema.fieldNames())


def encoded(df: DataFrame, partitions: list[str]) -> tuple[DataFrame, list[str]]:
    """Text partitions under an encoded copy, as a folder name can't tell an empty text from NULL."""
    texts = [c for c in partitions if isinstance(df.schema[c].dataType, T.StringType)]
    return df.withColumns({f"{c}_part": F.concat(F.lit("="), F.col(c)) for c in texts}), [f"{c}_part" if c in texts else c for c in partitions]


def write_partitioned(df: DataFrame, path: str, partitions: list[str]) -> None:
    """Write a new table; every value of a text partition comes back as it was, NULL and empty text included."""
    df, folders = encoded(df, partitions)
    df.write.mode("errorifexists").partitionBy(*folders).parquet(path)


def in_few_files(df: DataFrame, partitions: list[str], target_rows: int) -> DataFrame:
    """``df`` dealt out so that writing it gives each partition at most ``ceil(rows / target_rows)`` files.

    Rows are spread over their partition's files by a hash, so several tasks write
    a large partition at once.  The counts, one for each folder of the table, go to the
    rows: a join that shuffles would put all rows of a partition into one task.
    """
    files = F.ceil(F.count(F.lit(1)) / F.lit(float(target_rows))).cast("long").alias("_files")
    # A partition value can be NULL, which a plain join would drop.
    counts = df.groupBy(*[F.col(p).alias(f"_of_{p}") for p in partitions]).agg(files)
    rows = df.join(F.broadcast(counts), [F.col(p).eqNullSafe(F.col(f"_of_{p}")) for p in partitions])
    unit = F.pmod(F.xxhash64(*df.columns), F.col("_files"))
    return rows.withColumn("_unit", unit).repartition(*partitions, "_unit").select(*df.columns)


def compact_partitions(
    spark: SparkSession,
    src_path: str,
    dst_path: str,
    schema: T.StructType,
    partitions: list[str],
    target_rows: int = 1_000_000,
    as_of: str = "2024-04-01 00:00:00",
) -> DataFrame:
    """The table with each closed day partition (before the UTC date of ``as_of``) rewritten as few files.

    Closed partitions go to ``dst_path`` with at most ``ceil(rows / target_rows)``
    files each; open ones are read where they are.  The source isn't modified, so
    its readers never see a partition half-rewritten.
    """
    df = spark.read.schema(schema).parquet(src_path)
    closed = _partition_date() < F.to_date(as_of_literal(as_of))
    write_partitioned(in_few_files(df.where(closed), partitions, target_rows), dst_path, partitions)
    return spark.read.schema(schema).parquet(dst_path).select(*schema.fieldNames()).unionByName(df.where(~closed).select(*schema.fieldNames()))


def cluster_layout(
    df: DataFrame,
    dst_path: str,
    partitions: list[str],
    cluster_by: list[str],
    files: int | None = None,
) -> DataFrame:
    """Rewrite ``df`` range-partitioned by ``partitions`` and the first clustering column, and sorted by all of them.

    Every file then holds a contiguous range of the first clustering column that no
    other file of its partition has, so Parquet min/max statistics let a lookup
    skip most files.
    """
    spark = df.sparkSession
    n = files or max(shuffle_tasks(spark), parts_of(df))
    rows, folders = encoded(df, partitions)  # the writer keeps the order of rows that are sorted by its folders
    laid = rows.repartitionByRange(n, *folders, cluster_by[0]).sortWithinPartitions(*folders, *cluster_by)
    laid.write.mode("errorifexists").partitionBy(*folders).parquet(dst_path)
    return spark.read.schema(df.schema).parquet(dst_path).select(*df.columns)


def morton(a: Column, b: Column, bits: int) -> Column:
    """Interleave the low ``bits`` bits of two integers (a in the odd positions)."""
    z = F.lit(0).cast("long")
    for i in range(bits):
        z = z.bitwiseOR(F.shiftleft(F.shiftright(a.cast("long"), i).bitwiseAND(F.lit(1)), 2 * i + 1))
        z = z.bitwiseOR(F.shiftleft(F.shiftright(b.cast("long"), i).bitwiseAND(F.lit(1)), 2 * i))
    return z


def key_ranks(df: DataFrame, key: str, ranks: int) -> Column:
    """The rank (below ``ranks``) of a key among boundaries that cut a sample of its rows into equal parts.

    The sample has about 100 rows a rank, and a key that fills several parts has one
    rank.  Rows stay where they are; the rank is a search among the boundaries.
    """
    share = min(1.0, 100 * ranks / max(1, df.count()))
    sample = df.where(F.col(key).isNotNull()).select(key).sample(share, seed=1)
    drawn = sorted(value for (value,) in sample.collect())
    bounds = sorted({drawn[len(drawn) * i // ranks] for i in range(1, ranks)}) if drawn else []

    def search(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        middle = (low + high) // 2
        return F.when(F.col(key) >= F.lit(bounds[middle]), search(middle + 1, high)).otherwise(search(low, middle))

    return F.when(F.col(key).isNull(), 0).otherwise(search(0, len(bounds)))


def zorder_layout(
    df: DataFrame,
    dst_path: str,
    key: str,
    partitions: list[str],
    bits: int = 8,
    files: int | None = None,
) -> DataFrame:
    """Rewrite ``df`` ordered by the Morton code of a key rank and a time-of-day rank.

    The key rank comes from sampled boundaries (2**bits ranks of about equal size);
    the time rank is the position of the timestamp within its UTC day, in 2**bits
    steps.  Files then hold narrow ranges of both the key and the time, and the rows
    of a frequent key are spread over files by their time.
    """
    spark = df.sparkSession
    n = files or max(shuffle_tasks(spark), parts_of(df))
    seconds = F.unix_seconds("timestamp") - F.unix_seconds(F.to_timestamp(F.to_date("timestamp")))
    tb = F.floor(seconds * F.lit(2**bits) / F.lit(86400)).cast("long")
    z = df.withColumn("_z", morton(key_ranks(df, key, 2**bits), tb, bits))
    laid = z.repartitionByRange(n, *partitions, "_z").sortWithinPartitions(*partitions, "_z")
    laid.select(*df.columns).write.mode("errorifexists").partitionBy(*partitions).parquet(dst_path)
    return spark.read.schema(df.schema).parquet(dst_path).select(*df.columns)


def read_batches(table: DataFrame, after: int = 10, until: int = 20, batch_col: str = "batch_id") -> DataFrame:
    """Rows first stored by batches ``after < b <= until`` (a change feed of an append-only table)."""
    return table.where((F.col(batch_col) > after) & (F.col(batch_col) <= until))


def read_evolved(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read files written before and after columns were added, with the newest schema.

    Files that lack a column give NULL for it; nothing is inferred.
    """
    return spark.read.schema(schema).parquet(path)


# How databases report a missing table when it is read over JDBC.
MISSING_TABLE_MESSAGES = ("does not exist", "doesn't exist", "not found", "no such table", "undefined table")


def read_jdbc_by_month(spark: SparkSession, url: str, table: str, months: list[tuple[int, int]], properties: dict[str, str]) -> DataFrame:
    """A table with columns year and month, read by one task for each of ``months`` and one for all other rows."""
    dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url)
    year, month = dialect.quoteIdentifier("year"), dialect.quoteIdentifier("month")
    each = [f"{year} = {int(y)} AND {month} = {int(m)}" for y, m in months]
    others = " AND ".join(f"NOT ({condition})" for condition in each) or "1 = 1"
    return spark.read.jdbc(url, table, predicates=[*each, f"{year} IS NULL OR {month} IS NULL OR ({others})"], properties=properties)


def export_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    key: str,
    batch_size: int = 1000,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Insert ``df`` into a relational table in batches, arrays as JSON text; returns the table.

    Rows whose key the table already holds are skipped, so a rerun inserts
    nothing twice.  ``df`` has columns year and month, by which the table is read in parts.
    """
    spark = df.sparkSession
    props = dict(properties or {})
    out = df.select(
        *[F.to_json(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.ArrayType) else F.col(f.name) for f in df.schema.fields]
    )
    dated = df.where(F.col("year").isNotNull() & F.col("month").isNotNull())
    months = [tuple(m) for m in dated.select("year", "month").distinct().sort("year", "month").collect()]
    try:
        existing = read_jdbc_by_month(spark, url, table, months, props).select(key)
        out = out.join(existing, key, "left_anti")
    except Exception as exc:
        # A first run finds no table; databases word that differently.
        message = str(exc).lower()
        if not any(m in message for m in MISSING_TABLE_MESSAGES):
            raise
    out.write.option("batchsize", batch_size).jdbc(url, table, mode="append", properties=props)
    return read_jdbc_by_month(spark, url, table, months, props)
