"""Shards under a byte limit by extendible hashing.

A document's place is fixed by the leading bits of its hash.  The directory
starts with one bucket, and only buckets over the byte limit are split on another
bit, so shards are few where documents are few and small.  Sizes are first summed
per cell, a hash prefix some bits longer than an even split would need; whether a
shorter prefix fits is read off those sums in one pass.  A cell that is still too
large is cut again on further bits.

Defined results: the hash covers the id and the text, so rows that share an id
are spread unless they are exact repeats; one document (or exact repeats of one)
over the limit is a shard of its own; null texts have no bytes; rows with a null
id are placed like others; an empty table has no shards.
"""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.session import shared_dir, stored

SHARD_BYTES = 64 << 20
FINER_BITS = 5
HASH_BITS = 60


def place(id_col: str, text_col: str) -> Column:
    """The hash as ``HASH_BITS`` characters 0 and 1."""
    return F.substring(F.lpad(F.bin(F.xxhash64(id_col, text_col)), 64, "0"), 1, HASH_BITS)


def directory(sizes: DataFrame, limit: int = SHARD_BYTES) -> DataFrame:
    """``(cell, shard, shard_bytes)``: the shard of every hash prefix that has documents.

    ``sizes`` has the ``place`` and ``n_bytes`` of each document.  Cells are
    prefixes of one length, or longer ones below cells that had to be cut again.
    """
    total = sizes.agg(F.sum("n_bytes")).first()[0] or 0
    depth, above, found, open_rows = 0, 0, None, sizes
    while open_rows is not None:
        depth = min(HASH_BITS, depth + max(1, ceil(log2(max(1, total / limit)))) + FINER_BITS)
        cells = stored(open_rows.groupBy(F.substring("place", 1, depth).alias("cell")).agg(F.sum("n_bytes").alias("n_bytes")), "cells")
        prefixes = cells.select("cell", "n_bytes", F.explode(F.sequence(F.lit(above), F.lit(depth))).alias("bits")).withColumn("shard", F.expr("left(cell, bits)"))
        fits = prefixes.groupBy("shard").agg(F.sum("n_bytes").alias("shard_bytes")).where((F.col("shard_bytes") <= limit) | (F.length("shard") == HASH_BITS))
        # The shortest prefix that fits; below it, longer ones fit as well.
        chosen = prefixes.join(fits, "shard").groupBy("cell").agg(F.min(F.struct("bits", "shard", "shard_bytes")).alias("s")).select("cell", "s.shard", "s.shard_bytes")
        chosen = stored(chosen, "directory")
        found = chosen if found is None else found.unionByName(chosen)
        over = cells.where(F.col("n_bytes") > limit).select("cell")
        if depth == HASH_BITS or over.isEmpty():
            break
        open_rows = open_rows.join(over, F.substring("place", 1, depth) == over["cell"], "left_semi")
        above = depth + 1
    return found


def write_shards(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", limit: int = SHARD_BYTES, folder: str | None = None
) -> DataFrame:
    """Write ``docs`` into one folder per shard and return them with ``shard`` and ``shard_bytes``.

    ``shard`` is the prefix of hash bits as text (``all`` when one shard holds
    everything).  A column of ``docs`` with one of these names gives way.
    """
    folder = folder or shared_dir(docs.sparkSession, "shards")
    placed = docs.drop("shard", "shard_bytes").withColumn("_place", place(id_col, text_col))
    sizes = stored(docs.select(place(id_col, text_col).alias("place"), F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes")), "places")
    shards = directory(sizes, limit)
    depths = [row[0] for row in shards.select(F.length("cell")).distinct().collect()]  # one length unless a cell was cut again
    parts = [
        placed.join(cells, F.substring("_place", 1, depth) == F.col("_cell")).drop("_cell", "_place")
        for depth in sorted(depths)
        for cells in [shards.where(F.length("cell") == depth).withColumnRenamed("cell", "_cell")]
    ]
    if not parts:
        return docs.drop("shard", "shard_bytes").withColumns({"shard": F.lit(""), "shard_bytes": F.lit(0).cast("long")})
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    named = result.withColumn("shard", F.when(F.col("shard") == "", "all").otherwise(F.concat(F.lit("b"), F.col("shard"))))
    # With more tasks than shards, few tasks write more than one, whatever the input's size.
    tasks = 4 * max(1, shards.select("shard").distinct().count())
    named.repartition(tasks, "shard").write.partitionBy("shard").parquet(folder)
    return docs.sparkSession.read.schema(named.schema).parquet(folder)
