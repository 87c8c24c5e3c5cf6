"""A stored full-text index that takes new documents and is searched by term.

Postings lie on shelves by the hash of their term, and by the month of their document,
so a search opens the folders of its own terms and months and no others.  Each addition
writes new folders and then lists them in one small file; only listed folders are read,
so an addition that broke off is never seen in part and can simply be run again.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.times import as_of_literal
from tidewater.operators import search
from tidewater.plans.tiers import in_few_files
from tidewater.session import stored

SHELVES = 16
FOLDERS = "batch string, month string, shelf int"
DOCUMENTS = "field string, doc_id string, doc_len int, timestamp timestamp"
POSTINGS = "field string, doc_id string, term string, tf int, doc_len int, timestamp timestamp"
DOCUMENT_SHELF = -1  # the list entry of a folder of documents


def shelf_of(term: Column) -> Column:
    return F.pmod(F.xxhash64(term), F.lit(SHELVES)).cast("int")


def month_of(timestamp: Column) -> Column:
    """``yyyy-MM``; documents without a time have a month of their own."""
    return F.coalesce(F.date_format(timestamp, "yyyy-MM"), F.lit("none"))


def _listed(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.schema(FOLDERS).parquet(f"{path}/folders")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], FOLDERS)


def _read(spark: SparkSession, path: str, kind: str, schema: str, folders: DataFrame) -> DataFrame:
    """The rows in the given folders; their number is that of additions times months and shelves asked for."""
    found = folders.distinct().collect()
    if not found:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(
        *[f"{path}/{kind}/batch={f.batch}/month={f.month}" + (f"/shelf={f.shelf}" if f.shelf != DOCUMENT_SHELF else "") for f in found]
    )


def add_documents(docs: DataFrame, path: str, rows_per_file: int = 5_000_000) -> None:
    """Add ``docs(field, doc_id, text, timestamp)`` to the index at ``path``, which is made if there is none.

    A document that the index holds is left out, so repeated deliveries change nothing;
    its time must be the one that it had.  Of repeated rows one is added.
    """
    spark, batch = docs.sparkSession, uuid.uuid4().hex
    named = docs.select("field", "doc_id", "text", "timestamp").dropDuplicates(["field", "doc_id"])
    months = [m for (m,) in named.select(month_of(F.col("timestamp"))).distinct().collect()]
    listed = _listed(spark, path).where(F.col("month").isin(months) & (F.col("shelf") == DOCUMENT_SHELF))
    known = _read(spark, path, "documents", DOCUMENTS, listed)
    fresh = named.join(known, ["field", "doc_id"], "left_anti")

    postings = search.build_index(fresh).withColumns({"month": month_of(F.col("timestamp")), "shelf": shelf_of(F.col("term"))})
    postings = stored(postings, "postings")
    few = in_few_files(postings, ["month", "shelf"], rows_per_file).sortWithinPartitions("month", "shelf", "term")
    few.write.partitionBy("month", "shelf").parquet(f"{path}/postings/batch={batch}")
    lengths = postings.select("field", "doc_id", "doc_len", "timestamp", "month").distinct()
    in_few_files(lengths, ["month"], rows_per_file).write.partitionBy("month").parquet(f"{path}/documents/batch={batch}")

    folders = postings.select(F.lit(batch).alias("batch"), "month", "shelf").distinct()
    documents = folders.select("batch", "month", F.lit(DOCUMENT_SHELF).alias("shelf")).distinct()
    folders.unionByName(documents).coalesce(1).write.mode("append").parquet(f"{path}/folders")


def postings_of(spark: SparkSession, path: str, terms: DataFrame, months: Column) -> DataFrame:
    """Postings of ``terms(term)`` in documents of the wanted ``months`` (a condition on ``month``)."""
    shelves = [s for (s,) in terms.select(shelf_of(F.col("term"))).distinct().collect()]
    rows = _read(spark, path, "postings", POSTINGS, _listed(spark, path).where(months & F.col("shelf").isin(shelves)))
    return rows.join(terms.select("term").distinct(), "term", "left_semi")


def search_index(spark: SparkSession, path: str, queries: DataFrame, fields: list[str], since: str, until: str, k: int = 10) -> DataFrame:
    """Top ``k`` documents by BM25 for each ``(query_id, text)``, among those in ``[since, until)``.

    The ``fields`` count as one collection.  Columns: query_id, rank, field, doc_id, score.
    """
    first, end = as_of_literal(since), as_of_literal(until)
    months = F.col("month").between(month_of(first), month_of(end))
    wanted = F.col("field").isin(fields) & (F.col("timestamp") >= first) & (F.col("timestamp") < end)
    terms = search.query_terms(queries)
    postings = postings_of(spark, path, terms, months).where(wanted)
    lengths = _read(spark, path, "documents", DOCUMENTS, _listed(spark, path).where(months & (F.col("shelf") == DOCUMENT_SHELF))).where(wanted)
    return search.bm25(postings, terms, k=k, doc_key=["field", "doc_id"], lengths=lengths).select("query_id", "rank", "field", "doc_id", "score")
