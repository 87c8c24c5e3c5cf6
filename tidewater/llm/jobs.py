"""Runnable jobs over a folder of corpus tables (``documents``, ``benchmark``, ``conversations``)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import bulk_packing, decontaminate, languages, licences, packing, repeats, resampling, sharding, simhash, token_files
from tidewater.session import bound_python_batches


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    bound_python_batches(spark)
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def vocabulary(name: str) -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document: three-word shingles, at most three differing bits."""
    return simhash.near_duplicate_groups(table(spark, root, "documents"), shingle=3, max_distance=3)


def token_index(spark: SparkSession, root: str) -> DataFrame:
    """Encode all documents to binary token files and read each one back by its key."""
    docs = table(spark, root, "documents")
    files = token_files.write_token_files(docs, vocabulary("word_bpe_49k.json"))
    return token_files.read_documents(files, docs)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of every document lies in the packed windows of 2,048 tokens."""
    return packing.pack_documents(table(spark, root, "documents"), vocabulary("byte_bpe_50k.json"))


def fewest_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each document lies in as few sequences of 1,024 tokens as possible; only longer documents are cut."""
    return bulk_packing.pack_documents(table(spark, root, "documents"), vocabulary("byte_bpe_50k.json"))


def benchmark_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """Draw a tenth of the documents, preferring those worded like the benchmark items."""
    return resampling.resample(table(spark, root, "documents"), table(spark, root, "benchmark"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages of at least 25 words that an earlier document already has."""
    return repeats.repeated_spans(table(spark, root, "documents"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in the documents, with up to 8 edits per 100 characters."""
    return decontaminate.benchmark_matches(table(spark, root, "documents"), table(spark, root, "benchmark"))


def sharded_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Write the documents in shards of at most 64 MB of text and return where each one lies."""
    return sharding.write_shards(table(spark, root, "documents")).select("doc_id", "shard", "shard_bytes")


def licence_scan(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in all documents, with family and confirmation."""
    docs = table(spark, root, "documents")
    return licences.licence_notices(docs, licences.train(docs))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document; a quarter of the documents, chosen by a checksum of the id, is never learned from."""
    docs = table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = languages.identify(docs, languages.train(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
