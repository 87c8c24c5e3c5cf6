"""From raw documents to packed training sequences.

Each stage reads what the one before it kept.  Between stages the documents are
written as Parquet under the shared folder, so a lost executor costs at most the
stage it worked on.  Run it with ``run(spark, folder)``, where the folder holds the
``documents`` and ``benchmark`` tables; the result has one row per packed piece with
its token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import decontaminate, jobs, languages, packing, repeats, simhash
from tidewater.session import bound_python_batches, stored

# All stages share the executors' Python workers, so each hands over small batches.
BATCH_BYTES = "1m"


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any text in a language: null, empty, or no letter at all.

    The language is predicted for every document and replaces a missing label.
    Without any labels to learn from, they stay missing.
    """
    bound_python_batches(spark, BATCH_BYTES)
    network = languages.train(docs)
    if network is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = docs.withColumn("_found", languages.language_of(F.col("text"), network))
    known = found.where(F.col("_found.lang") != languages.UNKNOWN)
    return known.withColumn("lang", F.coalesce("lang", "_found.lang")).drop("_found")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near-duplicates, the one with the smallest id."""
    bound_python_batches(spark, BATCH_BYTES)
    return simhash.keep_one_per_group(docs, shingle=3, max_distance=3)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; ``n_chars`` follows the text."""
    bound_python_batches(spark, BATCH_BYTES)
    return repeats.remove_repeats(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    benchmark = jobs.table(spark, sf_dir, "benchmark")
    bound_python_batches(spark, BATCH_BYTES)
    return decontaminate.drop_contaminated(docs, benchmark)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents in windows of 2,048."""
    bound_python_batches(spark, BATCH_BYTES)
    return packing.pack_documents(docs, jobs.vocabulary("byte_bpe_50k.json"), with_ids=True)


STAGES = [
    ("language ID", keep_known_languages),
    ("SimHash near-dedup", drop_near_duplicates),
    ("substring dedup", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table under ``sf_dir``."""
    docs = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-").lower())
    return docs
