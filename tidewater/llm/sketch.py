"""Document fingerprints as threshold-scaled sketches.

Every run of ``SHINGLE`` code points is hashed to 64 bits, and the hashes below a
fixed fraction of the range are kept.  The same rule for every document makes
sketches mergeable and keeps their size in proportion to the text, so the share
of one sketch found in another estimates containment even when one document is
a page of the other.  Sketches are sorted little-endian 64-bit integers.

Defined results: a text too short to have a hash below the threshold keeps its
single smallest one, so no sketch of a text is empty; texts shorter than a
shingle are one shingle; null and empty texts have an empty sketch, which is like
another empty one (1.0) and unlike any other (0.0).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType

SHINGLE = 16  # code points; a power of two
KEPT_FRACTION = 1 / 16
THRESHOLD = np.uint64(int(KEPT_FRACTION * 2**64))
BLOCK = 1 << 20  # code points hashed at a time, to bound memory on long texts
BASE = 0x9E3779B97F4A7C15


def _scaled(hashes: np.ndarray) -> np.ndarray:
    kept = np.unique(hashes[hashes < THRESHOLD])
    return kept if len(kept) or not len(hashes) else hashes.min(keepdims=True)


def _mixed(x: np.ndarray) -> np.ndarray:
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def sketch_of(text: str | None) -> np.ndarray:
    """The sorted kept hashes of one text."""
    codes = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), "<u4")
    parts = [np.zeros(0, np.uint64)]
    for at in range(0, max(1, len(codes) - SHINGLE + 1), BLOCK):
        rolled = codes[at : at + BLOCK + SHINGLE - 1].astype(np.uint64) + np.uint64(1)
        width = 1
        while width < SHINGLE and len(rolled) > width:  # hashes of runs twice as long from pairs of neighbours
            rolled = rolled[:-width] * np.uint64(pow(BASE, width, 2**64)) + rolled[width:]
            width *= 2
        if width < SHINGLE:  # shorter than one shingle: the whole text
            rolled = np.array([xxhash.xxh64_intdigest(codes.tobytes())] if len(codes) else [], np.uint64)
        parts.append(_scaled(_mixed(rolled)))
    return merged(*parts)


def merged(*sketches: np.ndarray) -> np.ndarray:
    """The sketch of all texts together."""
    return _scaled(np.concatenate(sketches))


def containment(one: np.ndarray, two: np.ndarray) -> float:
    """Estimated share of the smaller text's shingles that the larger one has."""
    small, large = sorted((one, two), key=len)
    if not len(small):
        return float(not len(large))
    at = np.minimum(np.searchsorted(large, small), len(large) - 1)
    return float((large[at] == small).mean())


@F.pandas_udf(BinaryType())
def sketch(texts: pd.Series) -> pd.Series:
    """The sketch of a text column."""
    return texts.map(lambda t: sketch_of(t).tobytes(), na_action=None)


@F.pandas_udf(DoubleType())
def likeness(one: pd.Series, two: pd.Series) -> pd.Series:
    """Containment between two sketch columns."""
    return pd.Series([containment(np.frombuffer(a, "<u8"), np.frombuffer(b, "<u8")) for a, b in zip(one, two)])


def digest(sketched: Column) -> Column:
    """A short text that is equal for equal sketches."""
    return F.substring(F.sha2(sketched, 256), 1, 32)


def compare_versions(texts: DataFrame) -> DataFrame:
    """Fingerprint each document, its edited text and another document's, and compare them.

    ``texts`` has ``doc_id``, ``text``, ``edited`` and ``other``.
    """
    sketched = texts.select(
        "doc_id",
        F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("n_chars"),
        F.sha2(F.coalesce("edited", F.lit("")).cast("binary"), 256).alias("edited_sha256"),
        *[sketch(c).alias(f"_{c}") for c in ("text", "edited", "other")],
    )
    return sketched.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        digest(F.col("_text")).alias("fingerprint"),
        digest(F.col("_edited")).alias("edited_fingerprint"),
        likeness("_text", "_edited").alias("near_edited"),
        likeness("_text", "_other").alias("near_next"),
    )
