"""Approximate distinct counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

REGISTERS_LOG2 = 14  # a relative standard error of about 0.8%


def distinct_estimate(column: str) -> Column:
    """Estimated number of distinct non-null values, nearly exact for small groups.

    The sketch of a small group is a short list, so many groups with few values
    stay cheap.  Values are hashed first, as the sketch would skip empty text.
    """
    value = F.when(F.col(column).isNotNull(), F.xxhash64(column))
    return F.hll_sketch_estimate(F.hll_sketch_agg(value, REGISTERS_LOG2))
