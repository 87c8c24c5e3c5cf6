"""Strict parsing of feed date-times and their UTC date parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted form: four-digit year, 1-2 digit month/day/hour/minute/second,
# a literal T and a literal Z; no fraction and no offset.
STRICT_UTC_SHAPE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}T[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}Z$"
STRICT_UTC_PATTERN = "yyyy-M-d'T'H:m:s'Z'"


def strict_utc_timestamp(text: Column) -> Column:
    """``text`` as a UTC timestamp, or NULL unless it is a real date-time in the accepted form."""
    return F.when(
        text.rlike(STRICT_UTC_SHAPE),
        F.try_to_timestamp(text, F.lit(STRICT_UTC_PATTERN)),
    )


# The same form with a fraction of one to six digits, an offset in place of Z, or both.
OTHER_SHAPE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}T[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}(\.[0-9]{1,6}(Z|[+-][0-9]{2}:[0-9]{2})|[+-][0-9]{2}:[0-9]{2})$"
OTHER_PATTERN = "yyyy-M-d'T'H:m:s[.SSSSSS]XXX"


def other_utc_timestamp(text: Column) -> Column:
    """The moment that ``text`` names with a fraction or an offset; NULL for all that :func:`strict_utc_timestamp` reads."""
    return F.when(text.rlike(OTHER_SHAPE), F.try_to_timestamp(text, F.lit(OTHER_PATTERN)))


def date_parts(ts: Column) -> list[Column]:
    """year, month and day (INT) of a UTC timestamp."""
    return [
        F.year(ts).cast("int").alias("year"),
        F.month(ts).cast("int").alias("month"),
        F.dayofmonth(ts).cast("int").alias("day"),
    ]


def as_of_literal(as_of: str) -> Column:
    """A UTC instant given as text, e.g. ``2024-04-01 00:00:00``."""
    return F.to_timestamp(F.lit(as_of))
