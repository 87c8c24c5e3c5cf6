"""Helpers for raw JSON text carried through the feeds.

Items keep their original JSON text (key order included); a parsed variant of
the same text is used only to test key presence and value kinds, because an
uncast ``try_variant_get`` is SQL NULL exactly when a key is absent while a JSON
null comes back as a variant null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def whole_document(text: Column) -> Column:
    """The parsed value of a text that is one JSON document; NULL for anything else.

    Parsing stops after the first value, so the text is parsed as the only
    element of an array: text that follows the document is then an error.
    """
    inside = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))), "$", "array<variant>")
    return F.when(F.size(inside) == 1, F.element_at(inside, 1))


def quoted(text: Column) -> Column:
    """A string as JSON text."""
    return F.regexp_replace(F.to_json(F.array(text)), r"^\[|\]$", "")


def element_text(raw: Column, value: Column) -> Column:
    """JSON text of an array element unpacked by ``from_json(..., 'array<string>')``.

    That unpacking yields objects, arrays, numbers and booleans as JSON text,
    string elements without their quotes and JSON null as SQL NULL; ``value``,
    the same element as a variant, tells which of them were strings.
    """
    return F.when(raw.isNull(), F.lit("null")).when(kind(value, "$") == "STRING", quoted(raw)).otherwise(raw)


def key_present(v: Column, path: str) -> Column:
    """True when the JSON path exists (its value may be JSON null)."""
    return F.try_variant_get(v, path, "variant").isNotNull()


def kind(v: Column, path: str) -> Column:
    """Variant type name of the value at ``path`` (OBJECT..., ARRAY..., STRING, VOID, ...)."""
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def is_object(v: Column, path: str) -> Column:
    return F.coalesce(kind(v, path).startswith("OBJECT"), F.lit(False))


def text_at(v: Column, path: str) -> Column:
    """The value at ``path`` as text; JSON null and absence give NULL."""
    return F.try_variant_get(v, path, "string")


def parsed_elements(raw_items: Column, values: Column, fields) -> Column:
    """Classify every element of an array given as raw JSON texts and as variants.

    ``fields(v, raw)`` returns the named columns computed from an element's
    variant and raw text (``None`` when only the element text is wanted).  The
    result is an array of structs holding ``item`` (the element's JSON text) and
    those columns, to be exploded afterwards.  Classifying before the explode
    keeps the optimizer from pushing a validity filter, with the parse inlined
    many times, below the point where the element is parsed.
    """
    return F.transform(
        F.arrays_zip(raw_items.alias("raw"), values.alias("v")),
        lambda p: F.struct(element_text(p["raw"], p["v"]).alias("item"), *(fields(p["v"], p["raw"]) if fields else [])),
    )


def explode_elements(df: DataFrame, elements: Column, keep: list) -> DataFrame:
    """One row per array element with its 0-based ``position`` and the element's fields.

    ``posexplode_outer`` is used and empty rows dropped afterwards, so the
    optimizer infers no extra filter that would parse the array a second time.
    """
    out = df.select(*keep, F.posexplode_outer(elements).alias("position", "_e")).where(F.col("position").isNotNull())
    names = [c if isinstance(c, str) else None for c in keep]
    return out.select(*[n for n in names if n], F.col("position").cast("int").alias("position"), "_e.*")


def stage_elements(df: DataFrame, elements: Column, bad: Column, bad_item: Column, keep: list[str]) -> DataFrame:
    """Rows for every element of ``elements`` plus one row per container flagged ``bad``.

    ``elements`` is an array of structs with ``item`` and ``reason`` (see
    :func:`parsed_elements`).  A bad container (e.g. a body that is not valid
    JSON) gives one row with NULL position, reason ``malformed`` and
    ``bad_item`` as its item; empty or absent arrays of good containers give no
    row.  Containers are parsed once for both outcomes.
    """
    pre = df.select(*keep, bad.alias("_bad"), F.when(bad, bad_item).alias("_bad_item"), elements.alias("_arr"))
    ex = pre.select(*keep, "_bad", "_bad_item", F.posexplode_outer("_arr").alias("position", "_e")).where(
        F.col("position").isNotNull() | F.col("_bad")
    )
    fields = [f for f in ex.schema["_e"].dataType.fieldNames() if f not in ("item", "reason")]
    return ex.select(
        *keep,
        F.col("position").cast("int").alias("position"),
        F.when(F.col("_bad"), F.lit("malformed")).otherwise(F.col("_e.reason")).alias("reason"),
        F.when(F.col("_bad"), F.col("_bad_item")).otherwise(F.col("_e.item")).alias("item"),
        *[F.col(f"_e.{f}").alias(f) for f in fields],
    )
