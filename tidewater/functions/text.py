"""Text expressions: word tokens, white space, markup cleaning and entity decoding.

All of these are JVM-side regular expressions so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maximal runs of Unicode letters and digits.
WORD = r"[\p{L}\p{N}]+"
# Unicode white space as Python's str.isspace() sees it (adds the four
# information separators U+001C..U+001F to the Unicode White_Space set).
SPACE_RUN = r"(?U)[\s\x{001C}-\x{001F}]+"
NON_SPACE_RUN = r"(?U)[^\s\x{001C}-\x{001F}]+"


def word_tokens(text: Column) -> Column:
    """Lower-cased runs of letters and digits; NULL text gives an empty array."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD), 0)


def collapse_space(text: Column) -> Column:
    """Every white-space run replaced by one space, both ends trimmed."""
    return F.trim(F.regexp_replace(text, SPACE_RUN, " "))


def count_words(text: Column) -> Column:
    """Number of maximal runs of non-white-space characters (0 for NULL)."""
    return F.coalesce(F.regexp_count(text, F.lit(NON_SPACE_RUN)), F.lit(0)).cast("int")


# Named entities decoded by clean_markup.
NAMED_ENTITIES = {
    "&amp;": "&",
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&#39;": "'",
    "&apos;": "'",
    "&nbsp;": " ",
}

_ENTITY_OR_TEXT = r"&(?:amp|lt|gt|quot|apos|nbsp|#[0-9]+|#[xX][0-9a-fA-F]+);|&|[^&]+"


def decode_entities(text: Column) -> Column:
    """Decode the common named entities and numeric references in one pass.

    The text is split into entity references and plain runs, each piece is
    decoded on its own, and the pieces are joined again, so decoded text is
    never decoded a second time (``&amp;lt;`` becomes ``&lt;``).
    """
    pieces = F.regexp_extract_all(text, F.lit(_ENTITY_OR_TEXT), 0)
    named = F.create_map(*[F.lit(x) for kv in NAMED_ENTITIES.items() for x in kv])

    def decode(p: Column) -> Column:
        dec = F.regexp_extract(p, r"^&#([0-9]{1,7});$", 1)
        hexa = F.regexp_extract(p, r"^&#[xX]([0-9a-fA-F]{1,6});$", 1)
        hex_code = F.when(dec != "", F.conv(dec, 10, 16)).when(hexa != "", F.upper(hexa))
        char = F.try_reflect(
            F.lit("java.lang.Character"),
            F.lit("toString"),
            F.conv(hex_code, 16, 10).cast("int"),
        )
        return F.coalesce(F.try_element_at(named, p), F.when(hex_code.isNotNull(), char), p)

    return F.when(text.isNotNull(), F.array_join(F.transform(pieces, decode), ""))


def clean_markup(text: Column) -> Column:
    """Strip scripts, styles, comments and tags, decode entities, collapse white space.

    A script, style or comment that is never closed hides nothing: its text stays.
    """
    no_code = F.regexp_replace(text, r"(?is)<(script|style)(?=[\s/>])[^>]*>.*?</\1\s*>", "")
    no_comments = F.regexp_replace(no_code, r"(?s)<!--.*?-->", "")
    no_tags = F.regexp_replace(no_comments, r"<[A-Za-z/!][^>]*>", "")
    return collapse_space(decode_entities(no_tags))
