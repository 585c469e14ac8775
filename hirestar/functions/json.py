"""Reading fields of JSON documents held as Spark variants.

A document is parsed once with ``try_parse_json``; fields are then read with
``try_variant_get``, which is evaluated in the JVM without re-parsing text.
``first(a, b)`` in the warehouse rules means the first path that is present
and not JSON null, which is exactly ``coalesce`` over typed variant reads,
because a JSON null reads as SQL NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal type used to read salary amounts: wide enough for any amount the
# warehouse can store, with room for exact division by 12.
AMOUNT_TYPE = "decimal(28,8)"
# Wider type to read amounts with, so an amount too large to store is seen
# (and rejected) rather than read as missing.
WIDE_AMOUNT_TYPE = "decimal(38,8)"

# An amount beyond the wide type, as a number that every salary limit rejects.
_TOO_LARGE = "99999999999999999999999999999"

# A separator outside string literals, with all that stands before it since the last one.
_SEPARATED = r'\G((?:[^",:]|"(?:[^"\\]++|\\.)*+")*+)([:,])'

# Closes the array that a landed line is parsed in; see ``parse_line``.
_LINE_END = "#end#"


def parse_document(text: Column) -> Column:
    """Parse JSON text into a variant; invalid JSON gives NULL."""
    return F.try_parse_json(text)


def parse_line(text: Column) -> Column:
    """Parse text that must hold one JSON value and nothing else.

    The parser stops after the first value.  Inside an array that a marker
    closes, text left over makes the array invalid or longer than two."""
    parts = F.try_variant_get(
        F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_LINE_END}"]'))), "$", "array<variant>")
    return F.when(F.size(parts) == 2, parts[0])


def value_at(doc: Column, path: str) -> Column:
    """The variant at ``path``: SQL NULL if absent, variant null if JSON null."""
    return F.try_variant_get(doc, path, "variant")


def present(value: Column) -> Column:
    """True when a variant value exists and is not JSON null."""
    return value.isNotNull() & ~F.is_variant_null(value)


def text_at(doc: Column, path: str) -> Column:
    """Field as text: a string as it is, any other JSON value as its JSON text."""
    return F.try_variant_get(doc, path, "string")


def string_at(doc: Column, path: str) -> Column:
    """Field as text if it is a JSON string; any other value gives NULL."""
    value = value_at(doc, path)
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def amount_at(doc: Column, path: str) -> Column:
    """A number, also when it is too large for the wide type: then a value
    beyond every limit, so that it never reads as missing."""
    rough = F.try_variant_get(doc, path, "double")
    return F.coalesce(F.try_variant_get(doc, path, WIDE_AMOUNT_TYPE),
                      F.when(F.abs(rough) >= 1e29, F.lit(_TOO_LARGE).cast(WIDE_AMOUNT_TYPE)))


def flag_at(doc: Column, path: str) -> Column:
    return F.try_variant_get(doc, path, "boolean")


def first_text(doc: Column, *paths: str) -> Column:
    """``first(a, b, ...)`` over text reads."""
    return F.coalesce(*[text_at(doc, p) for p in paths])


def spaced_json(compact: Column) -> Column:
    """Put one space after each ``:`` and ``,`` that is not inside a string.

    This renders a JSON object or array the way a JSONB column prints it, so
    ``{"name":"SQL"}`` becomes ``{"name": "SQL"}``.
    """
    return F.regexp_replace(compact, _SEPARATED, "$1$2 ")


def element_text(elem: Column) -> Column:
    """Text of an array element: a string as it is, an object or array as
    spaced JSON text, a number or boolean as its JSON text, JSON null as NULL."""
    text = F.try_variant_get(elem, "$", "string")
    nested = text.startswith("{") | text.startswith("[")
    return F.when(nested & F.to_json(elem).startswith(text.substr(1, 1)), spaced_json(text)).otherwise(text)


def id_text(doc: Column) -> Column:
    """The document id as staging keys it: the id's text, '' when the key is
    absent and 'None' when it is JSON null."""
    raw = value_at(doc, "$.id")
    return (F.when(raw.isNull(), F.lit(""))
            .when(F.is_variant_null(raw), F.lit("None"))
            .otherwise(text_at(doc, "$.id")))


def integer_id(id_txt: Column) -> Column:
    """The id as bigint when its text is an integer (digits, optional sign)."""
    return F.when(id_txt.rlike(r"^[+-]?[0-9]+\z"), id_txt.try_cast("bigint"))


def strip_bom(line: Column) -> Column:
    """Drop one leading byte-order mark."""
    return F.regexp_replace(line, "^\\x{FEFF}", "")


def is_blank(line: Column) -> Column:
    """Empty or white-space only (any Unicode white space)."""
    return line.rlike(r"(?U)^\s*$")
