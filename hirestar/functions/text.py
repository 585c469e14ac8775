"""Small text rules: slugs, list splitting, flags and whole numbers from cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def slug(title: Column) -> Column:
    """Lower-case, spaces to underscores (a search title's file name)."""
    return F.translate(F.lower(title), " ", "_")


def strip_unicode(text: Column) -> Column:
    """Strip leading and trailing Unicode white space (tabs, no-break spaces)."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")


def plain_name(name: Column) -> Column:
    """A name as it is compared: lower-case, with single spaces between its words.

    Any Unicode white space counts, no-break spaces included."""
    return F.lower(F.trim(F.regexp_replace(name, r"(?U)\s+", " ")))


def loose_text(text: Column) -> Column:
    """Lower-case text in which each run of white space and hyphens is one space."""
    return F.trim(F.regexp_replace(F.lower(text), r"(?U)[\s\-]+", " "))


def split_list(cell: Column) -> Column:
    """Split on commas, strip each piece, drop empty ones; order and repeats stay."""
    pieces = F.transform(F.split(cell, ","), strip_unicode)
    return F.filter(pieces, lambda p: p != "")


def text_flag(cell: Column) -> Column:
    """True only when the upper-cased text is 'TRUE'."""
    return F.coalesce(F.upper(cell) == F.lit("TRUE"), F.lit(False))


def whole_number(cell: Column) -> Column:
    """A number truncated toward zero; NaN or blank gives NULL."""
    return F.when(~F.isnan(cell), cell.try_cast("bigint"))
