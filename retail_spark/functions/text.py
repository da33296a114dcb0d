"""Text predicates with the shop's matching rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def contains_term(col: Column, term: str) -> Column:
    """``col`` contains ``term`` ignoring letter case, as SQL ``LIKE '%term%'``.

    ``%`` and ``_`` inside the term stay wildcards (the shop never escapes
    them); a backslash is doubled so it matches itself.  Case folding is
    Unicode lower-casing; accents are respected.  Null text never matches.
    """
    pattern = "%" + term.replace("\\", "\\\\") + "%"
    return col.ilike(pattern)


def equals_ignore_case(col: Column, value: str | Column) -> Column:
    """Equality after Unicode lower-casing of both sides; white space counts."""
    other = value if isinstance(value, Column) else F.lit(value)
    return F.lower(col) == F.lower(other)


def is_blank(col: Column) -> Column:
    """Null or the empty string (a string of spaces is content)."""
    return col.isNull() | (col == F.lit(""))


def empty_to_null(col: Column) -> Column:
    """The empty string becomes null; anything else is kept."""
    return F.nullif(col, F.lit(""))


def utf16_length(col: Column) -> Column:
    """Length in UTF-16 code units (an emoji outside the basic plane counts 2)."""
    return (F.octet_length(F.encode(col, "UTF-16BE")) / 2).cast("int")
