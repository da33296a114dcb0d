"""Typing of free-text form fields the way the shop's web forms parse them.

A quantity is the leading integer of the text and a price the leading
decimal number; text without a leading number counts as zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from retail_spark import schemas

# Leading white space the forms skip before a number.
_LEAD = r"^[\s\p{Zs}\x{FEFF}\x{2028}\x{2029}]*"
#: Leading integer: optional sign, ASCII digits only.
LEADING_INT = _LEAD + r"([+-]?[0-9]+)"
#: Leading decimal: optional sign, digits with optional fraction or a bare
#: fraction, optional exponent.
LEADING_DECIMAL = _LEAD + r"([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)"


def leading_int(col: Column) -> Column:
    """Leading integer of the text, else 0 (null and empty text give 0)."""
    digits = F.regexp_extract(col, LEADING_INT, 1)
    return F.coalesce(digits.try_cast("int"), F.lit(0))


def leading_price(col: Column) -> Column:
    """Leading decimal number of the text rounded half away from zero to cents, else 0.00.

    A number too large for ``decimal(10,2)`` is null: no catalog row can hold it.
    """
    text = F.regexp_extract(col, LEADING_DECIMAL, 1)
    exact = text.try_cast("decimal(38,10)")
    rounded = F.round(exact, 2).try_cast(schemas.MONEY)
    zero = F.lit(0).cast(schemas.MONEY)
    return F.when(col.isNull() | (text == F.lit("")), zero).otherwise(rounded)
