"""Display formats of the shop's pages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def money_text(amount: Column) -> Column:
    """``$`` and the amount with 2 decimals, no thousands separator."""
    return F.concat(F.lit("$"), amount.cast("decimal(38,2)").cast("string"))


def locale_datetime(ts: Column) -> Column:
    """Browser-style date and time, e.g. ``3/1/2025, 1:05:09 PM``, from the wall clock's own fields."""
    text = F.format_string("%d/%d/%d, %d:%02d:%02d %s", F.month(ts), F.day(ts), F.year(ts), (F.hour(ts) + 11) % 12 + 1,
                           F.minute(ts), F.second(ts), F.when(F.hour(ts) < 12, "AM").otherwise("PM"))
    return F.when(ts.isNotNull(), text)


def iso_utc_millis(ts: Column) -> Column:
    """ISO-8601 UTC with milliseconds, as the legacy archive stores dates, from a UTC wall clock."""
    millis = (F.floor(F.extract(F.lit("SECOND"), ts) * 1000) % 1000).cast("int")
    text = F.format_string("%sT%02d:%02d:%02d.%03dZ", ts.cast("date").cast("string"), F.hour(ts), F.minute(ts), F.second(ts), millis)
    return F.when(ts.isNotNull(), text)


def product_label(name: Column, product_id: Column) -> Column:
    """The product name, or ``#<id>`` when the name is missing or empty."""
    return F.when(name.isNull() | (name == F.lit("")), F.concat(F.lit("#"), product_id.cast("string"))).otherwise(name)
