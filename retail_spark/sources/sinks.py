"""Writing job outputs.

Jobs never update a table in place: each run writes the next version of a
table to a new folder and returns it read back from there, which also cuts
the lineage of the plan that produced it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_spark import schemas

#: Column defaults of the shop database, filled in when a writer omits them.
TABLE_DEFAULTS = {
    "shop_orders": {"total_amount": 0, "status": "pending"},
    "cart_items": {"quantity": 1},
}


def write_table(df: DataFrame, name: str, target: str, mode: str = "errorifexists",
                partition_by: list[str] | None = None, fill_defaults: bool = True) -> DataFrame:
    """Write ``df`` as table ``name`` to ``target`` and return the written rows.

    Missing columns with a database default get that default, while nulls
    stay as they are; columns are
    written in declared order and types.  ``mode`` is Spark's save mode
    (``append`` adds files, ``overwrite`` replaces the folder).
    """
    schema = schemas.TABLES.get(name)
    if schema is not None:
        defaults = TABLE_DEFAULTS.get(name, {}) if fill_defaults else {}
        present = set(df.columns)
        cols = []
        for f in schema.fields:
            if f.name in present:
                expr = F.col(f.name)
            elif f.name in defaults:
                expr = F.lit(defaults[f.name])
            else:
                expr = F.lit(None)
            cols.append(expr.cast(f.dataType).alias(f.name))
        df = df.select(*cols)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    reread = df.sparkSession.read
    if schema is not None:
        reread = reread.schema(schema)
    return reread.parquet(target)


def materialize(df: DataFrame, target: str) -> DataFrame:
    """Compute ``df`` once into ``target`` and continue from the written copy.

    Used instead of ``DataFrame.checkpoint``, which computes a plan a second
    time to write it; the written copy survives the loss of any executor.
    """
    df.write.mode("errorifexists").parquet(target)
    return df.sparkSession.read.schema(df.schema).parquet(target)


def write_result(df: DataFrame, target: str) -> DataFrame:
    """Write any result as Parquet and return it read back (schema kept)."""
    df.write.mode("errorifexists").parquet(target)
    return df.sparkSession.read.schema(df.schema).parquet(target)


def export_json(df: DataFrame, target: str, keep_nulls: bool = True) -> None:
    """Write ``df`` as JSON Lines files, one document per row.

    Null fields are written as ``null`` instead of being dropped, so every
    document carries every key, and decimals keep their scale.
    """
    (df.write.mode("errorifexists")
       .option("ignoreNullFields", "false" if keep_nulls else "true")
       .json(target))


def next_version(current: DataFrame, new_rows: DataFrame, name: str, out: str) -> DataFrame:
    """Write the next version of table ``name``, the current rows plus new ones, to ``out/<name>``."""
    target = os.path.join(out, name)
    write_table(current, name, target)
    return write_table(new_rows, name, target, mode="append")
