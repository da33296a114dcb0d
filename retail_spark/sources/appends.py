"""Appending rows to several live tables as one step that a crash cannot leave half done.

New rows are first written whole beside the tables.  A row in the append log then
decides that they belong to the tables: from there on an interrupted append is
finished by the next run of its job, which adds only rows that are missing.
Before it, nothing has reached a table, and the job starts anew.  A table that
others refer to comes last, so that readers never see an order before its items.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_spark import schemas
from retail_spark.sources.sinks import next_version, write_table
from retail_spark.sources.tables import scan_table, table_path

LOG = "append_id string, job string, folder string, tables array<string>, finished boolean"


def append_log(spark: SparkSession, base: str) -> DataFrame:
    """One row when an append is decided and one when it is finished."""
    try:
        return spark.read.schema(LOG).parquet(os.path.join(base, "_appends"))
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], LOG)
        raise


def _log(spark: SparkSession, base: str, *row: object) -> None:
    spark.createDataFrame([row], LOG).coalesce(1).write.mode("append").parquet(os.path.join(base, "_appends"))


def append_together(spark: SparkSession, base: str, job: str, out: str, rows: dict[str, DataFrame]) -> None:
    """Append ``rows``, by table name, to the tables under ``base``.

    The first column of each table is its key.  ``out`` is the job's output
    folder, which a run that finishes this append gets back.  Only one run at a
    time may append to the tables of ``base``.
    """
    for name, new in rows.items():
        write_table(new, name, os.path.join(out, "appended", name))
    entry = (uuid.uuid4().hex, job, out, list(rows))
    _log(spark, base, *entry, False)
    for name in rows:
        write_table(_staged(spark, out, name), name, table_path(base, name), mode="append")
    _log(spark, base, *entry, True)


def add_rows(spark: SparkSession, base: str, job: str, out: str, rows: dict[str, DataFrame], in_place: bool) -> None:
    """Append ``rows`` to the tables under ``base`` together, or write the tables' next versions to ``out``."""
    if in_place:
        append_together(spark, base, job, out, rows)
    else:
        for name, new in rows.items():
            next_version(scan_table(spark, name, base), new, name, out)


def finish_append(spark: SparkSession, base: str, job: str) -> str | None:
    """Finish the append that an interrupted run of ``job`` left; returns that run's output folder, or ``None``."""
    left = append_log(spark, base).where(F.col("job") == job).groupBy("append_id", "job", "folder", "tables").agg(
        F.bool_or("finished").alias("finished")).where(~F.col("finished")).first()
    if left is None:
        return None
    for name in left["tables"]:
        key = schemas.TABLES[name].names[0]
        new = _staged(spark, left["folder"], name)
        lowest = new.agg(F.min(key)).first()[0]
        present = scan_table(spark, name, base).where(F.col(key) >= F.lit(lowest)).select(key)
        write_table(new.join(present, key, "left_anti"), name, table_path(base, name), mode="append")
    _log(spark, base, left["append_id"], job, left["folder"], left["tables"], True)
    return left["folder"]


def _staged(spark: SparkSession, out: str, name: str) -> DataFrame:
    return spark.read.schema(schemas.TABLES[name]).parquet(os.path.join(out, "appended", name))
