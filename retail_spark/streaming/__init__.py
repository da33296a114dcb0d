"""Structured Streaming versions of the cart, checkout and order-status flows.

Every job reads its log with a fixed schema from a folder of Parquet files,
keeps its progress in a checkpoint folder and writes each micro-batch under
its batch id, so a stopped job resumes where it left off and a batch that
is run again after a failure overwrites its own output instead of adding
to it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def stream_path(path: str) -> str:
    """A path a file stream can watch.

    File streams watch folders.  A table stored as a single local file is
    watched through a one-file glob of its own name.
    """
    if "://" not in path and os.path.isfile(path):
        return path[:-1] + "[" + path[-1] + "]"
    return path


def read_log(spark: SparkSession, path: str, schema: StructType,
             max_files_per_trigger: int | None = None) -> DataFrame:
    """Open a Parquet log as a stream with a fixed schema (no inference)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(path))
