"""Helpers shared by the text operators."""

from __future__ import annotations

import sys
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retail_spark.session import job_folder, pickle_by_value
from retail_spark.sources.sinks import materialize

pickle_by_value(sys.modules[__name__])


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` computed once into the cluster's shared folder and read back."""
    return materialize(df, job_folder(df.sparkSession, job))


def per_worker(key: str, make: Callable[[], Any]) -> Any:
    """A value made once per Python worker process and kept between tasks.

    Functions travel to workers by value and get fresh globals in every
    task; tokenizers and caches that are costly to build are kept on a
    standard module instead, which lives as long as the process.
    """
    store = sys.__dict__.setdefault("_retail_spark_worker_values", {})
    if key not in store:
        store[key] = make()
    return store[key]


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or one made from it that no column of ``df`` has."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def fold(doc_id: str | Column, folds: int) -> Column:
    """The fold of a document: CRC-32 of its id written as text, modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % folds


def sampled(df: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows of ``df``, or all if there are fewer, chosen by a hash of ``key`` so that reruns agree."""
    share = rows / max(df.count(), 1)
    return df if share >= 1 else df.where(F.pmod(F.xxhash64(F.col(key), F.lit(17)), F.lit(1 << 30)) < int(share * (1 << 30)))
