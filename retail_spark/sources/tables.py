"""Typed scans of the shop tables.

A table is one Parquet dataset (a file or a folder of files) named after the
table inside a base folder.  The declared schema is always applied, so a
projection reads only the columns it needs and filters reach the scan.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from retail_spark import schemas


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under ``base`` (``<base>/<name>.parquet``)."""
    return os.path.join(base, f"{name}.parquet")


def scan_table(spark: SparkSession, name: str, base: str) -> DataFrame:
    """Read one shop table with its declared types.

    Columns are selected (and cast where a file stores a narrower type) in
    schema order, so every downstream operator sees the same shape.
    """
    schema = schemas.TABLES[name]
    df = spark.read.schema(schema).parquet(table_path(base, name))
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def read_jdbc_table(spark: SparkSession, name: str, url: str, properties: dict[str, str],
                    partition_column: str | None = None, lower_bound: int | None = None,
                    upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Read a shop table straight from the shop's SQL database.

    With a numeric ``partition_column`` and bounds the read is split into
    ``num_partitions`` parallel range queries instead of one connection.
    """
    reader = spark.read
    if partition_column is not None:
        df = reader.jdbc(url, name, column=partition_column, lowerBound=lower_bound,
                         upperBound=upper_bound, numPartitions=num_partitions, properties=properties)
    else:
        df = reader.jdbc(url, name, properties=properties)
    schema = schemas.TABLES[name]
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


@dataclass
class ShopTables:
    """Lazy accessor for the shop tables under one base folder."""

    spark: SparkSession
    base: str
    _cache: dict[str, DataFrame] = field(default_factory=dict)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in schemas.TABLES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = scan_table(self.spark, name, self.base)
        return self._cache[name]
