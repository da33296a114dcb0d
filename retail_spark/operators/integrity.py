"""Constraint audit of the shop tables.

Parquet enforces no keys, so the database's declared rules are checked as
queries: repeated primary keys, the saved-cart unique pair, required columns
and foreign keys.  Keys are counted by an aggregate over the key alone.  All
other rules of a table are checked in one pass, which looks up each row's
parents and lists everything the row breaks.  All rules of all five tables are
unioned into one result in one job.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_spark.operators.common import task_count

#: Primary key of each table.
PRIMARY_KEYS = {"shop_orders": "order_id", "order_items": "item_id", "cart_items": "id",
                "products": "id", "shop_users": "id"}
#: Columns the schema requires to be non-null.
REQUIRED = {
    "shop_orders": ["order_date", "total_amount", "status"],
    "order_items": ["item_id", "order_id", "product_id", "quantity", "price_at_time_of_purchase"],
    "cart_items": ["id", "user_id", "product_id", "quantity"],
}
#: Foreign keys: (table, column) -> (parent table, parent key).
FOREIGN_KEYS = [
    ("order_items", "order_id", "shop_orders", "order_id"),
    ("order_items", "product_id", "products", "id"),
    ("cart_items", "user_id", "shop_users", "id"),
    ("cart_items", "product_id", "products", "id"),
]


#: Columns that only one row of a table may share: (table, columns).
UNIQUE = [("cart_items", ("user_id", "product_id"))]


def _repeated(df: DataFrame, *columns: str) -> DataFrame:
    """Values that several rows share; nearly all are distinct, so they are dealt to tasks before they are counted."""
    values = df.select(*columns).repartition(task_count(df), *columns)
    return values.groupBy(*columns).count().where(F.col("count") > 1).select(*columns)


def _row_breaches(tables: dict[str, DataFrame], table: str) -> DataFrame:
    """``rule, row_id, detail`` for every rule but the primary key that a row of ``table`` breaks."""
    rows = tables[table]
    row_id = rows.columns[0]
    breach = lambda broken, rule, detail: F.when(broken, F.struct(F.lit(rule).alias("rule"), F.lit(detail).alias("detail")))
    breaches = [breach(F.col(c).isNull(), "not_null", c) for c in REQUIRED[table]]
    for child, column, parent, key in FOREIGN_KEYS:
        if child == table:
            known = (tables[parent].select(F.col(key).alias(column)).repartition(task_count(tables[parent]), column).distinct()
                     .withColumn(f"_known_{column}", F.lit(True)))
            rows = rows.join(known, column, "left")
            breaches.append(breach(F.col(column).isNotNull() & F.col(f"_known_{column}").isNull(), "fk", column))
    for child, columns in UNIQUE:
        if child == table:
            rows = rows.join(_repeated(tables[table], *columns).withColumn("_repeated", F.lit(True)), list(columns), "left")
            breaches.append(breach(F.col("_repeated"), "unique_cart", ",".join(columns)))
    return (rows.select(F.col(row_id).cast("bigint").alias("row_id"), F.explode(F.array_compact(F.array(*breaches))).alias("b"))
            .select("b.rule", "row_id", "b.detail"))


def check_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """Every violation as ``table_name, rule, row_id, detail``.

    ``row_id`` is the row's first column (for ``pk``, the repeated value,
    listed once); ``detail`` names the column at fault.
    """
    parts = {table: [_repeated(tables[table], key).select(
        F.lit("pk").alias("rule"), F.col(key).cast("bigint").alias("row_id"), F.lit(key).alias("detail"))]
        for table, key in PRIMARY_KEYS.items()}
    for table in REQUIRED:
        parts[table].append(_row_breaches(tables, table))
    return reduce(DataFrame.unionByName, [part.select(F.lit(table).alias("table_name"), "rule", "row_id", "detail")
                                          for table, found in parts.items() for part in found])
