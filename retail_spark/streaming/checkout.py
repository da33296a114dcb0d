"""Checkouts arriving on a stream, turned into orders and stock changes exactly once.

Each micro-batch holds whole checkouts (all lines of a checkout arrive
together), but a batch may bring lower checkout ids than an earlier one.
Every batch therefore decides again from its lowest checkout id on: units
sold by later checkouts go back into stock, and their stored lines join the
new ones.  Where ids arrive in order nothing is decided twice.  Decisions
equal the batch admission over the whole table, for any split into batches.

A batch writes its lines, decisions, orders, order items and next stock under
its batch id.  A row in the commit log, written last, marks all of them as
done and states which checkout ids they cover.  From these ranges a new batch
knows which earlier ones it reaches back to; only their folders are read.  On restart Spark replays the uncommitted batch with the same id: a
committed one is skipped, an uncommitted one overwrites its partial output.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retail_spark import schemas
from retail_spark.operators import checkout as ops
from retail_spark.streaming import read_log

BATCH_ID = T.StructField("batch_id", T.LongType())
COMMITS = T.StructType([BATCH_ID, T.StructField("lowest", T.LongType()), T.StructField("highest", T.LongType())])
DECISIONS = T.StructType([
    T.StructField("checkout_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("accepted", T.BooleanType()),
    T.StructField("reason", T.StringType()),
    T.StructField("total_amount", schemas.MONEY),
    T.StructField("order_id", T.LongType()),
])
OUTPUTS = {"lines": schemas.CHECKOUT_LINES, "decisions": DECISIONS, "products": schemas.PRODUCTS,
           "orders": schemas.TABLES["shop_orders"], "order_items": schemas.TABLES["order_items"]}


def commits(spark: SparkSession, out: str) -> DataFrame:
    """One row for each committed batch, with the checkout ids it decided; none before the first commit."""
    try:
        return spark.read.schema(COMMITS).parquet(os.path.join(out, "commits"))
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], COMMITS)
        raise


def last_commit(spark: SparkSession, out: str) -> int:
    """The highest committed batch id, -1 before the first commit."""
    return commits(spark, out).agg(F.coalesce(F.max("batch_id"), F.lit(-1))).first()[0]


def stored(spark: SparkSession, out: str, name: str, batches: list[int]) -> DataFrame:
    """Rows of one output with their ``batch_id``, read from the folders of these batches alone."""
    schema = T.StructType([*OUTPUTS[name].fields, BATCH_ID])
    if not batches:
        return spark.createDataFrame([], schema)
    target = os.path.join(out, name)
    return spark.read.schema(schema).option("basePath", target).parquet(*[os.path.join(target, f"batch_id={b}") for b in batches])


def committed(spark: SparkSession, out: str, name: str) -> DataFrame:
    """Rows of one output with their ``batch_id``, of all committed batches."""
    return stored(spark, out, name, [r["batch_id"] for r in commits(spark, out).select("batch_id").collect()])


def newest_decisions(decisions: DataFrame) -> DataFrame:
    """The decision that counts for every checkout: that of the latest batch to decide it."""
    newest = decisions.groupBy("checkout_id").agg(F.max_by(F.struct(*decisions.columns), "batch_id").alias("d"))
    return newest.select("d.*")


def open_work(new: DataFrame, products: DataFrame, out: str, last: int) -> tuple[DataFrame, DataFrame]:
    """The lines to decide after batch ``last``, and the stock that they meet.

    These are the ``new`` lines and those of every stored checkout from the
    lowest new id on, whose units go back into stock.  Batches that decided
    only lower ids are not read.
    """
    if last < 0:
        return new, products
    spark = new.sparkSession
    stock = stored(spark, out, "products", [last]).drop("batch_id")
    lowest = new.agg(F.min("checkout_id")).first()[0]
    reached = [r["batch_id"] for r in commits(spark, out).where(F.col("highest") >= F.lit(lowest)).select("batch_id").collect()]
    if not reached:
        return new, stock
    from_here = F.col("checkout_id") >= F.lit(lowest)
    again = stored(spark, out, "lines", reached).where(from_here).drop("batch_id")
    returned = ops.accepted_lines(again, newest_decisions(stored(spark, out, "decisions", reached).where(from_here)))
    return new.unionByName(again), ops.decrement_stock(stock, returned.withColumn("quantity", -F.col("quantity")))


def process_batch(lines: DataFrame, batch_id: int, products: DataFrame, out: str,
                  order_id_base: int, item_id_base: int) -> None:
    """Decide one micro-batch of checkout lines and commit its outputs together."""
    spark = lines.sparkSession
    last = last_commit(spark, out)
    if batch_id <= last:
        return

    def write(df: DataFrame, name: str) -> DataFrame:
        folder = os.path.join(out, name, f"batch_id={batch_id}")
        df.select(*OUTPUTS[name].names).write.mode("overwrite").parquet(folder)
        return spark.read.schema(OUTPUTS[name]).parquet(folder)

    due, stock = open_work(write(lines, "lines"), products, out, last)
    decisions = write(ops.admit_checkouts(due, stock).withColumn(
        "order_id", F.when(F.col("accepted"), F.lit(order_id_base) + F.col("checkout_id"))), "decisions")
    _, headers, items = ops.create_orders(due, decisions, order_id_base, item_id_base)
    write(headers, "orders")
    write(items, "order_items")
    write(ops.decrement_stock(stock, ops.accepted_lines(due, decisions)), "products")
    (decisions.agg(F.lit(batch_id).cast("long").alias("batch_id"), F.min("checkout_id").alias("lowest"), F.max("checkout_id").alias("highest"))
     .write.mode("append").parquet(os.path.join(out, "commits")))


def run_checkout_stream(spark: SparkSession, lines_path: str, products: DataFrame, out: str,
                        order_id_base: int, item_id_base: int,
                        max_files_per_trigger: int | None = None):
    """Start the checkout job over a folder of checkout-line files; returns the query."""
    lines = read_log(spark, lines_path, schemas.CHECKOUT_LINES, max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        process_batch(batch, batch_id, products, out, order_id_base, item_id_base)

    return (lines.writeStream.foreachBatch(handle)
            .option("checkpointLocation", os.path.join(out, "checkpoint"))
            .trigger(availableNow=True).start())


def committed_decisions(spark: SparkSession, out: str) -> DataFrame:
    """The decision of every checkout committed so far."""
    return newest_decisions(committed(spark, out, "decisions")).drop("batch_id", "order_id")


def committed_orders(spark: SparkSession, out: str, name: str = "orders") -> DataFrame:
    """The ``orders`` or ``order_items`` of checkouts whose newest decision accepts them."""
    valid = newest_decisions(committed(spark, out, "decisions")).where(F.col("accepted")).select("order_id", "batch_id")
    return (committed(spark, out, name).join(valid, ["order_id", "batch_id"], "left_semi")
            .select(*OUTPUTS[name].names))
