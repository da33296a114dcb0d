"""Live carts: every user's cart kept current as cart commands stream in.

Commands count in file order.  A command whose ``seq`` is at or below the
highest of its user before it is late: it is counted and not applied, which
also drops resent copies.  Each micro-batch starts from the carts that the batch before
wrote and is worked out line by line, in blocks of the log, so a user
who sends most of the commands is spread over many tasks.  A batch writes all carts and users anew
under its batch id: a batch that is run again after a failure overwrites its own
output and starts from the same carts.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retail_spark import schemas
from retail_spark.operators.carts import LINE_KEY, SEQ_BLOCK, clear_epochs, fold_log, fold_rows
from retail_spark.operators.common import running_by_blocks
from retail_spark.session import job_folder
from retail_spark.sources.sinks import materialize
from retail_spark.streaming import read_log

#: Cart lines; price and name are the catalog's when the line was added.
LINES = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("price", schemas.MONEY),
    T.StructField("product_name", T.StringType()),
    T.StructField("added_seq", T.LongType()),
])
#: Every user who sent a command: the highest ``seq`` so far and the number of late commands.
USERS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("last_seq", T.LongType()),
    T.StructField("late", T.LongType()),
])
OUTPUTS = {"lines": LINES, "users": USERS}


def in_file_order(events: DataFrame) -> DataFrame:
    """Add ``place``: how many commands of ``events`` stand before a command, older files first, then by path."""
    files = events.groupBy("file_time", "file_path").agg((F.max("row_index") + 1).alias("_rows"))
    earlier = Window.orderBy("file_time", "file_path").rowsBetween(Window.unboundedPreceding, -1)  # over one row a file
    files = files.select("file_path", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    return events.join(F.broadcast(files), "file_path").withColumn("place", F.col("_before") + F.col("row_index")).drop("_before")


def fold_batch(events: DataFrame, products: DataFrame, lines: DataFrame, users: DataFrame, work: str) -> tuple[DataFrame, DataFrame]:
    """The lines and users after the commands of one batch; ``work`` takes what is read more than once."""
    before = running_by_blocks(in_file_order(events), "user_id", "place", {"_highest": ("max", F.col("seq"))}, SEQ_BLOCK,
                               known=users.select("user_id", "last_seq"))
    late = F.col("seq") <= F.coalesce(F.greatest("_highest", "last_seq"), F.lit(-1))
    marked = materialize(before.select(*LINE_KEY, "seq", "action", "quantity", late.alias("late")), os.path.join(work, "commands"))
    counts = marked.groupBy("user_id").agg(F.max("seq").alias("last_seq"), F.count_if("late").alias("late"))
    users = users.unionByName(counts).groupBy("user_id").agg(F.max("last_seq").alias("last_seq"), F.sum("late").alias("late"))

    due = marked.where(~F.col("late")).drop("late")
    log = materialize(fold_rows(clear_epochs(due), products), os.path.join(work, "log"))
    folded = fold_log(log, lines).where("kind = 'line'").select(*LINE_KEY, "quantity", "added_seq")
    old = lines.select(*LINE_KEY, "added_seq", F.struct("price", "product_name").alias("_old"))
    new = products.select(F.col("id").alias("product_id"), F.struct("price", "product_name").alias("_new"))
    shown = F.coalesce("_old", "_new")
    changed = (folded.join(old, [*LINE_KEY, "added_seq"], "left").join(new, "product_id", "left")
               .select(*LINE_KEY, "quantity", shown["price"].alias("price"), shown["product_name"].alias("product_name"), "added_seq"))
    untouched = (lines.join(log.select(*LINE_KEY).distinct(), LINE_KEY, "left_anti")
                 .join(due.where("action = 'clear'").select("user_id").distinct(), "user_id", "left_anti"))
    return untouched.unionByName(changed), users


def stored(spark: SparkSession, out: str, name: str, batch_id: int) -> DataFrame:
    """All ``lines`` or ``users`` as they were after a batch; none before the first."""
    if batch_id < 0:
        nothing = spark.range(0).where(F.lit(False))  # known to be empty when planned, so joins with it are left out
        return nothing.select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in OUTPUTS[name]])
    return spark.read.schema(OUTPUTS[name]).parquet(os.path.join(out, "carts", f"batch_id={batch_id}", name))


def process_batch(events: DataFrame, batch_id: int, products: DataFrame, out: str) -> None:
    """Apply one micro-batch to the carts that the batch before left."""
    spark = events.sparkSession
    work = job_folder(spark, "cart-stream")
    events = materialize(events, os.path.join(work, "events"))
    state = fold_batch(events, products, *(stored(spark, out, name, batch_id - 1) for name in OUTPUTS), work)
    for name, rows in zip(OUTPUTS, state):
        rows.select(*OUTPUTS[name].names).write.mode("overwrite").parquet(os.path.join(out, "carts", f"batch_id={batch_id}", name))
    spark.createDataFrame([(batch_id,)], "batch_id long").write.mode("append").parquet(os.path.join(out, "batches"))


def run_cart_stream(spark: SparkSession, events_path: str, products: DataFrame, out: str,
                    max_files_per_trigger: int | None = None):
    """Start the live-cart job; all carts after a batch land in ``out/carts/batch_id=<n>``.

    Returns the running query.  It stops by itself once the files present at
    start are processed (``availableNow``); run it again with the same
    ``out`` to pick up new files.
    """
    events = read_log(spark, events_path, schemas.CART_EVENTS, max_files_per_trigger).select(
        *LINE_KEY, "seq", "action", "quantity", F.unix_micros("_metadata.file_modification_time").alias("file_time"),
        F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.row_index").alias("row_index"))
    return (events.writeStream
            .foreachBatch(lambda batch, batch_id: process_batch(batch, batch_id, products, out))
            .option("checkpointLocation", os.path.join(out, "checkpoint"))
            .trigger(availableNow=True)
            .start())


def current_carts(spark: SparkSession, out: str) -> tuple[DataFrame, DataFrame]:
    """Current carts and per-user late counts after the latest finished batch.

    Returns ``(lines, late)``: one row per cart line with ``cart_total`` of
    its user, and ``user_id, late`` per user.
    """
    try:
        last = spark.read.schema("batch_id long").parquet(os.path.join(out, "batches")).agg(F.max("batch_id")).first()[0]
    except AnalysisException as err:  # no batch yet
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        last = -1
    total = F.sum(F.col("price") * F.col("quantity")).over(Window.partitionBy("user_id"))
    lines = stored(spark, out, "lines", last).select(
        "user_id", "product_id", "quantity", "price", "product_name", total.cast(schemas.AMOUNT).alias("cart_total"))
    return lines, stored(spark, out, "users", last).select("user_id", "late")
