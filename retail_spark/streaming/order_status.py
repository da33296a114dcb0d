"""Order statuses kept current as admin status and cancel forms stream in.

Forms are validated without state.  Accepted changes feed a streaming
aggregation keyed by order that keeps the change with the highest ``seq``
in Spark's fault-tolerant state store, so a change arriving after a later
one for the same order never overwrites it.  Each batch's updated orders
are written under the batch id; the current status of an order is its row
from the latest batch.  Rejected forms go to a file sink, which commits
exactly once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retail_spark import schemas
from retail_spark.operators.orders import apply_status_changes, status_change_verdicts
from retail_spark.streaming import read_log


def run_status_stream(spark: SparkSession, changes_path: str, out: str,
                      max_files_per_trigger: int | None = None):
    """Start the two queries (latest status, rejected forms); returns them."""
    changes = read_log(spark, changes_path, schemas.STATUS_CHANGES, max_files_per_trigger)
    verdicts = status_change_verdicts(changes)
    latest = (verdicts.where(F.col("reason").isNull())
              .groupBy("order_id")
              .agg(F.max(F.struct("seq", "new_status")).alias("w"))
              .select("order_id", F.col("w.new_status").alias("new_status"), F.col("w.seq").alias("last_seq")))
    target = os.path.join(out, "latest")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").parquet(os.path.join(target, f"batch_id={batch_id}")))

    status_query = (latest.writeStream.outputMode("update").foreachBatch(write_batch)
                    .option("checkpointLocation", os.path.join(out, "checkpoint-latest"))
                    .trigger(availableNow=True).start())
    reject_query = (verdicts.where(F.col("reason").isNotNull()).select("seq", "order_id", "reason")
                    .writeStream.format("parquet")
                    .option("checkpointLocation", os.path.join(out, "checkpoint-rejected"))
                    .trigger(availableNow=True).start(os.path.join(out, "rejected")))
    return status_query, reject_query


def current_orders(spark: SparkSession, orders: DataFrame, out: str) -> DataFrame:
    """The orders table with every streamed change applied."""
    updates = spark.read.schema("order_id bigint, new_status string, last_seq bigint, batch_id bigint") \
        .parquet(os.path.join(out, "latest"))
    newest = updates.withColumn("_top", F.max("batch_id").over(Window.partitionBy("order_id")))
    latest = newest.where(F.col("batch_id") == F.col("_top")).select("order_id", "new_status")
    return apply_status_changes(orders, latest)
