"""Streaming jobs run to completion over the logs present at start.

Each job reads its log as a stream, processes every file available when it
starts (``availableNow``) and returns the resulting state.  Running it
again with the same ``out`` folder resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retail_spark.operators.common import max_value
from retail_spark.session import job_folder
from retail_spark.sources.tables import ShopTables, table_path
from retail_spark.streaming import carts, checkout, order_status


def cart_stream(spark: SparkSession, base: str, out: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Live carts from the cart command log; returns current lines with cart totals."""
    t = ShopTables(spark, base)
    out = out or job_folder(spark, "cart_stream")
    query = carts.run_cart_stream(spark, table_path(base, "cart_events"), t.products, out,
                                  max_files_per_trigger)
    query.awaitTermination()
    lines, _late = carts.current_carts(spark, out)
    return lines


def checkout_stream(spark: SparkSession, base: str, out: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Checkouts from the checkout-line log decided batch by batch, exactly once."""
    t = ShopTables(spark, base)
    out = out or job_folder(spark, "checkout_stream")
    query = checkout.run_checkout_stream(
        spark, table_path(base, "checkout_lines"), t.products, out,
        max_value(t.shop_orders, "order_id"), max_value(t.order_items, "item_id"), max_files_per_trigger)
    query.awaitTermination()
    return checkout.committed_decisions(spark, out).select(
        "checkout_id", "user_id", "accepted", "reason", "total_amount")


def stream_order_status(spark: SparkSession, base: str, out: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Order statuses from the status-form log; returns the next orders table."""
    t = ShopTables(spark, base)
    out = out or job_folder(spark, "stream_order_status")
    for query in order_status.run_status_stream(spark, table_path(base, "status_changes"), out,
                                                max_files_per_trigger):
        query.awaitTermination()
    return order_status.current_orders(spark, t.shop_orders, out)
