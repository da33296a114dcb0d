"""Checkout jobs: admission, stock, orders and cart purge."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from retail_spark.operators import checkout as ops
from retail_spark.operators.carts import select_checkout_lines as choose_lines
from retail_spark.operators.common import max_value
from retail_spark.operators.shop_log import replay_shop_log
from retail_spark.session import job_folder
from retail_spark.sources.appends import add_rows, finish_append
from retail_spark.sources.sinks import write_result, write_table
from retail_spark.sources.tables import ShopTables


def _decisions(t: ShopTables) -> DataFrame:
    return ops.admit_checkouts(t.checkout_lines, t.products)


def admit_checkouts(spark: SparkSession, base: str) -> DataFrame:
    """Accept or reject each whole checkout in arrival order."""
    t = ShopTables(spark, base)
    return _decisions(t).select("checkout_id", "user_id", "accepted", "reason", "total_amount")


def decrement_stock(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write the next catalog after the accepted checkouts."""
    t = ShopTables(spark, base)
    out = out or job_folder(spark, "decrement_stock")
    sold = ops.accepted_lines(t.checkout_lines, _decisions(t))
    return write_table(ops.decrement_stock(t.products, sold), "products", os.path.join(out, "products"))


def create_orders(spark: SparkSession, base: str, out: str | None = None,
                  append_in_place: bool = False) -> DataFrame:
    """One completed order per accepted checkout; append headers and items.

    With ``append_in_place`` the new rows are appended to the orders and
    order-items tables under ``base`` together; otherwise next versions go to
    ``out``.  A run after one that was interrupted while appending finishes that
    one and returns its rows.
    """
    if append_in_place and (left := finish_append(spark, base, "create_orders")):
        return spark.read.parquet(os.path.join(left, "order_rows"))
    t = ShopTables(spark, base)
    out = out or job_folder(spark, "create_orders")
    rows, headers, items = ops.create_orders(
        t.checkout_lines, _decisions(t), max_value(t.shop_orders, "order_id"),
        max_value(t.order_items, "item_id"))
    rows = write_result(rows, os.path.join(out, "order_rows"))
    add_rows(spark, base, "create_orders", out, {"order_items": items, "shop_orders": headers}, append_in_place)
    return rows


def select_checkout_lines(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Lines each checkout request buys; list requests with an empty cart."""
    t = ShopTables(spark, base)
    out = out or job_folder(spark, "select_checkout_lines")
    chosen, empty = choose_lines(t.checkout_selections, t.cart_items, t.products)
    write_result(empty, os.path.join(out, "rejected"))
    return chosen


def purge_purchased_lines(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write the next saved carts without lines bought by accepted checkouts."""
    t = ShopTables(spark, base)
    out = out or job_folder(spark, "purge_purchased_lines")
    sold = ops.accepted_lines(t.checkout_lines, _decisions(t))
    return write_table(ops.purge_purchased(t.cart_items, sold), "cart_items", os.path.join(out, "cart_items"))


def checkout_batch(spark: SparkSession, base: str, out: str | None = None,
                   append_in_place: bool = False) -> DataFrame:
    """Run every checkout request against saved carts and stock, all-or-nothing.

    With ``append_in_place`` new orders and items are appended to the tables
    under ``base`` together; catalog and carts always get next versions under
    ``out``.  A run after one that was interrupted while appending finishes that
    one and returns its decisions.

    Writes the next catalog, orders, order items and saved carts, all derived
    from one written decision table.  Ids depend only on the input, so a
    rerun gives the same outputs.
    """
    answer = ("checkout_id", "user_id", "accepted", "reason", "total_amount", "order_id")
    if append_in_place and (left := finish_append(spark, base, "checkout_batch")):
        return spark.read.parquet(os.path.join(left, "decisions")).select(*answer)
    t = ShopTables(spark, base)
    out = out or job_folder(spark, "checkout_batch")
    result = ops.run_checkouts(t.checkout_selections, t.cart_items, t.products,
                               max_value(t.shop_orders, "order_id"), max_value(t.order_items, "item_id"))
    decisions = write_result(result["decisions"], os.path.join(out, "decisions"))
    write_table(result["products"], "products", os.path.join(out, "products"))
    write_table(result["cart_items"], "cart_items", os.path.join(out, "cart_items"))
    add_rows(spark, base, "checkout_batch", out, {"order_items": result["order_items"], "shop_orders": result["orders"]}, append_in_place)
    return decisions.select(*answer)


def shop_log_replay(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Replay catalog forms and checkouts in one timeline and decide every checkout.

    Writes the catalog and saved carts after the last event, and the forms
    that were refused or had no product to change.
    """
    t = ShopTables(spark, base)
    out = out or job_folder(spark, "shop_log_replay")
    result = replay_shop_log(t.product_changes, t.checkout_lines, t.products, t.order_items, t.cart_items)
    write_table(result["products"], "products", os.path.join(out, "products"))
    write_table(result["cart_items"], "cart_items", os.path.join(out, "cart_items"))
    write_result(result["refused"], os.path.join(out, "refused"))
    write_result(result["ignored"], os.path.join(out, "ignored"))
    return result["decisions"].select("checkout_id", "accepted", "reason", "total_amount")
