"""Saved-cart reads and cart-command jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_spark.operators import carts as ops
from retail_spark.session import job_folder
from retail_spark.sources.sinks import materialize, write_result, write_table
from retail_spark.sources.tables import ShopTables


def load_saved_carts(spark: SparkSession, base: str) -> DataFrame:
    """Every saved cart line with current catalog name, price and image."""
    t = ShopTables(spark, base)
    return ops.load_carts(t.cart_items, t.products)


def cart_totals(spark: SparkSession, base: str) -> DataFrame:
    """Every user's saved-cart amount at current prices."""
    t = ShopTables(spark, base)
    return ops.cart_totals(t.shop_users, t.cart_items, t.products)


def cart_counts(spark: SparkSession, base: str) -> DataFrame:
    """Cart badge figures for every user."""
    t = ShopTables(spark, base)
    return ops.cart_counts(t.shop_users, t.cart_items)


def selected_totals(spark: SparkSession, base: str) -> DataFrame:
    """Amount of ticked lines per checkout request."""
    t = ShopTables(spark, base)
    return ops.selected_totals(t.checkout_selections, t.cart_items, t.products)


def stock_shortfalls(spark: SparkSession, base: str) -> DataFrame:
    """Checkout lines asking for more than the catalog holds."""
    t = ShopTables(spark, base)
    return ops.stock_shortfalls(t.checkout_lines, t.products)


def validate_carts(spark: SparkSession, base: str) -> DataFrame:
    """One stock verdict per submitted checkout."""
    t = ShopTables(spark, base)
    return ops.validate_carts(t.checkout_lines, t.products)


def add_to_carts(spark: SparkSession, base: str) -> DataFrame:
    """Apply add commands in order to the saved carts; one verdict per add."""
    t = ShopTables(spark, base)
    return ops.add_to_carts(ops.saved_lines(t.cart_items), t.cart_events, t.products)


def increase_cart_lines(spark: SparkSession, base: str) -> DataFrame:
    """Apply plus-one commands to the saved carts."""
    t = ShopTables(spark, base)
    return ops.increase_cart_lines(ops.saved_lines(t.cart_items), t.cart_events, t.products)


def decrease_cart_lines(spark: SparkSession, base: str) -> DataFrame:
    """Apply minus-one commands to the saved carts."""
    t = ShopTables(spark, base)
    return ops.decrease_cart_lines(ops.saved_lines(t.cart_items), t.cart_events)


def remove_cart_lines(spark: SparkSession, base: str) -> DataFrame:
    """Delete the lines named by remove commands."""
    t = ShopTables(spark, base)
    keys = t.cart_events.where(F.col("action") == "remove")
    return ops.remove_cart_lines(ops.saved_lines(t.cart_items), keys).select("user_id", "product_id", "quantity")


def clear_carts(spark: SparkSession, base: str) -> DataFrame:
    """Empty the carts of users who sent a clear command."""
    t = ShopTables(spark, base)
    users = t.cart_events.where(F.col("action") == "clear").select("user_id").distinct()
    return ops.clear_carts(ops.saved_lines(t.cart_items), users).select("user_id", "product_id", "quantity")


def cart_event_dedup(spark: SparkSession, base: str) -> DataFrame:
    """The command log with resent copies removed and counted."""
    return ops.dedupe_events(ShopTables(spark, base).cart_events)


def cart_command_replay(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Replay the whole command log; write final carts and rejected adds."""
    t = ShopTables(spark, base)
    out = out or job_folder(spark, "cart_command_replay")
    folded = write_result(ops.replay_carts(t.cart_events, t.products), os.path.join(out, "folded"))
    verdicts = folded.where(F.col("kind") == "verdict")
    write_result(verdicts.where(~F.col("accepted")).select("seq", "user_id", "product_id", "reason"),
                 os.path.join(out, "rejected_adds"))
    lines = folded.where(F.col("kind") == "line").select(
        "user_id", "product_id", "quantity", "price", "product_name", "added_seq")
    saved = lines.select(F.col("added_seq").alias("id"), "user_id", "product_id", "quantity")
    write_table(saved, "cart_items", os.path.join(out, "cart_items"))
    return lines


def saved_cart_sync(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write absolute quantities from the cart log into the saved carts."""
    t = ShopTables(spark, base)
    out = out or job_folder(spark, "saved_cart_sync")
    changes = materialize(ops.cart_quantity_changes(t.cart_events), os.path.join(out, "changes"))
    next_items, rejected = ops.upsert_cart_items(t.cart_items, t.cart_events, t.shop_users, t.products,
                                                 changes=changes)
    write_result(rejected, os.path.join(out, "rejected"))
    written = write_table(next_items, "cart_items", os.path.join(out, "cart_items"))
    return written.select("id", "user_id", "product_id", "quantity")
