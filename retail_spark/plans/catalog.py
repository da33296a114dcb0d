"""Catalog listing, search, lookups and admin upkeep jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from retail_spark.operators import catalog as ops
from retail_spark.session import job_folder
from retail_spark.sources.appends import add_rows, finish_append
from retail_spark.sources.sinks import export_json, materialize, write_result, write_table
from retail_spark.sources.tables import ShopTables


def _ordered_products(t: ShopTables, out: str) -> DataFrame:
    """Distinct ids of ever-ordered products, written once: every output of a
    catalog job needs them, and recomputing them would rescan all order lines."""
    return materialize(t.order_items.select("product_id").distinct(), os.path.join(out, "ordered_products"))


def list_products(spark: SparkSession, base: str) -> DataFrame:
    """The whole catalog, sold-out products included."""
    return ops.list_products(ShopTables(spark, base).products)


def search_products(spark: SparkSession, base: str, term: str = "  oat ") -> DataFrame:
    """Catalog search on the product name; the term is trimmed."""
    return ops.search_products(ShopTables(spark, base).products, term)


def product_availability(spark: SparkSession, base: str) -> DataFrame:
    """Whether each product can be bought and how many units a shopper may pick."""
    return ops.product_availability(ShopTables(spark, base).products)


def lookup_products(spark: SparkSession, base: str) -> DataFrame:
    """Look up every product id named by a checkout line."""
    t = ShopTables(spark, base)
    keys = t.checkout_lines.select("product_id").distinct()
    return ops.lookup_products(keys, t.products)


def normalize_product_feed(spark: SparkSession, base: str) -> DataFrame:
    """Type every raw admin product form into catalog fields, one row per form."""
    forms = ShopTables(spark, base).product_changes
    return ops.normalize_product_forms(forms).select(
        "seq", "action", "id", "product_name", "quantity", "price", "image")


def update_products(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Apply edit-product forms and write the next catalog."""
    t = ShopTables(spark, base)
    out = out or job_folder(spark, "update_products")
    return write_table(ops.update_products(t.products, t.product_changes), "products",
                       os.path.join(out, "products"))


def delete_products(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Apply delete forms; write next catalog, next saved carts and refused requests."""
    t = ShopTables(spark, base)
    out = out or job_folder(spark, "delete_products")
    result = ops.delete_products(t.products, _ordered_products(t, out), t.cart_items, t.product_changes)
    write_result(result["refused"], os.path.join(out, "refused"))
    write_table(result["cart_items"], "cart_items", os.path.join(out, "cart_items"))
    return write_table(result["products"], "products", os.path.join(out, "products"))


def export_catalog_json(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Publish the catalog as JSON documents with null fields kept."""
    t = ShopTables(spark, base)
    out = out or job_folder(spark, "export_catalog_json")
    export_json(ops.catalog_documents(t.products), os.path.join(out, "catalog"))
    return ops.list_products(t.products)


def catalog_ingest(spark: SparkSession, base: str, out: str | None = None,
                   append_in_place: bool = False) -> DataFrame:
    """Type add-product forms, give them new ids and append them to the catalog.

    With ``append_in_place`` the rows are appended to the catalog under
    ``base``; otherwise the next catalog version is written to ``out``.  A run after one
    that was interrupted while appending finishes that one and returns its rows.
    """
    if append_in_place and (left := finish_append(spark, base, "catalog_ingest")):
        return spark.read.parquet(os.path.join(left, "added"))
    t = ShopTables(spark, base)
    out = out or job_folder(spark, "catalog_ingest")
    added = write_result(ops.ingest_products(t.products, t.product_changes), os.path.join(out, "added"))
    add_rows(spark, base, "catalog_ingest", out, {"products": added.select(*ops.PRODUCT_COLUMNS)}, append_in_place)
    return added


def catalog_maintenance(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Apply add, update and delete forms in order; write next catalog and carts."""
    t = ShopTables(spark, base)
    out = out or job_folder(spark, "catalog_maintenance")
    result = ops.maintain_catalog(t.products, _ordered_products(t, out), t.cart_items, t.product_changes)
    write_result(result["refused"], os.path.join(out, "refused"))
    write_result(result["ignored"], os.path.join(out, "ignored"))
    write_table(result["cart_items"], "cart_items", os.path.join(out, "cart_items"))
    return write_table(result["products"], "products", os.path.join(out, "products"))
