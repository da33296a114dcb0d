"""Catalog: listing, search, availability, lookups and admin upkeep.

Admin forms arrive as raw text and are typed the way the shop's forms parse
them (see :mod:`retail_spark.functions.parsing`).  Catalog changes never run
as a loop over forms: each product's outcome follows from joins and
per-product aggregates over the whole form log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_spark import schemas
from retail_spark.functions.parsing import leading_int, leading_price
from retail_spark.functions.text import contains_term, empty_to_null
from retail_spark.operators.common import max_value

PRODUCT_COLUMNS = ["id", "product_name", "quantity", "price", "image"]
MAX_SELECTABLE = 10


def list_products(products: DataFrame) -> DataFrame:
    """The catalog's five shop columns, sold-out rows included."""
    return products.select(*PRODUCT_COLUMNS)


def search_products(products: DataFrame, term: str | None) -> DataFrame:
    """Products whose name contains the trimmed term; a blank term matches all."""
    term = (term or "").strip()
    rows = products.select(*PRODUCT_COLUMNS)
    if not term:
        return rows
    return rows.where(contains_term(F.col("product_name"), term))


def product_availability(products: DataFrame) -> DataFrame:
    """``in_stock`` (stock above 0) and ``max_selectable`` (stock within 0..10)."""
    stock = F.coalesce(F.col("quantity"), F.lit(0))
    return products.select(
        "id", "product_name", "quantity", (stock > 0).alias("in_stock"),
        F.least(F.lit(MAX_SELECTABLE), F.greatest(F.lit(0), stock)).cast("int").alias("max_selectable"))


def lookup_products(keys: DataFrame, products: DataFrame) -> DataFrame:
    """One row per ``product_id`` key with ``found`` and the catalog fields."""
    catalog = products.select(F.col("id").alias("product_id"), "product_name", "quantity", "price",
                              "image", F.lit(True).alias("_hit"))
    return (keys.select("product_id").join(catalog, "product_id", "left")
            .select("product_id", F.coalesce(F.col("_hit"), F.lit(False)).alias("found"),
                    "product_name", "quantity", "price", "image"))


def normalize_product_forms(changes: DataFrame) -> DataFrame:
    """Type raw admin product forms into catalog fields.

    ``quantity`` is the leading integer (else 0), ``price`` the leading
    decimal rounded to cents (else 0.00).  ``image`` is the upload if
    non-empty; an update falls back to the current image if non-empty.
    """
    upload = empty_to_null(F.col("image"))
    image = F.when(F.col("action") == "update",
                   F.coalesce(upload, empty_to_null(F.col("current_image")))).otherwise(upload)
    return changes.select(
        "seq", "action", "id", F.col("name").alias("product_name"),
        leading_int(F.col("quantity")).alias("quantity"),
        leading_price(F.col("price")).alias("price"), image.alias("image"))


def new_product_id_base(products: DataFrame, changes: DataFrame) -> int:
    """Ids of added products are ``base + seq``: above every catalog id and
    every id named by a form, so an add can never collide with an update."""
    return max(max_value(products, "id"), max_value(changes, "id"))


def ingest_products(products: DataFrame, changes: DataFrame, id_base: int | None = None) -> DataFrame:
    """Typed catalog rows for every ``add`` form: ``seq, id, product_name, quantity, price, image``.

    No duplicate-name check; the name is kept exactly as given.
    """
    adds = changes.where(F.col("action") == "add")
    base = new_product_id_base(products, changes) if id_base is None else id_base
    typed = normalize_product_forms(adds)
    return typed.select("seq", (F.lit(base) + F.col("seq")).alias("id"), "product_name",
                        "quantity", "price", empty_to_null(F.col("image")).alias("image"))


def update_products(products: DataFrame, changes: DataFrame) -> DataFrame:
    """Replace all four fields of each edited product by its latest update.

    Updates for ids absent from the catalog do nothing.
    """
    updates = normalize_product_forms(
        changes.where((F.col("action") == "update") & F.col("id").isNotNull()))
    latest = updates.groupBy("id").agg(F.max_by(F.struct("product_name", "quantity", "price", "image"),
                                                 F.col("seq")).alias("u"))
    joined = products.select(*PRODUCT_COLUMNS).join(latest, "id", "left")
    hit = F.col("u").isNotNull()
    return joined.select(
        "id", *[F.when(hit, F.col(f"u.{c}")).otherwise(F.col(c)).alias(c)
                for c in ["product_name", "quantity", "price", "image"]])


def delete_products(products: DataFrame, order_items: DataFrame, cart_items: DataFrame,
                    changes: DataFrame) -> dict[str, DataFrame]:
    """Apply delete forms: products ever ordered are refused (reason ``ordered``).

    Returns ``products`` (the next catalog), ``cart_items`` (saved carts
    without rows of deleted products) and ``refused``.
    """
    deletes = changes.where((F.col("action") == "delete") & F.col("id").isNotNull()).select("seq", "id")
    ordered = order_items.select(F.col("product_id").alias("id")).distinct()
    refused = (deletes.join(ordered, "id", "left_semi")
               .select("seq", "id", F.lit("ordered").alias("reason")))
    removed = (deletes.join(ordered, "id", "left_anti")
               .join(products.select("id"), "id", "left_semi").select("id").distinct())
    next_products = products.select(*PRODUCT_COLUMNS).join(removed, "id", "left_anti")
    next_carts = cart_items.join(removed.select(F.col("id").alias("product_id")), "product_id", "left_anti")
    return {"products": next_products, "cart_items": next_carts.select(*cart_items.columns),
            "refused": refused}


def maintain_catalog(products: DataFrame, order_items: DataFrame, cart_items: DataFrame,
                     changes: DataFrame, id_base: int | None = None) -> dict[str, DataFrame]:
    """Apply add, update and delete forms in ``seq`` order.

    The outcome per product needs no loop: a product leaves at its first
    delete if it was never ordered; the update that counts is the latest one
    before that delete.  Adds get new ids and are never touched by later
    forms (form ids cannot reach new ids).

    Returns ``products``, ``cart_items``, ``refused`` (deletes of products
    that were ever ordered, as the delete job refuses them) and ``ignored``
    (other updates and deletes of null, unknown or already deleted ids).
    """
    base = new_product_id_base(products, changes) if id_base is None else id_base
    catalog = products.select(*PRODUCT_COLUMNS)
    known = catalog.select("id", F.lit(True).alias("_known"))
    ordered = order_items.select(F.col("product_id").alias("id"), F.lit(True).alias("_ordered")).distinct()
    edits = (changes.where(F.col("action").isin("update", "delete"))
             .join(known, "id", "left").join(ordered, "id", "left")
             .withColumn("_known", F.coalesce(F.col("_known"), F.lit(False)))
             .withColumn("_ordered", F.coalesce(F.col("_ordered"), F.lit(False))))
    removal = (edits.where((F.col("action") == "delete") & F.col("_known") & ~F.col("_ordered"))
               .groupBy("id").agg(F.min("seq").alias("_deleted_at")))
    edits = edits.join(removal, "id", "left")
    live = F.col("_deleted_at").isNull() | (F.col("seq") < F.col("_deleted_at"))
    after_delete = F.col("_known") & ~live
    is_refused = (F.col("action") == "delete") & F.col("_known") & F.col("_ordered")
    refused = edits.where(is_refused).select("seq", "id", F.lit("ordered").alias("reason"))
    ignored = edits.where(~is_refused & (~F.col("_known") | (after_delete & ~(
        (F.col("action") == "delete") & (F.col("seq") == F.col("_deleted_at"))))))
    ignored = ignored.select("seq", "id", "action", F.when(F.col("id").isNull(), F.lit("missing_id"))
                             .when(~F.col("_known"), F.lit("unknown_id"))
                             .otherwise(F.lit("deleted_id")).alias("reason"))
    good_updates = edits.where((F.col("action") == "update") & F.col("_known") & live)
    updated = update_products(catalog, good_updates.select(*changes.columns))
    kept = updated.join(removal.select("id"), "id", "left_anti")
    added = ingest_products(catalog, changes, id_base=base).select(*PRODUCT_COLUMNS)
    next_products = kept.unionByName(added)
    next_carts = cart_items.join(removal.select(F.col("id").alias("product_id")), "product_id", "left_anti")
    return {"products": next_products, "cart_items": next_carts.select(*cart_items.columns),
            "refused": refused, "ignored": ignored}


def catalog_documents(products: DataFrame) -> DataFrame:
    """Catalog rows in the shape exported as JSON (decimals keep 2 places)."""
    return products.select("id", "product_name", "quantity", F.col("price").cast(schemas.MONEY), "image")
