"""Order reads: filters, flat lines, nested documents, reports and invoices.

Items are nested by aggregating ``order_items`` on ``order_id`` before they
meet the order headers, so the join that follows reuses that partitioning
and a filtered report only aggregates the items of the orders it keeps.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retail_spark import schemas
from retail_spark.functions.formatting import (iso_utc_millis, locale_datetime, money_text,
                                               product_label)
from retail_spark.functions.text import contains_term, empty_to_null, equals_ignore_case

ORDER_COLUMNS = ["order_id", "user_id", "order_date", "total_amount", "status"]
ITEMS_TYPE = T.ArrayType(schemas.ORDER_ITEM_STRUCT, True)


def _empty_items() -> Column:
    return F.array().cast(ITEMS_TYPE)


# --------------------------------------------------------------------------- filters

def filter_orders_by_status(orders: DataFrame, status: str | None) -> DataFrame:
    """Orders whose status equals ``status`` ignoring letter case.

    White space is significant and a null status never matches.  An empty
    or missing parameter keeps every order.
    """
    if not status:
        return orders
    return orders.where(equals_ignore_case(F.col("status"), status))


def _bound(value: str, end: bool) -> tuple[Column, bool]:
    """Literal for a date bound and whether the comparison is strict.

    A bound of exactly 10 characters is a bare date: a start means that day
    at 00:00:00, an end means everything before the next day.
    """
    if len(value) == 10:
        day = dt.date.fromisoformat(value)
        if end:
            day = day + dt.timedelta(days=1)
        return F.lit(f"{day.isoformat()} 00:00:00").cast("timestamp_ntz"), end
    return F.lit(value).cast("timestamp_ntz"), False


def filter_orders_by_date(orders: DataFrame, start: str | None, end: str | None) -> DataFrame:
    """Orders placed from ``start`` through ``end``, both inclusive.

    The column is compared to literals, never cast, so the bounds reach the
    Parquet scan as pushed filters.
    """
    out = orders
    if start:
        lit, _ = _bound(start, end=False)
        out = out.where(F.col("order_date") >= lit)
    if end:
        lit, strict = _bound(end, end=True)
        out = out.where(F.col("order_date") < lit if strict else F.col("order_date") <= lit)
    return out


def customers_matching(users: DataFrame, term: str) -> DataFrame:
    """Accounts whose username or email contains ``term`` (not trimmed)."""
    return users.where(contains_term(F.col("username"), term) | contains_term(F.col("email"), term))


def filter_orders_by_customer(orders: DataFrame, users: DataFrame, term: str | None) -> DataFrame:
    """Orders with their customer's ``username`` and ``email`` attached.

    With a term, only orders whose customer matches are kept (guest and
    dangling orders drop out); without one every order is kept.
    """
    profile = users.select(F.col("id").alias("_uid"), "username", "email")
    if term:
        matched = customers_matching(profile, term)
        joined = orders.join(matched, orders["user_id"] == matched["_uid"], "inner")
    else:
        joined = orders.join(profile, orders["user_id"] == profile["_uid"], "left")
    return joined.select(*ORDER_COLUMNS, "username", "email")


# --------------------------------------------------------------------------- lines and nesting

def _named_items(order_items: DataFrame, products: DataFrame) -> DataFrame:
    names = products.select(F.col("id").alias("product_id"), "product_name")
    return order_items.join(names, "product_id", "left")


def order_lines(orders: DataFrame, order_items: DataFrame, products: DataFrame) -> DataFrame:
    """Flat lines at purchase-time price; an order without lines keeps one null line."""
    items = _named_items(order_items, products).select(
        "order_id", "item_id", "product_id", "product_name", "quantity",
        F.col("price_at_time_of_purchase").alias("price"))
    return (orders.select(*ORDER_COLUMNS)
            .join(items, "order_id", "left")
            .select(*ORDER_COLUMNS, "item_id", "product_id", "product_name", "quantity", "price"))


def nested_items(order_items: DataFrame, products: DataFrame,
                 orders: DataFrame | None = None) -> DataFrame:
    """One row per order id with ``items`` in ``item_id`` order.

    With ``orders`` given, only items of those orders are aggregated.
    """
    items = order_items
    if orders is not None:
        items = items.join(orders.select("order_id"), "order_id", "left_semi")
    named = _named_items(items, products)
    packed = F.array_sort(F.collect_list(F.struct(
        "item_id", "product_id", "product_name", "quantity",
        F.col("price_at_time_of_purchase").alias("price"))))
    return (named.groupBy("order_id").agg(packed.alias("_items"))
            .select("order_id", F.transform("_items", lambda x: F.struct(
                x["product_id"].alias("product_id"), x["product_name"].alias("product_name"),
                x["quantity"].alias("quantity"), x["price"].alias("price"))).alias("items")))


def attach_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Left-join nested items; orders without lines get an empty array."""
    return (orders.join(items, "order_id", "left")
            .withColumn("items", F.coalesce(F.col("items"), _empty_items())))


def nest_orders(orders: DataFrame, order_items: DataFrame, products: DataFrame) -> DataFrame:
    """Every order as one document with its ``items`` array.

    Items are aggregated before they meet their orders, so they shuffle once,
    by ``order_id``.
    """
    docs = attach_items(orders.select(*ORDER_COLUMNS), nested_items(order_items, products))
    return docs.select("order_id", "total_amount", "order_date",
                       empty_to_null(F.col("status")).alias("status"), "user_id", "items")


# --------------------------------------------------------------------------- reports

def order_report(orders: DataFrame, order_items: DataFrame, products: DataFrame, users: DataFrame,
                 status: str | None = None, start: str | None = None, end: str | None = None,
                 customer: str | None = None, sort: bool = True) -> DataFrame:
    """The admin order report: filtered orders, their customer and nested items, newest first.

    ``user_id`` and the customer fields come from the account, so a dangling
    id shows as null; with a customer term such orders are dropped.  The
    stored ``total_amount`` is reported, never recomputed.
    """
    kept = filter_orders_by_date(filter_orders_by_status(orders.select(*ORDER_COLUMNS), status), start, end)
    profile = users.select(F.col("id").alias("_uid"), "username", "email", "address")
    if customer:
        profile = customers_matching(profile, customer)
        kept = kept.join(profile, kept["user_id"] == profile["_uid"], "inner")
    else:
        kept = kept.join(profile, kept["user_id"] == profile["_uid"], "left")
    kept = kept.select("order_id", "total_amount", "order_date", "status",
                       F.col("_uid").alias("user_id"),
                       empty_to_null(F.col("username")).alias("customer_name"),
                       empty_to_null(F.col("email")).alias("customer_email"),
                       empty_to_null(F.col("address")).alias("shipping_address"))
    report = attach_items(kept, nested_items(order_items, products, orders=kept)).select(
        "order_id", "total_amount", "order_date", empty_to_null(F.col("status")).alias("status"),
        "user_id", "customer_name", "customer_email", "shipping_address", "items")
    if sort:
        report = report.orderBy(F.desc("order_date"), F.desc("order_id"))
    return report


def format_order_report(report: DataFrame) -> DataFrame:
    """Flat, display-ready rows of :func:`order_report`.

    Fallbacks: ``n/a`` for a missing status, ``Guest`` for a missing customer
    and ``-`` for a missing email or address.  Items read
    ``name x qty (@ $price)`` joined with ``; ``.
    """
    item_text = F.transform("items", lambda x: F.concat(
        F.coalesce(x["product_name"], F.lit("")), F.lit(" x "), x["quantity"].cast("string"),
        F.lit(" (@ $"), x["price"].cast("string"), F.lit(")")))
    return report.select(
        "order_id",
        locale_datetime(F.col("order_date")).alias("order_date_text"),
        F.coalesce(empty_to_null(F.col("status")), F.lit("n/a")).alias("status_text"),
        F.coalesce(empty_to_null(F.col("customer_name")), F.lit("Guest")).alias("customer_text"),
        F.coalesce(empty_to_null(F.col("customer_email")), F.lit("-")).alias("email_text"),
        F.coalesce(empty_to_null(F.col("shipping_address")), F.lit("-")).alias("address_text"),
        F.array_join(item_text, "; ").alias("items_text"),
        money_text(F.col("total_amount")).alias("total_text"),
        "order_date")


def order_history(orders: DataFrame, order_items: DataFrame, products: DataFrame,
                  users: DataFrame) -> DataFrame:
    """Every registered user's orders with nested items, newest first per user.

    All statuses are included and the status is not returned.
    """
    owned = orders.join(users.select(F.col("id").alias("user_id")), "user_id", "left_semi")
    docs = attach_items(owned.select(*ORDER_COLUMNS), nested_items(order_items, products))
    return (docs.select("user_id", "order_id", "total_amount", "order_date", "items")
            .orderBy("user_id", F.desc("order_date"), F.desc("order_id")))


def order_detail(orders: DataFrame, order_items: DataFrame, products: DataFrame,
                 users: DataFrame, requests: DataFrame, check_owner: bool = True) -> DataFrame:
    """Answer ``(requester_id, order_id)`` requests for order pages.

    With ``check_owner`` an order is returned only to its owner, who must
    have an account; admins get no exception, and repeated requests are
    answered once.  Without it (the back-office lookup) every requested
    order that exists is returned with its ``status`` and ``user_id``.
    """
    asked = requests.select("requester_id", "order_id").dropDuplicates()
    if not check_owner:
        found = asked.join(orders.select("order_id", "user_id", "total_amount", "order_date", "status"),
                           "order_id", "inner")
        return attach_items(found, nested_items(order_items, products, orders=found)).select(
            "requester_id", "order_id", "user_id", "status", "total_amount", "order_date", "items")
    owned = orders.select("order_id", F.col("user_id").alias("requester_id"), "total_amount", "order_date")
    answered = asked.join(owned, ["order_id", "requester_id"], "inner").select(
        "requester_id", "order_id", "total_amount", "order_date")
    answered = answered.join(users.select(F.col("id").alias("requester_id")), "requester_id", "left_semi")
    return attach_items(answered, nested_items(order_items, products, orders=answered)).select(
        "requester_id", "order_id", "total_amount", "order_date", "items")


def invoice_lines(orders: DataFrame, order_items: DataFrame, products: DataFrame,
                  users: DataFrame) -> DataFrame:
    """Printable invoice lines for orders of known customers.

    Buyer fields are the account's current values; the product label is the
    catalog name or ``#<id>``; the subtotal is exact and the order total is
    the stored one.  No password or hash is selected.
    """
    buyers = users.select(F.col("id").alias("user_id"), "username", "email", "address", "contact")
    heads = orders.select("order_id", "user_id", "total_amount").join(buyers, "user_id", "inner")
    lines = _named_items(order_items, products).join(heads, "order_id", "inner")
    price = F.col("price_at_time_of_purchase")
    return lines.select(
        "order_id", "item_id", "user_id", "username", "email", "address", "contact",
        product_label(F.col("product_name"), F.col("product_id")).alias("product_label"),
        "quantity", price.alias("price"),
        (price * F.col("quantity")).cast(schemas.AMOUNT).alias("subtotal"),
        "total_amount")


def order_documents(orders: DataFrame, order_items: DataFrame, products: DataFrame) -> DataFrame:
    """Orders in the legacy archive layout: ``id``, ISO UTC date, ``items`` with ``productName``."""
    doc_item = T.ArrayType(T.StructType([
        T.StructField("product_id", T.LongType()), T.StructField("productName", T.StringType()),
        T.StructField("quantity", T.IntegerType()), T.StructField("price", schemas.MONEY)]))
    docs = attach_items(orders.select(*ORDER_COLUMNS), nested_items(order_items, products))
    return docs.select(
        F.col("order_id").alias("id"), "user_id", "total_amount",
        iso_utc_millis(F.col("order_date")).alias("order_date"), "status",
        F.col("items").cast(doc_item).alias("items"))


# --------------------------------------------------------------------------- status changes

def status_change_verdicts(changes: DataFrame) -> DataFrame:
    """Validate admin status forms: ``seq, order_id, new_status, reason``.

    Rejected: a null or zero order id, or a ``set`` with a null or empty
    status (spaces are content).  ``cancel`` sets ``cancelled``; ``set`` sets
    the status lower-cased, otherwise as sent.
    """
    action = F.col("action")
    reason = (F.when(F.col("order_id").isNull() | (F.col("order_id") == 0), F.lit("missing_order_id"))
              .when((action == "set") & (F.col("status").isNull() | (F.col("status") == "")),
                    F.lit("missing_status"))
              .when(~action.isin("set", "cancel"), F.lit("unknown_action")))
    new_status = F.when(action == "cancel", F.lit("cancelled")).otherwise(F.lower(F.col("status")))
    return changes.select("seq", "order_id", new_status.alias("new_status"), reason.alias("reason"))


def latest_status_changes(verdicts: DataFrame) -> DataFrame:
    """Per order, the accepted change with the highest ``seq``."""
    accepted = verdicts.where(F.col("reason").isNull())
    return accepted.groupBy("order_id").agg(
        F.max_by("new_status", "seq").alias("new_status"), F.max("seq").alias("last_seq"))


def apply_status_changes(orders: DataFrame, latest: DataFrame) -> DataFrame:
    """Next orders table: status replaced where a change won; ids absent from orders do nothing."""
    joined = orders.join(latest.select("order_id", "new_status"), "order_id", "left")
    return joined.select("order_id", "user_id", "order_date", "total_amount",
                         F.coalesce(F.col("new_status"), F.col("status")).alias("status"))


def set_order_status(orders: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply status and cancel forms; returns ``(next_orders, rejected)``.

    There are no transition rules and stock is never touched.
    """
    verdicts = status_change_verdicts(changes)
    rejected = verdicts.where(F.col("reason").isNotNull()).select("seq", "order_id", "reason")
    return apply_status_changes(orders, latest_status_changes(verdicts)), rejected
