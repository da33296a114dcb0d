"""Order report, history, detail, invoices and order documents."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_spark.operators import orders as ops
from retail_spark.session import job_folder
from retail_spark.sources.documents import check_documents, split_documents
from retail_spark.sources.sinks import export_json, write_result, write_table
from retail_spark.sources.tables import ShopTables

#: The admin report view used when no filter is given: completed orders of
#: the first half of 2025 whose customer name or e-mail contains ``mar``.
REPORT_STATUS, REPORT_START, REPORT_END, REPORT_CUSTOMER = "completed", "2025-01-01", "2025-06-30", "mar"


def order_report(spark: SparkSession, base: str, status: str = REPORT_STATUS, start: str = REPORT_START,
                 end: str = REPORT_END, customer: str = REPORT_CUSTOMER) -> DataFrame:
    """The admin order report with nested items, newest first."""
    t = ShopTables(spark, base)
    return ops.order_report(t.shop_orders, t.order_items, t.products, t.shop_users,
                            status=status, start=start, end=end, customer=customer)


def orders_by_status(spark: SparkSession, base: str, status: str = "cancelled") -> DataFrame:
    """Orders whose status matches the filter ignoring case."""
    return ops.filter_orders_by_status(ShopTables(spark, base).shop_orders, status).select(*ops.ORDER_COLUMNS)


def orders_by_date_range(spark: SparkSession, base: str, start: str = "2025-03-01",
                         end: str = "2025-03-31 12:00:00") -> DataFrame:
    """Orders placed within an inclusive date range."""
    return ops.filter_orders_by_date(ShopTables(spark, base).shop_orders, start, end).select(*ops.ORDER_COLUMNS)


def orders_by_customer(spark: SparkSession, base: str, term: str = "KA") -> DataFrame:
    """Orders whose customer's name or e-mail contains the term."""
    t = ShopTables(spark, base)
    return ops.filter_orders_by_customer(t.shop_orders, t.shop_users, term)


def order_lines(spark: SparkSession, base: str) -> DataFrame:
    """Flat order lines at purchase-time price."""
    t = ShopTables(spark, base)
    return ops.order_lines(t.shop_orders, t.order_items, t.products)


def nest_orders(spark: SparkSession, base: str) -> DataFrame:
    """Every order as one row with its items array."""
    t = ShopTables(spark, base)
    return ops.nest_orders(t.shop_orders, t.order_items, t.products)


def customer_order_history(spark: SparkSession, base: str) -> DataFrame:
    """Every registered user's orders with items, newest first."""
    t = ShopTables(spark, base)
    return ops.order_history(t.shop_orders, t.order_items, t.products, t.shop_users)


def order_page_requests(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Order-page requests: each order asked for by its owner and by the first admin."""
    admin = users.where(F.col("role") == "admin").agg(F.min("id").alias("m")).first()["m"]
    owned = orders.where(F.col("user_id").isNotNull())
    by_owner = owned.select(F.col("user_id").alias("requester_id"), "order_id")
    if admin is None:
        return by_owner
    return by_owner.unionByName(owned.select(F.lit(admin).cast("bigint").alias("requester_id"), "order_id"))


def order_detail_for_owner(spark: SparkSession, base: str) -> DataFrame:
    """Order pages answered only for the order's owner."""
    t = ShopTables(spark, base)
    requests = order_page_requests(t.shop_orders, t.shop_users)
    return ops.order_detail(t.shop_orders, t.order_items, t.products, t.shop_users, requests)


def invoice_export(spark: SparkSession, base: str) -> DataFrame:
    """Printable invoice lines of orders of known customers."""
    t = ShopTables(spark, base)
    return ops.invoice_lines(t.shop_orders, t.order_items, t.products, t.shop_users)


def admin_order_export(spark: SparkSession, base: str, out: str | None = None,
                       status: str = REPORT_STATUS, start: str = REPORT_START, end: str = REPORT_END,
                       customer: str = REPORT_CUSTOMER) -> DataFrame:
    """The admin report as flat formatted rows, written as JSON, newest first."""
    t = ShopTables(spark, base)
    out = out or job_folder(spark, "admin_order_export")
    report = ops.order_report(t.shop_orders, t.order_items, t.products, t.shop_users,
                              status=status, start=start, end=end, customer=customer, sort=False)
    staged = write_result(ops.format_order_report(report), os.path.join(out, "staged"))
    newest_first = staged.orderBy(F.desc("order_date"), F.desc("order_id")).drop("order_date")
    export_json(newest_first, os.path.join(out, "report"))
    return newest_first


def export_order_documents(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Every order as one JSON document in the legacy archive layout."""
    t = ShopTables(spark, base)
    out = out or job_folder(spark, "export_order_documents")
    docs = ops.order_documents(t.shop_orders, t.order_items, t.products)
    export_json(docs, os.path.join(out, "documents"))
    return spark.read.schema(docs.schema).json(os.path.join(out, "documents"))


def order_document_import(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Load the legacy archive into order headers and lines, quarantining bad documents."""
    t = ShopTables(spark, base)
    out = out or job_folder(spark, "order_document_import")
    checked = write_result(check_documents(t.order_documents), os.path.join(out, "checked"))
    parts = split_documents(checked)
    for name in ("quarantine", "duplicates", "headers"):
        write_result(parts[name], os.path.join(out, name))
    lines = write_result(parts["lines"], os.path.join(out, "lines"))
    return lines.select("order_id", "doc_id", "user_id", "order_date", "total_amount", "line_no",
                        "product_id", "product_name", "quantity", "price")


def order_status_admin(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Apply admin status and cancel forms; write the next orders table."""
    t = ShopTables(spark, base)
    out = out or job_folder(spark, "order_status_admin")
    next_orders, rejected = ops.set_order_status(t.shop_orders, t.status_changes)
    write_result(rejected, os.path.join(out, "rejected"))
    return write_table(next_orders, "shop_orders", os.path.join(out, "shop_orders"))
