"""Sources and sinks: typed scans, JSON exports and the legacy archive."""

import json
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from retail_spark import schemas
from retail_spark.plans import catalog, checkout, orders
from retail_spark.sources import appends
from retail_spark.sources.documents import check_documents, read_order_documents, split_documents
from retail_spark.sources.sinks import write_table
from retail_spark.sources.tables import scan_table


def _json_lines(folder):
    docs = []
    for name in sorted(os.listdir(folder)):
        if name.endswith(".json"):
            with open(os.path.join(folder, name)) as fh:
                docs.extend(json.loads(line) for line in fh if line.strip())
    return docs


def test_scan_applies_declared_types(spark, sf0001):
    df = scan_table(spark, "shop_orders", sf0001)
    assert df.schema == schemas.SHOP_ORDERS


def test_catalog_json_keeps_nulls_and_cents(spark, sf001, scratch):
    catalog.export_catalog_json(spark, sf001, out=scratch)
    docs = _json_lines(os.path.join(scratch, "catalog"))
    assert len(docs) == spark.read.parquet(f"{sf001}/products.parquet").count()
    assert all(set(d) == {"id", "product_name", "quantity", "price", "image"} for d in docs)
    assert any(d["image"] is None for d in docs)
    with open(os.path.join(scratch, "catalog", sorted(f for f in os.listdir(os.path.join(scratch, "catalog"))
                                                     if f.endswith(".json"))[0])) as fh:
        first = fh.readline()
    assert '"price":' in first and "." in first.split('"price":')[1].split(",")[0]


def test_order_documents_round_trip(spark, sf001, scratch):
    exported = orders.export_order_documents(spark, sf001, out=scratch)
    bodies = read_order_documents(spark, os.path.join(scratch, "documents"))
    parts = split_documents(check_documents(bodies))
    assert parts["quarantine"].count() == 0 and parts["duplicates"].count() == 0
    heads = {r.order_id: (r.user_id, r.order_date, r.total_amount) for r in parts["headers"].collect()}
    want = {r.order_id: (r.user_id, r.order_date, r.total_amount)
            for r in spark.read.parquet(f"{sf001}/shop_orders.parquet").collect()}
    assert heads == want
    lines = sorted((r.order_id, r.line_no, r.product_id, r.quantity, r.price)
                   for r in parts["lines"].where("line_no IS NOT NULL").collect())
    items = spark.read.parquet(f"{sf001}/order_items.parquet").join(
        spark.read.parquet(f"{sf001}/shop_orders.parquet").select("order_id"), "order_id", "left_semi")
    want_lines = []
    for oid, group in items.toPandas().sort_values(["order_id", "item_id"]).groupby("order_id"):
        for n, r in enumerate(group.itertuples(), start=1):
            want_lines.append((int(oid), n, int(r.product_id), int(r.quantity), r.price_at_time_of_purchase))
    assert lines == sorted(want_lines)
    assert exported.count() == len(want)


def test_archive_validation_quarantines_bad_documents(spark):
    # Made-up archive bodies, some deliberately broken.
    bodies = [
        (1, '{"id": 1, "user_id": 5, "total_amount": 10.005, "order_date": "2024-01-01T07:41:17.574Z", '
            '"items": [{"product_id": 2, "productName": "Oat", "quantity": 3, "price": 1.5}]}'),
        (2, '{"id": 2, "total_amount": 1, "order_date": "2024-01-01T00:00:00.000Z", "items": []}'),
        (3, '{"id": 3, "user_id": "5", "total_amount": 1, "order_date": "2024-01-01T00:00:00.000Z", "items": []}'),
        (4, '{"id": 4, "total_amount": 1, "order_date": "2024-01-01T00:00:00.000Z", '
            '"items": [{"product_id": 2, "quantity": "3", "price": 1}]}'),
        (5, '{"id": 5, "total_amount": 1, "order_date": "2024-01-01T00:00:00.000Z", "items": [{"product_id": 2'),
        (6, '{"id": 1, "user_id": 5, "total_amount": 10, "order_date": "2024-01-01T07:41:17.574Z", "items": []}'),
        (7, '{"id": 7, "total_amount": 1, "order_date": "yesterday", "items": []}'),
        (8, '{"id": 8, "total_amount": 1, "order_date": "2024-01-01T00:00:00Z"}'),
    ]
    parts = split_documents(check_documents(spark.createDataFrame(bodies, schemas.ORDER_DOCUMENTS)))
    assert {r.doc_id: r.reason for r in parts["quarantine"].collect()} == {
        3: "bad_user_id", 4: "bad_item", 5: "unparsable", 7: "bad_order_date", 8: "bad_items"}
    assert [(r.doc_id, r.kept_doc_id) for r in parts["duplicates"].collect()] == [(6, 1)]
    lines = {(r.order_id, r.line_no): (r.total_amount, r.price) for r in parts["lines"].collect()}
    assert lines == {(1, 1): (Decimal("10.01"), Decimal("1.50")), (2, None): (Decimal("1.00"), None)}


def test_read_whole_archive_files(spark, scratch):
    path = os.path.join(scratch, "archive.json")
    with open(path, "w") as fh:
        fh.write('[\n {"id": 1, "total_amount": 2, "order_date": "2024-01-01T00:00:00.000Z", "items": []},\n'
                 ' {"id": 2, "total_amount": 3, "order_date": "2024-01-02T00:00:00.000Z", "items": []}\n]\n')
    docs = read_order_documents(spark, path, layout="whole")
    parts = split_documents(check_documents(docs))
    assert sorted(r.order_id for r in parts["headers"].collect()) == [1, 2]


def test_write_table_fills_database_defaults(spark, scratch):
    rows = spark.createDataFrame([(1, 2)], "order_id bigint, user_id bigint")
    back = write_table(rows.withColumn("order_date", F.lit(None).cast("timestamp_ntz")), "shop_orders",
                       os.path.join(scratch, "orders"))
    row = back.collect()[0]
    assert row.status == "pending" and row.total_amount == Decimal("0.00")


def test_admin_export_writes_json_with_null_fields(spark, sf001, scratch):
    rows = orders.admin_order_export(spark, sf001, out=scratch).collect()
    docs = _json_lines(os.path.join(scratch, "report"))
    assert len(docs) == len(rows)
    assert all(len(d) == 8 for d in docs)


def test_appending_jobs_can_append_to_live_tables(spark, sf0001, scratch):
    from retail_spark.plans import accounts
    for name in ("products", "product_changes", "shop_users", "account_requests"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(os.path.join(scratch, f"{name}.parquet"))
    before_products = spark.read.parquet(os.path.join(scratch, "products.parquet")).count()
    added = catalog.catalog_ingest(spark, scratch, out=os.path.join(scratch, "run1"), append_in_place=True)
    assert spark.read.parquet(os.path.join(scratch, "products.parquet")).count() == before_products + added.count()
    before_users = spark.read.parquet(os.path.join(scratch, "shop_users.parquet")).count()
    outcomes = accounts.account_registration(spark, scratch, out=os.path.join(scratch, "run2"), append_in_place=True)
    registered = outcomes.where("outcome = 'registered'").count()
    assert spark.read.parquet(os.path.join(scratch, "shop_users.parquet")).count() == before_users + registered


@pytest.mark.parametrize("writes", [0, 2, 3])
def test_an_interrupted_append_is_finished_by_the_next_run(spark, sf0001, scratch, monkeypatch, writes):
    """The job stops before its rows are staged, before any table is appended to, or between items and orders."""
    for name in ("products", "checkout_lines", "shop_orders", "order_items"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(os.path.join(scratch, f"{name}.parquet"))
    table = lambda name: spark.read.parquet(os.path.join(scratch, f"{name}.parquet"))
    orders_before, items_before = table("shop_orders").count(), table("order_items").count()
    write, done = appends.write_table, []

    def stopping(*args, **kwargs):
        if len(done) == writes:
            raise InterruptedError
        done.append(args[1])
        return write(*args, **kwargs)

    monkeypatch.setattr(appends, "write_table", stopping)
    with pytest.raises(InterruptedError):
        checkout.create_orders(spark, scratch, append_in_place=True)
    monkeypatch.setattr(appends, "write_table", write)
    assert table("shop_orders").count() == orders_before
    rows = checkout.create_orders(spark, scratch, append_in_place=True)
    assert table("order_items").count() == items_before + rows.count()
    assert table("shop_orders").count() == orders_before + rows.select("order_id").distinct().count()
    assert table("shop_orders").select("order_id").distinct().count() == table("shop_orders").count()
    items = table("order_items").join(rows.select("order_id").distinct(), "order_id", "left_semi")
    assert items.count() == rows.count() and appends.finish_append(spark, scratch, "create_orders") is None
