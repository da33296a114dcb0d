"""Streaming jobs equal their batch counterparts for any split and across a restart."""

import os
import random
from decimal import Decimal

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import serial

from retail_spark import schemas
from retail_spark.operators import carts as cart_ops
from retail_spark.operators import checkout as checkout_ops
from retail_spark.operators import orders as order_ops
from retail_spark.sources.tables import ShopTables
from retail_spark.streaming import carts, checkout, order_status


def split_table(base, name, folder, parts, key):
    """Write a table as ``parts`` files in file order of ``key`` ranges."""
    os.makedirs(folder, exist_ok=True)
    table = pq.read_table(f"{base}/{name}.parquet")
    keys = table.column(key).to_numpy()
    cuts = np.quantile(np.unique(keys), np.linspace(0, 1, parts + 1)[1:-1])
    bucket = np.searchsorted(cuts, keys, side="right")
    for i in range(parts):
        pq.write_table(table.filter(pa.array(bucket == i)), os.path.join(folder, f"part-{i:03d}.parquet"))
    return folder


def test_cart_stream_equals_batch_replay_across_splits_and_restart(spark, sf0001, scratch):
    t = ShopTables(spark, sf0001)
    src = os.path.join(scratch, "events")
    os.makedirs(src)
    staged = split_table(sf0001, "cart_events", os.path.join(scratch, "staged"), 4, "seq")
    files = sorted(os.listdir(staged))
    out = os.path.join(scratch, "out")
    for f in files[:2]:
        os.rename(os.path.join(staged, f), os.path.join(src, f))
    carts.run_cart_stream(spark, src, t.products, out, max_files_per_trigger=1).awaitTermination()
    for f in files[2:]:
        os.rename(os.path.join(staged, f), os.path.join(src, f))
    carts.run_cart_stream(spark, src, t.products, out, max_files_per_trigger=1).awaitTermination()
    lines, late = carts.current_carts(spark, out)
    got = {(r.user_id, r.product_id): (r.quantity, r.price, r.product_name) for r in lines.collect()}
    batch = cart_ops.replay_carts(t.cart_events, t.products).where("kind = 'line'")
    want = {(r.user_id, r.product_id): (r.quantity, r.price, r.product_name) for r in batch.collect()}
    assert got == want
    want_totals = {}
    for (user, _), (q, price, _) in want.items():
        want_totals[user] = want_totals.get(user, 0) + q * price
    assert {r.user_id: r.cart_total for r in lines.collect()} == want_totals
    copies = len(pd.read_parquet(f"{sf0001}/cart_events.parquet")) - t.cart_events.select("seq").distinct().count()
    assert sum(r.late for r in late.collect()) >= copies


def test_checkout_stream_equals_batch_admission(spark, sf0001, scratch):
    t = ShopTables(spark, sf0001)
    staged = split_table(sf0001, "checkout_lines", os.path.join(scratch, "staged"), 3, "checkout_id")
    src = os.path.join(scratch, "lines")
    os.makedirs(src)
    files = sorted(os.listdir(staged))
    out = os.path.join(scratch, "out")
    os.rename(os.path.join(staged, files[0]), os.path.join(src, files[0]))
    checkout.run_checkout_stream(spark, src, t.products, out, 10**12, 10**12,
                                 max_files_per_trigger=1).awaitTermination()
    for f in files[1:]:
        os.rename(os.path.join(staged, f), os.path.join(src, f))
    checkout.run_checkout_stream(spark, src, t.products, out, 10**12, 10**12,
                                 max_files_per_trigger=1).awaitTermination()
    got = {r.checkout_id: (r.accepted, r.reason, r.total_amount)
           for r in checkout.committed_decisions(spark, out).collect()}
    want = {r.checkout_id: (r.accepted, r.reason, r.total_amount)
            for r in checkout_ops.admit_checkouts(t.checkout_lines, t.products).collect()}
    assert got == want
    checkout.run_checkout_stream(spark, src, t.products, out, 10**12, 10**12).awaitTermination()
    assert checkout.committed_decisions(spark, out).count() == len(want)


def test_order_status_stream_equals_batch(spark, sf0001, scratch):
    t = ShopTables(spark, sf0001)
    src = os.path.join(scratch, "changes")
    os.makedirs(src)
    staged = split_table(sf0001, "status_changes", os.path.join(scratch, "staged"), 3, "seq")
    files = sorted(os.listdir(staged))
    out = os.path.join(scratch, "out")
    os.rename(os.path.join(staged, files[0]), os.path.join(src, files[0]))
    for q in order_status.run_status_stream(spark, src, out, max_files_per_trigger=1):
        q.awaitTermination()
    for f in files[1:]:
        os.rename(os.path.join(staged, f), os.path.join(src, f))
    for q in order_status.run_status_stream(spark, src, out, max_files_per_trigger=1):
        q.awaitTermination()
    got = {tuple(r) for r in order_status.current_orders(spark, t.shop_orders, out).collect()}
    want = {tuple(r) for r in order_ops.set_order_status(t.shop_orders, t.status_changes)[0].collect()}
    assert got == want
    rejected = spark.read.parquet(os.path.join(out, "rejected")).count()
    assert rejected == order_ops.set_order_status(t.shop_orders, t.status_changes)[1].count()


def test_checkout_batch_is_applied_once(spark, sf0001, scratch):
    t = ShopTables(spark, sf0001)
    out = os.path.join(scratch, "out")
    batch = t.checkout_lines
    checkout.process_batch(batch, 0, t.products, out, 10**12, 10**12)
    first = {tuple(r) for r in checkout.committed_decisions(spark, out).collect()}
    checkout.process_batch(batch, 0, t.products, out, 10**12, 10**12)
    assert {tuple(r) for r in checkout.committed_decisions(spark, out).collect()} == first
    assert spark.read.parquet(os.path.join(out, "commits")).count() == 1
    checkout.process_batch(batch.where("false"), 1, t.products, out, 10**12, 10**12)
    stock_after_0 = {r.id: r.quantity for r in spark.read.parquet(os.path.join(out, "products", "batch_id=0")).collect()}
    stock_after_1 = {r.id: r.quantity for r in spark.read.parquet(os.path.join(out, "products", "batch_id=1")).collect()}
    assert stock_after_1 == stock_after_0


def write_files(spark, groups, schema, folder, first=0):
    """One file for each group of rows, each a second older than the next."""
    os.makedirs(folder, exist_ok=True)
    for i, rows in enumerate(groups, first):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        columns = {f.name: [r.get(f.name) for r in rows] for f in schema.fields}
        types = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string(), "timestamp_ntz": pa.timestamp("us"),
                 "decimal(10,2)": pa.decimal128(10, 2)}
        pq.write_table(pa.table({f.name: pa.array(columns[f.name], types[f.dataType.simpleString()])
                                 for f in schema.fields}), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


@pytest.mark.parametrize("cuts", [[], [50, 120, 121, 300]])
def test_cart_stream_follows_file_order(spark, scratch, cuts, monkeypatch):
    """Made-up commands out of ``seq`` order give the same carts and late counts for any split and a restart.

    Each user's commands fill several blocks.
    """
    for module, name in ((carts, "SEQ_BLOCK"), (cart_ops, "SEQ_BLOCK"), (cart_ops, "FOLD_BLOCK")):
        monkeypatch.setattr(module, name, 60)
    rng = random.Random(7)
    events = [{"seq": seq, "user_id": rng.randint(1, 4), "product_id": rng.choice([1, 2, 3, 99]), "quantity": rng.choice([None, 1, 2, 5]),
               "action": rng.choice(["add", "add", "add", "increase", "decrease", "remove"])} for seq in range(1, 401)]
    for e in rng.sample(events, 12):
        e.update(action="clear", product_id=None)
    events.sort(key=lambda e: e["seq"] + rng.choice([0, 0, 0, 15]))
    events += events[-5:]
    products = {1: (12, Decimal("1.50"), "tea"), 2: (5, Decimal("2.00"), "rice"), 3: (40, Decimal("0.10"), "salt")}
    highest, in_time, late = {}, [], dict.fromkeys(range(1, 5), 0)
    for e in events:
        if e["seq"] <= highest.get(e["user_id"], -1):
            late[e["user_id"]] += 1
        else:
            highest[e["user_id"]] = e["seq"]
            in_time.append(e)
    want, _ = serial.replay(in_time, products)
    catalog = spark.createDataFrame([(i, name, n, price, None) for i, (n, price, name) in products.items()], schemas.PRODUCTS)
    groups = [events[a:b] for a, b in zip([0, *cuts], [*cuts, None])]
    folder, out = os.path.join(scratch, "log"), os.path.join(scratch, "out")
    half = (len(groups) + 1) // 2
    for first, part in ((0, groups[:half]), (half, groups[half:])):
        write_files(spark, part, schemas.CART_EVENTS, folder, first)
        carts.run_cart_stream(spark, folder, catalog, out, max_files_per_trigger=1).awaitTermination()
    lines, counts = carts.current_carts(spark, out)
    assert sum(late.values()) > 20
    assert {r.user_id: r.late for r in counts.collect()} == late
    assert {(r.user_id, r.product_id): [r.quantity, r.price, r.product_name] for r in lines.collect()} == {
        k: v[:3] for k, v in want.items()}


def test_checkout_stream_decides_again_when_lower_ids_arrive_later(spark, scratch):
    """Made-up checkouts spread over files in shuffled id order, with a restart in between."""
    rng = random.Random(3)
    stock = {1: 20, 2: 9, 3: 100}
    checkouts = [[{"checkout_id": c, "user_id": c, "line_seq": 10 * c + i, "product_id": rng.choice([1, 2, 3, 3, 3, 99 if c % 7 == 0 else 3]),
                   "quantity": rng.randint(1, 4), "price": Decimal("1.25")} for i in range(rng.randint(1, 3))] for c in range(1, 31)]
    # An over-stock line before one of an unknown product.
    checkouts.append([{"checkout_id": 40, "user_id": 40, "line_seq": 400 + i, "product_id": p, "quantity": q, "price": Decimal(1)}
                      for i, (p, q) in enumerate([(3, 1000), (99, 1)])])
    rng.shuffle(checkouts)
    groups = [[line for c in checkouts[i::3] for line in c] for i in range(3)]
    want = serial.admit([line for c in checkouts for line in c], stock)
    catalog = spark.createDataFrame([(i, str(i), n, Decimal(1), None) for i, n in stock.items()], schemas.PRODUCTS)
    folder, out = os.path.join(scratch, "log"), os.path.join(scratch, "out")
    for first, part in ((0, groups[:2]), (2, groups[2:])):
        write_files(spark, part, schemas.CHECKOUT_LINES, folder, first)
        checkout.run_checkout_stream(spark, folder, catalog, out, 1000, 5000, max_files_per_trigger=1).awaitTermination()
    got = {r.checkout_id: (r.accepted, r.reason, r.total_amount) for r in checkout.committed_decisions(spark, out).collect()}
    assert got == want and want[40] == (False, "OUT_OF_STOCK", None)
    accepted = {c for c, (ok, _, _) in want.items() if ok}
    assert sorted(r.order_id for r in checkout.committed_orders(spark, out).collect()) == sorted(1000 + c for c in accepted)
    bought = {}
    for line in (line for c in checkouts for line in c if line["checkout_id"] in accepted):
        bought[line["product_id"]] = bought.get(line["product_id"], 0) + line["quantity"]
    items = checkout.committed_orders(spark, out, "order_items").groupBy("product_id").sum("quantity").collect()
    assert {r[0]: r[1] for r in items} == bought
    left = spark.read.parquet(os.path.join(out, "products", "batch_id=2")).collect()
    assert {r.id: r.quantity for r in left} == {p: n - bought.get(p, 0) for p, n in stock.items()}


def test_a_batch_reads_only_batches_that_it_reaches_back_to(spark, scratch):
    """Made-up checkouts of one line each; what a plan reads shows in its input files."""
    catalog = spark.createDataFrame([(1, "tea", 100, Decimal(1), None)], schemas.PRODUCTS)
    lines = lambda ids: spark.createDataFrame([(c, c, None, c, 1, 1, Decimal(1)) for c in ids], schemas.CHECKOUT_LINES)
    for batch, ids in enumerate(([1, 2], [5, 6], [8, 9])):
        checkout.process_batch(lines(ids), batch, catalog, scratch, 100, 100)
    read = lambda ids: {tuple(path.split("/")[-3:-1]) for df in checkout.open_work(lines(ids), catalog, scratch, 2) for path in df.inputFiles()}
    assert read([10, 11]) == {("products", "batch_id=2")}
    assert read([]) == {("products", "batch_id=2")}
    assert read([7]) == {("products", "batch_id=2"), ("lines", "batch_id=2"), ("decisions", "batch_id=2")}
    assert read([6]) == {(name, f"batch_id={b}") for name in ("lines", "decisions") for b in (1, 2)} | {("products", "batch_id=2")}
    checkout.process_batch(lines([3, 10]), 3, catalog, scratch, 100, 100)  # decides 5 to 9 again
    assert {r.highest for r in checkout.commits(spark, scratch).collect()} == {2, 6, 9, 10}
    assert checkout.committed_orders(spark, scratch).count() == 8
