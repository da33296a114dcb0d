"""Order-dependent jobs equal a plain serial loop over the same requests."""

import os
import random
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

import serial
from retail_spark import schemas
from retail_spark.operators import carts as cart_ops
from retail_spark.operators import checkout as checkout_ops
from retail_spark.plans import carts, checkout
from retail_spark.sources.tables import ShopTables


def _none(v):
    return None if pd.isna(v) else v


def _products(base):
    df = pd.read_parquet(f"{base}/products.parquet")
    return {int(r.id): (int(r.quantity), r.price, r.product_name) for r in df.itertuples()}


def _events(base):
    df = pd.read_parquet(f"{base}/cart_events.parquet")
    return [{"seq": int(r.seq), "user_id": int(r.user_id), "action": r.action,
             "product_id": None if pd.isna(r.product_id) else int(r.product_id),
             "quantity": None if pd.isna(r.quantity) else int(r.quantity)} for r in df.itertuples()]


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, data_root):
    base = os.path.join(data_root, request.param)
    if not os.path.isdir(base):
        pytest.skip(f"no {request.param} tables")
    return base


def test_cart_command_replay_equals_serial_loop(spark, tables):
    sf001 = tables
    lines, verdicts = serial.replay(_events(sf001), _products(sf001))
    got = {(r.user_id, r.product_id): (r.quantity, r.price, r.product_name, r.added_seq)
           for r in carts.cart_command_replay(spark, sf001).collect()}
    want = {k: (v[0], v[1], v[2], v[3]) for k, v in lines.items()}
    assert got == want


def test_add_to_carts_equals_serial_loop(spark, tables):
    sf001 = tables
    items = pd.read_parquet(f"{sf001}/cart_items.parquet").sort_values("id")
    start = {}
    for r in items.itertuples():
        start.setdefault((int(r.user_id), int(r.product_id)), int(r.quantity))
    _, verdicts = serial.replay(_events(sf001), _products(sf001), start=start, only_adds=True)
    got = {r.seq: (r.accepted, r.reason, r.line_quantity) for r in carts.add_to_carts(spark, sf001).collect()}
    assert got == verdicts


def _admission_reference(base):
    lines = pd.read_parquet(f"{base}/checkout_lines.parquet")
    rows = [{"checkout_id": int(r.checkout_id), "line_seq": int(r.line_seq), "product_id": int(r.product_id),
             "quantity": int(r.quantity), "price": r.price} for r in lines.itertuples()]
    stock = {k: v[0] for k, v in _products(base).items()}
    return serial.admit(rows, stock)


def test_admit_checkouts_equals_serial_loop(spark, tables):
    sf001 = tables
    want = _admission_reference(sf001)
    got = {r.checkout_id: (r.accepted, r.reason, r.total_amount)
           for r in checkout.admit_checkouts(spark, sf001).collect()}
    assert got == want


def test_admission_on_random_requests_equals_serial_loop(spark, monkeypatch):
    monkeypatch.setattr(checkout_ops, "CHECKOUT_BLOCK", 8)
    rng = random.Random(7)
    for trial in range(4):
        stock = {p: rng.randint(0, 6) for p in range(1, 5)} | {5: 100}
        rows, seq = [], 0
        for cid in range(1, 60):
            for _ in range(rng.randint(1, 3)):
                seq += 1
                rows.append({"checkout_id": cid, "user_id": cid % 7, "ts": None, "line_seq": seq,
                             "product_id": rng.randint(1, 6), "quantity": rng.choice([1, 1, 2, 3, 0]),
                             "price": Decimal("1.50")})
        want = serial.admit(rows, stock)
        lines = spark.createDataFrame(
            [(r["checkout_id"], r["user_id"], None, r["line_seq"], r["product_id"], r["quantity"], r["price"])
             for r in rows], schemas.CHECKOUT_LINES)
        products = spark.createDataFrame([(p, f"p{p}", s, Decimal("1.50"), None) for p, s in stock.items()],
                                         schemas.PRODUCTS)
        got = {r.checkout_id: (r.accepted, r.reason, r.total_amount)
               for r in checkout_ops.admit_checkouts(lines, products).collect()}
        assert got == want, f"trial {trial}"


def test_line_over_stock_before_an_unknown_product_names_the_reason(spark):
    # Made-up checkout: ten of a product with stock five, then one of an unknown product.
    lines = spark.createDataFrame([(1, 1, None, 1, 1, 10, Decimal("1.00")), (1, 1, None, 2, 99, 1, Decimal("1.00")),
                                   (2, 1, None, 3, 1, 5, Decimal("1.00"))], schemas.CHECKOUT_LINES)
    products = spark.createDataFrame([(1, "p", 5, Decimal("1.00"), None)], schemas.PRODUCTS)
    got = {r.checkout_id: (r.accepted, r.reason) for r in checkout_ops.admit_checkouts(lines, products).collect()}
    assert got == {1: (False, "OUT_OF_STOCK"), 2: (True, None)}


def test_stock_after_admission_stays_non_negative_and_matches_units(spark, sf001):
    t = ShopTables(spark, sf001)
    decisions = checkout_ops.admit_checkouts(t.checkout_lines, t.products)
    sold = checkout_ops.accepted_lines(t.checkout_lines, decisions)
    after = checkout_ops.decrement_stock(t.products, sold)
    before_units = t.products.agg(F.sum("quantity")).first()[0]
    after_units = after.agg(F.sum("quantity")).first()[0]
    sold_units = sold.agg(F.sum("quantity")).first()[0]
    assert before_units - after_units == sold_units
    assert after.join(t.products.select("id", F.col("quantity").alias("q0")), "id") \
        .where(F.col("quantity") < F.least(F.lit(0), F.col("q0"))).count() == 0


def test_checkout_batch_outputs_come_from_one_decision(spark, sf001, scratch):
    decisions = checkout.checkout_batch(spark, sf001, out=scratch)
    rows = decisions.collect()
    accepted = [r for r in rows if r.accepted]
    assert all(r.order_id is not None and r.reason is None for r in accepted)
    assert all(r.order_id is None and r.reason for r in rows if not r.accepted)
    orders = spark.read.parquet(f"{scratch}/shop_orders")
    base_orders = spark.read.parquet(f"{sf001}/shop_orders.parquet")
    assert orders.count() == base_orders.count() + len(accepted)
    again = {r.checkout_id: tuple(r) for r in checkout.checkout_batch(spark, sf001).collect()}
    assert again == {r.checkout_id: tuple(r) for r in rows}


def test_replay_fold_skips_resent_copies(spark):
    # Made-up commands for one user: seq 2 is sent twice.
    events = spark.createDataFrame(
        [(1, None, 5, 9, "add", 2), (2, None, 5, 9, "add", 1), (2, None, 5, 9, "add", 1), (3, None, 5, 9, "increase", None)],
        schemas.CART_EVENTS)
    products = spark.createDataFrame([(9, "Oat Milk", 10, Decimal("2.00"), None)], schemas.PRODUCTS)
    out = cart_ops.replay_carts(events, products)
    lines = out.where("kind = 'line'").collect()
    assert [(r.product_id, r.quantity, r.added_seq) for r in lines] == [(9, 4, 1)]
    assert out.where("kind = 'verdict'").count() == 2


def test_replay_in_small_blocks_equals_serial_loop(spark, tables, monkeypatch):
    monkeypatch.setattr(cart_ops, "FOLD_BLOCK", 64)
    lines, verdicts = serial.replay(_events(tables), _products(tables))
    t = ShopTables(spark, tables)
    _assert_replayed(cart_ops.replay_carts(t.cart_events, t.products), lines, verdicts)


def test_replay_of_one_line_over_many_blocks_equals_serial_loop(spark, monkeypatch):
    # Made-up commands of one user for one product with little stock and one with more than could be listed.
    monkeypatch.setattr(cart_ops, "FOLD_BLOCK", 50)
    rng = random.Random(3)
    actions = ["add"] * 5 + ["increase"] * 6 + ["decrease"] * 12 + ["remove"]
    rows = [(seq, None, 5, rng.choice([7, 8]), rng.choice(actions), rng.choice([None, 0, 1, 2, 3, 6, -1, 1000]))
            for seq in range(1, 4000)]
    products = {7: (9, Decimal("2.00"), "Oat Milk"), 8: (2**31 - 1, Decimal("3.00"), "Rice")}
    events = [dict(zip(("seq", "ts", "user_id", "product_id", "action", "quantity"), row)) for row in rows]
    lines, verdicts = serial.replay(events, products)
    catalog = spark.createDataFrame([(i, name, stock, price, None) for i, (stock, price, name) in products.items()], schemas.PRODUCTS)
    log = spark.createDataFrame(rows, schemas.CART_EVENTS)
    _assert_replayed(cart_ops.replay_carts(log, catalog), lines, verdicts)


def _assert_replayed(replayed, lines, verdicts):
    rows = replayed.collect()
    assert {(r.user_id, r.product_id): [r.quantity, r.price, r.product_name, r.added_seq]
            for r in rows if r.kind == "line"} == {k: list(v) for k, v in lines.items()}
    assert {r.seq: (r.accepted, r.reason, r.quantity) for r in rows if r.kind == "verdict"} == verdicts


def test_checkout_batch_equals_serial_purchase(spark, tables, scratch):
    sf001 = tables
    sel = pd.read_parquet(f"{sf001}/checkout_selections.parquet")
    cart = pd.read_parquet(f"{sf001}/cart_items.parquet")
    catalog = _products(sf001)
    owner = sel.groupby("checkout_id").user_id.min()
    first = owner.reset_index().groupby("user_id").checkout_id.min()
    rows, early = [], {}
    for cid, group in sel.groupby("checkout_id"):
        user = int(group.user_id.min())
        if cid != first[user]:
            early[int(cid)] = "DUPLICATE_CHECKOUT"
            continue
        ticked = set(int(p) for p in group.product_id.dropna())
        lines = cart[cart.user_id == user]
        chosen = lines[lines.product_id.isin(ticked)]
        if chosen.empty:
            chosen = lines
        if chosen.empty:
            early[int(cid)] = "EMPTY_CART"
            continue
        for r in chosen.itertuples():
            price = catalog[int(r.product_id)][1] if int(r.product_id) in catalog else Decimal("0.00")
            rows.append({"checkout_id": int(cid), "line_seq": int(r.id), "product_id": int(r.product_id),
                         "quantity": int(r.quantity), "price": price})
    want = serial.admit(rows, {k: v[0] for k, v in catalog.items()})
    want.update({cid: (False, reason, None) for cid, reason in early.items()})
    got = {r.checkout_id: (r.accepted, r.reason, r.total_amount)
           for r in checkout.checkout_batch(spark, sf001, out=scratch).collect()}
    assert got == want


def test_catalog_maintenance_equals_serial_loop(spark, tables, scratch):
    sf001 = tables
    from retail_spark.plans import catalog as catalog_jobs
    typed = {r.seq: r for r in catalog_jobs.normalize_product_feed(spark, sf001).collect()}
    forms = pd.read_parquet(f"{sf001}/product_changes.parquet").sort_values("seq")
    products = pd.read_parquet(f"{sf001}/products.parquet")
    ordered = set(pd.read_parquet(f"{sf001}/order_items.parquet").product_id.astype(int))
    cat = {int(r.id): (r.product_name, int(r.quantity), r.price, _none(r.image)) for r in products.itertuples()}
    deleted, added = set(), []
    for r in forms.itertuples():
        pid = None if pd.isna(r.id) else int(r.id)
        if r.action == "add":
            t = typed[r.seq]
            added.append((t.product_name, t.quantity, t.price, t.image))
        elif r.action == "update" and pid in cat and pid not in deleted:
            t = typed[r.seq]
            cat[pid] = (t.product_name, t.quantity, t.price, t.image)
        elif r.action == "delete" and pid in cat and pid not in deleted and pid not in ordered:
            deleted.add(pid)
    want_known = {k: v for k, v in cat.items() if k not in deleted}
    rows = catalog_jobs.catalog_maintenance(spark, sf001, out=scratch).collect()
    got_known = {r.id: (r.product_name, r.quantity, r.price, r.image) for r in rows if r.id in cat}
    got_added = sorted(((r.product_name or ""), r.quantity, r.price, r.image or "") for r in rows if r.id not in cat)
    assert got_known == want_known
    assert got_added == sorted(((n or ""), q, p, i or "") for n, q, p, i in added)
    carts = spark.read.parquet(f"{scratch}/cart_items")
    assert carts.where(carts.product_id.isin(list(deleted) or [-1])).count() == 0


def test_add_to_carts_in_several_blocks_equals_serial_loop(spark, tables, monkeypatch):
    monkeypatch.setattr(cart_ops, "FOLD_BLOCK", 64)
    items = pd.read_parquet(f"{tables}/cart_items.parquet").sort_values("id")
    start = {}
    for r in items.itertuples():
        start.setdefault((int(r.user_id), int(r.product_id)), int(r.quantity))
    _, verdicts = serial.replay(_events(tables), _products(tables), start=start, only_adds=True)
    t = ShopTables(spark, tables)
    got = {r.seq: (r.accepted, r.reason, r.line_quantity)
           for r in cart_ops.add_to_carts(cart_ops.saved_lines(t.cart_items), t.cart_events, t.products).collect()}
    assert got == verdicts


def test_jobs_downstream_of_admission_equal_serial_results(spark, sf001, scratch):
    decided = _admission_reference(sf001)
    accepted = {c for c, (ok, _, _) in decided.items() if ok}
    lines = pd.read_parquet(f"{sf001}/checkout_lines.parquet")
    sold = lines[lines.checkout_id.isin(accepted)]
    products = pd.read_parquet(f"{sf001}/products.parquet")
    units = sold.groupby("product_id").quantity.sum()
    want_stock = {int(r.id): int(r.quantity) - int(units.get(r.id, 0)) for r in products.itertuples()}
    got_stock = {r.id: r.quantity for r in checkout.decrement_stock(spark, sf001, out=f"{scratch}/a").collect()}
    assert got_stock == want_stock

    rows = checkout.create_orders(spark, sf001, out=f"{scratch}/b").collect()
    assert sorted(r.line_seq for r in rows) == sorted(int(x) for x in sold.line_seq)
    by_checkout = {}
    for r in rows:
        by_checkout.setdefault(r.checkout_id, set()).add((r.order_id, r.total_amount, r.status))
    assert all(len(v) == 1 for v in by_checkout.values())
    assert {c: next(iter(v))[1] for c, v in by_checkout.items()} == {c: decided[c][2] for c in accepted}
    assert len({next(iter(v))[0] for v in by_checkout.values()}) == len(accepted)

    pairs = set(zip(sold.user_id.astype(int), sold.product_id.astype(int)))
    cart = pd.read_parquet(f"{sf001}/cart_items.parquet")
    want_kept = {int(r.id) for r in cart.itertuples() if (int(r.user_id), int(r.product_id)) not in pairs}
    got_kept = {r.id for r in checkout.purge_purchased_lines(spark, sf001, out=f"{scratch}/c").collect()}
    assert got_kept == want_kept

    from retail_spark.plans import analytics
    heads = lines.groupby("checkout_id").agg(ts=("ts", "min"))
    amounts = (lines.assign(a=lines.price * lines.quantity).groupby("checkout_id").a.sum())
    want_summary = {}
    for cid, (ok, reason, _) in decided.items():
        key = (heads.ts[cid].date(), "ACCEPTED" if ok else reason)
        n, amount = want_summary.get(key, (0, Decimal(0)))
        want_summary[key] = (n + 1, amount + amounts[cid])
    got_summary = {(r.day, r.reason): (r.checkouts, r.amount)
                   for r in analytics.checkout_rejection_summary(spark, sf001).collect()}
    assert got_summary == want_summary
