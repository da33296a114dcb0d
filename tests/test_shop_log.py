"""Forms and checkouts in one timeline equal a plain serial loop over the events."""

import datetime as dt
import os
import random
from decimal import Decimal

import pandas as pd
import pytest

import serial
from retail_spark import schemas
from retail_spark.operators import shop_log
from retail_spark.plans import catalog, checkout


def outcome(result):
    decisions = {r.checkout_id: (r.accepted, r.reason, r.total_amount) for r in result["decisions"].collect()}
    return decisions, {r.id: r.quantity for r in result["products"].collect()}, sorted(r.seq for r in result["refused"].collect())


@pytest.mark.parametrize("seed", range(3))
def test_random_timelines_equal_serial_loop(spark, monkeypatch, seed):
    # Made-up shop: few products and minutes, so that restocks, deletes and equal times meet.
    monkeypatch.setattr(shop_log, "EVENT_BLOCK", 8)
    rng = random.Random(seed)
    at = lambda: dt.datetime(2025, 7, 1, 10, rng.randrange(40))
    stock = {p: rng.randint(0, 6) for p in range(1, 8)} | {8: 500}
    forms = [{"seq": seq, "ts": at(), "action": rng.choice(["update", "update", "delete", "add"]), "id": rng.choice([None, *range(1, 11)]),
              "quantity": rng.randint(-1, 6)} for seq in range(1, 30)]
    lines, seq = [], 0
    for checkout_id in range(1, 70):
        for _ in range(rng.randint(1, 3)):
            seq += 1
            lines.append({"checkout_id": checkout_id, "ts": at(), "line_seq": seq, "product_id": rng.choice([*range(1, 9), *range(1, 9), 12]),
                          "quantity": rng.choice([1, 1, 1, 2, 3, 3, 0]), "price": Decimal("1.50")})
    want, left, refused = serial.replay_shop(forms, lines, stock, {1, 2})
    frame = lambda rows, schema: spark.createDataFrame(rows, schema)
    result = shop_log.replay_shop_log(
        frame([(f["seq"], f["ts"], f["action"], f["id"], "n", str(f["quantity"]), "2", None, None) for f in forms], schemas.PRODUCT_CHANGES),
        frame([(r["checkout_id"], 1, r["ts"], r["line_seq"], r["product_id"], r["quantity"], r["price"]) for r in lines], schemas.CHECKOUT_LINES),
        frame([(p, f"p{p}", units, Decimal("1.50"), None) for p, units in stock.items()], schemas.PRODUCTS),
        frame([(1, 1, 1, 1, Decimal("1.50")), (2, 1, 2, 1, Decimal("1.50"))], schemas.ORDER_ITEMS),
        frame([(p, 1, p, 1, None) for p in stock], schemas.CART_ITEMS))
    got, catalog_after, got_refused = outcome(result)
    assert got == want
    assert {p: units for p, units in catalog_after.items() if p <= 12} == left
    assert sum(p > 12 for p in catalog_after) == sum(f["action"] == "add" for f in forms)
    assert got_refused == refused
    assert {r.product_id for r in result["cart_items"].collect()} == set(left)


def test_empty_tables(spark):
    empty = lambda schema: spark.createDataFrame([], schema)
    result = shop_log.replay_shop_log(*map(empty, [schemas.PRODUCT_CHANGES, schemas.CHECKOUT_LINES, schemas.PRODUCTS, schemas.ORDER_ITEMS, schemas.CART_ITEMS]))
    assert outcome(result) == ({}, {}, [])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_shop_tables_equal_serial_loop(spark, data_root, scratch, folder):
    base = os.path.join(data_root, folder)
    if not os.path.isdir(base):
        pytest.skip(f"no {folder} tables")
    times = pd.read_parquet(f"{base}/product_changes.parquet").set_index("seq")["ts"]
    forms = [{"seq": r.seq, "ts": times[r.seq], "action": r.action, "id": r.id, "quantity": r.quantity}
             for r in catalog.normalize_product_feed(spark, base).collect()]
    lines = pd.read_parquet(f"{base}/checkout_lines.parquet").to_dict("records")
    products = pd.read_parquet(f"{base}/products.parquet")
    ordered = set(pd.read_parquet(f"{base}/order_items.parquet")["product_id"])
    want, left, refused = serial.replay_shop(forms, lines, dict(zip(products["id"], products["quantity"])), ordered)
    out = os.path.join(scratch, "out")
    got = {r.checkout_id: (r.accepted, r.reason, r.total_amount) for r in checkout.shop_log_replay(spark, base, out).collect()}
    assert got == want
    after = {r.id: r.quantity for r in spark.read.parquet(f"{out}/products").collect()}
    assert {p: after.get(p) for p in left} == left
    assert sorted(r.seq for r in spark.read.parquet(f"{out}/refused").collect()) == refused
