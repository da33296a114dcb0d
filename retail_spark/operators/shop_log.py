"""Catalog forms and checkouts replayed in one timeline.

Restocks, edits and deletes count for the checkouts after them, and a checkout
may keep a product from being deleted later.  Two facts replace the loop over
events:

* Every edit sets a product's stock anew, so each edit opens a new *lot*.
  Checkouts compete only for the units of the lot that was open at their time.
* Only the first delete of a product matters.  If the product was sold before
  it, that delete and all later ones are refused; else the product is gone for good.

Checkouts are then settled in rounds as in :mod:`retail_spark.operators.checkout`.
A row after a first delete is certain to fit only once an earlier checkout with
the product was accepted, and certain to fail once all earlier ones were
rejected.  The earliest open checkout is always certain, so every round settles some.
"""

from __future__ import annotations

import itertools
import os

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_spark.operators import checkout
from retail_spark.operators.catalog import PRODUCT_COLUMNS, maintain_catalog, normalize_product_forms
from retail_spark.operators.common import max_value, numbered, running_by_blocks
from retail_spark.session import job_folder
from retail_spark.sources.sinks import materialize

#: Running sums of a product are taken inside blocks of this many consecutive events.
EVENT_BLOCK = 1 << 16


def _timeline(changes: DataFrame, pairs: DataFrame, work: str) -> DataFrame:
    """``is_checkout, id, position`` of every form and checkout: by time, forms first, then by id."""
    forms = changes.select("ts", F.lit(False).alias("is_checkout"), F.col("seq").alias("id"))
    checkouts = pairs.groupBy(F.col("checkout_id").alias("id")).agg(F.min("ts").alias("ts"))
    events = forms.unionByName(checkouts.withColumn("is_checkout", F.lit(True)))
    placed = numbered(events, ["ts", "is_checkout", "id"], "position", os.path.join(work, "events"))
    return materialize(placed.drop("ts"), os.path.join(work, "timeline"))


def _with_lots(pairs: DataFrame, restocks: DataFrame) -> DataFrame:
    """Add ``lot`` and its ``stock`` to every row: those of the product's latest restock before it, if any."""
    rows = pairs.withColumn("_restock", F.lit(None).cast("struct<at:bigint,units:bigint>")).unionByName(
        restocks.select("product_id", "position", F.struct(F.col("position").alias("at"), F.col("units").cast("long").alias("units"))
                        .alias("_restock")), allowMissingColumns=True)
    latest = running_by_blocks(rows, "product_id", "position", {"_latest": ("max", F.col("_restock"))}, EVENT_BLOCK)
    return (latest.where(F.col("checkout_id").isNotNull())
            .withColumn("lot", F.struct("product_id", F.coalesce("_latest.at", F.lit(0)).alias("since")))
            .withColumn("stock", F.when(F.col("stock").isNotNull(), F.coalesce("_latest.units", "stock")))
            .select(*pairs.columns, "lot"))


def _round(state: DataFrame) -> DataFrame:
    """The open rows of ``state``, less what it accepted, with every checkout decided that is certain."""
    accepted, undecided = F.col("status") == "A", F.col("status") == "U"
    live = state.where(accepted | undecided)
    # Per product: true if sold before its first delete, false while that is open, no row if it can't be any more.
    sold = live.where(F.col("position") < F.col("deleted_at")).groupBy("product_id").agg(F.bool_or(accepted).alias("_sold"))
    sums = {"_taken": ("sum", F.when(accepted, F.col("demand"))), "_ahead": ("sum", F.when(undecided, F.col("demand")))}
    bounded = (running_by_blocks(live, "lot", "position", sums, EVENT_BLOCK).where(undecided).join(sold, "product_id", "left")
               .withColumn("room", F.col("room") - F.col("_taken"))
               .withColumn("exists", F.coalesce("exists", F.when(F.col("_sold").isNull(), False).when(F.col("_sold"), True))))
    demand, exists, per_checkout = F.col("demand"), F.col("exists"), Window.partitionBy("checkout_id")
    fails = F.max((demand > F.col("room")) | F.coalesce(~exists, F.lit(False))).over(per_checkout)
    fits = F.min((F.col("_ahead") + demand <= F.col("room")) & F.coalesce(exists, F.lit(False))).over(per_checkout)
    return bounded.withColumn("status", F.when(fails, "R").when(fits, "A").otherwise("U")).select(*state.columns)


def _settle(rows: DataFrame, work: str) -> DataFrame:
    """Run rounds until no row is undecided; each row is returned once, with its final ``status``."""
    state = materialize(rows.withColumn("room", F.col("stock")), os.path.join(work, "round-0"))
    for number in itertools.count(1):
        if state.where(F.col("status") == "U").isEmpty():
            break
        state = materialize(_round(state), os.path.join(work, f"round-{number}"))
    rounds = rows.sparkSession.read.schema(state.schema).parquet(os.path.join(work, "round-*"))
    return rounds.where(F.col("status") != "U").select(*rows.columns)


def _contended(rows: DataFrame) -> DataFrame:
    """Rows that may fail: of lots too small for all demand, and of products with a delete to decide."""
    demand = F.col("demand")
    lots = (rows.groupBy("lot").agg(F.sum(F.when(~F.col("missing"), demand)).alias("_all"), F.max(F.when(F.col("missing"), demand)).alias("_one"),
                                    F.min("stock").alias("_stock"), F.max("deleted_at").alias("_deleted_at"))
            .where(F.col("_deleted_at").isNotNull() | (F.coalesce("_all", F.lit(0)) + F.coalesce("_one", F.lit(0)) > F.col("_stock"))))
    return rows.join(lots.select("lot"), "lot", "left_semi")


def _failures(settled: DataFrame) -> DataFrame:
    """``checkout_id, first_line, reason`` of every rejected checkout's failing rows."""
    accepted = F.col("status") == "A"
    kept = settled.where(accepted & F.col("deleted_at").isNotNull()).select("product_id", F.lit(True).alias("_kept")).distinct()
    taken = (running_by_blocks(settled, "lot", "position", {"_taken": ("sum", F.when(accepted, F.col("demand")))}, EVENT_BLOCK)
             .where(~accepted).join(kept, "product_id", "left"))
    gone = (F.col("position") > F.col("deleted_at")) & F.col("_kept").isNull()
    reason = F.when(gone, "NOT_FOUND").when(F.col("_taken") + F.col("demand") > F.col("stock"), "OUT_OF_STOCK")
    return taken.select("checkout_id", "first_line", reason.alias("reason")).where(F.col("reason").isNotNull())


def replay_shop_log(changes: DataFrame, lines: DataFrame, products: DataFrame, order_items: DataFrame,
                    cart_items: DataFrame) -> dict[str, DataFrame]:
    """Apply catalog forms and whole checkouts one at a time, in the order of their times.

    A checkout takes place at the earliest ``ts`` of its lines; at equal times
    forms come first, by ``seq``, then checkouts, by ``checkout_id``.  Forms
    act as in :func:`maintain_catalog`, but a product sold earlier in the
    timeline can't be deleted either.  Checkouts are judged as in
    :func:`retail_spark.operators.checkout.admit_checkouts`, against the
    catalog and stock of their moment; accepted units leave the stock at once.

    Returns ``decisions``; ``products``, the catalog after the last event, where
    added products have ids that no form, checkout or product had before;
    ``cart_items`` without deleted products; and the ``refused`` and ``ignored`` forms.
    """
    work = job_folder(lines.sparkSession, "shop-log")
    pairs = materialize(checkout.checkout_pairs(lines, products), os.path.join(work, "pairs"))
    timeline = _timeline(changes, pairs, work)
    moments = timeline.where("is_checkout").select(F.col("id").alias("checkout_id"), "position")
    forms = (changes.join(timeline.where("not is_checkout").select(F.col("id").alias("seq"), "position"), "seq"))
    edits = normalize_product_forms(forms.where((F.col("action") == "update") & F.col("id").isNotNull()).drop("seq")
                                    .withColumnRenamed("position", "seq"))
    restocks = edits.select(F.col("id").alias("product_id"), F.col("seq").alias("position"), F.col("quantity").alias("units"))
    deletes = (forms.where(F.col("action") == "delete").groupBy(F.col("id").alias("product_id")).agg(F.min("position").alias("deleted_at"))
               .join(order_items.select("product_id"), "product_id", "left_anti"))

    rows = pairs.where(F.col("pre_reason").isNull() & F.col("stock").isNotNull()).join(moments, "checkout_id")
    rows = rows.select("checkout_id", "product_id", "position", "demand", "first_line", "stock", "missing")
    rows = materialize(_with_lots(rows, restocks).join(deletes, "product_id", "left"), os.path.join(work, "rows"))
    open_rows = _contended(rows).select(
        "checkout_id", "product_id", "position", "lot", "stock", "demand", "first_line", "deleted_at",
        F.when(F.col("deleted_at").isNull() | (F.col("position") < F.col("deleted_at")), True).alias("exists"),
        F.when(F.col("missing"), "R").otherwise("U").alias("status"))
    failures = _failures(_settle(open_rows, work))
    decisions = materialize(checkout.decide(pairs, failures), os.path.join(work, "decisions"))

    sold = checkout.accepted_lines(rows, decisions)
    ordered = order_items.select("product_id").unionByName(sold.select("product_id")).distinct()
    highest = max(max_value(products, "id"), max_value(changes, "id"), max_value(lines, "product_id"))
    in_order = forms.withColumn("seq", F.col("position")).select(*changes.columns)
    result = maintain_catalog(products, ordered, cart_items, in_order, id_base=highest)
    last = restocks.groupBy("product_id").agg(F.max("position").alias("_last"))
    since_last = (sold.join(last, "product_id", "left").where(F.col("lot.since") == F.coalesce("_last", F.lit(0)))
                  .select("product_id", F.col("demand").alias("quantity")))
    seq = forms.select("seq", F.col("position").alias("_at"))
    as_given = lambda df: df.withColumnRenamed("seq", "_at").join(seq, "_at").select(*df.columns)
    return {"decisions": decisions, "products": checkout.decrement_stock(result["products"], since_last).select(*PRODUCT_COLUMNS),
            "cart_items": result["cart_items"], "refused": as_given(result["refused"]), "ignored": as_given(result["ignored"])}
