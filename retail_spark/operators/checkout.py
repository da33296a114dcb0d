"""All-or-nothing checkout over a whole table of submitted checkouts.

Admission is the hard part.  Checkouts are decided in ``checkout_id`` order
against the stock left by earlier *accepted* checkouts, and a rejected
checkout consumes nothing -- so a single running sum of demand is wrong, and
multi-line checkouts tie products together.  The decision is computed in
rounds, each a handful of joins and windowed sums over the undecided rows:

* ``room`` -- the stock less what earlier accepted checkouts took;
* ``hi`` -- the units of earlier still-undecided checkouts.

A checkout with a line where ``demand > room`` must fail whatever the
undecided ones do; one where every line has ``hi + demand <= room`` must
pass.  The earliest undecided checkout always has ``hi == 0``, so every
round decides at least one checkout and usually very many.  Each round
writes the rows it looked at to the shared checkpoint folder, which cuts
the lineage and lets a lost executor recompute only the current round.  The
next round reads the undecided ones and, to lower their room, those just
accepted, so later rounds touch only the rows still in play.

Products whose whole demand fits their stock can never reject a line and
never enter the rounds, so the rounds only touch lines of contended
products.  Running sums are taken over blocks of checkout ids (see
:func:`running_by_blocks`), so a hot product is spread over many tasks.
"""

from __future__ import annotations

import itertools
import os

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_spark import schemas
from retail_spark.operators.carts import select_checkout_lines
from retail_spark.operators.common import running_by_blocks
from retail_spark.session import job_folder
from retail_spark.sources.sinks import materialize

MAX_TOTAL = "99999999.99"
#: Running sums of a product are taken inside blocks of this many consecutive checkout ids.
CHECKOUT_BLOCK = 1 << 16


def _pre_reason():
    return (F.when(F.col("_nonpos"), F.lit("INVALID_QUANTITY"))
            .when(F.col("total") > F.lit(MAX_TOTAL).cast("decimal(12,2)"), F.lit("TOTAL_TOO_LARGE")))


def checkout_pairs(lines: DataFrame, products: DataFrame) -> DataFrame:
    """One row per ``(checkout_id, product_id)`` with everything admission needs.

    ``demand`` sums a product repeated in a checkout, ``first_line`` is its
    lowest ``line_seq``, ``stock`` is null for a product missing from the
    catalog, and the checkout-level ``user_id``, ``ts``, ``total``,
    ``pre_reason`` and ``missing`` (some line names a missing product) are
    repeated on each of its rows.
    """
    stock = products.select(F.col("id").alias("product_id"), F.col("quantity").cast("bigint").alias("stock"))
    pairs = (lines.groupBy("checkout_id", "product_id").agg(
        F.sum("quantity").cast("bigint").alias("demand"), F.min("line_seq").alias("first_line"),
        F.min("user_id").alias("_user"), F.min("ts").alias("_ts"),
        F.bool_or(F.col("quantity") <= 0).alias("_np"),
        F.sum(F.coalesce(F.col("price"), F.lit(0)) * F.col("quantity")).alias("_amount"))
        .join(stock, "product_id", "left"))
    per_checkout = Window.partitionBy("checkout_id")
    checkout_level = pairs.select(
        "checkout_id", "product_id", "demand", "first_line", "stock",
        F.min("_user").over(per_checkout).alias("user_id"), F.min("_ts").over(per_checkout).alias("ts"),
        F.sum("_amount").over(per_checkout).alias("total"),
        (F.max(F.col("_np").cast("int")).over(per_checkout) == 1).alias("_nonpos"),
        F.max(F.col("stock").isNull().cast("int")).over(per_checkout).alias("_missing"))
    return checkout_level.select(
        "checkout_id", "product_id", "demand", "first_line", "stock", "user_id", "ts", "total",
        _pre_reason().alias("pre_reason"), (F.col("_missing") == 1).alias("missing"))


def admit_checkouts(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Decide every checkout: ``checkout_id, user_id, ts, accepted, reason, total_amount``.

    ``lines`` holds ``checkout_id, user_id, ts, line_seq, product_id,
    quantity, price``.  A line fails ``NOT_FOUND`` when its product is not in
    the catalog, ``OUT_OF_STOCK`` when the checkout's total of that product
    exceeds what earlier accepted checkouts left; the failing line with the
    lowest ``line_seq`` names the reason.  ``total_amount`` is the sum of
    price times quantity at the line's own price, null when rejected.

    Products that can never reject a line stay out: those whose stock covers
    the demand of all checkouts still in play plus that of any single
    checkout rejected for naming an unknown product, whose other lines may
    still name the reason.  The rest is decided in rounds (:func:`settle_in_order`).
    The decisions are written too, so every output derived from them sees one
    decision.
    """
    work = job_folder(lines.sparkSession, "admission")
    pairs = materialize(checkout_pairs(lines, products), os.path.join(work, "pairs"))
    open_pairs = pairs.where(F.col("pre_reason").isNull() & F.col("stock").isNotNull())
    demand = F.col("demand")
    contended = (open_pairs.groupBy("product_id")
                 .agg(F.sum(F.when(~F.col("missing"), demand)).alias("_all"), F.max(F.when(F.col("missing"), demand)).alias("_one"),
                      F.min("stock").alias("_stock"))
                 .where(F.coalesce("_all", F.lit(0)) + F.coalesce("_one", F.lit(0)) > F.col("_stock")).select("product_id"))
    settled = settle_in_order(
        open_pairs.join(contended, "product_id", "left_semi")
        .select("checkout_id", "product_id", "demand", "stock", "first_line",
                F.when(F.col("missing"), F.lit("R")).otherwise(F.lit("U")).alias("status")), work)
    return materialize(decide(pairs, _out_of_stock(settled)), os.path.join(work, "decisions"))


def settle_in_order(requests: DataFrame, work: str) -> DataFrame:
    """Accept (``A``) or reject (``R``) each checkout in id order against the stock left.

    ``requests`` has one row per ``(checkout_id, product_id)`` with ``demand``,
    the product's ``stock`` and ``status``: ``U`` for undecided, ``R`` for
    rows rejected beforehand.  Every round writes the rows that were open when
    it began to ``work``; each row is settled in exactly one of them, and all
    are returned with their final ``status``.
    """
    state = materialize(requests.withColumn("room", F.col("stock")), os.path.join(work, "round-0"))
    for number in itertools.count(1):
        if state.where(F.col("status") == "U").isEmpty():
            break
        state = materialize(_admission_round(state), os.path.join(work, f"round-{number}"))
    rounds = requests.sparkSession.read.schema(state.schema).parquet(os.path.join(work, "round-*"))
    return rounds.where(F.col("status") != "U").select(*requests.columns)


def _with_earlier_sums(state: DataFrame, values: dict[str, object]) -> DataFrame:
    """Add per-row sums of ``values`` over earlier checkouts of the same product."""
    return running_by_blocks(state, "product_id", "checkout_id",
                             {name: ("sum", expr) for name, expr in values.items()}, CHECKOUT_BLOCK)


def _admission_round(state: DataFrame) -> DataFrame:
    """The open rows of ``state``, less what it accepted, with every checkout decided that the bounds settle."""
    accepted, undecided = F.col("status") == "A", F.col("status") == "U"
    bounded = _with_earlier_sums(state.where(accepted | undecided),
                                 {"lo": F.when(accepted, F.col("demand")), "hi": F.when(undecided, F.col("demand"))})
    still_open = bounded.where(undecided).withColumn("room", F.col("room") - F.col("lo"))
    per_checkout = Window.partitionBy("checkout_id")
    fails = F.max(F.col("demand") > F.col("room")).over(per_checkout)
    fits = F.min(F.col("hi") + F.col("demand") <= F.col("room")).over(per_checkout)
    status = F.when(fails, F.lit("R")).when(fits, F.lit("A")).otherwise(F.lit("U"))
    return still_open.withColumn("status", status).select(*state.columns)


def _out_of_stock(state: DataFrame) -> DataFrame:
    """``checkout_id, first_line, reason`` of rejected rows that ask for more than was left."""
    taken = _with_earlier_sums(state, {"taken": F.when(F.col("status") == "A", F.col("demand"))})
    return (taken.where((F.col("status") == "R") & (F.col("taken") + F.col("demand") > F.col("stock")))
            .select("checkout_id", "first_line", F.lit("OUT_OF_STOCK").alias("reason")))


def decide(pairs: DataFrame, failures: DataFrame) -> DataFrame:
    """Decisions on all checkouts of ``pairs``: the lowest failing line names the reason.

    ``failures`` holds ``checkout_id, first_line, reason`` of failing lines;
    lines with products missing from the catalog are added here.
    """
    not_found = (pairs.where(F.col("pre_reason").isNull() & F.col("stock").isNull())
                 .select("checkout_id", "first_line", F.lit("NOT_FOUND").alias("reason")))
    reasons = (failures.unionByName(not_found).groupBy("checkout_id")
               .agg(F.min_by("reason", "first_line").alias("_stock_reason")))
    heads = pairs.groupBy("checkout_id").agg(
        F.any_value("user_id").alias("user_id"), F.any_value("ts").alias("ts"),
        F.any_value("total").alias("total"), F.any_value("pre_reason").alias("pre_reason"))
    decided = heads.join(reasons, "checkout_id", "left")
    accepted = F.col("pre_reason").isNull() & F.col("_stock_reason").isNull()
    return decided.select(
        "checkout_id", "user_id", "ts", accepted.alias("accepted"),
        F.coalesce(F.col("pre_reason"), F.col("_stock_reason")).alias("reason"),
        F.when(accepted, F.col("total").cast(schemas.MONEY)).alias("total_amount"))


def accepted_lines(lines: DataFrame, decisions: DataFrame) -> DataFrame:
    """Lines of accepted checkouts."""
    return lines.join(decisions.where(F.col("accepted")).select("checkout_id"), "checkout_id", "left_semi")


def decrement_stock(products: DataFrame, sold_lines: DataFrame) -> DataFrame:
    """Next catalog: stock minus units sold; fails rather than go below ``min(0, stock)``."""
    sold = sold_lines.groupBy(F.col("product_id").alias("id")).agg(F.sum("quantity").alias("_sold"))
    joined = products.join(sold, "id", "left")
    left = (F.col("quantity") - F.coalesce(F.col("_sold"), F.lit(0))).cast("int")
    guard = F.when(left < F.least(F.lit(0), F.col("quantity")),
                   F.raise_error(F.concat(F.lit("stock guard breached for product "), F.col("id").cast("string"))))
    return joined.select("id", "product_name", F.coalesce(guard.cast("int"), left).alias("quantity"),
                         "price", "image")


def create_orders(lines: DataFrame, decisions: DataFrame, order_id_base: int,
                  item_id_base: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """One ``completed`` order per accepted checkout, items at the cart price.

    Ids are deterministic: order ``order_id_base + checkout_id`` and item
    ``item_id_base + line_seq``.  Returns ``(order_rows, headers, items)``
    where ``order_rows`` is one row per purchased line with its header.
    """
    ok = decisions.where(F.col("accepted")).select(
        "checkout_id", "user_id", F.col("ts").alias("order_date"), "total_amount",
        (F.lit(order_id_base) + F.col("checkout_id")).alias("order_id"))
    rows = lines.drop("user_id").join(ok, "checkout_id", "inner").select(
        "line_seq", "checkout_id", "order_id", "user_id", "order_date",
        F.lit("completed").alias("status"), "total_amount", "product_id", "quantity", "price")
    headers = (decisions.where(F.col("accepted")).select(
        (F.lit(order_id_base) + F.col("checkout_id")).alias("order_id"), "user_id",
        F.col("ts").alias("order_date"), "total_amount", F.lit("completed").alias("status")))
    items = rows.select((F.lit(item_id_base) + F.col("line_seq")).alias("item_id"), "order_id",
                        "product_id", "quantity", F.col("price").alias("price_at_time_of_purchase"))
    return rows, headers, items


def purge_purchased(cart_items: DataFrame, sold_lines: DataFrame) -> DataFrame:
    """Drop every saved-cart row whose ``(user_id, product_id)`` was bought."""
    pairs = sold_lines.select("user_id", "product_id").distinct()
    return cart_items.join(pairs, ["user_id", "product_id"], "left_anti").select(*cart_items.columns)


def first_checkout_per_user(requests: DataFrame) -> DataFrame:
    """Mark all but a user's lowest ``checkout_id`` as ``DUPLICATE_CHECKOUT``."""
    first = requests.groupBy("user_id").agg(F.min("checkout_id").alias("_first"))
    return (requests.join(first, "user_id", "inner")
            .withColumn("dup_reason", F.when(F.col("checkout_id") != F.col("_first"),
                                             F.lit("DUPLICATE_CHECKOUT")))
            .drop("_first"))


def run_checkouts(selections: DataFrame, cart_items: DataFrame, products: DataFrame,
                  order_id_base: int, item_id_base: int,
                  chosen_lines: DataFrame | None = None, empty_carts: DataFrame | None = None) -> dict[str, DataFrame]:
    """The whole purchase for a table of checkout requests, all-or-nothing each.

    Only a user's lowest ``checkout_id`` counts (others: ``DUPLICATE_CHECKOUT``);
    its lines are the ticked cart lines or the whole cart (empty:
    ``EMPTY_CART``), priced at the current catalog price (0 for a missing
    product); then the admission rules apply.  Returns ``decisions``,
    ``lines``, ``products`` (stock reduced), ``orders``, ``order_items``
    and ``cart_items`` (purchased lines removed), all from one decision.
    """
    if chosen_lines is None or empty_carts is None:
        chosen_lines, empty_carts = select_checkout_lines(selections, cart_items, products)
    requests = (selections.groupBy("checkout_id")
                .agg(F.min("user_id").alias("user_id"), F.min("ts").alias("ts")))
    requests = first_checkout_per_user(requests)
    empty_ids = empty_carts.select("checkout_id", F.lit("EMPTY_CART").alias("empty_reason"))
    requests = requests.join(empty_ids, "checkout_id", "left").withColumn(
        "early_reason", F.coalesce(F.col("dup_reason"), F.col("empty_reason")))
    live = requests.where(F.col("early_reason").isNull()).select("checkout_id", "ts")
    lines = (chosen_lines.join(live, "checkout_id", "inner")
             .select("checkout_id", "user_id", "ts", "line_seq", "product_id", "quantity",
                     F.coalesce(F.col("price"), F.lit(0).cast(schemas.MONEY)).alias("price")))
    lines = materialize(lines, os.path.join(job_folder(lines.sparkSession, "checkout-lines"), "lines"))
    decided = admit_checkouts(lines, products)
    early = requests.where(F.col("early_reason").isNotNull()).select(
        "checkout_id", "user_id", "ts", F.lit(False).alias("accepted"),
        F.col("early_reason").alias("reason"), F.lit(None).cast(schemas.MONEY).alias("total_amount"))
    decisions = decided.unionByName(early).withColumn(
        "order_id", F.when(F.col("accepted"), F.lit(order_id_base) + F.col("checkout_id")))
    sold = accepted_lines(lines, decisions)
    _, headers, items = create_orders(lines, decisions, order_id_base, item_id_base)
    return {"decisions": decisions, "lines": lines, "products": decrement_stock(products, sold),
            "orders": headers, "order_items": items, "cart_items": purge_purchased(cart_items, sold)}
