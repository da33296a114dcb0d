"""Saved carts and cart commands.

Reads (totals, counts, selections, stock checks) are joins and aggregates.
Commands whose effect is a closed form -- plus-one, minus-one, remove,
clear -- are counted per line and applied in one join.  ``add`` is different:
whether an add fits stock depends on which earlier adds were accepted, so
the command log is replayed as a fold.  A clear empties a whole cart, so
each user's log is first cut into clear epochs by a window; inside an epoch
lines never interact.  The fold then runs on executors per line and block of
``seq``, streamed through :class:`CartFold`, so a line with very many commands
is many tasks: what a block makes of any quantity it may start from is found
first, and these effects are chained (:func:`replay_carts`).
Resent copies of a ``seq`` sit next to each other after the sort
and are skipped there, so no separate shuffle removes them.
"""

from __future__ import annotations

import os
import sys
from itertools import chain, groupby, islice
from typing import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from retail_spark import schemas
from retail_spark.operators.common import max_value, running_by_blocks, task_count
from retail_spark.session import job_folder, pickle_by_value
from retail_spark.sources.sinks import materialize

LINE_KEY = ["user_id", "product_id"]

pickle_by_value(sys.modules[__name__])


# --------------------------------------------------------------------------- saved carts

def saved_lines(cart_items: DataFrame) -> DataFrame:
    """Starting lines: one per ``(user_id, product_id)``, the lowest ``id`` winning."""
    return (cart_items.groupBy(*LINE_KEY)
            .agg(F.min_by(F.struct("id", "quantity"), F.col("id")).alias("l"))
            .select(F.col("l.id").alias("id"), *LINE_KEY, F.col("l.quantity").alias("quantity")))


def load_carts(cart_items: DataFrame, products: DataFrame) -> DataFrame:
    """Saved lines with the product's current name, price and image.

    ``line_seq`` is the ``cart_items`` id and gives cart order; repeated
    pairs stay repeated; the saved quantity is kept even above stock.
    """
    catalog = products.select(F.col("id").alias("product_id"), "product_name", "price", "image")
    return (cart_items.join(catalog, "product_id", "left")
            .select("user_id", F.col("id").alias("line_seq"), "product_id", "product_name", "price",
                    "quantity", "image"))


def _priced_lines(cart_items: DataFrame, products: DataFrame) -> DataFrame:
    catalog = products.select(F.col("id").alias("product_id"), F.col("price").alias("_price"))
    return cart_items.join(catalog, "product_id", "left")


def cart_totals(users: DataFrame, cart_items: DataFrame, products: DataFrame) -> DataFrame:
    """Every user's saved cart at current prices; a missing product adds 0."""
    amount = F.coalesce(F.col("_price") * F.col("quantity"), F.lit(0))
    per_user = (_priced_lines(cart_items, products).groupBy("user_id")
                .agg(F.sum(amount).alias("_total")))
    return (users.select(F.col("id").alias("user_id")).join(per_user, "user_id", "left")
            .select("user_id", F.coalesce(F.col("_total"), F.lit(0)).cast(schemas.AMOUNT).alias("cart_total")))


def cart_counts(users: DataFrame, cart_items: DataFrame) -> DataFrame:
    """Badge figures per user: number of lines and number of units."""
    per_user = cart_items.groupBy("user_id").agg(F.count(F.lit(1)).alias("_lines"),
                                                 F.sum("quantity").alias("_units"))
    return (users.select(F.col("id").alias("user_id")).join(per_user, "user_id", "left")
            .select("user_id", F.coalesce(F.col("_lines"), F.lit(0)).cast("bigint").alias("line_count"),
                    F.coalesce(F.col("_units"), F.lit(0)).cast("bigint").alias("unit_count")))


def _checkout_requests(selections: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(checkout_id, user_id, ts)`` per request and its distinct ticked products.

    A request belongs to the lowest user id on its rows; its ticks are
    matched against that user's cart.
    """
    requests = selections.groupBy("checkout_id").agg(F.min("user_id").alias("user_id"),
                                                     F.min("ts").alias("ts"))
    ticks = (selections.where(F.col("product_id").isNotNull())
             .select("checkout_id", "product_id").distinct()
             .join(requests.select("checkout_id", "user_id"), "checkout_id", "inner"))
    return requests, ticks


def _cart_lines(cart_items: DataFrame, products: DataFrame) -> DataFrame:
    return _priced_lines(cart_items, products).select(
        "user_id", F.col("id").alias("line_seq"), "product_id", "quantity", "_price")


def selected_totals(selections: DataFrame, cart_items: DataFrame, products: DataFrame) -> DataFrame:
    """Per checkout request: amount of the ticked lines, ``any_selected``, ``all_selected``.

    Ticks meet cart lines on ``(user_id, product_id)``, so only ticked lines
    are produced; "all ticked" compares the ticked-line count with the
    user's cart size instead of pairing every request with every line.
    """
    requests, ticks = _checkout_requests(selections)
    lines = _cart_lines(cart_items, products)
    ticked = ticks.join(lines, ["user_id", "product_id"], "inner")
    per_request = ticked.groupBy("checkout_id").agg(
        F.sum(F.coalesce(F.col("_price"), F.lit(0)) * F.col("quantity")).alias("_sel"),
        F.count(F.lit(1)).alias("_ticked"))
    cart_size = lines.groupBy("user_id").agg(F.count(F.lit(1)).alias("_size"))
    joined = requests.join(per_request, "checkout_id", "left").join(cart_size, "user_id", "left")
    n = F.coalesce(F.col("_ticked"), F.lit(0))
    return joined.select(
        "checkout_id", "user_id",
        F.coalesce(F.col("_sel"), F.lit(0)).cast(schemas.AMOUNT).alias("selected_total"),
        (n > 0).alias("any_selected"),
        ((F.coalesce(F.col("_size"), F.lit(0)) > 0) & (n == F.coalesce(F.col("_size"), F.lit(0))))
        .alias("all_selected"))


def select_checkout_lines(selections: DataFrame, cart_items: DataFrame,
                          products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Lines each checkout request buys: the ticked ones, else the whole cart.

    Returns ``(lines, empty_carts)``; lines carry the current catalog price
    (null for a missing product) and ``whole_cart``.  Only requests without
    a matching tick are joined with the whole cart of their user.
    """
    requests, ticks = _checkout_requests(selections)
    lines = _cart_lines(cart_items, products)
    ticked = (ticks.join(lines, ["user_id", "product_id"], "inner")
              .select("checkout_id", "user_id", "line_seq", "product_id", "quantity",
                      F.col("_price").alias("price"), F.lit(False).alias("whole_cart")))
    unmatched = requests.join(ticked.select("checkout_id").distinct(), "checkout_id", "left_anti")
    whole = (unmatched.join(lines, "user_id", "inner")
             .select("checkout_id", "user_id", "line_seq", "product_id", "quantity",
                     F.col("_price").alias("price"), F.lit(True).alias("whole_cart")))
    empty = (unmatched.join(lines.select("user_id").distinct(), "user_id", "left_anti")
             .select("checkout_id", "user_id", F.lit("EMPTY_CART").alias("reason")))
    return ticked.unionByName(whole), empty


def normalize_cart_lines(raw: DataFrame) -> DataFrame:
    """Unify cart lines from mixed client feeds into typed lines.

    ``raw`` holds ``seq, user_id, product`` (a JSON object) and a text
    ``quantity``.  Each field takes the first present alias: id from ``id``,
    ``ID`` or ``productId``; name from ``name``, ``productName`` or ``title``
    (else empty); price from ``price`` or ``unit_price`` (else 0); image from
    ``image``, ``img`` or ``photo``.  JSON paths are case-sensitive, so
    ``id`` and ``ID`` stay apart.  A zero, missing or non-numeric quantity
    means 1.
    """
    def first(*paths):
        return F.coalesce(*[F.get_json_object(F.col("product"), f"$.{p}") for p in paths])

    qty = F.col("quantity").try_cast("int")
    return raw.select(
        "seq", "user_id",
        first("id", "ID", "productId").try_cast("bigint").alias("product_id"),
        F.coalesce(first("name", "productName", "title"), F.lit("")).alias("product_name"),
        F.coalesce(first("price", "unit_price").try_cast(schemas.MONEY), F.lit(0).cast(schemas.MONEY)).alias("price"),
        first("image", "img", "photo").alias("image"),
        F.when(qty.isNull() | (qty == 0), F.lit(1)).otherwise(qty).alias("quantity"))


# --------------------------------------------------------------------------- stock checks

def _stock_catalog(products: DataFrame) -> DataFrame:
    return products.select(F.col("id").alias("product_id"), F.col("product_name").alias("_name"),
                           F.col("quantity").alias("_stock"), F.lit(True).alias("_hit"))


def _line_label():
    """The catalog name, or ``#<id>`` when the product is not in the catalog."""
    return F.when(F.col("_hit").isNull(), F.concat(F.lit("#"), F.col("product_id").cast("string"))
                  ).otherwise(F.col("_name"))


def stock_shortfalls(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Lines asking for more than the catalog holds, checked one by one.

    A missing product has 0 available and the name ``#<id>``.
    """
    joined = lines.join(_stock_catalog(products), "product_id", "left")
    available = F.coalesce(F.col("_stock"), F.lit(0))
    return (joined.where(F.col("quantity") > available)
            .select("checkout_id", "line_seq", "product_id", _line_label().alias("product_name"),
                    F.col("quantity").alias("requested"), available.cast("int").alias("available")))


def validate_carts(lines: DataFrame, products: DataFrame) -> DataFrame:
    """One verdict per checkout: ``ok`` and its short lines in ``line_seq`` order."""
    joined = lines.join(_stock_catalog(products), "product_id", "left")
    available = F.coalesce(F.col("_stock"), F.lit(0))
    short = F.when(F.col("quantity") > available, F.struct(
        F.col("line_seq"), F.col("product_id"), _line_label().alias("product_name"),
        F.col("quantity").alias("requested"), available.cast("int").alias("available")))
    per = joined.groupBy("checkout_id").agg(F.array_sort(F.collect_list(short)).alias("_short"))
    insufficient = F.transform("_short", lambda s: F.struct(
        s["product_id"].alias("product_id"), s["product_name"].alias("product_name"),
        s["requested"].alias("requested"), s["available"].alias("available")))
    return per.select("checkout_id", (F.size("_short") == 0).alias("ok"), insufficient.alias("insufficient"))


# --------------------------------------------------------------------------- closed-form commands

def _distinct_commands(events: DataFrame, action: str) -> DataFrame:
    return (events.where((F.col("action") == action) & F.col("product_id").isNotNull())
            .groupBy(*LINE_KEY).agg(F.count_distinct("seq").alias("_n")))


def increase_cart_lines(lines: DataFrame, events: DataFrame, products: DataFrame) -> DataFrame:
    """Apply plus-one commands: ``max(q, min(q + n, stock))``; never creates a line."""
    n = _distinct_commands(events, "increase")
    stock = products.select(F.col("id").alias("product_id"), F.col("quantity").alias("_stock"))
    q = F.col("quantity")
    grown = F.greatest(q, F.least(q + F.col("_n"), F.col("_stock")))
    return (lines.join(n, LINE_KEY, "left").join(stock, "product_id", "left")
            .select(*LINE_KEY, F.when(F.col("_n").isNotNull() & F.col("_stock").isNotNull(), grown)
                    .otherwise(q).cast("int").alias("quantity")))


def decrease_cart_lines(lines: DataFrame, events: DataFrame) -> DataFrame:
    """Apply minus-one commands; lines reaching 0 are dropped; stock is not consulted."""
    n = _distinct_commands(events, "decrease")
    left = F.col("quantity") - F.coalesce(F.col("_n"), F.lit(0))
    return (lines.join(n, LINE_KEY, "left").select(*LINE_KEY, left.cast("int").alias("quantity"))
            .where(F.col("quantity") > 0))


def remove_cart_lines(lines: DataFrame, keys: DataFrame) -> DataFrame:
    """Delete the named ``(user_id, product_id)`` lines; absent ones are ignored."""
    return lines.join(keys.select(*LINE_KEY).where(F.col("product_id").isNotNull()), LINE_KEY, "left_anti")


def clear_carts(lines: DataFrame, user_keys: DataFrame) -> DataFrame:
    """Empty the carts of the named users."""
    return lines.join(user_keys.select("user_id"), "user_id", "left_anti")


# --------------------------------------------------------------------------- event log

def dedupe_events(events: DataFrame) -> DataFrame:
    """One row per ``seq`` with ``copies``, the number of times it was sent."""
    cols = [c for c in events.columns if c != "seq"]
    return (events.groupBy("seq").agg(*[F.any_value(c).alias(c) for c in cols],
                                      F.count(F.lit(1)).alias("copies"))
            .select("seq", *cols, "copies"))


def cart_quantity_changes(events: DataFrame) -> DataFrame:
    """Absolute-quantity changes from the log: per ``(user_id, product_id)``
    the ``add`` with a product and a quantity that has the highest ``seq``
    (resent copies are the same row, so they change nothing)."""
    changes = events.where((F.col("action") == "add") & F.col("product_id").isNotNull()
                           & F.col("quantity").isNotNull())
    winners = changes.groupBy(*LINE_KEY).agg(
        F.max_by(F.struct("seq", "quantity", "ts"), F.col("seq")).alias("w"))
    return winners.select(*LINE_KEY, F.col("w.seq").alias("seq"), F.col("w.quantity").alias("_q"),
                          F.col("w.ts").alias("_ts"))


def upsert_cart_items(cart_items: DataFrame, events: DataFrame, users: DataFrame,
                      products: DataFrame, id_base: int | None = None,
                      changes: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Write absolute quantities into saved carts; returns ``(next_cart_items, rejected)``.

    Changes are ``add`` rows with a product and a quantity, read as "set the
    saved quantity"; per key the highest ``seq`` wins.  A winner <= 0 deletes
    every row of the key, a positive one updates them, or inserts a row with
    id ``max(id) + seq`` when the user and product exist.  ``changes`` may
    be passed in already computed by :func:`cart_quantity_changes` (for
    instance written once, since both outputs need it).
    """
    winners = cart_quantity_changes(events) if changes is None else changes
    base = max_value(cart_items, "id") if id_base is None else id_base
    existing = cart_items.join(winners, LINE_KEY, "left")
    kept = (existing.where(F.col("_q").isNull() | (F.col("_q") > 0))
            .select("id", *LINE_KEY, F.coalesce(F.col("_q"), F.col("quantity")).alias("quantity"),
                    "created_at"))
    fresh = (winners.join(cart_items.select(*LINE_KEY).distinct(), LINE_KEY, "left_anti")
             .where(F.col("_q") > 0)
             .join(users.select(F.col("id").alias("user_id"), F.lit(True).alias("_u")), "user_id", "left")
             .join(products.select(F.col("id").alias("product_id"), F.lit(True).alias("_p")),
                   "product_id", "left"))
    ok = F.col("_u").isNotNull() & F.col("_p").isNotNull()
    inserted = fresh.where(ok).select((F.lit(base) + F.col("seq")).alias("id"), *LINE_KEY,
                                      F.col("_q").alias("quantity"), F.col("_ts").alias("created_at"))
    rejected = fresh.where(~ok).select(
        "seq", *LINE_KEY, F.when(F.col("_u").isNull(), F.lit("unknown_user"))
        .otherwise(F.lit("unknown_product")).alias("reason"))
    return kept.unionByName(inserted), rejected


# --------------------------------------------------------------------------- the fold

#: Commands of a long cart line are folded in blocks of this many consecutive ``seq``.
FOLD_BLOCK = 1 << 20
#: A line is long if it has more commands than this part of a block.
LONG_LINE = 1 / 16
#: Lines are counted in this many groups to find out where long ones can be.
LINE_GROUPS = 1 << 16
FOLDED = "kind string, user_id long, product_id long, seq long, accepted boolean, reason string, quantity int, added_seq long"
BLOCK_EFFECT = "user_id long, product_id long, epoch long, block long, final boolean, pieces array<struct<{}>>".format(
    "first:bigint,last:bigint,value:bigint,moves:boolean,added:bigint")
#: Marks a line that already existed when a block began.
INHERITED = -1


def missing_to_none(x):
    """Pandas missing values (NaN, NA) become ``None``; other values pass through."""
    return None if x is None or (isinstance(x, float) and x != x) or x is pd.NA else x


class CartFold:
    """One user's cart under the shop's command rules.

    Lines map ``product_id`` to ``[quantity, price, name, added_seq]``.
    Products are a fixed snapshot: carts reserve no stock.
    """

    def __init__(self, lines: dict | None = None):
        self.lines: dict[int, list] = lines if lines is not None else {}

    def add(self, product_id, quantity, stock, price, name, seq):
        """Returns ``(accepted, reason, line_quantity)``."""
        q = 1 if quantity is None or quantity == 0 else int(quantity)
        if q < 0:
            return False, "INVALID_QUANTITY", None
        if product_id is None or stock is None:
            return False, "NOT_FOUND", None
        line = self.lines.get(product_id)
        current = line[0] if line is not None else 0
        if current + q > stock:
            return False, "OUT_OF_STOCK", None
        if line is None:
            self.lines[product_id] = [q, price, name, seq]
        else:
            line[0] = current + q
        return True, None, current + q

    def increase(self, product_id, stock):
        line = self.lines.get(product_id)
        if line is not None and stock is not None and line[0] + 1 <= stock:
            line[0] += 1

    def decrease(self, product_id):
        line = self.lines.get(product_id)
        if line is not None:
            line[0] -= 1
            if line[0] <= 0:
                del self.lines[product_id]

    def remove(self, product_id):
        self.lines.pop(product_id, None)

    def clear(self):
        self.lines.clear()

    def apply(self, action, product_id, quantity, stock, price, name, seq):
        """Apply one command; returns the add verdict or ``None``."""
        if action == "add":
            return self.add(product_id, quantity, stock, price, name, seq)
        if action == "increase":
            self.increase(product_id, stock)
        elif action == "decrease":
            self.decrease(product_id)
        elif action == "remove":
            self.remove(product_id)
        elif action == "clear":
            self.clear()
        return None


def _record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _command_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, bool, Iterator[tuple]]]:
    """Stream sorted commands as ``(key, final, commands)``, one for each line and block, without resent copies.

    A saved line does not know whether it is ``final``; the command after it does.
    """
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    for key, block in groupby(rows, key=lambda row: row[:4]):
        head = list(islice(block, 2))
        commands = (next(same)[5:] for _, same in groupby(chain(head, block), key=lambda row: row[5]))
        yield key, next((row[4] for row in head if row[4] is not None), False), commands


def _lone(batch: pa.RecordBatch) -> np.ndarray:
    """Rows that are all there is of their line and block; the first and last row of a batch may go on outside it."""
    joined = np.ones(len(batch) + 1, bool)
    for column in batch.columns[:4]:
        values = column.fill_null(0).to_numpy(zero_copy_only=False)
        joined[1:-1] &= values[1:] == values[:-1]
    return ~joined[1:] & ~joined[:-1]


def _first_adds(rows: pa.RecordBatch, schema: pa.Schema) -> pa.RecordBatch:
    """Verdicts and lines of lone commands, which meet no line: only an add does anything, as in :meth:`CartFold.add`."""
    adds = rows.filter(pc.equal(rows["action"], "add"))
    asked, stock = adds["quantity"].fill_null(1), adds["stock"]
    asked = pc.if_else(pc.equal(asked, 0), pa.scalar(1, pa.int32()), asked)
    reason = pc.if_else(pc.less(asked, 0), "INVALID_QUANTITY", pc.if_else(
        pc.or_(adds["product_id"].is_null(), stock.is_null()), "NOT_FOUND",
        pc.if_else(pc.greater(asked, stock.fill_null(0)), "OUT_OF_STOCK", pa.scalar(None, pa.string()))))
    accepted = reason.is_null()
    taken = pc.if_else(accepted, asked, pa.scalar(None, pa.int32()))
    part = lambda kind, **columns: pa.table(
        [columns[f.name].cast(f.type) if f.name in columns else pa.array([kind] * len(columns["user_id"]) if f.name == "kind"
         else [None] * len(columns["user_id"]), f.type) for f in schema], schema=schema)
    verdicts = part("verdict", user_id=adds["user_id"], product_id=adds["product_id"], seq=adds["seq"], accepted=accepted,
                    reason=reason, quantity=taken)
    stays = pc.and_(accepted, adds["final"].fill_null(False))
    lines = part("line", user_id=adds["user_id"].filter(stays), product_id=adds["product_id"].filter(stays),
                 quantity=taken.filter(stays), added_seq=adds["seq"].filter(stays))
    return pa.concat_tables([verdicts, lines]).combine_chunks()


def _fold_blocks(schema: pa.Schema):
    """Build the function that folds every block from its starting quantity.

    Emits a verdict for each add, and the line as it stands after its last block.
    Most lines get a single command; these are worked out a whole batch at a time.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        ready: list[pa.RecordBatch] = []

        def others() -> Iterator[pa.RecordBatch]:
            for batch in batches:
                lone = _lone(batch)
                ready.extend(_first_adds(batch.filter(pa.array(lone)), schema).to_batches())
                yield batch.filter(pa.array(~lone))

        for (user_id, product_id, _, _), final, commands in _command_blocks(others()):
            while ready:
                yield ready.pop()
            fold = CartFold()
            for seq, action, quantity, stock, added_seq in commands:
                if action == "start":
                    fold.lines = {product_id: [quantity, None, None, added_seq]} if quantity else {}
                elif verdict := fold.apply(action, product_id, quantity, stock, None, None, seq):
                    out.append(("verdict", user_id, product_id, seq, *verdict, None))
                if len(out) >= 10_000:
                    yield _record_batch(out, schema)
                    out = []
            if final:
                out += [("line", user_id, product_id, None, None, None, line[0], line[3]) for line in fold.lines.values()]
        yield from ready
        yield _record_batch(out, schema)

    return run


class BlockEffect:
    """What a run of commands makes of every quantity that a line may have before it.

    Starting quantities from 0 (no line) on are held as pieces
    ``[first, last, value, moves, added]``: starts from ``first`` to ``last``
    end at ``value``, or at ``value`` plus their distance from ``first`` if
    the piece ``moves``.  ``added`` is the add that created the line.
    """

    def __init__(self):
        self.pieces = [[0, 0, 0, False, None], [1, (1 << 31) - 1, 1, True, INHERITED]]

    def _cut(self, value: int) -> None:
        """Split pieces so that none has quantities on both sides of ``value``."""
        for i, (first, last, low, moves, added) in enumerate(self.pieces):
            if moves and low < value <= low + last - first:
                middle = first + value - low
                self.pieces[i:i + 1] = [[first, middle - 1, low, True, added], [middle, last, value, True, added]]
                self._cut(value)
                return

    def start(self, quantity: int, added: int | None) -> None:
        """The line was saved with ``quantity`` before its first command."""
        self.pieces = [[0, self.pieces[-1][1], quantity, False, added]]

    def apply(self, seq: int, action: str, quantity: int | None, stock: int | None) -> None:
        for value in {2} if stock is None else {2, stock, stock + 1 - (quantity or 1)}:  # between these a command treats all alike
            self._cut(value)
        merged: list[list] = []
        for first, last, value, moves, added in self.pieces:
            fold = CartFold({0: [value, None, None, added]} if value else {})
            fold.apply(action, 0, quantity, stock, None, None, seq)
            after, _, _, added = fold.lines.get(0, (0, None, None, None))
            piece = [first, last, after, moves and after > 0, added]
            if not merged or not self._join(merged[-1], piece):
                merged.append(piece)
        self.pieces = merged

    @staticmethod
    def _join(left: list, right: list) -> bool:
        """Extend ``left`` by ``right`` if one piece can state both."""
        if left[4] != right[4]:
            return False
        one_left, one_right = left[0] == left[1], right[0] == right[1]
        if left[2] == right[2] and (one_left or not left[3]) and (one_right or not right[3]):
            left[1], left[3] = right[1], False
            return True
        if right[2] == left[2] + right[0] - left[0] and (one_left or left[3]) and (one_right or right[3]):
            left[1], left[3] = right[1], True
            return True
        return False


def _block_effects(schema: pa.Schema):
    """Build the function that finds the :class:`BlockEffect` of every block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ("first", "last", "value", "moves", "added")
        for key, final, commands in _command_blocks(batches):
            effect = BlockEffect()
            for seq, action, quantity, stock, added in commands:
                effect.start(quantity, added) if action == "start" else effect.apply(seq, action, quantity, stock)
            yield _record_batch([(*key, final, [dict(zip(names, p)) for p in effect.pieces])], schema)

    return run


def _chain_blocks(blocks: pa.Table) -> pa.Table:
    """The quantity each block of one line starts from; one row a block, however many commands it holds."""
    rows, quantity, added = [], 0, None
    ordered = blocks.sort_by("block").to_pylist()
    for i, b in enumerate(ordered, 1):
        rows.append({**b, "final": b["final"] and i == len(ordered), "quantity": quantity, "added_seq": added})
        piece = next(p for p in b["pieces"] if p["first"] <= quantity <= p["last"])
        quantity = piece["value"] + (quantity - piece["first"] if piece["moves"] else 0)
        added = added if piece["added"] == INHERITED else piece["added"]
    names = ("user_id", "product_id", "epoch", "block", "final", "quantity", "added_seq")
    types = (*[pa.int64()] * 4, pa.bool_(), pa.int32(), pa.int64())
    return pa.table({n: pa.array([r[n] for r in rows], t) for n, t in zip(names, types)})


#: Width of a ``seq`` block when running maxima are spread over blocks.
SEQ_BLOCK = 1 << 16


def clear_epochs(events: DataFrame) -> DataFrame:
    """Tag each command with its clear epoch and drop the clears.

    ``epoch`` is the ``seq`` of the user's last ``clear`` at or before the
    command (-1 if none) and ``last_epoch`` the user's last clear overall.
    Commands of different epochs never interact, so after this every
    ``(user_id, product_id, epoch)`` line can be folded on its own.  Copies
    of a clear share its ``seq``, so the running maximum ignores them.  The
    running maximum is taken over blocks of ``seq`` and the last clear is an
    aggregate, so a user sending a large share of all commands is not one
    task.
    """
    clear_seq = F.when(F.col("action") == "clear", F.col("seq"))
    last = events.where(F.col("action") == "clear").groupBy("user_id").agg(F.max("seq").alias("last_epoch"))
    tagged = running_by_blocks(events, "user_id", "seq", {"epoch": ("max", clear_seq)}, SEQ_BLOCK,
                               inclusive=True, known=last)
    return (tagged.select(*events.columns, F.coalesce(F.col("epoch"), F.lit(-1)).alias("epoch"),
                    F.coalesce(F.col("last_epoch"), F.lit(-1)).alias("last_epoch"))
            .where(F.col("action") != "clear"))


def add_to_carts(lines: DataFrame, events: DataFrame, products: DataFrame) -> DataFrame:
    """Apply add commands in ``seq`` order to the saved carts; one verdict per add.

    Adds alone never interact across lines, so every line is folded by itself
    from its saved quantity (:func:`fold_log`); a line that is already above
    stock rejects every add.  An add is rejected ``INVALID_QUANTITY`` below 0,
    ``NOT_FOUND`` without a catalog product, else ``OUT_OF_STOCK``.
    """
    work = job_folder(events.sparkSession, "cart-adds")
    adds = events.where(F.col("action") == "add").select("*", F.lit(-1).cast("bigint").alias("epoch"), F.lit(-2).alias("last_epoch"))
    folded = fold_log(materialize(fold_rows(adds, products), os.path.join(work, "log")), lines.withColumn("added_seq", F.lit(None).cast("bigint")))
    return folded.select("seq", *LINE_KEY, "accepted", "reason", F.col("quantity").alias("line_quantity"))


def fold_rows(commands: DataFrame, products: DataFrame) -> DataFrame:
    """Commands with their ``epoch`` and the user's ``last_epoch``, in the columns that :func:`fold_log` takes."""
    stock = products.select(F.col("id").alias("product_id"), F.col("quantity").alias("stock"))
    return commands.join(stock, "product_id", "left").select(
        *LINE_KEY, "epoch", F.floor(F.col("seq") / FOLD_BLOCK).cast("bigint").alias("block"),
        (F.col("epoch") == F.col("last_epoch")).alias("final"), "seq", "action", "quantity", "stock",
        F.lit(None).cast("bigint").alias("added_seq"))


def fold_log(log: DataFrame, saved: DataFrame | None = None) -> DataFrame:
    """Fold the commands of every line and epoch: a verdict for each add, and lines as their ``final`` epoch leaves them.

    Lines start from their quantity in ``saved``, or from nothing; in epochs after a clear always from nothing.  A
    long line is folded in blocks of ``seq``: each block's effect on any starting quantity is found first; chaining the
    effects, one row a block, tells where every block starts.  ``log`` is read more than once and should be stored.
    """
    line, block = [*LINE_KEY, "epoch"], [*LINE_KEY, "epoch", "block"]
    start = lambda rows, seq: rows.select(*block, "final", F.lit(seq).cast("bigint").alias("seq"), F.lit("start").alias("action"),
                                          "quantity", F.lit(None).cast("int").alias("stock"), "added_seq")
    in_order = lambda rows: rows.repartition(task_count(log), *block).sortWithinPartitions(*block, "seq")
    long = long_lines(log)
    # Nothing is in a cart without a product, so such commands may be in any block.
    cut = F.col("product_id").isNull() if long is None else F.col("product_id").isNull() | F.col("_first").isNotNull()
    known = lambda rows: rows if long is None else rows.join(F.broadcast(long), line, "left")
    cut_log = known(log).withColumn("block", F.when(cut, F.col("block")).otherwise(F.lit(0))).select(*log.columns)
    if saved is not None:
        kept = known(saved.where("quantity > 0").select(*LINE_KEY, "quantity", "added_seq", F.lit(-1).cast("bigint").alias("epoch"),
                                                        F.lit(None).cast("boolean").alias("final")))
        cut_log = cut_log.unionByName(start(kept.withColumn("block", F.lit(0).cast("bigint") if long is None else F.coalesce("_first", F.lit(0))), -1))
    if long is not None:
        effects = (in_order(cut_log.join(F.broadcast(long), line, "left_semi"))
                   .mapInArrow(_block_effects(_arrow_schema(BLOCK_EFFECT)), BLOCK_EFFECT))
        starts = effects.groupBy(*line).applyInArrow(_chain_blocks, "user_id long, product_id long, epoch long, block long, "
                                                     "final boolean, quantity int, added_seq long")
        cut_log = cut_log.unionByName(start(starts, -2))
    return in_order(cut_log).mapInArrow(_fold_blocks(_arrow_schema(FOLDED)), FOLDED)


def long_lines(log: DataFrame) -> DataFrame | None:
    """Lines and epochs with so many commands that they are folded in blocks, and their first block; ``None`` if there are none.

    They are few, as each has many commands.  Lines are first counted in groups, so only
    lines of a group large enough to hold a long one are counted one by one.
    """
    line, most = [*LINE_KEY, "epoch"], FOLD_BLOCK * LONG_LINE
    group = F.pmod(F.xxhash64(*line), F.lit(LINE_GROUPS)).alias("_group")
    rows = log.where(F.col("product_id").isNotNull()).select(*line, "block", group)
    large = rows.groupBy("_group").count().where(F.col("count") > most).select("_group")
    if large.isEmpty():
        return None
    return (rows.join(F.broadcast(large), "_group", "left_semi").groupBy(*line)
            .agg(F.min("block").alias("_first"), F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > most).drop("_rows"))


def replay_carts(events: DataFrame, products: DataFrame) -> DataFrame:
    """Final carts and add verdicts of the whole command log from empty carts.

    Returns ``kind`` (``verdict`` or ``line``), ``user_id``, ``product_id``,
    ``seq``, ``accepted``, ``reason``, ``quantity``, ``price``,
    ``product_name`` and ``added_seq``.  Clears split each user's log into epochs
    (:func:`clear_epochs`), within which every line is folded by itself (:func:`fold_log`).
    """
    work = job_folder(events.sparkSession, "cart-replay")
    log = fold_rows(clear_epochs(events.select("user_id", "seq", "action", "product_id", "quantity")), products)
    folded = fold_log(materialize(log, os.path.join(work, "log")))
    prices = products.select(F.col("id").alias("product_id"), F.lit("line").alias("kind"), "price", "product_name")
    return (folded.join(prices, ["product_id", "kind"], "left")
            .select("kind", *LINE_KEY, "seq", "accepted", "reason", "quantity", "price", "product_name", "added_seq"))


def _arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(T.StructType.fromDDL(ddl))
