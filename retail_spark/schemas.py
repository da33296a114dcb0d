"""Declared schemas of the shop tables, request logs and feeds.

Every scan applies one of these, so no job infers types from data.
Money is ``decimal(10,2)``; computed amounts widen to ``decimal(20,2)``.
Times carry no zone (``timestamp_ntz``) and are read as UTC wall clock.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
AMOUNT = T.DecimalType(20, 2)

_L, _I, _S, _TS = T.LongType(), T.IntegerType(), T.StringType(), T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Snapshots of the shop database.
SHOP_USERS = _struct(("id", _L), ("username", _S), ("email", _S), ("password", _S),
                     ("address", _S), ("contact", _S), ("role", _S))
PRODUCTS = _struct(("id", _L), ("product_name", _S), ("quantity", _I), ("price", MONEY), ("image", _S))
SHOP_ORDERS = _struct(("order_id", _L), ("user_id", _L), ("order_date", _TS),
                      ("total_amount", MONEY), ("status", _S))
ORDER_ITEMS = _struct(("item_id", _L), ("order_id", _L), ("product_id", _L), ("quantity", _I),
                      ("price_at_time_of_purchase", MONEY))
CART_ITEMS = _struct(("id", _L), ("user_id", _L), ("product_id", _L), ("quantity", _I),
                     ("created_at", _TS))

# Request logs and feeds.
CART_EVENTS = _struct(("seq", _L), ("ts", _TS), ("user_id", _L), ("product_id", _L),
                      ("action", _S), ("quantity", _I))
CHECKOUT_LINES = _struct(("checkout_id", _L), ("user_id", _L), ("ts", _TS), ("line_seq", _L),
                         ("product_id", _L), ("quantity", _I), ("price", MONEY))
CHECKOUT_SELECTIONS = _struct(("checkout_id", _L), ("user_id", _L), ("ts", _TS), ("product_id", _L))
PRODUCT_CHANGES = _struct(("seq", _L), ("ts", _TS), ("action", _S), ("id", _L), ("name", _S),
                          ("quantity", _S), ("price", _S), ("image", _S), ("current_image", _S))
ACCOUNT_REQUESTS = _struct(("seq", _L), ("ts", _TS), ("kind", _S), ("user_id", _L), ("username", _S),
                           ("email", _S), ("password", _S), ("address", _S), ("contact", _S),
                           ("role", _S))
STATUS_CHANGES = _struct(("seq", _L), ("ts", _TS), ("action", _S), ("order_id", _L), ("status", _S))
ORDER_DOCUMENTS = _struct(("doc_id", _L), ("body", _S))

TABLES: dict[str, T.StructType] = {
    "shop_users": SHOP_USERS,
    "products": PRODUCTS,
    "shop_orders": SHOP_ORDERS,
    "order_items": ORDER_ITEMS,
    "cart_items": CART_ITEMS,
    "cart_events": CART_EVENTS,
    "checkout_lines": CHECKOUT_LINES,
    "checkout_selections": CHECKOUT_SELECTIONS,
    "product_changes": PRODUCT_CHANGES,
    "account_requests": ACCOUNT_REQUESTS,
    "status_changes": STATUS_CHANGES,
    "order_documents": ORDER_DOCUMENTS,
}

# Nested order items as reports return them.
ORDER_ITEM_STRUCT = _struct(("product_id", _L), ("product_name", _S), ("quantity", _I), ("price", MONEY))
