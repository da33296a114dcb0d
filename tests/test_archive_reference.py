"""The archive import equals a plain Python reading of every document."""

import datetime as dt
import json
import re
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd

from retail_spark.plans import orders

ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:?\d{2})$")


def _int(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v
    if isinstance(v, Decimal) and v == v.to_integral_value():
        return int(v)
    return None


def _num(v):
    return None if isinstance(v, bool) or not isinstance(v, (int, Decimal)) else Decimal(v)


def _cents(v):
    return v.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def read_document(body):
    """(reason, header, lines) for one body, following the archive rules."""
    try:
        doc = json.loads(body, parse_float=Decimal)
    except ValueError:
        return "unparsable", None, None
    if not isinstance(doc, dict):
        return "not_an_object", None, None
    oid = _int(doc.get("id"))
    if oid is None:
        return "bad_id", None, None
    total = _num(doc.get("total_amount"))
    if total is None or abs(_cents(total)) >= Decimal("100000000"):
        return "bad_total_amount", None, None
    date = doc.get("order_date")
    if not isinstance(date, str) or not ISO.match(date):
        return "bad_order_date", None, None
    when = dt.datetime.fromisoformat(date.replace("Z", "+00:00")).astimezone(dt.timezone.utc).replace(tzinfo=None)
    user = doc.get("user_id")
    if user is not None and _int(user) is None:
        return "bad_user_id", None, None
    items = doc.get("items")
    if not isinstance(items, list):
        return "bad_items", None, None
    lines = []
    for n, item in enumerate(items, start=1):
        if not isinstance(item, dict):
            return "bad_item", None, None
        pid, qty, price = _int(item.get("product_id")), _int(item.get("quantity")), _num(item.get("price"))
        name = item.get("productName")
        if pid is None or qty is None or price is None or (name is not None and not isinstance(name, str)):
            return "bad_item", None, None
        lines.append((n, pid, name, qty, _cents(price)))
    return None, (oid, _int(user) if user is not None else None, when, _cents(total)), lines


def test_archive_import_equals_python_reading(spark, data_root):
    base = f"{data_root}/sf0.1"
    docs = pd.read_parquet(f"{base}/order_documents.parquet").sort_values("doc_id")
    kept, want_lines = {}, set()
    for doc_id, body in zip(docs.doc_id, docs.body):
        reason, head, lines = read_document(body)
        if reason is None and head[0] not in kept:
            kept[head[0]] = int(doc_id)
            for n, pid, name, qty, price in lines or []:
                want_lines.add((head[0], int(doc_id), head[1], head[2], head[3], n, pid, name, qty, price))
            if not lines:
                want_lines.add((head[0], int(doc_id), head[1], head[2], head[3], None, None, None, None, None))
    got = {tuple(r) for r in orders.order_document_import(spark, base).collect()}
    assert got == want_lines
