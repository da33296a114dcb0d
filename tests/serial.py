"""Plain serial models of the order-dependent jobs, one request at a time.

They follow the shop's rules literally with Python loops and serve as
brute-force references for the distributed jobs.
"""

from __future__ import annotations

from decimal import Decimal

MAX_TOTAL = Decimal("99999999.99")


def replay(events, products, start=None, only_adds=False):
    """events: dicts with seq, user_id, action, product_id, quantity (any order, copies allowed).

    products: {id: (stock, price, name)}.  Returns (lines, verdicts) where lines
    maps (user, product) -> [qty, price, name, added_seq] and verdicts maps
    seq -> (accepted, reason, line_quantity).
    """
    seen, log = set(), []
    for e in sorted(events, key=lambda e: e["seq"]):
        if e["seq"] in seen:
            continue
        seen.add(e["seq"])
        log.append(e)
    carts = {}
    for (user, pid), qty in (start or {}).items():
        carts.setdefault(user, {})[pid] = [qty, None, None, None]
    verdicts = {}
    for e in log:
        action, user, pid, q = e["action"], e["user_id"], e["product_id"], e["quantity"]
        if only_adds and action != "add":
            continue
        cart = carts.setdefault(user, {})
        if action == "add":
            q = 1 if q is None or q == 0 else q
            if q < 0:
                verdicts[e["seq"]] = (False, "INVALID_QUANTITY", None)
            elif pid is None or pid not in products:
                verdicts[e["seq"]] = (False, "NOT_FOUND", None)
            else:
                stock, price, name = products[pid]
                current = cart[pid][0] if pid in cart else 0
                if current + q > stock:
                    verdicts[e["seq"]] = (False, "OUT_OF_STOCK", None)
                else:
                    if pid in cart:
                        cart[pid][0] = current + q
                    else:
                        cart[pid] = [q, price, name, e["seq"]]
                    verdicts[e["seq"]] = (True, None, current + q)
        elif action == "increase":
            if pid in cart and pid in products and cart[pid][0] + 1 <= products[pid][0]:
                cart[pid][0] += 1
        elif action == "decrease":
            if pid in cart:
                cart[pid][0] -= 1
                if cart[pid][0] <= 0:
                    del cart[pid]
        elif action == "remove":
            cart.pop(pid, None)
        elif action == "clear":
            cart.clear()
    lines = {(u, p): v for u, cart in carts.items() for p, v in cart.items()}
    return lines, verdicts


def admit(lines, stock):
    """lines: dicts with checkout_id, line_seq, product_id, quantity, price.

    stock: {product_id: units}.  Returns {checkout_id: (accepted, reason, total)}.
    """
    by_checkout = {}
    for line in lines:
        by_checkout.setdefault(line["checkout_id"], []).append(line)
    left = dict(stock)
    out = {}
    for cid in sorted(by_checkout):
        rows = sorted(by_checkout[cid], key=lambda r: r["line_seq"])
        total = sum((r["price"] * r["quantity"] for r in rows), Decimal(0))
        if any(r["quantity"] <= 0 for r in rows):
            out[cid] = (False, "INVALID_QUANTITY", None)
            continue
        if total > MAX_TOTAL:
            out[cid] = (False, "TOTAL_TOO_LARGE", None)
            continue
        demand = {}
        for r in rows:
            demand[r["product_id"]] = demand.get(r["product_id"], 0) + r["quantity"]
        reason = None
        for r in rows:
            pid = r["product_id"]
            if pid not in left:
                reason = "NOT_FOUND"
                break
            if demand[pid] > left[pid]:
                reason = "OUT_OF_STOCK"
                break
        if reason is None:
            for pid, units in demand.items():
                left[pid] -= units
            out[cid] = (True, None, total)
        else:
            out[cid] = (False, reason, None)
    return out


def replay_shop(forms, lines, stock, ordered):
    """Forms and checkouts one at a time, by time.

    forms: dicts with seq, ts, action, id, quantity (typed).  lines: as for
    :func:`admit`, with ts.  stock: {product_id: units}.  ordered: products of
    earlier orders.  Returns (decisions, units left, refused deletes by seq).
    """
    left, sold, out, refused = dict(stock), set(ordered), {}, []
    by_checkout = {}
    for line in lines:
        by_checkout.setdefault(line["checkout_id"], []).append(line)
    events = [(f["ts"], 0, f["seq"], f) for f in forms]
    events += [(min(r["ts"] for r in rows), 1, cid, rows) for cid, rows in by_checkout.items()]
    for _, is_checkout, key, event in sorted(events, key=lambda e: e[:3]):
        if is_checkout:
            out |= admit(event, left)
            if out[key][0]:
                for row in event:
                    left[row["product_id"]] -= row["quantity"]
                    sold.add(row["product_id"])
        elif event["id"] in left and event["action"] == "update":
            left[event["id"]] = event["quantity"]
        elif event["id"] in left and event["action"] == "delete":
            if event["id"] in sold:
                refused.append(key)
            else:
                del left[event["id"]]
    return out, left, sorted(refused)
