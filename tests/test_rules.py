"""Shop rules on small hand-built tables, including odd rows.

All names, e-mail addresses, passwords and orders below are made up for the tests.
"""

import datetime as dt
import hashlib
from decimal import Decimal


from retail_spark import schemas
from retail_spark.operators import accounts, carts, catalog, checkout, orders


def D(x):
    return Decimal(x)


def products_df(spark, rows):
    return spark.createDataFrame(rows, schemas.PRODUCTS)


def test_search_trims_the_term_and_keeps_wildcards(spark):
    p = products_df(spark, [(1, "Oat Milk", 3, D("1.00"), None), (2, "Rye Bread", 0, D("2.00"), None),
                            (3, None, 1, D("1.00"), None), (4, "Crème fraîche", 1, D("1.00"), None),
                            (5, "50% off \\ deal", 1, D("1.00"), None)])
    ids = lambda term: sorted(r.id for r in catalog.search_products(p, term).collect())
    assert ids(" MILK ") == [1]
    assert ids("r_e") == [2]
    assert ids("  ") == [1, 2, 3, 4, 5]
    assert ids("creme") == []
    assert ids("CRÈME") == [4]
    assert ids("\\") == [5]


def test_bare_end_date_covers_the_whole_day(spark):
    rows = [(1, 1, dt.datetime(2025, 3, 1, 23, 59, 59, 500000), D("1.00"), "completed"),
            (2, 1, dt.datetime(2025, 3, 2, 0, 0, 0), D("1.00"), "completed"),
            (3, 1, dt.datetime(2025, 2, 28, 23, 59, 59), D("1.00"), "completed")]
    o = spark.createDataFrame(rows, schemas.SHOP_ORDERS)
    got = sorted(r.order_id for r in orders.filter_orders_by_date(o, "2025-03-01", "2025-03-01").collect())
    assert got == [1]
    got = sorted(r.order_id for r in orders.filter_orders_by_date(o, None, "2025-03-01 23:59:59").collect())
    assert got == [3]


def test_status_filter_ignores_case_but_not_spaces(spark):
    rows = [(1, 1, dt.datetime(2025, 1, 1), D("1.00"), "Cancelled"),
            (2, 1, dt.datetime(2025, 1, 1), D("1.00"), " cancelled"),
            (3, 1, dt.datetime(2025, 1, 1), D("1.00"), None)]
    o = spark.createDataFrame(rows, schemas.SHOP_ORDERS)
    assert [r.order_id for r in orders.filter_orders_by_status(o, "cancelled").collect()] == [1]
    assert orders.filter_orders_by_status(o, "").count() == 3


def _report_tables(spark):
    users = spark.createDataFrame([(1, "Mara", "mara@x.example", "h", "", None, "user")], schemas.SHOP_USERS)
    o = spark.createDataFrame([
        (7, 1, dt.datetime(2025, 3, 1, 10), D("9.99"), "completed"),
        (8, 1, dt.datetime(2025, 3, 1, 10), D("5.00"), "completed"),
        (9, None, dt.datetime(2025, 3, 2), D("1.00"), "completed"),
        (10, 404, dt.datetime(2025, 3, 2), D("1.00"), "completed")], schemas.SHOP_ORDERS)
    items = spark.createDataFrame([(81, 8, 5, 2, D("1.25")), (80, 8, 6, 1, D("2.50")), (90, 9, 5, 1, D("1.00"))],
                                  schemas.ORDER_ITEMS)
    p = products_df(spark, [(5, "Oat Milk", 3, D("1.00"), None)])
    return o, items, p, users


def test_report_nests_items_keeps_stored_totals_and_sorts_newest_first(spark):
    o, items, p, users = _report_tables(spark)
    rows = orders.order_report(o, items, p, users).collect()
    assert [r.order_id for r in rows] == [10, 9, 8, 7]
    by_id = {r.order_id: r for r in rows}
    assert by_id[7].items == [] and by_id[7].total_amount == D("9.99")
    assert [(i.product_id, i.product_name) for i in by_id[8].items] == [(6, None), (5, "Oat Milk")]
    assert by_id[9].user_id is None and by_id[10].user_id is None
    assert by_id[8].shipping_address is None


def test_customer_filter_drops_guest_and_dangling_orders(spark):
    o, items, p, users = _report_tables(spark)
    rows = orders.order_report(o, items, p, users, customer="MAR").collect()
    assert sorted(r.order_id for r in rows) == [7, 8]
    formatted = orders.format_order_report(orders.order_report(o, items, p, users)).collect()
    texts = {r.order_id: r for r in formatted}
    assert texts[9].customer_text == "Guest" and texts[9].email_text == "-"
    assert texts[8].items_text == " x 1 (@ $2.50); Oat Milk x 2 (@ $1.25)"
    assert texts[7].order_date_text == "3/1/2025, 10:00:00 AM" and texts[7].total_text == "$9.99"


def test_order_page_is_only_for_its_owner(spark):
    o, items, p, users = _report_tables(spark)
    requests = spark.createDataFrame([(1, 7), (2, 7), (404, 10)], "requester_id bigint, order_id bigint")
    rows = orders.order_detail(o, items, p, users, requests).collect()
    assert [(r.requester_id, r.order_id) for r in rows] == [(1, 7)]


def test_add_rules(spark):
    p = products_df(spark, [(1, "A", 5, D("2.00"), None)])
    events = spark.createDataFrame([
        (1, None, 9, 1, "add", 4), (2, None, 9, 1, "add", 3), (3, None, 9, 1, "add", 1),
        (4, None, 8, 1, "add", 0), (5, None, 8, 1, "add", None), (6, None, 8, 1, "add", -2),
        (7, None, 8, 2, "add", 1), (8, None, 8, None, "add", 1)], schemas.CART_EVENTS)
    start = spark.createDataFrame([], "user_id bigint, product_id bigint, quantity int")
    got = {r.seq: (r.accepted, r.reason, r.line_quantity) for r in carts.add_to_carts(start, events, p).collect()}
    assert got == {1: (True, None, 4), 2: (False, "OUT_OF_STOCK", None), 3: (True, None, 5),
                   4: (True, None, 1), 5: (True, None, 2), 6: (False, "INVALID_QUANTITY", None),
                   7: (False, "NOT_FOUND", None), 8: (False, "NOT_FOUND", None)}


def test_increase_never_creates_and_decrease_drops_at_zero(spark):
    p = products_df(spark, [(1, "A", 5, D("2.00"), None), (2, "B", 1, D("2.00"), None)])
    lines = spark.createDataFrame([(9, 2, 1)], "user_id bigint, product_id bigint, quantity int")
    events = spark.createDataFrame([(1, None, 9, 1, "increase", None), (2, None, 9, 2, "increase", None),
                                    (3, None, 9, 2, "decrease", None), (3, None, 9, 2, "decrease", None)],
                                   schemas.CART_EVENTS)
    assert [tuple(r) for r in carts.increase_cart_lines(lines, events, p).collect()] == [(9, 2, 1)]
    assert carts.decrease_cart_lines(lines, events).count() == 0


def test_replay_clear_then_add(spark):
    p = products_df(spark, [(1, "A", 5, D("2.00"), None)])
    events = spark.createDataFrame([(1, None, 9, 1, "add", 2), (2, None, 9, None, "clear", None),
                                    (3, None, 9, 1, "increase", None), (4, None, 9, 1, "add", 1)],
                                   schemas.CART_EVENTS)
    lines = carts.replay_carts(events, p).where("kind = 'line'").collect()
    assert [(r.product_id, r.quantity, r.added_seq) for r in lines] == [(1, 1, 4)]


def test_stock_check_counts_missing_products_as_empty(spark):
    p = products_df(spark, [(1, "A", 5, D("2.00"), None)])
    lines = spark.createDataFrame([(1, 1, None, 1, 1, 3, D("1.00")), (1, 1, None, 2, 1, 3, D("1.00")),
                                   (1, 1, None, 3, 99, 1, D("1.00"))], schemas.CHECKOUT_LINES)
    short = carts.stock_shortfalls(lines, p).collect()
    assert [(r.product_name, r.available) for r in short] == [("#99", 0)]
    verdict = carts.validate_carts(lines, p).collect()[0]
    assert not verdict.ok and [i.product_name for i in verdict.insufficient] == ["#99"]


def test_selection_falls_back_to_the_whole_cart(spark):
    p = products_df(spark, [(1, "A", 5, D("2.00"), None), (2, "B", 5, D("3.00"), None)])
    cart = spark.createDataFrame([(10, 9, 1, 1, None), (11, 9, 2, 2, None)], schemas.CART_ITEMS)
    sel = spark.createDataFrame([(100, 9, None, 7), (100, 9, None, 7), (101, 9, None, 2), (102, 8, None, None)],
                                schemas.CHECKOUT_SELECTIONS)
    chosen, empty = carts.select_checkout_lines(sel, cart, p)
    got = sorted((r.checkout_id, r.line_seq, r.whole_cart) for r in chosen.collect())
    assert got == [(100, 10, True), (100, 11, True), (101, 11, False)]
    assert [r.checkout_id for r in empty.collect()] == [102]
    totals = {r.checkout_id: (r.selected_total, r.any_selected, r.all_selected)
              for r in carts.selected_totals(sel, cart, p).collect()}
    assert totals == {100: (D("0.00"), False, False), 101: (D("6.00"), True, False),
                      102: (D("0.00"), False, False)}


def test_admission_example_and_overflow(spark):
    p = products_df(spark, [(1, "A", 5, D("1.00"), None), (2, "B", 1, D("1.00"), None)])
    rows = [(1, 1, None, 1, 1, 3, D("1.00")), (1, 1, None, 2, 2, 2, D("1.00")),
            (2, 1, None, 3, 1, 4, D("1.00")), (3, 1, None, 4, 1, 2, D("1.00")),
            (4, 1, None, 5, 1, 1, D("1.00")), (4, 1, None, 6, 2, 1, D("1.00")),
            (5, 1, None, 7, 1, 2, D("99999999.99"))]
    lines = spark.createDataFrame(rows, schemas.CHECKOUT_LINES)
    got = {r.checkout_id: (r.accepted, r.reason) for r in checkout.admit_checkouts(lines, p).collect()}
    assert got == {1: (False, "OUT_OF_STOCK"), 2: (True, None), 3: (False, "OUT_OF_STOCK"),
                   4: (True, None), 5: (False, "TOTAL_TOO_LARGE")}
    decisions = checkout.admit_checkouts(lines, p)
    after = {r.id: r.quantity for r in checkout.decrement_stock(p, checkout.accepted_lines(lines, decisions)).collect()}
    assert after == {1: 0, 2: 0}


def test_status_changes_have_no_transition_rules(spark):
    o = spark.createDataFrame([(1, 1, dt.datetime(2025, 1, 1), D("1.00"), "completed")], schemas.SHOP_ORDERS)
    changes = spark.createDataFrame([(1, None, "cancel", 1, None), (2, None, "set", 1, "PENDING"),
                                     (3, None, "set", 0, "x"), (4, None, "set", 1, ""), (5, None, "set", 77, "done")],
                                    schemas.STATUS_CHANGES)
    nxt, rejected = orders.set_order_status(o, changes)
    assert [r.status for r in nxt.collect()] == ["pending"]
    assert sorted(r.seq for r in rejected.collect()) == [3, 4]


def test_registration_rules(spark):
    # Made-up sign-up forms; the passwords are invented for the test.
    forms = spark.createDataFrame([
        (1, None, "register", None, "a", "a@x", "abc", "", "1", None),
        (2, None, "register", None, "a", "a@x", "abcde", "addr", "1", None),
        (3, None, "register", None, "a", "a@x", "abcdef", "addr", "1", "admin"),
        (4, None, "register", None, "a", "a@x", "ab😀é", "addr", "1", None),
        (5, None, "register", None, " ", "a@x", "abcdef", "addr", "1", None)], schemas.ACCOUNT_REQUESTS)
    got = {r.seq: r.verdict for r in accounts.validate_registrations(forms).collect()}
    assert got == {1: "missing_field", 2: "short_password", 3: "valid", 4: "short_password", 5: "valid"}
    users = spark.createDataFrame([(10, "u", "u@x", "h", None, None, "user")], schemas.SHOP_USERS)
    outcomes, new_accounts = accounts.register_users(users, forms)
    rows = {r.seq: r for r in outcomes.collect()}
    assert rows[3].id == 13 and rows[3].role == "user"
    assert rows[3].password_hash == hashlib.sha1("abcdef".encode()).hexdigest()
    assert "password" not in outcomes.columns


def test_logins_pick_the_lowest_id_and_hide_hashes(spark):
    # Made-up accounts and credentials for the test.
    h = hashlib.sha1("secret1".encode()).hexdigest()
    users = spark.createDataFrame([(5, "a", "A@x.example", h.upper(), None, None, "admin"),
                                   (3, "b", "a@X.example", h, None, None, "user")], schemas.SHOP_USERS)
    attempts = spark.createDataFrame([
        (1, None, "login", None, None, "a@x.example", "secret1", None, None, None),
        (2, None, "login", None, None, " a@x.example", "secret1", None, None, None),
        (3, None, "login", None, None, "a@x.example", "", None, None, None)], schemas.ACCOUNT_REQUESTS)
    got = {r.seq: (r.outcome, r.user_id, r.is_admin) for r in accounts.match_logins(attempts, users).collect()}
    assert got == {1: ("ok", 3, False), 2: ("invalid", None, False), 3: ("missing_field", None, False)}
    assert "password" not in accounts.match_logins(attempts, users).columns


def test_profile_patch_keeps_blank_fields(spark):
    users = spark.createDataFrame([(1, "u", "u@x", "h", "Old Road", "1", "user")], schemas.SHOP_USERS)
    patches = spark.createDataFrame([
        (1, None, "patch", 1, None, None, None, "", "2", None),
        (2, None, "patch", 99, "x", None, None, None, None, None)], schemas.ACCOUNT_REQUESTS)
    nxt, unknown = accounts.patch_users(users, patches)
    row = nxt.collect()[0]
    assert (row.address, row.contact, row.password) == ("Old Road", "2", "h")
    assert [r.seq for r in unknown.collect()] == [2]


def test_form_numbers_parse_like_the_shop(spark):
    forms = spark.createDataFrame([
        (i, None, "add", None, "n", q, pr, "", None)
        for i, (q, pr) in enumerate([("12abc", "1.5kg"), ("3.9", ".5"), ("x", "$3"), (" 7", "1e2"),
                                     ("-2", "4,50"), ("1e3", " 7.25 "), (None, None), ("٣", "2.345")], start=1)],
        schemas.PRODUCT_CHANGES)
    got = {r.seq: (r.quantity, r.price, r.image) for r in catalog.normalize_product_forms(forms).collect()}
    assert got == {1: (12, D("1.50"), None), 2: (3, D("0.50"), None), 3: (0, D("0.00"), None),
                   4: (7, D("100.00"), None), 5: (-2, D("4.00"), None), 6: (1, D("7.25"), None),
                   7: (0, D("0.00"), None), 8: (0, D("2.35"), None)}


def test_delete_refuses_ordered_products_and_cleans_carts(spark):
    p = products_df(spark, [(1, "A", 5, D("1.00"), None), (2, "B", 5, D("1.00"), None)])
    items = spark.createDataFrame([(1, 1, 1, 1, D("1.00")), (2, 1, 77, 1, D("1.00"))], schemas.ORDER_ITEMS)
    cart = spark.createDataFrame([(1, 9, 2, 1, None), (2, 9, 1, 1, None)], schemas.CART_ITEMS)
    forms = spark.createDataFrame([(1, None, "delete", 1, None, None, None, None, None),
                                   (2, None, "delete", 2, None, None, None, None, None),
                                   (3, None, "update", 2, "late", "1", "1", None, None),
                                   (4, None, "delete", 77, None, None, None, None, None)], schemas.PRODUCT_CHANGES)
    result = catalog.maintain_catalog(p, items, cart, forms)
    assert [r.id for r in result["products"].collect()] == [1]
    assert [r.id for r in result["cart_items"].collect()] == [2]
    assert [(r.seq, r.reason) for r in result["refused"].collect()] == [(1, "ordered")]
    assert [(r.seq, r.reason) for r in result["ignored"].orderBy("seq").collect()] == [(3, "deleted_id"), (4, "unknown_id")]


def test_upsert_sets_absolute_quantities(spark):
    users = spark.createDataFrame([(9, "u", "u@x", "h", None, None, "user")], schemas.SHOP_USERS)
    p = products_df(spark, [(1, "A", 5, D("1.00"), None), (2, "B", 5, D("1.00"), None), (3, "C", 5, D("1.00"), None)])
    cart = spark.createDataFrame([(10, 9, 1, 1, None), (11, 9, 2, 1, None)], schemas.CART_ITEMS)
    events = spark.createDataFrame([(1, None, 9, 1, "add", 4), (2, None, 9, 2, "add", 0), (3, None, 9, 3, "add", 2),
                                    (4, None, 8, 3, "add", 2)], schemas.CART_EVENTS)
    nxt, rejected = carts.upsert_cart_items(cart, events, users, p)
    assert sorted((r.id, r.product_id, r.quantity) for r in nxt.collect()) == [(10, 1, 4), (14, 3, 2)]
    assert [(r.seq, r.reason) for r in rejected.collect()] == [(4, "unknown_user")]


def test_constraint_audit_lists_each_breach(spark):
    o = spark.createDataFrame([(1, None, dt.datetime(2025, 1, 1), D("1.00"), None),
                               (1, None, dt.datetime(2025, 1, 1), D("1.00"), "x")], schemas.SHOP_ORDERS)
    items = spark.createDataFrame([(1, 2, 3, 1, D("1.00"))], schemas.ORDER_ITEMS)
    cart = spark.createDataFrame([(1, 9, 3, 1, None), (2, 9, 3, 1, None)], schemas.CART_ITEMS)
    p = products_df(spark, [])
    users = spark.createDataFrame([], schemas.SHOP_USERS)
    from retail_spark.operators.integrity import check_constraints
    got = sorted(tuple(r) for r in check_constraints({"shop_orders": o, "order_items": items, "cart_items": cart,
                                                      "products": p, "shop_users": users}).collect())
    assert ("shop_orders", "pk", 1, "order_id") in got
    assert ("shop_orders", "not_null", 1, "status") in got
    assert ("order_items", "fk", 1, "order_id") in got and ("order_items", "fk", 1, "product_id") in got
    assert ("cart_items", "unique_cart", 1, "user_id,product_id") in got
    assert ("cart_items", "fk", 2, "user_id") in got


def test_mixed_cart_feeds_take_the_first_alias(spark):
    # Made-up client payloads in three shapes.
    raw = spark.createDataFrame([
        (1, 9, '{"id": 5, "name": "Oat", "price": "2.5", "img": "a.png"}', "2"),
        (2, 9, '{"ID": 6, "title": "Rye", "unit_price": 3}', "0"),
        (3, 9, '{"productId": 7, "productName": "Tea", "photo": "t.png"}', "lots"),
        (4, 9, '{"id": 8, "ID": 9}', None)],
        "seq bigint, user_id bigint, product string, quantity string")
    got = {r.seq: (r.product_id, r.product_name, r.price, r.image, r.quantity)
           for r in carts.normalize_cart_lines(raw).collect()}
    assert got == {1: (5, "Oat", D("2.50"), "a.png", 2), 2: (6, "Rye", D("3.00"), None, 1),
                   3: (7, "Tea", D("0.00"), "t.png", 1), 4: (8, "", D("0.00"), None, 1)}


def test_back_office_order_lookup_skips_the_owner_check(spark):
    o, items, p, users = _report_tables(spark)
    requests = spark.createDataFrame([(2, 8), (2, 999)], "requester_id bigint, order_id bigint")
    rows = orders.order_detail(o, items, p, users, requests, check_owner=False).collect()
    assert [(r.requester_id, r.order_id, r.user_id, r.status, len(r.items)) for r in rows] == [(2, 8, 1, "completed", 2)]
