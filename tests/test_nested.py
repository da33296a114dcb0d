"""Jobs returning nested items, compared with list aggregation in DuckDB."""

from compare import diff, duckdb_connection, rows_of_spark, rows_of_sql
from retail_spark.plans import accounts, carts, orders

ITEMS = """
  (SELECT coalesce(list(struct_pack(product_id := i.product_id, product_name := p.product_name,
                                    quantity := i.quantity, price := i.price_at_time_of_purchase)
                        ORDER BY i.item_id) FILTER (WHERE i.item_id IS NOT NULL), [])
   FROM order_items i LEFT JOIN products p ON p.id = i.product_id WHERE i.order_id = o.order_id)
"""


def check(spark, base, job, sql):
    con = duckdb_connection(base)
    got, want = rows_of_spark(job(spark, base)), rows_of_sql(con, sql)
    assert got == want, diff(got, want)


def test_nest_orders(spark, sf001):
    check(spark, sf001, orders.nest_orders, f"""
        SELECT o.order_id, o.total_amount, o.order_date, nullif(o.status, '') AS status, o.user_id, {ITEMS} AS items
        FROM shop_orders o""")


def test_order_report(spark, sf001):
    check(spark, sf001, orders.order_report, f"""
        SELECT o.order_id, o.total_amount, o.order_date, nullif(o.status, ''), u.id, nullif(u.username, ''),
               nullif(u.email, ''), nullif(u.address, ''), {ITEMS} AS items
        FROM shop_orders o JOIN shop_users u ON u.id = o.user_id
        WHERE lower(o.status) = 'completed' AND o.order_date >= TIMESTAMP '2025-01-01'
          AND o.order_date < TIMESTAMP '2025-07-01'
          AND (lower(u.username) LIKE '%mar%' OR lower(u.email) LIKE '%mar%')""")


def test_order_report_is_sorted_newest_first(spark, sf001):
    rows = orders.order_report(spark, sf001).collect()
    keys = [(r.order_date, r.order_id) for r in rows]
    assert keys == sorted(keys, reverse=True)


def test_customer_order_history(spark, sf001):
    check(spark, sf001, orders.customer_order_history, f"""
        SELECT o.user_id, o.order_id, o.total_amount, o.order_date, {ITEMS} AS items
        FROM shop_orders o WHERE o.user_id IN (SELECT id FROM shop_users)""")
    rows = orders.customer_order_history(spark, sf001).collect()
    keys = [(r.user_id, -r.order_date.timestamp(), -r.order_id) for r in rows]
    assert keys == sorted(keys)


def test_order_detail_for_owner(spark, sf001):
    check(spark, sf001, orders.order_detail_for_owner, f"""
        SELECT o.user_id AS requester_id, o.order_id, o.total_amount, o.order_date, {ITEMS} AS items
        FROM shop_orders o WHERE o.user_id IN (SELECT id FROM shop_users)""")


def test_validate_carts(spark, sf001):
    check(spark, sf001, carts.validate_carts, """
        WITH s AS (
          SELECT l.checkout_id, l.line_seq, l.product_id,
                 CASE WHEN p.id IS NULL THEN '#' || CAST(l.product_id AS VARCHAR) ELSE p.product_name END AS product_name,
                 l.quantity AS requested, CAST(coalesce(p.quantity, 0) AS INTEGER) AS available
          FROM checkout_lines l LEFT JOIN products p ON p.id = l.product_id
          WHERE l.quantity > coalesce(p.quantity, 0))
        SELECT c.checkout_id, count(s.line_seq) = 0 AS ok,
               coalesce(list(struct_pack(product_id := s.product_id, product_name := s.product_name,
                                         requested := s.requested, available := s.available)
                        ORDER BY s.line_seq) FILTER (WHERE s.line_seq IS NOT NULL), []) AS insufficient
        FROM (SELECT DISTINCT checkout_id FROM checkout_lines) c LEFT JOIN s ON s.checkout_id = c.checkout_id
        GROUP BY c.checkout_id""")


def test_shared_email_accounts(spark, sf001):
    check(spark, sf001, accounts.shared_email_accounts, """
        SELECT lower(email), count(*), min(id), list(id ORDER BY id)
        FROM shop_users GROUP BY lower(email) HAVING count(*) >= 2""")
