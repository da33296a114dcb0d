"""Approximate jobs stay within their stated error of the exact answers."""

import math

from compare import duckdb_connection
from retail_spark.plans import analytics


def test_buyers_per_product_within_error(spark, sf001):
    exact = dict(duckdb_connection(sf001).execute("""
        SELECT i.product_id, count(DISTINCT o.user_id) FROM order_items i
        JOIN shop_orders o ON o.order_id = i.order_id WHERE o.user_id IS NOT NULL GROUP BY i.product_id""").fetchall())
    got = {r.product_id: r.buyers_estimate for r in analytics.approx_buyers_per_product(spark, sf001).collect()}
    assert set(got) == set(exact)
    errors = [abs(got[k] - v) / v for k, v in exact.items()]
    assert max(errors) <= 0.10
    assert sum(e <= 0.04 for e in errors) >= 0.95 * len(errors)


def test_daily_cart_users_within_error(spark, sf001):
    exact = {d: (c, u) for d, c, u in duckdb_connection(sf001).execute("""
        SELECT CAST(ts AS DATE), count(DISTINCT seq), count(DISTINCT user_id) FROM cart_events GROUP BY 1""").fetchall()}
    got = {r.day: (r.commands, r.users_estimate) for r in analytics.approx_daily_cart_users(spark, sf001).collect()}
    assert set(got) == set(exact)
    assert all(got[d][0] == exact[d][0] for d in exact)
    errors = [abs(got[d][1] - exact[d][1]) / exact[d][1] for d in exact]
    assert max(errors) <= 0.10
    assert sum(e <= 0.04 for e in errors) >= 0.95 * len(errors)


def _nearest_rank(values, p):
    p = min(max(p, 0.0), 1.0)
    return values[max(0, math.ceil(p * len(values)) - 1)]


def test_order_value_percentiles_within_rank_error(spark, sf001):
    con = duckdb_connection(sf001)
    months = {}
    for month, total in con.execute("""
            SELECT CAST(date_trunc('month', order_date) AS DATE), total_amount FROM shop_orders
            WHERE lower(status) = 'completed'""").fetchall():
        months.setdefault(month, []).append(total)
    rows = analytics.order_value_percentiles(spark, sf001).collect()
    assert {r.month for r in rows} == set(months)
    for r in rows:
        values = sorted(months[r.month])
        assert r.orders == len(values)
        for p, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert got in values
            assert _nearest_rank(values, p - 0.01) <= got <= _nearest_rank(values, p + 0.01)
