"""Large tables are dealt to more tasks, so the memory of a task does not grow with the table."""

import pytest

from retail_spark.operators import common
from retail_spark.operators.analytics import approx_buyers_per_product, bought_together
from retail_spark.operators.integrity import check_constraints

ITEMS = ["id AS item_id", "id DIV 4 AS order_id", "id % 4 + id DIV 400 AS product_id", "1 AS quantity", "1.00 AS price_at_time_of_purchase"]
ORDERS = ["id AS order_id", "id AS user_id", "TIMESTAMP_NTZ'2025-01-01' AS order_date", "4.00 AS total_amount", "'completed' AS status"]


@pytest.fixture()
def small_tasks(monkeypatch):
    monkeypatch.setattr(common, "TASK_ROWS", 50)


def most_rows(df) -> int:
    return max(df.rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect())


def test_pairs_are_dealt_by_their_number(spark, small_tasks):
    orders, items = spark.range(1000).selectExpr(*ORDERS), spark.range(4000).selectExpr(*ITEMS)
    found = bought_together(orders, items)
    assert found.rdd.getNumPartitions() >= 6000 // 50
    best = {(r.product_id, r.position): (r.companion_id, r.orders_together, r.share) for r in found.collect()}
    assert best[0, 1] == (1, 100, 1.0)
    assert best[3, 1] == (2, 300, 0.75)
    assert best[3, 2] == (4, 300, 0.75)


def test_keys_are_dealt_by_the_size_of_their_table(spark, small_tasks):
    items = spark.range(4000).selectExpr(*ITEMS)
    tables = {"shop_orders": spark.range(1000).selectExpr(*ORDERS), "order_items": items.union(items.where("item_id < 900")),
              "cart_items": spark.range(5).selectExpr("id", "id AS user_id", "id AS product_id", "1 AS quantity"),
              "products": spark.range(20), "shop_users": spark.range(10)}
    found = check_constraints(tables).where("rule = 'pk'")
    assert found.count() == 900
    assert most_rows(found) < 50


def test_rarely_bought_products_need_little_memory(spark):
    """Each product has one buyer: a sketch of full size for each would take 200 MB."""
    items = spark.range(20_000).selectExpr("id AS order_id", "id AS product_id")
    found = approx_buyers_per_product(spark.range(20_000).selectExpr("id AS order_id", "id AS user_id"), items)
    assert found.where("buyers_estimate = 1").count() == 20_000
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = found.select("*")._jdf.queryExecution()
        plan.toRdd().count()
        left, peak = [plan.executedPlan()], 0
        while left:
            node = left.pop()
            if node.metrics().contains("peakMemory") and "Aggregate" in node.nodeName():
                peak = max(peak, node.metrics().apply("peakMemory").value())
            left += [node.children().apply(i) for i in range(node.children().size())]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert peak < 100 << 20
