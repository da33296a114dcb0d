"""Physical plans: filters reach the scan, no Cartesian products, no Python in JVM-only jobs."""

from retail_spark.plans import analytics, carts, catalog, orders


def plan_text(df):
    """The formatted physical plan, as ``df.explain("formatted")`` prints it."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_report_filters_reach_the_parquet_scan(spark, sf001):
    text = plan_text(orders.order_report(spark, sf001))
    blocks = [b for b in text.split("\n\n") if "shop_orders.parquet" in b and "Scan parquet" in b]
    assert blocks and all("GreaterThanOrEqual(order_date" in b and "LessThan(order_date" in b for b in blocks)
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_scans_read_only_needed_columns(spark, sf001):
    text = plan_text(orders.orders_by_customer(spark, sf001))
    assert "ReadSchema: struct<id:bigint,username:string,email:string>" in text


def test_jvm_only_jobs_run_no_python(spark, sf001):
    for job in (orders.order_report, orders.nest_orders, catalog.search_products, carts.cart_totals,
                carts.validate_carts, analytics.product_sales_daily, analytics.integrity_audit,
                carts.increase_cart_lines):
        text = plan_text(job(spark, sf001))
        assert "Python" not in text and "ArrowEvalPython" not in text, job.__name__
        assert "CartesianProduct" not in text, job.__name__
