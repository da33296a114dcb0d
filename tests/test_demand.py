"""Forecasts: steady sellers are met, and past weeks are forecast better than by their last four weeks."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from retail_spark import schemas
from retail_spark.operators.demand import demand_forecast
from retail_spark.sources.tables import ShopTables


def test_steady_and_unsold_products(spark):
    days = 400
    orders = [(d, 1, dt.datetime(2024, 1, 1, 12) + dt.timedelta(d), Decimal(0), "Completed") for d in range(days)]
    items = [(d, d, 1, 3, Decimal(1)) for d in range(days)]
    products = spark.createDataFrame([(1, "steady", 1, Decimal(1), None), (2, "unsold", 1, Decimal(1), None)], schemas.PRODUCTS)
    orders, items = spark.createDataFrame(orders, schemas.SHOP_ORDERS), spark.createDataFrame(items, schemas.ORDER_ITEMS)
    found = sorted(demand_forecast(products, orders, items).collect())
    assert [(r.product_id, r.week) for r in found] == [(p, w) for p in (1, 2) for w in (1, 2, 3, 4)]
    assert all(abs(r.units - 21) < 0.1 if r.product_id == 1 else r.units == 0 for r in found)
    assert [r.first_day for r in found[:2]] == [dt.date(2025, 2, 4), dt.date(2025, 2, 11)]
    assert demand_forecast(products, orders.limit(0), items).count() == 0


def test_forecast_beats_repeating_the_last_weeks(spark, sf001):
    t = ShopTables(spark, sf001)
    latest = t.shop_orders.agg(F.max("order_date").cast("string")).first()[0]
    past = t.shop_orders.where(F.col("order_date") < F.lit(latest).cast("timestamp_ntz") - F.expr("interval 28 days")).cache()
    forecast = demand_forecast(t.products, past, t.order_items)
    end = F.lit(past.agg(F.max(F.to_date("order_date")).cast("string")).first()[0]).cast("date")
    sold = (t.order_items.join(t.shop_orders.where("lower(status) = 'completed'"), "order_id")
            .withColumn("_week", F.ceil(F.date_diff("order_date", end) / 7)))
    actual = sold.where("_week between 1 and 4").groupBy("product_id", F.col("_week").cast("int").alias("week")).agg(F.sum("quantity").alias("_sold"))
    recent = sold.where("_week between -3 and 0").groupBy("product_id").agg((F.sum("quantity") / 4).alias("_recent"))
    both = forecast.join(actual, ["product_id", "week"], "left").join(recent, "product_id", "left").fillna(0, ["_sold", "_recent"])
    ours, naive = both.agg(F.sum(F.pow(F.col("units") - F.col("_sold"), 2)), F.sum(F.pow(F.col("_recent") - F.col("_sold"), 2))).first()
    assert ours < naive
