"""Dashboard, audit and approximate-count jobs over the shop tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retail_spark.operators import analytics as ops
from retail_spark.operators import demand
from retail_spark.operators.checkout import admit_checkouts
from retail_spark.operators.integrity import check_constraints
from retail_spark.sources.tables import ShopTables


def order_total_audit(spark: SparkSession, base: str) -> DataFrame:
    """Orders whose stored total differs from the sum of their lines."""
    t = ShopTables(spark, base)
    return ops.order_total_audit(t.shop_orders, t.order_items)


def product_sales_daily(spark: SparkSession, base: str) -> DataFrame:
    """Units, revenue and orders per product and day over completed orders."""
    t = ShopTables(spark, base)
    return ops.product_sales_daily(t.shop_orders, t.order_items)


def customer_spend(spark: SparkSession, base: str) -> DataFrame:
    """Orders placed, completed spend and latest order date per account."""
    t = ShopTables(spark, base)
    return ops.customer_spend(t.shop_users, t.shop_orders)


def order_status_daily(spark: SparkSession, base: str) -> DataFrame:
    """Order counts and stored amounts per day and status, for the admin dashboard."""
    return ops.order_status_daily(ShopTables(spark, base).shop_orders)


def checkout_price_drift(spark: SparkSession, base: str) -> DataFrame:
    """Checkout lines whose cart price differs from today's catalog price."""
    t = ShopTables(spark, base)
    return ops.checkout_price_drift(t.checkout_lines, t.products)


def checkout_rejection_summary(spark: SparkSession, base: str) -> DataFrame:
    """Accepted and rejected checkouts per day and reason, with their amounts."""
    t = ShopTables(spark, base)
    decisions = admit_checkouts(t.checkout_lines, t.products)
    return ops.checkout_rejection_summary(decisions, t.checkout_lines)


def product_cart_demand(spark: SparkSession, base: str) -> DataFrame:
    """Add-to-cart demand per product against the stock on hand."""
    t = ShopTables(spark, base)
    return ops.product_cart_demand(t.cart_events, t.products)


def approx_buyers_per_product(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct registered buyers per product."""
    t = ShopTables(spark, base)
    return ops.approx_buyers_per_product(t.shop_orders, t.order_items)


def order_value_percentiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of completed order totals per month."""
    return ops.order_value_percentiles(ShopTables(spark, base).shop_orders)


def approx_daily_cart_users(spark: SparkSession, base: str) -> DataFrame:
    """Commands and approximate distinct users per day of the cart log."""
    return ops.approx_daily_cart_users(ShopTables(spark, base).cart_events)


def integrity_audit(spark: SparkSession, base: str) -> DataFrame:
    """Rows of the five shop tables that break a key, uniqueness, not-null or foreign-key rule."""
    t = ShopTables(spark, base)
    return check_constraints({name: getattr(t, name) for name in
                              ["shop_orders", "order_items", "cart_items", "products", "shop_users"]})


def top_products_monthly(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Top products of each month by revenue over completed orders."""
    t = ShopTables(spark, base)
    return ops.top_products_monthly(t.shop_orders, t.order_items, k)


def cart_stock_pressure(spark: SparkSession, base: str) -> DataFrame:
    """Units held in saved carts against stock, per catalog product."""
    t = ShopTables(spark, base)
    return ops.cart_stock_pressure(t.cart_items, t.products)


def product_stock_outlook(spark: SparkSession, base: str, days: int = 30) -> DataFrame:
    """Stock, saved-cart units and recent sales per catalog product, flagging likely sell-outs."""
    t = ShopTables(spark, base)
    return ops.product_stock_outlook(t.shop_orders, t.order_items, t.cart_items, t.products, days)


def abandoned_carts(spark: SparkSession, base: str, days: int = 7) -> DataFrame:
    """Saved carts without an order in the days after their owner's last cart command, with their value."""
    t = ShopTables(spark, base)
    return ops.abandoned_carts(t.cart_items, t.cart_events, t.shop_orders, t.products, days)


def bought_together(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """The products most often bought in the same order, for every product sold."""
    t = ShopTables(spark, base)
    return ops.bought_together(t.shop_orders, t.order_items, k)


def customer_retention(spark: SparkSession, base: str) -> DataFrame:
    """Returning customers and revenue by first-purchase month and months since."""
    return ops.customer_retention(ShopTables(spark, base).shop_orders)


def cart_conversion(spark: SparkSession, base: str) -> DataFrame:
    """Shoppers who tried to put each product into their cart, and how many bought it within a week."""
    t = ShopTables(spark, base)
    return demand.cart_conversion(t.cart_events, t.shop_orders, t.order_items)


def price_period_sales(spark: SparkSession, base: str) -> DataFrame:
    """When each price of a product applied and how much sold a day at it."""
    t = ShopTables(spark, base)
    return demand.price_period_sales(t.product_changes, t.products, t.shop_orders, t.order_items)


def demand_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Expected units of every product in each of the next four weeks, for ordering stock."""
    t = ShopTables(spark, base)
    return demand.demand_forecast(t.products, t.shop_orders, t.order_items)
