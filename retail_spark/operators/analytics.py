"""Dashboards and audits over orders, carts and checkouts.

All of these are grouped aggregates whose partial aggregation runs before
the shuffle, so a hot product or a busy day is reduced map-side.  The
approximate ones use HyperLogLog sketches and Greenwald-Khanna quantile
summaries, which merge across partitions in bounded memory.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_spark import schemas
from retail_spark.functions.text import equals_ignore_case
from retail_spark.operators.common import task_count

#: Relative standard error asked of distinct-count sketches (the target is 2%).
DISTINCT_RSD = 0.01
#: Rank accuracy of the percentile summaries: rank error at most n / 10000.
PERCENTILE_ACCURACY = 10_000


def _completed(orders: DataFrame) -> DataFrame:
    return orders.where(equals_ignore_case(F.col("status"), "completed"))


def order_total_audit(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Orders whose stored total differs from the exact sum of their lines."""
    per = order_items.groupBy("order_id").agg(
        F.sum(F.col("quantity") * F.col("price_at_time_of_purchase")).alias("_sum"),
        F.count(F.lit(1)).alias("_n"))
    joined = orders.select("order_id", "total_amount").join(per, "order_id", "left")
    lines_total = F.coalesce(F.col("_sum"), F.lit(0)).cast(schemas.AMOUNT)
    return (joined.select("order_id", "total_amount", lines_total.alias("lines_total"),
                          F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("line_count"))
            .where(F.col("total_amount") != F.col("lines_total"))
            .withColumn("difference", (F.col("total_amount") - F.col("lines_total")).cast("decimal(21,2)")))


def product_sales_daily(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Units, revenue and distinct orders per product and day over completed orders."""
    done = _completed(orders).select("order_id", F.to_date("order_date").alias("day"))
    lines = order_items.join(done, "order_id", "inner")
    return lines.groupBy("product_id", "day").agg(
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum(F.col("quantity") * F.col("price_at_time_of_purchase")).cast(schemas.AMOUNT).alias("revenue"),
        F.count_distinct("order_id").alias("order_count"))


def customer_spend(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Per account: orders placed, completed spend and the latest order date."""
    done = equals_ignore_case(F.col("status"), "completed")
    per = orders.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.when(done, F.col("total_amount"))).alias("_spend"),
        F.max("order_date").alias("last_order_date"))
    return (users.select(F.col("id").alias("user_id")).join(per, "user_id", "left")
            .select("user_id", F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("order_count"),
                    F.coalesce(F.col("_spend"), F.lit(0)).cast(schemas.AMOUNT).alias("completed_spend"),
                    "last_order_date"))


def order_status_daily(orders: DataFrame) -> DataFrame:
    """Order count and stored amount per day and lower-cased status."""
    return (orders.groupBy(F.to_date("order_date").alias("day"), F.lower("status").alias("status"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum("total_amount").cast(schemas.AMOUNT).alias("amount")))


def checkout_price_drift(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Checkout lines whose cart price differs from today's catalog price."""
    catalog = products.select(F.col("id").alias("product_id"), F.col("price").alias("catalog_price"))
    return (lines.join(catalog, "product_id", "inner")
            .where(F.col("price") != F.col("catalog_price"))
            .select("line_seq", "checkout_id", "product_id", "price", "catalog_price",
                    (F.col("price") - F.col("catalog_price")).cast("decimal(11,2)").alias("difference")))


def checkout_rejection_summary(decisions: DataFrame, lines: DataFrame) -> DataFrame:
    """Checkouts and their line amounts per day of ``ts`` and reason (``ACCEPTED`` if accepted)."""
    amounts = lines.groupBy("checkout_id").agg(
        F.sum(F.col("price") * F.col("quantity")).alias("_amount"))
    tagged = decisions.join(amounts, "checkout_id", "left").select(
        F.to_date("ts").alias("day"),
        F.when(F.col("accepted"), F.lit("ACCEPTED")).otherwise(F.col("reason")).alias("reason"),
        "_amount")
    return tagged.groupBy("day", "reason").agg(
        F.count(F.lit(1)).alias("checkouts"),
        F.coalesce(F.sum("_amount"), F.lit(0)).cast("decimal(38,2)").alias("amount"))


def product_cart_demand(events: DataFrame, products: DataFrame) -> DataFrame:
    """Per product: add commands, units requested and the stock on hand."""
    adds = (events.where((F.col("action") == "add") & F.col("product_id").isNotNull())
            .groupBy("seq").agg(F.any_value("product_id").alias("product_id"),
                                F.any_value("quantity").alias("quantity")))
    q = F.col("quantity")
    units = F.when(q.isNull() | (q == 0), F.lit(1)).when(q < 0, F.lit(0)).otherwise(q)
    per = adds.groupBy("product_id").agg(F.count(F.lit(1)).alias("add_commands"),
                                         F.sum(units).cast("bigint").alias("units_requested"))
    catalog = products.select(F.col("id").alias("product_id"), F.col("quantity").alias("stock"),
                              F.lit(True).alias("_hit"))
    return (per.join(catalog, "product_id", "left")
            .select("product_id", "add_commands", "units_requested", "stock",
                    F.coalesce(F.col("_hit"), F.lit(False)).alias("in_catalog")))


def approx_buyers_per_product(orders: DataFrame, order_items: DataFrame,
                              rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate distinct registered buyers per product (HyperLogLog).

    The sketches start as short lists and grow with their buyers, so a large
    catalog of rarely bought products needs little memory.
    """
    tasks = task_count(order_items)
    buyers = orders.where(F.col("user_id").isNotNull()).select("order_id", "user_id").repartition(tasks, "order_id")
    sketch = F.hll_sketch_agg("user_id", math.ceil(2 * math.log2(1.04 / rsd)))  # standard error 1.04 / sqrt(registers)
    return (order_items.select("order_id", "product_id").repartition(tasks, "order_id").join(buyers, "order_id", "inner")
            .groupBy("product_id").agg(F.hll_sketch_estimate(sketch).alias("buyers_estimate")))


def order_value_percentiles(orders: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Approximate p50, p90 and p99 of completed order totals per month."""
    done = _completed(orders).select(F.trunc("order_date", "month").alias("month"), "total_amount")
    pct = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], accuracy)
    return (done.groupBy("month").agg(F.count(F.lit(1)).alias("orders"), pct.alias("_p"))
            .select("month", "orders", F.col("_p")[0].cast(schemas.MONEY).alias("p50"),
                    F.col("_p")[1].cast(schemas.MONEY).alias("p90"),
                    F.col("_p")[2].cast(schemas.MONEY).alias("p99")))


def approx_daily_cart_users(events: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Exact commands and approximate distinct users per day of ``ts``."""
    unique = events.groupBy("seq").agg(F.any_value("ts").alias("ts"), F.any_value("user_id").alias("user_id"))
    return (unique.groupBy(F.to_date("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("commands"),
                 F.approx_count_distinct("user_id", rsd).alias("users_estimate")))


def top_products_monthly(orders: DataFrame, order_items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best-selling products of each month by revenue over completed orders.

    Revenue is at purchase-time prices; ties go to the lower product id.
    Lines are aggregated per month and product before ranking, so the
    ranking window only sees one row per product and month.
    """
    done = _completed(orders).select("order_id", F.trunc("order_date", "month").alias("month"))
    per = (order_items.join(done, "order_id", "inner").groupBy("month", "product_id")
           .agg(F.sum("quantity").cast("bigint").alias("units"),
                F.sum(F.col("quantity") * F.col("price_at_time_of_purchase")).cast(schemas.AMOUNT).alias("revenue"),
                F.count_distinct("order_id").alias("orders")))
    rank = F.row_number().over(Window.partitionBy("month").orderBy(F.desc("revenue"), "product_id"))
    return (per.select("month", rank.alias("rank"), "product_id", "units", "revenue", "orders")
            .where(F.col("rank") <= k))


def cart_stock_pressure(cart_items: DataFrame, products: DataFrame) -> DataFrame:
    """Per catalog product: units held in saved carts against the stock on hand.

    Carts reserve no stock, so ``oversubscribed`` flags products whose saved
    units exceed stock: checkouts of some of those carts will be rejected.
    """
    held = cart_items.groupBy("product_id").agg(
        F.sum("quantity").cast("bigint").alias("_units"), F.count_distinct("user_id").alias("_carts"))
    joined = products.select(F.col("id").alias("product_id"), "product_name",
                             F.col("quantity").alias("stock")).join(held, "product_id", "left")
    units = F.coalesce(F.col("_units"), F.lit(0)).cast("bigint")
    return joined.select("product_id", "product_name", "stock", units.alias("saved_units"),
                         F.coalesce(F.col("_carts"), F.lit(0)).cast("bigint").alias("carts"),
                         (units > F.coalesce(F.col("stock"), F.lit(0))).alias("oversubscribed"))


def product_stock_outlook(orders: DataFrame, order_items: DataFrame, cart_items: DataFrame,
                          products: DataFrame, days: int = 30) -> DataFrame:
    """Per catalog product: stock, units held in saved carts and recent sales.

    Recent sales are the units of completed orders in the ``days`` days up
    to the latest order date in the data (inclusive), so the report is the
    same whenever it is run.  ``sells_out`` flags products whose saved-cart
    units plus recent sales exceed the stock on hand.
    """
    latest = orders.agg(F.max("order_date")).first()[0]
    if latest is None:
        recent = orders.where(F.lit(False)).select("order_id")
    else:
        since = F.lit(latest.isoformat(sep=" ")).cast("timestamp_ntz") - F.expr(f"INTERVAL {int(days)} DAYS")
        recent = _completed(orders).where(F.col("order_date") > since).select("order_id")
    sold = (order_items.join(recent, "order_id", "left_semi").groupBy("product_id")
            .agg(F.sum("quantity").cast("bigint").alias("_sold")))
    held = cart_items.groupBy("product_id").agg(F.sum("quantity").cast("bigint").alias("_held"))
    joined = (products.select(F.col("id").alias("product_id"), "product_name", F.col("quantity").alias("stock"))
              .join(held, "product_id", "left").join(sold, "product_id", "left"))
    held_units = F.coalesce(F.col("_held"), F.lit(0)).cast("bigint")
    sold_units = F.coalesce(F.col("_sold"), F.lit(0)).cast("bigint")
    return joined.select("product_id", "product_name", "stock", held_units.alias("saved_units"),
                         sold_units.alias("recent_units_sold"),
                         (held_units + sold_units > F.coalesce(F.col("stock"), F.lit(0))).alias("sells_out"))


def abandoned_carts(cart_items: DataFrame, events: DataFrame, orders: DataFrame, products: DataFrame,
                    days: int = 7) -> DataFrame:
    """Saved carts whose owner ordered nothing within ``days`` days of their last cart command.

    Now is the latest command time in the log; owners whose waiting time is
    not over yet are left out, and so are owners without any command.  Carts are
    valued at current catalog prices, a missing product at nothing.
    """
    wait = F.expr(f"INTERVAL {int(days)} DAYS")
    last = events.groupBy("user_id").agg(F.max("ts").alias("last_command"))
    now = events.agg(F.max("ts").cast("string")).first()[0]
    due = last.where(F.col("last_command") + wait <= F.lit(now).cast("timestamp_ntz"))
    bought = orders.select(F.col("user_id").alias("_buyer"), "order_date")
    idle = due.join(bought, (F.col("user_id") == F.col("_buyer")) & (F.col("order_date") >= F.col("last_command"))
                    & (F.col("order_date") <= F.col("last_command") + wait), "left_anti")
    priced = cart_items.join(products.select(F.col("id").alias("product_id"), "price"), "product_id", "left")
    carts = priced.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.coalesce(F.sum(F.col("quantity") * F.col("price")), F.lit(0)).cast(schemas.AMOUNT).alias("cart_value"))
    return idle.join(carts, "user_id").select("user_id", "last_command", "line_count", "cart_value")


def bought_together(orders: DataFrame, order_items: DataFrame, k: int = 5) -> DataFrame:
    """For every product the ``k`` products that share most completed orders with it.

    Each pair of an order's products is counted once, from the lower id; both
    directions come from the summed pairs.  Ties go to the lower companion id.
    Orders make many more pairs than they have lines, so pairs are dealt to
    tasks by their own number.
    """
    n = F.col("count")
    lines = task_count(order_items)
    of_order = order_items.select("order_id", "product_id").repartition(lines, "order_id")
    most = of_order.groupBy("order_id").count().agg(F.sum(n * (n - 1) / 2)).first()[0]
    tasks = task_count(order_items, int(most or 0))
    done = _completed(orders).select("order_id").repartition(lines, "order_id")
    baskets = of_order.join(done, "order_id", "left_semi").groupBy("order_id").agg(F.collect_set("product_id").alias("_basket"))
    products = baskets.select(F.explode("_basket").alias("product_id"), "_basket")
    pairs = (products.select("product_id", F.explode("_basket").alias("companion_id")).where(F.col("product_id") < F.col("companion_id"))
             .repartition(tasks, "product_id", "companion_id")
             .groupBy("product_id", "companion_id").agg(F.count(F.lit(1)).alias("orders_together")))
    sides = F.array(F.struct("product_id", "companion_id"),
                    F.struct(F.col("companion_id").alias("product_id"), F.col("product_id").alias("companion_id")))
    both = pairs.select(F.explode(sides).alias("p"), "orders_together").select("p.*", "orders_together").repartition(tasks, "product_id")
    position = F.row_number().over(Window.partitionBy("product_id").orderBy(F.desc("orders_together"), "companion_id"))
    best = both.withColumn("position", position).where(F.col("position") <= k)
    held = products.groupBy("product_id").agg(F.count(F.lit(1)).alias("_baskets"))
    return best.join(held, "product_id").select(
        "product_id", "companion_id", "position", "orders_together",
        (F.col("orders_together") / F.col("_baskets")).alias("share"))


def customer_retention(orders: DataFrame) -> DataFrame:
    """Customers of each first-purchase month who buy again in later months, and their revenue.

    Orders are first summed per customer and month, so a busy customer has at
    most one row a month afterwards.
    """
    month = F.trunc(F.to_date("order_date"), "month")
    monthly = (_completed(orders).where(F.col("user_id").isNotNull()).groupBy("user_id", month.alias("month"))
               .agg(F.sum("total_amount").alias("_spent")))
    cohort = F.min("month").over(Window.partitionBy("user_id"))
    after = ((F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")).cast("int")
    per = (monthly.withColumn("cohort_month", cohort).groupBy("cohort_month", after.alias("months_after"))
           .agg(F.count(F.lit(1)).alias("customers"), F.sum("_spent").cast(schemas.AMOUNT).alias("revenue")))
    size = F.max(F.when(F.col("months_after") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return per.select("cohort_month", "months_after", size.alias("cohort_size"), "customers", "revenue")
