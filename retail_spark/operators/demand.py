"""What shoppers wanted, what prices did to sales, and what will sell next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retail_spark import schemas
from retail_spark.functions.parsing import leading_price
from retail_spark.functions.text import equals_ignore_case
from retail_spark.operators.common import running_by_blocks

DAY = 86_400_000_000  # microseconds


def _purchases(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """The lines of completed orders with their order's ``user_id`` and ``order_date``."""
    done = orders.where(equals_ignore_case(F.col("status"), "completed")).select("order_id", "user_id", "order_date")
    return order_items.join(done, "order_id")


def _order_times(orders: DataFrame) -> tuple[Column, Column] | None:
    """The earliest and the latest order date of any status; nothing without orders."""
    first, last = orders.agg(F.min("order_date").cast("string"), F.max("order_date").cast("string")).first()
    return (F.lit(first).cast("timestamp_ntz"), F.lit(last).cast("timestamp_ntz")) if last else None


def _micros(at: Column) -> Column:
    """A zone-less time as microseconds since 1970, whatever the session's time zone."""
    seconds = F.unix_date(F.to_date(at)).cast("bigint") * 86_400 + F.hour(at) * 3600 + F.minute(at) * 60
    return seconds * 1_000_000 + (F.extract(F.lit("SECOND"), at) * 1_000_000).cast("bigint")


def cart_conversion(events: DataFrame, orders: DataFrame, order_items: DataFrame, days: int = 7) -> DataFrame:
    """Per product: shoppers who tried to add it to their cart, and those who bought it within ``days``.

    Adds whose ``days`` end after the latest order don't count yet.  Adds and
    purchases are first reduced to the earliest and latest time of each
    shopper, product and day: between days less than ``days`` apart any two
    times match, on the two outermost days these bounds decide.  A shopper with very many
    commands thus costs no more than one row a day.
    """
    keys = ["user_id", "product_id", "day"]
    times = _order_times(orders)
    latest = times[1] if times else F.lit(None).cast("timestamp_ntz")
    bounds = lambda df, at: (df.withColumn("day", F.to_date(at)).groupBy(*keys).agg(F.min(at).alias("first"), F.max(at).alias("last")))
    counts = (F.col("action") == "add") & F.col("product_id").isNotNull() & (F.col("ts") + F.expr(f"interval {days} days") <= latest)
    adds = bounds(events.where(counts), "ts")
    bought = (bounds(_purchases(orders, order_items), "order_date").withColumn("_later", F.explode(F.sequence(F.lit(0), F.lit(days))))
              .select("user_id", "product_id", F.date_sub("day", F.col("_later")).alias("day"), "_later", F.col("first").alias("_first"), F.col("last").alias("_last")))
    follows = (F.when(F.col("_later") == 0, F.col("first") <= F.col("_last"))
               .when(F.col("_later") == days, F.col("_first") <= F.col("last") + F.expr(f"interval {days} days"))
               .otherwise(F.col("_later").isNotNull()))
    shoppers = adds.join(bought, keys, "left").groupBy("product_id", "user_id").agg(F.bool_or(F.coalesce(follows, F.lit(False))).alias("_bought"))
    return (shoppers.groupBy("product_id").agg(F.count(F.lit(1)).alias("shoppers"), F.count_if("_bought").alias("buyers"))
            .withColumn("conversion", F.col("buyers") / F.col("shoppers")))


def price_periods(changes: DataFrame, products: DataFrame, order_items: DataFrame, first: Column, last: Column) -> DataFrame:
    """``product_id, valid_from, valid_to, price`` of every product ever ordered, from ``first`` to ``last``.

    A product starts at its catalog price; every edit form sets the price from
    its time on, the highest ``seq`` winning at equal times.  Neighbouring periods differ in price.
    """
    ordered = order_items.select(F.col("product_id").alias("id")).distinct()
    edits = (changes.where((F.col("action") == "update") & (F.col("ts") < last))
             .select("id", "ts", "seq", leading_price(F.col("price")).alias("price")).join(products.select("id"), "id", "left_semi"))
    start = products.select("id", F.lit(None).cast("timestamp_ntz").alias("ts"), F.lit(None).cast("bigint").alias("seq"), "price")
    per_product = Window.partitionBy("product_id").orderBy("valid_from")
    return (start.unionByName(edits).join(ordered, "id", "left_semi")
            .groupBy(F.col("id").alias("product_id"), F.greatest("ts", first).alias("valid_from"))
            .agg(F.max_by("price", F.struct("ts", "seq")).alias("price"))
            .withColumn("_same", F.lag(F.struct("price")).over(per_product).eqNullSafe(F.struct("price"))).where(~F.col("_same"))
            .withColumn("valid_to", F.coalesce(F.lead("valid_from").over(per_product), last))
            .where(F.col("valid_from") < F.col("valid_to")).select("product_id", "valid_from", "valid_to", "price"))


def price_period_sales(changes: DataFrame, products: DataFrame, orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Units, revenue and units a day for every period in which a product had one price.

    Sales are added up per product and time, then find their period by the
    latest start before them, in blocks of a day, so that a best-seller is
    spread over many tasks.
    """
    times = _order_times(orders)
    periods = price_periods(changes, products, order_items, *(times or [F.lit(None).cast("timestamp_ntz")] * 2))
    quantity = F.col("quantity")
    sales = (_purchases(orders, order_items).groupBy("product_id", F.col("order_date").alias("at"))
             .agg(F.sum(quantity).alias("units"), F.sum(quantity * F.col("price_at_time_of_purchase")).alias("revenue")))
    starts = periods.select("product_id", F.col("valid_from").alias("at"), F.col("valid_from").alias("_start"))
    moments = (sales.unionByName(starts, allowMissingColumns=True).groupBy("product_id", "at")
               .agg(F.sum("units").alias("units"), F.sum("revenue").alias("revenue"), F.max("_start").alias("_start"))
               .withColumn("_micros", _micros(F.col("at"))))
    placed = running_by_blocks(moments, "product_id", "_micros", {"valid_from": ("max", F.col("_start"))}, DAY, inclusive=True)
    sold = placed.groupBy("product_id", "valid_from").agg(F.sum("units").alias("units"), F.sum("revenue").alias("revenue"))
    length = (_micros(F.col("valid_to")) - _micros(F.col("valid_from"))) / DAY
    return (periods.join(sold, ["product_id", "valid_from"], "left")
            .select("product_id", "valid_from", "valid_to", "price", F.coalesce("units", F.lit(0)).cast("bigint").alias("units"),
                    F.coalesce("revenue", F.lit(0)).cast(schemas.AMOUNT).alias("revenue"))
            .withColumn("units_per_day", F.col("units") / length))


def demand_forecast(products: DataFrame, orders: DataFrame, order_items: DataFrame, weeks: int = 4, half_life: int = 70) -> DataFrame:
    """Expected units of every catalog product in each of the ``weeks`` after the latest order.

    The expectation is the average of all days since the shop's first order, a
    day counting half as much as one ``half_life`` days later: long enough to
    even out chance in the sales of slow products, short enough to follow a change.
    Never negative; there are no rows without orders.
    """
    times = _order_times(orders)
    first, last = times or [F.lit(None).cast("timestamp_ntz")] * 2
    fade = 0.5 ** (1 / half_life)
    weight = F.pow(F.lit(fade), F.date_diff(last, "order_date"))
    sold = (_purchases(orders, order_items).groupBy(F.col("product_id").alias("id")).agg(F.sum(F.col("quantity") * weight).alias("_sold")))
    all_days = (1 - F.pow(F.lit(fade), F.date_diff(last, first) + 1)) / (1 - fade)
    units = F.greatest(F.coalesce("_sold", F.lit(0.0)) / all_days * 7, F.lit(0.0))
    return (products.where(F.lit(times is not None)).select("id").join(sold, "id", "left")
            .select(F.col("id").alias("product_id"), F.explode(F.sequence(F.lit(1), F.lit(weeks))).alias("week"), units.alias("units"))
            .select("product_id", "week", F.date_add(F.to_date(last), F.col("week") * 7 - 6).alias("first_day"), "units"))
