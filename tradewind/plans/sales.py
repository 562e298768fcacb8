"""Sales analytics: revenue by month, category, payment type and state.

Fact-to-fact joins pre-aggregate the many side to its join key first
(items per order, payments per order, items per product), so the join
shuffles one row per key instead of one per line, and a hot key collapses
in the map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradewind.functions.numbers import percent_of, ratio_2dp
from tradewind.functions.timestamps import year_month
from tradewind.operators.ranking import top_k_per_group
from tradewind.session import run_folder

DEC = "decimal(20,2)"


def payments_per_order(payments: DataFrame) -> DataFrame:
    return (
        payments.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.sum("payment_value").alias("paid"), F.count(F.lit(1)).alias("payment_rows"))
    )


def monthly_orders_and_revenue(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders and paid revenue per purchase month ('yyyy-MM'; null month for unknown time)."""
    o = orders.select("order_id", year_month("order_purchase_timestamp").alias("purchase_month"))
    joined = o.join(payments_per_order(payments), "order_id", "left")
    return (
        joined.groupBy("purchase_month")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.coalesce(F.sum("paid"), F.lit(0)).cast(DEC).alias("revenue"),
        )
        .orderBy(F.asc_nulls_last("purchase_month"))
    )


def items_per_product(items: DataFrame) -> DataFrame:
    return items.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.sum("price").alias("revenue"),
        F.sum("freight_value").alias("freight"),
    )


def revenue_by_product_category(items: DataFrame, products: DataFrame) -> DataFrame:
    """Items, item revenue and freight per translated category (null: unknown or uncategorised)."""
    per_product = items_per_product(items)
    cats = products.select("product_id", "category_name")
    joined = per_product.join(cats, "product_id", "left")
    return (
        joined.groupBy("category_name")
        .agg(
            F.sum("items").cast("bigint").alias("items"),
            F.sum("revenue").cast(DEC).alias("revenue"),
            F.coalesce(F.sum("freight"), F.lit(0)).cast(DEC).alias("freight"),
        )
        .orderBy(F.desc("revenue"), F.asc_nulls_last("category_name"))
    )


def payment_type_mix(payments: DataFrame) -> DataFrame:
    """Payments, orders, value and installments per payment type."""
    g = payments.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_distinct("order_id").alias("orders"),
        F.coalesce(F.sum("payment_value"), F.lit(0)).cast(DEC).alias("total_value"),
        F.avg("payment_installments").cast("double").alias("avg_installments"),
        F.max("payment_installments").alias("max_installments"),
    )
    # The window runs over one row per payment type, not over payments.
    total = F.sum("total_value").over(Window.partitionBy())
    share = F.round(F.try_divide(F.col("total_value") * 100, total), 2).cast("decimal(5,2)")
    return g.select(
        "payment_type", "payments", "orders", "total_value", share.alias("value_share"), "avg_installments", "max_installments"
    ).orderBy(F.desc("total_value"), F.asc_nulls_last("payment_type"))


def orders_by_weekday_hour(orders: DataFrame) -> DataFrame:
    """Order counts by purchase weekday (1 = Monday) and hour."""
    ts = F.col("order_purchase_timestamp")
    return (
        orders.where(ts.isNotNull())
        .groupBy((F.weekday(ts) + 1).alias("weekday"), F.hour(ts).alias("hour"))
        .agg(F.count(F.lit(1)).alias("orders"))
        .orderBy("weekday", "hour")
    )


def daily_orders_running_total(orders: DataFrame) -> DataFrame:
    """Orders per purchase day with the cumulative total and the trailing 7-day count.

    The windows run over one row per calendar day (bounded by the time span
    of the data, not by its volume).
    """
    daily = (
        orders.where(F.col("order_purchase_timestamp").isNotNull())
        .groupBy(F.col("order_purchase_timestamp").cast("date").alias("purchase_date"))
        .agg(F.count(F.lit(1)).alias("orders"))
        .withColumn("_day", F.unix_date("purchase_date"))
    )
    running = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    week = Window.orderBy("_day").rangeBetween(-6, 0)
    return daily.select(
        "purchase_date",
        "orders",
        F.sum("orders").over(running).cast("bigint").alias("running_total"),
        F.sum("orders").over(week).cast("bigint").alias("orders_7d"),
    ).orderBy("purchase_date")


def revenue_rollup_state_month(orders: DataFrame, customers: DataFrame, payments: DataFrame) -> DataFrame:
    """Paid revenue by state and month with state subtotals and a grand total."""
    from tradewind.plans.reports import order_payments_join

    joined = order_payments_join(orders, customers, payments).withColumn(
        "purchase_month", year_month("order_purchase_timestamp")
    )
    g = joined.rollup("customer_state", "purchase_month").agg(
        F.grouping_id().alias("_gid"),
        F.coalesce(F.sum("payment_value"), F.lit(0)).cast(DEC).alias("revenue"),
        F.count(F.lit(1)).alias("payments"),
    )
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).otherwise(2)
    return g.select("customer_state", "purchase_month", level.cast("int").alias("level"), "revenue", "payments").orderBy(
        "level", F.asc_nulls_last("customer_state"), F.asc_nulls_last("purchase_month")
    )


def items_per_order(items: DataFrame) -> DataFrame:
    return items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.sum("price").alias("price_total"),
        F.sum("freight_value").alias("freight_total"),
    )


def freight_share_by_state(items: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Freight cost relative to item price per customer state."""
    per_order = items_per_order(items)
    o = orders.select("order_id", "customer_id")
    c = customers.select("customer_id", "customer_state")
    joined = per_order.join(o, "order_id").join(c, "customer_id")
    g = joined.groupBy("customer_state").agg(
        F.sum("items").cast("bigint").alias("items"),
        F.sum("price_total").cast(DEC).alias("price_total"),
        F.coalesce(F.sum("freight_total"), F.lit(0)).cast(DEC).alias("freight_total"),
    )
    ratio = F.round(F.try_divide(F.col("freight_total") * 100, F.col("price_total")), 2).cast(DEC)
    return g.withColumn("freight_ratio", F.when(F.col("price_total") != 0, ratio)).orderBy(
        F.asc_nulls_last("customer_state")
    )


def orders_per_product(bought: DataFrame, min_orders: int) -> DataFrame:
    """Products in at least ``min_orders`` orders; ``bought`` has each (order_id, product_id) once."""
    return bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_orders)


def pairs_bought_together(bought: DataFrame, min_orders: int) -> DataFrame:
    """Pairs of different products that at least ``min_orders`` orders contain.

    Products in fewer orders can't be part of such a pair and are dropped first.
    Each order then gives its pairs once, and Spark counts them map-side.
    """
    singles = orders_per_product(bought, min_orders)
    baskets = (
        bought.join(singles, "product_id", "left_semi")
        .groupBy("order_id")
        .agg(F.array_sort(F.collect_set("product_id")).alias("products"))
        .where(F.size("products") > 1)
    )
    # Each product with those behind it in the sorted basket.
    firsts = baskets.select("products", F.posexplode("products").alias("place", "product_a"))
    behind = F.slice("products", F.col("place") + 2, F.size("products"))
    return (
        firsts.select("product_a", F.explode(behind).alias("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders_together"))
        .where(F.col("orders_together") >= min_orders)
    )


def product_pair_co_purchase(items: DataFrame, min_orders: int = 5) -> DataFrame:
    """Pairs of different products bought together in at least ``min_orders`` orders, with their lift."""
    bought = items.where(F.col("product_id").isNotNull()).select("order_id", "product_id").distinct()
    n_orders = items.select("order_id").distinct().count()
    singles, pairs = orders_per_product(bought, min_orders), pairs_bought_together(bought, min_orders)
    out = pairs.join(
        singles.select(F.col("product_id").alias("product_a"), F.col("n").alias("orders_a")), "product_a"
    ).join(singles.select(F.col("product_id").alias("product_b"), F.col("n").alias("orders_b")), "product_b")
    lift = F.col("orders_together").cast("double") * F.lit(float(n_orders)) / (
        F.col("orders_a").cast("double") * F.col("orders_b")
    )
    return out.select(
        "product_a",
        "product_b",
        F.col("orders_together").cast("bigint").alias("orders_together"),
        F.col("orders_a").cast("bigint").alias("orders_a"),
        F.col("orders_b").cast("bigint").alias("orders_b"),
        lift.alias("lift_ratio"),
    ).orderBy(F.desc("orders_together"), "product_a", "product_b")


def top_products_per_category(items: DataFrame, products: DataFrame, k: int = 3) -> DataFrame:
    """Best-selling products by item count within each category (ties at the boundary kept)."""
    per_product = items.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("items"), F.sum("price").cast(DEC).alias("revenue")
    )
    joined = per_product.join(products.select("product_id", "category_name"), "product_id")
    top = top_k_per_group(
        joined,
        ["category_name"],
        F.desc("items"),
        k,
        "category_rank",
        salt_of=F.col("product_id"),
    )
    return top.select("category_name", "product_id", "items", "revenue", "category_rank").orderBy(
        F.asc_nulls_last("category_name"), "category_rank", "product_id"
    )


def order_payment_reconciliation(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders whose payments differ from their items' price and freight, known orders or not.

    A missing side counts as 0.00, so the differences add up to all payments less all items.
    """
    line_value = F.coalesce("price", F.lit(0).cast(DEC)) + F.coalesce("freight_value", F.lit(0).cast(DEC))
    billed = (
        items.where(F.col("order_id").isNotNull()).groupBy("order_id")
        .agg(F.count("*").alias("items"), F.sum(line_value).cast(DEC).alias("billed_value"))
    )
    sides = billed.join(payments_per_order(payments), "order_id", "full")
    totals = sides.select(
        "order_id",
        *(F.coalesce(c, F.lit(0).cast("bigint")).alias(a) for c, a in (("items", "items"), ("payment_rows", "payments"))),
        *(F.coalesce(F.col(c).cast(DEC), F.lit(0).cast(DEC)).alias(a) for c, a in (("billed_value", "billed_value"), ("paid", "paid_value"))),
    )
    differing = totals.where("paid_value != billed_value").withColumn(
        "difference", (F.col("paid_value") - F.col("billed_value")).cast(DEC)
    )
    return differing.join(orders.select("order_id", "order_status"), "order_id", "left").select(
        "order_id", "order_status", "items", "payments", "billed_value", "paid_value", "difference"
    )


def previous_sale_price(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Every sold item with the price at which its product was last sold at an earlier time.

    Sales of a product at one instant are reduced to the one that later items look back to. What
    is sorted per product is one row for each instant, however often a best-seller is sold.
    """
    bought = orders.where(F.col("order_purchase_timestamp").isNotNull()).select("order_id", "order_purchase_timestamp")
    path = run_folder(items.sparkSession, "sold-items")
    items.select("order_id", "order_item_id", "product_id", "price").join(bought, "order_id").write.parquet(path)
    sold = items.sparkSession.read.parquet(path)
    instant = ["product_id", "order_purchase_timestamp"]
    sale = F.struct("order_id", "order_item_id", "price")
    last = sold.where(F.col("product_id").isNotNull()).groupBy(*instant).agg(F.max(sale).alias("sale"))
    by_time = Window.partitionBy("product_id").orderBy("order_purchase_timestamp")
    before = last.select(*instant, F.lag("sale").over(by_time).alias("before"))
    return sold.join(before, instant, "left").select(
        "order_id",
        "order_item_id",
        "product_id",
        "price",
        F.col("before.order_id").alias("previous_order_id"),
        F.col("before.price").alias("previous_price"),
        (F.col("price") - F.col("before.price")).cast("decimal(10,2)").alias("price_change"),
    )
