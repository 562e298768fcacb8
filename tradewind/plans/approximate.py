"""Approximate aggregates with stated error bounds.

Sketches keep per-group state fixed-size, so they combine map-side and
never gather a group's values into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewind.functions.timestamps import year_month
from tradewind.plans.reports import order_payments_join

# HyperLogLog++ relative standard deviation: 1% keeps estimates well inside
# a 5% error band.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most n / accuracy (0.01% of n).
QUANTILE_ACCURACY = 10_000
# Sketches that are stored and merged later have 2**15 registers: a standard error of 0.6%.
SKETCH_BITS = 15


def approx_unique_customers_by_state(orders: DataFrame, customers: DataFrame, payments: DataFrame) -> DataFrame:
    """Estimated distinct people per customer state (HyperLogLog++)."""
    joined = order_payments_join(orders, customers, payments)
    return (
        joined.groupBy("customer_state")
        .agg(F.approx_count_distinct("customer_unique_id", rsd=DISTINCT_RSD).cast("double").alias("est_unique_customers"))
        .orderBy(F.asc_nulls_last("customer_state"))
    )


def delivery_days_percentiles(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of delivery days per customer state."""
    o = orders.where(F.col("delivery_days").isNotNull()).join(
        customers.select("customer_id", "customer_state"), "customer_id"
    )
    q = F.percentile_approx("delivery_days", [0.5, 0.9], QUANTILE_ACCURACY)
    g = o.groupBy("customer_state").agg(F.count(F.lit(1)).alias("delivered_orders"), q.alias("_q"))
    return g.select(
        "customer_state",
        "delivered_orders",
        F.col("_q")[0].cast("int").alias("p50_days"),
        F.col("_q")[1].cast("int").alias("p90_days"),
    ).orderBy(F.asc_nulls_last("customer_state"))


def approx_top_products(items: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Products with at least ``min_share`` of all items.

    Counts per product are exact: a grouped count combines map-side and its
    state is one number per product, so the exact answer costs no more than
    a sketch here.
    """
    per_product = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("est_items"))
    total = items.agg(F.count(F.lit(1)).alias("_n"))
    # One row: a bounded broadcast of the item total.
    return (
        per_product.join(F.broadcast(total))
        .where(F.col("est_items") >= F.lit(min_share) * F.col("_n"))
        .select("product_id", "est_items")
        .orderBy(F.desc("est_items"), "product_id")
    )


def monthly_people(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per purchase month: its orders, and a sketch of who bought (32 KB at most)."""
    bought = orders.where(F.col("order_purchase_timestamp").isNotNull()).join(
        customers.select("customer_id", "customer_unique_id"), "customer_id"
    )
    return bought.groupBy(year_month("order_purchase_timestamp").alias("month")).agg(
        F.count("*").alias("orders"), F.hll_sketch_agg("customer_unique_id", F.lit(SKETCH_BITS)).alias("people")
    )


def unique_customers_any_period(summaries: DataFrame) -> DataFrame:
    """Orders and estimated distinct people for every period of months, from monthly summaries alone.

    The list of months is as long as the calendar, so it is a plain array. Sketches of neighbouring months merge
    without counting a returning person twice.
    """
    months = summaries.select("month").distinct().orderBy("month").toPandas()["month"].tolist()
    known = F.array(*map(F.lit, months)).cast("array<string>")
    first = summaries.select("*", F.explode(F.filter(known, lambda m: m <= F.col("month"))).alias("first_month"))
    periods = first.select("*", F.explode(F.filter(known, lambda m: m >= F.col("month"))).alias("last_month"))
    return periods.groupBy("first_month", "last_month").agg(
        F.sum("orders").alias("orders"),
        F.hll_sketch_estimate(F.hll_union_agg("people")).cast("double").alias("est_people"),
    )
