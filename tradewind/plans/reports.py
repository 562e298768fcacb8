"""The eight standard order reports and the status breakdown.

Each report takes warehouse tables (DataFrames) and returns a small result.
Aggregates are written once so that one scan feeds every measure; shares of
the total come from the same aggregation (a global window over the already
aggregated groups), never from a second scan of the orders.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradewind.functions.numbers import percent_label, percent_of, ratio_2dp
from tradewind.functions.timestamps import calendar_days, hour_of_day

FUNNEL_STAGES = ("Checkout (Total Orders)", "Payment Approved", "Order Shipped")
# Promised-wait bucket labels, kept exactly as the business reports them.
WAIT_BUCKETS = ("Short Wait (<10 Days)", "Medium Wait (10-20 Days)", "Long Wait (>20 Days)")
WAIT_GROUPS = ("Long Wait (>20 Days)", "Short Wait (<20 Days)")


def _with_share_of_total(grouped: DataFrame, count_col: str, share_col: str) -> DataFrame:
    """Add ``count_col`` as a percentage of its sum over all groups.

    The window has no partition key, but it runs over the grouped result
    (at most a few dozen rows), not over the orders.
    """
    total = F.sum(count_col).over(Window.partitionBy())
    return grouped.withColumn(share_col, percent_of(F.col(count_col), total))


def orders_by_hour(orders: DataFrame) -> DataFrame:
    """Order count for every purchase hour that occurs, busiest first."""
    return (
        orders.groupBy(hour_of_day("order_purchase_timestamp").alias("hour_of_day"))
        .agg(F.count(F.lit(1)).alias("total_orders"))
        .orderBy(F.desc("total_orders"), F.asc_nulls_last("hour_of_day"))
    )


def peak_purchase_hours(orders: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` busiest purchase hours with their share of all orders."""
    by_hour = orders.groupBy(hour_of_day("order_purchase_timestamp").alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("total_orders")
    )
    shared = _with_share_of_total(by_hour, "total_orders", "volume_percentage")
    return shared.orderBy(F.desc("total_orders"), F.asc_nulls_last("hour_of_day")).limit(k)


def order_funnel(orders: DataFrame) -> DataFrame:
    """Checkout, approval and shipment counts, each as a share of all orders."""
    agg = orders.agg(
        F.count(F.lit(1)).alias("total"),
        F.count("order_approved_at").alias("approved"),
        F.count("order_delivered_carrier_date").alias("shipped"),
    )
    stages = F.array(
        F.struct(
            F.lit(FUNNEL_STAGES[0]).alias("funnel_stage"),
            F.col("total").alias("count"),
            F.lit(100).cast("decimal(5,2)").alias("conversion_rate"),
        ),
        F.struct(
            F.lit(FUNNEL_STAGES[1]).alias("funnel_stage"),
            F.col("approved").alias("count"),
            percent_of("approved", "total").alias("conversion_rate"),
        ),
        F.struct(
            F.lit(FUNNEL_STAGES[2]).alias("funnel_stage"),
            F.col("shipped").alias("count"),
            percent_of("shipped", "total").alias("conversion_rate"),
        ),
    )
    return agg.select(F.inline(stages))


def payment_drop_off(orders: DataFrame) -> DataFrame:
    """Orders lost between checkout and payment approval."""
    agg = orders.agg(
        F.count(F.lit(1)).alias("total_checkouts"),
        F.count("order_approved_at").alias("payments_successful"),
    )
    empty = F.col("total_checkouts") == 0
    drop = F.col("total_checkouts") - F.col("payments_successful")
    return agg.select(
        "total_checkouts",
        F.when(~empty, F.col("payments_successful")).alias("payments_successful"),
        F.when(~empty, drop).alias("drop_off_count"),
        F.when(~empty, percent_label(percent_of(drop, F.col("total_checkouts"), "decimal(20,2)"))).alias(
            "drop_off_rate"
        ),
    )


def _wait_days():
    return calendar_days("order_purchase_timestamp", "order_estimated_delivery_date")


def _cancellations(orders: DataFrame, label) -> DataFrame:
    return orders.groupBy(label).agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count(F.when(F.col("order_status") == "canceled", F.lit(1))).alias("canceled_orders"),
    )


def cancellation_by_wait_bucket(orders: DataFrame) -> DataFrame:
    """Cancellation rate in short (<= 10 days), medium (11-20) and long promised waits."""
    wait = _wait_days()
    bucket = (
        F.when(wait <= 10, F.lit(WAIT_BUCKETS[0]))
        .when(wait.between(11, 20), F.lit(WAIT_BUCKETS[1]))
        .otherwise(F.lit(WAIT_BUCKETS[2]))
    )
    g = _cancellations(orders, bucket.alias("expected_wait_bucket"))
    rate = percent_of("canceled_orders", "total_orders", "decimal(20,2)")
    return (
        g.withColumn("_rate", rate)
        .orderBy(F.desc("_rate"), F.asc("expected_wait_bucket"))
        .select("expected_wait_bucket", "total_orders", "canceled_orders", percent_label("_rate").alias("cancellation_rate"))
    )


def cancellation_by_wait_group(orders: DataFrame) -> DataFrame:
    """Cancellation rate for promised waits over 20 days against the rest."""
    wait = _wait_days()
    group = F.when(wait > 20, F.lit(WAIT_GROUPS[0])).otherwise(F.lit(WAIT_GROUPS[1]))
    g = _cancellations(orders, group.alias("expected_wait_group"))
    return g.select(
        "expected_wait_group",
        "total_orders",
        "canceled_orders",
        percent_label(percent_of("canceled_orders", "total_orders", "decimal(20,2)")).alias("cancel_rate"),
    )


def order_payments_join(orders: DataFrame, customers: DataFrame, payments: DataFrame) -> DataFrame:
    """One row per payment of an order with a known customer (inner joins).

    All three sides grow with the data, so no side is forced to broadcast;
    adaptive execution picks broadcast at run time when a side is small.
    """
    o = orders.select("order_id", "customer_id", "order_purchase_timestamp")
    c = customers.select("customer_id", "customer_unique_id", "customer_state")
    p = payments.select("order_id", "payment_value")
    return o.join(c, "customer_id").join(p, "order_id")


def _state_clv(joined: DataFrame) -> DataFrame:
    return joined.groupBy("customer_state").agg(
        F.count_distinct("customer_unique_id").alias("customers"),
        F.sum("payment_value").cast("decimal(20,2)").alias("revenue"),
    )


def clv_by_state(orders: DataFrame, customers: DataFrame, payments: DataFrame) -> DataFrame:
    """Lifetime value per person for every customer state, highest first."""
    g = _state_clv(order_payments_join(orders, customers, payments))
    return g.select(
        "customer_state",
        F.col("customers").alias("unique_customers"),
        ratio_2dp("revenue", "customers").alias("avg_clv"),
    ).orderBy(F.desc_nulls_last("avg_clv"), F.asc_nulls_last("customer_state"))


def top_clv_states(
    orders: DataFrame,
    customers: DataFrame,
    payments: DataFrame,
    min_customers: int = 100,
    k: int = 5,
) -> DataFrame:
    """Top ``k`` states by lifetime value per person, among states with more than ``min_customers`` people."""
    g = _state_clv(order_payments_join(orders, customers, payments))
    return (
        g.where(F.col("customers") > min_customers)
        .select(
            F.col("customer_state").alias("segment_state"),
            F.col("customers").alias("total_customers"),
            F.col("revenue").alias("total_revenue"),
            ratio_2dp("revenue", "customers").alias("avg_clv"),
        )
        .orderBy(F.desc_nulls_last("avg_clv"), F.asc_nulls_last("segment_state"))
        .limit(k)
    )


def order_status_counts(orders: DataFrame) -> DataFrame:
    """Number of orders in each status with its share of all orders."""
    g = orders.groupBy("order_status").agg(F.count(F.lit(1)).alias("orders"))
    return _with_share_of_total(g, "orders", "share").orderBy(F.desc("orders"), F.asc_nulls_last("order_status"))


STANDARD_REPORTS = (
    "peak_purchase_hours",
    "top_clv_states",
    "order_funnel",
    "cancellation_by_wait_bucket",
    "orders_by_hour",
    "clv_by_state",
    "payment_drop_off",
    "cancellation_by_wait_group",
)


def report_values(reports: dict[str, DataFrame]) -> DataFrame:
    """All values of several reports as text: (report, row_key, measure, value).

    A row's key is its first column; ``payment_drop_off`` has one row and no key.
    """
    parts = []
    for name, df in reports.items():
        keys = [] if name == "payment_drop_off" else df.columns[:1]
        text = df.select(F.lit(name).alias("report"), *(F.col(k).cast("string").alias("row_key") for k in keys), *(F.col(c).cast("string") for c in df.columns if c not in keys))
        if not keys:
            text = text.withColumn("row_key", F.lit(None).cast("string"))
        parts.append(text.unpivot(["report", "row_key"], [c for c in df.columns if c not in keys], "measure", "value"))
    return reduce(DataFrame.unionAll, parts)


def standard_reports(orders: DataFrame, customers: DataFrame, payments: DataFrame) -> dict[str, DataFrame]:
    """The eight standard reports over one set of warehouse tables."""
    return {
        "peak_purchase_hours": peak_purchase_hours(orders),
        "top_clv_states": top_clv_states(orders, customers, payments),
        "order_funnel": order_funnel(orders),
        "cancellation_by_wait_bucket": cancellation_by_wait_bucket(orders),
        "orders_by_hour": orders_by_hour(orders),
        "clv_by_state": clv_by_state(orders, customers, payments),
        "payment_drop_off": payment_drop_off(orders),
        "cancellation_by_wait_group": cancellation_by_wait_group(orders),
    }
