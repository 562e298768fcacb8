"""Order summaries for dashboards, built from facts that are stored by order."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewind.session import run_folder

MONEY = "decimal(20,2)"


def store_by_order(rows: DataFrame, name: str, buckets: int) -> DataFrame:
    """Write rows with an order_id to a table in buckets by order_id, sorted, and read it.

    Tables with the same number of buckets are grouped and joined by order_id without a shuffle.
    """
    spark, table = rows.sparkSession, f"{name}_{uuid.uuid4().hex[:12]}"
    (
        rows.where(F.col("order_id").isNotNull()).repartition(buckets, "order_id")
        .write.bucketBy(buckets, "order_id").sortBy("order_id")
        .option("path", run_folder(spark, f"by-order-{name}")).saveAsTable(table)
    )
    return spark.table(table)


def _total(column: str) -> F.Column:
    return F.coalesce(F.sum(column), F.lit(0)).cast(MONEY).alias(column)


def order_summary(orders: DataFrame, items: DataFrame, payments: DataFrame, reviews: DataFrame) -> DataFrame:
    """One row per order with totals over its items, payments and reviews.

    Each fact is summed up by order before the join, so no table's rows multiply another's. Counts
    and sums are 0 without rows. ``orders`` carry their customer's columns.
    """
    per_items = items.groupBy("order_id").agg(
        F.count("*").alias("items"),
        # The lines of an order are few, so the sets stay small.
        F.size(F.collect_set("product_id")).cast("bigint").alias("products"),
        F.size(F.collect_set("seller_id")).cast("bigint").alias("sellers"),
        _total("price"),
        _total("freight_value"),
    )
    per_payments = payments.groupBy("order_id").agg(F.count("*").alias("payments"), _total("payment_value"))
    per_reviews = reviews.groupBy("order_id").agg(F.min("review_score").alias("review_score"))
    joined = orders.join(per_items, "order_id", "left").join(per_payments, "order_id", "left").join(per_reviews, "order_id", "left")

    def number(name: str, alias: str | None = None) -> F.Column:
        return F.coalesce(name, F.lit(0).cast(joined.schema[name].dataType)).alias(alias or name)

    return joined.select(
        "order_id", "customer_unique_id", "customer_state", "order_status", "order_purchase_timestamp",
        "delivery_days", "is_late", number("items"), number("products"), number("sellers"),
        number("price", "item_value"), number("freight_value"), number("payments"),
        number("payment_value", "paid_value"), "review_score",
    )


def order_summary_mart(
    orders: DataFrame, customers: DataFrame, items: DataFrame, payments: DataFrame, reviews: DataFrame,
    buckets: int | None = None,
) -> DataFrame:
    """Store the facts by order and sum them up per order.

    ``buckets`` defaults to the session's number of shuffle partitions. The stored tables stay for other work by order.
    """
    buckets = buckets or int(orders.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    known = customers.select("customer_id", "customer_unique_id", "customer_state")
    orders = orders.select(
        "order_id", "customer_id", "order_status", "order_purchase_timestamp", "delivery_days", "is_late"
    )
    return order_summary(
        store_by_order(orders.join(known, "customer_id", "left").drop("customer_id"), "orders", buckets),
        store_by_order(items.select("order_id", "product_id", "seller_id", "price", "freight_value"), "items", buckets),
        store_by_order(payments.select("order_id", "payment_value"), "payments", buckets),
        store_by_order(reviews.select("order_id", "review_score"), "reviews", buckets),
    )
