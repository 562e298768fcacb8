"""Merging order exports into a current-state orders table.

Upsert rule: per order, the row with the most fulfilment milestones
(approval, carrier hand-over, customer delivery) wins; among equal progress
the latest customer delivery wins (null lowest). Exact repeats are one row.
Different rows that still tie go to quarantine, and so do rows without an
order id. The rule is a maximum, so the result does not depend on arrival
order and merging the same rows twice changes nothing.

Repeats collapse before the shuffle. One grouped aggregation then finds each
order's best progress and how many rows reach it, and a join on the order id
picks these rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewind.operators.cleaning import clean_orders, normalize_columns
from tradewind.operators.conform import WAREHOUSE

ORDER_COLUMNS = WAREHOUSE["fact_orders"].column_names
MERGED_SCHEMA = WAREHOUSE["fact_orders"].ddl() + ", reason string"


def order_states(raw: DataFrame) -> DataFrame:
    """Raw order rows as typed order states with normalised ids and status."""
    rows = normalize_columns(clean_orders(raw), ("order_id", "customer_id", "order_status"))
    return rows.select(*[F.col(c.name).cast(c.spark_type).alias(c.name) for c in WAREHOUSE["fact_orders"].columns])


def progress_rank():
    """Rank of an order row: (milestones present, customer delivery time)."""
    milestones = (
        F.col("order_approved_at").isNotNull().cast("int")
        + F.col("order_delivered_carrier_date").isNotNull().cast("int")
        + F.col("order_delivered_customer_date").isNotNull().cast("int")
    )
    # Struct ordering puts a null delivery time lowest.
    return F.struct(milestones.alias("milestones"), F.col("order_delivered_customer_date").alias("delivered"))


def merge_orders(rows: DataFrame) -> DataFrame:
    """The current row of each order, and the quarantined rows with a ``reason``.

    ``reason`` is null for current rows. Merging more rows later only needs this
    result, not the full history: the best of a union is the best of the parts.
    """
    different = rows.select(*ORDER_COLUMNS).distinct()
    ranked = different.where(F.col("order_id").isNotNull()).withColumn("_rank", progress_rank())
    best = (
        ranked.groupBy("order_id", "_rank")
        .agg(F.count(F.lit(1)).alias("_tied"))
        .groupBy("order_id")
        .agg(F.max(F.struct("_rank", "_tied")).alias("_best"))
    )
    top = ranked.join(best, "order_id").where(F.col("_rank").eqNullSafe(F.col("_best._rank")))
    tie = F.when(F.col("_best._tied") > 1, F.lit("different rows tie for the current state"))
    unnamed = different.where(F.col("order_id").isNull()).withColumn("reason", F.lit("missing order_id"))
    return top.select(*ORDER_COLUMNS, tie.alias("reason")).unionByName(unnamed)


def split_merged(merged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(current orders, quarantined rows with a reason) of a merge result."""
    return merged.where(F.col("reason").isNull()).select(*ORDER_COLUMNS), merged.where(F.col("reason").isNotNull())


def append_new_keys(stored: DataFrame, batch: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """Rows of ``batch`` whose key is not stored yet, and the rejected rest.

    The stored table is never rewritten: only the new rows are appended.
    """
    stored_keys = stored.select(*keys)
    new_rows = batch.join(stored_keys, keys, "left_anti")
    rejected = batch.join(stored_keys, keys, "left_semi").withColumn("reason", F.lit("key already stored"))
    return new_rows, rejected
