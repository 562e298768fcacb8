"""Integrity checks and cascades for the warehouse's keys and references.

Parquet tables do not enforce primary keys, NOT NULL or foreign keys, so
these checks run as jobs that return the violating rows. Every check is a
grouped aggregation or a semi/anti join on the key, planned with map-side
partial aggregation so repeated or hot keys are collapsed before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewind.functions.text import missing_to_null, normalize_text


def primary_key_violations(table_name: str, df: DataFrame, keys: list[str], key_text) -> DataFrame:
    """Key values held by two or more rows, plus one row counting null keys.

    ``key_text`` builds the reported key text from the normalised key columns.
    """
    null_key = None
    for k in keys:
        cond = F.col(k).isNull()
        null_key = cond if null_key is None else (null_key | cond)
    with_key = df.select(*[F.col(k) for k in keys]).withColumn("_null", null_key)
    repeated = (
        with_key.where(~F.col("_null"))
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") >= 2)
        .select(F.lit(table_name).alias("table_name"), key_text.alias("key_value"), "occurrences")
    )
    nulls = (
        with_key.where(F.col("_null"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 0)
        .select(F.lit(table_name).alias("table_name"), F.lit(None).cast("string").alias("key_value"), "occurrences")
    )
    return repeated.unionByName(nulls)


def not_null_violations(customers: DataFrame) -> DataFrame:
    """Customer records (every copy) lacking the person identifier."""
    uid = missing_to_null(normalize_text("customer_unique_id"))
    cid = missing_to_null(normalize_text("customer_id"))
    return customers.where(uid.isNull()).select(cid.alias("customer_id"))


def foreign_key_orphans(
    child_name: str, child: DataFrame, child_col: str, parent: DataFrame, parent_col: str
) -> DataFrame:
    """Non-null reference values of ``child`` missing from ``parent``, with their row counts."""
    per_value = (
        child.where(F.col(child_col).isNotNull())
        .groupBy(F.col(child_col).alias("key_value"))
        .agg(F.count(F.lit(1)).alias("child_rows"))
    )
    parents = parent.select(F.col(parent_col).alias("key_value"))
    return per_value.join(parents, "key_value", "left_anti").select(
        F.lit(child_name).alias("child_table"),
        F.lit(child_col).alias("child_column"),
        "key_value",
        "child_rows",
    )


def restrict_violations(orders_to_delete: DataFrame, children: dict[str, DataFrame]) -> DataFrame:
    """Child rows referencing orders that a delete would remove, counted per child and order."""
    out = None
    targets = orders_to_delete.select("order_id").distinct()
    for name, child in children.items():
        counts = (
            child.where(F.col("order_id").isNotNull())
            .join(targets, "order_id", "left_semi")
            .groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("child_rows"))
            .select(F.lit(name).alias("child_table"), "order_id", "child_rows")
        )
        out = counts if out is None else out.unionByName(counts)
    return out


def cascade_delete(
    requested: DataFrame,
    customers: DataFrame,
    orders: DataFrame,
    children: dict[str, DataFrame],
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Delete customers and, by cascade, their orders, unless an order is referenced.

    Returns (outcomes, remaining customers, remaining orders). A customer
    whose orders are referenced by any child table is refused as a whole.
    """
    req = requested.select("customer_id").distinct()
    their_orders = orders.join(req, "customer_id", "left_semi").select("customer_id", "order_id")
    referenced = None
    for child in children.values():
        refs = child.select("order_id").where(F.col("order_id").isNotNull())
        referenced = refs if referenced is None else referenced.unionByName(refs)
    blocked_orders = their_orders.join(referenced, "order_id", "left_semi")
    blocked = blocked_orders.select("customer_id").distinct()
    per_customer = their_orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_orders"))
    outcomes = (
        req.join(blocked.withColumn("_blocked", F.lit(True)), "customer_id", "left")
        .join(per_customer, "customer_id", "left")
        .select(
            "customer_id",
            F.when(F.col("_blocked"), F.lit("refused")).otherwise(F.lit("deleted")).alias("outcome"),
            F.when(F.col("_blocked"), F.lit(0)).otherwise(F.coalesce("_orders", F.lit(0))).cast("bigint").alias(
                "orders_deleted"
            ),
        )
    )
    deleted = outcomes.where(F.col("outcome") == "deleted").select("customer_id")
    remaining_customers = customers.join(deleted, "customer_id", "left_anti")
    remaining_orders = orders.join(deleted, "customer_id", "left_anti")
    return outcomes, remaining_customers, remaining_orders


def cascade_update(
    id_map: DataFrame, customers: DataFrame, orders: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Re-key customers through an (old_id, new_id) map and carry new ids into orders.

    A map that would give two customers one id, or one customer two, is refused.
    """
    m = id_map.select(F.col("old_id").alias("customer_id"), "new_id").distinct()
    if not m.groupBy("customer_id").count().where("count > 1").isEmpty():
        raise ValueError("the id map gives a customer more than one new id")
    renamed = customers.select("customer_id").distinct().join(m, "customer_id", "left")
    if not renamed.groupBy(F.coalesce("new_id", "customer_id").alias("id")).count().where("count > 1").isEmpty():
        raise ValueError("the id map gives several customers the same id")
    new_customers = customers.join(m, "customer_id", "left").select(
        F.coalesce("new_id", "customer_id").alias("customer_id"),
        *[c for c in customers.columns if c != "customer_id"],
    )
    new_orders = orders.join(m, "customer_id", "left").select(
        *[
            F.coalesce("new_id", "customer_id").alias("customer_id") if c == "customer_id" else F.col(c)
            for c in orders.columns
        ]
    )
    return new_customers, new_orders
