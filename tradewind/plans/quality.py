"""Data-quality reports over raw, cleaned and loaded tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewind.functions.text import missing_to_null, normalize_text
from tradewind.operators import integrity
from tradewind.operators.conform import WAREHOUSE, conformance_violations
from tradewind.sources.raw import RAW_KEYS


def raw_duplicate_table(name: str, df: DataFrame, keys: tuple[str, ...] | None) -> DataFrame:
    """Rows, distinct rows, repeated rows and conflicting keys of one raw table.

    Distinct rows are one aggregation over all columns (repeats collapse
    map-side); conflicting keys are a second aggregation over those.
    """
    distinct = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    totals = distinct.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
    )
    if keys:
        conflicts = (
            distinct.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("_variants"))
            .agg(F.count(F.when(F.col("_variants") >= 2, F.lit(1))).alias("conflicting_keys"))
        )
    else:
        conflicts = distinct.sparkSession.range(1).select(F.lit(None).cast("bigint").alias("conflicting_keys"))
    # Both sides are single-row aggregates.
    return totals.join(F.broadcast(conflicts)).select(
        F.lit(name).alias("table_name"),
        "rows",
        "distinct_rows",
        (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
        "conflicting_keys",
    )


def raw_duplicate_report(raw_tables: dict[str, DataFrame]) -> DataFrame:
    """Exact repeated rows and conflicting keys per raw table, values as stored."""
    parts = [raw_duplicate_table(name, df, RAW_KEYS.get(name)) for name, df in raw_tables.items()]
    return reduce(DataFrame.unionByName, parts)


# Keyed cleaned tables: (warehouse table, cleaner, key columns).
PRIMARY_KEYS = (
    ("fact_orders", "clean_orders", ("order_id",)),
    ("dim_customers", "clean_customers", ("customer_id",)),
    ("dim_products", "clean_products", ("product_id",)),
    ("dim_sellers", "clean_sellers", ("seller_id",)),
    ("fact_order_items", "clean_order_items", ("order_id", "order_item_id")),
    ("competitor_listings", "clean_competitor_listings", ("uniq_id",)),
)


def primary_key_violations(cleaned: dict[str, DataFrame]) -> DataFrame:
    """Null or repeated keys in the keyed cleaned tables, before loading."""
    parts = []
    for table, cleaner, keys in PRIMARY_KEYS:
        df = cleaned.get(cleaner)
        if df is None:
            continue
        text_keys = [k for k in keys if k != "order_item_id"]
        norm = df.select(*[normalize_text(k).alias(k) if k in text_keys else F.col(k) for k in keys])
        if len(keys) == 1:
            key_text = F.col(keys[0])
        else:
            key_text = F.concat(F.col("order_id"), F.lit("|"), F.col("order_item_id").cast("string"))
        parts.append(integrity.primary_key_violations(table, norm, list(keys), key_text))
    return reduce(DataFrame.unionByName, parts)


def not_null_violations(cleaned_customers: DataFrame) -> DataFrame:
    """Customer records lacking the person identifier."""
    return integrity.not_null_violations(cleaned_customers)


# Reference checks between loaded tables: (child, column, parent, parent column).
FOREIGN_KEYS = tuple(
    (spec.name, col, parent, parent_col)
    for spec in WAREHOUSE.values()
    for col, parent, parent_col in spec.references
)


def foreign_key_orphans(tables: dict[str, DataFrame]) -> DataFrame:
    """Reference values in the loaded fact tables without a parent row."""
    parts = [
        integrity.foreign_key_orphans(child, tables[child], col, tables[parent], parent_col)
        for child, col, parent, parent_col in FOREIGN_KEYS
    ]
    return reduce(DataFrame.unionByName, parts)


def schema_conformance_violations(cleaned: dict[str, DataFrame]) -> DataFrame:
    """Per warehouse table and column: cleaned values that do not fit type or length."""
    parts = [
        conformance_violations(cleaned[spec.cleaner], spec)
        for spec in WAREHOUSE.values()
        if cleaned.get(spec.cleaner) is not None
    ]
    return reduce(DataFrame.unionByName, parts)


def customer_ids_of_most_frequent_person(customers: DataFrame) -> DataFrame:
    """All customer records of the person with the most records (ties: smallest id)."""
    per_person = (
        customers.where(F.col("customer_unique_id").isNotNull())
        .groupBy("customer_unique_id")
        .agg(F.count(F.lit(1)).alias("_records"))
    )
    # A top-1 over per-person counts: planned as a distributed take-ordered.
    top = per_person.orderBy(F.desc("_records"), F.asc("customer_unique_id")).limit(1)
    return customers.join(F.broadcast(top.select("customer_unique_id")), "customer_unique_id", "left_semi").select(
        "customer_id"
    )


__all__ = [
    "customer_ids_of_most_frequent_person",
    "foreign_key_orphans",
    "missing_to_null",
    "not_null_violations",
    "primary_key_violations",
    "raw_duplicate_report",
    "schema_conformance_violations",
]
