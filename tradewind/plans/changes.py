"""The shop's change feed of orders, applied to the stored orders table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.functions.text import normalize_text
from tradewind.functions.timestamps import parse_timestamp
from tradewind.operators.cleaning import clean_orders
from tradewind.operators.conform import WAREHOUSE, conform, row_problems
from tradewind.plans.warehouse import fresh_paths, manifest_entry, record_state, stored_rows, stored_table
from tradewind.session import write_and_read

ORDERS = WAREHOUSE["fact_orders"]
ABOUT = ("change_id", "changed_at", "operation")


def checked_changes(raw: DataFrame) -> DataFrame:
    """Typed change rows, exact repeats once; ``reason`` tells why a row can't be used, else it is null."""
    typed = conform(clean_orders(raw.distinct(), *ABOUT), ORDERS, ABOUT)
    typed = typed.withColumns({"changed_at": parse_timestamp("changed_at"), "operation": normalize_text("operation")})
    known = F.coalesce(F.col("operation").isin("upsert", "delete"), F.lit(False))
    reason = F.concat_ws(
        "; ",
        F.nullif(row_problems(ORDERS), F.lit("")),
        F.when(F.col("changed_at").isNull(), F.lit("unreadable time of change")),
        F.when(~known, F.lit("unknown operation")),
    )
    return typed.select(*ABOUT, *ORDERS.column_names, F.nullif(reason, F.lit("")).alias("reason"))


def latest_changes(changes: DataFrame) -> DataFrame:
    """The change that decides each order: the latest, ties by the highest change_id.

    Being a maximum, it doesn't depend on the order of the changes or on how they are divided.
    """
    rest = [c for c in ORDERS.column_names if c != "order_id"]
    last = changes.groupBy("order_id").agg(F.max(F.struct("changed_at", "change_id", "operation", *rest)).alias("last"))
    return last.select("order_id", "last.*").select(*ABOUT, *ORDERS.column_names)


def apply_order_changes(spark: SparkSession, changes: DataFrame, out_dir: str) -> DataFrame:
    """Bring the orders table stored in ``out_dir`` up to date, and return it.

    An 'upsert' becomes the order's whole row, a 'delete' removes it. When each order last changed is kept, deletions
    included, so that an older change that arrives in a later run has no effect. It is committed together
    with the table. Unusable changes are written to quarantine with a reason.
    """
    entry = manifest_entry(spark, out_dir, "fact_orders")
    path, quarantine_path = fresh_paths(out_dir, "fact_orders")
    checked = write_and_read(checked_changes(changes), "checked-changes")
    decided = latest_changes(checked.where("reason is null"))
    times = ("order_id", "changed_at", "change_id")
    known = spark.read.parquet(entry["last_changes"]).select(*times) if entry.get("last_changes") else None
    if known is not None:
        before = known.select("order_id", F.struct("changed_at", "change_id").alias("before"))
        newer = F.col("before").isNull() | (F.struct("changed_at", "change_id") > F.col("before"))
        decided = decided.join(before, "order_id", "left").where(newer).drop("before")
    decided = write_and_read(decided, "order-changes")
    upserts = decided.where("operation = 'upsert'").select(*ORDERS.column_names, F.lit(1).cast("bigint").alias("_copies"))
    stored_rows(spark, entry).join(decided, "order_id", "left_anti").unionByName(upserts).write.parquet(path)
    last = decided.select(*times)
    if known is not None:
        last = last.unionAll(known.join(decided, "order_id", "left_anti"))
    last.write.parquet(f"{path}-last-changes")
    checked.where("reason is not null").write.parquet(f"{quarantine_path}-changes")
    record_state(spark, out_dir, "fact_orders", {**entry, "paths": [path], "last_changes": f"{path}-last-changes"})
    return stored_table(spark, out_dir, "fact_orders")
