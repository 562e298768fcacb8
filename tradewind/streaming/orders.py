"""Structured Streaming jobs over arriving order export rows.

Order rows land as Parquet files in a folder; each job reads that folder as
a stream and keeps a result table up to date. Every job runs with a
checkpoint location, so a restarted job resumes from the last committed
micro-batch: streaming state (de-duplication keys, counts) lives in the
checkpoint, and sinks are written so that replaying a micro-batch gives the
same table (complete results overwrite; merged tables are versioned per
batch id and committed through a manifest).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tradewind.functions.text import normalize_text
from tradewind.functions.timestamps import hour_of_day, parse_timestamp
from tradewind.operators.merge import MERGED_SCHEMA, merge_orders, order_states, split_merged
from tradewind.plans.reports import FUNNEL_STAGES
from tradewind.plans.warehouse import commit_version, latest_version
from tradewind.sources.raw import RAW_COLUMNS

RAW_ORDER_SCHEMA = StructType([StructField(c, StringType()) for c in RAW_COLUMNS["shop_orders"]])


def order_row_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Raw order rows arriving as Parquet files in ``landing_dir``."""
    return (
        spark.readStream.schema(RAW_ORDER_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )


def _run(query_builder, checkpoint: str, once: bool = True):
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    q = writer.start()
    if once:
        q.awaitTermination()
    return q


def _overwrite_sink(path: str):
    def sink(batch: DataFrame, batch_id: int) -> None:
        # A complete result replaces the table: replaying a batch is harmless.
        batch.write.mode("overwrite").parquet(path)

    return sink


def orders_by_hour_counts(rows: DataFrame) -> DataFrame:
    """Distinct orders per purchase hour from a stream of raw order rows."""
    keyed = rows.select(
        normalize_text("order_id").alias("order_key"),
        hour_of_day(parse_timestamp("order_purchase_timestamp")).alias("hour_of_day"),
    )
    return keyed.dropDuplicates(["order_key", "hour_of_day"]).groupBy("hour_of_day").agg(
        F.count(F.lit(1)).alias("total_orders")
    )


def run_orders_by_hour(spark: SparkSession, landing_dir: str, out_dir: str, once: bool = True):
    """Keep order counts per purchase hour in ``out_dir/result`` up to date."""
    counts = orders_by_hour_counts(order_row_stream(spark, landing_dir))
    builder = counts.writeStream.outputMode("complete").foreachBatch(_overwrite_sink(f"{out_dir}/result"))
    return _run(builder, f"{out_dir}/_checkpoint", once)


def orders_by_hour_result(spark: SparkSession, out_dir: str) -> DataFrame:
    return (
        spark.read.parquet(f"{out_dir}/result")
        .select("hour_of_day", F.col("total_orders").cast("bigint"))
        .orderBy(F.desc("total_orders"), F.asc_nulls_last("hour_of_day"))
    )


def funnel_stage_counts(rows: DataFrame) -> DataFrame:
    """Distinct orders reaching each funnel stage, from a stream of raw order rows."""
    key = normalize_text("order_id")
    stages = F.array(
        F.lit(FUNNEL_STAGES[0]),
        F.when(parse_timestamp("order_approved_at").isNotNull(), F.lit(FUNNEL_STAGES[1])),
        F.when(parse_timestamp("order_delivered_carrier_date").isNotNull(), F.lit(FUNNEL_STAGES[2])),
    )
    events = rows.select(key.alias("order_key"), F.explode(stages).alias("funnel_stage")).where(
        F.col("funnel_stage").isNotNull()
    )
    return events.dropDuplicates(["funnel_stage", "order_key"]).groupBy("funnel_stage").agg(
        F.count(F.lit(1)).alias("count")
    )


def run_order_funnel(spark: SparkSession, landing_dir: str, out_dir: str, once: bool = True):
    """Keep the checkout funnel stage counts in ``out_dir/result`` up to date."""
    counts = funnel_stage_counts(order_row_stream(spark, landing_dir))
    builder = counts.writeStream.outputMode("complete").foreachBatch(_overwrite_sink(f"{out_dir}/result"))
    return _run(builder, f"{out_dir}/_checkpoint", once)


def order_funnel_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """The funnel table: three stages with counts and shares of all orders."""
    counts = spark.read.parquet(f"{out_dir}/result")
    stages = spark.createDataFrame([(s, i) for i, s in enumerate(FUNNEL_STAGES)], "funnel_stage string, _pos int")
    joined = stages.join(counts, "funnel_stage", "left").withColumn("count", F.coalesce("count", F.lit(0)).cast("bigint"))
    # Three rows: the window spans the stage table only.
    total = F.max(F.when(F.col("_pos") == 0, F.col("count"))).over(Window.partitionBy())
    rate = F.when(F.col("_pos") == 0, F.lit(100)).otherwise(
        F.round(F.try_divide(F.col("count").cast("decimal(20,0)") * 100, total), 2)
    )
    return joined.select("funnel_stage", "count", rate.cast("decimal(5,2)").alias("conversion_rate"), "_pos").orderBy(
        "_pos"
    ).drop("_pos")


# ---------------------------------------------------------------------------
# Continuous ingest with the upsert rule
# ---------------------------------------------------------------------------


def _read_buckets(spark: SparkSession, paths: list[str]) -> DataFrame:
    return spark.read.schema(MERGED_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], MERGED_SCHEMA)


def _ingest_sink(spark: SparkSession, out_dir: str, buckets: int):
    def sink(batch: DataFrame, batch_id: int) -> None:
        state = latest_version(spark, f"{out_dir}/_state") or {"batch_id": -1, "buckets": {}}
        if state["batch_id"] >= batch_id:
            return  # this batch was committed before a restart
        bucket = F.pmod(F.xxhash64("order_id"), F.lit(buckets)).cast("int")
        incoming = order_states(batch)
        touched = [str(r[0]) for r in incoming.select(bucket).distinct().collect()]  # one number per bucket
        stored = _read_buckets(spark, [state["buckets"][b] for b in touched if b in state["buckets"]])
        merged = merge_orders(incoming.unionByName(stored.drop("reason"))).withColumn("bucket", bucket)
        path = f"{out_dir}/orders/batch-{batch_id}-{uuid.uuid4().hex[:12]}"
        merged.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(path)
        paths = state["buckets"] | {b: f"{path}/bucket={b}" for b in touched}
        commit_version(spark, f"{out_dir}/_state", batch_id, {"batch_id": batch_id, "buckets": paths})

    return sink


def run_order_ingest(spark: SparkSession, landing_dir: str, out_dir: str, once: bool = True, buckets: int = 64):
    """Merge arriving order rows into the current-state orders table.

    The table is divided into ``buckets`` by order id, and a micro-batch rewrites only
    the buckets that its rows belong to, quarantined rows included. Merging is
    idempotent and order-independent, so a replayed batch changes nothing. Keep
    ``buckets`` the same for the life of a table.
    """
    builder = order_row_stream(spark, landing_dir).writeStream.foreachBatch(_ingest_sink(spark, out_dir, buckets))
    return _run(builder, f"{out_dir}/_checkpoint", once)


def order_ingest_result(spark: SparkSession, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """(current orders, quarantined rows) of the committed ingest state."""
    state = latest_version(spark, f"{out_dir}/_state")
    return split_merged(_read_buckets(spark, [*state["buckets"].values()] if state else []))


# ---------------------------------------------------------------------------
# Daily counts that close after an allowed lateness
# ---------------------------------------------------------------------------


def _order_days(rows: DataFrame) -> DataFrame:
    """(order_key, day_end) of raw order rows with a purchase time."""
    day = parse_timestamp("order_purchase_timestamp").cast("date")
    return rows.select(
        normalize_text("order_id").alias("order_key"), F.date_add(day, 1).cast("timestamp").alias("day_end")
    ).where(F.col("order_key").isNotNull() & F.col("day_end").isNotNull())


def run_late_order_counts(
    spark: SparkSession, landing_dir: str, out_dir: str, lateness_days: int = 3, once: bool = True, files_per_batch: int = 1
):
    """Collect each purchase day's orders until the day closes.

    The stream's watermark closes a day ``lateness_days`` after the newest day seen. An
    order that first arrives after that is not counted. Where each arrival is written as several
    files, name their number as ``files_per_batch``, so that a micro-batch takes an arrival whole.
    """
    orders = _order_days(order_row_stream(spark, landing_dir, files_per_batch)).withWatermark("day_end", f"{lateness_days} days")
    builder = (
        orders.dropDuplicates(["order_key", "day_end"])
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", f"{out_dir}/counted")
    )
    return _run(builder, f"{out_dir}/_checkpoint", once)


def late_order_counts_result(spark: SparkSession, landing_dir: str, out_dir: str, lateness_days: int = 3) -> DataFrame:
    """Per purchase day: counted orders, whether the day is closed, and orders that came too late."""
    counted = spark.read.schema("order_key string, day_end timestamp").parquet(f"{out_dir}/counted")
    arrived = _order_days(spark.read.schema(RAW_ORDER_SCHEMA).parquet(landing_dir)).distinct()
    late = arrived.join(counted, ["order_key", "day_end"], "left_anti")
    per_day = (
        counted.select("day_end", F.lit(0).alias("late"))
        .unionAll(late.select("day_end", F.lit(1)))
        .groupBy("day_end")
        .agg(F.count_if(F.col("late") == 0).alias("orders"), F.sum("late").alias("late_orders"))
    )
    newest = counted.agg((F.max("day_end") - F.expr(f"interval {int(lateness_days)} days")).alias("watermark"))
    return per_day.join(F.broadcast(newest)).select(  # one row
        F.date_sub(F.col("day_end").cast("date"), 1).alias("purchase_date"),
        "orders",
        (F.col("day_end") <= F.col("watermark")).alias("closed"),
        "late_orders",
    )


__all__ = [
    "late_order_counts_result",
    "order_funnel_result",
    "order_ingest_result",
    "order_row_stream",
    "orders_by_hour_result",
    "run_late_order_counts",
    "run_order_funnel",
    "run_order_ingest",
    "run_orders_by_hour",
]
