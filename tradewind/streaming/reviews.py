"""Reviews matched with deliveries while both arrive, in any order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tradewind.functions.text import normalize_text
from tradewind.operators.cleaning import clean_orders, clean_reviews
from tradewind.operators.conform import WAREHOUSE, conform, row_problems

MATCHED = (
    "order_id string, review_id string, review_score int, review_creation_date timestamp_ntz, "
    "order_delivered_customer_date timestamp_ntz, is_late tinyint"
)


def deliveries(raw: DataFrame) -> DataFrame:
    """Delivered order rows: id, delivery time and whether it was late."""
    cleaned = clean_orders(raw).withColumn("order_id", normalize_text("order_id"))
    return cleaned.where("order_id is not null and order_delivered_customer_date is not null").select(
        "order_id", "order_delivered_customer_date", "is_late"
    )


def loaded_reviews(raw: DataFrame) -> DataFrame:
    """Reviews as the warehouse would load them; rows that it would reject are left out."""
    spec = WAREHOUSE["fact_reviews"]
    return conform(clean_reviews(raw), spec).where((row_problems(spec) == "") & F.col("order_id").isNotNull()).select(
        "order_id", "review_id", "review_score", "review_creation_date"
    )


def matches(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Each delivery with each review of its order, once; for tables and streams.

    Repeats go before the join, which keeps its state small and its pairs unique.
    """
    first, second = deliveries(orders).dropDuplicates(), loaded_reviews(reviews).dropDuplicates()
    return first.join(second, "order_id").select(*(column.split()[0] for column in MATCHED.split(", ")))


def run_reviews_with_deliveries(
    spark: SparkSession, orders_dir: str, reviews_dir: str, schemas: tuple[StructType, StructType], out_dir: str,
    files_per_batch: int | None = None, once: bool = True,
):
    """Append matches to ``out_dir/matched`` as they arise.

    A micro-batch takes all files that have arrived, or at most ``files_per_batch`` of each side: every micro-batch
    opens and commits the state of all partitions, so one per file would cost more than the rows in it.
    Neither side ever expires, as a review may arrive long before or after its order; on a cluster, let the session
    keep streaming state in RocksDB. A restarted job goes on from its checkpoint, and the file sink
    lists each micro-batch once, so nothing is lost or repeated.
    """
    limit = {} if files_per_batch is None else {"maxFilesPerTrigger": files_per_batch}
    orders, reviews = (
        spark.readStream.schema(schema).options(**limit).parquet(folder)
        for folder, schema in zip((orders_dir, reviews_dir), schemas, strict=True)
    )
    writer = (
        matches(orders, reviews).writeStream.format("parquet").outputMode("append")
        .option("path", f"{out_dir}/matched").option("checkpointLocation", f"{out_dir}/_checkpoint")
    )
    query = (writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")).start()
    if once:
        query.awaitTermination()
    return query


def reviews_with_deliveries_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """All matches written so far."""
    return spark.read.schema(MATCHED).parquet(f"{out_dir}/matched")
