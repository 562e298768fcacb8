"""Ranks over whole tables and top-k within groups, without a single-task window.

``Window.orderBy`` with no partition key sorts every row in one task. These
operators keep the work spread over the cluster:

* :func:`rank_lookup` turns a column into a (value, rank) table. It first
  counts rows per distinct value, which Spark pre-aggregates on the map side,
  so a value held by a third of all rows is one row per task. The distinct
  values are range-partitioned (each occurs once, so the ranges stay
  balanced); a running sum within each range plus the totals of the ranges
  before it gives the number of rows with a strictly better value. Only one
  row per range partition (a bounded, tiny table) is broadcast.
* :func:`global_rank` joins that lookup back on the value. The lookup has one
  row per distinct value; adaptive execution broadcasts it when it is small
  and otherwise splits a skewed value's partition of the ranked side.
* :func:`top_k_per_group` ranks first inside (group, salt) buckets and keeps
  each bucket's top k, then ranks the survivors per group. Any row whose
  group rank is at most k survives its bucket, and so do all rows above it,
  so the final rank is exact while a hot group is split over ``salt_buckets``
  tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradewind.session import run_folder


def rank_lookup(
    df: DataFrame,
    value: str,
    rank_col: str,
    descending: bool = True,
    partitions: int | None = None,
) -> DataFrame:
    """One row per distinct ``value`` (nulls included) with its SQL ``RANK``.

    The rank is 1 + the number of rows of ``df`` with a strictly better value;
    rows with a null value rank after all others.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = F.desc_nulls_last(value) if descending else F.asc_nulls_last(value)
    hist = df.groupBy(value).agg(F.count(F.lit(1)).alias("_rows"))
    # Written once and read twice: both reads must see the same ranges.
    path = run_folder(spark, "rank-histogram")
    hist.repartitionByRange(n, order).withColumn("_range", F.spark_partition_id()).write.parquet(path)
    ranged = spark.read.parquet(path)
    sizes = ranged.groupBy("_range").agg(F.sum("_rows").alias("_range_rows"))
    earlier_ranges = F.coalesce(
        F.sum("_range_rows").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0),
    )
    offsets = sizes.select("_range", earlier_ranges.alias("_offset"))
    earlier_values = F.coalesce(
        F.sum("_rows").over(
            Window.partitionBy("_range").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        ),
        F.lit(0),
    )
    # ``offsets`` has one row per range partition: a bounded broadcast.
    return (
        ranged.withColumn("_within", earlier_values)
        .join(F.broadcast(offsets), "_range")
        .select(value, (F.col("_offset") + F.col("_within") + 1).cast("int").alias(rank_col))
    )


def global_rank(
    df: DataFrame,
    value: str,
    rank_col: str,
    descending: bool = True,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``rank_col`` = 1 + number of rows with a strictly better ``value``.

    Ties share a rank and the next rank is skipped (SQL ``RANK``). Rows with
    a null value rank after all others.
    """
    return join_rank(df, rank_lookup(df, value, rank_col, descending, partitions), value)


def join_rank(df: DataFrame, lookup: DataFrame, value: str) -> DataFrame:
    """Attach a :func:`rank_lookup` table to ``df`` by value, nulls matching nulls."""
    keyed = lookup.withColumnRenamed(value, "_rank_value")
    return df.join(keyed, df[value].eqNullSafe(keyed["_rank_value"])).drop("_rank_value")


def top_k_per_group(
    df: DataFrame,
    group_cols: list[str],
    order: Column,
    k: int,
    rank_col: str,
    salt_of: Column,
    salt_buckets: int = 32,
) -> DataFrame:
    """Rows whose rank within their group (SQL ``RANK`` by ``order``) is at most ``k``.

    ``salt_of`` is a deterministic per-row column (such as the row's id) used
    to spread one group over ``salt_buckets`` buckets.
    """
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(salt_of), F.lit(salt_buckets)))
    bucket_rank = F.rank().over(Window.partitionBy(*group_cols, "_salt").orderBy(order))
    survivors = salted.withColumn("_bucket_rank", bucket_rank).where(F.col("_bucket_rank") <= k)
    final_rank = F.rank().over(Window.partitionBy(*group_cols).orderBy(order))
    return (
        survivors.withColumn(rank_col, final_rank.cast("int"))
        .where(F.col(rank_col) <= k)
        .drop("_salt", "_bucket_rank")
    )
