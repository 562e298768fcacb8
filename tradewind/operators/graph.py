"""Groups of values that links connect, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewind.session import write_and_read


def _fingerprint(links: DataFrame) -> tuple:
    """A row count and checksum that change with the set of links."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other")), F.sum(F.hash("node", "other"))).first())


def connected_groups(links: DataFrame) -> DataFrame:
    """(node, group) of every linked value; ``group`` is the smallest value of its group.

    ``links`` has the columns (node, other), in either direction. Each round hangs a value's larger neighbours,
    then its smaller ones, on the smallest value near it, until every group is a star around its smallest value.
    A round reads only the links that the one before wrote, and no value's neighbours are gathered in one place.
    """
    ends = F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")
    links = write_and_read(links.where("node != other").select(*ends).distinct(), "links")
    before, now = None, _fingerprint(links)
    while now != before:
        both = links.unionAll(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
        larger = both.join(least, "node").where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other"))
        larger = write_and_read(larger.distinct(), "larger-links")
        least = larger.groupBy("node").agg(F.min("other").alias("least"))
        smaller = larger.join(least, "node").where("other != least").select(F.col("other").alias("node"), F.col("least").alias("other"))
        links = write_and_read(smaller.unionAll(least.withColumnRenamed("least", "other")).distinct(), "links")
        before, now = now, _fingerprint(links)
    centres = links.select(F.col("other").alias("node")).distinct()
    return links.withColumnRenamed("other", "group").unionAll(centres.withColumn("group", F.col("node")))
