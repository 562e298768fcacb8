"""What people buy together, and what they buy one after another."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewind.functions.numbers import percent_of
from tradewind.operators.graph import connected_groups
from tradewind.plans.sales import pairs_bought_together
from tradewind.session import write_and_read


def product_bundles(items: DataFrame, min_orders: int = 2) -> DataFrame:
    """Groups of products that buyers combine, one row per product.

    Two products are linked if at least ``min_orders`` orders contain both. A bundle is all
    products that links connect, through any number of others; its id is its smallest product.
    ``bundle_orders`` counts the orders with two or more different products of the bundle.
    """
    bought = items.where("product_id is not null and order_id is not null").select("order_id", "product_id").distinct()
    bought = write_and_read(bought, "bought-products")
    pairs = pairs_bought_together(bought, min_orders)
    groups = connected_groups(pairs.select(F.col("product_a").alias("node"), F.col("product_b").alias("other")))
    groups = groups.select(F.col("node").alias("product_id"), F.col("group").alias("bundle_id"))
    orders = (
        bought.join(groups, "product_id").groupBy("bundle_id", "order_id").agg(F.count("*").alias("products"))
        .where("products > 1").groupBy("bundle_id").agg(F.count("*").alias("bundle_orders"))
    )
    sizes = groups.groupBy("bundle_id").agg(F.count("*").alias("bundle_products"))
    return groups.join(sizes.join(orders, "bundle_id"), "bundle_id").select(
        "product_id", "bundle_id", "bundle_products", "bundle_orders"
    )


def category_purchase_sequences(
    orders: DataFrame, customers: DataFrame, items: DataFrame, products: DataFrame, least_people: int = 2, least_percent: int = 1
) -> DataFrame:
    """Category sequences that many people follow over their successive orders, however long.

    A person follows a sequence if they bought its categories in this order at ever later times. Listed are
    those of at least ``least_people`` people and ``least_percent`` % of all who bought at two times or more.

    Frequent sequences are lengthened by one category at a time. Per person and sequence, only the earliest time at which
    it can be complete is kept, so that a person with very many orders adds few rows.
    """
    bought = orders.where("order_purchase_timestamp is not null").join(customers, "customer_id").join(items, "order_id")
    steps = (
        bought.join(products.where("category_name is not null"), "product_id")
        .select(F.col("customer_unique_id").alias("person"), F.col("order_purchase_timestamp").alias("time"), F.col("category_name").alias("category"))
        .distinct()
    )
    steps = write_and_read(steps, "purchase-steps")
    returning = steps.groupBy("person").agg(F.min("time").alias("first"), F.max("time").alias("last")).where("first < last")
    steps = write_and_read(steps.join(returning, "person", "left_semi"), "steps-of-returning-people")
    everyone = returning.count()
    needed = max(least_people, -(-everyone * least_percent // 100))
    followed = steps.groupBy("person", "category").agg(F.min("time").alias("end")).select("person", F.array("category").alias("categories"), "end")
    found = []
    while True:
        followed = write_and_read(followed, "followed-sequences")
        people = write_and_read(followed.groupBy("categories").agg(F.count("*").alias("people")).where(F.col("people") >= needed), "frequent-sequences")
        found.append(people)
        if people.isEmpty():
            break
        followed = followed.join(people, "categories", "left_semi")
        # Sequences of a person often end at the same few times; what follows is looked up once for each.
        following = (
            followed.select("person", "end").distinct().join(steps, "person").where("time > end")
            .groupBy("person", "end", "category").agg(F.min("time").alias("next"))
        )
        followed = followed.join(following, ["person", "end"]).select(
            "person", F.concat("categories", F.array("category")).alias("categories"), F.col("next").alias("end")
        )
    return reduce(DataFrame.unionAll, found).where(F.size("categories") > 1).select(
        "categories", "people", percent_of("people", F.lit(everyone)).alias("people_pct")
    )
