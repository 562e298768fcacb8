"""Customer analytics: repeat buying, cohorts, RFM scores and segments.

A person is a ``customer_unique_id``; people reorder under new customer
records, so orders are first joined to their customer record and then
grouped by person.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradewind.functions.numbers import percent_of
from tradewind.functions.timestamps import delivery_days, months_between_calendar, year_month
from tradewind.operators.ranking import global_rank, join_rank, rank_lookup
from tradewind.plans.sales import payments_per_order

DEC = "decimal(20,2)"


def orders_with_person(orders: DataFrame, customers: DataFrame) -> DataFrame:
    return orders.join(customers.select("customer_id", "customer_unique_id", "customer_state"), "customer_id")


def orders_per_person(orders: DataFrame, customers: DataFrame) -> DataFrame:
    return (
        orders_with_person(orders, customers)
        .groupBy("customer_unique_id")
        .agg(F.count_distinct("order_id").alias("orders"))
    )


def repeat_customer_rate(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Share of people who placed more than one order."""
    per = orders_per_person(orders, customers)
    g = per.agg(
        F.count(F.lit(1)).alias("persons"),
        F.count(F.when(F.col("orders") >= 2, F.lit(1))).alias("repeat_persons"),
    )
    return g.withColumn("repeat_rate", percent_of("repeat_persons", "persons"))


def orders_per_person_histogram(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """How many people placed one, two, three or more orders."""
    per = orders_per_person(orders, customers)
    return (
        per.groupBy(F.col("orders").alias("orders_per_person"))
        .agg(F.count(F.lit(1)).alias("persons"))
        .orderBy("orders_per_person")
    )


def customer_cohort_retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Monthly cohorts of first-time buyers and the share ordering in each later month."""
    ts = F.col("order_purchase_timestamp")
    o = (
        orders_with_person(orders, customers)
        .where(ts.isNotNull() & F.col("customer_unique_id").isNotNull())
        .select("customer_unique_id", F.date_trunc("month", ts).alias("_month"))
    )
    person_months = o.distinct()
    first = person_months.groupBy("customer_unique_id").agg(F.min("_month").alias("_cohort"))
    activity = person_months.join(first, "customer_unique_id").select(
        "customer_unique_id",
        year_month("_cohort").alias("cohort_month"),
        months_between_calendar("_cohort", "_month").alias("months_since"),
    )
    sizes = first.groupBy(year_month("_cohort").alias("cohort_month")).agg(F.count(F.lit(1)).alias("cohort_size"))
    active = activity.groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).alias("active_persons"))
    return (
        active.join(sizes, "cohort_month")
        .select(
            "cohort_month",
            F.col("months_since").cast("int").alias("months_since"),
            "cohort_size",
            "active_persons",
            percent_of("active_persons", "cohort_size").alias("retention_pct"),
        )
        .orderBy("cohort_month", "months_since")
    )


def rfm_measures(orders: DataFrame, customers: DataFrame, payments: DataFrame) -> DataFrame:
    """Per person: last purchase, recency in whole days to the latest purchase, orders and spend."""
    ts = F.col("order_purchase_timestamp")
    o = orders_with_person(orders, customers).where(ts.isNotNull())
    paid = o.select("order_id", "customer_unique_id", "order_purchase_timestamp").join(
        payments_per_order(payments).select("order_id", "paid"), "order_id", "left"
    )
    per = paid.groupBy("customer_unique_id").agg(
        F.max("order_purchase_timestamp").alias("last_purchase"),
        F.count_distinct("order_id").alias("orders"),
        F.coalesce(F.sum("paid"), F.lit(0)).cast(DEC).alias("monetary"),
    )
    latest = o.agg(F.max("order_purchase_timestamp").alias("_latest"))
    # One row: a bounded broadcast of the reference time.
    return per.join(F.broadcast(latest)).select(
        "customer_unique_id",
        "last_purchase",
        delivery_days("last_purchase", "_latest").alias("recency_days"),
        "orders",
        "monetary",
    )


def customer_rfm_scores(orders: DataFrame, customers: DataFrame, payments: DataFrame) -> DataFrame:
    """Recency, frequency and monetary scores 1..5 for every person with an order.

    A score is 1 + floor(5 * (people with a strictly worse value) / people);
    the counts come from value histograms, so a value shared by most people
    (one order each) costs one row per task rather than one hot task.
    """
    from tradewind.plans.models import materialize

    # Written once: the three range partitions below each sample their input,
    # and the later joins read it again, so none of them recomputes the
    # per-person aggregate from the order and payment facts.
    m = materialize(rfm_measures(orders, customers, payments), "rfm-measures")
    n = m.agg(F.count(F.lit(1)).alias("_people"))
    # All three lookups come from the same measures, so each counts the same
    # people. Rank descending by recency: rank - 1 people have strictly
    # larger recency.
    r = rank_lookup(m, "recency_days", "_r_rank", descending=True)
    f = rank_lookup(m, "orders", "_f_rank", descending=False)
    mo = rank_lookup(m, "monetary", "_m_rank", descending=False)
    m = join_rank(join_rank(join_rank(m, r, "recency_days"), f, "orders"), mo, "monetary")

    def score(rank_col: str):
        return (F.lit(1) + F.floor(F.lit(5) * (F.col(rank_col) - 1) / F.col("_people"))).cast("int")

    # One row: a bounded broadcast of the number of people.
    return (
        m.join(F.broadcast(n))
        .select(
            "customer_unique_id",
            "last_purchase",
            "recency_days",
            "orders",
            "monetary",
            score("_r_rank").alias("r_score"),
            score("_f_rank").alias("f_score"),
            score("_m_rank").alias("m_score"),
        )
        .orderBy(F.asc_nulls_last("customer_unique_id"))
    )


def customer_segments_kmeans(
    orders: DataFrame, customers: DataFrame, payments: DataFrame, k: int = 4, seed: int = 7
) -> DataFrame:
    """Cluster people into ``k`` segments by recency, frequency and spend.

    Features are log-scaled and standardised, then Spark ML's k-means
    iterates until the centres move less than its tolerance. Each segment is
    numbered by ascending mean spend so numbering is stable across runs.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    m = rfm_measures(orders, customers, payments).select(
        "customer_unique_id",
        "recency_days",
        "orders",
        "monetary",
        F.log1p(F.col("recency_days").cast("double")).alias("_r"),
        F.log1p(F.col("orders").cast("double")).alias("_f"),
        F.log1p(F.col("monetary").cast("double")).alias("_m"),
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=["_r", "_f", "_m"], outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
            KMeans(k=k, seed=seed, featuresCol="_features", predictionCol="_cluster", maxIter=100, tol=1e-6),
        ]
    )
    from tradewind.plans.models import materialize

    m = materialize(m, "segment-features")
    model = pipeline.fit(m)
    scored = model.transform(m)
    order = scored.groupBy("_cluster").agg(F.avg("monetary").alias("_spend"))
    ranked = global_rank(order, "_spend", "segment", descending=False, partitions=1)
    # At most k rows: a bounded broadcast.
    return (
        scored.join(F.broadcast(ranked.select("_cluster", "segment")), "_cluster")
        .select("customer_unique_id", F.col("segment").cast("int"), "recency_days", "orders", "monetary")
        .orderBy(F.asc_nulls_last("customer_unique_id"))
    )


def person_address_history(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """From when until when each zip code and state applied to a person, by their orders.

    Orders in a row with the same location make one version. Runs are found month by month first, so
    that a person with very many orders is spread over tasks; then the runs of a person are joined up.
    """
    place = customers.select(
        "customer_id", "customer_unique_id", F.struct("customer_zip_code_prefix", "customer_state").alias("place")
    )
    placed = orders.where(F.col("order_purchase_timestamp").isNotNull()).join(place, "customer_id").select(
        "customer_unique_id",
        "place",
        F.struct("order_purchase_timestamp", "order_id").alias("at"),
        F.date_trunc("month", "order_purchase_timestamp").alias("month"),
        F.lit(1).cast("bigint").alias("orders"),
    )

    def runs(rows: DataFrame, keys: list[str]) -> DataFrame:
        """Neighbouring rows with the same place as one row, with its number among those of ``keys``."""
        in_order = Window.partitionBy(*keys).orderBy("at")
        moved = ~F.col("place").eqNullSafe(F.lag("place").over(in_order))
        numbered = rows.withColumn("moved", moved.cast("int")).withColumn("version", F.sum("moved").over(in_order).cast("int"))
        return numbered.groupBy(*keys, "version").agg(
            F.min("at").alias("at"), F.first("place").alias("place"), F.sum("orders").alias("orders")
        )

    versions = runs(runs(placed, ["customer_unique_id", "month"]).drop("version"), ["customer_unique_id"])
    start = F.col("at.order_purchase_timestamp")
    return versions.select(
        "customer_unique_id",
        "version",
        "place.*",
        start.alias("valid_from"),
        F.lead(start).over(Window.partitionBy("customer_unique_id").orderBy("version")).alias("valid_to"),
        "orders",
    )
