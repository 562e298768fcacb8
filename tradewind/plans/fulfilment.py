"""Delivery, review and seller analytics.

Item-level facts are reduced to one row per (order, seller) or per order
before they meet the orders table, so a seller holding a tenth of all lines
is pre-aggregated map-side instead of dragging its lines through the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradewind.functions.numbers import percent_of
from tradewind.functions.text import normalize_text
from tradewind.functions.timestamps import delivery_days, parse_timestamp, year_month
from tradewind.operators.ranking import global_rank
from tradewind.session import write_and_read

DEC = "decimal(20,2)"


def _orders_with_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    return orders.join(customers.select("customer_id", "customer_state"), "customer_id")


def late_delivery_rate_by_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Share of delivered orders that arrived after the promised date, per customer state."""
    o = _orders_with_state(orders, customers).where(F.col("order_delivered_customer_date").isNotNull())
    g = o.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.count(F.when(F.col("is_late") == 1, F.lit(1))).alias("late_orders"),
    )
    return g.withColumn("late_rate", percent_of("late_orders", "delivered_orders")).orderBy(
        F.asc_nulls_last("customer_state")
    )


def delivery_days_by_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Average and extremes of delivery days per customer state."""
    o = _orders_with_state(orders, customers).where(F.col("delivery_days").isNotNull())
    return (
        o.groupBy("customer_state")
        .agg(
            F.count(F.lit(1)).alias("delivered_orders"),
            F.avg("delivery_days").cast("double").alias("avg_delivery_days"),
            F.min("delivery_days").alias("min_delivery_days"),
            F.max("delivery_days").alias("max_delivery_days"),
        )
        .orderBy(F.asc_nulls_last("customer_state"))
    )


def _delivery_status():
    return (
        F.when(F.col("order_delivered_customer_date").isNull(), F.lit("undelivered"))
        .when(F.col("is_late") == 1, F.lit("late"))
        .otherwise(F.lit("on_time"))
    )


def _score_measures(prefix_rows: str, score: str = "review_score"):
    s = F.col(score)
    return [
        F.count(s).alias(prefix_rows),
        F.avg(s).cast("double").alias("avg_score"),
        F.count(F.when(s <= 2, F.lit(1))).alias("_low"),
    ]


def review_score_by_lateness(reviews: DataFrame, orders: DataFrame) -> DataFrame:
    """Review scores of late, on-time and undelivered orders."""
    o = orders.select("order_id", _delivery_status().alias("delivery_status"))
    joined = reviews.select("order_id", "review_score").join(o, "order_id")
    g = joined.groupBy("delivery_status").agg(F.count(F.lit(1)).alias("reviews"), *_score_measures("scored_reviews"))
    return g.select(
        "delivery_status",
        "reviews",
        "scored_reviews",
        "avg_score",
        percent_of("_low", "scored_reviews").alias("low_score_share"),
    ).orderBy("delivery_status")


def review_answer_time_by_score(reviews: DataFrame) -> DataFrame:
    """How long reviews wait for an answer, by review score."""
    created, answered = F.col("review_creation_date"), F.col("review_answer_timestamp")
    both = created.isNotNull() & answered.isNotNull()
    hours = F.timestamp_diff("MICROSECOND", created, answered) / F.lit(3_600_000_000.0)
    return (
        reviews.groupBy("review_score")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.count(F.when(both, F.lit(1))).alias("answered"),
            F.avg(F.when(both, hours)).cast("double").alias("avg_answer_hours"),
            F.count("review_comment_message").alias("with_message"),
        )
        .orderBy(F.asc_nulls_last("review_score"))
    )


def review_response_rate(reviews: DataFrame) -> DataFrame:
    """Share of reviews answered within one, three and seven days, per month of review."""
    waited = F.timestamp_diff("MICROSECOND", F.col("review_creation_date"), F.col("review_answer_timestamp"))
    limits = {f"within_{n}_day{'s' * (n > 1)}": n * 86_400_000_000 for n in (1, 3, 7)}
    g = reviews.groupBy(year_month("review_creation_date").alias("review_month")).agg(
        F.count(F.lit(1)).alias("reviews"),
        *[F.count(F.when(waited <= F.lit(limit), F.lit(1))).alias(name) for name, limit in limits.items()],
    )
    return g.select("review_month", "reviews", *[percent_of(name, "reviews").alias(name) for name in limits])


def seller_lead_time_by_state(orders: DataFrame, items: DataFrame, sellers: DataFrame) -> DataFrame:
    """Days from payment approval to carrier hand-over per seller state.

    An order counts once for each state among its items' sellers.
    """
    lead = delivery_days("order_approved_at", "order_delivered_carrier_date")
    handed = orders.select("order_id", lead.alias("lead_days")).where(F.col("lead_days").isNotNull())
    states = (
        seller_orders(items)
        .join(sellers.select("seller_id", "seller_state"), "seller_id")
        .select("order_id", "seller_state")
        .distinct()
    )
    return (
        states.join(handed, "order_id")
        .groupBy("seller_state")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.avg("lead_days").alias("avg_lead_days"),
            F.min("lead_days").alias("min_lead_days"),
            F.max("lead_days").alias("max_lead_days"),
        )
    )


def seller_orders(items: DataFrame) -> DataFrame:
    """Distinct (seller, order) pairs: an order counts once per seller."""
    return items.select("seller_id", "order_id").distinct()


def seller_late_delivery_rate(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Share of each seller's delivered orders that arrived late."""
    delivered = orders.where(F.col("order_delivered_customer_date").isNotNull()).select("order_id", "is_late")
    joined = seller_orders(items).join(delivered, "order_id")
    g = joined.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.count(F.when(F.col("is_late") == 1, F.lit(1))).alias("late_orders"),
    )
    return g.withColumn("late_rate", percent_of("late_orders", "delivered_orders")).orderBy("seller_id")


def seller_review_scores(items: DataFrame, reviews: DataFrame) -> DataFrame:
    """Average review score of each seller's orders and the share of low scores."""
    scored = reviews.where(F.col("review_score").isNotNull()).select("order_id", "review_score")
    joined = seller_orders(items).join(scored, "order_id")
    g = joined.groupBy("seller_id").agg(
        F.count_distinct("order_id").alias("reviewed_orders"),
        F.count(F.lit(1)).alias("scored_reviews"),
        F.avg("review_score").cast("double").alias("avg_score"),
        F.count(F.when(F.col("review_score") <= 2, F.lit(1))).alias("_low"),
    )
    return g.select(
        "seller_id", "reviewed_orders", "scored_reviews", "avg_score", percent_of("_low", "scored_reviews").alias("low_share")
    ).orderBy("seller_id")


def seller_revenue_ranking(items: DataFrame, sellers: DataFrame) -> DataFrame:
    """Every seller in the items ranked by item revenue (ties share a rank)."""
    per_seller = items.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("items"), F.sum("price").cast(DEC).alias("revenue")
    )
    with_state = per_seller.join(sellers.select("seller_id", "seller_state"), "seller_id", "left")
    ranked = global_rank(with_state, "revenue", "revenue_rank", descending=True)
    return ranked.select("seller_id", "seller_state", "items", "revenue", "revenue_rank").orderBy(
        "revenue_rank", "seller_id"
    )


def seller_monthly_revenue_growth(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Each seller's monthly item revenue with the change against the previous calendar month.

    The window runs per seller over its months (bounded by the time span),
    after the items have been aggregated.
    """
    ts = F.col("order_purchase_timestamp")
    o = orders.where(ts.isNotNull()).select(
        "order_id",
        year_month(ts).alias("month"),
        (F.year(ts) * 12 + F.month(ts)).alias("_month_index"),
    )
    # One row per (order, seller) first, so the join carries no per-line rows.
    per_order = items.groupBy("order_id", "seller_id").agg(
        F.count(F.lit(1)).alias("_items"), F.sum("price").alias("_revenue")
    )
    monthly = (
        per_order.join(o, "order_id")
        .groupBy("seller_id", "month", "_month_index")
        .agg(F.sum("_items").cast("bigint").alias("items"), F.sum("_revenue").cast(DEC).alias("revenue"))
    )
    w = Window.partitionBy("seller_id").orderBy("_month_index")
    prev_idx = F.lag("_month_index").over(w)
    prev_rev = F.lag("revenue").over(w)
    with_prev = monthly.withColumn(
        "prev_revenue", F.when(prev_idx == F.col("_month_index") - 1, prev_rev).cast(DEC)
    )
    change = (F.col("revenue") - F.col("prev_revenue")).cast(DEC)
    growth = F.when(
        F.col("prev_revenue") != 0,
        F.round(F.try_divide(change * 100, F.col("prev_revenue")), 2),
    ).cast(DEC)
    return with_prev.select(
        "seller_id", "month", "items", "revenue", "prev_revenue", change.alias("revenue_change"), growth.alias("growth_pct")
    ).orderBy("seller_id", "month")


def shipping_limit_breaches(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Items handed to the carrier after the seller's shipping limit, per seller."""
    o = orders.where(F.col("order_delivered_carrier_date").isNotNull()).select(
        "order_id", "order_delivered_carrier_date"
    )
    i = items.where(F.col("shipping_limit_date").isNotNull()).select("order_id", "seller_id", "shipping_limit_date")
    joined = i.join(o, "order_id")
    g = joined.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.count(
            F.when(F.col("order_delivered_carrier_date") > F.col("shipping_limit_date"), F.lit(1))
        ).alias("breached_items"),
    )
    return g.withColumn("breach_rate", percent_of("breached_items", "items")).orderBy("seller_id")


def interstate_shipment_flows(
    items: DataFrame, orders: DataFrame, customers: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Items shipped between each seller state and customer state."""
    per_pair = items.groupBy("order_id", "seller_id").agg(F.count(F.lit(1)).alias("_items"))
    o = _orders_with_state(orders.select("order_id", "customer_id"), customers)
    s = sellers.select("seller_id", "seller_state")
    joined = per_pair.join(o, "order_id").join(s, "seller_id")
    g = joined.groupBy("seller_state", "customer_state").agg(F.sum("_items").cast("bigint").alias("items"))
    same = F.coalesce(F.col("seller_state") == F.col("customer_state"), F.lit(False))
    return g.withColumn("same_state", same).orderBy(
        F.desc("items"), F.asc_nulls_last("seller_state"), F.asc_nulls_last("customer_state")
    )


def order_backlog_by_day(orders: DataFrame) -> DataFrame:
    """Open orders at the end of each day, by the stage that they wait in.

    Canceled and unavailable orders, and delivered ones without a delivery time, are left out. Every
    order adds one to a stage on the day it enters it and takes one away on the day it leaves, so
    only the changes per day are summed up.
    """
    status = F.coalesce("order_status", F.lit(""))
    delivered = F.col("order_delivered_customer_date")
    open_or_done = ~status.isin("canceled", "unavailable") & ((status != "delivered") | delivered.isNotNull())
    never = F.lit("9999-12-31").cast("date")
    steps = ("order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date")
    days = orders.where(F.col("order_purchase_timestamp").isNotNull() & open_or_done).select(
        F.col("order_purchase_timestamp").cast("date").alias("bought"),
        *(F.coalesce(F.col(c).cast("date"), never).alias(a) for c, a in zip(steps, ("approved", "sent", "arrived"), strict=True)),
    )
    # From when until when an order is in each stage; a later milestone ends all stages before it.
    stages = {
        "awaiting_approval": (F.col("bought"), F.least("approved", "sent", "arrived")),
        "awaiting_handover": (F.greatest("bought", "approved"), F.least("sent", "arrived")),
        "in_transit": (F.greatest("bought", "sent"), F.col("arrived")),
    }
    moves = [F.struct(F.col("bought").alias("day"), F.lit("bought").alias("stage"), F.lit(1).alias("change"))]
    for stage, (start, end) in stages.items():
        for day, change in ((start, 1), (end, -1)):
            moves.append(F.when(start < end, F.struct(day.alias("day"), F.lit(stage).alias("stage"), F.lit(change).alias("change"))))
    changes = days.select(F.inline(F.array_compact(F.array(*moves)))).groupBy("day").agg(
        *(F.sum(F.when(F.col("stage") == s, F.col("change")).otherwise(0)).alias(s) for s in ("bought", *stages))
    )
    changes = write_and_read(changes, "backlog-changes")
    span = changes.where("bought > 0").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    calendar = span.select(F.explode(F.sequence("first", "last")).alias("day"))
    so_far = Window.orderBy("day")  # one row per calendar day
    counted = calendar.join(changes, "day", "left").select(
        "day", *(F.coalesce(F.sum(s).over(so_far), F.lit(0)).cast("bigint").alias(s) for s in stages)
    )
    return counted.withColumn("open_orders", F.col("awaiting_approval") + F.col("awaiting_handover") + F.col("in_transit"))


def payment_approval_delay(events: DataFrame) -> DataFrame:
    """Time from the first request of each payment to its approval, and how often it was declined in between.

    Approvals dated before the request don't count. Events without an order, payment number or readable time are left out.
    """
    payment = ["order_id", "payment_sequential"]
    events = events.distinct().select(
        normalize_text("order_id").alias("order_id"),
        "payment_sequential",
        normalize_text("event_type").alias("event_type"),
        parse_timestamp("event_time").alias("event_time"),
    )
    events = write_and_read(events.na.drop(subset=[*payment, "event_time"]), "payment-events")

    def time_of(kind: str) -> Column:
        return F.min(F.when(F.col("event_type") == kind, F.col("event_time")))

    requests = events.groupBy(*payment).agg(time_of("requested").alias("requested_at")).where("requested_at is not null")
    later = events.join(requests, payment).where("event_time >= requested_at")
    answers = later.groupBy(*payment, "requested_at").agg(time_of("approved").alias("approved_at"))
    declined = (
        events.where("event_type = 'declined'").join(answers, payment)
        .where("event_time >= requested_at and (approved_at is null or event_time <= approved_at)")
        .groupBy(*payment).agg(F.count("*").alias("declines"))
    )
    return answers.join(declined, payment, "left").select(
        *payment,
        "requested_at",
        "approved_at",
        F.coalesce("declines", F.lit(0).cast("bigint")).alias("declines"),
        F.timestamp_diff("SECOND", F.col("requested_at"), F.col("approved_at")).alias("delay_seconds"),
    )
