"""Order summaries, review words and people per period against plain Python."""

from __future__ import annotations

import os
import unicodedata
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tradewind.plans import jobs, mart, reviews
from tradewind.plans.warehouse import Warehouse


def words_of(text):
    """Runs that start with a letter and go on with letters and marks, in lower case."""
    found, word = set(), ""
    for c in text + " ":
        kind = unicodedata.category(c)[0]
        if kind == "L" or (word and kind == "M"):
            word += c
        elif word:
            found.add(word.lower())
            word = ""
    return found


def test_review_words(spark, data_dir):
    facts = Warehouse(spark, os.path.join(data_dir, "odd")).table("fact_reviews").select("review_score", "review_comment_message")
    # Made-up messages with odd letters.
    odd = [(1, "Não não NAO! été ́x 日本 a1b_c 😀ok"), (3, "ok OK"), (None, "lost"), (2, None), (5, "")]
    table = facts.unionAll(spark.createDataFrame(odd, facts.schema))
    counts = defaultdict(lambda: [0, 0])
    for score, text in table.collect():
        for word in words_of(text or "") if score is not None else ():
            counts[word][0] += 1
            counts[word][1] += score <= 2
    share = {w: (Decimal(low) * 100 / n).quantize(Decimal("0.01"), ROUND_HALF_UP) for w, (n, low) in counts.items()}
    found = reviews.low_review_words(table)
    assert {r.word: (r.reviews, r.low_reviews, r.low_share) for r in found.collect()} == {
        w: (*n, share[w]) for w, n in counts.items()
    }
    assert "Python" not in found._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def facts(spark):
    """Made-up orders with no, one and several rows in the other tables."""
    orders = spark.sql("""select order_id, concat('c', order_id) customer_id, 'delivered' order_status,
        timestamp_ntz'2018-01-01' order_purchase_timestamp, 3 delivery_days, cast(0 as tinyint) is_late
        from values ('a'), ('b'), ('c') t(order_id)""")
    customers = spark.sql("select 'ca' customer_id, 'p' customer_unique_id, 'SP' customer_state")
    items = spark.sql("""select order_id, product_id, seller_id, cast(price as decimal(10,2)) price,
        cast(freight as decimal(10,2)) freight_value from values ('a', 'x', 's', 1.5, 1), ('a', 'x', 's', 2, null),
        ('a', null, 't', null, 1), ('unknown', 'x', 's', 5, 5), (null, 'x', 's', 5, 5) t(order_id, product_id, seller_id, price, freight)""")
    payments = spark.sql("""select order_id, cast(value as decimal(10,2)) payment_value
        from values ('a', 2.25), ('a', 2.25), ('b', null) t(order_id, value)""")
    scores = spark.sql("select order_id, score review_score from values ('a', 4), ('a', 2), ('a', null), ('c', null) t(order_id, score)")
    return orders, customers, items, payments, scores


def test_order_summary(spark, facts):
    summary = mart.order_summary_mart(*facts, buckets=3)
    found = {r.order_id: tuple(r)[1:3] + tuple(r)[7:] for r in summary.collect()}
    zero = Decimal("0.00")
    assert found == {
        "a": ("p", "SP", 3, 1, 2, Decimal("3.50"), Decimal("2.00"), 2, Decimal("4.50"), 2),
        "b": (None, None, 0, 0, 0, zero, zero, 1, zero, None),
        "c": (None, None, 0, 0, 0, zero, zero, 0, zero, None),
    }


def test_order_summary_needs_no_shuffle(spark, facts):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        summary = mart.order_summary_mart(*facts, buckets=3)
        summary.collect()
        assert "Exchange" not in summary._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_order_summary_totals(spark, sf_small):
    w = Warehouse(spark, sf_small)
    found = jobs.order_summary_mart(spark, sf_small)
    orders = w.table("fact_orders")
    items = w.table("fact_order_items").join(orders, "order_id", "left_semi")
    assert found.count() == orders.count() == found.select("order_id").distinct().count()
    assert found.selectExpr("sum(items)", "sum(item_value)", "sum(freight_value)").first() == items.selectExpr(
        "count(*)", "sum(price)", "sum(freight_value)"
    ).first()


def test_people_of_any_period(spark, sf_small):
    w = Warehouse(spark, sf_small)
    bought = w.table("fact_orders").join(w.table("dim_customers"), "customer_id").where("order_purchase_timestamp is not null")
    rows = bought.selectExpr("date_format(order_purchase_timestamp, 'yyyy-MM') month", "customer_unique_id person").collect()
    months = sorted({r.month for r in rows})
    found = {(r.first_month, r.last_month): r for r in jobs.unique_customers_any_period(spark, sf_small).collect()}
    assert set(found) == {(a, b) for a in months for b in months if a <= b}
    for (a, b), r in found.items():
        people = [x.person for x in rows if a <= x.month <= b]
        assert r.orders == len(people)
        assert abs(r.est_people - len(set(people))) <= 0.03 * len(set(people))
