"""Cleaners and the warehouse load rules, on small hand-made rows."""

from __future__ import annotations

import decimal

from pyspark.sql import functions as F

from tradewind.operators.cleaning import clean_order_items, clean_orders, clean_products, clean_reviews
from tradewind.operators.conform import WAREHOUSE, conformance_violations, load_table

ORDER_DDL = (
    "order_id string, customer_id string, order_status string, order_purchase_timestamp string, "
    "order_approved_at string, order_delivered_carrier_date string, order_delivered_customer_date string, "
    "order_estimated_delivery_date string"
)


def test_clean_products_translation(spark):
    lookup = spark.createDataFrame(
        [("casa", "Home"), (" CASA", "House"), ("nan", None), ("moveis", "furniture")],
        "product_category_name string, product_category_name_english string",
    )
    products = spark.createDataFrame(
        [("p1", " CASA "), ("p2", "Outro"), ("p3", None), ("p4", "Moveis")],
        "product_id string, product_category_name string",
    )
    got = dict(clean_products(products, lookup).select("product_id", "category_name").collect())
    # Two English names for one key: the smallest by code point wins.
    assert got == {"p1": "Home", "p2": "outro", "p3": None, "p4": "furniture"}
    unchanged = dict(clean_products(products, None).select("product_id", "category_name").collect())
    assert unchanged["p1"] == " CASA "


def test_clean_order_items_price_filter(spark):
    raw = spark.createDataFrame(
        [
            (" O1 ", 1, "P1", "S1", "2020-01-01 10:00:00", 5.0, 1.0),
            ("o2", 1, "p1", "s1", "junk", 0.0, None),
            ("o3", 1, "p1", "s1", "2020-01-01 10:00:00", -0.01, 1.0),
            ("o4", 1, "p1", "s1", "2020-01-01 10:00:00", None, 1.0),
            ("o5", 1, "p1", "s1", "2020-01-01 10:00:00", 1.5e9, 1.0),
        ],
        "order_id string, order_item_id int, product_id string, seller_id string, shipping_limit_date string, "
        "price double, freight_value double",
    )
    got = [(r.order_id, r.product_id, r.shipping_limit_date is None) for r in clean_order_items(raw).collect()]
    assert got == [("o1", "p1", False), ("o2", "p1", True), ("o5", "p1", False)]


def test_clean_reviews_keeps_other_columns(spark):
    raw = spark.createDataFrame(
        [("r1", "o1", 5, " Title ", " nan ", "2020-01-01", "x"), ("r2", "o2", None, None, "NaN", "d", None)],
        "review_id string, order_id string, review_score int, review_comment_title string, "
        "review_comment_message string, review_creation_date string, review_answer_timestamp string",
    )
    got = [(r.review_comment_title, r.review_comment_message) for r in clean_reviews(raw).collect()]
    assert got == [(" Title ", ""), (None, "")]


def _orders(spark, rows):
    return clean_orders(spark.createDataFrame(rows, ORDER_DDL))


def test_fact_orders_dedupe_and_conflicts(spark):
    base = ("o1", "c1", "delivered", "2020-01-01 09:30:00", None, None, None, "2020-01-11 00:00:00")
    rows = [
        base,
        base,  # exact repeat counts once
        (" O1 ", "C1", " Delivered ", *base[3:]),  # equal after normalisation
        ("o2", "c2", "created", "2020-01-01 10:00:00", None, None, None, None),
        ("o2", "c2", "delivered", "2020-01-01 10:00:00", None, None, "2020-01-05 00:00:00", None),
        (None, "c3", "created", None, None, None, None, None),
        ("o4", "c4", "x" * 51, None, None, None, None, None),
    ]
    res = load_table(_orders(spark, rows), WAREHOUSE["fact_orders"])
    loaded = [(r.order_id, r.customer_id, r.order_status) for r in res.loaded.collect()]
    assert loaded == [("o1", "c1", "delivered")]
    reasons = sorted(((r.order_id or ""), r.reason) for r in res.quarantined.collect())
    assert reasons == [
        ("", "missing required value: order_id"),
        ("o2", "key held by different rows"),
        ("o2", "key held by different rows"),
        ("o4", "invalid value: order_status"),
    ]


def test_customer_conversions_and_limits(spark):
    rows = [
        ("c1", "u1", "01037", "sp city", "sp"),
        ("c2", "u2", "40.0", "rio", "rj"),
        ("c3", "u3", "12a", "rio", "rj"),
        ("c4", "u4", "1", "rio", "estado"),
        ("c5", None, "1", "rio", "rj"),
        ("c6", "u6", "n/a", "rio", "NaN"),
    ]
    df = spark.createDataFrame(
        rows,
        "customer_id string, customer_unique_id string, customer_zip_code_prefix string, "
        "customer_city string, customer_state string",
    )
    res = load_table(df, WAREHOUSE["dim_customers"])
    loaded = sorted((r.customer_id, r.customer_zip_code_prefix, r.customer_state) for r in res.loaded.collect())
    assert loaded == [("c1", 1037, "sp"), ("c2", 40, "rj"), ("c6", None, None)]
    quarantined = sorted(r.customer_id for r in res.quarantined.collect())
    assert quarantined == ["c3", "c4", "c5"]
    counts = {r.column_name: r.violations for r in conformance_violations(df, WAREHOUSE["dim_customers"]).collect()}
    assert counts == {"customer_zip_code_prefix": 1, "customer_state": 1}


def test_decimal_rounding_and_overflow(spark):
    rows = [("o1", 1, "p", "s", None, 1.005, 2.675), ("o1", 2, "p", "s", None, 1.5e9, 1.0)]
    df = spark.createDataFrame(
        rows,
        "order_id string, order_item_id int, product_id string, seller_id string, "
        "shipping_limit_date timestamp_ntz, price double, freight_value double",
    )
    res = load_table(df, WAREHOUSE["fact_order_items"])
    got = [(r.order_item_id, r.price, r.freight_value) for r in res.loaded.collect()]
    assert got == [(1, decimal.Decimal("1.01"), decimal.Decimal("2.68"))]
    assert [r.reason for r in res.quarantined.collect()] == ["invalid value: price"]


def test_unkeyed_tables_keep_repeats(spark):
    rows = [("o1", 1, " voucher", 1, 5.0)] * 3
    df = spark.createDataFrame(
        rows, "order_id string, payment_sequential int, payment_type string, payment_installments int, payment_value double"
    )
    res = load_table(df, WAREHOUSE["fact_payments"])
    assert res.loaded.count() == 3
    assert res.quarantined.count() == 0
    assert res.loaded.where(F.col("payment_type") == " voucher").count() == 3
