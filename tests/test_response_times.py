"""Review answers in time and sellers' lead times on rows with answers worked out by hand."""

from __future__ import annotations

from decimal import Decimal

from tradewind.plans import fulfilment


def test_review_response_rate(spark):
    rows = [
        ("2018-01-01 00:00:00", "2018-01-02 00:00:00"),
        ("2018-01-01 00:00:00", "2018-01-02 00:00:01"),
        ("2018-01-05 00:00:00", "2018-01-04 00:00:00"),
        ("2018-01-05 00:00:00", None),
        ("2018-01-05 00:00:00", "2018-01-12 00:00:00"),
        ("2018-01-05 00:00:00", "2018-02-12 00:00:00"),
        (None, "2018-02-12 00:00:00"),
    ]
    reviews = spark.createDataFrame(rows, "c string, a string").selectExpr(
        "cast(c as timestamp_ntz) review_creation_date", "cast(a as timestamp_ntz) review_answer_timestamp"
    )
    found = {tuple(r) for r in fulfilment.review_response_rate(reviews).collect()}
    shares = (Decimal("33.33"), Decimal("50.00"), Decimal("66.67"))
    assert found == {("2018-01", 6, *shares), (None, 1, *[Decimal("0.00")] * 3)}


def test_seller_lead_time(spark):
    orders = spark.createDataFrame(
        [("a", "2018-01-01 10:00:00", "2018-01-03 09:00:00"), ("b", "2018-01-02 10:00:00", "2018-01-02 09:00:00"),
         ("c", None, "2018-01-02 09:00:00")],
        "order_id string, ok string, out string",
    ).selectExpr("order_id", "cast(ok as timestamp_ntz) order_approved_at", "cast(out as timestamp_ntz) order_delivered_carrier_date")
    items = spark.createDataFrame(
        [("a", "s1"), ("a", "s1"), ("a", "s2"), ("a", "s3"), ("b", "s2"), ("c", "s1"), ("a", "unknown")],
        "order_id string, seller_id string",
    )
    sellers = spark.createDataFrame([("s1", "SP"), ("s2", "SP"), ("s3", None)], "seller_id string, seller_state string")
    found = {tuple(r) for r in fulfilment.seller_lead_time_by_state(orders, items, sellers).collect()}
    assert found == {("SP", 2, 0.0, -1, 1), (None, 1, 1.0, 1, 1)}
