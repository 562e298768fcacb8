"""The eight standard reports on six hand-made orders with worked-out answers."""

from __future__ import annotations

from decimal import Decimal

import pytest

from tradewind.operators.cleaning import clean_customers, clean_orders, clean_payments
from tradewind.operators.conform import WAREHOUSE, load_table
from tradewind.plans import reports

# Made-up orders in January 2020: (order, customer, person, state, status,
# purchased, approved, carrier, delivered, estimated, payments).
ORDERS = [
    ("o1", "u1", "sp", "delivered", "01 09:30", "01 10:00", "02 08:00", "11 09:00", "11 00:00", [10.0, 5.0]),
    ("o2", "u1", "sp", "delivered", "01 09:45", "01 11:00", "03 08:00", "12 00:00", "12 00:00", [20.0]),
    ("o3", "u2", "sp", "CANCELED", "01 23:00", None, None, None, "21 00:00", [0.01]),
    ("o4", "u3", "rj", "canceled", "01 23:10", "02 00:00", None, None, "22 00:00", [30.0]),
    ("o5", "u1", "rj", "delivered", "01 09:00", None, "02 08:00", "01 07:00", "04 00:00", [10.0]),
    ("o6", "u4", "mg", "created", "junk", "02 00:00", None, None, "10 00:00", []),
]


def _ts(v):
    if v is None or v == "junk":
        return v
    day, hm = v.split()
    return f"2020-01-{day} {hm}:00"


@pytest.fixture(scope="module")
def tables(spark):
    order_rows, customer_rows, payment_rows = [], [], []
    for oid, person, state, status, p, a, c, d, e, pays in ORDERS:
        cid = "c" + oid[1:]
        order_rows.append((oid, cid, status, _ts(p), _ts(a), _ts(c), _ts(d), _ts(e)))
        customer_rows.append((cid, person, "01000", "city", state))
        for i, v in enumerate(pays, start=1):
            payment_rows.append((oid, i, "credit_card", 1, v))
    raw_orders = spark.createDataFrame(
        order_rows,
        "order_id string, customer_id string, order_status string, order_purchase_timestamp string, "
        "order_approved_at string, order_delivered_carrier_date string, order_delivered_customer_date string, "
        "order_estimated_delivery_date string",
    )
    raw_customers = spark.createDataFrame(
        customer_rows,
        "customer_id string, customer_unique_id string, customer_zip_code_prefix string, customer_city string, "
        "customer_state string",
    )
    raw_payments = spark.createDataFrame(
        payment_rows,
        "order_id string, payment_sequential int, payment_type string, payment_installments int, payment_value double",
    )
    orders = load_table(clean_orders(raw_orders), WAREHOUSE["fact_orders"]).loaded
    customers = load_table(clean_customers(raw_customers), WAREHOUSE["dim_customers"]).loaded
    payments = load_table(clean_payments(raw_payments), WAREHOUSE["fact_payments"]).loaded
    return orders, customers, payments


def out(df):
    return [tuple(r) for r in df.collect()]


def test_peak_hours(tables):
    orders, _, _ = tables
    assert out(reports.peak_purchase_hours(orders)) == [
        ("09", 3, Decimal("50.00")),
        ("23", 2, Decimal("33.33")),
        (None, 1, Decimal("16.67")),
    ]


def test_top_clv_states(tables):
    assert out(reports.top_clv_states(*tables, min_customers=1)) == [
        ("rj", 2, Decimal("40.00"), Decimal("20.00")),
        ("sp", 2, Decimal("35.01"), Decimal("17.51")),
    ]
    assert out(reports.top_clv_states(*tables, min_customers=2)) == []


def test_funnel_and_drop_off(tables):
    orders, _, _ = tables
    assert out(reports.order_funnel(orders)) == [
        ("Checkout (Total Orders)", 6, Decimal("100.00")),
        ("Payment Approved", 4, Decimal("66.67")),
        ("Order Shipped", 3, Decimal("50.00")),
    ]
    assert out(reports.payment_drop_off(orders)) == [(6, 4, 2, "33.33%")]


def test_cancellation_reports(tables):
    orders, _, _ = tables
    assert out(reports.cancellation_by_wait_bucket(orders)) == [
        ("Long Wait (>20 Days)", 2, 1, "50.00%"),
        ("Medium Wait (10-20 Days)", 2, 1, "50.00%"),
        ("Short Wait (<10 Days)", 2, 0, "0.00%"),
    ]
    assert sorted(out(reports.cancellation_by_wait_group(orders))) == [
        ("Long Wait (>20 Days)", 1, 1, "100.00%"),
        ("Short Wait (<20 Days)", 5, 1, "20.00%"),
    ]


def test_hours_and_clv_by_state(tables):
    orders, _, _ = tables
    assert out(reports.orders_by_hour(orders)) == [("09", 3), ("23", 2), (None, 1)]
    assert out(reports.clv_by_state(*tables)) == [("rj", 2, Decimal("20.00")), ("sp", 2, Decimal("17.51"))]


def test_reports_agree(tables):
    """Totals of the bucketed reports equal the order count; drop-off matches the funnel."""
    orders, _, _ = tables
    n = orders.count()
    assert sum(r[1] for r in out(reports.cancellation_by_wait_bucket(orders))) == n
    assert sum(r[1] for r in out(reports.cancellation_by_wait_group(orders))) == n
    assert sum(r[1] for r in out(reports.orders_by_hour(orders))) == n
    funnel = out(reports.order_funnel(orders))
    drop = out(reports.payment_drop_off(orders))[0]
    assert (drop[0], drop[1]) == (funnel[0][1], funnel[1][1])


def test_empty_orders(spark):
    empty = spark.createDataFrame([], WAREHOUSE["fact_orders"].ddl())
    assert out(reports.order_funnel(empty)) == [
        ("Checkout (Total Orders)", 0, Decimal("100.00")),
        ("Payment Approved", 0, None),
        ("Order Shipped", 0, None),
    ]
    assert out(reports.payment_drop_off(empty)) == [(0, None, None, None)]
    assert out(reports.peak_purchase_hours(empty)) == []
