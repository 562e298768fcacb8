"""Weekly demand and its forecast, on made-up sales."""

from __future__ import annotations

import datetime as dt

from tradewind.plans import demand

MONDAY = dt.date(2019, 1, 7)
SCHEMA = "category_name string, week_start date, items long"


def test_weekly_demand(spark):
    orders = spark.createDataFrame(
        [
            ("a", dt.datetime(2018, 12, 31)), ("b", dt.datetime(2019, 1, 6, 23, 59)), ("c", dt.datetime(2019, 1, 7)),
            ("d", None),
        ],
        "order_id string, order_purchase_timestamp timestamp_ntz",
    )
    items = spark.createDataFrame(
        [("a", "p"), ("a", "p"), ("b", "q"), ("c", "r"), ("d", "p"), ("a", "absent"), ("absent", "p")],
        "order_id string, product_id string",
    )
    products = spark.createDataFrame([("p", "toys"), ("q", "toys"), ("r", None)], "product_id string, category_name string")
    found = set(map(tuple, demand.weekly_demand(orders, items, products).collect()))
    assert found == {("toys", dt.date(2018, 12, 31), 3), (None, MONDAY, 1)}


def test_forecast_follows_growth_and_ignores_single_peaks(spark):
    weeks = [(k, MONDAY + dt.timedelta(weeks=k)) for k in range(-80, 24)]
    rows = [("growing", week, 200 + 2 * k) for k, week in weeks]
    rows += [(None, week, 900 if k == -6 else 9) for k, week in weeks]
    rows += [("new", MONDAY, 5), ("ended", weeks[0][1], 7)]
    run = demand.category_demand_forecast(spark.createDataFrame(rows, SCHEMA))
    found = {(r[0], r[1]): r[2] for r in run.predictions.collect()}
    assert set(found) == {(c, week) for c in ("growing", None, "ended") for k, week in weeks if k >= 0}
    assert all(found[None, week] == 9 for k, week in weeks if k >= 0)
    assert all(found["ended", week] == 0 for k, week in weeks if k >= 0)
    sold = {(c, week): n for c, week, n in rows}
    assert abs(run.metrics["model_error"] - sum(abs(p - sold.get(key, 0)) for key, p in found.items())) < 1e-6
    year = dt.timedelta(weeks=52)
    assert run.metrics["baseline_error"] == sum(abs(sold.get((c, w - year), 0) - sold.get((c, w), 0)) for c, w in found)
    assert run.metrics["model_error"] < run.metrics["baseline_error"] / 2


def test_forecast_uses_earlier_weeks_only(spark):
    past = [("toys", MONDAY - dt.timedelta(weeks=k), 10 + k % 3) for k in range(1, 60)]
    future = [("toys", MONDAY + dt.timedelta(weeks=k), 1000) for k in range(24)]
    one, two = (
        demand.category_demand_forecast(spark.createDataFrame(rows, SCHEMA)).predictions.collect() for rows in (past, past + future)
    )
    assert sorted(one) == sorted(two)


def test_forecast_with_little_or_no_history(spark):
    none = demand.category_demand_forecast(spark.createDataFrame([], SCHEMA))
    assert none.predictions.isEmpty() and none.metrics == {"model_error": 0, "baseline_error": 0}
    week = demand.category_demand_forecast(spark.createDataFrame([("toys", MONDAY - dt.timedelta(weeks=1), 4)], SCHEMA))
    assert week.predictions.count() == 24
