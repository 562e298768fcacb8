"""Weekly demand per product category, and its forecast for stock planning."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradewind.plans.models import ModelRun
from tradewind.session import write_and_read

FIRST_TEST_WEEK = dt.date(2019, 1, 7)
WEEKS = 24  # how far the forecast looks ahead
QUARTER, HALF_YEAR, YEAR = 13, 26, 52  # in weeks
PEAKS = 2  # highest and lowest weeks of a quarter that its level leaves out


def weekly_demand(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """(category_name, week_start, items): items sold per category and week from Monday to Sunday.

    Weeks without sales have no row. A null category is one of its own.
    """
    bought = orders.filter(F.col("order_purchase_timestamp").isNotNull()).select(
        "order_id", F.date_trunc("week", "order_purchase_timestamp").cast("date").alias("week_start")
    )
    sold = items.select("order_id", "product_id").join(bought, "order_id")
    # Products are counted first, so that the join with their categories gets few rows.
    counts = sold.groupBy("product_id", "week_start").agg(F.count("*").alias("items"))
    named = counts.join(products.select("product_id", "category_name"), "product_id")
    return named.groupBy("category_name", "week_start").agg(F.sum("items").alias("items"))


def _every_week(demand: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """``demand`` with a row for every category and week, zero where nothing was sold."""
    weeks = F.sequence(F.lit(first), F.lit(last), F.expr("interval 7 days"))
    empty = demand.select("category_name").distinct().select(
        "category_name", F.explode(weeks).alias("week_start"), F.lit(0).cast("long").alias("items")
    )
    return demand.unionByName(empty).groupBy("category_name", "week_start").agg(F.sum("items").alias("items"))


def _levels(demand: DataFrame, weeks: int) -> DataFrame:
    """(category_name, week_start, level, next, size) at the end of each week.

    ``level`` is the mean of the last quarter without its highest and lowest weeks, such as sales
    days. ``next`` holds the demand of the following weeks, and ``size`` groups categories that sell about as much.
    """
    order = Window.partitionBy("category_name").orderBy("week_start")
    quarter = F.array_sort(F.collect_list("items").over(order.rowsBetween(1 - QUARTER, 0)))
    kept = F.slice(quarter, PEAKS + 1, QUARTER - 2 * PEAKS)
    level = F.aggregate(kept, F.lit(0).cast("long"), lambda total, n: total + n) / F.greatest(F.size(kept), F.lit(1))
    known = demand.select(
        "category_name", "week_start", level.alias("level"),
        F.collect_list("items").over(order.rowsBetween(1, weeks)).alias("next"),
    )
    return known.withColumn("size", F.floor(F.log2(F.when(F.col("level") > 0, F.col("level")))))


def category_demand_forecast(demand: DataFrame, first_week: dt.date = FIRST_TEST_WEEK, weeks: int = WEEKS) -> ModelRun:
    """Forecast the ``weeks`` from ``first_week`` (a Monday) on, for every category sold before.

    The forecast is a category's recent level times a growth factor. The factor is learned from the half year
    before ``first_week``, for all categories of about the same size: it gives the smallest summed absolute error there, which is
    the median of demand against level, weighted by level. Sizes without such lessons keep their level.
    The metrics are the summed absolute errors of the forecast and of repeating the demand of a year earlier.
    """
    demand = write_and_read(demand, "weekly-demand")
    past = demand.filter(F.col("week_start") < F.lit(first_week))
    last = first_week - dt.timedelta(weeks=1)
    first = past.agg(F.min("week_start")).first()[0] or last
    levels = write_and_read(_levels(_every_week(past, first, last), weeks), "demand-levels")
    begin = max(first + dt.timedelta(weeks=QUARTER - 1), last - dt.timedelta(weeks=HALF_YEAR))
    lessons = levels.filter((F.col("week_start") >= F.lit(begin)) & F.col("size").isNotNull()).select(
        "size", "level", F.explode("next").alias("items")
    )
    weight = F.ceil(F.col("level") * 100)
    growth = lessons.groupBy("size").agg(F.percentile(F.col("items") / F.col("level"), F.lit(0.5), weight).alias("growth"))
    items = F.col("level") * F.coalesce("growth", F.lit(1.0))
    ahead = F.explode(F.sequence(F.lit(1), F.lit(weeks)))
    forecast = levels.filter(F.col("week_start") == F.lit(last)).join(growth, "size", "left").select(
        "category_name", ahead.alias("ahead"), "week_start", items.alias("predicted_items")
    )
    forecast = write_and_read(
        forecast.select("category_name", F.date_add("week_start", 7 * F.col("ahead")).alias("week_start"), "predicted_items"),
        "demand-forecast",
    )
    return ModelRun(forecast, _errors(forecast, demand))


def _errors(forecast: DataFrame, demand: DataFrame) -> dict:
    """Summed absolute errors of ``forecast`` and of the demand of a year earlier."""
    sold = demand.withColumnRenamed("items", "sold")
    year_ago = demand.select(
        "category_name", F.date_add("week_start", 7 * YEAR).alias("week_start"), F.col("items").alias("repeated")
    )
    compared = (
        forecast.unionByName(sold, allowMissingColumns=True).unionByName(year_ago, allowMissingColumns=True)
        .groupBy("category_name", "week_start")
        .agg(*(F.sum(c).alias(c) for c in ("predicted_items", "sold", "repeated")))
        .filter("predicted_items is not null")
        .fillna(0, ["sold", "repeated"])
    )
    model, baseline = (F.sum(F.abs(F.col(c) - F.col("sold"))) for c in ("predicted_items", "repeated"))
    errors = compared.agg(model, baseline).first()
    return {"model_error": float(errors[0] or 0), "baseline_error": float(errors[1] or 0)}
