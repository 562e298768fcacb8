"""Learned models: low-review risk and delivery-time forecasts.

Training and scoring run on Spark ML (distributed gradient-boosted trees),
with features built by joins and aggregations over the warehouse tables.
Every model trains only on orders purchased before a cut-off and is scored
on orders purchased on or after it. Each model is compared with a simple
baseline on the same test orders, and the comparison is returned with the
predictions.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradewind.functions.timestamps import calendar_days
from tradewind.functions.numbers import great_circle_km
from tradewind.operators.joins import checked_broadcast
from tradewind.plans.catalog import MAX_ZIP_PREFIXES, zip_centroids

CUTOFF = dt.datetime(2018, 7, 1)


@dataclass
class ModelRun:
    predictions: DataFrame
    metrics: dict


def _hours_between(a: str, b: str):
    return F.timestamp_diff("MINUTE", F.col(a), F.col(b)) / 60.0


def order_item_features(items: DataFrame) -> DataFrame:
    return items.groupBy("order_id").agg(
        F.count(F.lit(1)).cast("double").alias("f_items"),
        F.coalesce(F.sum("price"), F.lit(0)).cast("double").alias("f_price"),
        F.coalesce(F.sum("freight_value"), F.lit(0)).cast("double").alias("f_freight"),
        F.count_distinct("seller_id").cast("double").alias("f_sellers"),
        F.count_distinct("product_id").cast("double").alias("f_products"),
    )


def order_payment_features(payments: DataFrame) -> DataFrame:
    return payments.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.count(F.lit(1)).cast("double").alias("f_payments"),
        F.coalesce(F.sum("payment_value"), F.lit(0)).cast("double").alias("f_paid"),
        F.coalesce(F.max("payment_installments"), F.lit(0)).cast("double").alias("f_installments"),
    )


def review_labels(reviews: DataFrame) -> DataFrame:
    """Orders with a scored review: label 1 when the lowest score is 1 or 2."""
    return (
        reviews.where(F.col("review_score").isNotNull())
        .groupBy("order_id")
        .agg(F.min("review_score").alias("_min_score"))
        .select("order_id", (F.col("_min_score") <= 2).cast("double").alias("label"))
    )


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared folder and read it back.

    Iterative training scans its input many times; reading a written table
    cuts the lineage back to the raw exports, and a lost executor re-reads
    the table instead of recomputing the whole feature pipeline.
    """
    from tradewind.session import run_folder

    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _fill(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.fillna(0.0, subset=cols)


def _gbt_pipeline(features: list[str], estimator):
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import VectorAssembler

    return Pipeline(stages=[VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep"), estimator])


def low_review_risk(
    orders: DataFrame, items: DataFrame, payments: DataFrame, reviews: DataFrame, cutoff: dt.datetime = CUTOFF
) -> ModelRun:
    """Risk that an order gets a low review, learned from orders before ``cutoff``."""
    from pyspark.ml.classification import GBTClassifier
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.ml.functions import vector_to_array

    status = F.lower(F.col("order_status"))
    base = orders.select(
        "order_id",
        "order_purchase_timestamp",
        F.col("is_late").cast("double").alias("f_late"),
        (status == "canceled").cast("double").alias("f_canceled"),
        (status == "delivered").cast("double").alias("f_delivered_status"),
        F.col("order_delivered_customer_date").isNull().cast("double").alias("f_undelivered"),
        F.col("order_approved_at").isNull().cast("double").alias("f_unapproved"),
        F.coalesce(F.col("delivery_days").cast("double"), F.lit(-1.0)).alias("f_delivery_days"),
        F.coalesce(
            calendar_days("order_estimated_delivery_date", "order_delivered_customer_date").cast("double"),
            F.lit(0.0),
        ).alias("f_days_after_promise"),
        F.coalesce(calendar_days("order_purchase_timestamp", "order_estimated_delivery_date"), F.lit(0)).cast("double").alias("f_promised_wait"),
        F.coalesce(_hours_between("order_purchase_timestamp", "order_approved_at"), F.lit(-1.0)).alias("f_approval_hours"),
        F.coalesce(_hours_between("order_purchase_timestamp", "order_delivered_carrier_date"), F.lit(-1.0)).alias("f_carrier_hours"),
        (F.col("is_late").cast("double") + (status == "canceled").cast("double")).alias("_baseline"),
    )
    data = (
        base.join(review_labels(reviews), "order_id")
        .join(order_item_features(items), "order_id", "left")
        .join(order_payment_features(payments), "order_id", "left")
    )
    feats = [c for c in data.columns if c.startswith("f_")]
    data = materialize(_fill(data, feats), "review-risk-features")
    ts = F.col("order_purchase_timestamp")
    train = data.where(ts < F.lit(cutoff))
    test = data.where(ts >= F.lit(cutoff))
    evaluator = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC")
    baseline = F.least(F.col("_baseline"), F.lit(1.0))

    def fit(frame: DataFrame):
        gbt = GBTClassifier(labelCol="label", featuresCol="features", maxIter=40, maxDepth=4, stepSize=0.1, seed=11)
        return _gbt_pipeline(feats, gbt).fit(frame)

    def candidates(frame: DataFrame, model) -> DataFrame:
        p = vector_to_array("probability")[1]
        # "blend" ranks by the baseline first and lets the model order the
        # orders the baseline cannot tell apart.
        return model.transform(frame).select(
            "order_id", "label", p.alias("trees"), ((baseline + p) / 2).alias("blend"), baseline.alias("baseline")
        )

    def auc(frame: DataFrame, col: str) -> float:
        return float(evaluator.setRawPredictionCol(col).evaluate(frame))

    # Choose the scoring rule on a held-out slice of the training orders.
    holdout = F.pmod(F.xxhash64("order_id"), F.lit(5)) == 0
    val = candidates(train.where(holdout), fit(train.where(~holdout)))
    choice = max(("trees", "blend"), key=lambda c: auc(val, c))
    scored = candidates(test, fit(train)).withColumn("risk", F.col(choice))
    metrics = {"model_auc": auc(scored, "risk"), "baseline_auc": auc(scored, "baseline"), "rule": choice}
    return ModelRun(scored.select("order_id", F.col("risk").cast("double")), metrics)


def lower_median_by(df: DataFrame, group: str, value: str, out: str) -> DataFrame:
    """Exact lower median of an integer ``value`` per group, from value counts.

    Counting first keeps the state per group to its distinct values (days),
    so no group's raw rows are gathered in one place.
    """
    counts = df.groupBy(group, value).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(group).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = counts.withColumn("_cum", F.sum("_n").over(w)).withColumn("_total", F.sum("_n").over(Window.partitionBy(group)))
    return cum.where(F.col("_cum") >= F.ceil(F.col("_total") / 2)).groupBy(group).agg(F.min(value).alias(out))


def _delivery_features(
    orders: DataFrame, customers: DataFrame, items: DataFrame, sellers: DataFrame, products: DataFrame, geo: DataFrame
) -> DataFrame:
    cent = checked_broadcast(zip_centroids(geo).select("zip_code_prefix", "avg_lat", "avg_lng"), MAX_ZIP_PREFIXES)
    cust = customers.select("customer_id", "customer_state", "customer_zip_code_prefix").join(
        cent.select(F.col("zip_code_prefix").alias("customer_zip_code_prefix"), F.col("avg_lat").alias("_clat"), F.col("avg_lng").alias("_clng")),
        "customer_zip_code_prefix",
        "left",
    )
    sell = sellers.select("seller_id", "seller_state", "seller_zip_code_prefix").join(
        cent.select(F.col("zip_code_prefix").alias("seller_zip_code_prefix"), F.col("avg_lat").alias("_slat"), F.col("avg_lng").alias("_slng")),
        "seller_zip_code_prefix",
        "left",
    )
    item_rows = (
        items.select("order_id", "seller_id", "product_id", "price", "freight_value")
        .join(sell.select("seller_id", "seller_state", "_slat", "_slng"), "seller_id", "left")
        .join(products.select("product_id", "product_weight_g"), "product_id", "left")
    )
    ts = F.col("order_purchase_timestamp")
    o = orders.select(
        "order_id",
        "customer_id",
        "delivery_days",
        ts,
        (F.month(ts)).cast("double").alias("f_month"),
        (F.weekday(ts)).cast("double").alias("f_weekday"),
        F.hour(ts).cast("double").alias("f_hour"),
        (F.unix_date(ts.cast("date")) - F.lit(17167)).cast("double").alias("f_day_index"),
        calendar_days("order_purchase_timestamp", "order_estimated_delivery_date").cast("double").alias("f_promised_wait"),
    ).join(cust, "customer_id", "left")
    per_order = (
        item_rows.join(o.select("order_id", "_clat", "_clng"), "order_id")
        .withColumn("_km", great_circle_km("_clat", "_clng", "_slat", "_slng"))
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).cast("double").alias("f_items"),
            F.coalesce(F.sum("price"), F.lit(0)).cast("double").alias("f_price"),
            F.coalesce(F.sum("freight_value"), F.lit(0)).cast("double").alias("f_freight"),
            F.coalesce(F.sum("product_weight_g"), F.lit(0)).cast("double").alias("f_weight"),
            F.coalesce(F.avg("_km"), F.lit(-1.0)).alias("f_km"),
            F.min("seller_state").alias("seller_state"),
        )
    )
    return o.join(per_order, "order_id", "left").withColumn(
        "f_same_state", F.coalesce((F.col("seller_state") == F.col("customer_state")).cast("double"), F.lit(0.0))
    )


def delivery_days_forecast(
    orders: DataFrame,
    customers: DataFrame,
    items: DataFrame,
    sellers: DataFrame,
    products: DataFrame,
    geo: DataFrame,
    cutoff: dt.datetime = CUTOFF,
) -> ModelRun:
    """Forecast whole delivery days at purchase time, learned from orders before ``cutoff``.

    Gradient-boosted trees with absolute loss; a held-out slice of the
    training orders decides between the trees and the per-state median, so
    the forecast is never knowingly worse than the simple rule.
    """
    from pyspark.ml.feature import StringIndexer
    from pyspark.ml.regression import GBTRegressor

    data = _delivery_features(orders, customers, items, sellers, products, geo).where(F.col("delivery_days").isNotNull())
    data = materialize(_fill(data, [c for c in data.columns if c.startswith("f_")]), "delivery-features")
    ts = F.col("order_purchase_timestamp")
    train = data.where(ts < F.lit(cutoff))
    test = data.where(ts >= F.lit(cutoff))

    def medians(frame: DataFrame) -> tuple[DataFrame, DataFrame]:
        per_state = lower_median_by(frame.fillna({"customer_state": "\u0000"}), "customer_state", "delivery_days", "_state_median")
        overall = lower_median_by(frame.withColumn("_all", F.lit(1)), "_all", "delivery_days", "_overall_median")
        return per_state, overall.drop("_all")

    def with_baseline(frame: DataFrame, per_state: DataFrame, overall: DataFrame) -> DataFrame:
        keyed = frame.withColumn("_state_key", F.coalesce("customer_state", F.lit("\u0000")))
        ps = per_state.withColumnRenamed("customer_state", "_state_key")
        # Both lookups hold at most one row per state: bounded broadcasts.
        return keyed.join(F.broadcast(ps), "_state_key", "left").join(F.broadcast(overall)).withColumn(
            "baseline", F.coalesce("_state_median", "_overall_median").cast("double")
        )

    indexers = [
        StringIndexer(inputCol="customer_state", outputCol="f_customer_state", handleInvalid="keep"),
        StringIndexer(inputCol="seller_state", outputCol="f_seller_state", handleInvalid="keep"),
    ]
    feats = [c for c in data.columns if c.startswith("f_")] + ["f_customer_state", "f_seller_state", "baseline"]

    def fit(frame: DataFrame):
        from pyspark.ml import Pipeline
        from pyspark.ml.feature import VectorAssembler

        gbt = GBTRegressor(labelCol="delivery_days", featuresCol="features", lossType="absolute", maxIter=40, maxDepth=5, stepSize=0.15, seed=5, maxBins=64)
        return Pipeline(stages=[*indexers, VectorAssembler(inputCols=feats, outputCol="features", handleInvalid="keep"), gbt]).fit(frame)

    def mae(frame: DataFrame, col: str) -> float:
        v = frame.agg(F.avg(F.abs(F.col(col) - F.col("delivery_days")))).first()[0]
        return float(v) if v is not None else 0.0

    # Model choice on a held-out slice of the training orders.
    holdout = F.pmod(F.xxhash64("order_id"), F.lit(5)) == 0
    fit_part, val_part = train.where(~holdout), train.where(holdout)
    ps, ov = medians(fit_part)
    fit_b, val_b = with_baseline(fit_part, ps, ov), with_baseline(val_part, ps, ov)
    val_pred = fit(fit_b).transform(val_b)
    use_model = mae(val_pred, "prediction") <= mae(val_b, "baseline")

    ps, ov = medians(train)
    train_b, test_b = with_baseline(train, ps, ov), with_baseline(test, ps, ov)
    if use_model:
        scored = fit(train_b).transform(test_b).withColumn("predicted_days", F.col("prediction"))
    else:
        scored = test_b.withColumn("predicted_days", F.col("baseline"))
    metrics = {"model_mae": mae(scored, "predicted_days"), "baseline_mae": mae(scored, "baseline"), "used_trees": use_model}
    return ModelRun(scored.select("order_id", F.col("predicted_days").cast("double")), metrics)
