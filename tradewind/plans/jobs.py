"""Runnable jobs: each takes a SparkSession and a folder of raw exports.

These are the entry points a scheduler calls. Jobs that produce tables write
them under the cluster's shared folder (``spark.checkpoint.dir``), in a
fresh sub-folder per run, and return what was written, read back. Report
jobs return their result lazily; nothing is collected to the driver. The standard
reports also take the folder of a loaded warehouse, and then read only the stored
columns that they need.
"""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.operators import cleaning, integrity, merge
from tradewind.operators.conform import LOAD_ORDER, WAREHOUSE
from tradewind.plans import (
    approximate,
    baskets,
    catalog,
    changes,
    customers,
    demand,
    fulfilment,
    mart,
    published,
    purge,
    quality,
    reports,
    reviews,
    sales,
)
from tradewind.plans import warehouse as wh_mod
from tradewind.plans.warehouse import Warehouse
from tradewind.session import run_folder
from tradewind.sources.files import csv_scan, csv_sink
from tradewind.sources.raw import RAW_COLUMNS, read_raw

log = logging.getLogger(__name__)


def _wh(spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None) -> Warehouse:
    return Warehouse(spark, raw_dir, stored_dir=warehouse_dir)


def _write_parquet(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


# ---------------------------------------------------------------------------
# Standard reports
# ---------------------------------------------------------------------------


def peak_purchase_hours(spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Five busiest purchase hours with their share of all orders."""
    return reports.peak_purchase_hours(_wh(spark, raw_dir, warehouse_dir).table("fact_orders"))


def orders_by_hour(spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Order count for every purchase hour, busiest first."""
    return reports.orders_by_hour(_wh(spark, raw_dir, warehouse_dir).table("fact_orders"))


def order_funnel(spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Checkout, approved and shipped orders as shares of all orders."""
    return reports.order_funnel(_wh(spark, raw_dir, warehouse_dir).table("fact_orders"))


def payment_drop_off(spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Orders lost between checkout and payment approval."""
    return reports.payment_drop_off(_wh(spark, raw_dir, warehouse_dir).table("fact_orders"))


def cancellation_by_wait_bucket(spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Cancellation rate by short, medium and long promised waits."""
    return reports.cancellation_by_wait_bucket(_wh(spark, raw_dir, warehouse_dir).table("fact_orders"))


def cancellation_by_wait_group(spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Cancellation rate for promised waits over 20 days against the rest."""
    return reports.cancellation_by_wait_group(_wh(spark, raw_dir, warehouse_dir).table("fact_orders"))


def order_status_counts(spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Orders per status with their share."""
    return reports.order_status_counts(_wh(spark, raw_dir, warehouse_dir).table("fact_orders"))


def _ocp(spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None):
    w = _wh(spark, raw_dir, warehouse_dir)
    return w.table("fact_orders"), w.table("dim_customers"), w.table("fact_payments")


def top_clv_states(spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Top five states by lifetime value per person (states with over 100 people)."""
    return reports.top_clv_states(*_ocp(spark, raw_dir, warehouse_dir))


def clv_by_state(spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Lifetime value per person for every state."""
    return reports.clv_by_state(*_ocp(spark, raw_dir, warehouse_dir))


def run_all_reports(spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Load the warehouse if needed, then produce the eight standard reports.

    Reports read the stored warehouse tables; each report's rows come back
    as (report, row_number, row as JSON) so one table holds all eight.
    """
    out_dir = warehouse_dir or run_folder(spark, "warehouse")
    wh_mod.load_warehouse(spark, raw_dir, out_dir, tables=("dim_customers", "fact_orders", "fact_payments"))
    w = Warehouse(spark, raw_dir, stored_dir=out_dir)
    parts = []
    for name, df in reports.standard_reports(
        w.table("fact_orders"), w.table("dim_customers"), w.table("fact_payments")
    ).items():
        rows = df.select(
            F.lit(name).alias("report"),
            F.monotonically_increasing_id().alias("_pos"),
            F.to_json(F.struct(*df.columns)).alias("row"),
        )
        parts.append(rows)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    from pyspark.sql import Window

    w_pos = Window.partitionBy("report").orderBy("_pos")
    return out.select("report", F.row_number().over(w_pos).alias("row_number"), "row")


# ---------------------------------------------------------------------------
# Cleaning
# ---------------------------------------------------------------------------


def _clean_job(cleaner: str):
    def job(spark: SparkSession, raw_dir: str) -> DataFrame:
        out = _wh(spark, raw_dir).cleaned(cleaner)
        if out is None:
            raise FileNotFoundError(f"{cleaner}: input {cleaning.CLEANERS[cleaner][0]} is absent in {raw_dir}")
        return _write_parquet(out, f"{run_folder(spark, 'cleaned')}/{cleaner}")

    job.__name__ = cleaner
    job.__doc__ = f"Run {cleaner} and write its output under the shared folder."
    return job


clean_orders = _clean_job("clean_orders")
clean_customers = _clean_job("clean_customers")
clean_sellers = _clean_job("clean_sellers")
clean_geolocation = _clean_job("clean_geolocation")
clean_payments = _clean_job("clean_payments")
clean_order_items = _clean_job("clean_order_items")
clean_products = _clean_job("clean_products")
clean_reviews = _clean_job("clean_reviews")
clean_competitor_listings = _clean_job("clean_competitor_listings")


def clean_all_sources(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run every cleaner, skipping absent sources; report status and rows per cleaner."""
    out_dir = out_dir or run_folder(spark, "cleaned")
    w = _wh(spark, raw_dir)
    rows = []
    for cleaner in cleaning.CLEANERS:
        try:
            df = w.cleaned(cleaner)
            if df is None:
                rows.append((cleaner, "missing", 0))
                continue
            path = f"{out_dir}/{cleaner}"
            df.write.mode("overwrite").parquet(path)
            rows.append((cleaner, "cleaned", spark.read.parquet(path).count()))
        except Exception as exc:  # an unreadable source fails only its own cleaner
            log.warning("cleaner %s failed: %s", cleaner, str(exc).splitlines()[0])
            rows.append((cleaner, "failed", 0))
    return spark.createDataFrame(rows, "source string, status string, rows bigint")


def write_cleaned_csv(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each cleaned table as headered CSV and count the rows that read back."""
    out_dir = out_dir or run_folder(spark, "cleaned-csv")
    w = _wh(spark, raw_dir)
    rows = []
    for cleaner in cleaning.CLEANERS:
        df = w.cleaned(cleaner)
        if df is None:
            continue
        path = f"{out_dir}/{cleaner}"
        csv_sink(df, path)
        rows.append((cleaner, csv_scan(spark, path).count()))
    return spark.createDataFrame(rows, "table_name string, rows bigint")


# ---------------------------------------------------------------------------
# Loading
# ---------------------------------------------------------------------------


def _load_job(table: str):
    def job(spark: SparkSession, raw_dir: str) -> DataFrame:
        base = run_folder(spark, f"load-{table}")
        written = wh_mod.write_load(_wh(spark, raw_dir), table, f"{base}/{table}")
        if written is None:
            raise FileNotFoundError(f"{table}: its source is absent in {raw_dir}")
        return wh_mod.stored_rows(spark, written).select(*WAREHOUSE[table].column_names)

    job.__name__ = f"load_{table}"
    job.__doc__ = f"Load {table}, writing the table and its quarantined rows with reasons."
    return job


load_dim_customers = _load_job("dim_customers")
load_dim_sellers = _load_job("dim_sellers")
load_dim_products = _load_job("dim_products")
load_dim_geo = _load_job("dim_geo")
load_competitor_listings = _load_job("competitor_listings")
load_fact_orders = _load_job("fact_orders")
load_fact_order_items = _load_job("fact_order_items")
load_fact_payments = _load_job("fact_payments")
load_fact_reviews = _load_job("fact_reviews")


def load_warehouse(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load all nine tables, dimensions first; status, rows, quarantined and orphans per table."""
    return wh_mod.load_warehouse(spark, raw_dir, out_dir or run_folder(spark, "warehouse"))


def resume_warehouse_load(spark: SparkSession, raw_dir: str, out_dir: str) -> DataFrame:
    """Finish a stopped load in ``out_dir``; finished tables are not rewritten."""
    return wh_mod.resume_warehouse_load(spark, raw_dir, out_dir)


def refresh_warehouse(spark: SparkSession, raw_dir: str, out_dir: str, delivery: str | None = None) -> DataFrame:
    """Add new exports to the warehouse stored in ``out_dir``, without the earlier exports."""
    return wh_mod.refresh_warehouse(spark, raw_dir, out_dir, delivery)


def publish_warehouse_catalogue(spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Load the warehouse if needed and publish its nine tables by name for SQL users."""
    out_dir = warehouse_dir or run_folder(spark, "warehouse")
    wh_mod.load_warehouse(spark, raw_dir, out_dir)
    return published.publish_tables(spark, out_dir)


def exports_to_reports(spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Load all nine tables from the exports once, then answer the standard reports from the stored tables."""
    out_dir = warehouse_dir or run_folder(spark, "warehouse")
    wh_mod.load_warehouse(spark, raw_dir, out_dir)
    return reports.report_values(reports.standard_reports(*_ocp(spark, raw_dir, out_dir)))


def purge_inactive_customers(spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Load the warehouse if needed and remove the people who haven't ordered for two years."""
    out_dir = warehouse_dir or run_folder(spark, "warehouse")
    wh_mod.load_warehouse(spark, raw_dir, out_dir, tables=tuple(purge.PERSONAL))
    return purge.purge_inactive_customers(spark, out_dir)


def apply_order_changes(spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Load the orders if needed and bring them up to date from the change feed ``order_changes``."""
    out_dir = warehouse_dir or run_folder(spark, "warehouse")
    wh_mod.load_warehouse(spark, raw_dir, out_dir, tables=("fact_orders",))
    return changes.apply_order_changes(spark, read_raw(spark, raw_dir, "order_changes"), out_dir)


def upsert_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One current row per order from all order export rows, conflicts quarantined."""
    merged = merge.merge_orders(merge.order_states(read_raw(spark, raw_dir, "shop_orders")))
    current, _ = merge.split_merged(_write_parquet(merged, run_folder(spark, "upsert-orders")))
    return current


def append_orders_batch(stored_path: str, batch: DataFrame, quarantine_path: str) -> DataFrame:
    """Append the batch rows whose order_id is not yet stored; reject the rest.

    Appends only new rows to the stored table (its files are never
    rewritten) and returns the table after the append.
    """
    spark = batch.sparkSession
    stored = spark.read.parquet(stored_path)
    new_rows, rejected = merge.append_new_keys(stored, batch, ["order_id"])
    # Stage the new rows first: the anti join reads the folder being appended
    # to, so it must be fully evaluated (and survive task retries) before the
    # append starts.
    staging = run_folder(spark, "append-staging")
    new_rows.write.mode("errorifexists").parquet(staging)
    rejected.write.mode("append").parquet(quarantine_path)
    spark.read.parquet(staging).write.mode("append").parquet(stored_path)
    return spark.read.parquet(stored_path)


# ---------------------------------------------------------------------------
# Integrity
# ---------------------------------------------------------------------------


def primary_key_violations(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Null or repeated keys in the keyed cleaned tables."""
    w = _wh(spark, raw_dir)
    return quality.primary_key_violations({c: w.cleaned(c) for _, c, _ in quality.PRIMARY_KEYS})


def not_null_violations(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customer records lacking the person identifier."""
    return quality.not_null_violations(_wh(spark, raw_dir).cleaned("clean_customers"))


def foreign_key_orphans(spark: SparkSession, raw_dir: str) -> DataFrame:
    """References in loaded fact tables without a parent row."""
    w = _wh(spark, raw_dir)
    return quality.foreign_key_orphans({t: w.table(t) for t in LOAD_ORDER})


def schema_conformance_violations(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cleaned values that do not fit their warehouse type or length, per column."""
    w = _wh(spark, raw_dir)
    return quality.schema_conformance_violations({c: w.cleaned(c) for c in cleaning.CLEANERS})


def raw_duplicate_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Exact repeats and conflicting keys in each raw table."""
    w = _wh(spark, raw_dir)
    tables = {name: w.raw(name) for name in RAW_COLUMNS if w.raw(name) is not None}
    return quality.raw_duplicate_report(tables)


def _children(w: Warehouse) -> dict[str, DataFrame]:
    return {t: w.table(t) for t in ("fact_order_items", "fact_payments", "fact_reviews")}


def restrict_violations(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Fact rows that block deleting the most frequent person's customer records."""
    w = _wh(spark, raw_dir)
    requested = quality.customer_ids_of_most_frequent_person(w.table("dim_customers"))
    orders = w.table("fact_orders").join(requested, "customer_id", "left_semi")
    return integrity.restrict_violations(orders, _children(w))


def cascade_delete_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Delete the most frequent person's customer records and, by cascade, their orders.

    Writes the remaining customers and orders; returns one outcome per requested customer.
    """
    w = _wh(spark, raw_dir)
    customers_t = w.table("dim_customers")
    requested = quality.customer_ids_of_most_frequent_person(customers_t)
    outcomes, left_customers, left_orders = integrity.cascade_delete(
        requested, customers_t, w.table("fact_orders"), _children(w)
    )
    base = run_folder(spark, "cascade-delete")
    out = _write_parquet(outcomes, f"{base}/_outcomes")
    left_customers.write.mode("errorifexists").parquet(f"{base}/dim_customers")
    left_orders.write.mode("errorifexists").parquet(f"{base}/fact_orders")
    return out


def cascade_update_customer_ids(id_map: DataFrame, customers_t: DataFrame, orders_t: DataFrame, out_dir: str) -> DataFrame:
    """Re-key customers through an (old_id, new_id) map, carrying new ids into orders.

    Writes both tables to ``out_dir`` and returns per table the rows written
    and how many of them carry a re-keyed customer_id.
    """
    new_customers, new_orders = integrity.cascade_update(id_map, customers_t, orders_t)
    spark = id_map.sparkSession
    new_ids = id_map.select(F.col("new_id").alias("customer_id")).distinct()
    rows = []
    for name, df in (("dim_customers", new_customers), ("fact_orders", new_orders)):
        stored = _write_parquet(df, f"{out_dir}/{name}")
        changed = stored.join(new_ids, "customer_id", "left_semi")
        rows.append(stored.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
                    .join(changed.agg(F.count(F.lit(1)).alias("rekeyed_rows"))))
    return rows[0].unionByName(rows[1])


# ---------------------------------------------------------------------------
# Analytics
# ---------------------------------------------------------------------------


def late_delivery_rate_by_state(spark: SparkSession, raw_dir: str) -> DataFrame:
    w = _wh(spark, raw_dir)
    return fulfilment.late_delivery_rate_by_state(w.table("fact_orders"), w.table("dim_customers"))


def delivery_days_by_state(spark: SparkSession, raw_dir: str) -> DataFrame:
    w = _wh(spark, raw_dir)
    return fulfilment.delivery_days_by_state(w.table("fact_orders"), w.table("dim_customers"))


def monthly_orders_and_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    w = _wh(spark, raw_dir)
    return sales.monthly_orders_and_revenue(w.table("fact_orders"), w.table("fact_payments"))


def revenue_by_product_category(spark: SparkSession, raw_dir: str) -> DataFrame:
    w = _wh(spark, raw_dir)
    return sales.revenue_by_product_category(w.table("fact_order_items"), w.table("dim_products"))


def seller_revenue_ranking(spark: SparkSession, raw_dir: str) -> DataFrame:
    w = _wh(spark, raw_dir)
    return fulfilment.seller_revenue_ranking(w.table("fact_order_items"), w.table("dim_sellers"))


def seller_late_delivery_rate(spark: SparkSession, raw_dir: str) -> DataFrame:
    w = _wh(spark, raw_dir)
    return fulfilment.seller_late_delivery_rate(w.table("fact_order_items"), w.table("fact_orders"))


def review_score_by_lateness(spark: SparkSession, raw_dir: str) -> DataFrame:
    w = _wh(spark, raw_dir)
    return fulfilment.review_score_by_lateness(w.table("fact_reviews"), w.table("fact_orders"))


def payment_type_mix(spark: SparkSession, raw_dir: str) -> DataFrame:
    return sales.payment_type_mix(_wh(spark, raw_dir).table("fact_payments"))


def freight_share_by_state(spark: SparkSession, raw_dir: str) -> DataFrame:
    w = _wh(spark, raw_dir)
    return sales.freight_share_by_state(w.table("fact_order_items"), w.table("fact_orders"), w.table("dim_customers"))


def repeat_customer_rate(spark: SparkSession, raw_dir: str) -> DataFrame:
    w = _wh(spark, raw_dir)
    return customers.repeat_customer_rate(w.table("fact_orders"), w.table("dim_customers"))


def orders_per_person_histogram(spark: SparkSession, raw_dir: str) -> DataFrame:
    w = _wh(spark, raw_dir)
    return customers.orders_per_person_histogram(w.table("fact_orders"), w.table("dim_customers"))


def interstate_shipment_flows(spark: SparkSession, raw_dir: str) -> DataFrame:
    w = _wh(spark, raw_dir)
    return fulfilment.interstate_shipment_flows(
        w.table("fact_order_items"), w.table("fact_orders"), w.table("dim_customers"), w.table("dim_sellers")
    )


def shipping_limit_breaches(spark: SparkSession, raw_dir: str) -> DataFrame:
    w = _wh(spark, raw_dir)
    return fulfilment.shipping_limit_breaches(w.table("fact_order_items"), w.table("fact_orders"))


def orders_by_weekday_hour(spark: SparkSession, raw_dir: str) -> DataFrame:
    return sales.orders_by_weekday_hour(_wh(spark, raw_dir).table("fact_orders"))


def daily_orders_running_total(spark: SparkSession, raw_dir: str) -> DataFrame:
    return sales.daily_orders_running_total(_wh(spark, raw_dir).table("fact_orders"))


def revenue_rollup_state_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    return sales.revenue_rollup_state_month(*_ocp(spark, raw_dir))


def review_answer_time_by_score(spark: SparkSession, raw_dir: str) -> DataFrame:
    return fulfilment.review_answer_time_by_score(_wh(spark, raw_dir).table("fact_reviews"))


def review_response_rate(spark: SparkSession, raw_dir: str) -> DataFrame:
    return fulfilment.review_response_rate(_wh(spark, raw_dir).table("fact_reviews"))


def seller_lead_time_by_state(spark: SparkSession, raw_dir: str) -> DataFrame:
    w = _wh(spark, raw_dir)
    return fulfilment.seller_lead_time_by_state(
        w.table("fact_orders"), w.table("fact_order_items"), w.table("dim_sellers")
    )


def competitor_discount_by_category(spark: SparkSession, raw_dir: str) -> DataFrame:
    return catalog.competitor_discount_by_category(_wh(spark, raw_dir).table("competitor_listings"))


def competitor_price_bands(spark: SparkSession, raw_dir: str) -> DataFrame:
    return catalog.competitor_price_bands(_wh(spark, raw_dir).table("competitor_listings"))


def competitor_brand_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    return catalog.competitor_brand_summary(_wh(spark, raw_dir).table("competitor_listings"))


def zip_centroids(spark: SparkSession, raw_dir: str) -> DataFrame:
    return catalog.zip_centroids(_wh(spark, raw_dir).table("dim_geo"))


def dedupe_geolocation(spark: SparkSession, raw_dir: str) -> DataFrame:
    return catalog.dedupe_geolocation(_wh(spark, raw_dir).table("dim_geo"))


def customer_geo_enrichment(spark: SparkSession, raw_dir: str) -> DataFrame:
    w = _wh(spark, raw_dir)
    return catalog.customer_geo_enrichment(w.table("dim_customers"), w.table("dim_geo"))


def seller_customer_distance(spark: SparkSession, raw_dir: str) -> DataFrame:
    w = _wh(spark, raw_dir)
    return catalog.seller_customer_distance(
        w.table("fact_order_items"), w.table("fact_orders"), w.table("dim_customers"), w.table("dim_sellers"), w.table("dim_geo")
    )


def category_translation_coverage(spark: SparkSession, raw_dir: str) -> DataFrame:
    w = _wh(spark, raw_dir)
    return catalog.category_translation_coverage(w.raw("products"), w.raw("category_names"))


def customer_rfm_scores(spark: SparkSession, raw_dir: str) -> DataFrame:
    return customers.customer_rfm_scores(*_ocp(spark, raw_dir))


def customer_cohort_retention(spark: SparkSession, raw_dir: str) -> DataFrame:
    w = _wh(spark, raw_dir)
    return customers.customer_cohort_retention(w.table("fact_orders"), w.table("dim_customers"))


def customer_segments_kmeans(spark: SparkSession, raw_dir: str) -> DataFrame:
    return customers.customer_segments_kmeans(*_ocp(spark, raw_dir))


def product_pair_co_purchase(spark: SparkSession, raw_dir: str) -> DataFrame:
    return sales.product_pair_co_purchase(_wh(spark, raw_dir).table("fact_order_items"))


def product_bundles(spark: SparkSession, raw_dir: str) -> DataFrame:
    return baskets.product_bundles(_wh(spark, raw_dir).table("fact_order_items"))


def category_purchase_sequences(spark: SparkSession, raw_dir: str) -> DataFrame:
    w = _wh(spark, raw_dir)
    return baskets.category_purchase_sequences(*map(w.table, ("fact_orders", "dim_customers", "fact_order_items", "dim_products")))


def order_backlog_by_day(spark: SparkSession, raw_dir: str) -> DataFrame:
    return fulfilment.order_backlog_by_day(_wh(spark, raw_dir).table("fact_orders"))


def payment_approval_delay(spark: SparkSession, raw_dir: str) -> DataFrame:
    return fulfilment.payment_approval_delay(read_raw(spark, raw_dir, "payment_events"))


def top_products_per_category(spark: SparkSession, raw_dir: str) -> DataFrame:
    w = _wh(spark, raw_dir)
    return sales.top_products_per_category(w.table("fact_order_items"), w.table("dim_products"))


def seller_monthly_revenue_growth(spark: SparkSession, raw_dir: str) -> DataFrame:
    w = _wh(spark, raw_dir)
    return fulfilment.seller_monthly_revenue_growth(w.table("fact_order_items"), w.table("fact_orders"))


def seller_review_scores(spark: SparkSession, raw_dir: str) -> DataFrame:
    w = _wh(spark, raw_dir)
    return fulfilment.seller_review_scores(w.table("fact_order_items"), w.table("fact_reviews"))


def approx_unique_customers_by_state(spark: SparkSession, raw_dir: str) -> DataFrame:
    return approximate.approx_unique_customers_by_state(*_ocp(spark, raw_dir))


def delivery_days_percentiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    w = _wh(spark, raw_dir)
    return approximate.delivery_days_percentiles(w.table("fact_orders"), w.table("dim_customers"))


def approx_top_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    return approximate.approx_top_products(_wh(spark, raw_dir).table("fact_order_items"))


def order_payment_reconciliation(spark: SparkSession, raw_dir: str) -> DataFrame:
    w = _wh(spark, raw_dir)
    return sales.order_payment_reconciliation(w.table("fact_orders"), w.table("fact_order_items"), w.table("fact_payments"))


def previous_sale_price(spark: SparkSession, raw_dir: str) -> DataFrame:
    w = _wh(spark, raw_dir)
    return sales.previous_sale_price(w.table("fact_order_items"), w.table("fact_orders"))


def person_address_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    w = _wh(spark, raw_dir)
    return customers.person_address_history(w.table("fact_orders"), w.table("dim_customers"))


def low_review_words(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reviews.low_review_words(_wh(spark, raw_dir).table("fact_reviews"))


def order_summary_mart(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write one summary row per order, from facts stored by order."""
    w = _wh(spark, raw_dir)
    tables = ("fact_orders", "dim_customers", "fact_order_items", "fact_payments", "fact_reviews")
    return _write_parquet(mart.order_summary_mart(*map(w.table, tables)), run_folder(spark, "order-summary"))


def unique_customers_any_period(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Store a summary per purchase month, then answer every period from the summaries."""
    w = _wh(spark, raw_dir)
    summaries = approximate.monthly_people(w.table("fact_orders"), w.table("dim_customers"))
    return approximate.unique_customers_any_period(_write_parquet(summaries, run_folder(spark, "monthly-people")))


def _metrics_note(spark: SparkSession, name: str, metrics: dict) -> None:
    log.info("%s metrics: %s", name, json.dumps(metrics))
    wh_mod.write_text_atomically(spark, f"{run_folder(spark, name)}.json", json.dumps(metrics))


# ---------------------------------------------------------------------------
# Models
# ---------------------------------------------------------------------------


def low_review_risk_model(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Risk of a low review for each test order, from a model trained on earlier orders.

    Writes the test ROC area of the model and of the lateness/cancellation
    baseline next to the predictions.
    """
    from tradewind.plans import models

    w = _wh(spark, raw_dir)
    run = models.low_review_risk(
        w.table("fact_orders"), w.table("fact_order_items"), w.table("fact_payments"), w.table("fact_reviews")
    )
    _metrics_note(spark, "low-review-risk-metrics", run.metrics)
    return _write_parquet(run.predictions, f"{run_folder(spark, 'low-review-risk')}/predictions")


def delivery_days_forecast(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Forecast delivery days at purchase for test orders from a model trained on earlier orders.

    Writes the test mean absolute error of the model and of the per-state
    median baseline next to the predictions.
    """
    from tradewind.plans import models

    w = _wh(spark, raw_dir)
    run = models.delivery_days_forecast(
        w.table("fact_orders"),
        w.table("dim_customers"),
        w.table("fact_order_items"),
        w.table("dim_sellers"),
        w.table("dim_products"),
        w.table("dim_geo"),
    )
    _metrics_note(spark, "delivery-forecast-metrics", run.metrics)
    return _write_parquet(run.predictions, f"{run_folder(spark, 'delivery-forecast')}/predictions")


def category_demand_forecast(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Forecast the weekly demand of each product category for the next 24 weeks.

    Writes the summed absolute error of the forecast and of last year's demand next to the predictions.
    """
    w = _wh(spark, raw_dir)
    sold = demand.weekly_demand(w.table("fact_orders"), w.table("fact_order_items"), w.table("dim_products"))
    run = demand.category_demand_forecast(sold)
    _metrics_note(spark, "demand-forecast-metrics", run.metrics)
    return run.predictions
