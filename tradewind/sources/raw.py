"""Raw marketplace exports: one Parquet table per source entity.

Raw tables keep values exactly as exported (timestamps and zip codes as
text, ids in mixed case and padding). Readers return lazy DataFrames so
Catalyst can prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tradewind.sources.files import csv_scan

# Raw source tables and the columns each export carries.
RAW_COLUMNS: dict[str, tuple[str, ...]] = {
    "shop_orders": (
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
    ),
    "shoppers": (
        "customer_id",
        "customer_unique_id",
        "customer_zip_code_prefix",
        "customer_city",
        "customer_state",
    ),
    "order_lines": (
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "shipping_limit_date",
        "price",
        "freight_value",
    ),
    "order_payments": (
        "order_id",
        "payment_sequential",
        "payment_type",
        "payment_installments",
        "payment_value",
    ),
    "order_reviews": (
        "review_id",
        "order_id",
        "review_score",
        "review_comment_title",
        "review_comment_message",
        "review_creation_date",
        "review_answer_timestamp",
    ),
    "products": (
        "product_id",
        "product_category_name",
        "product_name_lenght",
        "product_description_lenght",
        "product_photos_qty",
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
    ),
    "category_names": ("product_category_name", "product_category_name_english"),
    "merchants": ("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"),
    "geo_points": (
        "geolocation_zip_code_prefix",
        "geolocation_lat",
        "geolocation_lng",
        "geolocation_city",
        "geolocation_state",
    ),
    "rival_listings": (
        "uniq_id",
        "crawl_timestamp",
        "product_url",
        "product_name",
        "product_category_tree",
        "pid",
        "retail_price",
        "discounted_price",
        "image",
        "is_advantage_product",
        "description",
        "product_rating",
        "overall_rating",
        "brand",
        "product_specifications",
    ),
}

# Natural keys of the raw tables, used by the duplicate report.
RAW_KEYS: dict[str, tuple[str, ...] | None] = {
    "shop_orders": ("order_id",),
    "shoppers": ("customer_id",),
    "order_lines": ("order_id", "order_item_id"),
    "order_payments": ("order_id", "payment_sequential"),
    "order_reviews": ("review_id",),
    "products": ("product_id",),
    "category_names": ("product_category_name",),
    "merchants": ("seller_id",),
    "geo_points": None,
    "rival_listings": ("uniq_id",),
}


# Numeric columns of the exports, for files that hold text only.
RAW_NUMBERS: dict[str, dict[str, str]] = {
    "order_lines": {"order_item_id": "int", "price": "double", "freight_value": "double"},
    "order_payments": {"payment_sequential": "int", "payment_installments": "int", "payment_value": "double"},
    "order_reviews": {"review_score": "int"},
    "products": {
        "product_name_lenght": "int",
        "product_description_lenght": "int",
        "product_photos_qty": "int",
        "product_weight_g": "double",
        "product_length_cm": "double",
        "product_height_cm": "double",
        "product_width_cm": "double",
    },
    "geo_points": {"geolocation_lat": "double", "geolocation_lng": "double"},
}


def table_path(raw_dir: str, name: str) -> str:
    return f"{raw_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    """Read one raw table, selecting its export columns in their usual order.

    The export is ``<name>.parquet``, or else ``<name>.csv`` with a header. Text that
    is no number becomes null in a CSV export's numeric columns.
    """
    try:
        df = spark.read.parquet(table_path(raw_dir, name))
    except AnalysisException as exc:
        if not _is_absent(exc):
            raise
        df = csv_scan(spark, f"{raw_dir.rstrip('/')}/{name}.csv")
        numbers = RAW_NUMBERS.get(name, {})
        df = df.withColumns({c: F.col(c).try_cast(t) for c, t in numbers.items() if c in df.columns})
    cols = [c for c in RAW_COLUMNS.get(name, ()) if c in df.columns]
    return df.select(*cols) if cols else df


def _is_absent(exc: AnalysisException) -> bool:
    return "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc)


def optional_raw(spark: SparkSession, raw_dir: str, name: str) -> DataFrame | None:
    """Read a raw table, or return None when it is absent.

    Spark resolves the path, so this holds for any file system.
    """
    try:
        return read_raw(spark, raw_dir, name)
    except AnalysisException as exc:
        if _is_absent(exc):
            return None
        raise
