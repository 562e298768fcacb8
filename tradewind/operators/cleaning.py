"""Source cleaners: raw export -> cleaned table, one narrow plan per source.

Each cleaner is a projection (plus one filter for order lines); none of them
shuffles, so they fuse into the Parquet scan's code-generated stage. The
product cleaner joins a small, fixed-size category lookup, broadcast only
after its size has been checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewind.functions.numbers import discount_pct
from tradewind.functions.text import (
    clean_free_text,
    normalize_key,
    normalize_text,
    numeric_or_zero,
    root_category,
)
from tradewind.functions.timestamps import delivery_days, late_flag, parse_timestamp
from tradewind.operators.joins import checked_broadcast

ORDER_TIMESTAMPS = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)


def normalize_columns(df: DataFrame, cols: list[str] | tuple[str, ...] | None = None) -> DataFrame:
    """Normalise text columns (all string columns when ``cols`` is None)."""
    if cols is None:
        cols = [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]
    return df.withColumns({c: normalize_text(c) for c in cols})


def clean_orders(raw: DataFrame, *others: str) -> DataFrame:
    """Typed orders with whole delivery days and a late flag; every row kept.

    ``others`` names further columns to keep, unchanged.
    """
    parsed = raw.withColumns({c: parse_timestamp(c) for c in ORDER_TIMESTAMPS})
    return parsed.select(
        "order_id",
        "customer_id",
        "order_status",
        *ORDER_TIMESTAMPS,
        delivery_days("order_purchase_timestamp", "order_delivered_customer_date").alias("delivery_days"),
        late_flag("order_delivered_customer_date", "order_estimated_delivery_date").alias("is_late"),
        *others,
    )


def clean_customers(raw: DataFrame) -> DataFrame:
    """Shopper records with every text column normalised."""
    return normalize_columns(raw)


def clean_sellers(raw: DataFrame) -> DataFrame:
    """Seller records with every text column normalised."""
    return normalize_columns(raw)


def clean_geolocation(raw: DataFrame) -> DataFrame:
    """Zip-code points: zip, city and state normalised; coordinates untouched."""
    return normalize_columns(raw, ["geolocation_zip_code_prefix", "geolocation_city", "geolocation_state"])


def clean_payments(raw: DataFrame) -> DataFrame:
    """Payments with order id and payment type normalised; every row kept."""
    return normalize_columns(raw, ["order_id", "payment_type"])


def clean_order_items(raw: DataFrame) -> DataFrame:
    """Order lines: ids normalised, shipping limit parsed, negative or null prices dropped."""
    out = normalize_columns(raw, ["order_id", "product_id", "seller_id"])
    out = out.withColumn("shipping_limit_date", parse_timestamp("shipping_limit_date"))
    return out.where(F.col("price") >= 0)


def category_lookup(translations: DataFrame) -> DataFrame:
    """One English name per normalised native category (smallest by code point).

    A key that normalises to nothing (empty or 'nan') is stored as 'nan', the
    key that missing product categories match.
    """
    key = F.coalesce(normalize_text("product_category_name"), F.lit("nan"))
    return translations.groupBy(key.alias("_category_key")).agg(
        F.min("product_category_name_english").alias("_category_english")
    )


def product_category_key(c: str = "product_category_name"):
    """Join key of a product's native category; a missing category matches 'nan'."""
    return F.coalesce(normalize_text(c), F.lit("nan"))


def clean_products(raw: DataFrame, translations: DataFrame | None = None) -> DataFrame:
    """Products with ``category_name`` translated through the lookup.

    Without a lookup the native category is only renamed, unchanged.
    """
    rest = [c for c in raw.columns if c not in ("product_id", "product_category_name")]
    if translations is None:
        return raw.select("product_id", F.col("product_category_name").alias("category_name"), *rest)
    lookup = checked_broadcast(category_lookup(translations), max_rows=100_000)
    joined = raw.join(lookup, product_category_key() == F.col("_category_key"), "left")
    name = F.coalesce(F.col("_category_english"), normalize_text("product_category_name"))
    return joined.select("product_id", name.alias("category_name"), *rest)


def clean_reviews(raw: DataFrame) -> DataFrame:
    """Reviews with the message trimmed; missing messages become ''."""
    return raw.withColumn("review_comment_message", clean_free_text("review_comment_message"))


def clean_competitor_listings(raw: DataFrame) -> DataFrame:
    """Rival listings: crawl time, root category, numeric prices and discount."""
    out = raw.withColumns(
        {
            "crawl_timestamp": parse_timestamp("crawl_timestamp"),
            "retail_price": numeric_or_zero("retail_price"),
            "discounted_price": numeric_or_zero("discounted_price"),
        }
    )
    return out.withColumns(
        {
            "main_category": root_category("product_category_tree"),
            "discount_pct": discount_pct("retail_price", "discounted_price"),
        }
    )


# Cleaner name -> (main raw input, cleaning function taking the raw frame).
CLEANERS = {
    "clean_orders": ("shop_orders", clean_orders),
    "clean_order_items": ("order_lines", clean_order_items),
    "clean_products": ("products", clean_products),
    "clean_reviews": ("order_reviews", clean_reviews),
    "clean_competitor_listings": ("rival_listings", clean_competitor_listings),
    "clean_customers": ("shoppers", clean_customers),
    "clean_geolocation": ("geo_points", clean_geolocation),
    "clean_sellers": ("merchants", clean_sellers),
    "clean_payments": ("order_payments", clean_payments),
}

__all__ = [
    "CLEANERS",
    "ORDER_TIMESTAMPS",
    "category_lookup",
    "clean_competitor_listings",
    "clean_customers",
    "clean_geolocation",
    "clean_order_items",
    "clean_orders",
    "clean_payments",
    "clean_products",
    "clean_reviews",
    "clean_sellers",
    "normalize_columns",
    "normalize_key",
    "product_category_key",
]
