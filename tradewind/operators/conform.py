"""Warehouse table definitions, type conformance and key validation.

A cleaned table becomes a warehouse table in two steps:

1. ``conform``: every column is converted to its warehouse type. A missing
   marker becomes null; a value that does not convert, overflows its decimal
   or exceeds its text limit is recorded as a violation of that column.
2. ``validate_keys``: rows with violations or null key parts are set aside
   (quarantined) with a reason; exact repeated rows count once, and a key
   held by two or more different rows is quarantined with all its rows.

Key validation is one aggregation per key with map-side partial
aggregation: the per-key minimum and maximum of the whole row are equal
exactly when every row of the key is the same. A hot key collapses to one
partial row per map task before the shuffle, so skew cannot pile a third of
the table onto one reducer.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradewind.functions.text import missing_to_null, normalize_text
from tradewind.functions.timestamps import parse_timestamp


@dataclass(frozen=True)
class ColumnSpec:
    """One warehouse column: ``kind`` is text, int, decimal, timestamp, tinyint or double."""

    name: str
    kind: str
    max_len: int | None = None
    precision: int = 10
    scale: int = 2

    @property
    def spark_type(self) -> str:
        return {
            "text": "string",
            "int": "int",
            "decimal": f"decimal({self.precision},{self.scale})",
            "timestamp": "timestamp_ntz",
            "tinyint": "tinyint",
            "double": "double",
        }[self.kind]


@dataclass(frozen=True)
class TableSpec:
    """A warehouse table: its columns, key, required columns and source cleaner."""

    name: str
    cleaner: str
    columns: tuple[ColumnSpec, ...]
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    normalize: tuple[str, ...] = field(default=())
    references: tuple[tuple[str, str, str], ...] = field(default=())

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    def ddl(self) -> str:
        return ", ".join(f"{c.name} {c.spark_type}" for c in self.columns)


def _text(name: str, n: int | None = None) -> ColumnSpec:
    return ColumnSpec(name, "text", max_len=n)


def _dec(name: str, p: int = 10, s: int = 2) -> ColumnSpec:
    return ColumnSpec(name, "decimal", precision=p, scale=s)


_ORDER_TS = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)

# The nine warehouse tables in load order: dimensions before facts.
WAREHOUSE: dict[str, TableSpec] = {
    spec.name: spec
    for spec in (
        TableSpec(
            "dim_products",
            "clean_products",
            (
                _text("product_id", 50),
                _text("category_name", 100),
                ColumnSpec("product_name_lenght", "int"),
                ColumnSpec("product_description_lenght", "int"),
                ColumnSpec("product_photos_qty", "int"),
                _dec("product_weight_g"),
                _dec("product_length_cm"),
                _dec("product_height_cm"),
                _dec("product_width_cm"),
            ),
            key=("product_id",),
        ),
        TableSpec(
            "dim_sellers",
            "clean_sellers",
            (
                _text("seller_id", 50),
                ColumnSpec("seller_zip_code_prefix", "int"),
                _text("seller_city", 100),
                _text("seller_state", 5),
            ),
            key=("seller_id",),
        ),
        TableSpec(
            "dim_customers",
            "clean_customers",
            (
                _text("customer_id", 50),
                _text("customer_unique_id", 50),
                ColumnSpec("customer_zip_code_prefix", "int"),
                _text("customer_city", 100),
                _text("customer_state", 5),
            ),
            key=("customer_id",),
            required=("customer_unique_id",),
        ),
        TableSpec(
            "dim_geo",
            "clean_geolocation",
            (
                ColumnSpec("geolocation_zip_code_prefix", "int"),
                _dec("geolocation_lat", 18, 15),
                _dec("geolocation_lng", 18, 15),
                _text("geolocation_city", 100),
                _text("geolocation_state", 5),
            ),
        ),
        TableSpec(
            "competitor_listings",
            "clean_competitor_listings",
            (
                _text("uniq_id", 50),
                ColumnSpec("crawl_timestamp", "timestamp"),
                _text("product_name"),
                _text("main_category", 255),
                _text("pid", 50),
                _dec("retail_price"),
                _dec("discounted_price"),
                _dec("discount_pct", 5, 2),
                _text("brand", 100),
                _text("product_rating", 50),
                _text("overall_rating", 50),
            ),
            key=("uniq_id",),
        ),
        TableSpec(
            "fact_orders",
            "clean_orders",
            (
                _text("order_id", 50),
                _text("customer_id", 50),
                _text("order_status", 50),
                *(ColumnSpec(c, "timestamp") for c in _ORDER_TS),
                ColumnSpec("delivery_days", "int"),
                ColumnSpec("is_late", "tinyint"),
            ),
            key=("order_id",),
            normalize=("order_id", "customer_id", "order_status"),
            references=(("customer_id", "dim_customers", "customer_id"),),
        ),
        TableSpec(
            "fact_order_items",
            "clean_order_items",
            (
                _text("order_id", 50),
                ColumnSpec("order_item_id", "int"),
                _text("product_id", 50),
                _text("seller_id", 50),
                ColumnSpec("shipping_limit_date", "timestamp"),
                _dec("price"),
                _dec("freight_value"),
            ),
            key=("order_id", "order_item_id"),
            references=(
                ("order_id", "fact_orders", "order_id"),
                ("product_id", "dim_products", "product_id"),
                ("seller_id", "dim_sellers", "seller_id"),
            ),
        ),
        TableSpec(
            "fact_payments",
            "clean_payments",
            (
                _text("order_id", 50),
                ColumnSpec("payment_sequential", "int"),
                _text("payment_type", 50),
                ColumnSpec("payment_installments", "int"),
                _dec("payment_value"),
            ),
            references=(("order_id", "fact_orders", "order_id"),),
        ),
        TableSpec(
            "fact_reviews",
            "clean_reviews",
            (
                _text("review_id", 50),
                _text("order_id", 50),
                ColumnSpec("review_score", "int"),
                _text("review_comment_title"),
                _text("review_comment_message"),
                ColumnSpec("review_creation_date", "timestamp"),
                ColumnSpec("review_answer_timestamp", "timestamp"),
            ),
            references=(("order_id", "fact_orders", "order_id"),),
        ),
    )
}

LOAD_ORDER = tuple(WAREHOUSE)

_INT_TEXT = r"^[0-9]+(\.0)?$"


def _convert(df: DataFrame, spec: ColumnSpec) -> tuple[Column, Column]:
    """Return (converted value, violation flag) for one column of ``df``."""
    src = F.col(spec.name)
    src_type = df.schema[spec.name].dataType.typeName()
    if spec.kind != "text" and df.schema[spec.name].dataType.simpleString() == spec.spark_type:
        # Already the warehouse type (a cleaner parsed it): nothing to convert
        # or flag, so the parsing expression is not repeated in the checks.
        return src, F.lit(False)
    if spec.kind == "text":
        v = missing_to_null(src) if src_type == "string" else src.cast("string")
        bad = F.lit(False) if spec.max_len is None else F.coalesce(F.length(v) > spec.max_len, F.lit(False))
        return v, bad
    if spec.kind in ("int", "tinyint"):
        if src_type == "string":
            t = missing_to_null(src)
            v = F.when(t.rlike(_INT_TEXT), t.try_cast("decimal(38,1)").try_cast(spec.spark_type))
            return v, t.isNotNull() & v.isNull()
        v = src.try_cast(spec.spark_type)
        return v, src.isNotNull() & v.isNull()
    if spec.kind == "decimal":
        s = missing_to_null(src) if src_type == "string" else src
        # Rounds half away from zero; a value that overflows the precision
        # (or is NaN / infinite) does not convert.
        v = s.try_cast(spec.spark_type)
        return v, s.isNotNull() & v.isNull()
    if spec.kind == "timestamp":
        if src_type == "string":
            return parse_timestamp(src), F.lit(False)
        v = src.try_cast("timestamp_ntz")
        return v, src.isNotNull() & v.isNull()
    v = src.try_cast(spec.spark_type)
    return v, src.isNotNull() & v.isNull()


def violation_flag(column: str) -> str:
    """Name of the boolean column marking a violation of ``column`` after :func:`conform`."""
    return f"_bad_{column}"


def conform(cleaned: DataFrame, table: TableSpec, others: tuple[str, ...] = ()) -> DataFrame:
    """Convert a cleaned table to warehouse types.

    Adds one boolean ``_bad_<column>`` per converted column: true when its
    non-null value does not fit the warehouse type, precision or length.
    Missing columns are filled with typed nulls; ``others`` names further columns to keep, unchanged. Only plain
    expressions are used, so the conversion compiles into the scan's generated code.
    """
    df = cleaned
    if table.normalize:
        df = df.withColumns({c: normalize_text(c) for c in table.normalize if c in df.columns})
    values, flags = [], []
    for spec in table.columns:
        if spec.name not in df.columns:
            values.append(F.lit(None).cast(spec.spark_type).alias(spec.name))
            flags.append(F.lit(False).alias(violation_flag(spec.name)))
            continue
        v, bad = _convert(df, spec)
        values.append(v.cast(spec.spark_type).alias(spec.name))
        flags.append(bad.alias(violation_flag(spec.name)))
    return df.select(*values, *flags, *others)


CONFLICT = "key held by different rows"


@dataclass
class LoadResult:
    """Rows that pass the load rules and rows quarantined with a reason.

    ``counted`` has the loaded rows; where the table has a key, its column ``_copies`` tells
    how many equal rows each stands for.
    """

    table: TableSpec
    counted: DataFrame
    quarantined: DataFrame

    @property
    def loaded(self) -> DataFrame:
        return self.counted.select(*self.table.column_names)


def row_problems(table: TableSpec) -> Column:
    """Reasons a conformed row cannot be loaded, joined by '; ' ('' when none)."""
    reasons = [F.when(F.col(violation_flag(c)), F.lit(f"invalid value: {c}")) for c in table.column_names]
    for k in (*table.key, *table.required):
        reasons.append(F.when(F.col(k).isNull(), F.lit(f"missing required value: {k}")))
    return F.concat_ws("; ", *reasons)


def flag_rows(typed: DataFrame, table: TableSpec) -> DataFrame:
    """The columns of ``table``, what is wrong with each row, and 1 as its number of copies."""
    return typed.select(*table.column_names, row_problems(table).alias("_problems"), F.lit(1).cast("bigint").alias("_copies"))


def split_rows(flagged: DataFrame, table: TableSpec) -> LoadResult:
    """Split flagged rows into loaded rows and quarantined rows.

    Each result evaluates ``flagged`` by itself, so write it first where more than one is needed.
    """
    cols = table.column_names
    bad = flagged.where(F.col("_problems") != "").select(*cols, F.col("_problems").alias("reason"))
    good = flagged.where(F.col("_problems") == "").select(*cols, "_copies")
    if not table.key:
        return LoadResult(table, good.select(*cols), bad)

    # The smallest and the largest row of a key are equal if all its rows are copies. Rows
    # with an invalid value count too: a key that they contradict isn't loaded.
    keys = list(table.key)
    rest = [c for c in cols if c not in keys]
    row = F.struct("_problems", *rest)
    per_key = flagged.groupBy(*keys).agg(
        F.min(row).alias("_low"), F.max(row).alias("_high"), F.sum("_copies").alias("_copies")
    )
    same = F.col("_low").eqNullSafe(F.col("_high"))
    counted = (
        per_key.where(same & (F.col("_low._problems") == ""))
        .select(*keys, "_copies", *[F.col(f"_low.{c}").alias(c) for c in rest])
        .select(*cols, "_copies")
    )
    conflicting = per_key.where(~same).select(*keys)
    conflict_rows = repeat_copies(good.join(conflicting, keys, "left_semi")).select(*cols, F.lit(CONFLICT).alias("reason"))
    return LoadResult(table, counted, bad.unionByName(conflict_rows))


def repeat_copies(counted: DataFrame) -> DataFrame:
    """Each row as often as its ``_copies`` say."""
    return counted.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("bigint"), "_copies"))).drop("_copy")


def validate_keys(typed: DataFrame, table: TableSpec) -> LoadResult:
    """Split conformed rows into loaded rows and quarantined rows."""
    return split_rows(flag_rows(typed, table), table)


def load_table(cleaned: DataFrame, table: TableSpec) -> LoadResult:
    """Conform and validate one cleaned table for the warehouse."""
    return validate_keys(conform(cleaned, table), table)


def conformance_violations(cleaned: DataFrame, table: TableSpec) -> DataFrame:
    """Per column of ``table``: rows whose value does not fit the warehouse type.

    One aggregate counts every column's violations in a single pass; the
    counts are then unpivoted to one row per violating column.
    """
    typed = conform(cleaned, table)
    names = table.column_names
    counts = typed.agg(*[F.count(F.when(F.col(violation_flag(c)), F.lit(1))).alias(c) for c in names])
    long = counts.unpivot([], names, "column_name", "violations")
    return long.where(F.col("violations") > 0).select(
        F.lit(table.name).alias("table_name"), "column_name", F.col("violations").cast("bigint").alias("violations")
    )
