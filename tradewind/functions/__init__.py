"""Column expressions: text normalisation, timestamp parsing, ratios and labels."""

from tradewind.functions.numbers import (
    discount_pct,
    great_circle_km,
    percent_label,
    percent_of,
    ratio_2dp,
    round_half_even_2dp,
)
from tradewind.functions.text import (
    MISSING_TOKENS,
    clean_free_text,
    missing_to_null,
    normalize_key,
    normalize_text,
    numeric_or_zero,
    root_category,
    strip,
)
from tradewind.functions.timestamps import (
    calendar_days,
    delivery_days,
    hour_of_day,
    late_flag,
    parse_timestamp,
    year_month,
)

__all__ = [
    "MISSING_TOKENS",
    "calendar_days",
    "clean_free_text",
    "delivery_days",
    "discount_pct",
    "great_circle_km",
    "hour_of_day",
    "late_flag",
    "missing_to_null",
    "normalize_key",
    "normalize_text",
    "numeric_or_zero",
    "parse_timestamp",
    "percent_label",
    "percent_of",
    "ratio_2dp",
    "root_category",
    "round_half_even_2dp",
    "strip",
    "year_month",
]
