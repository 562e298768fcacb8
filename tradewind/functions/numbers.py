"""Ratios, rounding rules and percentage labels used by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradewind.functions.text import col_of


def percent_of(part: Column | str, whole: Column | str, scale: str = "decimal(5,2)") -> Column:
    """``part * 100 / whole`` rounded to 2 decimals, halves away from zero.

    Computed in exact decimal arithmetic; null when ``whole`` is 0 or null.
    """
    num = col_of(part).cast("decimal(20,0)") * F.lit(100)
    return F.round(F.try_divide(num, col_of(whole).cast("decimal(20,0)")), 2).cast(scale)


def ratio_2dp(numerator: Column | str, denominator: Column | str, scale: str = "decimal(20,2)") -> Column:
    """Exact decimal ``numerator / denominator`` rounded to 2 places, halves away from zero."""
    num = col_of(numerator).cast("decimal(20,2)")
    return F.round(F.try_divide(num, col_of(denominator)), 2).cast(scale)


def percent_label(pct: Column | str) -> Column:
    """A percentage with exactly two decimals and a '%' sign, e.g. '12.50%'."""
    return F.concat(col_of(pct).cast("decimal(20,2)").cast("string"), F.lit("%"))


def round_half_even_2dp(x: Column | str) -> Column:
    """Round a double to 2 decimals with halves to even on the scaled value."""
    return F.rint(col_of(x) * 100) / 100


def discount_pct(retail: Column | str, discounted: Column | str) -> Column:
    """Discount as a percentage of the retail price; 0 when retail is not positive."""
    r, d = col_of(retail), col_of(discounted)
    raw = F.when(r > 0, ((r - d) / r) * 100).otherwise(F.lit(0.0))
    return round_half_even_2dp(raw)


EARTH_RADIUS_KM = 6371.0


def great_circle_km(lat1: Column | str, lng1: Column | str, lat2: Column | str, lng2: Column | str) -> Column:
    """Haversine distance in kilometres on a sphere of radius 6371 km."""
    p1, p2 = F.radians(col_of(lat1)), F.radians(col_of(lat2))
    dp = p2 - p1
    dl = F.radians(col_of(lng2)) - F.radians(col_of(lng1))
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    a = F.least(F.greatest(a, F.lit(0.0)), F.lit(1.0))
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(a))

