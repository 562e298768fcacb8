"""Timestamp parsing and calendar measures.

Timestamps are stored as ``timestamp_ntz`` (wall-clock time without a zone).
All expressions here are independent of the session time zone: parsing builds
the value from its fields, and offsets are applied as minute arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradewind.functions.text import col_of, strip

# yyyy-MM-dd, optionally followed by HH:mm:ss, optional fraction and an
# optional +hhmm / -hhmm offset.
TIMESTAMP_PATTERN = (
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2})"
    r"(?: ([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]{1,9})?(?: ([+-])([0-9]{2})([0-9]{2}))?)?$"
)

_MICROS_PER_DAY = 86_400_000_000


def parse_timestamp(c: Column | str) -> Column:
    """Parse export text into a UTC ``timestamp_ntz``; anything else is null.

    Accepts 'yyyy-MM-dd HH:mm:ss' with optional fractional seconds (cut to
    microseconds) and an optional ' +hhmm' offset (converted to UTC), or
    'yyyy-MM-dd' (midnight). Impossible dates such as Feb 30 give null. The
    value's shape is checked once by the pattern; the wall-clock part is then
    read by Spark's built-in cast to ``timestamp_ntz`` and the offset applied
    as minute arithmetic, so the result never depends on the session time
    zone and no date formatter runs per row.
    """
    s = strip(c)
    n = F.length(s)
    has_offset = (n > 19) & F.substring(s, -5, 1).isin("+", "-")
    wall = F.when(has_offset, s.substr(F.lit(1), n - 6)).otherwise(s)
    sign = F.when(F.substring(s, -5, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    offset_minutes = F.when(
        has_offset,
        sign * (F.substring(s, -4, 2).cast("int") * 60 + F.substring(s, -2, 2).cast("int")),
    ).otherwise(F.lit(0))
    local = wall.try_cast("timestamp_ntz")
    return F.when(s.rlike(TIMESTAMP_PATTERN), F.timestamp_add("MINUTE", -offset_minutes, local))


def delivery_days(purchased: Column | str, delivered: Column | str) -> Column:
    """Whole 24-hour periods from purchase to delivery, rounded down."""
    micros = F.timestamp_diff("MICROSECOND", col_of(purchased), col_of(delivered))
    return F.floor(micros / F.lit(_MICROS_PER_DAY)).try_cast("int")


def late_flag(delivered: Column | str, estimated: Column | str) -> Column:
    """1 when delivered strictly after the estimate, else 0 (also for nulls)."""
    return F.when(col_of(delivered) > col_of(estimated), F.lit(1)).otherwise(F.lit(0)).cast("tinyint")


def hour_of_day(ts: Column | str) -> Column:
    """Two-digit hour text '00'..'23' of a wall-clock timestamp."""
    return F.lpad(F.hour(col_of(ts)).cast("string"), 2, "0")


def year_month(ts: Column | str) -> Column:
    """'yyyy-MM' of a wall-clock timestamp."""
    t = col_of(ts)
    return F.when(t.isNotNull(), F.format_string("%04d-%02d", F.year(t), F.month(t)))


def calendar_days(start: Column | str, end: Column | str) -> Column:
    """Calendar days between the dates of two timestamps, ignoring time of day."""
    return F.datediff(col_of(end).cast("date"), col_of(start).cast("date"))


def months_between_calendar(start: Column | str, end: Column | str) -> Column:
    """Whole calendar months from the month of ``start`` to the month of ``end``."""
    s, e = col_of(start), col_of(end)
    return (F.year(e) - F.year(s)) * 12 + (F.month(e) - F.month(s))
