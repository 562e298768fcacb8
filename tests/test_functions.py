"""Column expressions: text normalisation, parsing, day counts, categories, discounts."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from tradewind.functions import (
    clean_free_text,
    delivery_days,
    discount_pct,
    late_flag,
    missing_to_null,
    normalize_text,
    numeric_or_zero,
    parse_timestamp,
    root_category,
    strip,
)
from tradewind.functions.numbers import percent_label, percent_of, ratio_2dp


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_strip_removes_unicode_spaces(spark):
    values = ["  São Paulo\t　", " x ", "   ", None, "a b", " q "]
    assert one_col(spark, values, strip) == ["São Paulo", "x", "", None, "a b", "q"]


def test_normalize_text(spark):
    values = [" São Paulo\t", " NAN ", "  ", None, " Null ", "NA"]
    assert one_col(spark, values, normalize_text) == ["são paulo", None, None, None, "null", "na"]


def test_normalize_is_idempotent(spark):
    values = [" São Paulo\t", " NAN ", "  ", None, " Null ", "ÁB c ", "x\n"]
    once = one_col(spark, values, normalize_text)
    twice = one_col(spark, values, lambda c: normalize_text(normalize_text(c)))
    assert once == twice


def test_missing_tokens_are_exact(spark):
    values = ["NA", "na", " NA ", "NaN", "null", "None", "none", ""]
    assert one_col(spark, values, missing_to_null) == [None, "na", " NA ", None, None, None, "none", None]


def test_clean_free_text(spark):
    values = [" Good\n", " nan ", None, "NAN", "NaN", "   ", "a, \"b\"\r\nc "]
    assert one_col(spark, values, clean_free_text) == ["Good", "", "", "NAN", "", "", "a, \"b\"\r\nc"]


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2020-01-02", dt.datetime(2020, 1, 2)),
        ("2016-03-25 22:59:23 +0530", dt.datetime(2016, 3, 25, 17, 29, 23)),
        ("2017-11-15 12:35:21 -0300", dt.datetime(2017, 11, 15, 15, 35, 21)),
        (" 2017-10-10 08:16:56.000000 ", dt.datetime(2017, 10, 10, 8, 16, 56)),
        ("2017-10-10 08:16:56.5", dt.datetime(2017, 10, 10, 8, 16, 56, 500000)),
        ("2017-10-10 08:16:56.123456789 +0100", dt.datetime(2017, 10, 10, 7, 16, 56, 123456)),
        ("2017-10-10 24:00:00", None),
        ("2020-02-30 01:00:00", None),
        ("junk", None),
        ("0000-00-00 00:00:00", None),
        ("31/12/2018 10:00", None),
        ("2017-11-15 12:35:60", None),
        ("N/A", None),
        (None, None),
    ],
)
def test_parse_timestamp(spark, text, expected):
    assert one_col(spark, [text], parse_timestamp) == [expected]


def test_parse_timestamp_ignores_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        got = one_col(spark, ["2017-10-15 00:30:00", "2016-03-25 22:59:23 +0530"], parse_timestamp)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == [dt.datetime(2017, 10, 15, 0, 30), dt.datetime(2016, 3, 25, 17, 29, 23)]


def test_delivery_days_floor_and_late_flag(spark):
    rows = [
        (dt.datetime(2020, 1, 1, 9, 30), dt.datetime(2020, 1, 11, 9, 0), dt.datetime(2020, 1, 11)),
        (dt.datetime(2020, 1, 1, 9, 0), dt.datetime(2020, 1, 1, 7, 0), dt.datetime(2020, 1, 4)),
        (dt.datetime(2020, 1, 1, 23, 0), dt.datetime(2020, 1, 2, 1, 0), dt.datetime(2020, 1, 2, 1, 0)),
        (dt.datetime(2020, 1, 1), None, dt.datetime(2020, 1, 4)),
    ]
    df = spark.createDataFrame(rows, "p timestamp_ntz, d timestamp_ntz, e timestamp_ntz")
    got = [tuple(r) for r in df.select(delivery_days("p", "d"), late_flag("d", "e")).collect()]
    assert got == [(9, 1), (-1, 0), (0, 0), (None, 0)]


def test_root_category(spark):
    values = ['["Toys >> Cars"]', "['Home >> Lamps']", '["A>>B"]', '[" Pad  >> X"]', '[""]', None]
    assert one_col(spark, values, root_category) == ["toys", "home", "a>>b", " pad ", "", "Uncategorized"]


def test_numeric_or_zero(spark):
    values = [" 12 ", "1,299", "12d", "NaN", None, "-3.50", "", "n/a"]
    assert one_col(spark, values, numeric_or_zero) == [12.0, 0.0, 0.0, 0.0, 0.0, -3.5, 0.0, 0.0]


def test_discount_pct_rounds_half_even(spark):
    rows = [(800.0, 799.0), (800.0, 797.0), (800.0, 880.0), (800.0, 0.0), (0.0, 5.0)]
    df = spark.createDataFrame(rows, "r double, d double")
    got = [r[0] for r in df.select(discount_pct("r", "d")).collect()]
    assert got == [0.12, 0.38, -10.0, 100.0, 0.0]


def test_percent_helpers(spark):
    df = spark.createDataFrame([(1, 3), (2, 3), (1, 8), (0, 0)], "a bigint, b bigint")
    got = [tuple(r) for r in df.select(percent_of("a", "b"), percent_label(percent_of("a", "b", "decimal(20,2)"))).collect()]
    assert [(None if x is None else str(x), y) for x, y in got] == [
        ("33.33", "33.33%"),
        ("66.67", "66.67%"),
        ("12.50", "12.50%"),
        (None, None),
    ]


def test_ratio_2dp_halves_away_from_zero(spark):
    df = spark.createDataFrame([(decimal.Decimal("35.01"), 2), (decimal.Decimal("0.05"), 2)], "s decimal(20,2), n bigint")
    assert [str(r[0]) for r in df.select(ratio_2dp("s", "n")).collect()] == ["17.51", "0.03"]
