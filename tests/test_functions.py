"""Column expressions on small hand-made rows, including odd ones."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stratum.functions import (
    coerce_timestamp,
    date_key,
    floor_day_diff,
    is_negative_number,
    is_weekend,
    iso_week,
    missing_to_null,
    money_or_zero,
    strip_lower,
    strip_upper,
)


def one_column(spark, values, expr, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_missing_tokens(spark):
    values = ["NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "", " NA", "na", "ok", None, "#N/A"]
    got = one_column(spark, values, missing_to_null)
    assert got == [None] * 8 + [None, " NA", "na", "ok", None, None]


def test_strip_removes_unicode_space(spark):
    values = ["\xa0DELIVERED ", "\tinvoiced\xa0 ", "  Shipped 　", "\x1ccanceled\x1f", "São Paulo ", None]
    assert one_column(spark, values, strip_lower) == ["delivered", "invoiced", "shipped", "canceled",
                                                      "são paulo", None]
    assert one_column(spark, [" sp\t", "rj"], strip_upper) == ["SP", "RJ"]


def test_strict_time_parse(spark):
    values = ["2018-01-01 10:00:00", " 2018-01-01 10:00:00 ", "2018-01-01", "bad", "0000-00-00 00:00:00",
              "2021-02-30 10:00:00", "31/12/2020 10:00", "2018-01-01T10:00:00", "2018-01-01 24:00:00",
              "2018-01-01 10:00:00.5", "2018", None]
    got = one_column(spark, values, coerce_timestamp)
    assert got == [dt.datetime(2018, 1, 1, 10), dt.datetime(2018, 1, 1, 10), dt.datetime(2018, 1, 1), None,
                   None, None, None, None, None, dt.datetime(2018, 1, 1, 10, 0, 0, 500000), None, None]


def test_money_rounds_half_away_and_defaults_to_zero(spark):
    values = ["129.90", "10.005", "-10.005", " 12.5 ", "abc", "12,50", "1.299,90", "free", None, "0012.345",
              "+3", "-0.001"]
    got = one_column(spark, values, lambda c: money_or_zero(c, "v"))
    assert got == [Decimal("129.90"), Decimal("10.01"), Decimal("-10.01"), Decimal("12.50"), Decimal("0.00"),
                   Decimal("0.00"), Decimal("0.00"), Decimal("0.00"), Decimal("0.00"), Decimal("12.35"),
                   Decimal("3.00"), Decimal("0.00")]


def test_negative_is_judged_before_rounding(spark):
    values = ["-0.001", "-0.00", "-5", "5", "abc", None, "-"]
    assert one_column(spark, values, is_negative_number) == [True, False, True, False, False, False, False]


def test_money_overflow_fails(spark):
    with pytest.raises(Exception, match="does not fit"):
        one_column(spark, ["100000000"], lambda c: money_or_zero(c, "price"))


def test_floor_day_diff(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2018, 1, 9, 23), dt.datetime(2018, 1, 10)),
         (dt.datetime(2018, 1, 11, 1), dt.datetime(2018, 1, 10, 12)),
         (dt.datetime(2018, 1, 12, 13), dt.datetime(2018, 1, 12)),
         (None, dt.datetime(2018, 1, 12))],
        "a timestamp_ntz, b timestamp_ntz",
    )
    got = [r[0] for r in df.select(floor_day_diff("a", "b")).collect()]
    assert got == [-1, 0, 0, None]


def test_calendar_attributes(spark):
    df = spark.createDataFrame([(dt.date(2000, 1, 1),), (dt.date(2018, 1, 2),)], "d date")
    rows = df.select(date_key("d"), iso_week("d"), is_weekend("d")).collect()
    assert [tuple(r) for r in rows] == [(20000101, 52, True), (20180102, 1, False)]


def test_csv_round_trip_keeps_quotes_nulls_and_zeros(spark, tmp_path):
    from stratum.sources.files import csv_scan

    # made-up rows: a quoted comma, a doubled quote, an empty field, a token and leading zeros
    text = 'id,city,zip\n1,"Rio, RJ",01234\n2,"say ""hi""",\n3,NA,00007\n'
    path = tmp_path / "t.csv"
    path.write_text(text, encoding="utf-8")
    rows = [tuple(r) for r in csv_scan(spark, str(path)).orderBy("id").collect()]
    assert rows == [("1", "Rio, RJ", "01234"), ("2", 'say "hi"', None), ("3", None, "00007")]


def test_very_wide_numbers_fail_instead_of_vanishing(spark):
    with pytest.raises(Exception, match="number too large"):
        one_column(spark, ["123456789012345678901234567.5"], lambda c: money_or_zero(c, "v"))
