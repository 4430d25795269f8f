"""Column rules: lenient numbers, whole numbers, dates, white space and rounding."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from rentwise.functions import (
    date_text_value, guarded_ratio, integer_rule, number_rule, strip_whitespace, utc_date,
)


def test_number_rule(spark):
    cases = [("1.5", 1.5), (" 4 ", 4.0), ("-2", -2.0), (".5", 0.5), ("1e3", 1000.0), ("5.", 5.0),
             ("..", None), ("", None), ("1,234", None), ("3.5%", None), ("NaN", None), ("Infinity", None),
             ("1d", None), ("7.10%", None), (None, None)]
    df = spark.createDataFrame([(c,) for c, _ in cases], "s string")
    got = [r[0] for r in df.select(number_rule("s")).collect()]
    assert got == [e for _, e in cases]


def test_integer_rule_rounds_half_away_from_zero(spark):
    cases = [("2019.0", 2019), ("2020.5", 2021), ("-2.5", -3), (" 15000.0 ", 15000), ("1e3", 1000),
             ("..", None), ("1,234", None), ("", None), (None, None), ("99999999999999999999999", None)]
    df = spark.createDataFrame([(c,) for c, _ in cases], "s string")
    got = [r[0] for r in df.select(integer_rule("s")).collect()]
    assert got == [e for _, e in cases]


def test_date_text_forms(spark):
    cases = [("2024-01-05", dt.date(2024, 1, 5)), (" 2024-01 ", dt.date(2024, 1, 1)),
             ("Jan 2024", dt.date(2024, 1, 1)), ("2024-03-05 10:00:00", dt.date(2024, 3, 5)),
             ("2024-02-30", None), ("jan 2024", None), ("Sept 2024", None), ("2024", None),
             ("2024-13", None), ("2024-03-05 25:00:00", None), ("2024-1-5", None)]
    df = spark.createDataFrame([(c,) for c, _ in cases], "s string")
    got = [r[0] for r in df.select(date_text_value(F.col("s"))).collect()]
    assert got == [e for _, e in cases]


def test_strip_whitespace_handles_unicode_spaces(spark):
    df = spark.createDataFrame([("  Date\t\n",), ("  x y ",)], "s string")
    assert [r[0] for r in df.select(strip_whitespace("s")).collect()] == ["Date", "x y"]


def test_guarded_ratio_pins_rounding(spark):
    df = spark.createDataFrame([(1024.1, 4.0), (1000.0, 8.0), (900.0, 0.0), (None, 4.0), (5.0, None)],
                               "a double, b double")
    got = [r[0] for r in df.select(guarded_ratio(F.col("a"), F.col("b"))).collect()]
    assert got == [256.02, 125.0, None, None, None]


def test_utc_date_ignores_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
        df = spark.sql("SELECT TIMESTAMP '2024-01-01 23:30:00Z' AS ts")
        assert df.select(utc_date("ts")).first()[0] == dt.date(2024, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_numbers_round_once_and_end_where_the_text_ends(spark):
    from pyspark.sql import functions as F

    from rentwise.functions.rules import integer_rule, number_rule
    rows = spark.createDataFrame([("2020.49999999999",), ("2020.5",), ("-2.5",), ("2019\n",), ("7",)], "t string")
    got = rows.select(integer_rule(F.col("t")), number_rule(F.col("t"))).collect()
    assert [r[0] for r in got] == [2020, 2021, -3, None, 7]
    assert got[3][1] is None
