"""Column functions: splitting, tokens, numbers, dates, weekday labels, record text."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tallyframe.functions import (
    format_record,
    last_field,
    parse_date,
    parse_decimal,
    parse_double,
    parse_int,
    split_fields,
    strip_one_cr,
    tokenize,
    utc_date,
    week_start,
    weekday_label,
)
from tallyframe.functions.time import hour_start


def one(spark, value, expr, schema="s string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


@pytest.mark.parametrize("text, expected", [
    ("a::b::c", ["a", "b", "c"]),
    ("a::::c", ["a", "", "c"]),
    ("a::b::::", ["a", "b"]),
    ("1::T:::", ["1", "T", ":"]),
    ("", []),
    ("x", ["x"]),
])
def test_split_fields_drops_only_trailing_empties(spark, text, expected):
    assert one(spark, text, split_fields(F.col("s"), "::")) == expected


def test_split_fields_literal_pipe_keeps_trailing(spark):
    assert one(spark, "a|b||", split_fields(F.col("s"), "|", keep_trailing=True)) == ["a", "b", "", ""]


@pytest.mark.parametrize("text, expected", [
    ("Comedy||Comedy", ["Comedy", "Comedy"]),
    ("A| B|", ["A", " B"]),
    ("", []),
    (None, []),
])
def test_tokenize(spark, text, expected):
    assert one(spark, text, tokenize(F.col("s"), "|")) == expected


def test_tokenize_takes_delimiters_literally(spark):
    assert one(spark, "1d2^3", tokenize(F.col("s"), "d^")) == ["1", "2", "3"]


def test_last_field_from_third(spark):
    df = spark.createDataFrame([(["6", "Twin", "extra", "Action"],), (["7", "No Genre"],), (["8", "T", ""],)], "f array<string>")
    assert [r[0] for r in df.select(last_field(F.col("f"), 3)).collect()] == ["Action", None, None]


@pytest.mark.parametrize("text, expected", [
    (" 4", 4), ("+5", 5), ("-3", -3), ("3.5", None), ("x", None), ("2147483648", None), ("", None), (None, None),
])
def test_parse_int(spark, text, expected):
    assert one(spark, text, parse_int(F.col("s"))) == expected


@pytest.mark.parametrize("text, expected", [(" 4.5\t", 4.5), ("5", 5.0), ("n/a", None), ("1e3", None), ("0", 0.0)])
def test_parse_decimal(spark, text, expected):
    assert one(spark, text, parse_decimal(F.col("s"))) == expected


def test_parse_double_accepts_nan_and_exponents(spark):
    import math
    assert math.isnan(one(spark, "NaN", parse_double(F.col("s"))))
    assert one(spark, " 1e3 ", parse_double(F.col("s"))) == 1000.0
    assert one(spark, "abc", parse_double(F.col("s"))) is None


@pytest.mark.parametrize("text", ["1/2/2015", "01/02/2015", "2015/01/02", "2 Jan 2015", "1/2/2015 10:30",
                                  "1/2/2015 10:30:59", "02 jan 2015"])
def test_parse_date_layouts(spark, text):
    assert one(spark, text, parse_date(F.col("s"))) == dt.date(2015, 1, 2)


@pytest.mark.parametrize("text", ["2/30/2015", "1/1/15", "2015-01-01", "13/1/2016", "1/2/2015 25:00", "7 Foo 2016",
                                  "region", ""])
def test_parse_date_rejects(spark, text):
    assert one(spark, text, parse_date(F.col("s"))) is None


def test_weekday_labels_thursday_is_thr(spark):
    days = [(dt.date(2015, 1, 1) + dt.timedelta(days=i),) for i in range(7)]
    got = [r[0] for r in spark.createDataFrame(days, "d date").select(weekday_label("d")).collect()]
    assert got == ["THR", "FRI", "SAT", "SUN", "MON", "TUE", "WED"]


def test_format_record_prints_doubles_unrounded_and_nulls_empty(spark):
    df = spark.createDataFrame([("B1", "THR", 350, 4.333333333333333, None)], "a string, b string, c int, d double, e string")
    assert df.select(format_record(["a", "b"], ["c", "d", "e"])).first()[0] == "B1,THR\t350,4.333333333333333,"
    df2 = spark.createDataFrame([(4.0,)], "d double")
    assert df2.select(format_record([F.lit("x")], ["d"])).first()[0] == "x\t4.0"


def test_strip_one_cr(spark):
    assert one(spark, "a\r\r", strip_one_cr(F.col("s"))) == "a\r"
    assert one(spark, "a", strip_one_cr(F.col("s"))) == "a"


def test_calendar_helpers_ignore_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(dt.datetime(2016, 1, 1, 2, 30, tzinfo=dt.timezone.utc),)], "t timestamp")
        row = df.select(utc_date("t").alias("d"), F.unix_seconds(hour_start(F.col("t"))).alias("h")).first()
        assert row["d"] == dt.date(2016, 1, 1)
        assert row["h"] == int(dt.datetime(2016, 1, 1, 2, tzinfo=dt.timezone.utc).timestamp())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    wk = spark.createDataFrame([(dt.date(2016, 1, 3),), (dt.date(2016, 1, 4),)], "d date").select(week_start("d")).collect()
    assert [r[0] for r in wk] == [dt.date(2015, 12, 28), dt.date(2016, 1, 4)]
