"""Column functions: missing markers, key conversion, time parsing, width cuts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from hirelake.functions import integer_value, is_missing, parse_time_text, truncate_bytes, truncate_chars
from hirelake.functions.times import whole_second_text


def _one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_missing_markers_are_exact(spark):
    values = [None, "", "NA", "na", " NA", "N/A", "None", "none", "#N/A N/A", " ", "nan", "-nan", "Ana"]
    got = [r[0] for r in _one_col(spark, values).select(is_missing(F.col("v"))).collect()]
    assert got == [True, True, True, False, False, True, True, False, True, False, True, True, False]


def test_integer_value_truncates_and_checks_shape(spark):
    values = ["12", "12.0", "12.7", " 12 ", "-12.7", "+7", "1e3", "2.5e1", ".5", "12.", "abc", "0x1F",
              "7a", "١٢", "--", "1 2", "99999999999999999999", "2147483648", "-2147483648"]
    df = _one_col(spark, values).select(
        integer_value(F.col("v")).alias("long"), integer_value(F.col("v"), IntegerType()).alias("int")
    )
    got = [tuple(r) for r in df.collect()]
    longs = [r[0] for r in got]
    ints = [r[1] for r in got]
    assert longs == [12, 12, 12, 12, -12, 7, 1000, 25, 0, 12, None, None, None, None, None, None, None, 2147483648, -2147483648]
    assert ints[-2] is None and ints[-1] == -2147483648


def test_time_forms(spark):
    values = [
        "2021-01-15T09:00:00Z",
        "2021-01-15T09:00:00.123456789Z",
        "2021-01-15T09:00:00-03:00",
        "2021-01-15 09:00:00",
        "2021-01-15",
        "01/16/2020",
        "20210503",
        "2021-02-30",
        "2021-06-15T25:61:00Z",
        "31/12/2021",
        "yesterday",
        "2021-1-5",
        " 2021-01-15",
        "2021-01-15T09:00",
        "0000-00-00 00:00:00",
    ]
    got = [r[0] for r in _one_col(spark, values).select(parse_time_text(F.col("v"))).collect()]
    assert got[:7] == [
        dt.datetime(2021, 1, 15, 9, 0),
        dt.datetime(2021, 1, 15, 9, 0, 0, 123456),
        dt.datetime(2021, 1, 15, 9, 0),
        dt.datetime(2021, 1, 15, 9, 0),
        dt.datetime(2021, 1, 15),
        dt.datetime(2020, 1, 16),
        dt.datetime(2021, 5, 3),
    ]
    assert got[7:] == [None] * 8


def test_time_parsing_ignores_session_zone(spark):
    df = _one_col(spark, ["2021-03-14 02:30:00", "2021-03-14"])
    before = [r[0] for r in df.select(parse_time_text(F.col("v"))).collect()]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = [r[0] for r in df.select(parse_time_text(F.col("v"))).collect()]
        text = df.select(whole_second_text(parse_time_text(F.col("v")))).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after
    assert [r[0] for r in text] == ["2021-03-14 02:30:00", "2021-03-14 00:00:00"]


def test_whole_second_text_truncates(spark):
    df = spark.createDataFrame([(dt.datetime(2021, 1, 2, 3, 4, 5, 999999),)], "t timestamp_ntz")
    assert df.select(whole_second_text(F.col("t"))).first()[0] == "2021-01-02 03:04:05"


def test_truncation_by_characters_and_bytes(spark):
    df = _one_col(spark, ["a" * 300, "ñ" * 200, "short"])
    chars = [r[0] for r in df.select(truncate_chars(F.col("v"), 255)).collect()]
    assert [len(c) for c in chars] == [255, 200, 5]
    cut = [r[0] for r in df.select(truncate_bytes(F.col("v"), 255)).collect()]
    assert [len(c.encode("utf-8")) for c in cut] == [255, 254, 5]
    assert cut[1] == "ñ" * 127
