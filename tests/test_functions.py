import datetime as dt

import pytest
from pyspark.sql import functions as F

from kassaflow.functions import (
    NULL_TOKENS,
    format_percent,
    format_timestamp,
    null_if_token,
    parse_iso_timestamp,
    parse_mixed_timestamp,
    read_decimal,
    read_integer,
    strip_white_space,
)


def column(spark, values, fn, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_null_tokens_exact_match(spark):
    values = NULL_TOKENS + ["Na", " NA", "NA ", "nil", "0", None]
    out = column(spark, values, null_if_token)
    assert out[: len(NULL_TOKENS)] == [None] * len(NULL_TOKENS)
    assert out[len(NULL_TOKENS):] == ["Na", " NA", "NA ", "nil", "0", None]


def test_null_tokens_idempotent(spark):
    values = ["NA", "x", "", "null", "NULLS"]
    once = column(spark, values, null_if_token)
    twice = column(spark, values, lambda c: null_if_token(null_if_token(c)))
    assert once == twice


def test_strip_unicode_white_space(spark):
    values = [" 2024-03-04　", "\t x y \n", "   ", None, " a "]
    assert column(spark, values, strip_white_space) == ["2024-03-04", "x y", "", None, "a"]


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2025-03-04 09:15:00", dt.datetime(2025, 3, 4, 9, 15)),
        ("2025-03-04T09:15", dt.datetime(2025, 3, 4, 9, 15)),
        ("2025-03-04 09:15:00.750", dt.datetime(2025, 3, 4, 9, 15, 0, 750000)),
        ("2025-03-04T09:15:00+01:00", dt.datetime(2025, 3, 4, 9, 15)),
        ("2025-03-04T09:15:00.1234567Z", dt.datetime(2025, 3, 4, 9, 15, 0, 123456)),
        ("20250304T091500", dt.datetime(2025, 3, 4, 9, 15)),
        ("20250304", dt.datetime(2025, 3, 4)),
        ("2025/3/4 09:15", dt.datetime(2025, 3, 4, 9, 15)),
        ("2025-3-4", dt.datetime(2025, 3, 4)),
        ("  2025-03-04\t", dt.datetime(2025, 3, 4)),
        ("0201-05-06 01:02:03", dt.datetime(201, 5, 6, 1, 2, 3)),
        ("3/4/2025 09:15", None),
        ("2025-02-30", None),
        ("2025-13-01", None),
        ("2025-03-04 24:00", None),
        ("2025-03-04 10:60", None),
        ("2025-03-04 10:10:60", None),
        ("not-a-date", None),
        ("2025-03-04 9:15", None),
    ],
)
def test_parse_iso(spark, text, expected):
    assert column(spark, [text], parse_iso_timestamp) == [expected]


def test_parse_mixed_adds_month_first(spark):
    values = ["3/4/2025 09:15", "12/31/2024", "13/1/2024", "2025-03-04 09:15:00.5"]
    assert column(spark, values, parse_mixed_timestamp) == [
        dt.datetime(2025, 3, 4, 9, 15),
        dt.datetime(2024, 12, 31),
        None,
        dt.datetime(2025, 3, 4, 9, 15, 0, 500000),
    ]


def test_parse_mixed_agrees_with_iso(spark):
    values = ["2025-03-04 09:15:00", "20250304", "2025/3/4", "junk", None, "2024-02-29T23:59:59.999999"]
    assert column(spark, values, parse_mixed_timestamp) == column(spark, values, parse_iso_timestamp)


def test_whole_seconds(spark):
    out = column(spark, ["2024-03-06 18:30:45.750"], lambda c: parse_iso_timestamp(c, whole_seconds=True))
    assert out == [dt.datetime(2024, 3, 6, 18, 30, 45)]


def test_read_integer(spark):
    values = ["7", "007", " 7", "7.0", "7.5", "-7.5", "+3", "7.", "1e5", "abc", "9223372036854775807",
              "9223372036854775808", "250,50", "　 11", None]
    assert column(spark, values, read_integer) == [
        7, 7, 7, 7, 7, -7, 3, None, None, None, 9223372036854775807, None, None, 11, None
    ]


def test_read_decimal(spark):
    values = ["250.0", "250", " 11", "250,50", "1e5", "NaN", "-0.5", None]
    assert column(spark, values, read_decimal) == [250.0, 250.0, 11.0, None, None, None, -0.5, None]


def test_format_percent_rounds_half_away(spark):
    assert column(spark, [6.25, -6.25, 58.0, 0.0, None], format_percent, "double") == [
        "6.3%", "-6.3%", "58.0%", "0.0%", None
    ]


def test_format_timestamp(spark):
    df = spark.createDataFrame(
        [(dt.datetime(201, 3, 4, 5, 6, 7, 999),), (None,)], "v timestamp_ntz"
    )
    assert [r[0] for r in df.select(format_timestamp(F.col("v"))).collect()] == ["0201-03-04 05:06:07", None]


def test_clean_and_padded_numbers_read_alike(spark):
    texts = ["7", "7\u0085", " 7\n", " 7.5", "\x007", "+7", "0" * 20 + "7", "9" * 18, "9" * 19, "7\n7", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").orderBy("i")
    rows = df.select(read_integer(F.col("t")), read_decimal(F.col("t"))).collect()
    assert [r[0] for r in rows] == [7, 7, 7, 7, None, 7, 7, int("9" * 18), None, None, None]
    assert [r[1] for r in rows] == [7.0, 7.0, 7.0, 7.5, None, 7.0, 7.0, 1e18, 1e19, None, None]
