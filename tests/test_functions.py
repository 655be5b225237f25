"""Test tokenization and strict parsing against Python's string, CSV and date handling."""

import csv
import itertools
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, transform

from tallymark.functions import parsing, text
from tests.support import configured


def apply_column_function(spark, function, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(function(col("value"))).collect()]


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def any_mode(spark, request):
    with configured(spark, {"spark.sql.ansi.enabled": request.param}):
        yield spark


def test_words_split_on_exactly_the_whitespace_characters(spark):
    code_points = (
        code_point
        for code_point in range(0x11000)
        if not 0xD800 <= code_point <= 0xDFFF
    )
    body = "x".join(map(chr, code_points))
    assert apply_column_function(spark, text.words, [body, "", "  ", None]) == [
        body.split(),
        [],
        [],
        None,
    ]


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.text(), min_size=20, max_size=40))
def test_words_match_str_split(spark, bodies):
    assert apply_column_function(spark, text.words, bodies) == [
        body.split() for body in bodies
    ]


def test_counts_and_strips_line_endings(spark):
    assert apply_column_function(
        spark, text.line_end_count, ["", "a", "a\r\nb\n\rc\r"]
    ) == [0, 0, 4]
    assert apply_column_function(
        spark, text.strip_line_end, ["a \r\n\r", "\ra\rb", "\n"]
    ) == ["a ", "\ra\rb", ""]


def test_int64(any_mode):
    valid = {"7": 7, " +007\t": 7, "-0": 0, "\xa0-9223372036854775808\x1f": -(2**63)}
    invalid = [
        None,
        "",
        "+",
        "1.0",
        "1e3",
        "1 2",
        "1_0",
        "٣",
        "9223372036854775808",
        "1\x00",
    ]
    assert apply_column_function(any_mode, parsing.int64, [*valid, *invalid]) == [
        *valid.values()
    ] + [None] * len(invalid)


def test_finite_number(any_mode):
    valid = {
        "41.5": 41.5,
        "  -3.0 ": -3.0,
        "+.5": 0.5,
        "7.": 7.0,
        "1E-2": 0.01,
        "1e-999": 0.0,
    }
    invalid = [
        None,
        "",
        ".",
        "e5",
        "1e",
        "NaN",
        "inf",
        "1e999",
        "-1e999",
        "41,5",
        "1f",
        "1\n",
        "1 1",
    ]
    expected = [*valid.values()] + [None] * len(invalid)
    assert (
        apply_column_function(any_mode, parsing.finite_number, [*valid, *invalid])
        == expected
    )


def test_calendar_date(any_mode):
    valid = {
        " 2012-02-29 ": date(2012, 2, 29),
        "00010101": date.min,
        "15821010": date(1582, 10, 10),
    }
    invalid = [
        None,
        "",
        "1900-02-29",
        "0000-01-01",
        "2012-1-05",
        "201201-05",
        "2012-01-05 x",
    ]
    invalid += ["20120132"]
    expected = [*valid.values()] + [None] * len(invalid)
    assert (
        apply_column_function(any_mode, parsing.calendar_date, [*valid, *invalid])
        == expected
    )


def test_julian_day(spark):
    days = [date(2000, 1, 1), date(1858, 11, 17), date.min, None]
    assert apply_column_function(spark, parsing.julian_day, days, "date") == [
        2451545,
        2400001,
        1721426,
        None,
    ]


def test_csv_fields_match_csv_module_on_all_short_lines(spark):
    lines = [
        "".join(chars)
        for n in range(1, 7)
        for chars in itertools.product('a ,"', repeat=n)
    ]
    fields = apply_column_function(
        spark, lambda c: transform(parsing.csv_fields(c), parsing.unquote), lines
    )
    assert fields == [next(csv.reader([line])) for line in lines]
