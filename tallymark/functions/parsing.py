"""Strict parsers for numbers, dates and CSV fields.

Spark's casts are too lenient for data files (they accept ``1d``, ``0x1p3``, ``2012-1``), so each
parser validates the format first. Invalid input returns null, with ANSI mode on or off.
"""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    replace,
    trim,
    unix_date,
    when,
)

from tallymark.functions.text import WHITE_SPACE

UNIX_EPOCH_JULIAN_DAY = 2440588

_DECIMAL = r"\A *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+\z"
# Possessive quantifiers match fields of any length without recursion.
_QUOTED_CONTENT = r'[^"]*+(?:""[^"]*+)*+'


def int64(text: Column) -> Column:
    """Parse a 64-bit integer from ASCII digits, allowing a sign and surrounding whitespace."""
    digits = regexp_extract(
        text, rf"\A[{WHITE_SPACE}]*+([+-]?\d++)[{WHITE_SPACE}]*+\z", 1
    )
    return nullif(digits, lit("")).try_cast("long")


def finite_number(text: Column) -> Column:
    """Parse a finite double, allowing a sign, decimal point, exponent and surrounding spaces."""
    number = when(text.rlike(_DECIMAL), text).cast("double")
    return nullif(nullif(number, lit(math.inf)), lit(-math.inf))


def calendar_date(text: Column) -> Column:
    """Parse a Gregorian date in ``yyyy-MM-dd`` or ``yyyyMMdd`` format, for years 1 to 9999."""
    date_str = trim(text)
    iso_date = concat_ws(
        "-", date_str.substr(1, 4), date_str.substr(5, 2), date_str.substr(7, 2)
    )
    return (
        when(date_str.rlike(r"\A(?!0000)\d{4}-\d\d-\d\d\z"), date_str)
        .when(date_str.rlike(r"\A(?!0000)\d{8}\z"), iso_date)
        .try_cast("date")
    )


def julian_day(date: Column | str) -> Column:
    """Return the Julian day number of a date; 2000-01-01 is 2451545."""
    return unix_date(date) + UNIX_EPOCH_JULIAN_DAY


def csv_fields(line: Column | str) -> Column:
    """Split a CSV record into raw fields, to be decoded with :func:`unquote`.

    A field starting with a double quote may contain commas, and an unclosed quote extends to the
    end of the line. Unlike ``from_csv``, this distinguishes missing fields from empty ones.
    """
    field_pattern = f',((?:"{_QUOTED_CONTENT})?+[^,]*+)'
    return regexp_extract_all(concat(lit(","), line), lit(field_pattern), 1)


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a CSV field and unescape doubled quotes."""
    pattern = f'(?s)\\A"({_QUOTED_CONTENT})"?(.*)'
    unescaped = replace(regexp_extract(field, pattern, 1), lit('""'), lit('"'))
    suffix = regexp_extract(field, pattern, 2)
    return when(field.startswith('"'), concat(unescaped, suffix)).otherwise(field)
