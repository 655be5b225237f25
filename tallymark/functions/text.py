"""Column expressions for handling whitespace and splitting text into words and lines."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    lit,
    regexp_count,
    regexp_extract_all,
    rtrim,
    split,
)

# Regex character class body: Unicode White_Space plus the separators U+001C to U+001F, matching
# Python's str.split(). Java matches the property four times as fast as the equivalent ranges.
WHITE_SPACE = r"\p{IsWhite_Space}\x1c\x1d\x1e\x1f"


def words(text: Column | str) -> Column:
    """Split ``text`` on whitespace into non-empty tokens, preserving case and punctuation."""
    return array_remove(split(text, f"[{WHITE_SPACE}]"), "")


def is_blank(text: Column) -> Column:
    """Return whether ``text`` is empty or contains only whitespace."""
    return ~text.rlike(f"[^{WHITE_SPACE}]")


def lines(text: Column | str) -> Column:
    """Split ``text`` into lines, removing LF, CR or CRLF endings. The final ending is optional."""
    return regexp_extract_all(text, lit(r"(?!\z)([^\r\n]*+)(?:\r\n?|\n|\z)"), 1)


def line_end_count(text: Column) -> Column:
    """Count the LF, CR and CRLF line endings in ``text``."""
    return regexp_count(text, lit(r"\r\n?|\n"))


def strip_line_end(text: Column | str) -> Column:
    """Strip trailing CR and LF characters from ``text``."""
    return rtrim(text, lit("\r\n"))
