"""Strict parsing and normalisation of unvalidated strings.

Spark's casts trim whitespace and accept exponents, time components and partial dates. Each parser
here accepts a single format and returns null for anything else.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    lit,
    lower,
    ltrim,
    regexp_replace,
    translate,
    when,
)


def matches_fully(text: Column, pattern: str) -> Column:
    """Check whether ``text`` fully matches ``pattern``; unlike ``$``, reject a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def plain_integer(text: Column) -> Column:
    """Parse a 64-bit integer from ASCII digits with an optional minus sign."""
    return when(matches_fully(text, "-?[0-9]+"), text.try_cast("bigint"))


def plain_number(text: Column) -> Column:
    """Parse a double from ASCII digits with an optional sign and an optional fractional part."""
    # Signs and digits sort between these two characters, so most strings skip the regex.
    is_numeric = text.between("+", ":") & matches_fully(
        text, r"[+-]?[0-9]+(?:\.[0-9]+)?"
    )
    return when(is_numeric, text.try_cast("double"))


def iso_date(text: Column) -> Column:
    """Parse a valid date in strict ``yyyy-MM-dd`` format, for years 1 to 9999."""
    return when(
        matches_fully(text, "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"), text.try_cast("date")
    )


def is_white_space(text: Column) -> Column:
    """Check whether ``text`` is one or more spaces, tabs, line breaks or non-breaking spaces."""
    return (text != "") & (ltrim(text, lit(" \t\n\r\N{NO-BREAK SPACE}")) == "")


def layout(text: Column) -> Column:
    """Build a format mask: each ASCII digit becomes ``9`` and each run of letters becomes ``a``."""
    return regexp_replace(translate(text, "012345678", "9" * 9), r"\p{L}+", "a")


def trim_whitespace(text: Column) -> Column:
    """Strip leading and trailing spaces, tabs and non-breaking spaces."""
    return btrim(text, lit(" \t\N{NO-BREAK SPACE}"))


def folded(text: Column) -> Column:
    """Trim and lowercase ``text``."""
    return lower(trim_whitespace(text))
