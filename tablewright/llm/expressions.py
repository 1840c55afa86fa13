"""Column expressions shared by several operators."""

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    call_function,
    from_json,
    lit,
    regexp_count,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

WORD = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark otherwise re-evaluates an expression at each reference in a lambda, for every element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Convert a nested Python value to one literal; ``lit`` builds an expression per element."""
    return from_json(lit(json.dumps(value)), data_type)


def word_count(text: Column) -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    return zeroifnull(regexp_count(text, lit(WORD))).cast("bigint")


def content_hash(df: DataFrame) -> Column:
    """Return a 64-bit hash of the whole row, supporting any column names and types."""
    row = struct(df["*"])
    if any(
        unhashable in df.schema.simpleString() for unhashable in ("map<", "variant")
    ):
        row = row.cast("string")
    return xxhash64(row)


def integer_divide(dividend: Column, divisor: int) -> Column:
    """Perform integer division without losing precision above 2^53."""
    return call_function("div", dividend, lit(divisor))
