"""Exact arithmetic that avoids overflow and rounding errors."""

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import from_json, lit, nullif, pmod, try_divide


def max_squarable_int(bits: int) -> int:
    """Return the largest integer whose square fits in a signed integer of ``bits`` bits."""
    return math.isqrt(2 ** (bits - 1) - 1)


def exact_square(number: Column) -> Column:
    """Return the exact square of any 64-bit integer as a ``decimal(38,0)``."""
    as_decimal = number.cast("decimal(19,0)")
    return as_decimal * as_decimal


def square_fits(number: Column, bits: int) -> Column:
    """Check whether the square of ``number`` fits in a signed integer of ``bits`` bits."""
    return number.between(-max_squarable_int(bits), max_squarable_int(bits))


def exact_sum(number: Column, weight: Column | None = None) -> Column:
    """Sum a group's 64-bit integers as a decimal, optionally scaling each by an integer ``weight``.

    A ``bigint`` sum overflows on large groups, and a ``double`` sum depends on the row order.
    """
    as_decimal = number.cast("decimal(19,0)")
    return F.sum(
        as_decimal if weight is None else as_decimal * weight.cast("decimal(18,0)")
    )


def exact_mean(number: Column) -> Column:
    """Return the mean of a group's 64-bit integers, bit-identical regardless of row order.

    This is slower than ``avg``, so reserve it for means that are compared with each other.
    """
    return try_divide(exact_sum(number).cast("double"), F.count(number))


def floor_of_mean(number: Column) -> Column:
    """Return the floor of the mean of a group's 64-bit integers.

    An integer exceeds the mean if and only if it exceeds this floor, so the comparison needs no
    floating-point arithmetic.
    """
    total = exact_sum(number)
    count = nullif(F.count(number), lit(0))
    return ((total - pmod(total, count)) / count).cast("bigint")


def constant_array(values: Sequence[float]) -> Column:
    """Build a constant array of doubles, avoiding the per-element JVM calls that ``lit`` makes."""
    return from_json(lit(json.dumps(list(values))), "array<double>")
