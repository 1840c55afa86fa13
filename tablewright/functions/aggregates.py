"""Rank and dispersion aggregates with bounded aggregation state."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    count,
    lit,
    percentile_approx,
    stddev_samp,
    struct,
    when,
)


def has_multiple_values(value: Column) -> Column:
    """Check for at least two distinct non-null values; null if there are no non-null values."""
    return F.min(value) != F.max(value)


def sample_deviation(value: Column) -> Column:
    """Return the sample standard deviation: null for under two values, exactly 0 if all are equal."""
    return when(has_multiple_values(value), stddev_samp(value)).when(
        count(value) > 1, lit(0.0)
    )


def approximate_median(value: Column) -> Column:
    """Return the approximate median with at most 0.1% rank error, or null if there are no values."""
    return percentile_approx(value, 0.5, 1000)


def has_ranks_1_and_2(value: Column, row_id: Column) -> Column:
    """Check whether ranking by ``value`` descending, nulls last, produces both ranks 1 and 2.

    This holds if and only if there are at least two rows and no tie for the top value. Ties are
    detected without ranking: the top value is unique if breaking ties by the unique integer
    ``row_id`` selects the same row in ascending and descending order.
    """

    def top_row_id(tiebreaker: Column) -> Column:
        return F.max(struct(value.alias("value"), tiebreaker.alias("id")))["id"]

    has_unique_max = top_row_id(row_id) == bitwise_not(top_row_id(bitwise_not(row_id)))
    return (count("*") > 1) & has_unique_max
