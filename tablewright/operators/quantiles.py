"""Exact order statistics.

Spark's exact ``percentile`` holds all distinct values of a group in one task's memory. This module
instead weights each value by its frequency and computes cumulative weights slice by slice.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    shiftright,
    when,
    zeroifnull,
)

from tablewright.functions.names import named
from tablewright.operators.ordering import asc
from tablewright.operators.slicing import POSITION, Slices

VALUE = "_value"
WEIGHT = "_weight"


def value_counts(df: DataFrame, column: str, groups: Sequence[str] = ()) -> DataFrame:
    """Return each distinct ``VALUE`` of ``column`` per group, with its frequency in ``WEIGHT``.

    Nulls get weight 0, so all-null groups still appear in the result.
    """
    return df.groupBy(*map(named, groups), named(column).alias(VALUE)).agg(
        count(named(column)).alias(WEIGHT)
    )


def exact_median(df: DataFrame, column: str, groups: Sequence[str] = ()) -> DataFrame:
    """Compute the ``count`` and exact ``median`` of the non-null values in each group.

    The median is the mean of the middle two values for an even count, and null if there are none.
    Equal values are pre-aggregated only in large groups; elsewhere it would save little.
    """
    keys = [named(name) for name in groups]
    value = named(column)
    weighted = df.select(
        *keys, value.alias(VALUE), value.isNotNull().cast("bigint").alias(WEIGHT)
    )
    slices = Slices.of(weighted, [asc(VALUE)], groups)
    sliced = slices.place(weighted)
    is_large = col(POSITION)["divided"]
    weight = F.sum(WEIGHT).alias(WEIGHT)
    large_groups = sliced.filter(is_large).groupBy(*keys, VALUE, POSITION).agg(weight)
    cumulative = _with_cumulative_counts(
        large_groups.unionByName(sliced.filter(~is_large)), large_groups, slices
    )

    lower_rank = shiftright(col("_n") + 1, 1)
    upper_rank = shiftright(col("_n"), 1) + 1
    return (
        cumulative.filter(
            _contains_rank(lower_rank) | _contains_rank(upper_rank) | (col("_n") == 0)
        )
        .groupBy(*keys)
        .agg(
            zeroifnull(F.max("_n")).alias("count"),
            (
                (
                    _value_at_position(lower_rank).cast("double")
                    + _value_at_position(upper_rank)
                )
                / 2
            ).alias("median"),
        )
    )


def get_values_at_ranks(counts: DataFrame, ranks: Sequence[int]) -> list:
    """Return the values at the 1-based ascending ``ranks`` of ungrouped ``value_counts``."""
    slices = Slices.of(counts, [asc(VALUE)])
    sliced = slices.place(counts)
    cumulative = _with_cumulative_counts(sliced, sliced, slices)
    return list(
        cumulative.agg(*(_value_at_position(lit(rank)) for rank in ranks)).first()
    )


def _with_cumulative_counts(
    sliced: DataFrame, large_groups: DataFrame, slices: Slices
) -> DataFrame:
    """Add each row's cumulative count within its group (``_last``) and the group total (``_n``).

    ``large_groups`` must include every row of ``sliced`` whose group spans multiple slices.
    """
    running_window = slices.window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = slices.window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    local_counts = slices.distribute(sliced).withColumns(
        {
            "_last": F.sum(WEIGHT).over(running_window),
            "_n": F.sum(WEIGHT).over(full_window),
        }
    )
    return slices.with_offsets(local_counts, large_groups, col(WEIGHT)).withColumns(
        {"_last": col("_last") + col("_offset"), "_n": coalesce("_total", "_n")}
    )


def _contains_rank(rank: Column) -> Column:
    return (col("_last") - col(WEIGHT) < rank) & (rank <= col("_last"))


def _value_at_position(rank: Column) -> Column:
    return F.max(when(_contains_rank(rank), col(VALUE)))
