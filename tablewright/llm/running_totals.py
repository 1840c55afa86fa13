"""Prefix sums over groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id

from tablewright.operators.ordering import asc
from tablewright.operators.slicing import WORKING_COLUMNS, Slices
from tablewright.plans.workspace import store


def with_exclusive_running_total(
    df: DataFrame,
    output_col: str,
    weight: Column,
    order: Sequence[str],
    tie_breakers: Sequence[str] = (),
    groups: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_col`` with the sum of ``weight`` over all preceding rows in the same group.

    Rows are shuffled once into balanced range slices, so a skewed group spans many tasks. Slice
    boundaries are computed from the ``order`` columns alone, unless enough rows tie to overload a
    task. Those ties are split by ``tie_breakers`` and then by a unique row id.
    """
    slices = Slices.of(df, [*map(asc, order)], groups, wide=True)
    full_order = [*order, *tie_breakers]
    if slices.cuts.repeat:
        df = store(df.withColumn("_copy", monotonically_increasing_id()), "ties")
        slices = Slices.of(df, [*map(asc, full_order), asc("_copy")], groups, wide=True)

    sliced = slices.place(df)
    window = slices.window.orderBy(*full_order).rowsBetween(
        Window.unboundedPreceding, 0
    )
    local_totals = slices.distribute(sliced).withColumn(
        output_col, F.sum(weight).over(window) - weight
    )
    return (
        slices.with_offsets(local_totals, sliced, weight)
        .withColumn(output_col, col(output_col) + col("_offset"))
        .drop(*WORKING_COLUMNS, "_copy")
    )
