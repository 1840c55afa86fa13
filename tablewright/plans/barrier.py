"""Optimization barriers for cases where filter pushdown or whole-stage codegen slows a query."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit, when

from tablewright.functions.names import named

_ALL_PARTITIONS = 2**31 - 1


def with_column_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column like ``withColumn``, but stop downstream filters from re-evaluating ``value``.

    Spark pushes a filter below a projection by inlining the projected expression at every
    reference. A filter cannot be pushed below an ``explode`` that it depends on, so the column is
    made to depend on one. The column is still pruned if unused.
    """
    return (
        df.withColumn(name, value)
        .withColumn("_gate", explode(array(lit(True))))
        .withColumn(name, when(col("_gate"), named(name)))
        .drop("_gate")
    )


def with_codegen_barrier(df: DataFrame) -> DataFrame:
    """Insert a whole-stage codegen boundary without changing the partitions of ``df``.

    Spark fuses a chain of projections into one method. The JVM does not JIT-compile methods over
    8000 bytes, and interpreting them is about 20x slower. A ``coalesce`` breaks the chain.
    """
    return df.coalesce(_ALL_PARTITIONS)
