"""Apply a Python function to every value of a column as an Arrow UDF.

Values are sent to Python in Arrow batches and bypass pandas, which would convert 64-bit integers
to floats whenever a batch contains a null. The function must be importable on the executors;
lambdas and nested functions are serialized with the job.
"""

from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tablewright.functions.names import named


def apply_python(
    function: Callable[[Any], Any], value: Column, result_type: DataType | str
) -> Column:
    """Return ``function(value)`` as a column of ``result_type``.

    Null inputs return null without calling ``function``. For integer types, an out-of-range or
    fractional result fails the job instead of silently overflowing or being truncated.
    """
    spark_type = (
        DataType.fromDDL(result_type) if isinstance(result_type, str) else result_type
    )
    arrow_type = to_arrow_type(spark_type)

    def is_truncated(original: Any, converted: Any) -> bool:
        if isinstance(converted, dict):
            fields = (
                map(original.get, converted) if isinstance(original, dict) else original
            )
            return any(map(is_truncated, fields, converted.values()))
        if isinstance(converted, (list, tuple)):
            elements = original.items() if isinstance(original, dict) else original
            return any(map(is_truncated, elements, converted))
        return isinstance(converted, int) and converted != original

    def apply_to_batch(batch: pa.Array) -> pa.Array:
        results = [
            None if item is None else function(item) for item in batch.to_pylist()
        ]
        array = pa.array(results, type=arrow_type)
        has_only_safe_types = set(map(type, results)) <= {int, str, type(None)}
        if not has_only_safe_types and is_truncated(results, array.to_pylist()):
            raise ValueError(f"a result has a fraction that {arrow_type} cannot hold")
        return array

    return arrow_udf(apply_to_batch, spark_type)(value)


def map_values(
    df: DataFrame, function: Callable[[Any], Any], result_type: DataType | str
) -> DataFrame:
    """Map ``function`` over a single-column DataFrame, returning one ``value`` per row."""
    if len(df.columns) != 1:
        raise ValueError(f"expected a table of one column, got {df.columns}")
    mapped = apply_python(function, named(df.columns[0]), result_type)
    return df.select(mapped.alias("value"))
