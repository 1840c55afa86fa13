"""Create DataFrames from local Python values.

The values are sent to the JVM as one Arrow table, so reading the result needs no Python worker.
"""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class UnknownType(ValueError):
    """Raised when a column has no non-null values to infer its type from."""


def parse_schema(schema: StructType | str) -> StructType:
    """A schema that may be written as text, such as ``"name string, age bigint"``."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def table_from_rows(
    spark: SparkSession,
    rows: Iterable[Sequence],
    columns: Sequence[str] | StructType | str,
) -> DataFrame:
    """Create a DataFrame with one row per tuple and the columns in the given order.

    ``columns`` is either a schema or a list of names, in which case the types are inferred. Empty
    input and all-null columns require a schema, because their types cannot be inferred.
    """
    schema = parse_schema(columns) if isinstance(columns, (str, StructType)) else None
    names = list(columns) if schema is None else schema.names
    rows = list(rows)
    for row in rows:
        if len(row) != len(names):
            raise ValueError(f"expected {len(names)} values per row, got {row!r}")

    arrays = [pa.array([row[i] for row in rows]) for i in range(len(names))]
    null_cols = [
        name for name, array in zip(names, arrays) if pa.types.is_null(array.type)
    ]
    if null_cols and schema is None:
        raise UnknownType(
            f"no values in {', '.join(null_cols)} to find a type from; give a schema"
        )
    return spark.createDataFrame(pa.table(arrays, names=names), schema)


def table_from_values(
    spark: SparkSession, values: Iterable, value_type: str | None = None
) -> DataFrame:
    """Create a DataFrame with a single ``value`` column and one row per element."""
    columns = ["value"] if value_type is None else f"value {value_type}"
    return table_from_rows(spark, [(value,) for value in values], columns)
