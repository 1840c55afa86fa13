"""Run SQL queries over temporary views."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def query(
    spark: SparkSession,
    statement: str,
    views: Mapping[str, DataFrame],
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Create or replace ``views`` as temporary views and run ``statement``.

    ``parameters`` are bound to the ``:name`` markers as values, never interpolated as SQL text.
    The result keeps referring to these DataFrames even if the views are later replaced.
    """
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(statement, args=dict(parameters or {}))
