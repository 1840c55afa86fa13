"""Load files in a given format."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablewright.sources.json_lines import (
    FAILFAST,
    count_corrupt_lines,
    read_json_lines,
)
from tablewright.sources.storage import existing_input


class Load(NamedTuple):
    """A loaded table and its count of corrupt lines, kept or dropped (None for non-JSON input)."""

    table: DataFrame
    n_damaged: int | None


def load(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: StructType | str | None = None,
    **options,
) -> DataFrame:
    """Read ``path`` in any format Spark supports; raise ``MissingInput`` if it does not exist.

    ``json`` is read as JSON Lines by ``read_json_lines``, which also receives the options. For
    other formats the options are passed to Spark's reader.
    """
    if file_format.lower() == "json":
        return read_json_lines(spark, path, schema, **options)
    with existing_input(path):
        return spark.read.load(path, format=file_format, schema=schema, **options)


def load_with_corrupt_count(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: StructType | str | None = None,
    mode: str | None = None,
) -> Load:
    """Call ``load`` with a parse ``mode`` and, for JSON, count the corrupt lines in a full scan."""
    df = load(spark, path, file_format, schema, **({"mode": mode} if mode else {}))
    if file_format.lower() != "json":
        return Load(df, None)
    already_validated = (mode or "").upper() == FAILFAST
    return Load(df, 0 if already_validated else count_corrupt_lines(spark, path))
