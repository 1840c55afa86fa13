"""Schemas and loaders for the Parquet tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from tablewright.sources.files import load
from tablewright.sources.storage import list_names

SCHEMAS = {
    "staff": (
        "staff_id bigint, name string, age bigint, job string, department string, salary bigint"
    ),
    "persons": (
        "firstname string, middlename string, lastname string, dob string, gender string, "
        "salary bigint"
    ),
    "products": "product string, price bigint",
    "numbers": "number bigint",
    "languages": "language_name string, release_year bigint",
    "people_lines": (
        "line_id bigint, feed string, file_name string, exported_at timestamp_ntz, "
        "received_at timestamp_ntz, line string"
    ),
    "employee_lines": (
        "line_id bigint, staff_id bigint, feed string, file_name string, "
        "exported_at timestamp_ntz, received_at timestamp_ntz, line string"
    ),
    "check_log": (
        "run_id bigint, app_name string, name string, passed boolean, error string, "
        "checked_at timestamp_ntz"
    ),
}

_SUFFIX = ".parquet"


def table_path(data_dir: str, name: str) -> str:
    """Return the table's path, which may be a single Parquet file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{name}{_SUFFIX}"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a table with its declared schema, avoiding a Spark job to read the Parquet footer."""
    return load(spark, table_path(data_dir, name), "parquet", SCHEMAS[name])


def load_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Load the declared tables that exist in ``data_dir``, keyed by name."""
    files = set(list_names(spark, str(data_dir)))
    return {
        name: load_table(spark, data_dir, name)
        for name in SCHEMAS
        if name + _SUFFIX in files
    }


def load_as_stored(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a table with the schema stored in its files, for inspection and validation."""
    return load(spark, table_path(data_dir, name), "parquet")


def stored_row_hash() -> Column:
    """Return a hash of each row's file path and row index.

    The hash distinguishes duplicate rows in a Parquet table and is stable across reads.
    """
    return xxhash64("_metadata.file_path", "_metadata.row_index")
