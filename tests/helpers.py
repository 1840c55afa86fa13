"""Test helpers for building small tables, querying them with DuckDB, and comparing results."""

import contextlib
import io
import math
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tablewright.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}
_SPARK_TYPE_NAMES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
}


def arrow_table(name: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from ``rows`` using the declared schema of table ``name``."""
    columns = [column.split() for column in SCHEMAS[name].split(",")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[type_name]) for column, type_name in columns]
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write each table as a Parquet file in ``data_dir`` and return the directory path."""
    data_dir.mkdir(exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(arrow_table(name, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(path.stem)
    return connection


def query_duckdb(data_dir: str, sql: str) -> list[tuple]:
    """Run ``sql`` in DuckDB and return all rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, comparing floats to nine significant digits."""
    actual_rows = _sort_rows(
        actual.collect() if isinstance(actual, DataFrame) else actual
    )
    expected_rows = _sort_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(actual: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that column names, column types and rows match DuckDB's result for ``sql``."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        types = [
            _SPARK_TYPE_NAMES.get(str(dtype), str(dtype).lower())
            for dtype in expected.types
        ]
        expected_dtypes = list(zip(expected.columns, types))
        assert actual.dtypes == expected_dtypes, f"{actual.dtypes} != {expected_dtypes}"
        assert_rows_equal(actual, expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, including node details."""
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def plan_nodes_for_column(df: DataFrame, column: str) -> list[str]:
    """Return the names of the physical plan nodes that carry ``column``, excluding joins."""
    nodes = re.findall(
        r"^\(\d+\) (\w+)(.*?)\n\n", get_physical_plan(df), re.MULTILINE | re.DOTALL
    )
    return [name for name, details in nodes if re.search(rf"\b{column}#", details)]


def largest_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition, with every column evaluated."""
    partitions = df.select(spark_partition_id().alias("partition"), F.hash(*df.columns))
    sizes = partitions.toArrow()["partition"].value_counts().field("counts").to_pylist()
    return max(sizes) / sum(sizes)


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort by non-float values first, so that rounding errors cannot misalign compared rows."""

    def sort_key(row: tuple) -> tuple:
        exact_key = repr([0.0 if isinstance(value, float) else value for value in row])
        return exact_key, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def _values_equal(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
