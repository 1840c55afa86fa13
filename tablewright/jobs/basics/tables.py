"""Create DataFrames from local data, inspect tables and collect rows to the driver."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tablewright.jobs.catalog import job
from tablewright.operators.ordering import asc
from tablewright.operators.profile import summarize_tables
from tablewright.operators.ranking import top_k_with_ties
from tablewright.operators.results import (
    PREVIEW_ROWS,
    ResultTooLarge,
    collect_all,
    preview,
    schema_rows,
)
from tablewright.plans.sizing import Workload
from tablewright.sources.local import UnknownType, table_from_rows, table_from_values
from tablewright.sources.tables import SCHEMAS, load_as_stored, load_table

# ``languages`` is maintained manually. Above this row count, fail instead of collecting it.
_MAX_LANGUAGES = 1_000_000


@job
def range_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the ids 0 to n-1 on the executors, one for each row of ``numbers``."""
    workload = Workload.of(load_table(spark, data_dir, "numbers"))
    return spark.range(workload.n_rows, numPartitions=workload.n_tasks)


@job
def from_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a DataFrame from the ``languages`` rows, collected as local tuples.

    Shows how to load a manually maintained list into Spark. The schema is inferred from the values,
    falling back to the source table's schema if a column has no non-null values.
    """
    languages = load_table(spark, data_dir, "languages")
    rows = [tuple(row) for row in collect_all(languages, _MAX_LANGUAGES)]
    try:
        return table_from_rows(spark, rows, languages.columns)
    except UnknownType:
        return table_from_rows(spark, rows, languages.schema)


@job
def from_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a single-column DataFrame from a local list of the languages' release years."""
    years = load_table(spark, data_dir, "languages").select("release_year")
    values = [year for (year,) in collect_all(years, _MAX_LANGUAGES)]
    return table_from_values(spark, values, "bigint")


@job
def collect_rows(spark: SparkSession, data_dir: str, max_rows: int = 1000) -> DataFrame:
    """Try to collect ``languages`` and ``staff`` to the driver and report the outcome for each.

    A table with more than ``max_rows`` rows is rejected rather than truncated, so callers never
    mistake a partial result for a complete one.
    """

    def try_collect(name: str) -> tuple:
        try:
            rows = collect_all(load_table(spark, data_dir, name), max_rows)
        except ResultTooLarge:
            return name, False, None, None
        return name, True, len(rows), sum(cell is None for row in rows for cell in row)

    return table_from_rows(
        spark,
        [try_collect("languages"), try_collect("staff")],
        "table_name string, delivered boolean, n_rows bigint, n_null_cells bigint",
    )


@job
def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print and return the 20 staff with the lowest ids, with values as truncated strings."""
    staff = load_table(spark, data_dir, "staff")
    by_id = asc("staff_id")
    staff_preview = preview(top_k_with_ties(staff, by_id, PREVIEW_ROWS + 1), [by_id])
    print(staff_preview)
    return table_from_rows(
        spark,
        [
            (position, *cells)
            for position, cells in enumerate(staff_preview.cells, start=1)
        ],
        ", ".join(
            ["position int", *(f"{name} string" for name in staff_preview.columns)]
        ),
    )


@job
def schema_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stored schemas of ``persons``, ``staff`` and ``check_log`` without reading rows."""
    names = ("persons", "staff", "check_log")
    return summarize_tables(
        {name: load_as_stored(spark, data_dir, name) for name in names}, schema_rows
    )


@job
def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in every table, reading only the Parquet footers."""
    tables = {name: load_table(spark, data_dir, name) for name in SCHEMAS}
    return summarize_tables(tables, lambda df: df.agg(count("*").alias("n_rows")))
