"""Load and parse the raw feed tables, ``people_lines`` and ``employee_lines``.

A redelivered line is an exact duplicate, including its ``line_id``. Jobs can therefore parse first
and then deduplicate on ``line_id`` and the few columns they need, which keeps the raw text out of
the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tablewright.operators.leaders import get_latest_per_key
from tablewright.plans.sizing import repartition_if_small
from tablewright.plans.workspace import new_scratch_path
from tablewright.sources.json_lines import write_lines
from tablewright.sources.json_records import parse_valid_records
from tablewright.sources.tables import load_table

PERSON_FIELDS = "name string, age bigint"
PAYROLL_FIELDS = "name string, salary bigint"


def load_lines(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Load a raw feed table, repartitioning small inputs so that parsing uses all cores."""
    return repartition_if_small(load_table(spark, data_dir, table_name), "line_id")


def export_as_files(spark: SparkSession, data_dir: str, table_name: str) -> str:
    """Write a table's lines verbatim as JSON Lines files and return the new output directory."""
    output_dir = new_scratch_path(spark, table_name)
    write_lines(load_lines(spark, data_dir, table_name), output_dir)
    return output_dir


def parse_salary_lines(lines: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Parse payroll lines with a valid salary into ``keep_cols``, ``name`` and ``salary``."""
    return parse_valid_records(lines, PAYROLL_FIELDS, keep=keep_cols).filter(
        col("salary").isNotNull()
    )


def parse_salary_changes(lines: DataFrame) -> DataFrame:
    """Parse payroll lines into salary changes with a non-null staff id, salary and export time."""
    valid_lines = lines.filter(
        col("staff_id").isNotNull() & col("exported_at").isNotNull()
    )
    return parse_salary_lines(
        valid_lines, ["staff_id", "exported_at", "line_id"]
    ).select("staff_id", "name", "salary", "exported_at", "line_id")


def newest_changes(changes: DataFrame) -> DataFrame:
    """Return each person's latest change by export time, breaking ties by highest ``line_id``.

    A later line with the same timestamp is treated as a correction.
    """
    return get_latest_per_key(changes, ["staff_id"], ["exported_at", "line_id"])
