"""Data profiling jobs for inspecting a table before using it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tablewright.functions.text import iso_date, layout
from tablewright.jobs.catalog import job
from tablewright.operators.profile import (
    profile_completeness,
    describe,
    find_duplicate_rows,
    find_spelling_variants,
)
from tablewright.operators.sketches import distinct_counts
from tablewright.sources.tables import load_table


@job
def persons_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min and max of each column in ``persons``.

    For string columns, the mean and standard deviation only include plain numeric strings, and min
    and max compare by code point.
    """
    return describe(load_table(spark, data_dir, "persons"))


@job
def column_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null, empty, blank and populated values in each column of ``persons``.

    A plain non-null count would treat empty and whitespace-only strings as populated.
    """
    return profile_completeness(load_table(spark, data_dir, "persons"))


@job
def dob_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per date-of-birth format to explain why reports skip some dates.

    ``n_readable`` counts valid ``yyyy-MM-dd`` dates, and ``example`` is the smallest invalid value.
    Rows are pre-aggregated by ``dob`` so each distinct string is only parsed once.
    """
    dob, n_rows = col("dob"), col("count")
    is_valid_date = iso_date(dob).isNotNull()
    return (
        load_table(spark, data_dir, "persons")
        .groupBy(dob)
        .count()
        .groupBy(layout(dob).alias("layout"))
        .agg(
            F.sum(n_rows).alias("n_rows"),
            F.sum(when(is_valid_date, n_rows).otherwise(0)).alias("n_readable"),
            F.min(when(~is_valid_date, dob)).alias("example"),
        )
    )


@job
def repeated_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate rows in ``persons``, which inflate counts and bias means."""
    return find_duplicate_rows(load_table(spark, data_dir, "persons"))


@job
def department_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List spelling variants that split a department across groups, with the canonical spelling."""
    return find_spelling_variants(load_table(spark, data_dir, "staff"), "department")


@job
def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each column in ``staff`` to help choose grouping keys.

    Estimates are accurate to within a few percent and take one scan, without shuffling the values.
    """
    return distinct_counts(load_table(spark, data_dir, "staff"))
