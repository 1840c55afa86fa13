"""Filter, project and sort whole tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, struct

from tablewright.jobs.catalog import job
from tablewright.jobs.terms import is_high_earner
from tablewright.operators.ordering import asc, desc
from tablewright.operators.ranking import (
    first_row,
    top_k_with_ties,
    sorted_with_position,
)
from tablewright.operators.results import preview
from tablewright.sources.tables import load_table, stored_row_hash


@job
def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the first name, last name and salary of every person.

    Only these columns are read. The projected rows are not deduplicated.
    """
    return load_table(spark, data_dir, "persons").select(
        "firstname", "lastname", "salary"
    )


@job
def high_earners(
    spark: SparkSession, data_dir: str, condition: Column | str | None = None
) -> DataFrame:
    """Filter persons by ``condition``, which defaults to a salary over 3500.

    ``condition`` is a Column or a SQL expression. The default excludes salaries that are null or
    exactly 3500.
    """
    persons = load_table(spark, data_dir, "persons")
    return persons.filter(is_high_earner() if condition is None else condition)


@job
def staff_jobs_over_25(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the name, age and job of staff older than 25, previewing the input and output."""
    staff = load_table(spark, data_dir, "staff").select("name", "age", "job")
    return _filter_with_previews(staff, "age > 25")


@job
def languages_after_2000(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the languages released after 2000, previewing the input and output."""
    return _filter_with_previews(
        load_table(spark, data_dir, "languages"), "release_year > 2000"
    )


@job
def staff_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise staff: count over 28, total count, mean salary, and first and last by age.

    First and last are the min and max of (age, id), so this needs a single scan and no sort.
    """
    sort_key = struct("age", "staff_id", "name")
    first, last = F.min(sort_key), F.max(sort_key)
    return load_table(spark, data_dir, "staff").agg(
        count_if(col("age") > 28).alias("n_over_28"),
        count("*").alias("n_names"),
        avg("salary").alias("avg_salary"),
        first["staff_id"].alias("first_staff_id"),
        first["name"].alias("first_staff_name"),
        last["staff_id"].alias("last_staff_id"),
        last["name"].alias("last_staff_name"),
    )


@job
def first_person_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-paid person, breaking ties by the remaining columns in order.

    A DataFrame has no inherent row order, so a deterministic result requires sorting by every column.
    """
    persons = load_table(spark, data_dir, "persons")
    tiebreakers = [asc(name) for name in persons.columns if name != "salary"]
    return first_row(
        top_k_with_ties(persons, desc("salary"), 1), [desc("salary"), *tiebreakers]
    )


@job
def staff_sorted_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort all staff by age (nulls first), then by id, and add row numbers.

    Rows are returned in ``position`` order. Age has low cardinality, so the id is also part of the
    partitioning key.
    """
    staff = load_table(spark, data_dir, "staff").select(
        "staff_id", "name", "age", "salary"
    )
    return sorted_with_position(staff, [asc("age"), asc("staff_id")])


@job
def products_sorted_by_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort all products by price descending, then by name, and add row numbers.

    The table has no primary key. A hash of each row's storage location breaks remaining ties, so
    even heavily duplicated rows are spread across tasks.
    """
    products = load_table(spark, data_dir, "products").withColumn(
        "copy", stored_row_hash()
    )
    return sorted_with_position(
        products, [desc("price"), asc("product"), asc("copy")]
    ).drop("copy")


def _filter_with_previews(df: DataFrame, condition: str) -> DataFrame:
    filtered_df = df.filter(condition)
    print(f"all rows:\n{preview(df)}\nrows with {condition}:\n{preview(filtered_df)}")
    return filtered_df
