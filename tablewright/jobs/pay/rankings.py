"""Rank staff by salary in descending order, with nulls last."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from tablewright.functions.numeric import exact_mean
from tablewright.jobs.catalog import job
from tablewright.operators.leaders import top_ranks
from tablewright.operators.ordering import asc, desc
from tablewright.operators.ranking import (
    rank_categories,
    with_rank,
    with_rank_by_lookup,
    with_row_number,
)
from tablewright.sources.tables import load_table


@job
def department_salary_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all staff by salary within their department; ties share a rank and leave a gap.

    Large departments are split across as many tasks as needed to handle skew.
    """
    staff = load_table(spark, data_dir, "staff").select(
        "staff_id", "name", "department", "salary"
    )
    return _as_int(with_rank(staff, [desc("salary")], ["department"]), "rank")


@job
def department_row_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign 1-based row numbers by salary within each department, with ties broken by id."""
    staff = load_table(spark, data_dir, "staff").select(
        "staff_id", "department", "salary"
    )
    numbered = with_row_number(
        staff, [desc("salary"), asc("staff_id")], ["department"], "row_no"
    )
    return _as_int(numbered, "row_no")


@job
def department_top_earners(
    spark: SparkSession, data_dir: str, ranks: int = 3
) -> DataFrame:
    """List the staff whose salary rank within their department is at most ``ranks``.

    Ties are included, so a department may return far more than ``ranks`` rows. Staff with a null
    salary are excluded.
    """
    staff = (
        load_table(spark, data_dir, "staff")
        .filter(col("salary").isNotNull())
        .select("staff_id", "name", "department", "salary")
    )
    return _as_int(top_ranks(staff, ranks, [desc("salary")], ["department"]), "rank")


@job
def company_salary_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all staff by salary across the whole company.

    Ties share a rank and leave a gap. Salary has low cardinality, so each distinct value is ranked
    only once.
    """
    staff = load_table(spark, data_dir, "staff").select("staff_id", "salary")
    return with_rank_by_lookup(staff, [desc("salary")])


@job
def department_job_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate salaries by department and job, and rank each department's jobs by mean salary.

    The means use exact sums, so equal means share a rank regardless of row order.
    """
    aggs = [exact_mean(col("salary")).alias("avg_salary"), count("*").alias("count")]
    staff = load_table(spark, data_dir, "staff")
    return _as_int(
        rank_categories(staff, "department", "job", aggs, [desc("avg_salary")]), "rank"
    )


def _as_int(df: DataFrame, column: str) -> DataFrame:
    return df.withColumn(column, col(column).cast("int"))
