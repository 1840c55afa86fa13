"""Business definitions and column expressions shared across jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, year

from tablewright.functions.text import iso_date
from tablewright.operators.ordering import asc, desc
from tablewright.operators.ranking import sorted_with_position
from tablewright.plans.workspace import materialize

HIGH_SALARY = 3500
PERSON_COLUMNS = ("firstname", "middlename", "lastname", "dob", "gender", "salary")


def is_high_earner() -> Column:
    """Return whether the monthly salary exceeds ``HIGH_SALARY``."""
    return col("salary") > HIGH_SALARY


def has_valid_salary() -> Column:
    """Return whether the salary is positive, rather than null or a placeholder such as 0 or -1."""
    return col("salary") > 0


def is_failure() -> Column:
    """Return whether a logged check attempt failed or has a null outcome."""
    return ~col("passed").eqNullSafe(True)


def birth_year() -> Column:
    """Return the year of ``dob``, or null if it is not a valid ``yyyy-MM-dd`` date."""
    return year(iso_date(col("dob")))


def salary_aggregates() -> list[Column]:
    """Return the salary report aggregates: ``avg_salary`` and the ``count`` of all rows."""
    return [avg("salary").alias("avg_salary"), count("*").alias("count")]


def rank_by_avg_salary(report: DataFrame, key: str) -> DataFrame:
    """Sort a report by descending ``avg_salary``, break ties by ``key``, and add ``position``."""
    ranked = sorted_with_position(materialize(report), [desc("avg_salary"), asc(key)])
    return ranked.select(*report.columns, col("position").cast("int"))
