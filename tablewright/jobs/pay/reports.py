"""Exact salary statistics per group.

String keys are matched exactly, null keys form their own group, and outliers are not filtered out.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if, floor

from tablewright.functions.numeric import exact_mean, floor_of_mean
from tablewright.jobs.basics.selections import high_earners, select_columns
from tablewright.jobs.catalog import job
from tablewright.jobs.terms import birth_year, is_high_earner
from tablewright.operators.joins import with_group_values
from tablewright.operators.profile import describe_numbers
from tablewright.operators.quantiles import exact_median
from tablewright.operators.ranking import with_position
from tablewright.operators.results import preview
from tablewright.operators.views import query
from tablewright.plans.workspace import new_scratch_path
from tablewright.sources.tables import load_table

# Use an exact decimal sum so that the means, and hence the positions, do not depend on row order.
_SALARY_BY_GENDER = """
    SELECT gender,
           TRY_DIVIDE(DOUBLE(SUM(CAST(salary AS DECIMAL(19, 0)))), COUNT(salary)) AS avg_salary,
           COUNT(*) AS count
    FROM employees
    GROUP BY gender
    ORDER BY avg_salary DESC NULLS LAST, gender ASC NULLS FIRST
"""


@job
def salary_report_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Preview ``persons``, then report mean salary and head count per gender, highest mean first.

    Also writes the side outputs ``high_earners``, ``names_and_salaries`` and ``gender_means`` to
    ``output_dir``, which defaults to a new directory under the shared scratch directory.
    """
    persons = load_table(spark, data_dir, "persons")
    print(f"{persons.schema.treeString()}{preview(persons)}")
    report = with_position(query(spark, _SALARY_BY_GENDER, {"employees": persons}))
    mean = exact_mean(col("salary")).alias("avg_salary")

    output_dir = output_dir or new_scratch_path(spark, "salary-report")
    side_outputs = {
        "high_earners": high_earners(spark, data_dir),
        "names_and_salaries": select_columns(spark, data_dir),
        "gender_means": persons.groupBy("gender").agg(mean),
    }
    for name, df in side_outputs.items():
        df.write.parquet(f"{output_dir}/{name}")
    print(f"side outputs are in {output_dir}")
    return report.withColumn("position", col("position").cast("int"))


@job
def birth_decade_salary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report salary statistics per gender and birth decade; unparseable dates get a null decade.

    Only valid calendar dates in the exact format ``yyyy-MM-dd`` are parsed.
    """
    decade = (floor(birth_year() / 10) * 10).cast("int")
    return (
        load_table(spark, data_dir, "persons")
        .groupBy("gender", decade.alias("decade"))
        .agg(
            count("*").alias("count"),
            count_if(is_high_earner()).alias("n_high_earners"),
            avg("salary").alias("avg_salary"),
        )
    )


@job
def department_avg_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean salary per department."""
    staff = load_table(spark, data_dir, "staff")
    return staff.groupBy("department").agg(avg("salary").alias("avg_salary"))


@job
def department_median_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median salary per department, which is robust to data entry errors.

    Departments without salaries are kept, with a null median.
    """
    medians = exact_median(
        load_table(spark, data_dir, "staff"), "salary", ["department"]
    )
    return medians.withColumnsRenamed(
        {"count": "n_salaries", "median": "median_salary"}
    )


@job
def department_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation, min and max of age and salary per department."""
    return describe_numbers(
        load_table(spark, data_dir, "staff"), ["age", "salary"], ["department"]
    )


@job
def above_department_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the staff who earn more than their department's mean salary.

    The comparison uses integers, so rounding errors cannot make equal salaries exceed their mean.
    """
    salary = col("salary")
    staff = (
        load_table(spark, data_dir, "staff")
        .filter(salary.isNotNull())
        .select("staff_id", "name", "department", "salary")
    )
    means = staff.groupBy("department").agg(
        exact_mean(salary).alias("department_avg"), floor_of_mean(salary).alias("floor")
    )
    with_means = with_group_values(staff, means, ["department"])
    return with_means.filter(salary > col("floor")).drop("floor")
