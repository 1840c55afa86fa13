"""Streaming reports that update incrementally as rows arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_sub,
    explode,
    lit,
    to_date,
)

from tablewright.jobs.catalog import job
from tablewright.jobs.terms import is_failure, is_high_earner, salary_aggregates
from tablewright.operators.leaders import first_rows
from tablewright.operators.ordering import asc, desc
from tablewright.operators.profile import describe_numbers
from tablewright.streaming.live import (
    LiveTable,
    create_report_table,
    create_selection_table,
)
from tablewright.streaming.replay import replay_into_live_table
from tablewright.validation import (
    expect_between,
    expect_contains,
    expect_no_rows,
    expect_some_rows,
    outcome_rows,
)


def live_salary_report(persons: DataFrame, folder: str) -> LiveTable:
    """Create a live table of mean salary, head count and high earner count per gender."""
    n_high_earners = count_if(is_high_earner()).alias("n_high_earners")
    return create_report_table(
        persons.groupBy("gender").agg(*salary_aggregates(), n_high_earners), folder
    )


@job
def stream_salary_report(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain the salary report per gender from the ``persons`` stream."""
    columns = ["gender", "salary"]
    return replay_into_live_table(
        spark, data_dir, "persons", live_salary_report, work_dir, columns
    )


def live_staff_profile(staff: DataFrame, folder: str) -> LiveTable:
    """Create a live table of count, mean, standard deviation, min and max of age and salary."""
    return create_report_table(describe_numbers(staff, ["age", "salary"]), folder)


@job
def stream_staff_describe(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain summary statistics for age and salary from the ``staff`` stream."""
    columns = ["age", "salary"]
    return replay_into_live_table(
        spark, data_dir, "staff", live_staff_profile, work_dir, columns
    )


def live_department_leaders(
    staff: DataFrame, folder: str, places: int = 3
) -> LiveTable:
    """Create a live table of the top ``places`` earners per department, with ties broken by id."""
    columns = ["department", "position", "staff_id", "name", "salary"]

    def select_top_earners(df: DataFrame) -> DataFrame:
        order = [desc("salary"), asc("staff_id")]
        return first_rows(df, places, order, ["department"], "position").select(
            *columns
        )

    salaries = staff.select("department", "staff_id", "name", "salary").dropna(
        subset="salary"
    )
    return create_selection_table(salaries, folder, select_top_earners, ["department"])


@job
def stream_department_leaders(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain the top three earners per department from the ``staff`` stream."""
    columns = ["staff_id", "name", "department", "salary"]
    return replay_into_live_table(
        spark, data_dir, "staff", live_department_leaders, work_dir, columns
    )


def live_product_checks(products: DataFrame, folder: str) -> LiveTable:
    """Create a live table of five price check outcomes, with the report totals on every row."""
    price = col("price")
    checks = [
        expect_some_rows("has_rows"),
        expect_no_rows("no_null_price", price.isNull()),
        expect_no_rows("no_negative_price", price < 0),
        expect_contains("contains_prices", "price", [100, 150, 200]),
        expect_between("mean_price", avg(price), 100, 200),
    ]
    return create_report_table(outcome_rows(products, checks), folder)


@job
def stream_validation_report(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain price check outcomes from the ``products`` stream, whether they pass or fail."""
    report = replay_into_live_table(
        spark, data_dir, "products", live_product_checks, work_dir
    )
    return report.select("position", "name", "passed", "observed")


def live_failure_trend(check_log: DataFrame, folder: str, days: int = 7) -> LiveTable:
    """Create a live table of each check's failure rate over sliding windows of ``days`` days.

    The stream counts each row once in a daily bucket; the buckets are then rolled up into windows.
    """

    def aggregate_sliding_windows(daily_counts: DataFrame) -> DataFrame:
        return (
            daily_counts.withColumn("days_back", explode(lit(list(range(days)))))
            .groupBy(date_sub("day", "days_back").alias("first_day"), "name")
            .agg(F.sum("n_rows").alias("n_rows"), F.sum("n_failed").alias("n_failed"))
            .withColumn("failure_rate", col("n_failed") / col("n_rows"))
        )

    daily_counts = check_log.groupBy(to_date("checked_at").alias("day"), "name").agg(
        count("*").alias("n_rows"), count_if(is_failure()).alias("n_failed")
    )
    return create_report_table(daily_counts, folder, finish=aggregate_sliding_windows)


@job
def stream_check_failure_trend(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain each check's rolling seven-day failure rate; outcomes may arrive out of order.

    Windows slide by one day and start on ``first_day``. Every logged row counts, including retries.
    """
    columns = ["name", "passed", "checked_at"]
    return replay_into_live_table(
        spark, data_dir, "check_log", live_failure_trend, work_dir, columns
    )
