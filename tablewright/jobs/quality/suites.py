"""Validation suites for scheduled runs, and a salary report gated on data quality checks."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, lit, raise_error, when

from tablewright.functions.numeric import square_fits
from tablewright.jobs.basics.squares import make_checked_square
from tablewright.jobs.basics.tables import range_source
from tablewright.jobs.catalog import job
from tablewright.jobs.terms import PERSON_COLUMNS, has_valid_salary, salary_aggregates
from tablewright.operators.leaders import top_ranks
from tablewright.operators.ordering import desc
from tablewright.operators.python_functions import apply_python
from tablewright.plans.sizing import repartition_if_small
from tablewright.sources.json_records import parse_valid_records
from tablewright.sources.local import table_from_rows
from tablewright.sources.tables import load_as_stored, load_table
from tablewright.validation import (
    Check,
    FunctionCheck,
    Outcome,
    Report,
    ValidationFailed,
    expect_columns,
    expect_no_rows,
    expect_some_rows,
    validate,
    validate_in_turn,
)


def check_staff_structure(spark: SparkSession, data_dir: str) -> Report:
    """Check that ``staff`` is non-empty, has the columns reports require, and has no null ids."""
    checks = [
        expect_some_rows("has_rows"),
        expect_columns("has_columns", ["name", "age", "salary"], exact=False),
        expect_no_rows("no_null_id", col("staff_id").isNull()),
    ]
    return validate(load_as_stored(spark, data_dir, "staff"), checks)


def check_staff_content(spark: SparkSession, data_dir: str) -> Report:
    """Check that the salaries, departments and ages in ``staff`` are valid for reporting."""
    checks = [
        expect_no_rows("no_null_salary", col("salary").isNull()),
        expect_no_rows("no_negative_salary", col("salary") < 0),
        expect_no_rows("no_null_department", col("department").isNull()),
        expect_some_rows("some_over_28", col("age") > 28),
    ]
    return validate(load_as_stored(spark, data_dir, "staff"), checks)


def check_operations(spark: SparkSession, data_dir: str) -> Report:
    """Smoke-test seven kinds of Spark operation against the full tables."""
    load_raw = partial(load_as_stored, spark, data_dir)

    def has_rows_and_columns(persons: DataFrame) -> tuple[bool, int]:
        n_rows = persons.count()
        return n_rows > 0 and tuple(persons.columns) == PERSON_COLUMNS, n_rows

    def query_expensive_products() -> DataFrame:
        return spark.sql(
            "SELECT * FROM {products} WHERE price > 100", products=load_raw("products")
        )

    def parse_complete_people() -> DataFrame:
        lines = repartition_if_small(load_raw("people_lines"), "line_id")
        return parse_valid_records(lines, "name string, age string").dropna()

    def compute_squares() -> DataFrame:
        square = apply_python(make_checked_square(32), col("number"), "int")
        return (
            load_raw("numbers")
            .filter(col("number").isNotNull())
            .select(square.alias("square"))
        )

    def find_departments_with_rank_2() -> DataFrame:
        salaries = load_raw("staff").select("department", "salary")
        ranked = top_ranks(salaries, 2, [desc("salary")], ["department"])
        return ranked.filter(col("rank") == 2).select("department").distinct()

    return validate_in_turn(
        [
            (
                partial(range_source, spark, data_dir),
                expect_some_rows("Range Operations"),
            ),
            (
                partial(load_raw, "persons"),
                FunctionCheck("DataFrame Creation", has_rows_and_columns),
            ),
            (
                partial(load_raw, "staff"),
                expect_some_rows("DataFrame Operations", col("age") > 28),
            ),
            (query_expensive_products, expect_some_rows("SQL Queries")),
            (parse_complete_people, expect_some_rows("JSON Handling")),
            (
                compute_squares,
                expect_no_rows("UDF Functionality", col("square").isNull()),
            ),
            (find_departments_with_rank_2, expect_some_rows("Window Functions")),
        ]
    )


SUITES: dict[str, Callable[[SparkSession, str], Report]] = {
    "structure": check_staff_structure,
    "content": check_staff_content,
    "operations": check_operations,
}


def run_suite(
    spark: SparkSession, data_dir: str, suite_name: str, quiet: bool = False
) -> Report:
    """Run a suite from ``SUITES`` and print its report, or only the summary if ``quiet`` is set."""
    report = SUITES[suite_name](spark, data_dir)
    print(report.summary if quiet else report)
    return report


@job
def validation_suite(
    spark: SparkSession, data_dir: str, quiet: bool = False
) -> DataFrame:
    """Run the seven operation checks in order, continuing on failure, and return the outcomes.

    Each check exercises one kind of operation on a full table: ranges, loading, filters, SQL, JSON,
    Python UDFs and ranking. A check that raises is reported as failed, with its ``error``.
    """
    return _build_outcomes_df(
        spark, run_suite(spark, data_dir, "operations", quiet)
    ).drop("raised")


@job
def validation_command(
    spark: SparkSession, data_dir: str, quiet: bool = False
) -> DataFrame:
    """Summarize both staff suites, with the exit code ``tablewright validate`` would return."""
    reports = {
        name: run_suite(spark, data_dir, name, quiet)
        for name in ("structure", "content")
    }
    return table_from_rows(
        spark,
        [
            (
                name,
                report.total,
                report.passed,
                report.failed,
                report.all_passed,
                report.exit_code,
            )
            for name, report in reports.items()
        ],
        "suite string, total bigint, passed bigint, failed bigint, all_passed boolean, "
        "exit_code int",
    )


@job
def validation_error_report(
    spark: SparkSession, data_dir: str, checks: Sequence[Check] | None = None
) -> DataFrame:
    """Run count-based ``checks`` on ``numbers`` and report every outcome, including errors.

    One default check references a missing column, and another raises if a square would overflow.
    A check whose observed value is not a count is reported as an error.
    """
    numbers = load_as_stored(spark, data_dir, "numbers")
    raw_report = validate(numbers, _build_number_checks() if checks is None else checks)
    report = Report(tuple(map(_to_count_outcome, raw_report.outcomes)))
    print(report.summary)
    return _build_outcomes_df(spark, report)


def _build_number_checks() -> list[Check]:
    number = col("number")
    overflow = raise_error(
        format_string("the square of %d does not fit 64 bits", number)
    )
    strict_square = when(~square_fits(number, 64), overflow).otherwise(number * number)
    return [
        expect_some_rows("has_rows"),
        expect_no_rows("no_nulls", number.isNull()),
        expect_no_rows("missing_column", col("amount") < 0),
        expect_no_rows("strict_squares", strict_square < 0),
        expect_some_rows("has_zero", number == 0),
    ]


def _to_count_outcome(outcome: Outcome) -> Outcome:
    observed = outcome.observed
    if observed is None or type(observed) is int and observed.bit_length() < 64:
        return outcome
    return Outcome(
        outcome.name, passed=False, error=f"observed {observed!r}, which is no count"
    )


def _build_outcomes_df(spark: SparkSession, report: Report) -> DataFrame:
    return table_from_rows(
        spark,
        [
            (
                position,
                outcome.name,
                outcome.passed,
                outcome.observed,
                bool(outcome.error),
                outcome.error,
            )
            for position, outcome in enumerate(report.outcomes, start=1)
        ],
        "position int, name string, passed boolean, observed bigint, raised boolean, error string",
    )


def build_validated_salary_report(persons: DataFrame, gate: bool = True) -> DataFrame:
    """Compute the average salary and headcount per gender.

    If ``gate`` is set, validate the input first and raise ``ValidationFailed`` if it is empty or
    contains a null or negative salary.
    """
    if gate:
        checks = [
            expect_some_rows("has_rows"),
            expect_no_rows("no_null_salary", col("salary").isNull()),
            expect_no_rows("no_negative_salary", col("salary") < 0),
        ]
        validate(persons, checks).require()
    return persons.groupBy("gender").agg(*salary_aggregates())


@job
def gated_salary_report(
    spark: SparkSession, data_dir: str, gate: bool = True
) -> DataFrame:
    """Report salaries by gender for two batches: all persons and those with a valid salary.

    A batch that fails validation produces a single ``blocked`` row instead. If ``gate`` is false,
    validation is skipped and both batches are reported as ``unchecked``.
    """
    persons = load_table(spark, data_dir, "persons")
    schema = (
        "batch string, gender string, status string, failed_checks int, avg_salary double, "
        "count bigint"
    )

    def build_batch_report(batch_name: str, batch: DataFrame) -> DataFrame:
        try:
            report = build_validated_salary_report(batch, gate)
        except ValidationFailed as exc:
            row = (batch_name, None, "blocked", exc.report.failed, None, None)
            return table_from_rows(spark, [row], schema)
        return report.select(
            lit(batch_name).alias("batch"),
            "gender",
            lit("passed" if gate else "unchecked").alias("status"),
            lit(0 if gate else None).cast("int").alias("failed_checks"),
            "avg_salary",
            "count",
        )

    return build_batch_report("raw", persons).unionByName(
        build_batch_report("paid", persons.filter(has_valid_salary()))
    )
