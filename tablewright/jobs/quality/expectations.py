"""Table-level and group-level expectations. Failed checks are reported as result rows."""

from importlib.resources import files
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_distinct, first, when

from tablewright.functions.aggregates import has_ranks_1_and_2
from tablewright.jobs.catalog import job
from tablewright.jobs.terms import PERSON_COLUMNS, is_high_earner
from tablewright.models.salary import WORKING_AGES
from tablewright.operators.ordering import asc
from tablewright.sources.local import table_from_rows
from tablewright.sources.tables import load_as_stored, load_table
from tablewright.validation import (
    checks,
    outcome_rows,
    parse_suite,
    rule_violations,
    scorecard,
    validate,
)

_DELIVERY_SUITE = files(__package__) / "feed_delivery_checks.toml"


@job
def expect_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the total row count and four filtered row counts of ``staff`` in a single scan."""
    suite = [
        checks.expect_row_count("one_row_per_id", count_distinct("staff_id")),
        checks.expect_row_count("two_over_28", 2, where=col("age") > 28),
        checks.expect_no_rows("no_negative_salary", col("salary") < 0),
        checks.expect_no_rows("no_null_name", col("name").isNull()),
        checks.expect_no_rows("no_age_over_1000", col("age") > 1000),
    ]
    outcomes = outcome_rows(load_table(spark, data_dir, "staff"), suite)
    return outcomes.select("name", "passed", "observed", "expected")


@job
def expect_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the column names in the stored schema of ``persons`` without reading any rows.

    This catches schema drift before it breaks a job. Names are case-sensitive, and column order
    matters in exact checks.
    """
    suite = [
        checks.expect_columns("exact_order", PERSON_COLUMNS),
        checks.expect_columns("exact_reversed", PERSON_COLUMNS[::-1]),
        checks.expect_columns("exact_subset", ["firstname", "lastname"]),
        checks.expect_columns("includes_pay", ["salary", "gender"], exact=False),
        checks.expect_columns("includes_age", ["firstname", "age"], exact=False),
        checks.expect_columns("includes_capital", ["Salary"], exact=False),
    ]
    report = validate(load_as_stored(spark, data_dir, "persons"), suite)
    return table_from_rows(
        spark,
        [
            (outcome.name, outcome.passed, outcome.observed)
            for outcome in report.outcomes
        ],
        "name string, passed boolean, observed string",
    )


@job
def expect_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check mean, min and max aggregates of ``staff`` against expected values in a single scan.

    An aggregate over no values is null, which fails its check.
    """
    salary_without_id = when(col("staff_id").isNull(), col("salary"))
    suite = [
        checks.expect_aggregate("mean_salary", avg("salary"), 58750),
        checks.expect_aggregate("mean_age", avg("age"), 40, tolerance=5),
        checks.expect_aggregate("lowest_salary", F.min("salary"), 0, tolerance=1),
        checks.expect_aggregate("highest_age", F.max("age"), 70, tolerance=10),
        checks.expect_aggregate("mean_of_none", avg(salary_without_id), 0, tolerance=1),
    ]
    outcomes = outcome_rows(load_table(spark, data_dir, "staff"), suite)
    return outcomes.select("name", "passed", "observed")


@job
def expect_contains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that ``gender`` and ``salary`` contain the expected values and report any missing."""
    is_female = col("gender") == "F"
    suite = [
        checks.expect_contains(
            "high_earner_genders", "gender", ["F", "M"], is_high_earner()
        ),
        checks.expect_contains("all_codes", "gender", ["F", "M", "X", "Q"]),
        checks.expect_contains(
            "round_salaries", "salary", [3000, 4000, 5000], is_female
        ),
        checks.expect_contains(
            "far_negative", "gender", ["F", "M"], col("salary") < -1000
        ),
    ]
    outcomes = outcome_rows(load_table(spark, data_dir, "persons"), suite)
    return outcomes.select("name", "passed", col("detail").alias("missing"))


@job
def expect_row_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the age at selected row positions of ``staff`` ordered by age.

    Only the rows near each requested position are sorted. An out-of-range position fails its check.
    """
    staff = load_table(spark, data_dir, "staff").select("staff_id", "age")
    n_rows = staff.count()
    sort_keys = [asc("age"), asc("staff_id")]
    suite = [
        checks.expect_row_at("first", 0, sort_keys, "age", None),
        checks.expect_row_at("fifth", 4, sort_keys, "age", 25),
        checks.expect_row_at("middle", n_rows // 2, sort_keys, "age", 38),
        checks.expect_row_at("last", -1, sort_keys, "age", 35),
        checks.expect_row_at("beyond", n_rows, sort_keys, "age", None),
    ]
    report = validate(staff, suite)
    report.require_no_errors()
    return table_from_rows(
        spark,
        [
            (
                outcome.name,
                outcome.passed,
                outcome.detail and outcome.detail.staff_id,
                outcome.observed,
            )
            for outcome in report.outcomes
        ],
        "name string, passed boolean, staff_id bigint, observed bigint",
    )


@job
def department_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run four checks per department and total the results in a single aggregation.

    Unlike a table-level check, this shows which departments cause a failure.
    """
    salary = col("salary")
    suite = [
        checks.expect_no_rows("salaries_filled", salary.isNull()),
        checks.expect_no_rows("none_negative", salary < 0),
        checks.expect_aggregate("mean_age_near_40", avg("age"), 40, tolerance=5),
        checks.expect_true(
            "has_ranks_1_and_2", has_ranks_1_and_2(salary, col("staff_id"))
        ),
    ]
    return scorecard(load_table(spark, data_dir, "staff"), suite, ["department"])


@job
def feed_delivery_checks(
    spark: SparkSession, data_dir: str, suite_file: Path | None = None
) -> DataFrame:
    """Check that each feed's records in ``people_lines`` are timestamped and arrive on time.

    ``suite_file`` overrides the default aggregate checks in ``feed_delivery_checks.toml``.
    """
    suite = parse_suite((suite_file or _DELIVERY_SUITE).read_text(encoding="utf-8"))
    lines = load_table(spark, data_dir, "people_lines")
    text_columns = ("file_name", "line")
    # Aggregate the large text columns so Spark only reads and shuffles them if a check uses them.
    deliveries = lines.groupBy(*lines.drop(*text_columns).columns).agg(
        *(first(name).alias(name) for name in text_columns)
    )
    return outcome_rows(deliveries, suite, ["feed"]).select(
        "feed", "name", "passed", "observed"
    )


@job
def staff_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each rule violation in ``staff`` with the offending value, for manual correction.

    A null value counts as a violation, and a row can violate several rules.
    """
    rules = {
        "name_present": ("name", col("name") != ""),
        "department_present": ("department", col("department") != ""),
        "age_in_range": ("age", col("age").between(*WORKING_AGES)),
        "salary_not_negative": ("salary", col("salary") >= 0),
    }
    return rule_violations(
        load_table(spark, data_dir, "staff"), rules, keep=["staff_id"]
    )
