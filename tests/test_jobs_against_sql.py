"""Check that each job with a SQL definition matches its columns, types and rows."""

import pytest

from tablewright.jobs import JOBS, sql_definition
from tests.helpers import assert_matches_sql, get_physical_plan

SIZE_AWARE_JOBS = [
    "above_department_average",
    "check_failure_ranking",
    "company_salary_rank",
    "department_job_ranking",
    "department_median_salary",
    "department_row_number",
    "department_salary_rank",
    "department_top_earners",
    "expect_row_at",
    "failing_checks",
    "feed_salary_report",
    "json_ingest_quarantine",
    "json_schema_drift",
    "json_schema_inference",
    "learned_file_limits",
    "month_end_payroll_report",
    "products_sorted_by_price",
    "salary_feed_merge",
    "salary_history_job",
    "salary_report_job",
    "staff_cleaning_job",
    "staff_sorted_by_age",
    "validation_suite",
]


def assert_job_matches_its_sql(spark, job_name, data_dir):
    result_df = JOBS[job_name](spark, data_dir)
    plan = get_physical_plan(result_df)
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
    assert_matches_sql(result_df, data_dir, sql_definition(JOBS[job_name]))


@pytest.mark.parametrize(
    "name", [name for name, job in JOBS.items() if sql_definition(job)]
)
def test_job_matches_sql_definition(spark, any_dir, name):
    assert_job_matches_its_sql(spark, name, any_dir)
