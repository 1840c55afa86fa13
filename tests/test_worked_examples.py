"""Test jobs on small tutorial datasets that are easy to verify by hand. All people are fictional."""

import pytest
from pyspark.sql.functions import every

from tablewright.jobs import JOBS
from tests.helpers import assert_rows_equal, write_tables

TABLES = {
    "persons": [
        ("James", "", "Smith", "1991-04-01", "M", 3000),
        ("Michael", "Rose", "", "2000-05-19", "M", 4000),
        ("Robert", "", "Williams", "1978-09-05", "M", 4000),
        ("Maria", "Anne", "Jones", "1967-12-01", "F", 4000),
        ("Jen", "Mary", "Brown", "1980-02-17", "F", 5000),
    ],
    "staff": [
        (1, "Alice", 25, "Engineer", "Sales", 50000),
        (2, "Bob", 30, "Data Scientist", "Sales", 60000),
        (3, "Charlie", 35, "Manager", "IT", 70000),
        (4, "Diana", 28, None, "IT", 55000),
    ],
    "products": [("Product A", 100), ("Product B", 200), ("Product C", 150)],
    "numbers": [(number,) for number in range(1, 6)],
    "languages": [("Spark", 2014), ("Python", 1991), ("Scala", 2003), ("Java", 1995)],
}

EXPECTED_ROWS = {
    "range_source": [(0,), (1,), (2,), (3,), (4,)],
    "salary_report_job": [("F", 4500.0, 2, 1), ("M", 11000 / 3, 3, 2)],
    "staff_overview": [(2, 4, 58750.0, 1, "Alice", 3, "Charlie")],
    "staff_jobs_over_25": [
        ("Bob", 30, "Data Scientist"),
        ("Charlie", 35, "Manager"),
        ("Diana", 28, None),
    ],
    "product_price_summary": [(2, 150.0)],
    "udf_squares": [(1, 1), (2, 4), (3, 9), (4, 16), (5, 25)],
    "mapped_squares": [(1,), (4,), (9,), (16,), (25,)],
    "languages_after_2000": [("Spark", 2014), ("Scala", 2003)],
    "department_salary_rank": [
        (1, "Alice", "Sales", 50000, 2),
        (2, "Bob", "Sales", 60000, 1),
        (3, "Charlie", "IT", 70000, 1),
        (4, "Diana", "IT", 55000, 2),
    ],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("examples"), **TABLES)


@pytest.mark.parametrize("name", EXPECTED_ROWS)
def test_job_returns_expected_rows(spark, data_dir, name):
    assert_rows_equal(JOBS[name](spark, data_dir), EXPECTED_ROWS[name])


@pytest.mark.parametrize("name", ["expect_row_count", "validation_command"])
def test_clean_tables_pass_validation(spark, data_dir, name):
    result_df = JOBS[name](spark, data_dir)
    passed_col = "all_passed" if "all_passed" in result_df.columns else "passed"
    assert result_df.agg(every(passed_col)).first()[0]


def test_json_profile_handles_missing_field(spark, data_dir, tmp_path):
    json_path = tmp_path / "people.json"
    json_path.write_text(
        '{"name":"Michael"}\n{"name":"Andy", "age":30}\n{"name":"Justin", "age":19}\n'
    )
    assert_rows_equal(
        JOBS["people_json_profile"](spark, data_dir, str(json_path)),
        [
            ("count", 2.0, "3"),
            ("mean", 24.5, None),
            ("stddev", 60.5**0.5, None),
            ("min", 19.0, "Andy"),
            ("max", 30.0, "Michael"),
        ],
    )
