"""Tests for the data quality and cleaning jobs, using hand-computed expected results."""

from datetime import datetime, timedelta

from tablewright.jobs.feeds import history, payroll
from tablewright.jobs.quality import check_log, cleaning, expectations, keys, profiles
from tests.helpers import assert_rows_equal, write_tables

NOON = datetime(2025, 1, 10, 12)
HOUR = timedelta(hours=1)


def payroll_line(line_id, staff_id, salary=1, feed="a", exported_at=NOON):
    return line_id, staff_id, feed, "file", exported_at, NOON, f'{{"salary":{salary}}}'


def staff_row(staff_id, name="Ada", department="IT", salary=100):
    return staff_id, name, 30, "Clerk", department, salary


def test_duplicates_require_a_name_and_matching_attributes(spark, tmp_path):
    staff = [
        staff_row(7),
        staff_row(3),
        staff_row(5),
        staff_row(4, salary=101),
        staff_row(8, ""),
        staff_row(9, ""),
    ]
    assert_rows_equal(
        keys.staff_double_entries(spark, write_tables(tmp_path, staff=staff)),
        [("Ada", 30, "Clerk", "IT", 100, 3, 3, 7)],
    )


def test_payroll_ids_are_counted_once_per_line(spark, tmp_path):
    lines = [
        payroll_line(1, 1),
        payroll_line(1, 1),
        payroll_line(2, 1),
        payroll_line(3, 9),
    ]
    lines.append(payroll_line(4, None, feed=None))
    data_dir = write_tables(tmp_path, staff=[staff_row(1)], employee_lines=lines)
    assert_rows_equal(
        keys.payroll_id_checks(spark, data_dir), [("a", 2, 1, 0), (None, 0, 0, 1)]
    )


def test_spelling_variants_map_to_most_frequent_with_lexicographic_tiebreak(
    spark, tmp_path
):
    departments = ["Sales", "Sales", "sales ", "hr", "HR", "Legal", None]
    staff = [
        staff_row(staff_id, department=name)
        for staff_id, name in enumerate(departments)
    ]
    assert_rows_equal(
        profiles.department_spellings(spark, write_tables(tmp_path, staff=staff)),
        [("sales ", 1, "Sales"), ("hr", 1, "HR")],
    )


def test_check_is_flaky_when_it_fails_and_passes_in_the_same_run(spark, tmp_path):
    attempts = [
        (1, "a", False),
        (1, "a", True),
        (2, "a", None),
        (3, "a", True),
        (3, "b", True),
    ]
    log_rows = [
        (run_id, "app", name, passed, None, NOON) for run_id, name, passed in attempts
    ]
    assert_rows_equal(
        check_log.flaky_checks(spark, write_tables(tmp_path, check_log=log_rows)),
        [("a", 3, 2, 1, 0.5), ("b", 1, 0, 0, None)],
    )


def test_delivery_checks_run_per_feed_on_any_column(spark, tmp_path):
    export_times = [NOON, NOON + HOUR, None, NOON - 25 * HOUR]
    lines = [
        (line_id, "a", "file", ts, NOON, "{}")
        for line_id, ts in enumerate(export_times)
    ]
    lines += [lines[0], (9, "b", "x", NOON, NOON, "")]
    data_dir = write_tables(tmp_path, people_lines=lines)
    assert_rows_equal(
        expectations.feed_delivery_checks(spark, data_dir),
        [
            ("a", "exported_before_received", False, 1.0),
            ("a", "few_undated_lines", False, 0.25),
            ("a", "few_late_lines", False, 0.25),
            ("b", "exported_before_received", True, 0.0),
            ("b", "few_undated_lines", True, 0.0),
            ("b", "few_late_lines", True, 0.0),
        ],
    )

    suite_path = tmp_path / "suite.toml"
    suite_path.write_text(
        """filled = {expect="no_rows", where="line = '{}' AND file_name = 'file'"}"""
    )
    assert_rows_equal(
        expectations.feed_delivery_checks(spark, data_dir, suite_path),
        [("a", "filled", False, 4), ("b", "filled", True, 0)],
    )


def test_dates_of_birth_are_grouped_by_format(spark, tmp_path):
    dates = ["1990-01-31", "1990-01-31", "1990-02-30", "3 May 1990", None]
    persons = [("A", "", "B", date, "F", 1) for date in dates]
    assert_rows_equal(
        profiles.dob_layouts(spark, write_tables(tmp_path, persons=persons)),
        [
            ("9999-99-99", 3, 2, "1990-02-30"),
            ("9 a 9999", 1, 0, "3 May 1990"),
            (None, 1, 0, None),
        ],
    )


def test_suspicious_salary_changes_use_only_the_latest_record(spark, tmp_path):
    staff = [staff_row(1), staff_row(2), staff_row(3), staff_row(4, salary=0)]
    lines = [payroll_line(1, 1, 999), payroll_line(2, 1, 200), payroll_line(3, 2, 201)]
    lines += [payroll_line(4, 3, 8), payroll_line(5, 4, 500)]
    data_dir = write_tables(tmp_path, staff=staff, employee_lines=lines)
    assert_rows_equal(
        payroll.suspicious_salary_changes(spark, data_dir),
        [(2, 100, 201, 3, 2.01), (3, 100, 8, 4, 0.08)],
    )


def test_salary_history_applies_corrections_and_merges_unchanged_periods(
    spark, tmp_path, as_if_large
):
    salary_updates = [(2, 100), (0, 999), (0, 100), (3, 120), (4, 100)]
    lines = [
        payroll_line(line_id, 1, salary, exported_at=NOON + hours * HOUR)
        for line_id, (hours, salary) in enumerate(salary_updates)
    ]
    assert_rows_equal(
        history.salary_history_job(
            spark, write_tables(tmp_path, employee_lines=lines * 2)
        ),
        [
            (1, 1, 100, NOON, NOON + 3 * HOUR, None),
            (1, 2, 120, NOON + 3 * HOUR, NOON + 4 * HOUR, 100),
            (1, 3, 100, NOON + 4 * HOUR, None, 120),
        ],
    )


def test_cleaning_deduplicates_named_records_and_writes_id_map(spark, tmp_path):
    staff = [
        staff_row(5, " Ada", "it", -1),
        staff_row(2, salary=None),
        staff_row(3, " "),
        staff_row(4, None),
    ]
    data_dir = write_tables(tmp_path / "data", staff=staff)
    assert_rows_equal(
        cleaning.staff_cleaning_job(spark, data_dir, str(tmp_path)),
        [
            (*staff_row(2, salary=None), 2),
            (*staff_row(3, None), 1),
            (*staff_row(4, None), 1),
        ],
    )
    id_map_df = spark.read.parquet(str(tmp_path / "staff_id_map"))
    assert_rows_equal(id_map_df, [(5, 2), (2, 2), (3, 3), (4, 4)])
