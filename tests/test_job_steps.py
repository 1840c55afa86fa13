"""Tests for job console output, persisted data and optional arguments."""

import json

import pytest
from pyspark.sql.functions import avg, col, lit

from tablewright.jobs import sql_definition
from tablewright.jobs.basics import selections, sql, squares, tables
from tablewright.jobs.feeds import payroll, people
from tablewright.jobs.pay import reports
from tablewright.jobs.quality import keys, suites
from tablewright.sources import versioned
from tablewright.sources.tables import load_table
from tablewright.sources.versioned import VersionedTable
from tablewright.validation import (
    ValidationFailed,
    expect_aggregate,
    expect_columns,
    expect_some_rows,
)
from tests.awkward_tables import EDGE_CASE_ROWS
from tests.helpers import (
    query_duckdb,
    assert_matches_sql,
    assert_rows_equal,
    write_tables,
)


def grid_rows(text):
    return [line for line in text.splitlines() if line.startswith("|")]


def test_salary_report_previews_input_and_writes_side_outputs(
    spark, tiny_dir, tmp_path, capsys
):
    spark.range(1).createOrReplaceTempView("employees")
    report = reports.salary_report_job(spark, tiny_dir, str(tmp_path))
    stdout = capsys.readouterr().out

    def read_output(name):
        return spark.read.parquet(str(tmp_path / name))

    assert "dob: string" in stdout and len(grid_rows(stdout)) == 21
    assert [row.position for row in report.collect()] == list(
        range(1, report.count() + 1)
    )
    assert_rows_equal(
        read_output("gender_means"), report.select("gender", "avg_salary").collect()
    )
    assert_matches_sql(
        read_output("high_earners"), tiny_dir, sql_definition(selections.high_earners)
    )
    assert_matches_sql(
        read_output("names_and_salaries"),
        tiny_dir,
        sql_definition(selections.select_columns),
    )
    assert "gender" in spark.table("employees").columns


@pytest.mark.parametrize("order", [(0, 1, 2), (0, 2, 1)])
def test_salary_report_is_independent_of_row_order(spark, tmp_path, order):
    salaries = (2**63 - 1, 3000, -(2**63 - 1))
    rows = [("a", "", "b", "", "F", salaries[index]) for index in order]
    data_dir = write_tables(
        tmp_path / "data", persons=[*rows, ("c", "", "d", "", "M", 900)]
    )
    report = reports.salary_report_job(spark, data_dir, str(tmp_path))
    assert [tuple(row) for row in report.collect()] == [
        ("F", 1000.0, 3, 1),
        ("M", 900.0, 1, 2),
    ]
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "gender_means")),
        [("F", 1000.0), ("M", 900.0)],
    )


@pytest.mark.parametrize(
    "job", [selections.staff_jobs_over_25, selections.languages_after_2000]
)
def test_filters_preview_20_rows_before_and_after(spark, tiny_dir, capsys, job):
    job(spark, tiny_dir)
    assert len(grid_rows(capsys.readouterr().out)) == 2 * 21


def test_preview_reports_truncation(spark, tiny_dir, empty_dir, capsys):
    tables.preview_rows(spark, tiny_dir)
    assert "only the first 20 rows" in capsys.readouterr().out
    tables.preview_rows(spark, empty_dir)
    assert "only the first" not in capsys.readouterr().out


@pytest.mark.parametrize(
    "job", [selections.staff_sorted_by_age, selections.products_sorted_by_price]
)
def test_sort_jobs_return_rows_in_order(spark, large_dir, job):
    positions = job(spark, large_dir).toArrow()["position"].to_pylist()
    assert positions == list(range(1, len(positions) + 1))


def test_jobs_accept_custom_conditions_functions_and_sql(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, numbers=[(2,), (None,)], persons=EDGE_CASE_ROWS["persons"]
    )
    assert selections.high_earners(spark, data_dir, col("salary") > 8000).count() == 2
    assert_rows_equal(
        squares.udf_squares(spark, data_dir, hex, "string"), [(2, "0x2"), (None, None)]
    )
    assert_rows_equal(
        squares.mapped_squares(spark, data_dir, lambda n: n**3), [(8,), (None,)]
    )
    statement = "SELECT count(*) FROM persons WHERE firstname = :name"
    assert_rows_equal(
        sql.adhoc_sql(spark, data_dir, statement, {"name": "Ada"}), [(3,)]
    )
    assert_rows_equal(
        sql.adhoc_sql(spark, data_dir, statement, {"name": "' OR ''='"}), [(0,)]
    )


def test_missing_people_file_is_reported_without_raising(
    spark, tiny_dir, tmp_path, capsys
):
    people_df = people.people_json_load(spark, tiny_dir, str(tmp_path / "absent.json"))
    assert (
        people_df.columns == ["age", "name", "corrupt_record"] and people_df.isEmpty()
    )
    assert "absent.json" in capsys.readouterr().out


def test_people_profile_prints_schema_preview_and_count(spark, tiny_dir, capsys):
    people.people_json_profile(spark, tiny_dir)
    stdout = capsys.readouterr().out
    [(n_records,)] = query_duckdb(
        tiny_dir, "SELECT count(*) FROM people_lines WHERE json_valid(line)"
    )
    assert "contact: struct" in stdout and len(grid_rows(stdout)) == 21
    assert f"\n{n_records} rows" in stdout


def test_people_profile_rereads_files_by_format_name(spark, tmp_path, monkeypatch):
    path = tmp_path / "people.json"
    original_load = people.load
    path.write_text('{"age":1}\n')

    def modify_and_load(*args):
        path.write_text('{"age":2}\n')
        return original_load(*args)

    monkeypatch.setattr(people, "load", modify_and_load)
    with pytest.raises(RuntimeError, match="other rows"):
        people.people_json_profile(spark, str(tmp_path), str(path))


def test_inferred_table_includes_all_keys_and_corrupt_records(spark, sample_dir):
    df = people.json_inferred_table(spark, sample_dir)
    statement = "SELECT line, json_valid(line) FROM people_lines WHERE trim(line) != ''"
    lines = query_duckdb(sample_dir, statement)
    records = [json.loads(line) for line, valid in lines if valid]
    assert df.columns == [
        *sorted({key for r in records for key in r}),
        "corrupt_record",
    ]
    assert_rows_equal(
        df.select("name", "tags", "contact.age", "corrupt_record"),
        [
            (r.get("name"), r.get("tags"), r.get("contact", {}).get("age"), None)
            for r in records
        ]
        + [(None, None, None, line) for line, valid in lines if not valid],
    )


def test_json_strings_table_infers_schema_and_requires_name_and_age(spark, tiny_dir):
    inferred_df = people.json_strings_table(spark, tiny_dir, schema=None)
    assert {"line_id", "is_record", "name", "age", "town"} <= set(inferred_df.columns)
    with pytest.raises(ValidationFailed, match="has_name_and_age"):
        people.json_strings_table(spark, tiny_dir, schema="town string")


def test_incremental_ingest_stores_only_new_lines(spark, awkward_dir, tmp_path):
    job = payroll.json_ingest_quarantine
    store_dir = str(tmp_path / "store")
    initial_lines = EDGE_CASE_ROWS["employee_lines"][::2]
    job(spark, write_tables(tmp_path / "part", employee_lines=initial_lines), store_dir)
    for _ in range(2):
        assert_matches_sql(
            job(spark, awkward_dir, store_dir), awkward_dir, sql_definition(job)
        )


def test_interrupted_ingest_completes_on_retry(
    spark, awkward_dir, tmp_path, monkeypatch
):
    job = payroll.json_ingest_quarantine

    def raise_disk_full(*_):
        raise OSError("disk full")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(versioned, "create_marker", raise_disk_full)
        job(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(
        job(spark, awkward_dir, str(tmp_path)), awkward_dir, sql_definition(job)
    )


def test_ingest_rerun_skips_parsing_and_writing(
    spark, awkward_dir, tmp_path, monkeypatch
):
    stored_df = payroll.json_ingest_quarantine(spark, awkward_dir, str(tmp_path))
    [accepted_dir] = tmp_path.glob("data/*/part=accepted")
    assert_rows_equal(
        spark.read.parquet(str(accepted_dir)),
        stored_df.filter("status = 'accepted'").collect(),
    )

    files_before = set(tmp_path.rglob("*"))
    monkeypatch.delattr(payroll, "classify_lines")
    assert_rows_equal(
        payroll.json_ingest_quarantine(spark, awkward_dir, str(tmp_path)),
        stored_df.collect(),
    )
    assert set(tmp_path.rglob("*")) == files_before


def test_line_both_accepted_and_quarantined_fails_validation(
    spark, awkward_dir, tmp_path
):
    stored_df = payroll.json_ingest_quarantine(spark, awkward_dir, str(tmp_path))
    conflicting_df = stored_df.filter("status = 'accepted'").withColumn(
        "status", lit("damaged")
    )
    VersionedTable(
        spark, str(tmp_path), conflicting_df.schema, divided_by="status"
    ).add(conflicting_df)
    with pytest.raises(ValidationFailed, match="no_line_stored_twice"):
        payroll.json_ingest_quarantine(spark, awkward_dir, str(tmp_path))


def test_salary_feed_merge_is_idempotent(spark, awkward_dir, tmp_path):
    first_df = payroll.salary_feed_merge(spark, awkward_dir, str(tmp_path))
    second_df = payroll.salary_feed_merge(spark, awkward_dir, str(tmp_path))
    assert {row.action for row in first_df.collect()} == {"kept", "updated", "inserted"}
    assert_rows_equal(second_df, first_df.withColumn("action", lit("kept")).collect())
    assert_rows_equal(load_table(spark, awkward_dir, "staff"), EDGE_CASE_ROWS["staff"])
    assert_rows_equal(
        VersionedTable(spark, str(tmp_path), first_df.schema).read(), first_df.collect()
    )


def test_new_lines_are_upserted_into_stored_table(spark, awkward_dir, tmp_path):
    store_dir = str(tmp_path / "store")
    first_df = payroll.salary_feed_merge(spark, awkward_dir, store_dir)
    salary_update = (
        99,
        77,
        *EDGE_CASE_ROWS["employee_lines"][9][2:-1],
        '{"salary":1200}',
    )
    update_dir = write_tables(tmp_path / "later", employee_lines=[salary_update])
    payroll.salary_feed_merge(spark, update_dir, store_dir)

    stored_df = VersionedTable(spark, store_dir, first_df.schema).read()
    assert stored_df.count() == first_df.count()
    changed_df = stored_df.filter("action != 'kept'").select(
        "staff_id", "salary", "action"
    )
    assert_rows_equal(changed_df, [(77, 1200, "updated")])


def test_error_report_includes_errored_and_completed_checks(spark, any_dir, capsys):
    rows = suites.validation_error_report(spark, any_dir).collect()
    numbers = [
        number for (number,) in query_duckdb(any_dir, "SELECT number FROM numbers")
    ]
    overflows = any(number**2 >= 2**63 for number in numbers if number is not None)
    assert [row[:5] for row in rows] == [
        (1, "has_rows", bool(numbers), len(numbers), False),
        (2, "no_nulls", None not in numbers, numbers.count(None), False),
        (3, "missing_column", False, None, True),
        (4, "strict_squares", not overflows, None if overflows else 0, overflows),
        (5, "has_zero", 0 in numbers, numbers.count(0), False),
    ]
    assert all(row.error if row.raised else row.error is None for row in rows)
    assert "total=5" in capsys.readouterr().out


def test_error_report_accepts_custom_checks(spark, awkward_dir):
    checks = [expect_some_rows("mine", col("number") == -3)]
    report = suites.validation_error_report(spark, awkward_dir, checks)
    assert_rows_equal(report, [(1, "mine", True, 1, False, None)])


def test_non_count_checks_error_without_affecting_other_checks(spark, awkward_dir):
    checks = [
        expect_aggregate("mean", avg("number"), 0),
        expect_columns("columns", ["number"]),
        expect_some_rows("mine", col("number") == -3),
    ]
    *error_rows, count_row = suites.validation_error_report(
        spark, awkward_dir, checks
    ).collect()
    assert tuple(count_row) == (3, "mine", True, 1, False, None)
    assert all(row.raised and "no count" in row.error for row in error_rows)


def test_validation_suite_continues_when_tables_are_missing(spark, tmp_path, capsys):
    data_dir = write_tables(tmp_path, staff=EDGE_CASE_ROWS["staff"])
    rows = suites.validation_suite(spark, data_dir, quiet=True).collect()
    assert [row.position for row in rows if row.passed] == [3, 7]
    assert all(row.observed is None and row.error for row in rows if not row.passed)
    assert capsys.readouterr().out == "total=7 passed=2 failed=5 all_passed=false\n"


def test_validation_gate_raises_unless_disabled(spark, awkward_dir):
    with pytest.raises(ValidationFailed) as exc_info:
        suites.build_validated_salary_report(load_table(spark, awkward_dir, "persons"))
    assert exc_info.value.report.failed == 2

    unvalidated_df = suites.gated_salary_report(spark, awkward_dir, gate=False).filter(
        "batch = 'raw'"
    )
    n_persons = len(EDGE_CASE_ROWS["persons"])
    assert_rows_equal(
        unvalidated_df.groupBy("status").sum("count"), [("unchecked", n_persons)]
    )


def test_key_checks_detect_null_and_duplicate_keys(spark, tmp_path):
    person = EDGE_CASE_ROWS["staff"][0]
    line = EDGE_CASE_ROWS["people_lines"][0]
    data_dir = write_tables(
        tmp_path,
        staff=[person, person],
        people_lines=[line, (*line[:-1], "{}")],
        employee_lines=[(None, *EDGE_CASE_ROWS["employee_lines"][0][1:])],
    )
    assert_rows_equal(
        keys.table_key_checks(spark, data_dir),
        [
            ("staff", 2, 0, 1, 0, False),
            ("people_lines", 2, 0, 1, 1, False),
            ("employee_lines", 1, 1, 0, 0, False),
        ],
    )
