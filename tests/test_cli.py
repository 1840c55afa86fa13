import os
import subprocess
import sys
from datetime import date
from pathlib import Path

import pytest

import tablewright
from tablewright.cli import main
from tablewright.jobs import JOBS
from tests.helpers import assert_rows_equal

pytestmark = pytest.mark.usefixtures("spark")


def test_exit_code_reflects_check_results(tiny_dir, capsys):
    assert main(["validate", "structure", tiny_dir]) == 0
    assert capsys.readouterr().out.count("PASS") == 3
    assert main(["validate", "content", tiny_dir]) == 1
    assert "FAIL  no_null_salary" in capsys.readouterr().out


def test_quiet_prints_only_totals(tiny_dir, capsys):
    main(["validate", "content", tiny_dir, "--quiet"])
    assert capsys.readouterr().out == "total=4 passed=1 failed=3 all_passed=false\n"


def test_missing_input_returns_exit_code_1(tmp_path, capsys):
    assert main(["validate", "structure", str(tmp_path)]) == 1
    assert "input not found" in capsys.readouterr().err


def test_lists_all_jobs_with_descriptions(capsys):
    assert main(["jobs"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == sorted(JOBS)
    assert all(line.endswith(".") for line in lines)


def test_run_writes_output_without_overwriting_existing_directory(
    spark, tiny_dir, tmp_path
):
    command = ["run", "table_row_counts", tiny_dir, "--output", str(tmp_path / "out")]
    assert main(command) == 0
    assert main(command) == 1
    assert spark.read.parquet(str(tmp_path / "out")).count() == 8


@pytest.mark.parametrize(
    ("words", "options"),
    [
        (["salary_bands", "--n-bands", "2"], {"n_bands": 2}),
        (["high_earners", "--condition", "salary < 0"], {"condition": "salary < 0"}),
        (["gated_salary_report", "--no-gate"], {"gate": False}),
        (
            ["learned_file_limits", "--cutoff", "2025-02-01"],
            {"cutoff": date(2025, 2, 1)},
        ),
    ],
)
def test_cli_options_map_to_job_arguments(spark, tiny_dir, tmp_path, words, options):
    assert main(["run", *words, tiny_dir, "--output", str(tmp_path / "out")]) == 0
    expected = JOBS[words[0]](spark, tiny_dir, **options).collect()
    assert_rows_equal(spark.read.parquet(str(tmp_path / "out")), expected)


def test_help_shows_docstring_for_every_job(capsys):
    for name, job in JOBS.items():
        with pytest.raises(SystemExit, match="0"):
            main(["run", name, "--help"])
        assert job.__doc__[:30] in capsys.readouterr().out


def test_inspect_prints_schema_rows_and_statistics(tmp_path, capsys):
    (tmp_path / "people.json").write_text(
        '{"name":"Ada"}\n{"name":"Bo","age":3}\n{"age":4}\n'
    )
    assert main(["inspect", str(tmp_path / "people.json"), "--format", "json"]) == 0
    output = " ".join(capsys.readouterr().out.split())
    assert "age: long" in output and "| NULL | Ada |" in output and " 3 rows " in output
    assert "| age | 2 | 3.5 |" in output


def test_suite_file_run_logs_are_readable_by_log_jobs(spark, tmp_path):
    suite_path = tmp_path / "people.toml"
    people_path = tmp_path / "people.json"
    suite_path.write_text(
        'has_rows.expect = "some_rows"\nadults = {expect="no_rows", where="age < 18"}'
    )
    command = [
        "check",
        str(suite_path),
        str(people_path),
        "--format",
        "json",
        "--log-dir",
        str(tmp_path),
    ]
    for age, exit_code in [(30, 0), (3, 1), (4, 1)]:
        people_path.write_text(f'{{"age":{age}}}')
        assert main(command) == exit_code

    run_totals_df = JOBS["check_run_totals"](spark, str(tmp_path)).drop("run_id")
    assert_rows_equal(
        run_totals_df, [(3, 3, 0, True), (3, 2, 1, False), (3, 2, 1, False)]
    )
    failing_df = JOBS["failing_checks"](spark, str(tmp_path))
    assert_rows_equal(
        failing_df.select("app_name", "name", "n_runs"), [("people", "adults", 2)]
    )


def test_corrupt_records_are_reported_and_fail_check_unless_mode_allows_them(
    tmp_path, capsys
):
    suite_path = tmp_path / "people.toml"
    people_path = tmp_path / "people.json"
    suite_path.write_text('has_rows.expect = "some_rows"')
    # The corrupt records are synthetic test data.
    people_path.write_text('{"age":1}\n{"age":\noops\n')
    input_args = [str(people_path), "--format", "json"]
    assert (
        main(["inspect", *input_args]) == 0
        and "2 damaged lines" in capsys.readouterr().out
    )
    assert main(["check", str(suite_path), *input_args]) == 1
    assert "FAIL  damaged_lines: observed 2" in capsys.readouterr().out
    assert main(["check", str(suite_path), *input_args, "--mode", "dropmalformed"]) == 0
    assert "damaged_lines: observed 2" in capsys.readouterr().out
    assert main(["inspect", *input_args, "--mode", "failfast"]) == 1
    assert "2 damaged lines" in capsys.readouterr().err


def test_sql_prints_result_as_table(tiny_dir, capsys):
    assert main(["sql", "SELECT count(*) AS n FROM languages", tiny_dir]) == 0
    assert "| 400 |" in capsys.readouterr().out


def test_exit_code_propagates_to_parent_process(tiny_dir, tmp_path):
    env = os.environ | {"PYTHONPATH": str(Path(tablewright.__file__).parents[1])}
    command = [
        sys.executable,
        "-m",
        "tablewright",
        "validate",
        "content",
        tiny_dir,
        "-q",
    ]
    command += ["--conf", "spark.master=local[2]", "--conf", "spark.ui.enabled=false"]
    result = subprocess.run(
        command, cwd=tmp_path, env=env, capture_output=True, text=True, timeout=300
    )
    assert (result.returncode, result.stdout.split()[-1]) == (1, "all_passed=false")
