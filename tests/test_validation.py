import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, every, raise_error, when

from tablewright.operators.ordering import asc, desc
from tablewright.operators.python_functions import apply_python
from tablewright.sources.local import table_from_rows
from tablewright.sources.tables import load_table
from tablewright.validation import (
    FunctionCheck,
    ValidationFailed,
    expect_aggregate,
    expect_between,
    expect_columns,
    expect_contains,
    expect_no_rows,
    expect_row_at,
    expect_row_count,
    expect_some_rows,
    expect_true,
    outcome_rows,
    scorecard,
    totals,
    validate,
    validate_in_turn,
)
from tests.helpers import assert_rows_equal, get_physical_plan


@pytest.fixture(scope="module")
def staff(spark):
    rows = [("Ada", "IT", 7), ("Ben", "IT", None), ("Cy", None, 2)]
    return table_from_rows(spark, rows, ["name", "team", "pay"]).repartition(2)


def outcome_tuples(report):
    return [
        (outcome.name, outcome.passed, outcome.observed) for outcome in report.outcomes
    ]


def test_all_check_types_report_status_and_observed_value(staff):
    pay = col("pay")
    cases = [
        (expect_row_count("all rows", 3), True, 3),
        (expect_row_count("null meets nothing", 2, pay > 2), False, 1),
        (expect_no_rows("none negative", pay < 0), True, 0),
        (expect_some_rows("some negative", pay < 0), False, 0),
        (expect_aggregate("at the tolerance", avg(pay), 4, tolerance=0.5), True, 4.5),
        (expect_aggregate("not exact", avg(pay), 4), False, 4.5),
        (expect_aggregate("null fails", avg(when(pay > 9, pay)), 0, 9), False, None),
        (expect_between("at the bound", F.max(pay), 0, 7), True, 7),
        (expect_true("all named", every(col("name") != "")), True, 1),
        (expect_contains("both", "name", ["Ada", "Ben"], col("team") == "IT"), True, 2),
        (
            expect_contains("one outside", "name", ["Ada", "Cy"], col("team") == "IT"),
            False,
            1,
        ),
        (expect_contains("nothing wanted", "name", []), True, 0),
        (expect_columns("in order", ["name", "team", "pay"]), True, "name,team,pay"),
        (expect_columns("case", ["Pay"], exact=False), False, "name,team,pay"),
        (expect_row_at("null first", 0, [asc("pay")], "pay", None), True, None),
        (expect_row_at("last", -1, [asc("pay")], "name", "Cy"), False, "Ada"),
        (expect_row_at("null last", 2, [desc("pay")], "name", "Ben"), True, "Ben"),
        (expect_row_at("no such row", 3, [desc("pay")], "name", None), False, None),
    ]
    report = validate(staff, [check for check, _, _ in cases])
    assert outcome_tuples(report) == [
        (check.name, passed, observed) for check, passed, observed in cases
    ]
    report.require_no_errors()


def test_check_errors_do_not_affect_other_checks(staff):
    pay = col("pay")
    checks = [
        expect_some_rows("before"),
        expect_no_rows("unknown column", col("amount") < 0),
        expect_no_rows(
            "raises on a row", when(pay == 7, raise_error("seven")).isNotNull()
        ),
        expect_no_rows("merely fails", pay.isNull()),
        expect_no_rows(
            "python", apply_python(lambda n: 1 // (n - 2), pay, "bigint") > 0
        ),
        expect_row_at("unknown order", 0, [asc("rank")], "name", "Ada"),
        FunctionCheck("function", lambda df: {}["key"]),
        expect_row_count("after", 3),
    ]
    report = validate(staff, checks)
    errors = {
        outcome.name: outcome.error for outcome in report.outcomes if outcome.error
    }
    expected_errors = {
        "unknown column": "amount",
        "raises on a row": "seven",
        "python": "ZeroDivisionError",
        "unknown order": "rank",
        "function": "KeyError",
    }
    assert errors.keys() == expected_errors.keys()
    assert all(substring in errors[name] for name, substring in expected_errors.items())
    assert [
        outcome for outcome in outcome_tuples(report) if outcome[0] not in errors
    ] == [
        ("before", True, 3),
        ("merely fails", False, 1),
        ("after", True, 3),
    ]
    assert report.summary == "total=8 passed=2 failed=6 all_passed=false"
    with pytest.raises(ValidationFailed):
        report.require_no_errors()


def test_aggregate_checks_share_one_scan_despite_unresolved_column(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def track_read(value):
        rows_read.add(1)
        return value

    df = spark.range(50).select(
        apply_python(track_read, col("id"), "bigint").alias("n")
    )
    checks = [expect_some_rows(f"over {k}", col("n") > k) for k in range(4)]
    report = validate(
        df, [*checks[:2], expect_no_rows("broken", col("x") > 0), *checks[2:]]
    )
    assert (report.passed, rows_read.value) == (4, 50)


def test_require_raises_with_full_report_on_failure(staff):
    validate(staff, [expect_some_rows("has rows")]).require()
    report = validate(staff, [expect_row_count("two", 2), expect_some_rows("has rows")])
    with pytest.raises(ValidationFailed, match="two: observed 3") as exc_info:
        report.require()
    assert exc_info.value.report is report
    assert report.exit_code == 1


def test_table_load_error_fails_only_its_own_check(spark, staff, tmp_path):
    report = validate_in_turn(
        [
            (
                lambda: load_table(spark, str(tmp_path), "staff"),
                expect_some_rows("missing"),
            ),
            (lambda: staff, expect_some_rows("present")),
        ]
    )
    assert outcome_tuples(report) == [("missing", False, None), ("present", True, 3)]
    assert "input not found" in report.outcomes[0].error


def test_lazy_outcomes_scan_once_and_include_totals(spark, tiny_dir):
    checks = [expect_some_rows("rows"), expect_contains("ages", "age", [30, 555, 556])]
    outcomes_df = outcome_rows(load_table(spark, tiny_dir, "staff"), checks)
    assert get_physical_plan(outcomes_df).count("ReadSchema") == 1
    assert_rows_equal(
        outcomes_df.select("position", "passed", "detail", "totals.*"),
        [(1, True, None, 2, 1, 1, False), (2, False, "555,556", 2, 1, 1, False)],
    )


def test_checks_apply_per_group(staff):
    checks = [expect_no_rows("filled", col("pay").isNull()), expect_some_rows("rows")]
    assert_rows_equal(
        scorecard(staff, checks, ["team"]),
        [("IT", False, True, 1, 1, False), (None, True, True, 2, 0, True)],
    )
    assert_rows_equal(
        totals(outcome_rows(staff, checks, ["team"]), ["team"]),
        [("IT", 2, 1, 1, False), (None, 2, 2, 0, True)],
    )


def test_only_aggregate_checks_apply_per_group(staff):
    with pytest.raises(TypeError, match="has_pay is no aggregate"):
        scorecard(staff, [expect_columns("has_pay", ["pay"])], ["team"])
