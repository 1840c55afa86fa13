"""Define data quality checks and run them on Spark."""

from tablewright.validation.checks import (
    AggregateCheck,
    Check,
    FunctionCheck,
    expect_aggregate,
    expect_between,
    expect_columns,
    expect_contains,
    expect_no_rows,
    expect_row_at,
    expect_row_count,
    expect_some_rows,
    expect_true,
)
from tablewright.validation.frames import (
    outcome_rows,
    rule_violations,
    scorecard,
    totals,
)
from tablewright.validation.report import Outcome, Report, ValidationFailed
from tablewright.validation.runner import validate, validate_in_turn
from tablewright.validation.suite_file import InvalidSuite, parse_suite

__all__ = [
    "AggregateCheck",
    "Check",
    "FunctionCheck",
    "InvalidSuite",
    "Outcome",
    "Report",
    "ValidationFailed",
    "expect_aggregate",
    "expect_between",
    "expect_columns",
    "expect_contains",
    "expect_no_rows",
    "expect_row_at",
    "expect_row_count",
    "expect_some_rows",
    "expect_true",
    "outcome_rows",
    "parse_suite",
    "rule_violations",
    "scorecard",
    "totals",
    "validate",
    "validate_in_turn",
]
