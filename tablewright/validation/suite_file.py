"""TOML check suites, so that data owners can define checks without writing Python.

Each TOML table defines a check with the same name. ``expect`` selects the ``expect_...`` function,
and the other keys are its arguments. Conditions and aggregates are SQL expressions::

    [no_negative_salary]
    expect = "no_rows"
    where = "salary < 0"

    [chief_has_highest_salary]
    expect = "row_at"
    index = 0
    order = { salary = "desc", staff_id = "asc" }
    column = "job"
    expected = "Chief"
"""

import tomllib
from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql.functions import expr

from tablewright.operators.ordering import asc, desc
from tablewright.validation import checks

_CHECK_FACTORIES = {
    "row_count": checks.expect_row_count,
    "no_rows": checks.expect_no_rows,
    "some_rows": checks.expect_some_rows,
    "aggregate": checks.expect_aggregate,
    "between": checks.expect_between,
    "true": checks.expect_true,
    "contains": checks.expect_contains,
    "columns": checks.expect_columns,
    "row_at": checks.expect_row_at,
}
_DIRECTIONS = {"asc": asc, "desc": desc}


class InvalidSuite(ValueError):
    """Raised when a suite file is empty or contains an invalid check definition."""


def parse_suite(text: str) -> list[checks.Check]:
    """Parse TOML ``text`` into checks, preserving their order.

    SQL expressions are not validated here. An invalid one fails its check with an error at runtime.
    """
    suite = []
    for name, check_config in tomllib.loads(text).items():
        try:
            suite.append(_build_check(name, **check_config))
        except (TypeError, ValueError) as error:
            raise InvalidSuite(f"check {name!r}: {error}") from error
    if not suite:
        raise InvalidSuite("a suite without checks would pass on any table")
    return suite


def _build_check(name: str, expect: str, **kwargs: Any) -> checks.Check:
    for key in kwargs.keys() & {"where", "aggregate"}:
        kwargs[key] = expr(kwargs[key])
    if "order" in kwargs:
        sort_keys = dict(kwargs["order"]).items()
        kwargs["order"] = [
            _resolve_option(_DIRECTIONS, direction)(column)
            for column, direction in sort_keys
        ]
    return _resolve_option(_CHECK_FACTORIES, expect)(name, **kwargs)


def _resolve_option(choices: Mapping[str, Callable], option: str) -> Callable:
    if option not in choices:
        raise ValueError(f"{option!r} is not one of {', '.join(choices)}")
    return choices[option]
