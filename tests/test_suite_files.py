import pytest

from tablewright.sources.local import table_from_rows
from tablewright.validation import InvalidSuite, parse_suite, validate

ALL_CHECK_TYPES_TOML = """
rows = { expect = "row_count", expected = 2, where = "pay > 1" }
filled = { expect = "no_rows", where = "pay IS NULL" }
some = { expect = "some_rows" }
mean = { expect = "aggregate", aggregate = "avg(pay)", expected = 4, tolerance = 0.5 }
top = { expect = "between", aggregate = "max(pay)", low = 0, high = 6 }
unique = { expect = "true", aggregate = "count(DISTINCT name) = count(*)" }
names = { expect = "contains", column = "name", values = ["Ada", "Zed"] }
columns = { expect = "columns", columns = ["pay"], exact = false }

[second]
expect = "row_at"
index = 1
order = { pay = "desc", name = "asc" }
column = "name"
expected = "Cy"
"""


@pytest.fixture(scope="module")
def staff(spark):
    return table_from_rows(
        spark, [("Ada", 7), ("Ben", None), ("Cy", 2)], ["name", "pay"]
    )


def test_suite_file_supports_all_check_types(staff):
    report = validate(staff, parse_suite(ALL_CHECK_TYPES_TOML))
    assert [
        (outcome.name, outcome.passed, outcome.observed) for outcome in report.outcomes
    ] == [
        ("rows", True, 2),
        ("filled", False, 1),
        ("some", True, 3),
        ("mean", True, 4.5),
        ("top", False, 7),
        ("unique", True, 1),
        ("names", False, 1),
        ("columns", True, "name,pay"),
        ("second", True, "Cy"),
    ]


def test_invalid_sql_fails_only_its_own_check(staff):
    suite_toml = 'typo = { expect = "no_rows", where = "pay <" }\nsome = { expect = "some_rows" }'
    invalid_outcome, valid_outcome = validate(staff, parse_suite(suite_toml)).outcomes
    assert "PARSE_SYNTAX_ERROR" in invalid_outcome.error and valid_outcome.passed


@pytest.mark.usefixtures("spark")
@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ("", "without checks"),
        ("stray = 1", "'stray'"),
        ('a = { where = "pay < 0" }', "'a'.*expect"),
        ('a = { expect = "none" }', "'none' is not one of row_count"),
        ('a = { expect = "some_rows", were = "pay < 0" }', "'a'.*were"),
        (
            'a = { expect = "row_at", order = { pay = "up" } }',
            "'up' is not one of asc, desc",
        ),
    ],
)
def test_invalid_suite_raises_descriptive_error(text, complaint):
    with pytest.raises(InvalidSuite, match=complaint):
        parse_suite(text)
