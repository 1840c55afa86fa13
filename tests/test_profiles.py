from datetime import date
from itertools import product

import pytest

from tablewright.operators.profile import describe, find_duplicate_rows, have_same_rows
from tablewright.sources.local import table_from_rows
from tests.helpers import assert_rows_equal


def test_describe_includes_only_string_and_numeric_columns(spark):
    rows = [("2", 0.5, True, date(2025, 1, 1)), ("x", 1.5, None, None)]
    df = table_from_rows(spark, rows, ["a.b", "score", "active", "day"])
    assert_rows_equal(
        describe(df),
        [("a.b", 2, 2.0, None, "2", "x"), ("score", 2, 1.0, 0.5**0.5, "0.5", "1.5")],
    )
    with pytest.raises(ValueError, match="no column"):
        describe(df.select("active"))


def test_find_duplicate_rows_distinguishes_nulls_empty_strings_and_separators(spark):
    strings = [
        None,
        "",
        " ",
        "a",
        "A",
        "|",
        "a|",
        "|a",
        "%",
        "%25",
        "%7C",
        "\0",
        "\xe9",
        "e\u0301",
    ]
    distinct_rows = product(strings, [None, 1], strings)
    row_counts = {row: 1 + index % 3 for index, row in enumerate(distinct_rows)}
    rows = [
        row
        for copy_idx in range(3)
        for row, count in row_counts.items()
        if copy_idx < count
    ]
    duplicates_df = find_duplicate_rows(
        table_from_rows(spark, rows, ["a.b", "pay", "c`d"])
    )
    assert duplicates_df.columns == ["a.b", "pay", "c`d", "copies"]
    assert_rows_equal(
        duplicates_df, [(*row, count) for row, count in row_counts.items() if count > 1]
    )


def test_find_duplicate_rows_preserves_invalid_utf8_bytes(spark):
    # The invalid UTF-8 strings are synthetic test data.
    rows = (
        [(b"a\xe2", b"\xff|")] * 2 + [(b"a\xe2", b"\xfe|")] + [(b"\xf0%", b"\x80")] * 3
    )
    df = table_from_rows(spark, rows, "a binary, b binary")
    duplicates_df = find_duplicate_rows(
        df.selectExpr("string(a) AS a", "string(b) AS b")
    )
    assert_rows_equal(
        duplicates_df.selectExpr("hex(a)", "hex(b)", "copies"),
        [("61E2", "FF7C", 2), ("F025", "80", 3)],
    )


def test_find_duplicate_rows_handles_numeric_only_and_empty_tables(spark):
    numbers_df = table_from_rows(spark, [(1,), (None,), (None,)], "number int")
    assert_rows_equal(find_duplicate_rows(numbers_df), [(None, 2)])
    assert find_duplicate_rows(
        table_from_rows(spark, [], "a string, b string")
    ).isEmpty()


@pytest.mark.parametrize(
    ("other", "same"),
    [
        ([(2, 2), (1, None), (2, 2)], True),
        ([(2, 2), (None, 1), (2, 2)], False),
        ([(1, None), (1, None), (2, 2)], False),
        ([(1, None), (2, 2)], False),
        ([], False),
    ],
)
def test_have_same_rows_compares_nulls_and_duplicate_counts(spark, other, same):
    df = table_from_rows(spark, [(1, None), (2, 2), (2, 2)], "a int, b int")
    assert have_same_rows(df, table_from_rows(spark, other, df.schema)) == same


def test_have_same_rows_evaluates_inputs_with_identical_plans(spark):
    failing_df = spark.range(1).selectExpr(
        "CAST(raise_error('was read') AS INT) AS value"
    )
    with pytest.raises(Exception, match="was read"):
        have_same_rows(failing_df, failing_df)
