"""Tests for creating DataFrames from local values and collecting results to the driver."""

import pytest

from tablewright.operators.ordering import desc
from tablewright.operators.results import (
    ResultTooLarge,
    collect_all,
    preview,
    schema_rows,
)
from tablewright.sources.local import UnknownType, table_from_rows, table_from_values
from tests.awkward_tables import MAX_LONG
from tests.helpers import assert_rows_equal


def test_types_are_inferred_from_values(spark):
    rows = [(None, MAX_LONG, 0.5, True), ("", None, None, None), (" É", -1, 2.0, False)]
    df = table_from_rows(spark, rows, ["z", "a", "m", "b"])
    assert df.dtypes == [
        ("z", "string"),
        ("a", "bigint"),
        ("m", "double"),
        ("b", "boolean"),
    ]
    assert_rows_equal(df, rows)


@pytest.mark.parametrize("rows", [[], [("a", None)]])
def test_empty_or_all_null_column_requires_explicit_type(spark, rows):
    with pytest.raises(UnknownType, match="year"):
        table_from_rows(spark, rows, ["name", "year"])
    typed_df = table_from_rows(spark, rows, "name string, year bigint")
    assert typed_df.dtypes == [("name", "string"), ("year", "bigint")]
    assert_rows_equal(typed_df, rows)


def test_rejects_row_with_wrong_length(spark):
    with pytest.raises(ValueError, match="2 values"):
        table_from_rows(spark, [("a", 1), ("b", 2, 3)], ["name", "year"])


def test_table_from_values_preserves_nulls_and_duplicates(spark):
    df = table_from_values(spark, [3, None, 3])
    assert df.dtypes == [("value", "bigint")]
    assert_rows_equal(df, [(3,), (None,), (3,)])


def test_collect_all_returns_all_rows_or_raises_above_limit(spark):
    rows = collect_all(spark.range(5), max_rows=5)
    assert [row[0] for row in rows] == [row["id"] for row in rows] == [0, 1, 2, 3, 4]
    with pytest.raises(ResultTooLarge):
        collect_all(spark.range(6), max_rows=5)


def test_collect_all_enforces_limit_without_full_scan(spark):
    with pytest.raises(ResultTooLarge):
        collect_all(spark.range(10**15), max_rows=5)


def test_preview_renders_grid_with_truncation_notice(spark):
    df = table_from_rows(
        spark, [(1, ""), (2, None), (3, "a\tb is long")], ["id", "text"]
    )
    assert str(preview(df, [desc("id")], max_rows=2, width=8)).splitlines() == [
        "+----+----------+",
        "| id | text     |",
        "+----+----------+",
        r"| 3  | a\tb ... |",
        "| 2  | NULL     |",
        "+----+----------+",
        "only the first 2 rows are shown",
    ]
    assert not preview(df, max_rows=3).has_more


def test_preview_handles_duplicate_column_names(spark):
    result = preview(spark.sql("SELECT 1 AS a, 2 AS a"))
    assert (result.columns, result.cells) == (["a", "a"], [("1", "2")])


def test_schema_rows_include_nullability(spark):
    df = spark.range(0).selectExpr("id", "nullif(id, 1) AS other")
    assert_rows_equal(
        schema_rows(df), [(0, "id", "bigint", False), (1, "other", "bigint", True)]
    )
