import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col, lit

from tablewright.operators.python_functions import apply_python, map_values
from tablewright.sources.local import table_from_values
from tests.awkward_tables import MAX_LONG
from tests.helpers import assert_rows_equal


def test_map_values_propagates_nulls_without_precision_loss(spark):
    numbers_df = table_from_values(spark, [MAX_LONG, None, 1]).coalesce(1)
    assert_rows_equal(
        map_values(numbers_df, lambda n: n - 1, "bigint"),
        [(MAX_LONG - 1,), (None,), (0,)],
    )
    assert_rows_equal(numbers_df, [(MAX_LONG,), (None,), (1,)])


def test_apply_python_returns_declared_type(spark):
    words = apply_python(lambda text: text.split(), col("value"), "array<string>")
    result_df = table_from_values(spark, ["a b", ""]).withColumn("words", words)
    assert result_df.dtypes[1] == ("words", "array<string>")
    assert_rows_equal(result_df, [("a b", ["a", "b"]), ("", [])])


def test_integer_overflow_raises_instead_of_wrapping(spark):
    with pytest.raises(PythonException):
        map_values(table_from_values(spark, [50_000]), lambda n: n * n, "int").collect()


@pytest.mark.parametrize(
    ("function", "result_type"),
    [
        (lambda n: n / 2, "bigint"),
        (lambda n: [n / 2], "array<int>"),
        (lambda n: {"half": n / 2}, "struct<half:int>"),
    ],
)
def test_fractional_result_raises_instead_of_truncating(spark, function, result_type):
    assert map_values(
        table_from_values(spark, [4, None]), function, result_type
    ).collect()
    with pytest.raises(PythonException, match="fraction"):
        map_values(table_from_values(spark, [3]), function, result_type).collect()


def test_map_values_requires_single_column(spark):
    with pytest.raises(ValueError, match="one column"):
        map_values(spark.range(1).withColumn("other", lit(1)), abs, "bigint")
