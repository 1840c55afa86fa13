"""Tests that operator results do not depend on input column names."""

import pytest
from pyspark.sql.functions import col

from tablewright.models.clipping import clipped_means
from tablewright.models.effects import TwoWayModel
from tablewright.operators.leaders import top_ranks
from tablewright.operators.ordering import desc
from tablewright.operators.quantiles import exact_median
from tablewright.operators.ranking import with_rank
from tests.helpers import assert_rows_equal

NAMES = [("a.b", "c`d"), ("value", "weight"), ("total", "number"), ("last", "total")]

OPERATORS = {
    "rank": lambda df, group, value: with_rank(df, [desc(value)], [group]),
    "top": lambda df, group, value: top_ranks(df, 2, [desc(value)], [group]),
    "median": lambda df, group, value: exact_median(df, value, [group]),
    "clipping": lambda df, group, value: clipped_means(df, value, [group]),
    "effects": lambda df, group, value: TwoWayModel(group, value, 1)
    .fit(df, df.id)
    .effects[value],
}


@pytest.mark.parametrize("name", OPERATORS)
def test_results_are_independent_of_column_names(spark, as_if_large, name):
    def run_operator(group, value):
        df = spark.range(300).select(col("id") % 3, col("id") * 7 % 101, "id")
        return OPERATORS[name](df.toDF(group, value, "id"), group, value).collect()

    expected = run_operator("g", "v")
    for group, value in NAMES:
        assert_rows_equal(run_operator(group, value), expected)
