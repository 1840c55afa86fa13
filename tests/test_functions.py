from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from tablewright.functions.aggregates import has_ranks_1_and_2, sample_deviation
from tablewright.functions.names import named, make_unique_names
from tablewright.functions.numeric import (
    exact_mean,
    exact_square,
    floor_of_mean,
    max_squarable_int,
    square_fits,
)
from tablewright.functions.text import (
    is_white_space,
    iso_date,
    plain_integer,
    plain_number,
)
from tablewright.sources.local import table_from_rows, table_from_values
from tests.awkward_tables import MAX_LONG, MIN_LONG


def evaluate_function(spark, function, values, value_type):
    df = table_from_values(spark, values, value_type)
    return dict(df.select("value", function(col("value"))).collect())


def evaluate_aggregate(spark, function, groups):
    """Aggregate each tuple in ``groups`` with ``function`` and return results keyed by tuple."""
    rows = [
        (g, value, -i)
        for g, group in enumerate(groups)
        for i, value in enumerate(group)
    ]
    df = table_from_rows(spark, rows, "g int, value bigint, id bigint")
    results = df.groupBy("g").agg(function(col("value"))).collect()
    return {groups[g]: result for g, result in results}


@pytest.mark.parametrize(
    ("function", "accepted", "refused"),
    [
        (
            plain_integer,
            {"0": 0, "-12": -12, "007": 7, str(MIN_LONG): MIN_LONG},
            [
                "",
                "-",
                "+1",
                " 1",
                "1\n",
                "1.0",
                "1e3",
                "1,000",
                "٣",
                str(MAX_LONG + 1),
                None,
            ],
        ),
        (
            plain_number,
            {"+1": 1.0, "-2.50": -2.5, "19850607": 19850607.0},
            ["", ".5", "5.", "1e3", "NaN", "Infinity", "1d", "1 ", None],
        ),
        (
            iso_date,
            {
                "2000-02-29": date(2000, 2, 29),
                "0001-01-01": date.min,
                "9999-12-31": date.max,
            },
            [
                "1900-02-29",
                "0000-01-01",
                "2000-1-1",
                "2000-01-01 00:00:00",
                "2000",
                "",
                None,
            ],
        ),
    ],
)
def test_text_parsers_enforce_strict_formats(spark, function, accepted, refused):
    expected = accepted | dict.fromkeys(refused)
    assert evaluate_function(spark, function, list(expected), "string") == expected


def test_is_white_space_requires_at_least_one_character(spark):
    expected = {
        " \t\r\n\N{NO-BREAK SPACE}": True,
        "": False,
        " x": False,
        "\N{EM SPACE}": False,
        None: None,
    }
    assert (
        evaluate_function(spark, is_white_space, list(expected), "string") == expected
    )


def test_exact_square_handles_min_and_max_long(spark):
    numbers = [MIN_LONG, -3, 0, 50_000, MAX_LONG]
    expected = {number: Decimal(number**2) for number in numbers} | {None: None}
    assert evaluate_function(spark, exact_square, list(expected), "bigint") == expected


def test_square_fits_up_to_max_squarable_int(spark):
    assert (max_squarable_int(32), max_squarable_int(64)) == (46_340, 3_037_000_499)
    expected = {
        -46_341: False,
        -46_340: True,
        46_340: True,
        46_341: False,
        MIN_LONG: False,
    }
    assert (
        evaluate_function(spark, lambda n: square_fits(n, 32), list(expected), "bigint")
        == expected
    )


def test_exact_mean_avoids_overflow_and_cancellation_error(spark):
    expected = {
        (MAX_LONG, MAX_LONG): float(MAX_LONG),
        (MAX_LONG, 7, MIN_LONG): 2.0,
        (None,): None,
    }
    assert evaluate_aggregate(spark, exact_mean, list(expected)) == expected


def test_floor_of_mean_rounds_toward_negative_infinity(spark):
    expected = {
        (1, 2): 1,
        (-1, -2): -2,
        (MAX_LONG, MAX_LONG - 1): MAX_LONG - 1,
        (None,): None,
    }
    assert evaluate_aggregate(spark, floor_of_mean, list(expected)) == expected


def test_sample_stddev_of_small_or_constant_groups(spark):
    expected = {
        (None,): None,
        (5,): None,
        (9_999_999_999,) * 49: 0.0,
        (1, 3, 5, None): 2.0,
    }
    assert evaluate_aggregate(spark, sample_deviation, list(expected)) == pytest.approx(
        expected
    )


def test_second_rank_requires_no_tie_for_first(spark):
    expected = {
        (9,): False,
        (9, 5): True,
        (5, 9, 5): True,
        (9, 5, 9): False,
        (None, 9): True,
        (None, None): False,
    }
    actual = evaluate_aggregate(
        spark, lambda value: has_ranks_1_and_2(value, col("id")), list(expected)
    )
    assert actual == expected


def test_column_names_support_dots_and_backticks(spark):
    df = table_from_rows(spark, [(1, 2)], ["a.b", "c`d"])
    assert tuple(df.select(named("c`d"), named("a.b")).first()) == (2, 1)


def test_duplicate_names_get_numeric_suffixes():
    names = make_unique_names(["Age", "age", "age_2", "id"], taken=["ID"])
    assert names == ["Age", "age_2", "age_2_2", "id_2"]
