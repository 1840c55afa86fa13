"""Square numbers using built-in expressions or a user-supplied Python UDF."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tablewright.functions.numeric import exact_square, max_squarable_int, square_fits
from tablewright.jobs.catalog import job
from tablewright.operators.python_functions import apply_python, map_values
from tablewright.sources.tables import load_table


def make_checked_square(bits: int) -> Callable[[int], int | None]:
    """Build a squaring function that returns None on overflow of a signed ``bits``-bit integer."""
    limit = max_squarable_int(bits)
    return lambda number: number * number if abs(number) <= limit else None


@job
def exact_squares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each number's exact square and a flag for whether it fits in a 32-bit integer.

    The square is a decimal, so it is exact for every 64-bit integer.
    """
    number = col("number")
    return load_table(spark, data_dir, "numbers").withColumns(
        {"squared": exact_square(number), "fits_32_bits": square_fits(number, 32)}
    )


@job
def udf_squares(
    spark: SparkSession,
    data_dir: str,
    function: Callable | None = None,
    result_type: str = "bigint",
) -> DataFrame:
    """Add a column by applying ``function`` to each number as a UDF (default: 64-bit square).

    Use this for logic with no built-in Spark equivalent. Nulls are never passed to ``function``.
    The default function returns null on overflow instead of wrapping around.
    """
    squared = apply_python(
        function or make_checked_square(64), col("number"), result_type
    )
    return load_table(spark, data_dir, "numbers").withColumn("squared", squared)


@job
def mapped_squares(
    spark: SparkSession,
    data_dir: str,
    function: Callable | None = None,
    result_type: str = "bigint",
) -> DataFrame:
    """Map a Python ``function`` over the numbers (default: 64-bit square).

    Returns a single ``value`` column with one row per input, including nulls and duplicates.
    """
    numbers = load_table(spark, data_dir, "numbers")
    return map_values(numbers, function or make_checked_square(64), result_type)
