"""Compute outlier-robust means with sigma clipping."""

from collections.abc import Sequence
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    try_add,
    try_multiply,
    try_subtract,
)
from pyspark.sql.types import IntegralType

from tablewright.functions.names import named
from tablewright.operators.joins import GroupJoin
from tablewright.operators.quantiles import VALUE, WEIGHT, value_counts
from tablewright.plans.workspace import materialize

_EXACT = "decimal(38,0)"
_HALF_BITS = 32


def clipped_means(
    df: DataFrame,
    column: str,
    groups: Sequence[str],
    n_sigma: float = 3.0,
    max_passes: int = 10,
) -> DataFrame:
    """Return the sigma-clipped ``mean`` of an integer ``column`` per group with non-null values.

    Each pass permanently drops values more than ``n_sigma`` sample standard deviations from the
    mean of the remaining values. ``passes`` counts the passes that dropped at least one value, and
    ``n_kept`` and ``n_dropped`` are the final value counts.

    The input is first reduced to value counts, which each pass aggregates once. Sums are exact, so
    results do not depend on row order or on other groups. The threshold check also uses integer
    arithmetic, unless a group's spread requires more than 38 digits.
    """
    if n_sigma < 1:
        raise ValueError("clipping below one deviation could drop every value")
    if not isinstance(df.schema[column].dataType, IntegralType):
        raise TypeError(
            f"{column} must hold integers, such as amounts in their smallest unit"
        )
    counts = materialize(
        value_counts(df.filter(named(column).isNotNull()), column, groups)
    )
    n_kept = F.sum(WEIGHT)
    stats = _summarize_retained_values(counts, groups, passes=lit(0), n_values=n_kept)
    join = GroupJoin(counts, groups, stats)

    is_retained = col(VALUE).between(col("_low"), col("_high")) & ~coalesce(
        _is_outlier(n_sigma, _EXACT), _is_outlier(n_sigma, "double")
    )
    passes = F.max("passes") + (n_kept < F.max("n_kept")).cast("int")
    for pass_number in range(1, max_passes + 1):
        stats = _summarize_retained_values(
            join.attach(stats).filter(is_retained), groups, passes, F.max("_n_values")
        )
        if stats.filter(col("passes") == pass_number).isEmpty():
            break
    return stats.select(
        *map(named, groups),
        "passes",
        "n_kept",
        (col("_n_values") - col("n_kept")).alias("n_dropped"),
        (col("_total").cast("double") / col("n_kept")).alias("mean"),
    )


def _summarize_retained_values(
    counts: DataFrame, groups: Sequence[str], passes: Column, n_values: Column
) -> DataFrame:
    """Aggregate each group's retained values, from ``_low`` to ``_high``, into exact sums.

    Squaring 64-bit integers would overflow, so each value is split into upper and lower halves and
    their three products are summed. The sums are then centred on the floor of the mean.
    """
    upper = f"CAST(shiftright(bigint({VALUE}), {_HALF_BITS}) AS {_EXACT})"
    lower = f"CAST(pmod({VALUE}, {2**_HALF_BITS}) AS {_EXACT})"
    terms = {
        "_u": upper,
        "_l": lower,
        "_uu": f"{upper} * {upper}",
        "_ul": f"{upper} * {lower}",
        "_ll": f"{lower} * {lower}",
    }
    derived_columns = {
        "_total": f"_u * {2**_HALF_BITS} + _l",
        "_excess": "pmod(_total, n_kept)",
        "_centre": "(_total - _excess) DIV n_kept",
        "_cu": upper.replace(VALUE, "_centre"),
        "_cl": lower.replace(VALUE, "_centre"),
        "_upper_squares": "_uu - 2 * _cu * _u + n_kept * _cu * _cu",
        "_cross_products": "_ul - _cu * _l - _cl * _u + n_kept * _cu * _cl",
        "_lower_squares": "_ll - 2 * _cl * _l + n_kept * _cl * _cl",
    }
    sums = counts.groupBy(*map(named, groups)).agg(
        passes.alias("passes"),
        n_values.alias("_n_values"),
        F.sum(WEIGHT).alias("n_kept"),
        F.min(VALUE).alias("_low"),
        F.max(VALUE).alias("_high"),
        *(F.expr(f"sum({term} * {WEIGHT}) AS {name}") for name, term in terms.items()),
    )
    centred = sums.selectExpr(
        "*", *(f"{expr} AS {name}" for name, expr in derived_columns.items())
    )
    return materialize(centred.drop(*terms, "_cu", "_cl"))


def _is_outlier(n_sigma: float, data_type: str) -> Column:
    """Flag values more than ``n_sigma`` standard deviations from the mean; null on overflow.

    Evaluates ``(n*x - S)^2 * (n - 1) > k^2 * n * (n*Q - S^2)``, where S is the sum of x, Q is the
    sum of x^2 and k is ``n_sigma``.
    """

    def try_product(*factors: Column | int) -> Column:
        return reduce(try_multiply, (lit(factor).cast(data_type) for factor in factors))

    n = col("n_kept")
    centred_sum = col("_excess")
    base = 2**_HALF_BITS
    upper_squares = col("_upper_squares")
    cross_products = col("_cross_products")
    leading_terms = try_add(
        try_product(upper_squares, base), try_product(cross_products, 2)
    )
    sum_squares = try_add(try_product(leading_terms, base), "_lower_squares")
    distance = try_subtract(
        try_product(n, col(VALUE).cast(_EXACT) - col("_centre")), centred_sum
    )
    scaled_variance = try_subtract(
        try_product(n, sum_squares), try_product(centred_sum, centred_sum)
    )
    k = Fraction(n_sigma).limit_denominator(1000)
    return try_product(distance, distance, n - 1, k.denominator**2) > try_product(
        k.numerator**2, n, scaled_variance
    )
