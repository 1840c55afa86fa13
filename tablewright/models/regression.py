"""Per-group least squares linear regression."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lit,
    regr_intercept,
    regr_slope,
    regr_sxx,
    regr_sxy,
    try_divide,
    when,
    zeroifnull,
)

from tablewright.functions.aggregates import has_multiple_values
from tablewright.functions.names import named
from tablewright.plans.workspace import materialize


def fit_lines(df: DataFrame, y: Column, x: Column, groups: Sequence[str]) -> DataFrame:
    """Regress ``y`` on ``x`` per group, returning ``n_rows``, ``slope`` and ``intercept``.

    The slope and intercept are null for groups with fewer than two distinct ``x`` values.
    """
    return (
        _select_non_null_pairs(df, y, x, groups)
        .groupBy(*map(named, groups))
        .agg(
            count("*").alias("n_rows"),
            when(has_multiple_values(col("_x")), regr_slope("_y", "_x")).alias("slope"),
            when(has_multiple_values(col("_x")), regr_intercept("_y", "_x")).alias(
                "intercept"
            ),
        )
    )


def adjusted_means(
    df: DataFrame, y: Column, x: Column, groups: Sequence[str]
) -> DataFrame:
    """Return each group's ``n_rows``, and its ``mean`` and ``adjusted_mean`` of ``y``.

    The adjusted mean is the fitted value at the overall mean of ``x``. The model has one intercept
    per group and a pooled slope, which is 0 if ``x`` is constant within every group. It needs only
    five aggregates per group.
    """
    x_varies = has_multiple_values(col("_x"))
    moments = materialize(
        _select_non_null_pairs(df, y, x, groups)
        .groupBy(*map(named, groups))
        .agg(
            count("*").alias("n_rows"),
            avg("_y").alias("mean"),
            avg("_x").alias("_mean_x"),
            when(x_varies, regr_sxy("_y", "_x")).alias("_sxy"),
            when(x_varies, regr_sxx("_y", "_x")).alias("_sxx"),
        )
    )
    slope, overall_mean_x = moments.agg(
        zeroifnull(try_divide(F.sum("_sxy"), F.sum("_sxx"))),
        F.sum(col("_mean_x") * col("n_rows")) / F.sum("n_rows"),
    ).first()
    adjusted = col("mean") + slope * (lit(overall_mean_x) - col("_mean_x"))
    return moments.select(
        *map(named, groups), "n_rows", "mean", adjusted.alias("adjusted_mean")
    )


def _select_non_null_pairs(
    df: DataFrame, y: Column, x: Column, groups: Sequence[str]
) -> DataFrame:
    return df.select(*map(named, groups), y.alias("_y"), x.alias("_x")).dropna(
        subset=["_y", "_x"]
    )
