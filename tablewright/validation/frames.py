"""Evaluate checks as lazy DataFrames, for large, grouped or streaming results.

Unlike ``validate``, these functions do not isolate errors raised by individual checks.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    count,
    count_if,
    inline,
    lit,
    posexplode,
    size,
    struct,
    when,
)

from tablewright.functions.names import named
from tablewright.validation.checks import AggregateCheck


def outcome_rows(
    df: DataFrame, checks: Sequence[AggregateCheck], group_by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group and check, computed in a single aggregation.

    The columns are ``position`` (one-based), ``name``, ``passed``, ``observed``, ``expected``,
    ``detail`` and the struct ``totals``, which summarises all checks for the group. The observed
    values of all checks must have a common type.
    """
    group_cols = [named(name) for name in group_by]
    num_passed = size(array_remove("_outcomes.passed", False))
    return (
        df.groupBy(*group_cols)
        .agg(array(*map(_outcome, checks)).alias("_outcomes"))
        .withColumn("totals", struct(*_summary_columns(lit(len(checks)), num_passed)))
        .select(
            *group_cols, "totals", posexplode("_outcomes").alias("_index", "_outcome")
        )
        .select(
            *group_cols, (col("_index") + 1).alias("position"), "_outcome.*", "totals"
        )
    )


def scorecard(
    df: DataFrame, checks: Sequence[AggregateCheck], group_by: Sequence[str]
) -> DataFrame:
    """Return a row per group with a boolean per check, ``passed``, ``failed`` and ``all_passed``."""
    num_passed = sum((named(check.name).cast("int") for check in checks), lit(0))
    return (
        df.groupBy(*map(named, group_by))
        .agg(*(_outcome(check)["passed"].alias(check.name) for check in checks))
        .select("*", *_summary_columns(lit(len(checks)), num_passed))
        .drop("total")
    )


def totals(outcomes_df: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Aggregate a boolean ``passed`` column to ``total``, ``passed``, ``failed``, ``all_passed``."""
    return outcomes_df.groupBy(*map(named, group_by)).agg(
        *_summary_columns(count("*"), count_if("passed"))
    )


def rule_violations(
    df: DataFrame, rules: Mapping[str, tuple[str, Column]], keep: Sequence[str]
) -> DataFrame:
    """Return one row per violation: the ``keep`` columns, ``rule`` and ``observed`` as a string.

    ``rules`` maps each rule name to the column it validates and the condition that must be true; a
    null condition counts as a violation. Uses a single scan and no shuffle.
    """
    violations = [
        when(
            ~condition.eqNullSafe(True),
            struct(
                lit(rule).alias("rule"), named(column).cast("string").alias("observed")
            ),
        )
        for rule, (column, condition) in rules.items()
    ]
    keep_cols = [named(name) for name in keep]
    return df.select(*keep_cols, inline(array(*violations))).filter(
        col("rule").isNotNull()
    )


def _outcome(check: AggregateCheck) -> Column:
    if not isinstance(check, AggregateCheck):
        raise TypeError(
            f"the check {check.name} is no aggregate, so only validate can run it"
        )
    return check.outcome


def _summary_columns(total: Column, passed: Column) -> list[Column]:
    return [
        total.cast("bigint").alias("total"),
        passed.cast("bigint").alias("passed"),
        (total - passed).cast("bigint").alias("failed"),
        (total == passed).alias("all_passed"),
    ]
