"""Data quality check types. Checks are lazy and are not bound to a DataFrame."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Hashable, Sequence
from dataclasses import dataclass
from typing import Any, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    count_if,
    lit,
    size,
    struct,
    when,
)

from tablewright.functions.names import named
from tablewright.operators.ordering import Order
from tablewright.operators.ranking import rows_at
from tablewright.validation.report import Outcome


@dataclass(frozen=True, eq=False)
class Check(ABC):
    """A named assertion about a DataFrame."""

    name: str

    @property
    def batch_key(self) -> Hashable:
        """Grouping key. Checks with equal keys run together to share table scans."""
        return self

    def analyse(self, df: DataFrame) -> None:
        """Raise if the check cannot be applied to ``df``. Does not read any data."""

    @classmethod
    @abstractmethod
    def run_batch(cls, df: DataFrame, checks: Sequence[Self]) -> list[Outcome]:
        """Run ``checks``, which must share a ``batch_key``, and return their outcomes."""


@dataclass(frozen=True, eq=False)
class AggregateCheck(Check):
    """A check defined by aggregate expressions. Any number of them can share a single scan.

    These checks also work per group and on streams. A null ``passed`` counts as a failure.
    """

    passed: Column
    observed: Column
    expected: Any = None
    detail: Column | None = None

    @property
    def batch_key(self) -> Hashable:
        return AggregateCheck

    @property
    def outcome(self) -> Column:
        """Aggregate expression that produces a struct with the leading fields of ``Outcome``."""
        return struct(
            lit(self.name).alias("name"),
            coalesce(self.passed, lit(False)).alias("passed"),
            self.observed.alias("observed"),
            lit(self.expected).alias("expected"),
            lit(self.detail).alias("detail"),
        )

    def analyse(self, df: DataFrame) -> None:
        df.agg(self.outcome)

    @classmethod
    def run_batch(cls, df: DataFrame, checks: Sequence[Self]) -> list[Outcome]:
        return [
            Outcome(*fields)
            for fields in df.agg(*(check.outcome for check in checks)).first()
        ]


@dataclass(frozen=True, eq=False)
class RowCheck(Check):
    """A check on the row at a given index. The outcome's ``detail`` is that row, if it exists."""

    index: int
    order: Order
    column: str
    expected: Any

    @property
    def batch_key(self) -> Hashable:
        return tuple(self.order)

    def analyse(self, df: DataFrame) -> None:
        df.select(named(self.column), *(named(key.name) for key in self.order))

    @classmethod
    def run_batch(cls, df: DataFrame, checks: Sequence[Self]) -> list[Outcome]:
        rows_by_index = rows_at(df, checks[0].order, {check.index for check in checks})
        outcomes = []
        for check in checks:
            row = rows_by_index.get(check.index)
            observed = None if row is None else row[check.column]
            passed = row is not None and observed == check.expected
            outcomes.append(Outcome(check.name, passed, observed, check.expected, row))
        return outcomes


@dataclass(frozen=True, eq=False)
class FunctionCheck(Check):
    """A check defined by a function that takes a DataFrame and returns ``(passed, observed)``."""

    function: Callable[[DataFrame], tuple[bool, Any]]

    @classmethod
    def run_batch(cls, df: DataFrame, checks: Sequence[Self]) -> list[Outcome]:
        results = [(check.name, *check.function(df)) for check in checks]
        return [
            Outcome(name, bool(passed), observed) for name, passed, observed in results
        ]


def expect_row_count(
    name: str, expected: int | Column, where: Column | None = None
) -> AggregateCheck:
    """Expect the row count, optionally filtered by ``where``, to equal a number or aggregate."""
    count = _count(where)
    return AggregateCheck(name, count == expected, count, lit(expected).cast("bigint"))


def expect_no_rows(name: str, where: Column) -> AggregateCheck:
    """Expect no rows to match ``where``."""
    return expect_row_count(name, 0, where)


def expect_some_rows(name: str, where: Column | None = None) -> AggregateCheck:
    """Expect at least one row, optionally filtered by ``where``."""
    count = _count(where)
    return AggregateCheck(name, count > 0, count)


def expect_aggregate(
    name: str, aggregate: Column, expected: float, tolerance: float = 0
) -> AggregateCheck:
    """Expect ``aggregate`` to be within ``tolerance`` of ``expected``."""
    passed = aggregate.between(expected - tolerance, expected + tolerance)
    return AggregateCheck(name, passed, aggregate, expected)


def expect_between(
    name: str, aggregate: Column, low: float, high: float
) -> AggregateCheck:
    """Expect ``aggregate`` to be between ``low`` and ``high``, inclusive."""
    return AggregateCheck(name, aggregate.between(low, high), aggregate)


def expect_true(name: str, aggregate: Column) -> AggregateCheck:
    """Expect the boolean ``aggregate`` to be true. The observed value is 1 or 0."""
    return AggregateCheck(name, aggregate, aggregate.cast("bigint"))


def expect_contains(
    name: str, column: str, values: Sequence, where: Column | None = None
) -> AggregateCheck:
    """Expect ``column``, optionally filtered by ``where``, to contain all of ``values``.

    ``observed`` is the number found; ``detail`` is a comma-separated list of the missing values.
    """
    value_col = named(column) if where is None else when(where, named(column))
    missing_exprs = [
        when(count_if(value_col == value) == 0, str(value)) for value in values
    ]
    missing_values = array_compact(array(*missing_exprs).cast("array<string>"))
    num_found = (len(values) - size(missing_values)).cast("bigint")
    return AggregateCheck(
        name,
        num_found == len(values),
        num_found,
        len(values),
        array_join(missing_values, ","),
    )


def expect_columns(name: str, columns: Sequence[str], exact: bool = True) -> Check:
    """Expect the column names to equal ``columns`` in order, or include them if not ``exact``.

    The comparison is case-sensitive and does not read any data.
    """

    def compare_columns(df: DataFrame) -> tuple[bool, str]:
        passed = (
            df.columns == list(columns) if exact else set(columns) <= set(df.columns)
        )
        return passed, ",".join(df.columns)

    return FunctionCheck(name, compare_columns)


def expect_row_at(
    name: str, index: int, order: Order, column: str, expected: Any
) -> Check:
    """Expect a row at ``index``, when sorted by ``order``, whose ``column`` equals ``expected``.

    Indexes are zero-based, and -1 is the last row. ``expected`` may be null.
    """
    return RowCheck(name, index, order, column, expected)


def _count(where: Column | None) -> Column:
    return F.count("*") if where is None else count_if(where)
