"""Sort order specifications, with helpers to apply them, reverse them and compare rows."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql.functions import coalesce, lit, when, xxhash64

from tablewright.functions.names import named


@dataclass(frozen=True)
class SortKey:
    """A sort column and direction. Nulls sort lowest, and strings compare by code point."""

    name: str
    descending: bool = False


Order = Sequence[SortKey]


def asc(name: str) -> SortKey:
    """Return an ascending sort key, nulls first."""
    return SortKey(name)


def desc(name: str) -> SortKey:
    """Return a descending sort key, nulls last."""
    return SortKey(name, descending=True)


def reverse_order(order: Order) -> list[SortKey]:
    """Reverse the direction of every sort key in ``order``."""
    return [SortKey(key.name, not key.descending) for key in order]


def sort_columns(order: Order) -> list[Column]:
    """Convert ``order`` to column expressions for ``orderBy``."""
    return [
        named(key.name).desc() if key.descending else named(key.name).asc()
        for key in order
    ]


def group_columns(groups: Sequence[str]) -> list[Column]:
    """Prefix ``groups`` with their hash, for sorts that only need to keep each group contiguous.

    Spark resolves most comparisons using an eight-byte prefix of the first sort key. A leading
    hash distinguishes groups whose string keys share a common prefix.
    """
    columns = [named(name) for name in groups]
    return [xxhash64(*columns), *columns] if columns else []


def group_window(groups: Sequence[str], order: Order) -> WindowSpec:
    """Return a window over ``groups`` sorted by ``order``. Each group runs in a single task."""
    return Window.partitionBy(*group_columns(groups)).orderBy(*sort_columns(order))


def sorts_after(order: Order, other: Column) -> Column:
    """Check whether the row sorts strictly after ``other``, a struct of the same columns."""
    is_after = lit(False)
    for key in reversed(order):
        left, right = named(key.name), other[key.name]
        if key.descending:
            left, right = right, left
        is_after = when(left.eqNullSafe(right), is_after).otherwise(
            coalesce(left > right, right.isNull())
        )
    return is_after


def matches_struct(columns: Sequence[str], other: Column) -> Column:
    """Check whether struct ``other`` is non-null and null-safe equal to the row on ``columns``."""
    is_match = other.isNotNull()
    for name in columns:
        is_match &= named(name).eqNullSafe(other[name])
    return is_match
