"""Collect and preview results on the driver. Every function has a hard limit on what it fetches."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    coalesce,
    concat,
    length,
    lit,
    replace,
    substring,
    when,
)

from tablewright.functions.names import named, make_unique_names
from tablewright.operators.ordering import Order, sort_columns
from tablewright.sources.local import table_from_rows

PREVIEW_ROWS = 20
CELL_WIDTH = 20

_ELLIPSIS = "..."
_ESCAPE_SEQUENCES = {"\t": r"\t", "\n": r"\n", "\r": r"\r"}


class ResultTooLarge(Exception):
    """Raised when a result exceeds the caller's row limit."""


def collect_all(df: DataFrame, max_rows: int) -> list[Row]:
    """Collect all rows of ``df``; raise ``ResultTooLarge`` if there are more than ``max_rows``."""
    rows = df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise ResultTooLarge(f"the result has more than {max_rows} rows")
    return rows


def schema_rows(df: DataFrame) -> DataFrame:
    """Return the schema of ``df`` as rows of ``ordinal``, ``name``, ``type`` and ``nullable``."""
    return table_from_rows(
        df.sparkSession,
        [
            (ordinal, field.name, field.dataType.simpleString(), field.nullable)
            for ordinal, field in enumerate(df.schema)
        ],
        "ordinal int, name string, type string, nullable boolean",
    )


@dataclass(frozen=True)
class Preview:
    """The first rows of a table as truncated strings. Prints as an ASCII table."""

    columns: list[str]
    cells: list[tuple[str, ...]]
    has_more: bool

    def __str__(self) -> str:
        widths = [max(map(len, column)) for column in zip(self.columns, *self.cells)]
        separator = "+" + "+".join("-" * (width + 2) for width in widths) + "+"
        header, *body = (
            "| "
            + " | ".join(cell.ljust(width) for cell, width in zip(row, widths))
            + " |"
            for row in [self.columns, *self.cells]
        )
        footer = [f"only the first {len(body)} rows are shown"] if self.has_more else []
        return "\n".join([separator, header, separator, *body, separator, *footer])


def preview(
    df: DataFrame,
    order: Order = (),
    max_rows: int = PREVIEW_ROWS,
    width: int = CELL_WIDTH,
) -> Preview:
    """Preview the first ``max_rows`` rows by ``order``, or arbitrary rows if no order is given."""
    sorted_df = df.orderBy(*sort_columns(order)) if order else df
    names = make_unique_names(df.columns)
    cells = [_format_cell(named(name), width).alias(name) for name in names]
    rows = sorted_df.limit(max_rows + 1).toDF(*names).select(*cells).collect()
    return Preview(
        df.columns, [tuple(row) for row in rows[:max_rows]], len(rows) > max_rows
    )


def _format_cell(value: Column, width: int) -> Column:
    text = coalesce(value.cast("string"), lit("NULL"))
    for character, escaped in _ESCAPE_SEQUENCES.items():
        text = replace(text, lit(character), lit(escaped))
    truncated = concat(substring(text, 1, width - len(_ELLIPSIS)), lit(_ELLIPSIS))
    return when(length(text) > width, truncated).otherwise(text)
