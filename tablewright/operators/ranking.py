"""Exact ranks and row numbers that avoid sending a large group or set of ties to a single task.

Functions that use ``Slices`` eagerly count and sample their input, then scan it twice more when
the result is evaluated; only the last scan reads more than the key columns. Materialize expensive
or nondeterministic inputs first.
"""

from bisect import bisect_right
from collections.abc import Collection, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    lit,
    monotonically_increasing_id,
    rank,
    spark_partition_id,
    struct,
)

from tablewright.functions.names import named
from tablewright.operators.joins import null_safe_join
from tablewright.operators.ordering import (
    Order,
    SortKey,
    group_window,
    reverse_order,
    sort_columns,
)
from tablewright.operators.slicing import POSITION, WORKING_COLUMNS, Slices
from tablewright.plans.sizing import fits_broadcast, fits_task
from tablewright.plans.workspace import materialize

_MAX_EDGE_ROWS = 100


def with_rank(
    df: DataFrame, order: Order, groups: Sequence[str] = (), name: str = "rank"
) -> DataFrame:
    """Add each row's rank: 1 plus the number of rows in its group that sort strictly before it."""
    slices = Slices.of(df, order, groups)
    sliced = slices.place(df)
    partitioned = slices.distribute(sliced, spread_ties=True)
    ranked = partitioned.withColumn(name, rank().over(slices.window))
    return slices.shifted(ranked, name, sliced).drop(*WORKING_COLUMNS)


def with_rank_by_lookup(df: DataFrame, order: Order, name: str = "rank") -> DataFrame:
    """Add a global rank like ``with_rank``, optimized for low-cardinality sort keys.

    Rows are first counted per distinct key. If that table is small enough, the ranks are broadcast
    and no row of ``df`` is shuffled or sorted.
    """
    keys = [key.name for key in order]
    key_counts = materialize(
        df.groupBy(*map(named, keys)).agg(F.count("*").alias("_size"))
    )
    if not fits_broadcast(key_counts):
        return with_rank(df, order, name=name)
    n_preceding = F.sum("_size").over(Window.orderBy(*sort_columns(order))) - col(
        "_size"
    )
    ranks = key_counts.select(*map(named, keys), (n_preceding + 1).alias(name))
    return null_safe_join(df, broadcast(ranks), keys, "left")


def rank_categories(
    df: DataFrame, group: str, category: str, aggregates: Sequence[Column], order: Order
) -> DataFrame:
    """Compute ``aggregates`` per group and category, and each category's ``rank`` in its group.

    Category cardinality is estimated first. If all categories fit in one task, as they usually do,
    a regular window is safe even for the largest group.
    """
    aggregated = df.groupBy(named(group), named(category)).agg(*aggregates)
    if not fits_task(df.agg(approx_count_distinct(named(category))).first()[0]):
        return with_rank(materialize(aggregated), order, [group])
    # Repartition explicitly: the window's own shuffle would include a hash only the sort needs.
    partitioned = aggregated.repartition(named(group))
    return partitioned.withColumn(
        "rank", rank().over(group_window([group], order)).cast("bigint")
    )


def with_row_number(
    df: DataFrame, order: Order, groups: Sequence[str] = (), name: str = "row_number"
) -> DataFrame:
    """Add a 1-based row number within each group.

    Rows that tie under ``order`` are numbered by a single task in nondeterministic order, so end
    ``order`` with a unique tiebreaker column.
    """
    return _with_sliced_row_number(df, name, Slices.of(df, order, groups)).drop(
        *WORKING_COLUMNS
    )


def sorted_with_position(
    df: DataFrame, order: Order, name: str = "position"
) -> DataFrame:
    """Sort the table globally and add a 1-based row number as the first column.

    A single shuffle both numbers and sorts the rows: the output partitions are ordered, as they
    are after ``orderBy``.
    """
    slices = Slices.of(df, order)
    return slices.in_order(_with_sliced_row_number(df, name, slices)).select(
        name, *map(named, df.columns)
    )


def with_position(sorted_df: DataFrame, name: str = "position") -> DataFrame:
    """Add a 1-based row number to an already sorted table, such as a SQL query result.

    The table is materialized so that the partition counts and the final read see the same rows.
    """
    id_columns = {"_part": spark_partition_id(), "_id": monotonically_increasing_id()}
    materialized = materialize(sorted_df.withColumns(id_columns))
    partition_stats = materialized.groupBy("_part").agg(
        F.count("*").alias("_size"), F.max("_id").alias("_last")
    )
    offset = F.sum("_size").over(Window.orderBy("_part")) - col("_last")
    offsets = broadcast(partition_stats.select("_part", offset.alias("_shift")))
    position = (col("_id") + col("_shift")).alias(name)
    return materialized.join(offsets, "_part", "left").select(
        *map(named, sorted_df.columns), position
    )


def with_offset_value(
    df: DataFrame,
    column: str,
    offset: int,
    name: str,
    order: Order,
    groups: Sequence[str] = (),
    number: str = "row_number",
) -> DataFrame:
    """Add ``column`` from ``offset`` rows ahead, like ``lead`` or ``lag`` for groups of any size.

    Adds a per-group row number as ``number`` and self-joins on it, so the join cannot be skewed.
    """
    numbered = materialize(with_row_number(df, order, groups, number))
    shifted = numbered.select(
        *map(named, groups),
        (named(number) - offset).alias(number),
        named(column).alias(name)
    )
    return null_safe_join(numbered, shifted, [*groups, number], "left")


def first_row(df: DataFrame, order: Order) -> DataFrame:
    """Return the first row by ``order``, if any, without a full sort or shuffle."""
    return df.orderBy(*sort_columns(order)).limit(1)


def top_k_with_ties(df: DataFrame, key: SortKey, k: int) -> DataFrame:
    """Return the top ``k`` rows of a stored table by an integer ``key``, unsorted, with all ties.

    Only the key is fully scanned. Pushing down a filter on its ``k``-th value lets Parquet skip
    most data in the other columns, which ``orderBy`` and ``limit`` would decode for every row.
    """
    value = named(key.name)
    top_keys = df.select(value).orderBy(*sort_columns([key])).take(k)
    threshold = top_keys[-1][0] if top_keys else None
    if key.descending:
        return df if threshold is None else df.filter(value >= threshold)
    return df.filter(value.isNull() | (value <= lit(threshold)))


def rows_at(df: DataFrame, order: Order, indexes: Collection[int]) -> dict[int, Row]:
    """Collect the rows at the 0-based ``indexes``; negative indexes count from the end.

    Out-of-range indexes are omitted. ``order`` should identify rows uniquely.
    """
    if all(-_MAX_EDGE_ROWS <= index < _MAX_EDGE_ROWS for index in indexes):
        return _collect_edge_rows(df, order, indexes)
    return _collect_interior_rows(df, order, indexes)


def _with_sliced_row_number(df: DataFrame, name: str, slices: Slices) -> DataFrame:
    sliced = slices.place(df)
    numbered = slices.distribute(sliced).withColumn(
        name, F.row_number().over(slices.window)
    )
    return slices.shifted(numbered, name, sliced)


def _collect_edge_rows(
    df: DataFrame, order: Order, indexes: Collection[int]
) -> dict[int, Row]:
    def take_ordered(sort_order: Order, count: int) -> list[Row]:
        return df.orderBy(*sort_columns(sort_order)).take(count) if count > 0 else []

    rows_by_index = dict(enumerate(take_ordered(order, max(indexes, default=-1) + 1)))
    for offset, row in enumerate(
        take_ordered(reverse_order(order), -min(indexes, default=0)), start=1
    ):
        rows_by_index[-offset] = row
    return {index: rows_by_index[index] for index in indexes if index in rows_by_index}


def _collect_interior_rows(
    df: DataFrame, order: Order, indexes: Collection[int]
) -> dict[int, Row]:
    """Count rows per slice, then shuffle and sort only the slices containing a requested row."""
    slices = Slices.of(df, order)
    sliced = slices.place(df).withColumn(POSITION, col(POSITION)["slice"])
    sizes = dict(sliced.groupBy(POSITION).count().collect())
    offsets = list(
        accumulate((sizes.get(i, 0) for i in range(slices.n_slices)), initial=0)
    )

    def locate_row(index: int) -> tuple[int, int]:
        index %= slices.n_rows
        slice_id = bisect_right(offsets, index) - 1
        return slice_id, index - offsets[slice_id] + 1

    locations = {
        index: locate_row(index)
        for index in indexes
        if -slices.n_rows <= index < slices.n_rows
    }
    is_requested = lit(False)
    for slice_id, row_number in locations.values():
        is_requested |= (col(POSITION) == slice_id) & (col("_number") == row_number)
    slice_window = Window.partitionBy(POSITION).orderBy(*sort_columns(order))
    matches = (
        sliced.filter(
            col(POSITION).isin([slice_id for slice_id, _ in locations.values()])
        )
        .withColumn("_number", F.row_number().over(slice_window))
        .filter(is_requested)
        .select(POSITION, "_number", struct(*map(named, df.columns)))
    )
    rows_by_location = {
        (slice_id, row_number): row for slice_id, row_number, row in matches.collect()
    }
    return {index: rows_by_location[location] for index, location in locations.items()}
