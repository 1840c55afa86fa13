"""Range-partition a table into slices of roughly equal size, regardless of group skew.

A window function processes each group in one task, or the whole table if it is unpartitioned.
Slicing removes that bottleneck. Rows are ordered by a hash of the group key and then by the
caller's sort order, and a small sample supplies evenly spaced range boundaries (``Cuts``). A large
group then spans many slices. Each slice is ranked in its own task, and the ranks are offset by the
group's row count in earlier slices. Sampling affects only load balancing, never the result.

``repartitionByRange`` is unsuitable here: it resamples its boundaries for every plan and does not
expose them, so counting rows per partition first would require materializing the sorted table.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tablewright.functions.hashing import row_salt
from tablewright.functions.names import named
from tablewright.operators.cuts import Cuts
from tablewright.operators.joins import null_safe_join
from tablewright.operators.ordering import (
    Order,
    matches_struct,
    asc,
    group_columns,
    sort_columns,
)
from tablewright.plans.sizing import Workload

POSITION = "_place"

_GROUP = "_group"
_TASK = "_task"
_SEGMENT = "_segment"
WORKING_COLUMNS = (_TASK, _SEGMENT, "_offset", "_total")


@dataclass(frozen=True)
class Slices:
    """A range partitioning of a table for a given sort order."""

    groups: Sequence[str]
    order: Order
    cuts: Cuts
    n_rows: int

    @classmethod
    def of(
        cls, df: DataFrame, order: Order, groups: Sequence[str] = (), wide: bool = False
    ) -> "Slices":
        """Count ``df`` and sample its key columns to choose the range boundaries."""
        hashed_df, full_order = _with_group_hash(df, order, groups)
        keys_df = hashed_df.select(
            *map(named, dict.fromkeys(key.name for key in full_order))
        )
        workload = Workload.of(keys_df, wide)
        return cls(
            groups, order, Cuts.draw(keys_df, full_order, workload), workload.n_rows
        )

    @property
    def n_slices(self) -> int:
        return len(self.cuts.keys) + 1

    def place(self, df: DataFrame) -> DataFrame:
        """Add the ``POSITION`` struct column.

        ``slice`` is the zero-based slice index. ``segment`` further separates the rows equal to
        the slice's upper boundary (``on_cut``): a key too frequent for one task is certain to be
        sampled as a boundary. ``divided`` flags the groups that contain a boundary, since only
        those can span multiple segments.
        """
        hashed_df, full_order = _with_group_hash(df, self.order, self.groups)
        hash_cols = [_GROUP] if self.groups else []
        index = col(POSITION)
        lower = col("_lower")
        upper = col("_upper")
        on_boundary = matches_struct([key.name for key in full_order], upper)
        position = struct(
            index.alias("slice"),
            (2 * index + on_boundary.cast("int")).alias("segment"),
            on_boundary.alias("on_cut"),
            (matches_struct(hash_cols, lower) | matches_struct(hash_cols, upper)).alias(
                "divided"
            ),
        )
        indexed_df = self.cuts.with_number_passed(hashed_df, POSITION)
        for name, boundary_index in (("_lower", index - 1), ("_upper", index)):
            indexed_df = self.cuts.with_cut(indexed_df, name, boundary_index)
        return indexed_df.withColumn(POSITION, position).drop(
            "_lower", "_upper", _GROUP
        )

    def assign_tasks(self, sliced_df: DataFrame, spread_ties: bool) -> DataFrame:
        """Assign each row to its slice's task; ``spread_ties`` salts boundary rows across tasks."""
        position = col(POSITION)
        task = position["slice"]
        if spread_ties:
            task = when(
                position["on_cut"], row_salt(sliced_df, lit(self.n_slices))
            ).otherwise(task)
        return sliced_df.withColumns({_TASK: task, _SEGMENT: position["segment"]}).drop(
            POSITION
        )

    def distribute(self, sliced_df: DataFrame, spread_ties: bool = False) -> DataFrame:
        """Shuffle the rows so that partition ``i`` holds slice ``i``."""
        return self.assign_tasks(sliced_df, spread_ties).repartitionById(
            self.n_slices, _TASK
        )

    @property
    def window(self) -> WindowSpec:
        """The window partitioned by group, segment and task, and sorted by ``order``."""
        group_cols = group_columns(self.groups)
        return Window.partitionBy(*group_cols, _SEGMENT, _TASK).orderBy(
            *sort_columns(self.order)
        )

    def with_offsets(
        self, ranked_df: DataFrame, sliced_df: DataFrame, weight: Column
    ) -> DataFrame:
        """Add each group's weight in earlier segments (``_offset``) and overall (``_total``).

        ``window`` cannot compute these across segments. Groups that are not ``divided`` get an
        offset of 0 and a null total. The offsets table has at most three rows per slice, so it is
        safe to broadcast.
        """
        if self.n_slices == 1:
            return ranked_df.withColumns(
                {"_offset": lit(0).cast("bigint"), "_total": lit(None)}
            )
        group_cols = [named(name) for name in self.groups]
        segment_sizes_df = (
            sliced_df.filter(col(POSITION)["divided"])
            .groupBy(*group_cols, col(POSITION)["segment"].alias(_SEGMENT))
            .agg(F.sum(weight).alias("_size"))
        )
        group_window = Window.partitionBy(*group_cols)
        offsets_df = segment_sizes_df.select(
            *group_cols,
            _SEGMENT,
            (F.sum("_size").over(group_window.orderBy(_SEGMENT)) - col("_size")).alias(
                "_offset"
            ),
            F.sum("_size").over(group_window).alias("_total"),
        )
        joined_df = null_safe_join(
            ranked_df, broadcast(offsets_df), [*self.groups, _SEGMENT], "left"
        )
        return joined_df.withColumn("_offset", zeroifnull("_offset"))

    def shifted(
        self, ranked_df: DataFrame, name: str, sliced_df: DataFrame
    ) -> DataFrame:
        """Offset the rank or row number in ``name`` from ``window``-local to group-wide."""
        offset_df = self.with_offsets(ranked_df, sliced_df, weight=lit(1))
        return offset_df.withColumn(name, col(name) + col("_offset"))

    def in_order(self, ranked_df: DataFrame) -> DataFrame:
        """Sort within partitions. This is free after an ungrouped ``window``, which sorts alike."""
        return ranked_df.sortWithinPartitions(
            _SEGMENT, _TASK, *sort_columns(self.order)
        )


def _with_group_hash(
    df: DataFrame, order: Order, groups: Sequence[str]
) -> tuple[DataFrame, Order]:
    """Add a hash of the group key, if there is one, and prepend it to the sort order.

    Hashing keeps the boundaries small regardless of key size. Groups whose hashes collide share
    slices, but ``Slices.window`` still separates them.
    """
    if not groups:
        return df, order
    return df.withColumn(_GROUP, xxhash64(*map(named, groups))), [asc(_GROUP), *order]
