"""Range partition boundaries, and a binary search that assigns each row to a range."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    from_json,
    get,
    lead,
    lit,
    ntile,
    octet_length,
    struct,
    to_json,
)
from pyspark.sql.types import ArrayType, StructType

from tablewright.functions.names import named
from tablewright.operators.ordering import Order, sorts_after, sort_columns
from tablewright.plans.barrier import with_codegen_barrier, with_column_once
from tablewright.plans.sizing import Workload, fits_plan
from tablewright.plans.workspace import materialize
from tablewright.sources.local import table_from_rows

MAX_CUT_BYTES = 64 * 1024 * 1024

_COMPARISONS_PER_STAGE = 12
_LOSSLESS_OPTIONS = {
    "mode": "FAILFAST",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class Cuts:
    """Range partition boundaries. ``keys`` are JSON objects of ``schema``, sorted by ``order``.

    A row's range depends only on its values, so task retries are deterministic. Small boundary
    lists are inlined in the plan as literals; larger ones are materialized and broadcast once.
    """

    spark: SparkSession
    order: Order
    schema: StructType
    keys: Sequence[str]

    @classmethod
    def draw(cls, df: DataFrame, order: Order, workload: Workload) -> "Cuts":
        """Pick evenly spaced boundaries from a bounded sample of ``df`` to balance the tasks.

        Boundaries that would exceed ``MAX_CUT_BYTES`` are downsampled, which gives larger ranges.
        """
        if workload.n_tasks == 1:
            return cls(df.sparkSession, order, df.schema, [])
        sort_window = Window.orderBy(*sort_columns(order))
        tile_window = Window.orderBy("_tile")
        full_window = tile_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        n_bytes = F.sum(octet_length("_key"))
        boundaries = (
            workload.sample(df)
            .withColumn("_tile", ntile(workload.n_tasks).over(sort_window))
            .withColumn("_ends_tile", lead("_tile").over(sort_window) != col("_tile"))
            .filter("_ends_tile")
            .select(
                "_tile",
                to_json(struct(*map(named, df.columns)), _LOSSLESS_OPTIONS).alias(
                    "_key"
                ),
            )
            .withColumn("_stride", ceil(n_bytes.over(full_window) * 2 / MAX_CUT_BYTES))
            .filter("_tile % _stride = 0")
            .withColumn("_bytes", n_bytes.over(tile_window))
            .filter(col("_bytes") <= MAX_CUT_BYTES)
        )
        return cls(
            df.sparkSession,
            order,
            df.schema,
            [row._key for row in sorted(boundaries.collect())],
        )

    @property
    def repeat(self) -> bool:
        """Whether any boundary is duplicated, meaning one key exceeds a task's share of rows."""
        return len(set(self.keys)) < len(self.keys)

    def with_cut(
        self, df: DataFrame, name: str, index: Column, first: int = 0, stride: int = 1
    ) -> DataFrame:
        """Add the boundary struct at 0-based ``first + stride * index``; null if out of range."""
        if self._stored is None:
            candidates_json = lit(f"[{','.join(self.keys[first::stride])}]")
            candidates = from_json(
                candidates_json, ArrayType(self.schema), _LOSSLESS_OPTIONS
            )
            return df.withColumn(name, get(candidates, index))
        boundaries = broadcast(self._stored.toDF("_cut_index", name))
        join_condition = first + stride * index == col("_cut_index")
        return df.join(boundaries, join_condition, "left").drop("_cut_index")

    def with_number_passed(self, df: DataFrame, name: str) -> DataFrame:
        """Add column ``name`` with the number of boundaries that sort strictly before the row.

        The binary search uses one projection per step to stay within codegen. Each step includes
        only the boundaries it can probe, so each boundary appears in the plan at most once.
        """
        branch, probe = col(name), col("_probe")
        is_after_probe = probe.isNotNull() & sorts_after(self.order, probe)
        steps_per_stage = max(1, _COMPARISONS_PER_STAGE // len(self.order))
        # Spark would plan a nested loop join if it knew the join key was constant.
        add_column = DataFrame.withColumn if self._stored is None else with_column_once
        df = add_column(df, name, lit(0))
        for step, power in enumerate(
            reversed(range(len(self.keys).bit_length())), start=1
        ):
            df = self.with_cut(
                df, "_probe", branch, first=2**power - 1, stride=2 * 2**power
            )
            df = df.withColumn(name, 2 * branch + is_after_probe.cast("int")).drop(
                "_probe"
            )
            if step % steps_per_stage == 0:
                df = with_codegen_barrier(df)
        return with_column_once(df, name, branch)

    @cached_property
    def _stored(self) -> DataFrame | None:
        if fits_plan(sum(map(len, self.keys))):
            return None
        keys_df = table_from_rows(
            self.spark, enumerate(self.keys), "index int, key string"
        )
        return materialize(
            keys_df.select("index", from_json("key", self.schema, _LOSSLESS_OPTIONS))
        )
