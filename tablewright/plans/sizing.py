"""Size-based heuristics for parallelism, sampling and broadcast joins."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    floor,
    lit,
    octet_length,
    spark_partition_id,
    zeroifnull,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from tablewright.functions.names import named

MIN_ROWS_PER_TASK = 4_000
MAX_ROWS_PER_TASK = 2_000_000
# Caps the task count, which bounds all samples and boundary tables. Past it, tasks get larger.
MAX_TASKS_SETTING = "spark.tablewright.maxTasks"
DEFAULT_MAX_TASKS = 16_384
# This sample size keeps task sizes within about 1/8 of each other.
SAMPLED_ROWS_PER_TASK = 64
BROADCAST_BYTES = 32 * 1024 * 1024
# Literals in a query plan are serialized with every task.
PLAN_CONSTANT_BYTES = 32 * 1024
# Repartition a scan if it uses at most this fraction of the cores.
IDLE_SCAN_SHARE = 0.5
# A two-stage merge with this fan-in covers a million partitions.
SKETCHES_PER_MERGE = 1024

# Small sorts are faster per row, so give each core several tasks this size before enlarging them.
_FAST_SORT_MAX_ROWS = 150_000
_TASKS_PER_CORE = 8
_SAMPLE_SEED = 7
_BYTES_PER_CELL = 8


@dataclass(frozen=True)
class Workload:
    """A table's row count and the number of tasks that should process it."""

    n_rows: int
    n_tasks: int

    @classmethod
    def of(cls, df: DataFrame, wide: bool = False) -> "Workload":
        """Count ``df`` and plan a few tasks per core, adjusted to keep task sizes reasonable.

        Row count is a poor proxy for the size of ``wide`` rows, such as documents, so their target
        task count is at least the session's number of shuffle partitions.
        """
        n_rows = df.count()
        n_cores = df.sparkSession.sparkContext.defaultParallelism
        tasks_per_core = min(
            max(1, n_rows // (n_cores * _FAST_SORT_MAX_ROWS)), _TASKS_PER_CORE
        )
        target_tasks = max(
            tasks_per_core * n_cores, math.ceil(n_rows / MAX_ROWS_PER_TASK)
        )
        if wide:
            target_tasks = max(target_tasks, shuffle_partitions(df.sparkSession))
        task_limit = min(max_tasks(df.sparkSession), n_rows // MIN_ROWS_PER_TASK)
        return cls(n_rows, max(1, min(target_tasks, task_limit)))

    def sample(
        self, df: DataFrame, rows_per_task: int = SAMPLED_ROWS_PER_TASK
    ) -> DataFrame:
        """Sample about ``rows_per_task`` rows for each task, capped at twice the target size."""
        target_rows = rows_per_task * self.n_tasks
        fraction = min(1.0, target_rows / max(self.n_rows, 1))
        return df.sample(fraction=fraction, seed=_SAMPLE_SEED).limit(2 * target_rows)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, assumed to be sized for its largest table."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def max_tasks(spark: SparkSession) -> int:
    """Return ``MAX_TASKS_SETTING`` if set, else the max of the default and shuffle partitions."""
    configured = spark.conf.get(MAX_TASKS_SETTING, None)
    return (
        int(configured)
        if configured
        else max(DEFAULT_MAX_TASKS, shuffle_partitions(spark))
    )


def coalesce_to_max_tasks(df: DataFrame) -> DataFrame:
    """Coalesce ``df`` to at most ``max_tasks`` partitions, without a shuffle.

    Use this for sketches that Spark does not expose, where a single task has to merge them all.
    """
    return df.coalesce(max_tasks(df.sparkSession))


def partition_bucket_id() -> Column:
    """Return a bucket ID shared by each run of ``SKETCHES_PER_MERGE`` consecutive partitions."""
    return floor(spark_partition_id() / SKETCHES_PER_MERGE)


def repartition_if_small(df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan across all cores before expensive per-row work if most would be idle.

    Spark splits large files automatically, so this only ever shuffles tables of a few megabytes.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    is_small = 0 < df.rdd.getNumPartitions() <= IDLE_SCAN_SHARE * n_cores
    return df.repartition(n_cores, named(key)) if is_small else df


def fits_task(n_rows: int) -> bool:
    """Return whether ``n_rows`` is within the row limit for a single task."""
    return n_rows <= MAX_ROWS_PER_TASK


def fits_plan(n_bytes: int) -> bool:
    """Return whether a literal of ``n_bytes`` is small enough to inline in a query plan."""
    return n_bytes <= PLAN_CONSTANT_BYTES


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is small enough to broadcast. Triggers a full scan."""
    row_bytes = sum(
        (_estimate_cell_bytes(field) for field in df.schema), lit(_BYTES_PER_CELL)
    )
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast join hint to ``df`` if ``fits_broadcast``; otherwise return it unchanged."""
    return broadcast(df) if fits_broadcast(df) else df


def _estimate_cell_bytes(field: StructField) -> Column:
    value = named(field.name)
    if not isinstance(field.dataType, AtomicType):
        value = value.cast("string")
    elif not isinstance(field.dataType, (StringType, BinaryType)):
        return lit(_BYTES_PER_CELL)
    return zeroifnull(octet_length(value)) + _BYTES_PER_CELL
