"""Top-k rows per group, computed without shuffling the full table."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, least, lit, rank, struct, when

from tablewright.functions.names import named
from tablewright.operators.joins import null_safe_join
from tablewright.operators.ordering import Order, sorts_after, desc, group_window
from tablewright.operators.slicing import WORKING_COLUMNS, Slices
from tablewright.plans.sizing import SAMPLED_ROWS_PER_TASK, Workload
from tablewright.plans.workspace import materialize

_REFINEMENT_ROWS = 100_000


def first_rows(
    df: DataFrame, k: int, order: Order, groups: Sequence[str], name: str = "position"
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1.

    This takes a single scan: each input partition emits at most ``k`` rows per group, for any
    ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    numbered = df.withColumn(name, F.row_number().over(group_window(groups, order)))
    return numbered.filter(col(name) <= k)


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], recency_columns: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, ordering by ``recency_columns`` descending."""
    return first_rows(
        df, 1, [desc(name) for name in recency_columns], keys, "_place"
    ).drop("_place")


def top_ranks(
    df: DataFrame, k: int, order: Order, groups: Sequence[str], name: str = "rank"
) -> DataFrame:
    """Rank rows within each group and keep those with rank at most ``k``, including ties.

    Ties make the result unbounded, so a group with too many candidates for one task is ranked in
    slices.
    """
    candidates = Contenders.of(df, k, order, groups)
    is_top_k = col(name) <= k
    if not candidates.crowd_a_task:
        ranked = candidates.rows.withColumn(
            name, rank().over(group_window(groups, order))
        )
        return ranked.filter(is_top_k).withColumn(name, col(name).cast("bigint"))

    slices = Slices.of(df, order, groups)
    sliced = slices.place(candidates.rows)
    partitioned = slices.assign_tasks(sliced, spread_ties=True)
    local_top_k = partitioned.withColumn(name, rank().over(slices.window)).filter(
        is_top_k
    )
    return (
        slices.shifted(local_top_k, name, sliced)
        .filter(is_top_k)
        .drop(*WORKING_COLUMNS)
    )


@dataclass(frozen=True)
class Contenders:
    """Candidate ``rows`` for the top ``k`` of each group, including ties.

    A row that sorts after ``k`` sampled rows of its group cannot qualify, whichever rows were
    sampled. This prunes nearly all rows of large groups before sorting.
    """

    rows: DataFrame
    crowd_a_task: bool

    @classmethod
    def of(
        cls, df: DataFrame, k: int, order: Order, groups: Sequence[str]
    ) -> "Contenders":
        """Find the top-k candidates. Eagerly counts ``df`` and samples its key columns."""
        keys_df = df.select(
            *map(named, dict.fromkeys([*groups, *(key.name for key in order)]))
        )
        workload = Workload.of(keys_df)
        if workload.n_tasks == 1:
            return cls(df, crowd_a_task=False)

        refined_samples_per_task = (
            min(workload.n_rows // 100, _REFINEMENT_ROWS) // workload.n_tasks
        )
        samples_per_task = max(SAMPLED_ROWS_PER_TASK, refined_samples_per_task)
        thresholds = materialize(
            _estimate_top_k_thresholds(
                workload.sample(keys_df, samples_per_task), k, order, groups
            )
        )
        threshold = col("_bar")
        joined = null_safe_join(
            df, broadcast(thresholds.drop("_n_contenders")), groups, "left"
        )
        return cls(
            joined.filter(threshold.isNull() | ~sorts_after(order, threshold)).drop(
                "_bar"
            ),
            crowd_a_task=not thresholds.filter(
                col("_n_contenders") > samples_per_task
            ).isEmpty(),
        )


def _estimate_top_k_thresholds(
    sample: DataFrame, k: int, order: Order, groups: Sequence[str]
) -> DataFrame:
    """Return the ``k``-th sort key and the candidate count of each frequent group in ``sample``.

    Only groups with dozens of rows in a bounded sample are included, so this is safe to broadcast.
    """
    window = group_window(groups, order)
    row_number = col("_place")
    group_size = col("_size")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    counts = {
        "_place": F.row_number().over(window),
        "_n_contenders": count("*").over(window),
        "_size": count("*").over(full_window),
    }
    threshold = when(row_number == k, struct(*(named(key.name) for key in order)))
    return (
        sample.withColumns(counts)
        .filter(
            (row_number == least(group_size, lit(k)))
            & (2 * group_size >= SAMPLED_ROWS_PER_TASK)
        )
        .select(*map(named, groups), threshold.alias("_bar"), "_n_contenders")
    )
