"""Mix data sources using weights that vary over the course of training.

A *schedule* defines a source's weight at evenly spaced time points from the start to the end of
training, with linear interpolation in between. Its integral determines how many words the source
contributes. Each source's documents are shuffled with a seed and repeated in that order every
epoch. A document is scheduled at the time when the source's cumulative demand, in words, reaches
the document's midpoint. That time has a closed-form solution per row, so no sequential sampler is
needed.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    element_at,
    floor,
    greatest,
    isnull,
    least,
    lit,
    posexplode,
    sequence,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tablewright.functions.names import named
from tablewright.llm.expressions import nested_literal, content_hash, let, word_count
from tablewright.llm.running_totals import with_exclusive_running_total
from tablewright.operators.joins import null_safe_join, with_group_values
from tablewright.plans.sizing import shuffle_partitions
from tablewright.plans.workspace import materialize, store
from tablewright.sources.local import table_from_rows

Schedule = Sequence[float]


@dataclass(frozen=True)
class Curriculum:
    """A training plan: which documents are sampled, how many times and in what order.

    ``placements`` has one row per input row: ``doc_id``, ``source``, ``size`` in words, the
    source's ``source_size`` and ``target``, and ``positions``. That array has one entry for each
    time the document is sampled: the number of words, out of ``n_words`` in total, scheduled before
    its midpoint.
    """

    docs: DataFrame
    placements: DataFrame
    n_words: float

    def in_training_order(self) -> DataFrame:
        """Return one row per use of a document, sorted, with ``epoch`` and ``position`` added.

        Positions are uniformly distributed in words by construction, so range partitioning does not
        need to sample the data.
        """
        passthrough_cols = [
            named(name) for name in self.docs.drop("epoch", "position").columns
        ]
        rows = self.docs.select(
            _doc_identity(self.docs), struct(*passthrough_cols).alias("row")
        )
        if (
            not self.placements.groupBy("identity")
            .count()
            .filter("count > 1")
            .isEmpty()
        ):
            # Spark's skew join optimization applies only if neither side ends in an aggregation.
            rows = materialize(rows.dropDuplicates(["identity"]))
        samples = self.placements.select(
            "identity", posexplode("positions").alias("epoch", "position")
        )
        n_partitions = shuffle_partitions(self.docs.sparkSession)
        partition_id = floor(col("position") * (n_partitions / max(self.n_words, 1.0)))
        return (
            samples.join(rows, "identity")
            .repartitionById(
                n_partitions, least(partition_id, lit(n_partitions - 1)).cast("int")
            )
            .sortWithinPartitions("position", "identity")
            .select("row.*", "epoch", "position")
        )


def plan_curriculum(
    docs: DataFrame,
    schedules: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
) -> Curriculum:
    """Plan a data mix with ``budget`` times the word count of ``docs``.

    ``docs`` must have ``doc_id``, ``text`` and ``source`` columns. ``schedules`` comes from
    ``named_schedules`` or ``rotating_schedules``. The budget is allocated to sources in proportion
    to their schedule integrals. Each source is capped at ``max_epochs`` times its size, and the
    excess is redistributed to the others. Documents are never split, so a source misses its target
    by at most half a document. The plan is independent of input partitioning and row order.

    A null source is treated like any other, and sources without a schedule are not sampled. Null
    and blank texts have size 0 and are never sampled; long texts are not truncated. Duplicate rows
    and rows with null or duplicate ids each count as a separate document. Empty input produces an
    empty plan. Extra columns are passed through to the training order, where existing ``epoch`` and
    ``position`` columns are overwritten.
    """
    if budget < 0 or max_epochs < 1:
        raise ValueError(
            "budget must not be negative, and max_epochs must be at least 1"
        )
    size = word_count(col("text")).alias("size")
    doc_sizes = store(
        docs.select(_doc_identity(docs), "source", size), "document-sizes"
    )
    sources = materialize(_with_targets(doc_sizes, schedules, budget, max_epochs))
    total_rates = _total_demand_rate(sources)

    doc_offsets = with_exclusive_running_total(
        doc_sizes.withColumn("turn", xxhash64(lit(seed), "identity.doc_id")),
        "words_before",
        col("size"),
        order=["turn"],
        tie_breakers=["identity"],
        groups=["source"],
    )
    midpoints = transform(
        sequence(lit(0), lit(max_epochs - 1)),
        lambda epoch: epoch * col("source_size")
        + col("words_before")
        + col("size") / 2,
    )
    sampled_midpoints = F.filter(
        midpoints, lambda x: (x < col("target")) & (col("size") > 0)
    )

    def to_global_position(midpoint: Column) -> Column:
        scheduled_time = _time_at_demand(col("pace"), col("demand"), midpoint)
        return let(
            scheduled_time, lambda time: _cumulative_demand_at(total_rates, time)
        )

    placements = with_group_values(doc_offsets, sources, ["source"]).select(
        "identity",
        "identity.doc_id",
        "source",
        "size",
        "source_size",
        "target",
        transform(sampled_midpoints, to_global_position).alias("positions"),
    )
    return Curriculum(
        docs, placements, sum(total_rates) - (total_rates[0] + total_rates[-1]) / 2
    )


def named_schedules(
    spark: SparkSession, schedules: Mapping[str | None, Schedule]
) -> DataFrame:
    """Build a schedules DataFrame from a mapping of source name to schedule."""
    rows = zip(schedules, _validate_schedules(list(schedules.values())))
    return table_from_rows(spark, rows, "source string, schedule array<double>")


def rotating_schedules(docs: DataFrame, schedules: Sequence[Schedule]) -> DataFrame:
    """Assign ``schedules`` round-robin to the sources in ``docs``.

    Sources are sorted by code point, with null last.
    """
    choices = nested_literal(_validate_schedules(schedules), "array<array<double>>")
    sources = materialize(
        docs.select("source", isnull("source").alias("unnamed")).distinct()
    )
    numbered = with_exclusive_running_total(
        sources, "number", lit(1), order=["unnamed", "source"]
    )
    schedule_index = (col("number") % len(schedules)).cast("int")
    return numbered.select("source", choices[schedule_index].alias("schedule"))


def _validate_schedules(schedules: Sequence[Schedule]) -> list[list[float]]:
    if len({len(schedule) for schedule in schedules}) != 1 or len(schedules[0]) < 2:
        raise ValueError("all schedules need the same number of weights, at least two")
    if not all(
        0 <= weight < float("inf") for schedule in schedules for weight in schedule
    ):
        raise ValueError("weights must be finite and not negative")
    return [[float(weight) for weight in schedule] for schedule in schedules]


def _doc_identity(docs: DataFrame) -> Column:
    return struct("doc_id", content_hash(docs).alias("content")).alias("identity")


def _with_targets(
    doc_sizes: DataFrame, schedules: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Compute each source's target, plus its demand rate and cumulative demand per time point."""
    weight = col("weight")
    max_words = col("source_size") * float(max_epochs)
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = materialize(
        null_safe_join(source_sizes, schedules, ["source"], "left")
        .withColumn("integral", _integrate_schedule(col("schedule")))
        .withColumn("weight", zeroifnull(element_at("integral", -1)))
    )
    words_per_weight = _solve_words_per_weight(sources, budget, max_words)
    scale = try_divide("target", weight)
    return sources.withColumn(
        "target", least(max_words, weight * words_per_weight)
    ).select(
        "source",
        "source_size",
        "target",
        transform("schedule", lambda value: value * scale).alias("pace"),
        transform("integral", lambda value: value * scale).alias("demand"),
    )


def _solve_words_per_weight(
    sources: DataFrame, budget: float, max_words: Column
) -> float:
    """Solve for the number of words per unit of weight by water-filling.

    The estimate increases until the sources below ``max_words`` absorb the remaining budget.
    """
    estimate = 0.0
    while True:
        is_capped = max_words <= col("weight") * estimate
        remaining_words = budget * F.sum("source_size") - F.sum(
            when(is_capped, max_words).otherwise(0.0)
        )
        remaining_weight = F.sum(when(~is_capped, col("weight")))
        next_estimate = sources.agg(
            try_divide(remaining_words, remaining_weight)
        ).first()[0]
        if next_estimate is None or next_estimate <= estimate * (1 + 1e-12):
            return estimate
        estimate = next_estimate


def _total_demand_rate(sources: DataFrame) -> list[float]:
    """Sum the demand rates, in words per interval, across all sources at each time point."""
    rates = (
        sources.select(posexplode("pace")).groupBy("pos").agg(zeroifnull(F.sum("col")))
    )
    return [rate for _, rate in sorted(rates.collect())] or [0.0, 0.0]


def _integrate_schedule(schedule: Column) -> Column:
    """Return the cumulative trapezoidal integral of a schedule, with time points one unit apart."""

    def integrate_to(value: Column, index: Column) -> Column:
        total = aggregate(
            F.slice(schedule, 1, index + 1), lit(0.0), lambda acc, x: acc + x
        )
        return total - (schedule[0] + value) / 2

    return transform(schedule, integrate_to)


def _time_at_demand(
    rates: Column, cumulative_demand: Column, n_words: Column
) -> Column:
    """Return the time at which a source's cumulative demand reaches ``n_words``.

    Cumulative demand is quadratic within each interval, so this solves a quadratic equation.
    """

    def solve_in_interval(interval: Column) -> Column:
        start_rate = rates[interval]
        slope = rates[interval + 1] - rates[interval]
        remaining = n_words - cumulative_demand[interval]
        end_rate = sqrt(
            greatest(start_rate * start_rate + 2 * slope * remaining, lit(0.0))
        )
        return interval + 2 * remaining / (start_rate + end_rate)

    n_points_before = F.size(
        F.filter(cumulative_demand, lambda demand: demand < n_words)
    )
    return let(
        least(n_points_before, F.size(cumulative_demand) - 1) - 1, solve_in_interval
    )


def _cumulative_demand_at(rates: Sequence[float], time: Column) -> Column:
    """Return the cumulative demand in words at ``time`` for the given demand rates."""
    rate_array = nested_literal(list(rates), "array<double>")
    interval = least(floor(time), lit(len(rates) - 2)).cast("int")
    start_rate = rate_array[interval]
    slope = rate_array[interval + 1] - rate_array[interval]
    elapsed = time - interval
    return _integrate_schedule(rate_array)[interval] + elapsed * (
        start_rate + slope * elapsed / 2
    )
