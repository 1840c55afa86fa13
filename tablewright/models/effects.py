"""Decompose a response variable into the additive effects of two categorical factors."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    inline,
    lit,
    struct,
)
from pyspark.sql.types import StructType

from tablewright.functions.names import named
from tablewright.functions.numeric import constant_array
from tablewright.operators.joins import GroupJoin, null_safe_join
from tablewright.operators.results import ResultTooLarge, collect_all
from tablewright.plans.workspace import materialize
from tablewright.sources.local import table_from_rows

LOW_CARDINALITY_THRESHOLD = 10_000


@dataclass(frozen=True)
class TwoWayEffects:
    """The overall ``mean`` and, for each factor, a table of level, ``n_rows`` and ``effect``."""

    mean: float
    effects: dict[str, DataFrame]


@dataclass(frozen=True)
class TwoWayModel:
    """The model ``y = mean + effect of first + effect of second``, estimated by backfitting.

    Effects start at 0. Each sweep sets the effects of ``first`` to the per-level mean residual
    given the other factor, then does the same for ``second``. Null is treated as its own level.
    """

    first: str
    second: str
    sweeps: int
    few_levels: int = LOW_CARDINALITY_THRESHOLD

    def fit(self, df: DataFrame, y: Column) -> TwoWayEffects:
        """Fit the model to the rows where ``y`` is not null.

        Both factors may have any cardinality, but if ``first`` has at most ``few_levels`` levels,
        the sweeps need no join and shuffle very little data.
        """
        if self.sweeps < 1:
            raise ValueError("at least one sweep is needed")
        training_df = df.filter(y.isNotNull()).select(
            named(self.first),
            named(self.second),
            lit(1).alias("n_rows"),
            y.alias("_sum"),
        )
        try:
            levels = collect_all(
                training_df.groupBy(named(self.first)).agg(*_sum_aggregates()),
                self.few_levels,
            )
        except ResultTooLarge:
            return self._fit_by_joining(training_df)
        return self._fit_in_place(training_df, levels)

    def _fit_in_place(self, df: DataFrame, levels: Sequence[Row]) -> TwoWayEffects:
        """Materialize one row per level of ``second`` and pass ``first`` effects as a literal."""

        def build_level_table(columns_ddl: str, values: Sequence[tuple]) -> DataFrame:
            schema = StructType(
                [df.schema[self.first], *StructType.fromDDL(columns_ddl)]
            )
            rows = [(level[0], *value) for level, value in zip(levels, values)]
            return table_from_rows(df.sparkSession, rows, schema)

        level_ids = build_level_table(
            "_number int", [(level_id,) for level_id in range(len(levels))]
        )
        second_stats = materialize(
            null_safe_join(df, broadcast(level_ids), [self.first])
            .groupBy(named(self.second), "_number")
            .agg(*_sum_aggregates())
            .groupBy(named(self.second))
            .agg(
                *_sum_aggregates(),
                collect_list(struct("_number", "n_rows")).alias("_cells"),
            )
        )
        n_rows = sum(level.n_rows for level in levels)
        mean = sum(level["_sum"] for level in levels) / max(1, n_rows)

        def run_sweep(explained: dict[int, float]) -> tuple[list[float], DataFrame]:
            first_effects = [
                _compute_effect(
                    level["_sum"], level.n_rows, mean, explained.get(level_id, 0.0)
                )
                for level_id, level in enumerate(levels)
            ]
            effect_lookup = constant_array(first_effects)
            explained_by_first = aggregate(
                "_cells",
                lit(0.0),
                lambda acc, cell: acc + cell["n_rows"] * effect_lookup[cell["_number"]],
            )
            effect = _compute_effect(
                col("_sum"), col("n_rows"), mean, explained_by_first
            )
            return first_effects, second_stats.withColumn("effect", effect)

        first_effects, second_effects = run_sweep({})
        for _ in range(self.sweeps - 1):
            cells = second_effects.select("effect", inline("_cells"))
            first_effects, second_effects = run_sweep(
                dict(cells.groupBy("_number").agg(_weighted_effect_sum()).collect())
            )

        counts_and_effects = [
            (level.n_rows, effect) for level, effect in zip(levels, first_effects)
        ]
        effects = {
            self.first: build_level_table(
                "n_rows bigint, effect double", counts_and_effects
            ),
            self.second: second_effects.select(named(self.second), "n_rows", "effect"),
        }
        return TwoWayEffects(mean, effects)

    def _fit_by_joining(self, df: DataFrame) -> TwoWayEffects:
        """Materialize one row per pair of levels and alternately join each factor's effects."""
        factors = (self.first, self.second)
        cells = materialize(df.groupBy(*map(named, factors)).agg(*_sum_aggregates()))
        mean = cells.agg(F.sum("_sum") / F.sum("n_rows")).first()[0]

        def estimate_effects(
            factor: str, cells_with_other_effect: DataFrame
        ) -> DataFrame:
            effect = _compute_effect(
                F.sum("_sum"), F.sum("n_rows"), mean, _weighted_effect_sum()
            )
            by_level = cells_with_other_effect.groupBy(named(factor))
            return materialize(
                by_level.agg(F.sum("n_rows").alias("n_rows"), effect.alias("effect"))
            )

        initial_cells = cells.withColumn("effect", lit(0.0))
        effects = {
            factor: estimate_effects(factor, initial_cells) for factor in factors
        }
        joins = {
            factor: GroupJoin(cells, [factor], effects[factor]) for factor in factors
        }
        for step in range(1, 2 * self.sweeps):
            factor, other = factors[step % 2], factors[1 - step % 2]
            effects[factor] = estimate_effects(
                factor, joins[other].attach(effects[other].drop("n_rows"))
            )
        return TwoWayEffects(mean, effects)


def _compute_effect(total, n_rows, mean, explained):
    """Compute a level's effect from its sums, which may be scalars or columns."""
    return (total - n_rows * mean - explained) / n_rows


def _sum_aggregates() -> list[Column]:
    return [F.sum("n_rows").alias("n_rows"), F.sum("_sum").alias("_sum")]


def _weighted_effect_sum() -> Column:
    return F.sum(col("n_rows") * col("effect"))
