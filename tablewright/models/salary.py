"""Predict a salary from age, job and department.

Log salary is modelled as a linear function of age plus a job effect and a department effect, each
fitted to the residuals of the preceding terms. The effects are kept in DataFrames because the
number of departments grows with the data.
"""

from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    expr,
    greatest,
    least,
    lit,
    log,
    regr_slope,
    stddev_pop,
    when,
    zeroifnull,
)

from tablewright.functions.aggregates import approximate_median, has_multiple_values
from tablewright.operators.joins import GroupJoin, sample_keys
from tablewright.plans.sizing import coalesce_to_max_tasks
from tablewright.plans.workspace import materialize

WORKING_AGES = (16, 100)

_FACTORS = ("job", "department")
# Pseudo-count that shrinks the effects of small groups towards 0.
_SHRINKAGE = 0.5
# Clip the age regression's residuals to this many standard deviations of log salary, to limit the
# influence of data entry errors such as a salary in cents or 9999999999.
_MAX_DEVIATIONS = 4.0


@dataclass(frozen=True)
class SalaryModel:
    """A fitted salary model. All fields except the median training salary are on the log scale."""

    age_line: Column
    effects: dict[str, DataFrame]
    lowest: float
    highest: float
    median_salary: float

    def predict(
        self, staff: DataFrame, output_col: str = "predicted_salary"
    ) -> DataFrame:
        """Add a prediction to every row, clamped to the range of the training salaries.

        Out-of-range ages are imputed with the mean age. Unseen jobs and departments contribute 0.
        """
        get_key_sample = cache(lambda: materialize(sample_keys(staff, _FACTORS)))
        df = staff.withColumn(output_col, self.age_line)
        for factor, effects in self.effects.items():
            df = GroupJoin(df, [factor], effects, get_key_sample).attach(effects)
            df = df.withColumn(output_col, col(output_col) + zeroifnull("effect")).drop(
                "effect"
            )
        return df.withColumn(
            output_col, exp(_clamp(col(output_col), self.lowest, self.highest))
        )


def fit_salary_model(staff: DataFrame) -> SalaryModel | None:
    """Fit the model to the rows with a positive salary, or return ``None`` if there are none."""
    training_df = staff.filter(col("salary") > 0)
    y = log("salary")
    age = when(col("age").between(*WORKING_AGES), col("age"))
    stats = (
        coalesce_to_max_tasks(training_df)
        .agg(
            approximate_median(col("salary")).alias("median"),
            avg(y).alias("mean"),
            stddev_pop(y).alias("deviation"),
            F.min(y).alias("lowest"),
            F.max(y).alias("highest"),
            zeroifnull(avg(age)).alias("mean_age"),
            when(has_multiple_values(age), regr_slope(y, age))
            .otherwise(0.0)
            .alias("slope"),
        )
        .first()
    )
    if stats.mean is None:
        return None

    age_line = stats.mean + zeroifnull(stats.slope * (age - stats.mean_age))
    max_residual = _MAX_DEVIATIONS * stats.deviation
    residual_sum = F.sum(_clamp(y - age_line, -max_residual, max_residual)).alias(
        "left"
    )
    cells = materialize(
        training_df.groupBy(*_FACTORS).agg(residual_sum, count("*").alias("n_rows"))
    )
    job_effects = _fit_factor_effects(cells, "job", col("left"))
    with_job_effects = GroupJoin(cells, ["job"], job_effects).attach(job_effects)
    department_effects = _fit_factor_effects(
        with_job_effects, "department", expr("left - n_rows * effect")
    )
    effects = {"job": job_effects, "department": department_effects}
    return SalaryModel(age_line, effects, stats.lowest, stats.highest, stats.median)


def _fit_factor_effects(cells: DataFrame, factor: str, residual: Column) -> DataFrame:
    effect = F.sum(residual) / (F.sum("n_rows") + _SHRINKAGE)
    return materialize(cells.groupBy(factor).agg(effect.alias("effect")))


def _clamp(value: Column, low: float, high: float) -> Column:
    return least(greatest(value, lit(low)), lit(high))
