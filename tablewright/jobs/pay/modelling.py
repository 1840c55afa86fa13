"""Statistical models that explain and predict salaries."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, lit, log, when

from tablewright.functions.aggregates import approximate_median
from tablewright.jobs.catalog import job
from tablewright.jobs.terms import birth_year, has_valid_salary
from tablewright.models.bands import find_bands
from tablewright.models.clipping import clipped_means
from tablewright.models.effects import TwoWayModel
from tablewright.models.regression import adjusted_means, fit_lines
from tablewright.models.salary import WORKING_AGES, fit_salary_model
from tablewright.plans.barrier import with_column_once
from tablewright.plans.sizing import coalesce_to_max_tasks
from tablewright.plans.workspace import store
from tablewright.sources.tables import load_table

_PLAUSIBLE_BIRTH_YEARS = (1920, 2019)


@job
def clipped_salary_mean(
    spark: SparkSession, data_dir: str, deviations: float = 3.0, max_passes: int = 10
) -> DataFrame:
    """Compute the mean salary per job, removing outliers by iterative sigma clipping.

    Salaries entered in cents or as placeholders distort the raw mean. Each pass drops values more
    than ``deviations`` standard deviations from the current mean, until none are dropped or
    ``max_passes`` is reached.
    """
    staff = load_table(spark, data_dir, "staff")
    means = clipped_means(staff, "salary", ["job"], deviations, max_passes)
    return means.withColumnsRenamed({"passes": "rounds", "mean": "avg_salary"})


@job
def salary_bands(
    spark: SparkSession, data_dir: str, n_bands: int = 5, iterations: int = 10
) -> DataFrame:
    """Cluster the salaries in ``persons`` into bands using k-means instead of a fixed threshold.

    Only positive salaries are included. Centroids are initialised at exact quantiles, so the result
    is deterministic.
    """
    valid_persons = load_table(spark, data_dir, "persons").filter(has_valid_salary())
    bands = find_bands(valid_persons, "salary", n_bands, iterations)
    return bands.withColumnsRenamed({"min": "min_salary", "max": "max_salary"})


@job
def job_and_department_pay_factors(
    spark: SparkSession, data_dir: str, sweeps: int = 5
) -> DataFrame:
    """Estimate the multiplicative effect of each job and each department on salary.

    A salary is modelled as the geometric mean of all salaries times these two multipliers.
    """
    valid_staff = load_table(spark, data_dir, "staff").filter(has_valid_salary())
    fit = TwoWayModel("job", "department", sweeps).fit(valid_staff, log("salary"))
    factor_dfs = [
        effects.select(
            lit(factor).alias("factor"),
            col(factor).alias("level"),
            "n_rows",
            exp("effect").alias("multiplier"),
        )
        for factor, effects in fit.effects.items()
    ]
    return reduce(DataFrame.unionByName, factor_dfs)


@job
def salary_age_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each job's salary growth factor per year of age and its salary at age 40.

    Fits a linear regression of log salary on age for staff aged 16 to 100 with a positive salary.
    A job with no variance in age has no trend.
    """
    staff = load_table(spark, data_dir, "staff")
    valid_staff = staff.filter(has_valid_salary() & col("age").between(*WORKING_AGES))
    return fit_lines(valid_staff, log("salary"), col("age") - 40.0, ["job"]).select(
        "job",
        "n_rows",
        exp("slope").alias("yearly_factor"),
        exp("intercept").alias("salary_at_40"),
    )


@job
def age_adjusted_salary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean salaries by gender, controlling for birth year.

    Salary rises with age, so age confounds the unadjusted means. Only persons with a positive
    salary and a valid date of birth from 1920 to 2019 are included.
    """
    persons = load_table(spark, data_dir, "persons").filter(has_valid_salary())
    with_birth_year = with_column_once(persons, "year", birth_year())
    valid_persons = with_birth_year.filter(col("year").between(*_PLAUSIBLE_BIRTH_YEARS))
    return adjusted_means(
        valid_persons, col("salary"), col("year"), ["gender"]
    ).withColumnsRenamed(
        {"n_rows": "count", "mean": "avg_salary", "adjusted_mean": "adjusted_salary"}
    )


@job
def salary_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every salary from age, job and department, and print the test set error.

    Staff with a valid salary and an id divisible by 5 are held out as the test set.
    """
    is_holdout = col("staff_id") % 5 == 0
    split = (
        when(has_valid_salary() & is_holdout, "test")
        .when(has_valid_salary(), "train")
        .otherwise("unknown")
    )
    staff = load_table(spark, data_dir, "staff").withColumn("split", split)

    model = fit_salary_model(staff.filter(col("split") == "train"))
    if model is None:
        predicted = staff.withColumn("predicted_salary", lit(None).cast("double"))
    else:
        predicted = model.predict(staff)
    predicted = store(
        predicted.select("staff_id", "salary", "split", "predicted_salary"), "pay"
    )

    for predictor, error in compute_test_errors(
        predicted, model and model.median_salary
    ).items():
        print(f"median absolute test error: {predictor} {error}")
    return predicted


def compute_test_errors(
    predicted: DataFrame, constant: float | None
) -> dict[str, float | None]:
    """Return the median absolute test errors of the ``model`` and of a ``constant`` baseline.

    The medians have a rank error of at most 0.1%, and are None if the train or test set is empty.
    """
    predictions = {"model": col("predicted_salary"), "constant": lit(constant)}
    errors = [
        approximate_median(F.abs(col("salary") - prediction)).alias(name)
        for name, prediction in predictions.items()
    ]
    return (
        coalesce_to_max_tasks(predicted.filter("split = 'test'"))
        .agg(*errors)
        .first()
        .asDict()
    )
