"""Approximate salary statistics from sketches and samples."""

from pyspark.sql import DataFrame, SparkSession

from tablewright.jobs.catalog import job
from tablewright.operators.sampling import sample_per_group, sampled_means
from tablewright.operators.sketches import (
    frequent_values,
    approx_quantiles,
    with_approx_fraction_above,
)
from tablewright.sources.tables import load_table

DEFAULT_SEED = 42


@job
def approx_salary_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate salary quartiles per department, with a rank error of at most 1%.

    Each quartile is an actual salary in the department. Departments without salaries are omitted.
    """
    staff = load_table(spark, data_dir, "staff")
    quartiles = approx_quantiles(
        staff, "salary", {"p25": 0.25, "p50": 0.5, "p75": 0.75}, ["department"]
    )
    return quartiles.withColumnRenamed("count", "n_salaries")


@job
def approx_salary_standing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fraction of salaries above each staff member's salary, to within 0.01.

    Unlike an exact rank, this never needs a shuffle, regardless of salary cardinality.
    """
    staff = load_table(spark, data_dir, "staff").select("staff_id", "salary")
    return with_approx_fraction_above(staff, "salary")


@job
def approx_large_departments(
    spark: SparkSession, data_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Find departments with at least ``min_share`` of all staff, without counting the small ones.

    These are the hot keys that would skew an aggregation or ranking. The sketch only selects
    candidates; their counts are exact.
    """
    heavy_hitters = frequent_values(
        load_table(spark, data_dir, "staff"), "department", min_share
    )
    return heavy_hitters.withColumnRenamed("count", "approx_count")


@job
def sampled_salary_report(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Estimate head count and mean salary per gender from a 10% random sample of ``persons``.

    Intended as a quick preview of the full report. Rare genders may be missing from the sample.
    """
    persons = load_table(spark, data_dir, "persons")
    return sampled_means(persons, "salary", ["gender"], 0.1, seed).withColumnsRenamed(
        {"n_sampled": "n_sampled_salaries", "approx_mean": "approx_avg_salary"}
    )


@job
def department_sample_preview(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED, n_rows: int = 20
) -> DataFrame:
    """Sample ``n_rows`` staff per department for a more representative preview than the first rows.

    Smaller departments are returned in full. The sample is deterministic for a given ``seed``,
    regardless of row order.
    """
    staff = load_table(spark, data_dir, "staff")
    sample = sample_per_group(staff, n_rows, ["department"], "staff_id", seed)
    return sample.withColumnRenamed("group_rows", "department_rows")
