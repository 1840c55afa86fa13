"""Compare the models with row-by-row reference implementations in pure Python."""

import math
import statistics
from collections import defaultdict
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit, log

from tablewright.jobs.pay import modelling
from tablewright.models.bands import find_bands
from tablewright.models.clipping import clipped_means
from tablewright.models.effects import TwoWayModel
from tablewright.models.regression import adjusted_means
from tablewright.sources.local import table_from_rows, table_from_values
from tablewright.sources.tables import load_table
from tests.helpers import query_duckdb, assert_rows_equal, write_tables


def reference_sigma_clipping(data_dir):
    groups = query_duckdb(
        data_dir,
        "SELECT job, list(salary) FROM staff WHERE salary NOT NULL GROUP BY job",
    )
    for job, salaries in groups:
        retained, passes = salaries, 0
        while passes < 10 and len(retained) > 1:
            mean = Fraction(sum(retained), len(retained))
            variance = (sum(x * x for x in retained) - len(retained) * mean**2) / (
                len(retained) - 1
            )
            inliers = {x for x in set(retained) if (x - mean) ** 2 <= 9 * variance}
            if inliers == set(retained):
                break
            retained, passes = [x for x in retained if x in inliers], passes + 1
        yield job, passes, len(retained), len(salaries) - len(retained), sum(
            retained
        ) / len(retained)


def reference_salary_bands(salaries):
    if not salaries:
        return []
    sorted_salaries = sorted(salaries)
    centroids = [
        sorted_salaries[math.ceil((2 * b - 1) * len(sorted_salaries) / 10) - 1]
        for b in range(1, 6)
    ]
    for _ in range(10):
        clusters = [[] for _ in centroids]
        for salary in sorted_salaries:
            distances = [abs(salary - centroid) for centroid in centroids]
            clusters[distances.index(min(distances))].append(salary)
        centroids = [
            sum(c) / len(c) if c else centroid
            for c, centroid in zip(clusters, centroids)
        ]
    return [
        (band, float(centroid), len(c), min(c, default=None), max(c, default=None))
        for band, (centroid, c) in enumerate(zip(centroids, clusters), start=1)
    ]


def reference_factor_effects(data_dir):
    rows = query_duckdb(
        data_dir, "SELECT job, department, ln(salary) FROM staff WHERE salary > 0"
    )
    mean = sum(row[2] for row in rows) / max(1, len(rows))
    effects, counts = [{}, {}], [{}, {}]
    for factor_idx, other_idx in [(0, 1), (1, 0)] * 5:
        residuals = defaultdict(list)
        for row in rows:
            residuals[row[factor_idx]].append(
                row[2] - mean - effects[other_idx].get(row[other_idx], 0.0)
            )
        effects[factor_idx] = {
            level: statistics.fmean(values) for level, values in residuals.items()
        }
        counts[factor_idx] = {level: len(values) for level, values in residuals.items()}
    return [
        (factor, level, counts[factor_idx][level], math.exp(effect))
        for factor_idx, factor in enumerate(["job", "department"])
        for level, effect in effects[factor_idx].items()
    ]


def test_clipped_means(spark, any_dir):
    assert_rows_equal(
        modelling.clipped_salary_mean(spark, any_dir), reference_sigma_clipping(any_dir)
    )


def test_clipping_with_too_many_groups_to_broadcast(spark, awkward_dir, as_if_large):
    assert_rows_equal(
        modelling.clipped_salary_mean(spark, awkward_dir),
        reference_sigma_clipping(awkward_dir),
    )


def test_clipping_stops_at_max_passes(spark):
    values = [1] * 40 + [20**power for power in range(1, 6)]
    df = table_from_rows(
        spark, [(None, value) for value in values], "job string, pay bigint"
    )
    assert_rows_equal(
        clipped_means(df, "pay", ["job"], 3.0, 3), [(None, 3, 42, 3, 460 / 42)]
    )


def test_clipping_retains_values_at_exactly_three_sigma_regardless_of_other_groups(
    spark,
):
    cases = [(50_000, offset) for offset in range(100, 4001, 100)]
    cases += [
        (9_999_999_999, 1_000_000_007),
        (2**63 - 8, 7),
        (-(2**63) + 2**33, 2**33 - 1),
    ]
    rows = [
        (job, pay)
        for job, (mean, offset) in enumerate(cases)
        for pay in [mean - offset, *[mean] * 17, mean + offset]
    ]
    large_group_df = spark.range(2_000_001).select(
        lit(-1).alias("job"), col("id").alias("pay")
    )
    assert_rows_equal(
        clipped_means(
            table_from_rows(spark, rows, ["job", "pay"]).union(large_group_df),
            "pay",
            ["job"],
        ),
        [(job, 0, 19, 0, float(mean)) for job, (mean, _) in enumerate(cases)]
        + [(-1, 0, 2_000_001, 0, 1e6)],
    )


def test_clipping_handles_int64_min_and_max(spark):
    values = [2**63 - 1, -(2**63), 9_999_999_999, *[2999, 3001] * 20]
    df = table_from_rows(spark, [("a", value) for value in values], ["job", "pay"])
    assert_rows_equal(clipped_means(df, "pay", ["job"]), [("a", 2, 40, 3, 3000.0)])


def test_groups_in_same_partition_are_clipped_independently(spark, as_if_large):
    keys = [(team, grade) for team in ("a", "", None) for grade in (None, *range(20))]
    rows = [
        (*key, pay) for base, key in enumerate(keys) for pay in [base] * 12 + [10**6]
    ]
    means_df = clipped_means(table_from_rows(spark, rows, list("tgp")), "p", ["t", "g"])
    assert_rows_equal(
        means_df, [(*key, 1, 12, 1, float(base)) for base, key in enumerate(keys)]
    )


def test_salary_bands(spark, any_dir):
    salaries = [
        salary
        for (salary,) in query_duckdb(
            any_dir, "SELECT salary FROM persons WHERE salary > 0"
        )
    ]
    assert_rows_equal(
        modelling.salary_bands(spark, any_dir), reference_salary_bands(salaries)
    )


@pytest.mark.parametrize(
    "values", [[7], [5] * 20 + [9], [1, 2, 3, 4, 5, 6, 7, 8, 9, 10]]
)
def test_find_bands_assigns_ties_to_lowest_band_and_retains_empty_bands(
    spark, as_if_large, values
):
    assert_rows_equal(
        find_bands(table_from_values(spark, values), "value", 5, 10),
        reference_salary_bands(values),
    )


def test_pay_factors(spark, any_dir):
    assert_rows_equal(
        modelling.job_and_department_pay_factors(spark, any_dir),
        reference_factor_effects(any_dir),
    )


def test_effects_with_two_high_cardinality_factors(spark, tiny_dir, as_if_large):
    paid_staff_df = load_table(spark, tiny_dir, "staff").filter("salary > 0")
    fit = TwoWayModel("job", "department", sweeps=5, few_levels=1).fit(
        paid_staff_df, log("salary")
    )
    actual = [
        (factor, level, n_rows, math.exp(effect))
        for factor, effects_df in fit.effects.items()
        for level, n_rows, effect in effects_df.collect()
    ]
    assert_rows_equal(actual, reference_factor_effects(tiny_dir))


def test_means_are_unadjusted_when_covariate_is_constant_within_groups(spark):
    df = table_from_rows(
        spark, [("a", 1990, 10), ("a", 1990, 20), ("b", 1950, 99)], list("gxy")
    )
    adjusted_df = adjusted_means(df, col("y"), col("x"), ["g"])
    assert_rows_equal(adjusted_df, [("a", 2, 15.0, 15.0), ("b", 1, 99.0, 99.0)])


def test_predictions_outperform_median_baseline_on_test_split(
    spark, sample_dir, capsys
):
    rows = modelling.salary_prediction(spark, sample_dir).collect()
    baseline = statistics.median(row.salary for row in rows if row.split == "train")
    test_rows = [row for row in rows if row.split == "test"]
    model_error = statistics.median(
        abs(row.salary - row.predicted_salary) for row in test_rows
    )
    baseline_error = statistics.median(abs(row.salary - baseline) for row in test_rows)
    assert model_error <= 0.4 * baseline_error

    tokens = capsys.readouterr().out.replace(",", "").split()
    assert float(tokens[tokens.index("model") + 1]) == pytest.approx(
        model_error, rel=0.02
    )
    assert float(tokens[tokens.index("constant") + 1]) == pytest.approx(
        baseline_error, rel=0.02
    )


def test_every_row_has_split_and_positive_finite_prediction(spark, any_dir):
    rows = modelling.salary_prediction(spark, any_dir).collect()
    split_expr = "if(salary > 0, if(staff_id % 5 = 0, 'test', 'train'), 'unknown')"
    expected = query_duckdb(
        any_dir, f"SELECT staff_id, salary, {split_expr} FROM staff"
    )
    assert_rows_equal([row[:3] for row in rows], expected)
    assert all(0 < row.predicted_salary < math.inf for row in rows)


def test_held_out_salaries_do_not_leak_into_training(
    spark, tiny_dir, tmp_path, as_if_large
):
    salary_expr = "if(staff_id % 5 = 0 AND salary > 0, 1, salary)"
    staff = query_duckdb(
        tiny_dir, f"SELECT * REPLACE ({salary_expr} AS salary) FROM staff"
    )
    before_df = modelling.salary_prediction(spark, tiny_dir)
    after_df = modelling.salary_prediction(spark, write_tables(tmp_path, staff=staff))
    assert_rows_equal(after_df.drop("salary"), before_df.drop("salary").collect())


def test_prediction_scans_staff_at_most_five_times(
    spark, tiny_dir, as_if_large, monkeypatch
):
    staff_df = load_table(spark, tiny_dir, "staff")
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    instrumented_df = staff_df.mapInArrow(count_rows, staff_df.schema)
    monkeypatch.setattr(modelling, "load_table", lambda *_: instrumented_df)
    assert (
        len(modelling.salary_prediction(spark, tiny_dir).collect()) == staff_df.count()
    )
    assert 0 < rows_read.value <= 5 * staff_df.count()


def test_prediction_is_null_without_training_rows(spark, tmp_path):
    data_dir = write_tables(tmp_path, staff=[(5, "Ada", 30, "Clerk", "IT", 100)])
    assert_rows_equal(
        modelling.salary_prediction(spark, data_dir), [(5, 100, "test", None)]
    )
