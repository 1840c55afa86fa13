"""Tests that sketch and sample estimates stay within their documented error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql.functions import col, desc, when

from tablewright.jobs.pay import estimates
from tablewright.jobs.quality.profiles import approx_distinct_counts
from tablewright.operators.sampling import sample_per_group
from tablewright.operators.sketches import (
    distinct_counts,
    frequent_values,
    approx_quantiles,
    with_approx_fraction_above,
)
from tablewright.sources.tables import load_table
from tests.helpers import query_duckdb, assert_rows_equal, get_physical_plan


@pytest.fixture(params=["large_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    rows = approx_distinct_counts(spark, data_dir).collect()
    assert [row.column_name for row in rows] == load_table(
        spark, data_dir, "staff"
    ).columns
    for name, count, estimate in rows:
        query = f"SELECT count({name}), count(DISTINCT {name}) FROM staff"
        [(n_values, exact)] = query_duckdb(data_dir, query)
        assert count == n_values
        assert abs(estimate - exact) <= 0.05 * exact


def test_approx_quartiles_are_observed_salaries_within_rank_error(spark, data_dir):
    salaries = dict(
        query_duckdb(
            data_dir,
            "SELECT department, list(salary) FROM staff WHERE salary NOT NULL GROUP BY 1",
        )
    )
    rows = estimates.approx_salary_quartiles(spark, data_dir).collect()
    assert Counter(row.department for row in rows) == Counter(salaries.keys())
    for department, n, *quartiles in rows:
        sorted_salaries = sorted(salaries[department])
        assert n == len(sorted_salaries) and quartiles == sorted(quartiles)
        for probability, value in zip((0.25, 0.5, 0.75), quartiles, strict=True):
            min_rank = bisect_left(sorted_salaries, value) + 1
            max_rank = bisect_right(sorted_salaries, value)
            assert min_rank <= max_rank
            assert (
                min_rank - (0.01 * n + 1)
                <= probability * n
                <= max_rank + (0.01 * n + 1)
            )


def test_approx_fraction_above_is_within_tolerance_and_non_increasing(spark, data_dir):
    rows = estimates.approx_salary_standing(spark, data_dir).collect()
    assert {row[:2] for row in rows} == set(
        query_duckdb(data_dir, "SELECT staff_id, salary FROM staff")
    )
    assert all((row.salary is None) == (row.share_higher is None) for row in rows)

    sorted_salaries = sorted(row.salary for row in rows if row.salary is not None)
    shares = sorted({row[1:] for row in rows if row.salary is not None})
    assert len(shares) == len(set(sorted_salaries))
    assert [share for _, share in shares] == sorted(
        (share for _, share in shares), reverse=True
    )
    for salary, share in shares:
        assert (
            abs(
                share
                - (1 - bisect_right(sorted_salaries, salary) / len(sorted_salaries))
            )
            <= 0.01
        )


def test_sketches_support_floating_point_values(spark):
    df = spark.range(1, 101).select((col("id") / 2).alias("x"))
    assert_rows_equal(approx_quantiles(df, "x", {"median": 0.5}), [(100, 25.0)])
    assert dict(with_approx_fraction_above(df, "x").collect())[37.5] == pytest.approx(
        0.25, abs=0.01
    )


def test_sketches_merge_across_partitions_without_coalesce(spark, as_if_large):
    df = spark.range(30_000, numPartitions=20).select(
        "id",
        when(col("id") >= 9_000, col("id") % 7).alias("few"),
        (col("id") % 3 == 0).alias("third"),
    )
    counts_df = distinct_counts(df)
    medians_df = approx_quantiles(df, "id", {"median": 0.5}, ["third"])
    assert [tuple(row) for row in counts_df.collect()] == [
        ("id", 30_000, pytest.approx(30_000, rel=0.03)),
        ("few", 21_000, 7),
        ("third", 30_000, 2),
    ]
    median = pytest.approx(15_000, abs=300)
    assert sorted(medians_df.collect()) == [
        (False, 20_000, median),
        (True, 10_000, median),
    ]
    for result_df in (counts_df, medians_df):
        assert "Coalesce" not in get_physical_plan(result_df)


def test_finds_frequent_values_followed_by_long_tail(spark):
    row_id = col("id")
    value = when(row_id < 1000, -1).when(row_id < 1999, -2).when(row_id >= 3000, row_id)
    df = spark.range(100_000, numPartitions=7).select(value.alias("v"))
    assert_rows_equal(frequent_values(df, "v", 0.01), [(-1, 1000), (None, 1001)])


def test_sampled_report_is_within_sampling_error(spark, data_dir):
    report_df = estimates.sampled_salary_report(spark, data_dir)
    sampled = {row.gender: row for row in report_df.collect()}
    exact = query_duckdb(
        data_dir,
        "SELECT gender, count(*), avg(salary), stddev_pop(salary), max(salary) - min(salary) "
        "FROM persons GROUP BY 1",
    )
    for gender, n, mean, stddev, salary_range in exact:
        if gender not in sampled:
            assert n < 200
            continue
        _, count, n_sampled, sampled_mean = sampled[gender]
        assert count % 10 == 0 and abs(count - n) <= 18 * math.sqrt(n) + 120
        if n_sampled == 0:
            assert sampled_mean is None
        else:
            assert (
                abs(sampled_mean - mean)
                <= 6 * stddev / math.sqrt(n_sampled) + 12 * salary_range / n_sampled
            )


def test_samples_up_to_20_rows_per_department_without_bias(spark, data_dir):
    ids = dict(
        query_duckdb(
            data_dir,
            "SELECT department, list_sort(list(staff_id)) FROM staff GROUP BY 1",
        )
    )
    sample = estimates.department_sample_preview(spark, data_dir).collect()
    assert len(set(sample)) == len(sample)
    assert {row[:6] for row in sample} <= set(
        query_duckdb(data_dir, "SELECT * FROM staff")
    )
    assert Counter(row.department for row in sample) == {
        k: min(20, len(v)) for k, v in ids.items()
    }
    assert all(row.department_rows == len(ids[row.department]) for row in sample)

    offsets = [
        (bisect_left(ids[row.department], row.staff_id) + 0.5) / row.department_rows
        - 0.5
        for row in sample
        if row.department_rows > 20
    ]
    assert abs(sum(offsets)) <= 2 * math.sqrt(len(offsets))


def test_sample_depends_on_seed_but_not_row_order(spark):
    input_df = spark.range(1000).withColumn("g", col("id") % 3)

    def sample(df, seed):
        return set(sample_per_group(df, 5, ["g"], "id", seed).collect())

    assert (
        sample(input_df, 1)
        == sample(input_df.orderBy(desc("id")).repartition(5), 1)
        != sample(input_df, 2)
    )
