"""Tests for physical plan properties that determine job performance on large tables."""

import re

import pytest

from tablewright.jobs import JOBS
from tests.helpers import get_physical_plan, plan_nodes_for_column


def columns_read(plan):
    return [
        re.findall(r"(\w+):", scan)
        for scan in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ]


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("high_earners", "GreaterThan(salary,3500)"),
        ("staff_jobs_over_25", "GreaterThan(age,25)"),
        ("products_over_100", "GreaterThan(price,100)"),
        ("salary_age_trend", "GreaterThan(salary,0)"),
        ("department_top_earners", "IsNotNull(salary)"),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, sample_dir, name, pushed):
    scans = re.findall(
        r"PushedFilters: .*", get_physical_plan(JOBS[name](spark, sample_dir))
    )
    assert scans and all(pushed in scan for scan in scans)


@pytest.mark.parametrize(
    ("name", "scans"),
    [
        ("table_row_counts", [[]] * 8),
        ("department_avg_salary", [["department", "salary"]]),
        ("department_describe", [["age", "department", "salary"]]),
        ("department_checks", [["staff_id", "age", "department", "salary"]]),
        ("expect_contains", [["gender", "salary"]]),
        ("json_file_checks", [["line_id", "file_name", "line"]]),
        ("company_salary_rank", [["staff_id", "salary"]]),
        ("department_row_number", [["staff_id", "department", "salary"]] * 2),
    ],
)
def test_jobs_prune_columns_and_avoid_redundant_scans(spark, sample_dir, name, scans):
    assert columns_read(get_physical_plan(JOBS[name](spark, sample_dir))) == scans


@pytest.mark.parametrize(
    "name",
    [
        "exact_squares",
        "staff_rule_violations",
        "approx_salary_standing",
        "people_json_load",
    ],
)
def test_row_wise_jobs_avoid_python_udfs_and_shuffles(spark, sample_dir, name):
    plan = get_physical_plan(JOBS[name](spark, sample_dir))
    assert "Exchange" not in plan and "Python" not in plan


@pytest.mark.parametrize("name", ["staff_sorted_by_age", "department_salary_rank"])
def test_full_rows_are_shuffled_and_sorted_once(spark, sample_dir, name):
    nodes = plan_nodes_for_column(JOBS[name](spark, sample_dir), "name")
    assert (nodes.count("Exchange"), nodes.count("Sort")) == (1, 1)


def test_job_ranking_shuffles_only_aggregated_rows(spark, sample_dir):
    ranked_df = JOBS["department_job_ranking"](spark, sample_dir)
    _, ranking_input = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", get_physical_plan(ranked_df)
    )
    assert re.findall(r"(\w+)#", ranking_input) == [
        "department",
        "job",
        "avg_salary",
        "count",
    ]
    assert "Exchange" not in plan_nodes_for_column(ranked_df, "salary")


def test_duplicate_count_shuffles_once_with_combined_string_key(spark, sample_dir):
    plan = get_physical_plan(JOBS["repeated_persons"](spark, sample_dir))
    (n_shuffled_columns,) = re.findall(r"Exchange\nInput \[(\d+)\]", plan)
    assert int(n_shuffled_columns) == len(["texts", "salary", "count"])
    assert "partial_count" in plan and len(columns_read(plan)) == 1


def test_sampled_rows_join_group_sizes_without_second_shuffle(spark, sample_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    sampled_df = JOBS["department_sample_preview"](session, sample_dir)
    assert (
        "SortMergeJoin" in get_physical_plan(sampled_df)
        and plan_nodes_for_column(sampled_df, "name").count("Exchange") == 1
    )


@pytest.mark.parametrize("name", ["json_schema_drift", "feed_delivery_checks"])
def test_raw_lines_are_not_shuffled(spark, sample_dir, as_if_large, name):
    assert "Exchange" not in plan_nodes_for_column(
        JOBS[name](spark, sample_dir), "line"
    )
