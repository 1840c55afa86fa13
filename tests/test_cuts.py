"""Tests that range boundaries respect a byte limit and long ones are not inlined in the plan."""

import pytest
from pyspark.sql.functions import col, desc, floor, format_string, rpad, when

from tablewright.operators import cuts
from tablewright.operators.ordering import asc
from tablewright.operators.ranking import sorted_with_position, with_position
from tablewright.operators.slicing import POSITION, Slices
from tablewright.plans import sizing
from tests.helpers import get_physical_plan


def make_labels(spark, n_rows, length):
    """Return distinct labels that sort in id order, with every twentieth padded to ``length``."""
    padded_id = format_string("%06d", "id")
    label = when(col("id") % 20 == 1, rpad(padded_id, length, "x")).otherwise(padded_id)
    return spark.range(n_rows).withColumn("label", label)


@pytest.fixture
def tiny_tasks(monkeypatch):
    monkeypatch.setattr(sizing, "MIN_ROWS_PER_TASK", 1)
    monkeypatch.setattr(sizing, "MAX_ROWS_PER_TASK", 1)


def test_plan_size_does_not_grow_with_label_length_at_max_slices(spark, tiny_tasks):
    plan_sizes = []
    for length in (10, 4_000):
        df = make_labels(spark, 2 * sizing.DEFAULT_MAX_TASKS, length)
        slices = Slices.of(df, [asc("label")])
        sliced_df = slices.place(df)
        assert slices.n_slices == sizing.DEFAULT_MAX_TASKS
        assert (
            sliced_df.filter(col(POSITION)["slice"] != floor(col("id") / 2)).count()
            == 0
        )
        plan_sizes.append(len(get_physical_plan(sliced_df)))
    assert plan_sizes[1] < 1.1 * plan_sizes[0] < 100_000


def test_boundaries_are_downsampled_to_fit_byte_limit(spark, tiny_tasks, monkeypatch):
    monkeypatch.setattr(cuts, "MAX_CUT_BYTES", 1_500)
    df = make_labels(spark, 100, 300)
    assert 0 < sum(map(len, Slices.of(df, [asc("label")]).cuts.keys)) <= 1_500
    sorted_rows = sorted_with_position(df, [asc("label")]).collect()
    assert [(row.position, row.id) for row in sorted_rows] == list(
        enumerate(range(100), start=1)
    )


def test_max_tasks_is_configurable(spark, tiny_tasks):
    session = spark.newSession()
    session.conf.set(sizing.MAX_TASKS_SETTING, "20000")
    assert sizing.Workload.of(session.range(50_000)).n_tasks == 20_000


def test_sorted_rows_are_numbered_consecutively_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbered_df = with_position(session.range(500).orderBy(desc("id")))
    assert [tuple(row) for row in numbered_df.collect()] == [
        (500 - n, n) for n in range(1, 501)
    ]
