import pytest
from pyspark.sql.functions import col, lit, nullif, when, xxhash64

from tablewright.operators.joins import (
    null_safe_join,
    outer_join_changes,
    with_group_values,
)
from tablewright.plans import sizing
from tablewright.sources.local import table_from_rows, table_from_values
from tests.helpers import (
    assert_rows_equal,
    largest_partition_fraction,
    get_physical_plan,
    plan_nodes_for_column,
)


@pytest.fixture(scope="module")
def rows(spark):
    """Return a DataFrame with 50% null keys, with auto-broadcast and AQE coalescing disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    join_key = when(col("id") % 2 == 1, col("id") % 101)
    return session.range(4000, numPartitions=16).withColumn("key", join_key)


def count_by_key(df):
    return df.groupBy("key").count().filter(~col("key").eqNullSafe(7))


def expected_join_rows(df):
    key_counts = dict(count_by_key(df).collect())
    return [(*row, key_counts.get(row.key)) for row in df.collect()]


def test_null_key_matches_null_but_not_empty_string(spark):
    left = table_from_values(spark, [None, "", "a"])
    right = table_from_rows(spark, [(None, 1), ("a", 2)], ["value", "n"])
    assert_rows_equal(
        null_safe_join(left, right, ["value"], "left"),
        [(None, 1), ("", None), ("a", 2)],
    )


def test_hash_collisions_do_not_cause_false_matches(spark):
    left = table_from_rows(spark, [("a", None), (None, "a")], ["x", "y"])
    assert left.select(xxhash64("x", "y")).distinct().count() == 1
    right = left.filter("x = 'a'").withColumn("n", lit(1))
    assert_rows_equal(
        null_safe_join(left, right, ["x", "y"], "left"),
        [("a", None, 1), (None, "a", None)],
    )


def test_zero_and_nan_keys_match_regardless_of_sign(spark):
    left = table_from_rows(
        spark, [(-0.0, "zero"), (float("nan"), "nan")], ["x", "label"]
    )
    right = table_from_rows(spark, [(0.0, 1), (-float("nan"), 2)], ["x", "n"])
    assert_rows_equal(
        null_safe_join(left, right, ["x"]).drop("x"), [("zero", 1), ("nan", 2)]
    )


def test_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError, match="bigint and int"):
        null_safe_join(spark.range(1), spark.sql("SELECT 0 AS id"), ["id"])


def test_small_lookup_table_is_broadcast(rows):
    joined_df = with_group_values(rows, count_by_key(rows), ["key"])
    assert "hashpartitioning" not in get_physical_plan(joined_df)
    assert_rows_equal(joined_df, expected_join_rows(rows))


def test_large_lookup_table_uses_sort_merge_join_and_splits_skewed_key(
    rows, as_if_large
):
    joined_df = with_group_values(rows, count_by_key(rows), ["key"])
    assert "SortMergeJoin" in get_physical_plan(joined_df)
    assert_rows_equal(joined_df, expected_join_rows(rows))
    assert largest_partition_fraction(joined_df) < 0.25


@pytest.mark.parametrize(("limit", "shuffles_table"), [(10**6, False), (10, True)])
def test_target_is_shuffled_only_when_changes_exceed_broadcast_limit(
    rows, monkeypatch, limit, shuffles_table
):
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", limit)
    changes_df = rows.sparkSession.range(3990, 4010).withColumn(
        "change", nullif("id", lit(4005))
    )
    joined_df = outer_join_changes(rows, changes_df, "id")
    assert ("Exchange" in plan_nodes_for_column(joined_df, "key")) == shuffles_table
    assert_rows_equal(joined_df, rows.join(changes_df, "id", "full").collect())


def test_broadcast_size_is_measured_in_bytes_not_rows(spark, monkeypatch):
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", 1000)
    assert sizing.fits_broadcast(table_from_values(spark, ["short", None]))
    assert not sizing.fits_broadcast(table_from_values(spark, ["long" * 300]))
    assert not sizing.fits_broadcast(table_from_values(spark, [["long"] * 300]))
