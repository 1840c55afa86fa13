from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from tablewright.operators.leaders import get_latest_per_key
from tablewright.sources.local import table_from_rows
from tablewright.sources.versioned import VersionedTable
from tests.helpers import assert_rows_equal, get_physical_plan

SCHEMA = "key string, at bigint"


@pytest.fixture
def rows(spark):
    return lambda *values: table_from_rows(spark, values, SCHEMA)


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path / "table"), SCHEMA)


def test_new_table_is_empty(table):
    assert not table.exists()
    assert table.read().columns == ["key", "at"]
    assert table.read().isEmpty()


def test_reads_have_snapshot_isolation(table, rows):
    table.add(rows(("a", 1)))
    table.add(rows(("b", 2)))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("at", col("at") + 10))
    assert_rows_equal(snapshot_df, [("a", 1), ("b", 2)])
    assert_rows_equal(table.read(), [("a", 11), ("b", 12)])


def test_adding_the_same_version_is_idempotent(table, rows):
    assert table.add(rows(("a", 1)), version=0)
    assert not table.add(rows(("a", 1)), version=0)
    assert_rows_equal(table.read(), [("a", 1)])


def test_writer_restarting_from_version_zero_raises(table, rows):
    for version in range(2):
        table.add(rows(("a", version)), version)
    with pytest.raises(ValueError, match="past version 0"):
        table.add(rows(("b", 0)), version=0)


def test_failed_write_is_not_visible_and_can_be_retried(spark, table, rows):
    failing_df = spark.range(8).select(
        lit("x").alias("key"),
        when(col("id") == 7, raise_error("lost")).otherwise(col("id")).alias("at"),
    )
    with pytest.raises(Exception, match="lost"):
        table.add(failing_df, version=0)
    assert not table.exists()
    assert table.add(rows(("a", 1)), version=0)
    assert_rows_equal(table.read(), [("a", 1)])


def test_upserts_are_merged_on_read_and_periodically_compacted(spark, tmp_path, rows):
    table = VersionedTable(
        spark,
        str(tmp_path),
        SCHEMA,
        lambda df: get_latest_per_key(df, ["key"], ["at"]),
        max_parts=2,
    )
    latest_by_key = {}
    for key, ts in [("a", 5), ("a", 3), (None, 1), ("a", 7), (None, 2)]:
        table.add(rows((key, ts)))
        latest_by_key[key] = max(ts, latest_by_key.get(key, 0))
        assert_rows_equal(table.read(), latest_by_key.items())

    active_dirs = {Path(file).parent.name for file in table.read().inputFiles()}
    assert len(active_dirs) == 1
    stale_paths = {
        str(path) for path in tmp_path.glob("*/0*") if path.name not in active_dirs
    }
    assert set(table.unused_paths()) == stale_paths


def test_small_upserts_neither_rewrite_nor_shuffle_a_large_table(spark, tmp_path, rows):
    table = VersionedTable(
        spark,
        str(tmp_path),
        SCHEMA,
        lambda df: get_latest_per_key(df, ["key"], ["at"]),
        ["key"],
    )
    table.add(
        spark.range(100_000).selectExpr("string(id) AS key", "0L AS at"), version=0
    )
    base_files = set(table.read().inputFiles())
    for version in range(1, 21):
        table.add(rows((str(version % 7) if version < 20 else None, version)), version)

    current_df = table.read()
    assert (
        base_files <= set(current_df.inputFiles())
        and len(list(tmp_path.glob("commits/0*full*"))) == 1
    )
    assert (
        len({Path(file).parent for file in current_df.inputFiles()}) < table.max_parts
    )
    assert "BroadcastHashJoin LeftAnti" in get_physical_plan(current_df)
    assert current_df.count() == 100_001
    upserted_rows = [(None, 20), *((str(ts % 7), ts) for ts in range(13, 20))]
    assert_rows_equal(current_df.filter("at > 0"), upserted_rows)
