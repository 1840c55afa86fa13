import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tablewright.llm.queries import shard_manifest
from tablewright.llm.sharding import (
    FeistelPermutation,
    assign_shards,
    row_number_at,
    write_shards,
)
from tests.helpers import query_duckdb, assert_rows_equal, largest_partition_fraction
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, with_clashing_columns


def assert_round_robin(rows, n_shards):
    assert sorted(row.slot * n_shards + row.shard for row in rows) == list(
        range(len(rows))
    )


@pytest.mark.parametrize("size", [1, 2, 5, 64, 10_001])
def test_permutation_is_bijective_and_round_trips(spark, size):
    permutation = FeistelPermutation(size, seed=3)
    permuted_df = spark.range(size).withColumn("place", permutation.forward(col("id")))
    restored_df = permuted_df.withColumn("back", permutation.backward(col("place")))
    ids, positions, restored_ids = zip(*restored_df.collect())
    assert tuple(sorted(positions)) == ids == restored_ids
    if size > 1_000:
        assert abs(np.corrcoef(ids, positions)[0, 1]) < 0.05
        assert abs(np.corrcoef(positions[1:], positions[:-1])[0, 1]) < 0.05


def test_permutation_is_exact_beyond_double_precision(spark):
    permutation = FeistelPermutation(10**18 + 7)
    permuted_df = spark.range(10**18, 10**18 + 7).withColumn(
        "place", permutation.forward(col("id"))
    )
    assert (
        permuted_df.filter(permutation.backward(col("place")) == col("id")).count() == 7
    )


def test_edge_case_rows_get_same_slots_regardless_of_order_and_partitioning(
    spark, request
):
    def shard_rows(rows):
        return assign_shards(
            with_clashing_columns(make_documents(spark, rows)), 4, seed=1
        )

    rows = (
        EDGE_CASE_TEXTS
        + [(doc_id, "text") for doc_id in range(100)]
        + [(None, "copy")] * 400
    )
    single_task_rows = shard_rows(rows).collect()
    assert_round_robin(single_task_rows, 4)
    passthrough_values = [(row.doc_id, row.text, row.row) for row in single_task_rows]
    assert_rows_equal(passthrough_values, [(*row, "mine") for row in rows])

    request.getfixturevalue("as_if_large")
    multi_task_df = shard_rows(rows[::-1])
    assert_rows_equal(multi_task_df, single_task_rows)
    assert largest_partition_fraction(multi_task_df.drop("a.b")) < 0.3


def test_shards_are_written_in_slot_order_and_slots_map_to_source_rows(spark, tmp_path):
    sharded_df = assign_shards(spark.range(1_000), 3, key="id", seed=5)
    row_number = row_number_at(col("shard"), col("slot"), 1_000, 3, seed=5)
    assert sharded_df.filter(row_number == col("id")).count() == 1_000
    assert (
        sharded_df.intersect(
            assign_shards(spark.range(1_000), 3, key="id", seed=6)
        ).count()
        < 10
    )

    write_shards(sharded_df, str(tmp_path / "out"))
    files = sorted((tmp_path / "out" / "shard=0").glob("*.parquet"))
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert slots == list(range(334))


def test_empty_input_returns_no_shards(spark):
    assert assign_shards(make_documents(spark, []), 8).isEmpty()


def test_shard_manifest_on_sample_corpus(spark, sample_dir):
    rows = shard_manifest(spark, sample_dir).collect()
    assert_round_robin(rows, 8)
    expected_sizes = query_duckdb(
        sample_dir, "SELECT doc_id, strlen(text) + 1 FROM documents"
    )
    assert_rows_equal([row[:2] for row in rows], expected_sizes)
