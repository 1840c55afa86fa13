"""Query execution tests: Python UDF usage, shuffles, and recovery from executor loss."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from tablewright.llm import queries
from tests.helpers import assert_rows_equal, get_physical_plan, plan_nodes_for_column
from tests.test_lost_executors import simulate_executor_loss


@pytest.mark.parametrize(
    ("query", "text_shuffles"),
    [
        (queries.license_findings, 0),
        (queries.pseudonymised_texts, 0),
        (queries.curriculum_mix, 0),
        (queries.shard_manifest, 1),
    ],
)
def test_plan_avoids_python_udfs_and_extra_text_shuffles(
    spark, tiny_dir, query, text_shuffles
):
    result = query(spark, tiny_dir)
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_physical_plan(result)
    )
    plan_nodes = plan_nodes_for_column(result, "(?:text|row|_extract_text)")
    assert plan_nodes.count("Exchange") == text_shuffles


@pytest.mark.parametrize(
    "query",
    [queries.packed_pieces, queries.shard_manifest, queries.near_duplicate_texts],
)
def test_partitions_are_recomputed_deterministically_after_executor_loss(
    spark, tiny_dir, as_if_large, query
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    result = query(session, tiny_dir).withColumn("partition", spark_partition_id())
    before = result.collect()
    simulate_executor_loss(session)
    assert_rows_equal(result.collect(), before)
