"""Check that partitions recomputed after executor loss are consistent with surviving ones.

This holds if partitioning is deterministic: each partition gets the same rows on every run.
"""

import pytest
from pyspark.sql.functions import spark_partition_id

from tablewright.jobs import JOBS
from tests.helpers import assert_rows_equal


def simulate_executor_loss(spark):
    """Invalidate all shuffle outputs and cached blocks, as Spark does on executor loss."""
    jsc = spark.sparkContext._jsc
    jsc.sc().env().mapOutputTracker().removeOutputsOnExecutor(
        jsc.sc().env().executorId()
    )
    for rdd in jsc.getPersistentRDDs().values():
        rdd.unpersist(True)


@pytest.mark.parametrize(
    "name",
    [
        "above_department_average",
        "clipped_salary_mean",
        "department_median_salary",
        "department_salary_rank",
        "department_sample_preview",
        "department_top_earners",
        "products_sorted_by_price",
        "salary_prediction",
        "sampled_salary_report",
    ],
)
def test_partitions_are_recomputed_deterministically(
    spark, tiny_dir, as_if_large, name
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    result_df = JOBS[name](session, tiny_dir).withColumn(
        "partition", spark_partition_id()
    )
    rows_before = result_df.collect()
    simulate_executor_loss(session)
    assert_rows_equal(result_df.collect(), rows_before)
