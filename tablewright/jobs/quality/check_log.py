"""Write to ``check_log`` and summarise it. A null outcome counts as a failure."""

import secrets
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    try_divide,
    when,
)

from tablewright.jobs.catalog import job
from tablewright.jobs.terms import is_failure
from tablewright.operators.joins import with_group_values
from tablewright.operators.ordering import desc
from tablewright.operators.ranking import with_rank
from tablewright.plans.workspace import materialize
from tablewright.sources.local import table_from_rows
from tablewright.sources.tables import SCHEMAS, load_table, table_path
from tablewright.validation import Report, totals


def log_report(
    spark: SparkSession, data_dir: str, app_name: str, report: Report
) -> None:
    """Append ``report`` as one run to ``check_log`` in ``data_dir``, which the jobs below read."""
    run_id = secrets.randbits(63)
    now = datetime.now(UTC).replace(tzinfo=None)
    rows = [(run_id, app_name, o.name, o.passed, o.error, now) for o in report.outcomes]
    run_df = table_from_rows(spark, rows, SCHEMAS["check_log"])
    run_df.write.parquet(table_path(data_dir, "check_log"), mode="append")


def get_final_outcomes(log: DataFrame) -> DataFrame:
    """Return one outcome per run and check: ``passed`` if none of its latest attempts failed."""
    last_attempt_at = F.max("checked_at")
    last_failure_at = F.max(when(is_failure(), col("checked_at")))
    passed = ~last_failure_at.eqNullSafe(last_attempt_at)
    return log.groupBy("run_id", "name").agg(passed.alias("passed"))


@job
def check_run_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate check outcomes per run, counting only the latest attempt at each check.

    A check that passes on a retry counts as passed. If several attempts share the latest timestamp,
    all of them must have passed.
    """
    return totals(
        get_final_outcomes(load_table(spark, data_dir, "check_log")), ["run_id"]
    )


@job
def check_failure_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each application's checks by number of failed attempts.

    Log rows are deduplicated first. ``errors`` counts failures with a non-empty error message.
    """
    report = materialize(
        load_table(spark, data_dir, "check_log")
        .distinct()
        .groupBy("app_name", "name")
        .agg(
            count("*").alias("attempts"),
            count_if(is_failure()).alias("failures"),
            count_if(is_failure() & (col("error") != "")).alias("errors"),
        )
        .withColumn("failure_rate", col("failures") / col("attempts"))
    )
    ranked = with_rank(report, [desc("failures")], ["app_name"])
    return ranked.withColumn("rank", col("rank").cast("int"))


@job
def flaky_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each check's failing runs that also had a passing attempt.

    A high fraction indicates a flaky check rather than bad data.
    """
    any_failed = bool_or(is_failure())
    all_failed = bool_and(is_failure())
    return (
        load_table(spark, data_dir, "check_log")
        .groupBy("run_id", "name")
        .agg(
            any_failed.alias("is_failing"), (any_failed & ~all_failed).alias("is_flaky")
        )
        .groupBy("name")
        .agg(
            count("*").alias("n_runs"),
            count_if("is_failing").alias("n_failing_runs"),
            count_if("is_flaky").alias("n_flaky_runs"),
        )
        .withColumn("flaky_share", try_divide("n_flaky_runs", "n_failing_runs"))
    )


@job
def failing_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each application's currently failing checks, with failure start time and run count.

    A failure with the same timestamp as the last pass counts, consistent with ``check_run_totals``.
    """
    log = load_table(spark, data_dir, "check_log")
    keys = ["app_name", "name"]
    checked_at = col("checked_at")
    last_passed_at = col("last_passed_at")
    last_passes = (
        log.filter("passed")
        .groupBy(*keys)
        .agg(F.max(checked_at).alias("last_passed_at"))
    )
    return (
        with_group_values(log.filter(is_failure()), last_passes, keys)
        .filter(last_passed_at.isNull() | (checked_at >= last_passed_at))
        .groupBy(*keys, last_passed_at)
        .agg(
            F.min(checked_at).alias("failing_since"),
            count_distinct("run_id").alias("n_runs"),
        )
    )
