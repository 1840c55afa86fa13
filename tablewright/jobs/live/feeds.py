"""Streaming jobs for JSON Lines feeds with late and duplicate records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if, expr, to_date

from tablewright.jobs.catalog import job
from tablewright.jobs.feeds.deliveries import (
    PERSON_FIELDS,
    newest_changes,
    parse_salary_changes,
    parse_salary_lines,
)
from tablewright.sources.json_records import parse_valid_records
from tablewright.streaming.live import (
    LiveTable,
    create_upsert_table,
    create_append_table,
    create_selection_table,
)
from tablewright.streaming.repeats import deduplicate_stream
from tablewright.streaming.replay import replay_into_live_table


def live_people(lines: DataFrame, folder: str) -> LiveTable:
    """Create a live table of parsed people records, deduplicated by ``line_id``."""
    records = parse_valid_records(lines, PERSON_FIELDS, keep=["line_id", "received_at"])
    return create_append_table(deduplicate_stream(records, "line_id"), folder)


@job
def stream_people_ingest(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Ingest each streamed line exactly once into a typed table of people.

    Blank and corrupt lines are dropped. Duplicates are detected no matter how late they arrive.
    """
    columns = ["line_id", "received_at", "line"]
    return replay_into_live_table(
        spark, data_dir, "people_lines", live_people, work_dir, columns
    )


def live_daily_salaries(lines: DataFrame, folder: str) -> LiveTable:
    """Create a live table of count, mean salary and late arrivals (over 24h) per export date."""
    is_late = col("received_at") > col("exported_at") + expr("INTERVAL 24 HOURS")
    dated_lines = lines.filter(col("exported_at").isNotNull()).withColumns(
        {"export_day": to_date("exported_at"), "is_late": is_late}
    )
    salaries = parse_salary_lines(
        dated_lines, ["line_id", "export_day", "is_late"]
    ).drop("name")
    daily_stats = (
        deduplicate_stream(salaries, "line_id")
        .groupBy("export_day")
        .agg(
            count("*").alias("count"),
            avg("salary").alias("avg_salary"),
            count_if("is_late").alias("n_late"),
        )
    )
    return create_upsert_table(daily_stats, folder, ["export_day"])


@job
def stream_daily_salary_average(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain the mean salary per export date, updating past dates when late data arrives.

    Lines are deduplicated and must have a parseable salary and an export timestamp. ``n_late``
    counts those received more than 24 hours after export.
    """
    return replay_into_live_table(
        spark, data_dir, "employee_lines", live_daily_salaries, work_dir
    )


def live_current_salaries(lines: DataFrame, folder: str) -> LiveTable:
    """Create a live table of each person's latest salary by export time, ignoring arrival order."""
    return create_selection_table(
        parse_salary_changes(lines), folder, newest_changes, ["staff_id"]
    )


@job
def stream_current_salary(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert streamed payroll lines into a table of current salaries, ignoring stale updates.

    The line with the latest export time is kept, with ties broken by the highest id.
    """
    return replay_into_live_table(
        spark, data_dir, "employee_lines", live_current_salaries, work_dir
    )
