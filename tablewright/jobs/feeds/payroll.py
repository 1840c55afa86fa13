"""Jobs that ingest, report on and upsert the payroll feed."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, to_date, try_divide, when
from pyspark.sql.types import StructType

from tablewright.functions.numeric import exact_mean
from tablewright.functions.text import plain_integer
from tablewright.jobs.catalog import job
from tablewright.jobs.feeds.deliveries import (
    PAYROLL_FIELDS,
    export_as_files,
    load_lines,
    newest_changes,
    parse_salary_changes,
    parse_salary_lines,
)
from tablewright.jobs.terms import rank_by_avg_salary, has_valid_salary
from tablewright.operators.joins import outer_join_changes
from tablewright.operators.quantiles import exact_median
from tablewright.plans.sizing import broadcast_if_small
from tablewright.plans.workspace import new_scratch_path, materialize
from tablewright.sources.files import load, load_with_corrupt_count
from tablewright.sources.json_lines import (
    FAILFAST,
    MODES,
    CorruptRecordsError,
    write_lines,
)
from tablewright.sources.json_records import (
    is_blank_line,
    parse_records,
    parse_valid_records,
)
from tablewright.sources.local import table_from_rows
from tablewright.sources.tables import SCHEMAS, load_table
from tablewright.sources.versioned import VersionedTable
from tablewright.validation import expect_no_rows, validate

_INGESTED_FIELDS = f"line_id bigint, status string, {PAYROLL_FIELDS}, raw_line string"


@job
def employees_format_load(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    file_format: str = "json",
    schema: StructType | str = PAYROLL_FIELDS,
    mode: str | None = None,
) -> DataFrame:
    """Load payroll files in the given format with an explicit schema.

    ``path`` defaults to a new export of ``employee_lines`` as JSON Lines. Corrupt records are
    dropped unless ``mode`` is set to keep them or to fail the load.
    """
    path = path or export_as_files(spark, data_dir, "employee_lines")
    return load(spark, path, file_format, schema, **({"mode": mode} if mode else {}))


@job
def json_parse_modes(
    spark: SparkSession, data_dir: str, mode: str | None = None
) -> DataFrame:
    """Load the payroll files in each parse mode and report loaded and corrupt record counts.

    The ``all`` batch is loaded with ``mode``, or with each of the three modes by default. The
    ``sound`` batch, which is the same data without corrupt records, must then load in FAILFAST
    mode. A failed load has null metrics.
    """

    def compute_load_metrics(path: str, parse_mode: str) -> tuple:
        try:
            df, n_corrupt = load_with_corrupt_count(
                spark, path, "json", PAYROLL_FIELDS, parse_mode
            )
        except CorruptRecordsError:
            return False, None, None, None
        n_rows, mean = df.agg(count("*"), exact_mean(col("salary"))).first()
        return True, n_rows, n_corrupt, mean

    paths = {
        "all": export_as_files(spark, data_dir, "employee_lines"),
        "sound": new_scratch_path(spark, "sound-lines"),
    }
    lines = load_lines(spark, data_dir, "employee_lines")
    write_lines(parse_valid_records(lines, StructType(), keep=["line"]), paths["sound"])
    loads = [
        *(("all", m) for m in ([mode.upper()] if mode else MODES)),
        ("sound", FAILFAST),
    ]
    return table_from_rows(
        spark,
        [(batch, m, *compute_load_metrics(paths[batch], m)) for batch, m in loads],
        "batch string, mode string, loaded boolean, n_rows bigint, n_damaged bigint, "
        "avg_salary double",
    )


@job
def feed_salary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mean salary and record count per feed from the raw lines, highest mean first.

    Redelivered lines are deduplicated. Records without a parseable salary are counted but excluded
    from the mean; blank and corrupt lines are excluded from both.
    """
    lines = load_lines(spark, data_dir, "employee_lines")
    report = (
        parse_valid_records(lines, "salary bigint", keep=["line_id", "feed"])
        .distinct()
        .groupBy("feed")
        .agg(exact_mean(col("salary")).alias("avg_salary"), count("*").alias("count"))
    )
    return rank_by_avg_salary(report, "feed")


@job
def json_ingest_quarantine(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Ingest valid payroll lines as typed rows and quarantine the rest with a rejection reason.

    Both are appended in one atomic write to ``store_dir`` (a new directory by default), partitioned
    by ``status``. New lines are detected by id alone, so previously ingested lines are not parsed
    again and a run without new lines writes nothing. Returns all stored lines after validating
    that each input line is stored exactly once.
    """
    lines = load_lines(spark, data_dir, "employee_lines")
    table = VersionedTable(
        spark,
        store_dir or new_scratch_path(spark, "payroll"),
        _INGESTED_FIELDS,
        divided_by="status",
    )
    new_lines = _filter_new_lines(lines, table.read()) if table.exists() else lines
    if new_lines is not None:
        table.add(classify_lines(new_lines).distinct())
    stored = table.read()
    _validate_exactly_once(lines, stored)
    return stored


def _filter_new_lines(lines: DataFrame, stored: DataFrame) -> DataFrame | None:
    new_ids = materialize(
        lines.select("line_id").distinct().join(stored, "line_id", "left_anti")
    )
    if new_ids.isEmpty():
        return None
    return lines.join(broadcast_if_small(new_ids), "line_id", "left_semi")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Return each payroll line's ``status``, with typed fields if accepted or raw text if not."""
    parsed = parse_records(
        lines, "name string, salary string", keep=["line_id", "line"]
    )
    amount = plain_integer(col("salary"))
    status = (
        when(is_blank_line(col("line")), "blank")
        .when(~col("is_record"), "damaged")
        .when(col("name").isNull(), "no_name")
        .when(col("salary").isNotNull() & col("amount").isNull(), "bad_salary")
        .otherwise("accepted")
    )
    is_accepted = col("status") == "accepted"
    return (
        parsed.withColumn("amount", amount)
        .withColumn("status", status)
        .select(
            "line_id",
            "status",
            when(is_accepted, col("name")).alias("name"),
            when(is_accepted, col("amount")).alias("salary"),
            when(~is_accepted, col("line")).alias("raw_line"),
        )
    )


def _validate_exactly_once(lines: DataFrame, stored: DataFrame) -> None:
    stored_counts = (
        lines.select("line_id", lit(0).alias("times"))
        .unionByName(stored.select("line_id", lit(1).alias("times")))
        .groupBy("line_id")
        .agg(F.sum("times").alias("times"))
    )
    checks = [
        expect_no_rows("no_line_lost", col("times") == 0),
        expect_no_rows("no_line_stored_twice", col("times") > 1),
    ]
    validate(stored_counts, checks).require()


@job
def salary_feed_merge(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert the payroll lines into a stored copy of ``staff`` and report the changes.

    The target table is stored in ``store_dir`` (a new directory by default) and initialised from
    ``staff``, which is never modified. ``action`` records what this run did to each row. The write
    is skipped if nothing changed.
    """
    store_dir = store_dir or new_scratch_path(spark, "staff")
    target = VersionedTable(spark, store_dir, f"{SCHEMAS['staff']}, action string")
    lines = load_lines(spark, data_dir, "employee_lines")
    if target.exists():
        merged = merge_salaries(target.read().drop("action"), lines)
        if merged.filter(col("action") != "kept").isEmpty():
            return merged
    else:
        merged = merge_salaries(load_table(spark, data_dir, "staff"), lines)
    target.replace(merged)
    return target.read()


def merge_salaries(staff: DataFrame, lines: DataFrame) -> DataFrame:
    """Upsert the latest salaries into ``staff``, adding an ``action``: kept, updated or inserted.

    The lines are deduplicated by ``staff_id`` first, so the join key is unique on both sides.
    """
    changes = newest_changes(parse_salary_changes(lines)).select(
        "staff_id", col("name").alias("new_name"), col("salary").alias("new_salary")
    )
    is_new = col("is_known").isNull()
    new_salary = col("new_salary")
    action = (
        when(is_new, "inserted")
        .when(new_salary.isNull() | (new_salary == col("salary")), "kept")
        .otherwise("updated")
    )
    return (
        outer_join_changes(staff.withColumn("is_known", lit(True)), changes, "staff_id")
        .withColumns(
            {
                "name": when(is_new, col("new_name")).otherwise(col("name")),
                "salary": coalesce(new_salary, "salary"),
                "action": action,
            }
        )
        .select(*staff.columns, "action")
    )


@job
def suspicious_salary_changes(
    spark: SparkSession, data_dir: str, factor: float = 2.0
) -> DataFrame:
    """List the staff whose salary a merge would multiply or divide by more than ``factor``.

    A merge applies the latest line even if it holds a monthly amount or a placeholder. This dry
    run flags such lines beforehand. Only existing salaries greater than 0 can be compared.
    """
    changes = newest_changes(
        parse_salary_changes(load_lines(spark, data_dir, "employee_lines"))
    )
    new_salaries = changes.select(
        "staff_id", col("salary").alias("new_salary"), "line_id"
    )
    current_salaries = (
        load_table(spark, data_dir, "staff")
        .filter(has_valid_salary())
        .select("staff_id", "salary")
    )
    return (
        current_salaries.join(new_salaries, "staff_id")
        .withColumn("ratio", try_divide("new_salary", "salary"))
        .filter(~col("ratio").between(1 / factor, factor))
    )


@job
def learned_file_limits(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = date(2025, 3, 1),
    deviations: float = 5.0,
) -> DataFrame:
    """Check each newer payroll file's mean salary against thresholds from a historical baseline.

    Files first received before ``cutoff`` form the baseline. The thresholds are the median of their
    means, plus or minus ``deviations`` times the median absolute deviation (MAD). Using medians
    prevents outliers in the baseline from widening the thresholds.
    """
    lines = load_lines(spark, data_dir, "employee_lines")
    file_stats = materialize(
        parse_salary_lines(lines, ["line_id", "file_name", "received_at"])
        .drop("name")
        .distinct()
        .groupBy("file_name")
        .agg(
            exact_mean(col("salary")).alias("observed"),
            (to_date(F.min("received_at")) < cutoff).alias("is_earlier"),
        )
    )

    def compute_baseline_median(value: Column) -> Column:
        values = file_stats.filter("is_earlier").select(value.alias("value"))
        return lit(exact_median(values, "value").first().median).cast("double")

    expected = compute_baseline_median(col("observed"))
    abs_deviation = F.abs(col("observed") - expected)
    tolerance = deviations * compute_baseline_median(abs_deviation)
    return file_stats.filter(~col("is_earlier")).select(
        "file_name",
        "observed",
        expected.alias("expected"),
        tolerance.alias("allowed"),
        (abs_deviation <= tolerance).eqNullSafe(True).alias("passed"),
    )
