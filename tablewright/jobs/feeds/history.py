"""Rebuild salary history from a payroll feed with late, duplicate and corrected records."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_from_unix_date,
    explode,
    isnull,
    lag,
    lit,
    max_by,
    to_date,
    trunc,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from tablewright.functions.numeric import exact_sum
from tablewright.jobs.catalog import job
from tablewright.jobs.feeds.deliveries import load_lines, parse_salary_changes
from tablewright.operators.leaders import get_latest_per_key
from tablewright.operators.ordering import asc
from tablewright.operators.ranking import with_offset_value
from tablewright.operators.results import collect_all
from tablewright.plans.workspace import new_scratch_path, materialize
from tablewright.sources.tables import load_table
from tablewright.sources.versioned import VersionedTable

# Number of months in the years 1 to 9999.
_MAX_MONTHS = 12 * 9999


@job
def salary_history_job(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write each person's SCD Type 2 salary history, with one row per period of unchanged salary.

    Records are ordered by export time, not arrival time. For equal timestamps, the later line is
    treated as a correction. ``valid_to`` is null for a person's current period. The history
    overwrites the table in ``store_dir``, which defaults to a new directory. Skewed keys, such as
    a placeholder id on a large share of the lines, are spread across tasks.
    """
    changes = parse_salary_changes(load_lines(spark, data_dir, "employee_lines"))
    corrected = changes.groupBy("staff_id", col("exported_at").alias("valid_from")).agg(
        max_by("salary", "line_id").alias("salary")
    )
    window_args = {
        "order": [asc("valid_from")],
        "groups": ["staff_id"],
        "number": "period_no",
    }
    period_starts = with_offset_value(
        materialize(corrected), "salary", -1, "previous_salary", **window_args
    )
    period_starts = period_starts.filter(
        ~col("salary").eqNullSafe(col("previous_salary"))
    )
    periods = with_offset_value(
        materialize(period_starts), "valid_from", 1, "valid_to", **window_args
    ).select(
        "staff_id", "period_no", "salary", "valid_from", "valid_to", "previous_salary"
    )
    history = VersionedTable(
        spark, store_dir or new_scratch_path(spark, "history"), periods.schema
    )
    history.replace(periods)
    return history.read()


@job
def month_end_payroll_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each department's total and mean salary as of each month end.

    A person's salary comes from the latest line exported by month end, falling back to ``staff``.
    Only months with an exported line for known staff are reported. Monthly deltas are accumulated
    on top of a baseline aggregated once from ``staff``, which avoids a staff-by-month cross join.
    """
    staff = load_table(spark, data_dir, "staff").select(
        "staff_id", "department", "salary"
    )
    deltas = materialize(
        _compute_monthly_deltas(staff, load_lines(spark, data_dir, "employee_lines"))
    )
    epoch_days = collect_all(deltas.select(unix_date("month")).distinct(), _MAX_MONTHS)
    month = explode(lit([day for (day,) in epoch_days]).cast("array<int>"))
    baseline = (
        staff.groupBy("department")
        .agg(
            count("*").alias("count"),
            count("salary").alias("n_paid"),
            zeroifnull(exact_sum(col("salary"))).alias("total"),
        )
        .withColumn("month", month)
        .withColumn("month", date_from_unix_date("month"))
    )

    window = Window.partitionBy("department").orderBy("month")
    running_totals = {
        name: zeroifnull(F.sum(name).over(window)) for name in deltas.columns[2:]
    }
    n_paid = col("n_paid") + col("n_newly_paid")
    total = col("total") + col("increase")
    return (
        baseline.unionByName(deltas, allowMissingColumns=True)
        .withColumns(running_totals)
        .filter(col("count").isNotNull())
        .select(
            "department",
            "month",
            "count",
            "n_from_payroll",
            when(n_paid > 0, total).cast("decimal(38,0)").alias("total_salary"),
            try_divide(total.cast("double"), n_paid).alias("avg_salary"),
        )
    )


def _compute_monthly_deltas(staff: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute the monthly change in each department's payroll counts and total salary."""
    changes = parse_salary_changes(lines).select(
        "staff_id",
        trunc(to_date("exported_at"), "month").alias("month"),
        col("salary").alias("new_salary"),
        "exported_at",
        "line_id",
    )
    latest_per_month = get_latest_per_key(
        changes, ["staff_id", "month"], ["exported_at", "line_id"]
    )
    lagged_salary = lag("new_salary").over(
        Window.partitionBy("staff_id").orderBy("month")
    )
    old_salary = coalesce("earlier", "salary")
    old_total = exact_sum(zeroifnull(old_salary))
    return (
        latest_per_month.withColumn("earlier", lagged_salary)
        .join(staff, "staff_id")
        .groupBy("department", "month")
        .agg(
            count_if(isnull("earlier")).alias("n_from_payroll"),
            count_if(old_salary.isNull()).alias("n_newly_paid"),
            (exact_sum(col("new_salary")) - old_total).alias("increase"),
        )
    )
