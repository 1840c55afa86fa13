"""Primary key and referential integrity checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, when

from tablewright.jobs.catalog import job
from tablewright.operators.profile import count_key_violations, summarize_tables
from tablewright.sources.tables import load_table

_PRIMARY_KEYS = {
    "staff": "staff_id",
    "people_lines": "line_id",
    "employee_lines": "line_id",
}


@job
def table_key_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the primary keys that other jobs assume are valid.

    A key must not be null or shared by rows with different values. Exact duplicate rows are allowed
    in the feed tables, but not in ``staff``.
    """
    tables = {
        table_name: load_table(spark, data_dir, table_name).withColumnRenamed(
            key, "key"
        )
        for table_name, key in _PRIMARY_KEYS.items()
    }
    passed = expr(
        "n_null_keys = 0 AND n_conflicting_keys = 0 "
        "AND (n_repeated_keys = 0 OR table_name != 'staff')"
    )
    return summarize_tables(
        tables, lambda df: count_key_violations(df, "key")
    ).withColumn("passed", passed)


@job
def staff_double_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find named staff who are duplicated under different ids and so double-counted in reports."""
    staff = load_table(spark, data_dir, "staff").filter(col("name") != "")
    return (
        staff.groupBy(*staff.drop("staff_id").columns)
        .agg(
            count("*").alias("entries"),
            F.min("staff_id").alias("first_staff_id"),
            F.max("staff_id").alias("last_staff_id"),
        )
        .filter(col("entries") > 1)
    )


@job
def payroll_id_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each feed's payroll records with a known, unknown or null ``staff_id``.

    Run this before a merge to see which feeds would insert new staff. Records are pre-aggregated by
    feed and id, so a frequent placeholder id cannot skew the join.
    """
    staff_id = col("staff_id")
    n_lines = col("count")
    known_ids = load_table(spark, data_dir, "staff").select(
        staff_id, lit(True).alias("is_known")
    )
    conditions = {
        "n_known": col("is_known"),
        "n_unknown": col("is_known").isNull() & staff_id.isNotNull(),
        "n_missing": staff_id.isNull(),
    }
    return (
        load_table(spark, data_dir, "employee_lines")
        .select("line_id", "feed", "staff_id")
        .distinct()
        .groupBy("feed", "staff_id")
        .count()
        .join(known_ids, "staff_id", "left")
        .groupBy("feed")
        .agg(
            *(
                F.sum(when(cond, n_lines).otherwise(0)).alias(name)
                for name, cond in conditions.items()
            )
        )
    )
