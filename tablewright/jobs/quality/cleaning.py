"""Fix the data quality issues that the checks find in the staff table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, nullif, when

from tablewright.functions.text import trim_whitespace
from tablewright.jobs.catalog import job
from tablewright.models.salary import WORKING_AGES
from tablewright.operators.joins import with_group_values
from tablewright.operators.profile import find_spelling_variants
from tablewright.plans.workspace import new_scratch_path, store
from tablewright.sources.tables import load_table

_TEXT_COLUMNS = ("name", "job", "department")
_VALUE_COLUMNS = ("name", "age", "job", "department", "salary")


@job
def staff_cleaning_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a cleaned, deduplicated staff table and a mapping from original to canonical ids.

    Rows that match on all cleaned values are merged under the lowest id. Rows without a name are
    never merged. ``clean_staff`` and ``staff_id_map`` are written to ``output_dir``, which defaults
    to a new scratch directory.
    """
    cleaned = store(
        clean_entries(load_table(spark, data_dir, "staff")), "clean-entries"
    )
    null_name_key = when(col("name").isNull(), col("staff_id"))
    deduplicated = (
        cleaned.groupBy(*_VALUE_COLUMNS, null_name_key)
        .agg(F.min("staff_id").alias("staff_id"), count("*").alias("n_entries"))
        .select("staff_id", *_VALUE_COLUMNS, "n_entries")
    )
    output_dir = output_dir or new_scratch_path(spark, "clean-staff")
    deduplicated.write.parquet(f"{output_dir}/clean_staff")
    deduplicated = spark.read.schema(deduplicated.schema).parquet(
        f"{output_dir}/clean_staff"
    )

    merged = deduplicated.filter("n_entries > 1").select(
        *_VALUE_COLUMNS, col("staff_id").alias("kept_id")
    )
    id_map = with_group_values(cleaned, merged, _VALUE_COLUMNS).select(
        "staff_id", coalesce("kept_id", "staff_id").alias("clean_staff_id")
    )
    id_map.write.parquet(f"{output_dir}/staff_id_map")
    print(f"the clean table and the id map are in {output_dir}")
    return deduplicated


def clean_entries(staff: DataFrame) -> DataFrame:
    """Trim text, null out empty strings and out-of-range numbers, and normalize label spellings."""
    age, salary = col("age"), col("salary")
    sanitized = staff.withColumns(
        {name: nullif(trim_whitespace(col(name)), lit("")) for name in _TEXT_COLUMNS}
        | {
            "age": when(age.between(*WORKING_AGES), age),
            "salary": when(salary >= 0, salary),
        }
    )
    cleaned = sanitized
    for column in ("job", "department"):
        variants = find_spelling_variants(sanitized, column).drop("n_rows")
        cleaned = (
            with_group_values(cleaned, variants, [column])
            .withColumn(column, coalesce("usual_spelling", column))
            .drop("usual_spelling")
        )
    return cleaned
