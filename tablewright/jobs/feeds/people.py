"""Jobs that load, profile and validate the people feed."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, expr, map_contains_key
from pyspark.sql.types import StructType

from tablewright.jobs.catalog import job
from tablewright.jobs.feeds.deliveries import PERSON_FIELDS, export_as_files, load_lines
from tablewright.operators.ordering import asc
from tablewright.operators.profile import fingerprint, summary_table
from tablewright.operators.ranking import with_row_number
from tablewright.operators.results import preview
from tablewright.plans.workspace import materialize
from tablewright.sources.files import load
from tablewright.sources.json_lines import (
    CORRUPT_RECORD,
    infer_file_schema,
    read_json_lines,
)
from tablewright.sources.json_records import (
    MEMBERS,
    is_blank_line,
    parse_records,
    with_members,
)
from tablewright.sources.json_schema import explode_members, infer_schema, profile_keys
from tablewright.sources.local import table_from_rows
from tablewright.sources.storage import MissingInput
from tablewright.validation import expect_columns, expect_row_count, validate

_FILE_FIELDS = "age bigint, name string"


@job
def people_json_load(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Load people from JSON Lines files, keeping malformed lines in ``corrupt_record``.

    ``path`` defaults to a new export of ``people_lines``. Prints the inferred schema and a preview.
    If the path is missing, prints the error and returns an empty DataFrame.
    """
    path = path or export_as_files(spark, data_dir, "people_lines")
    try:
        people = read_json_lines(spark, path, _FILE_FIELDS, CORRUPT_RECORD)
    except MissingInput as exc:
        print(exc)
        return table_from_rows(spark, [], f"{_FILE_FIELDS}, {CORRUPT_RECORD} string")
    _preview_files(spark, path, people)
    return people


@job
def people_json_profile(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Compute count, mean, standard deviation, min and max of age and name in JSON Lines files.

    ``path`` defaults to a new export of ``people_lines``. Prints the inferred schema, a preview and
    the row count, and verifies that loading by format name returns the same rows.
    """
    path = path or export_as_files(spark, data_dir, "people_lines")
    people = read_json_lines(spark, path, _FILE_FIELDS)
    _preview_files(spark, path, people)
    profile = materialize(
        summary_table(people, ["age", "name"], content=fingerprint(people))
    )
    expected_fingerprint = profile.first().content

    reloaded = load(spark, path, "json", _FILE_FIELDS)
    if reloaded.agg(fingerprint(reloaded)).first()[0] != expected_fingerprint:
        raise RuntimeError(f"loading {path} by format name gave other rows")
    print(f"{expected_fingerprint.n_rows} rows")
    return profile.drop("content")


@job
def json_inferred_table(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Load JSON Lines files with an inferred schema and a corrupt record column.

    ``path`` defaults to a new export of ``people_lines``.
    """
    path = path or export_as_files(spark, data_dir, "people_lines")
    return read_json_lines(spark, path, corrupt_column=CORRUPT_RECORD)


@job
def json_strings_table(
    spark: SparkSession, data_dir: str, schema: StructType | str | None = PERSON_FIELDS
) -> DataFrame:
    """Parse each JSON string in the feed into a typed row, without intermediate files.

    If ``schema`` is None, it is inferred from the strings. Raises ``ValidationFailed`` unless the
    result has ``name`` and ``age`` columns and one row per input string.
    """
    lines = load_lines(spark, data_dir, "people_lines")
    parsed = parse_records(lines, schema or infer_schema(lines), keep=["line_id"])
    checks = [
        expect_columns("has_name_and_age", ["name", "age"], exact=False),
        expect_row_count("one_row_per_string", lines.count()),
    ]
    validate(parsed, checks).require()
    return parsed


@job
def json_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each top-level key in the feed with its inferred type, occurrence count and null count.

    All lines are scanned, so even a key that occurs once is found. ``ordinal`` is the zero-based
    index in code point order. Mixed integers and floats widen to ``double``, and any other mix to
    ``string``.
    """
    key_stats = materialize(profile_keys(load_lines(spark, data_dir, "people_lines")))
    numbered = with_row_number(key_stats, [asc("field")], name="number")
    return numbered.select(
        (col("number") - 1).cast("int").alias("ordinal"), *key_stats.columns
    )


@job
def json_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the value types observed per feed and key, with first and last seen timestamps.

    ``mixed`` flags keys that have more than one non-null type within the same feed.
    """
    lines = load_lines(spark, data_dir, "people_lines")
    n_types = count_if(col("kind") != "null").over(Window.partitionBy("feed", "field"))
    return (
        explode_members(lines, keep=["line_id", "feed", "received_at"])
        .drop("json")
        .distinct()
        .groupBy("feed", "field", "kind")
        .agg(
            count("*").alias("n_lines"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
        .withColumn("mixed", n_types > 1)
    )


@job
def json_file_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each input file has records, no corrupt lines, and the keys name and age.

    Corrupt lines tend to cluster, so this identifies the files that need redelivery. A key counts
    as present regardless of its value, blank lines are not treated as corrupt, and redelivered
    lines are deduplicated.
    """
    members, line = col(MEMBERS), col("line")
    line_flags = with_members(load_lines(spark, data_dir, "people_lines"), line).select(
        "line_id",
        "file_name",
        members.isNotNull().alias("is_record"),
        (members.isNull() & ~is_blank_line(line)).alias("is_damaged"),
        map_contains_key(members, "name").eqNullSafe(True).alias("has_name"),
        map_contains_key(members, "age").eqNullSafe(True).alias("has_age"),
    )
    all_passed = expr("n_records > 0 AND n_damaged = 0 AND has_name AND has_age")
    return (
        line_flags.distinct()
        .groupBy("file_name")
        .agg(
            count_if("is_record").alias("n_records"),
            count_if("is_damaged").alias("n_damaged"),
            bool_or("has_name").alias("has_name"),
            bool_or("has_age").alias("has_age"),
        )
        .withColumn("all_passed", all_passed)
    )


def _preview_files(spark: SparkSession, path: str, table: DataFrame) -> None:
    inferred_schema = infer_file_schema(spark, path)
    print(f"schema found in {path}:\n{inferred_schema.treeString()}{preview(table)}")
