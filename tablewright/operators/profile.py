"""Exact data profiling. Each profile scans its table once, regardless of the number of columns."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    lit,
    min_by,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import NumericType, StringType, StructField

from tablewright.functions.aggregates import sample_deviation, has_multiple_values
from tablewright.functions.hashing import row_hash
from tablewright.functions.keys import extract_key_part, encode_composite_key
from tablewright.functions.names import named
from tablewright.functions.numeric import exact_sum
from tablewright.functions.text import folded, is_white_space, plain_number
from tablewright.operators.joins import with_group_values
from tablewright.plans.workspace import materialize

STATISTICS = ("count", "mean", "stddev", "min", "max")


def aggregate_per_column(
    df: DataFrame,
    columns: Sequence[str],
    build_metrics: Callable[[StructField], Mapping[str, Column]],
    groups: Sequence[str] = (),
) -> DataFrame:
    """Return ``column_name`` and the ``build_metrics`` aggregates, one row per group and column."""
    if not columns:
        raise ValueError("there is no column to summarise")
    rows = [
        struct(
            lit(column).alias("column_name"),
            *(
                metric.alias(name)
                for name, metric in build_metrics(df.schema[column]).items()
            ),
        )
        for column in columns
    ]
    keys = [named(name) for name in groups]
    return (
        df.groupBy(*keys)
        .agg(array(*rows).alias("_rows"))
        .select(*keys, inline("_rows"))
    )


def describe(df: DataFrame) -> DataFrame:
    """Compute ``STATISTICS`` for string and numeric columns, with ``min`` and ``max`` as strings.

    For string columns, the mean and standard deviation cover only plain numeric values.
    """
    columns = [
        f.name for f in df.schema if isinstance(f.dataType, (NumericType, StringType))
    ]
    string_columns = [f.name for f in df.schema if isinstance(f.dataType, StringType)]
    parsed_names = {name: f"_numeral_{i}" for i, name in enumerate(string_columns)}

    def build_metrics(field: StructField) -> dict[str, Column]:
        stats = _column_statistics(
            named(field.name), named(parsed_names.get(field.name, field.name))
        )
        return stats | {stat: stats[stat].cast("string") for stat in ("min", "max")}

    parsed_df = df.withColumns(
        {parsed_names[name]: plain_number(named(name)) for name in string_columns}
    )
    return aggregate_per_column(parsed_df, columns, build_metrics)


def describe_numbers(
    df: DataFrame, columns: Sequence[str], groups: Sequence[str] = ()
) -> DataFrame:
    """Compute ``STATISTICS`` for numeric columns per group. Also supports streaming DataFrames."""
    return aggregate_per_column(
        df, columns, lambda f: _column_statistics(named(f.name), named(f.name)), groups
    )


def summary_table(
    df: DataFrame, columns: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Return one row per statistic, named in ``summary``, and one column per profiled column.

    Numeric columns yield doubles. String columns yield strings, with null mean and standard
    deviation. ``extra_aggs`` are computed in the same pass and repeated in every row.
    """

    def build_metrics(field: StructField) -> dict[str, Column]:
        value = named(field.name)
        is_numeric = isinstance(field.dataType, NumericType)
        stats = _column_statistics(value, value if is_numeric else lit(None))
        output_type = "double" if is_numeric else "string"
        return {
            name: stat.cast(output_type).alias(field.name)
            for name, stat in stats.items()
        }

    column_metrics = [build_metrics(df.schema[column]) for column in columns]
    rows = [
        struct(
            lit(name).alias("summary"), *(metrics[name] for metrics in column_metrics)
        )
        for name in STATISTICS
    ]
    extra_columns = [value.alias(name) for name, value in extra_aggs.items()]
    return df.agg(array(*rows).alias("_rows"), *extra_columns).select(
        inline("_rows"), *extra_aggs
    )


def profile_completeness(df: DataFrame) -> DataFrame:
    """Count the null, empty, whitespace-only and populated values in each column."""

    def build_metrics(field: StructField) -> dict[str, Column]:
        value = named(field.name)
        is_string = isinstance(field.dataType, StringType)
        n_empty = count_if(value == "" if is_string else lit(False))
        n_blank = count_if(is_white_space(value) if is_string else lit(False))
        return {
            "n_null": count("*") - count(value),
            "n_empty": n_empty,
            "n_blank": n_blank,
            "n_filled": count(value) - n_empty - n_blank,
        }

    return aggregate_per_column(df, df.columns, build_metrics)


def find_duplicate_rows(df: DataFrame) -> DataFrame:
    """Return each duplicated row once, with its occurrence count in ``copies``.

    When duplicates are rare, nearly every row is shuffled. Spark pads each string and adds an
    eight-byte pointer, which outweighs a short value, so strings are packed into one composite key.
    """
    string_columns = [
        field.name for field in df.schema if field.dataType == StringType()
    ]
    other_columns = [named(name) for name in df.columns if name not in string_columns]
    decoded = {
        name: extract_key_part(col("_texts"), i)
        for i, name in enumerate(string_columns)
    }
    return (
        df.groupBy(
            encode_composite_key(map(named, string_columns)).alias("_texts"),
            *other_columns,
        )
        .agg(count("*").alias("copies"))
        .filter(col("copies") > 1)
        .withColumns(decoded)
        .select(*map(named, df.columns), "copies")
    )


def find_spelling_variants(df: DataFrame, column: str) -> DataFrame:
    """Find values that differ from a more frequent one only in case or surrounding whitespace.

    Each variant is returned with its ``n_rows`` and the most frequent form in ``usual_spelling``.
    Frequency ties go to the spelling that sorts first.
    """
    value = named(column)
    counts = materialize(df.groupBy(value).agg(count("*").alias("n_rows")))
    spellings = counts.withColumn("_label", folded(value))
    most_frequent = min_by(value, struct(-col("n_rows"), value)).alias("usual_spelling")
    return (
        with_group_values(
            spellings, spellings.groupBy("_label").agg(most_frequent), ["_label"]
        )
        .filter(value != col("usual_spelling"))
        .drop("_label")
    )


def count_key_violations(df: DataFrame, key: str) -> DataFrame:
    """Return one row with counts of all rows, rows with a null ``key``, and duplicate keys.

    A duplicate key also counts as *conflicting* if its rows differ, based on a 64-bit row hash.
    """
    has_key = named(key).isNotNull()
    group_size = col("_size")
    return (
        df.groupBy(named(key))
        .agg(
            count("*").alias("_size"),
            has_multiple_values(row_hash(df)).alias("_differ"),
        )
        .agg(
            zeroifnull(F.sum(group_size)).alias("n_rows"),
            zeroifnull(F.sum(when(~has_key, group_size))).alias("n_null_keys"),
            count_if(has_key & (group_size > 1)).alias("n_repeated_keys"),
            count_if(has_key & col("_differ")).alias("n_conflicting_keys"),
        )
    )


def fingerprint(df: DataFrame) -> Column:
    """Build an order-independent checksum aggregate: a struct of ``n_rows`` and summed hashes."""
    return struct(count("*").alias("n_rows"), exact_sum(row_hash(df)).alias("hashes"))


def have_same_rows(left: DataFrame, right: DataFrame) -> bool:
    """Check whether two tables contain the same rows by comparing the ``fingerprint`` of each."""
    return left.agg(fingerprint(left)).first() == right.agg(fingerprint(right)).first()


def summarize_tables(
    tables: Mapping[str, DataFrame], summarize: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``summarize`` to each table and union the results, with a leading ``table_name``."""
    return reduce(
        DataFrame.unionByName,
        (
            summarize(df).select(lit(name).alias("table_name"), "*")
            for name, df in tables.items()
        ),
    )


def _column_statistics(value: Column, numeric_value: Column) -> dict[str, Column]:
    double_value = numeric_value.cast("double")
    return {
        "count": count(value),
        "mean": avg(double_value),
        "stddev": sample_deviation(double_value),
        "min": F.min(value),
        "max": F.max(value),
    }
