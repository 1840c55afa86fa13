"""Parse a column of JSON strings into typed columns, in the JVM and once per string.

A *record* is a string that is exactly one valid JSON object. Spark's JSON reader is both more
lenient and more brittle: it ignores content after the first value, expands an array into multiple
rows, and marks a whole line as corrupt on a single type mismatch. This module reads each field as
a string and casts it independently, so one invalid field does not affect the others.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    from_json,
    get,
    lit,
    octet_length,
    size,
    substring_index,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegralType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from tablewright.functions.names import named, make_unique_names
from tablewright.functions.text import matches_fully, plain_integer
from tablewright.plans.barrier import with_column_once
from tablewright.sources.local import parse_schema

MEMBERS = "_members"
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNumLen": str(2**31 - 1),
    "maxStringLen": str(2**31 - 1),
}


def is_blank_line(line: Column) -> Column:
    """Return whether a line is empty or contains only spaces and tabs."""
    return matches_fully(line, r"[ \t]*")


def with_members(df: DataFrame, text: Column) -> DataFrame:
    """Add ``MEMBERS``, a map of top-level keys to string values that is null for invalid records.

    A string whose only closing brace is its last character cannot have trailing content. Any other
    string is wrapped in an array, followed by a sentinel derived from the string's hash. The
    sentinel parses as the second and last element only if the string holds exactly one value.
    """
    sentinel = col("_seal")
    parsed = col("_parsed")
    needs_sentinel = octet_length(substring_index(text, "}", 1)) + 1 < octet_length(
        text
    )
    wrapped = concat(lit("["), text, lit(',{"seal":"'), sentinel, lit('"}]'))
    elements = when(
        sentinel.isNull(),
        array(from_json(text, "map<string,string>", STRICT_JSON_OPTIONS)),
    ).otherwise(from_json(wrapped, "array<map<string,string>>", STRICT_JSON_OPTIONS))
    is_valid = sentinel.isNull() | (
        (size(parsed) == 2) & (get(parsed, 1)["seal"] == sentinel)
    )
    df = df.withColumn("_seal", when(needs_sentinel, xxhash64(text).cast("string")))
    df = df.withColumn("_parsed", when(text.contains("}"), elements))
    return with_column_once(df, MEMBERS, when(is_valid, get(parsed, 0))).drop(
        "_seal", "_parsed"
    )


def parse_records(
    df: DataFrame,
    schema: StructType | str,
    text_col: str = "line",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Parse each row, returning the ``keep`` columns, ``is_record`` and the fields of ``schema``.

    Keys must match exactly. A field is null if its key is missing, its value is JSON null or cannot
    be cast to its type, or the record is invalid. Integers must be plain digits, quoted or not.
    A field name that collides with an earlier column gets a numeric suffix.
    """
    fields = parse_schema(schema)
    names = make_unique_names(fields.names, taken=[*keep, "is_record"])
    members = col(MEMBERS)
    return with_members(df, named(text_col)).select(
        *map(named, keep),
        members.isNotNull().alias("is_record"),
        *(
            _convert(members[field.name], field.dataType).alias(name)
            for field, name in zip(fields, names)
        ),
    )


def parse_valid_records(
    df: DataFrame,
    schema: StructType | str,
    text_col: str = "line",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Parse like ``parse_records``, but drop invalid records."""
    return (
        parse_records(df, schema, text_col, keep).filter("is_record").drop("is_record")
    )


def _convert(text: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, IntegralType):
        return plain_integer(text).try_cast(data_type)
    if isinstance(data_type, (ArrayType, MapType, StructType)):
        return from_json(text, data_type, STRICT_JSON_OPTIONS).cast(
            _with_unique_names(data_type)
        )
    return text.try_cast(data_type)


def _with_unique_names(data_type: DataType) -> DataType:
    if isinstance(data_type, ArrayType):
        return ArrayType(_with_unique_names(data_type.elementType))
    if isinstance(data_type, StructType):
        types = (_with_unique_names(field.dataType) for field in data_type)
        return StructType(
            [*map(StructField, make_unique_names(data_type.names), types)]
        )
    return data_type
