"""Infer the schema of a JSON dataset from all of its records in a single aggregation."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    bool_or,
    col,
    count,
    count_if,
    every,
    isnull,
    length,
    lit,
    map_keys,
    nullif,
    posexplode,
    regexp_replace,
    schema_of_variant_agg,
    size,
    try_parse_json,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    FractionalType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tablewright.functions.names import named
from tablewright.functions.text import matches_fully
from tablewright.operators.results import collect_all
from tablewright.sources.json_records import MEMBERS, with_members

_WIDE_INTEGER = "decimal(38,0)"


def explode_members(
    df: DataFrame, text_col: str = "line", keep: Sequence[str] = ()
) -> DataFrame:
    """Explode each record into one row per distinct top-level key.

    Returns the ``keep`` columns, ``field``, ``kind`` and ``json``. ``kind`` is null, boolean,
    integer, fraction, string, array or object. ``json`` is the value's text; use it only for type
    inference, because string values are altered.
    """
    # After parsing, the string "12" is indistinguishable from the number 12. Mark strings by adding
    # a space after each quote that follows a colon; this affects neither keys nor JSON validity.
    marked_json = regexp_replace(named(text_col), r':[ \t\r\n]*"', "$0 ")
    passthrough_cols = [named(name) for name in keep]
    keys = map_keys(MEMBERS)
    keys_if_duplicated = when(size(array_distinct(keys)) < size(keys), keys)
    is_first_occurrence = array_position("_keys", col("field")) == col("_index") + 1
    return (
        with_members(df.withColumn("_marked", marked_json), col("_marked"))
        .withColumn("_keys", keys_if_duplicated)
        .select(
            *passthrough_cols,
            "_keys",
            posexplode(MEMBERS).alias("_index", "field", "json")
        )
        .filter(col("_keys").isNull() | is_first_occurrence)
        .select(
            *passthrough_cols,
            "field",
            _infer_json_kind(col("json")).alias("kind"),
            "json"
        )
    )


def profile_keys(df: DataFrame, text_col: str = "line") -> DataFrame:
    """Return one row per top-level key, with ``field``, ``type``, ``n_present`` and ``n_null``."""
    return (
        explode_members(df, text_col)
        .groupBy("field")
        .agg(
            _common_type().alias("type"),
            count("*").alias("n_present"),
            count_if(col("kind") == "null").alias("n_null"),
        )
    )


def infer_schema(
    df: DataFrame, text_col: str = "line", max_columns: int | None = None
) -> StructType:
    """Infer a schema covering all keys, including nested ones, sorted by code point.

    Invalid records are ignored. Integers beyond 64 bits keep full precision, and a mix of integers
    and fractions widens to double. Any other mix falls back to string, as does a key whose value is
    always ``{}``. Raises ``ResultTooLarge`` if ``max_columns`` is set and exceeded.
    """
    kind, common_type = col("kind"), col("type")
    is_nested = kind.isin("array", "object")
    exceeds_precision = (kind == "integer") & (length("json") > 38)
    field_types_df = (
        explode_members(df, text_col)
        .withColumn("nested", when(is_nested, try_parse_json("json")))
        .groupBy("field")
        .agg(
            _common_type().alias("type"),
            schema_of_variant_agg("nested").alias("shape"),
            bool_or(kind == "fraction").alias("has_fractions"),
            bool_or(exceeds_precision | is_nested & isnull("nested")).alias(
                "needs_text"
            ),
        )
        .select(
            "field",
            when(col("needs_text"), "string")
            .when(common_type.isin("array", "struct"), col("shape"))
            .when((common_type == "double") & ~col("has_fractions"), _WIDE_INTEGER)
            .otherwise(common_type),
        )
    )
    rows = (
        field_types_df.collect()
        if max_columns is None
        else collect_all(field_types_df, max_columns)
    )
    types_by_ddl = {ddl: _parse_variant_type(ddl) for ddl in {ddl for _, ddl in rows}}
    return StructType(
        [StructField(field, types_by_ddl[ddl]) for field, ddl in sorted(rows)]
    )


def _infer_json_kind(json: Column) -> Column:
    return (
        when(json.isNull(), "null")
        .when(json.startswith(" "), "string")
        .when(json.startswith("{"), "object")
        .when(json.startswith("["), "array")
        .when(json.isin("true", "false"), "boolean")
        .when(matches_fully(json, "-?[0-9]+"), "integer")
        .otherwise("fraction")
    )


def _common_type() -> Column:
    """Aggregate ``explode_members`` rows to the narrowest type that fits all non-null values."""
    kind = nullif(col("kind"), lit("null"))
    fits_64_bits = (kind == "integer") & col("json").try_cast("bigint").isNotNull()
    return (
        when(every(when(kind.isNotNull(), fits_64_bits)), "bigint")
        .when(every(kind.isin("integer", "fraction")), "double")
        .when(every(kind == "boolean"), "boolean")
        .when(every(kind == "array"), "array")
        .when(every(kind == "object"), "struct")
        .otherwise("string")
    )


def _parse_variant_type(variant_ddl: str) -> DataType:
    """Parse a type string from ``schema_of_variant_agg``, which uses OBJECT in place of STRUCT."""
    ddl = re.sub(r"(`[^`]*`)|OBJECT<", lambda match: match[1] or "STRUCT<", variant_ddl)
    return _to_storable_type(DataType.fromDDL(ddl))


def _to_storable_type(data_type: DataType) -> DataType:
    if isinstance(data_type, ArrayType):
        return ArrayType(_to_storable_type(data_type.elementType))
    if isinstance(data_type, StructType) and data_type.fields:
        return StructType(
            [
                StructField(field.name, _to_storable_type(field.dataType))
                for field in data_type
            ]
        )
    if (
        isinstance(data_type, DecimalType)
        and data_type.scale == 0
        and data_type.precision > 18
    ):
        return DecimalType(38, 0)
    if isinstance(data_type, FractionalType):
        return DoubleType()
    return data_type if isinstance(data_type, (LongType, BooleanType)) else StringType()
