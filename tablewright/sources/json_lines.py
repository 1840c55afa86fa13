"""Read and write JSON Lines files (one JSON object per line)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, isnull, lit, when
from pyspark.sql.types import StructType

from tablewright.functions.names import named
from tablewright.sources.json_records import (
    MEMBERS,
    is_blank_line,
    parse_records,
    parse_valid_records,
    with_members,
)
from tablewright.sources.json_schema import infer_schema
from tablewright.sources.storage import existing_input

PERMISSIVE, DROPMALFORMED, FAILFAST = MODES = (
    "PERMISSIVE",
    "DROPMALFORMED",
    "FAILFAST",
)
CORRUPT_RECORD = "corrupt_record"

_LINE_BREAK = "\n"
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


class CorruptRecordsError(ValueError):
    """Raised in FAILFAST mode when ``n_damaged`` lines are neither blank nor one JSON object."""

    def __init__(self, path: str, n_corrupt: int):
        super().__init__(f"{n_corrupt} damaged lines in {path}")
        self.n_damaged = n_corrupt


def write_lines(df: DataFrame, output_dir: str, text_col: str = "line") -> None:
    """Write each value of ``text_col`` verbatim as a line of text under a new ``output_dir``.

    Readers strip a byte-order mark (BOM) at the start of a file. Lines that begin with a BOM are
    therefore preceded by an empty line, so they read back the same at any position in the file.
    """
    line = named(text_col)
    padded_line = when(
        line.startswith(_BYTE_ORDER_MARK), concat(lit(_LINE_BREAK), line)
    )
    df.select(padded_line.otherwise(line)).write.text(output_dir, lineSep=_LINE_BREAK)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the non-blank lines of the files at ``path`` into a ``line`` column."""
    with existing_input(path):
        raw_df = spark.read.text(path, lineSep=_LINE_BREAK)
    return raw_df.select(col("value").alias("line")).filter(~is_blank_line(col("line")))


def infer_file_schema(spark: SparkSession, path: str) -> StructType:
    """Infer a schema from all lines of the files at ``path`` using ``infer_schema``."""
    return infer_schema(read_lines(spark, path))


def count_corrupt_lines(spark: SparkSession, path: str) -> int:
    """Count the lines at ``path`` that are neither blank nor exactly one JSON object."""
    return (
        with_members(read_lines(spark, path), col("line"))
        .filter(isnull(MEMBERS))
        .count()
    )


def read_json_lines(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    corrupt_column: str | None = None,
    mode: str | None = None,
) -> DataFrame:
    """Read the files at ``path`` into a DataFrame, following the rules of ``parse_records``.

    If no schema is given, it is inferred from all lines in an extra pass. ``mode`` controls how
    corrupt lines are handled. PERMISSIVE keeps their raw text in a trailing ``corrupt_column``,
    and is the default if that argument is set. Otherwise the default is DROPMALFORMED, which drops
    them. FAILFAST checks eagerly and raises ``CorruptRecordsError`` if it finds any.
    """
    mode = (mode or (PERMISSIVE if corrupt_column else DROPMALFORMED)).upper()
    if mode not in MODES:
        raise ValueError(f"mode must be one of {', '.join(MODES)}, not {mode}")
    if mode == FAILFAST and (n_corrupt := count_corrupt_lines(spark, path)):
        raise CorruptRecordsError(path, n_corrupt)

    lines_df = read_lines(spark, path)
    if schema is None:
        schema = infer_schema(lines_df)
    if mode != PERMISSIVE:
        return parse_valid_records(lines_df, schema)

    corrupt_column = corrupt_column or CORRUPT_RECORD
    parsed_df = parse_records(
        lines_df.toDF(corrupt_column), schema, corrupt_column, [corrupt_column]
    )
    line, is_record, *fields = map(named, parsed_df.columns)
    return parsed_df.select(*fields, when(~is_record, line).alias(corrupt_column))
