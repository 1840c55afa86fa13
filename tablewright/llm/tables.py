"""Schemas and helpers for the corpus tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from tablewright.sources.files import load
from tablewright.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def load_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Load a table with its schema from ``SCHEMAS``, ignoring any extra columns in the files."""
    return load(spark, table_path(data_dir, table_name), "parquet", SCHEMAS[table_name])


def is_held_out(n_folds: int) -> Column:
    """Return whether ``doc_id`` is in the fold excluded from training. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(0)
