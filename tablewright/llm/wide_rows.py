"""Join a computed column onto a wide table without shuffling the wide rows.

The rows are written as a bucketed table, with each task writing to a single bucket. A join on the
bucket key then shuffles only the computed values.
"""

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    spark_partition_id,
    struct,
)

from tablewright.functions.names import named
from tablewright.functions.numeric import constant_array
from tablewright.plans.workspace import new_scratch_path

_BUCKET = "_bucket"
_ROW = "_row"
_ROWS_PER_RUN = 8192
_MAX_BUCKETS_SETTING = "spark.sql.sources.bucketing.maxBuckets"
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


@dataclass(frozen=True)
class WideRows:
    """A bucketed table whose ``rows`` are keyed by the ``_bucket`` and ``_row`` columns."""

    rows: DataFrame
    n_buckets: int

    @classmethod
    def store(
        cls, df: DataFrame, purpose: str, n_buckets: int, compression: str
    ) -> "WideRows":
        """Write ``df`` to shared scratch storage, assigning partitions to buckets round-robin."""
        spark = df.sparkSession
        n_buckets = min(n_buckets, int(spark.conf.get(_MAX_BUCKETS_SETTING)))
        keyed_df = df.withColumns(
            {
                _BUCKET: _bucket_key(spark, n_buckets),
                _ROW: monotonically_increasing_id(),
            }
        )
        return cls(
            _store_bucketed(keyed_df, purpose, n_buckets, compression), n_buckets
        )

    def with_value(self, values: DataFrame, name: str) -> DataFrame:
        """Add column ``name`` from ``values``, which must contain each row key exactly once.

        A second join key would make Spark shuffle the bucketed table. Instead, the values for each
        run of consecutive rows are collected into an array, which each row indexes by its offset.
        """
        row_id, run_start = col(_ROW), col("_first")
        sorted_values = sort_array(collect_list(struct(row_id, named(name))))
        runs = (
            values.repartition(self.n_buckets, _BUCKET)
            .groupBy(_BUCKET, (row_id - row_id % _ROWS_PER_RUN).alias("_first"))
            .agg(sorted_values[name].alias("_values"))
        )
        # Use a shuffle hash join, since a sort-merge join would sort the wide rows.
        return (
            self.rows.join(runs.hint("shuffle_hash"), _BUCKET)
            .filter((row_id >= run_start) & (row_id < run_start + _ROWS_PER_RUN))
            .withColumn(name, get("_values", (row_id - run_start).cast("int")))
            .drop(_BUCKET, _ROW, "_first", "_values")
        )


def _bucket_key(spark: SparkSession, n_buckets: int) -> Column:
    """Build a key that assigns partitions to buckets round-robin.

    Spark hashes the key, so raw partition ids would overload some buckets and leave others empty.
    """
    by_bucket = spark.range(16 * n_buckets).groupBy(pmod(F.hash("id"), lit(n_buckets)))
    keys = sorted(key for _, key in by_bucket.agg(F.min("id")).collect())
    return get(constant_array(keys), spark_partition_id() % len(keys)).cast("bigint")


def _store_bucketed(
    df: DataFrame, purpose: str, n_buckets: int, compression: str
) -> DataFrame:
    """Write ``df`` as bucketed Parquet and read it back.

    Bucketing requires a catalog table. The table is dropped immediately, but its files remain.
    """
    spark = df.sparkSession
    table_name = f"tablewright_{uuid.uuid4().hex}"
    path = new_scratch_path(spark, purpose)
    original_max_writers = spark.conf.get(_OPEN_FILES_SETTING)
    try:
        # Without concurrent writers, a task sorts its rows by bucket even if it has only one.
        spark.conf.set(_OPEN_FILES_SETTING, 2)
        df.write.bucketBy(n_buckets, _BUCKET).saveAsTable(
            table_name, "parquet", path=path, compression=compression
        )
        return spark.table(table_name)
    finally:
        spark.conf.set(_OPEN_FILES_SETTING, original_max_writers)
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
