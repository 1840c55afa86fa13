"""Materialised tables maintained by streaming queries.

A live table is a directory containing both the query's checkpoint and its output. The output can
be read at any time and includes only committed micro-batches. A query started on the same directory
resumes from the checkpoint, and writes are idempotent when Spark retries a micro-batch.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tablewright.operators.leaders import get_latest_per_key
from tablewright.plans.workspace import is_local_mode
from tablewright.sources.local import table_from_rows
from tablewright.sources.storage import list_names
from tablewright.sources.versioned import VersionedTable

_BATCH = "_batch"
_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

# Keep unbounded state on disk, and checkpoint only its changelog after each micro-batch.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class LiveTable:
    """A streaming query and its output table. Build one with this module's factory functions.

    ``read()`` returns the table as of the last committed batch, even while the query is running.
    """

    spark: SparkSession
    folder: str
    writer: DataStreamWriter
    read: Callable[[], DataFrame]
    settings: Mapping[str, str]

    def start(self, interval: str = "0 seconds") -> StreamingQuery:
        """Start or resume the query in the background, triggering a batch every ``interval``."""
        return self._start(self.writer.trigger(processingTime=interval))

    def catch_up(self) -> DataFrame:
        """Process all available data, stop the query, and return the table."""
        self._start(self.writer.trigger(availableNow=True)).awaitTermination()
        return self.read()

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        with _override_settings(self.spark, self.settings):
            return writer.option(
                "checkpointLocation", f"{self.folder}/checkpoint"
            ).start()


def create_append_table(stream_df: DataFrame, folder: str) -> LiveTable:
    """Create a live table that appends a stream, such as a deduplicated one, to Parquet."""
    spark = stream_df.sparkSession
    path = f"{folder}/data"

    def read() -> DataFrame:
        if not list_names(spark, path):
            return table_from_rows(spark, [], stream_df.schema)
        return spark.read.schema(stream_df.schema).parquet(path)

    writer = stream_df.writeStream.format("parquet").option("path", path)
    return LiveTable(spark, folder, writer, read, _large_state_settings(spark))


def create_report_table(
    agg_df: DataFrame,
    folder: str,
    finish: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> LiveTable:
    """Create a live table that rewrites a low-cardinality aggregation after every micro-batch.

    ``finish`` transforms the aggregated rows into the stored report. It runs on a batch DataFrame,
    so it can use operations that streaming does not support, such as a second aggregation. Map-side
    partial aggregation allows the state to use far fewer partitions than there are cores.
    """
    spark = agg_df.sparkSession
    table = VersionedTable(spark, folder, finish(agg_df).schema)
    settings = {
        _SHUFFLE_PARTITIONS_SETTING: str(
            math.isqrt(spark.sparkContext.defaultParallelism)
        )
    }
    writer = _build_batch_writer(
        agg_df, "complete", lambda df, batch_id: table.replace(finish(df), batch_id)
    )
    return LiveTable(spark, folder, writer, table.read, settings)


def create_upsert_table(
    agg_df: DataFrame, folder: str, keys: Sequence[str]
) -> LiveTable:
    """Create a live table that upserts the aggregation groups updated by each micro-batch."""

    def add_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
        return df.withColumn(_BATCH, lit(batch_id).cast("bigint"))

    def get_latest_records(df: DataFrame) -> DataFrame:
        return get_latest_per_key(df, keys, [_BATCH])

    spark = agg_df.sparkSession
    table = VersionedTable(
        spark, folder, add_batch_id(agg_df, 0).schema, get_latest_records, keys
    )
    writer = _build_batch_writer(
        agg_df,
        "update",
        lambda df, batch_id: table.add(add_batch_id(df, batch_id), batch_id),
    )
    settings = _large_state_settings(spark)
    return LiveTable(spark, folder, writer, lambda: table.read().drop(_BATCH), settings)


def create_selection_table(
    stream_df: DataFrame,
    folder: str,
    select: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
) -> LiveTable:
    """Create a live table of the rows ``select`` retains from a stream, such as the latest per key.

    Applying ``select`` to the combined per-batch results must equal applying it to the full input,
    and it may only compare rows with equal ``keys``. No state beyond the table is then needed.
    """
    table = VersionedTable(
        stream_df.sparkSession, folder, select(stream_df).schema, select, keys
    )
    writer = _build_batch_writer(
        stream_df, "append", lambda df, batch_id: table.add(select(df), batch_id)
    )
    return LiveTable(stream_df.sparkSession, folder, writer, table.read, settings={})


def _build_batch_writer(
    stream_df: DataFrame,
    output_mode: str,
    write_batch: Callable[[DataFrame, int], bool],
) -> DataStreamWriter:
    """Build a writer that calls ``write_batch`` per batch, with its ID as the table version."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not write_batch(batch_df, batch_id):
            # The batch was already written, but Spark commits state only once it is consumed.
            batch_df.write.format("noop").mode("append").save()

    return stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch)


def _large_state_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings for RocksDB state with one partition per core, omitting any already set.

    A query's partition count is fixed on first start, when a cluster's executors may not all be
    running yet, so on a cluster the count is never lower than Spark's default.
    """
    num_partitions = spark.sparkContext.defaultParallelism
    if not is_local_mode(spark):
        num_partitions = max(
            num_partitions, int(spark.conf.get(_SHUFFLE_PARTITIONS_SETTING))
        )
    defaults = _ROCKSDB_STATE_SETTINGS | {
        _SHUFFLE_PARTITIONS_SETTING: str(num_partitions)
    }
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }


@contextmanager
def _override_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. A query copies them on start, so restoring is safe."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
