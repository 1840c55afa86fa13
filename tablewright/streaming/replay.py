"""Read a stored table as a stream."""

import dataclasses
import hashlib
import math
from collections.abc import Callable, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from tablewright.plans.sizing import MAX_ROWS_PER_TASK
from tablewright.plans.workspace import new_scratch_path
from tablewright.sources.storage import is_folder, list_names, get_size_and_mtime
from tablewright.sources.tables import load_table, table_path
from tablewright.sources.versioned import VersionedTable
from tablewright.streaming.live import LiveTable

DEFAULT_BATCHES = 3

_MIN_FILES_PER_BATCH = 3
_MIN_ROWS_PER_FILE = 20_000
# Limits how much data is reprocessed after a restart.
_MAX_FILES_PER_BATCH = 10_000
# By default, Spark ignores new files with timestamps over a week older than the latest file seen.
_MAX_FILE_AGE = "36500d"


def replay_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    work_dir: str,
    columns: Sequence[str] = ("*",),
    min_batches: int = DEFAULT_BATCHES,
    may_grow: bool = False,
) -> DataFrame:
    """Stream the table's ``columns``, with their declared types, in ``min_batches`` or more batches.

    A table with enough files is read in place, and the stream picks up files added later. A file
    cannot span micro-batches, so other tables are copied to smaller files in ``work_dir``. The copy
    is made only once, so that a resumed query sees the same files; an error is raised if the source
    files have changed since. With ``may_grow``, a directory is read in place even if that produces
    fewer batches.
    """
    df = load_table(spark, data_dir, table_name).select(*columns)
    files = df.inputFiles()
    source_path = table_path(data_dir, table_name)
    staging_dir = f"{work_dir}/pieces"
    read_in_place = len(files) >= min_batches or (
        may_grow and is_folder(spark, source_path)
    )
    if list_names(spark, staging_dir) or not read_in_place:
        files = _ensure_replay_files(df, staging_dir, min_batches)
        source_path = unquote(files[0]).rpartition("/")[0]
    return (
        spark.readStream.schema(df.schema)
        .option("maxFilesPerTrigger", _files_per_batch(len(files), min_batches))
        .option("maxFileAge", _MAX_FILE_AGE)
        .parquet(source_path)
    )


def replay_into_live_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    create_live_table: Callable[[DataFrame, str], LiveTable],
    work_dir: str | None = None,
    columns: Sequence[str] = ("*",),
) -> DataFrame:
    """Stream the source into the table built by ``create_live_table`` and return the result.

    Passing ``work_dir`` implies the query will be resumed, so the source may grow between runs.
    """
    may_grow = work_dir is not None
    work_dir = work_dir or new_scratch_path(spark, f"{table_name}-stream")
    stream_df = replay_table(
        spark, data_dir, table_name, work_dir, columns, may_grow=may_grow
    )
    return create_live_table(stream_df, f"{work_dir}/result").catch_up()


def _ensure_replay_files(
    df: DataFrame, staging_dir: str, min_batches: int
) -> list[str]:
    """Return the files of the staged copy, keyed by source fingerprint and created if missing."""
    spark = df.sparkSession
    file_stats = [
        (file, get_size_and_mtime(spark, unquote(file)))
        for file in sorted(df.inputFiles())
    ]
    fingerprint = hashlib.sha256(repr(file_stats).encode()).hexdigest()
    if any(name != fingerprint for name in list_names(spark, staging_dir)):
        raise RuntimeError(
            f"the table has changed since it was copied to {staging_dir}"
        )
    staged_table = VersionedTable(spark, f"{staging_dir}/{fingerprint}", df.schema)
    if not staged_table.exists():
        num_cores = spark.sparkContext.defaultParallelism
        rows_per_file = _rows_per_file(df.count() / min_batches, num_cores)
        dataclasses.replace(staged_table, max_rows_per_file=rows_per_file).replace(df)
    return staged_table.read().inputFiles()


def _rows_per_file(rows_per_batch: float, num_cores: int) -> int:
    """Choose rows per file so a batch has at least a few files, or one per core if large enough."""
    rows_per_core = max(rows_per_batch / num_cores, _MIN_ROWS_PER_FILE)
    return math.ceil(
        min(rows_per_core, rows_per_batch / _MIN_FILES_PER_BATCH, MAX_ROWS_PER_TASK)
    )


def _files_per_batch(num_files: int, min_batches: int) -> int:
    """Choose files per trigger to give exactly ``min_batches`` batches if possible, else more."""
    max_files = min(math.ceil(num_files / min_batches), _MAX_FILES_PER_BATCH)
    return (
        max_files
        if max_files * (min_batches - 1) < num_files
        else max(1, max_files - 1)
    )
