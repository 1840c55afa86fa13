"""Hadoop FileSystem helpers that work on any file system Spark is configured for."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession


class MissingInput(FileNotFoundError):
    """Raised when an input path does not exist."""


@contextmanager
def existing_input(path: str) -> Iterator[None]:
    """Re-raise Spark's error for a missing ``path`` as ``MissingInput``."""
    try:
        yield
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise MissingInput(f"input not found: {path}") from error
        raise


def is_folder(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` is a directory. The path must exist."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.getFileStatus(path).isDirectory()


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the entry names in ``directory``, or an empty list if it does not exist."""
    fs, path = _get_fs_and_path(spark, directory)
    if not fs.exists(path):
        return []
    return [entry.getPath().getName() for entry in fs.listStatus(path)]


def stored_bytes(spark: SparkSession, location: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.getContentSummary(path).getLength()


def get_size_and_mtime(spark: SparkSession, file_path: str) -> tuple[int, int]:
    """Return a file's size in bytes and its modification time in epoch milliseconds."""
    fs, path = _get_fs_and_path(spark, file_path)
    status = fs.getFileStatus(path)
    return status.getLen(), status.getModificationTime()


def create_marker(spark: SparkSession, file_path: str) -> None:
    """Atomically create an empty marker file. Fails if it already exists."""
    fs, path = _get_fs_and_path(spark, file_path)
    fs.create(path, False).close()


def _get_fs_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
