"""Job registry and lookup of each job's reference SQL."""

import inspect
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

JOBS: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Register a function taking ``(spark, data_dir)`` as a CLI job under its own name."""
    JOBS[function.__name__] = function
    return function


def purpose(function: Job) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(function).splitlines()[0]


def sql_definition(function: Job) -> str | None:
    """Read a job's reference DuckDB query from its package, or return None if it has none.

    Jobs never run these queries. They specify the expected result as simply as possible, without
    regard for scale, and the tests compare each job's output against its query.
    """
    package = function.__module__.rpartition(".")[0]
    if not package:
        return None
    sql_file = files(package) / f"{function.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
