"""Built-in jobs on a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame."""

from tablewright.jobs import basics, feeds, live, pay, quality
from tablewright.jobs.catalog import JOBS, purpose, sql_definition

__all__ = [
    "JOBS",
    "basics",
    "feeds",
    "live",
    "pay",
    "purpose",
    "quality",
    "sql_definition",
]
