"""Basic jobs for creating, previewing, filtering, sorting and querying tables."""

from tablewright.jobs.basics import selections, sql, squares, tables

__all__ = ["selections", "sql", "squares", "tables"]
