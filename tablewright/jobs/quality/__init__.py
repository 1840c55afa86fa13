"""Profile and validate tables, and summarise data quality checks logged by other applications."""

from tablewright.jobs.quality import (
    check_log,
    cleaning,
    expectations,
    keys,
    profiles,
    suites,
)

__all__ = ["check_log", "cleaning", "expectations", "keys", "profiles", "suites"]
