"""Load, inspect and apply the people and payroll JSON Lines feeds."""

from tablewright.jobs.feeds import history, payroll, people

__all__ = ["history", "payroll", "people"]
