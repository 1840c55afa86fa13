"""Salary reports, rankings, estimates and models."""

from tablewright.jobs.pay import estimates, modelling, rankings, reports

__all__ = ["estimates", "modelling", "rankings", "reports"]
