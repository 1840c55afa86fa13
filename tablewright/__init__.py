"""Load, profile, rank and validate large tables and JSON feeds with PySpark."""

__version__ = "0.1.0"
