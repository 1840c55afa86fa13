"""Helpers for data-derived column names, which may contain any character."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col


def quote_identifier(name: str) -> str:
    """Quote ``name`` as an identifier so that dots and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Reference a top-level column by its literal ``name``."""
    return col(quote_identifier(name))


def make_unique_names(names: Iterable[str], taken: Iterable[str] = ()) -> list[str]:
    """Add a numeric suffix to each name that collides with an earlier name or one in ``taken``.

    Spark resolves names case-insensitively, so ``Age`` collides with ``age``.
    """
    used = {name.lower() for name in taken}
    unique_names = []
    for name in names:
        candidate, suffix = name, 1
        while candidate.lower() in used:
            suffix += 1
            candidate = f"{name}_{suffix}"
        used.add(candidate.lower())
        unique_names.append(candidate)
    return unique_names
