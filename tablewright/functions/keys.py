"""Lossless encoding of multiple string columns as a composite key."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    lit,
    nullif,
    replace,
    substring_index,
)

_SEPARATOR = "|"
_ESCAPES = {"%": "%25", _SEPARATOR: "%7C"}
# Safe as a null sentinel because escaping never produces a lone percent sign.
_NULL = "%"


def encode_composite_key(columns: Iterable[Column]) -> Column:
    """Encode ``columns`` as a collision-free string key with null-safe equality."""
    parts = []
    for column in columns:
        for raw, escaped in _ESCAPES.items():
            column = replace(column, lit(raw), lit(escaped))
        parts.append(coalesce(column, lit(_NULL)))
    return concat_ws(_SEPARATOR, *parts)


def extract_key_part(key: Column, index: int) -> Column:
    """Decode the part at zero-based ``index`` of a key built by ``encode_composite_key``."""
    # Unlike split, substring_index preserves bytes that are not valid UTF-8.
    part = substring_index(substring_index(key, _SEPARATOR, index + 1), _SEPARATOR, -1)
    decoded = nullif(part, lit(_NULL))
    for raw, escaped in reversed(_ESCAPES.items()):
        decoded = replace(decoded, lit(escaped), lit(raw))
    return decoded
