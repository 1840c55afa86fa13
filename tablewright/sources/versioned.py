"""A versioned Parquet table that supports reads during writes.

Each write goes to its own directory and is committed by creating a marker file. Partial writes are
therefore never visible, retries are detected by version number, and data is never overwritten.
Concurrent writers are not supported.

Provides the minimal table format features that merges and streams need, without extra jars.
"""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, xxhash64
from pyspark.sql.types import StructType

from tablewright.functions.names import named
from tablewright.plans.sizing import fits_broadcast
from tablewright.sources.local import table_from_rows
from tablewright.sources.storage import create_marker, list_names, stored_bytes

_FULL = "full"
_DELTA = "added"
# All deltas since the last full write, compacted into a single write.
_COMPACTED = "gathered"
# A full rewrite is worthwhile once the deltas reach this fraction of the base size in bytes.
_REWRITE_RATIO = 0.5
_PART = "part"


@dataclass(frozen=True, order=True)
class _Write:
    version: int
    kind: str
    attempt: str

    @classmethod
    def parse(cls, name: str) -> "_Write":
        version, kind, attempt = name.split("-")
        return cls(int(version), kind, attempt)

    @property
    def name(self) -> str:
        return f"{self.version:010d}-{self.kind}-{self.attempt}"


@dataclass(frozen=True)
class VersionedTable:
    """A table stored in ``folder`` as a base (the latest full write) plus subsequent deltas.

    If ``merge`` is set, ``add`` is an upsert. The function reduces the base and delta rows for each
    value of ``keys`` to the rows to retain, such as the latest. It is applied on read, and only to
    changed keys, so a write only has to store its own rows. After ``max_parts`` writes the deltas
    are compacted; the table is fully rewritten only once they reach half the size of the base.

    If ``divided_by`` is set, the output files are partitioned by that column.
    """

    spark: SparkSession
    folder: str
    schema: StructType | str
    merge: Callable[[DataFrame], DataFrame] | None = None
    keys: Sequence[str] = ()
    max_parts: int = 16
    max_rows_per_file: int | None = None
    divided_by: str | None = None
    _last_seen: list[_Write] = field(default_factory=list, init=False, compare=False)

    def exists(self) -> bool:
        """Return whether the table has any committed writes."""
        return bool(self._current())

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes."""
        writes = self._current()
        if self.merge is None or len(writes) < 2:
            return self._scan(writes)
        base_df = self._scan(writes[:1])
        delta_df = self._scan(writes[1:])
        if self.keys and not self._worth_rewriting(writes):
            key_hash = xxhash64(*map(named, self.keys))
            changed_keys = delta_df.select(key_hash.alias("_changed"))
            is_changed = key_hash == col("_changed")
            if fits_broadcast(changed_keys):
                matched_df = base_df.join(
                    broadcast(changed_keys), is_changed, "left_semi"
                )
                unchanged_df = base_df.join(
                    broadcast(changed_keys), is_changed, "left_anti"
                )
                return unchanged_df.unionByName(
                    self.merge(matched_df.unionByName(delta_df))
                )
        return self.merge(self._scan(writes))

    def add(self, df: DataFrame, version: int | None = None) -> bool:
        """Append or upsert ``df``. Skip and return False if ``version`` is the latest commit."""
        writes = self._before(version)
        if 0 < len(writes) < self.max_parts:
            return self._write(df, _DELTA, version, writes)
        kind = _FULL if self._worth_rewriting(writes) else _COMPACTED
        to_compact = writes if kind == _FULL else writes[1:]
        df = self._scan(to_compact).unionByName(df) if to_compact else df
        return self._write(self.merge(df) if self.merge else df, kind, version, writes)

    def replace(self, df: DataFrame, version: int | None = None) -> bool:
        """Replace the table with ``df``. Return False if ``version`` is the latest commit."""
        return self._write(df, _FULL, version, self._before(version))

    def unused_paths(self) -> list[str]:
        """List paths left by superseded versions and failed writes, for the caller to delete."""
        active_writes = self._current()
        latest_version = active_writes[-1].version if active_writes else -1
        return [
            f"{self.folder}/{subdir}/{write.name}"
            for subdir in ("commits", "data")
            for write in map(
                _Write.parse, list_names(self.spark, f"{self.folder}/{subdir}")
            )
            if write not in active_writes and write.version <= latest_version
        ]

    def _current(self) -> list[_Write]:
        commits = list_names(self.spark, f"{self.folder}/commits")
        return _active_writes(sorted(map(_Write.parse, commits)))

    def _before(self, version: int | None) -> list[_Write]:
        """Return the active writes, skipping the commit listing for consecutive versions."""
        if self._last_seen and version == self._last_seen[-1].version + 1:
            return list(self._last_seen)
        return self._current()

    def _data_folder(self, write: _Write) -> str:
        return f"{self.folder}/data/{write.name}"

    def _worth_rewriting(self, writes: list[_Write]) -> bool:
        sizes = [stored_bytes(self.spark, self._data_folder(write)) for write in writes]
        return sum(sizes[1:]) >= _REWRITE_RATIO * sum(sizes[:1])

    def _scan(self, writes: list[_Write]) -> DataFrame:
        if not writes:
            return table_from_rows(self.spark, [], self.schema)
        paths = map(self._data_folder, writes)
        return self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def _write(
        self, df: DataFrame, kind: str, version: int | None, commits: list[_Write]
    ) -> bool:
        next_version = commits[-1].version + 1 if commits else 0
        if version == next_version - 1:
            return False
        if version is not None and version < next_version:
            raise ValueError(
                f"{self.folder} is past version {version}; is its checkpoint lost?"
            )
        write = _Write(
            next_version if version is None else version, kind, uuid.uuid4().hex
        )
        writer = df.write
        if self.divided_by:
            writer = df.withColumn(_PART, named(self.divided_by)).write.partitionBy(
                _PART
            )
        if self.max_rows_per_file:
            writer = writer.option("maxRecordsPerFile", self.max_rows_per_file)
        self._last_seen.clear()
        writer.parquet(self._data_folder(write))
        create_marker(self.spark, f"{self.folder}/commits/{write.name}")
        self._last_seen.extend(_active_writes([*commits, write]))
        return True


def _active_writes(writes: list[_Write]) -> list[_Write]:
    """Return the writes that have not been superseded, starting with the full write."""
    active: list[_Write] = []
    for write in writes:
        active = [*active[: {_FULL: 0, _COMPACTED: 1}.get(write.kind)], write]
    return active
