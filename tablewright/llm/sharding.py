"""Deterministically shuffle rows into shards with a Feistel permutation of global row numbers.

The permutation needs no lookup table. The seed and row count are enough to map a row to its slot
and back, so a training run can resume without an index.
See Black and Rogaway, "Ciphers with Arbitrary Finite Domains" (2002).
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    col,
    lit,
    pmod,
    raise_error,
    sequence,
    struct,
    when,
    xxhash64,
)

from tablewright.functions.names import named
from tablewright.llm.expressions import content_hash, integer_divide
from tablewright.llm.running_totals import with_exclusive_running_total

_ROUNDS = 8
# If more than this many values are outside the domain, a step hits one with probability below 1/15.
_MAX_CYCLE_WALK_STEPS = 64


@dataclass(frozen=True)
class FeistelPermutation:
    """A keyed bijection of ``0 .. size - 1``.

    The network permutes the smallest square that covers the domain. It is reapplied to any
    out-of-domain result (cycle walking) until the value is back in the domain.
    """

    size: int
    seed: int = 0

    def forward(self, index: Column) -> Column:
        """Return the permuted position of ``index``."""

        def apply_round(value: Column, round_index: Column) -> Column:
            left, right = self._halves(value)
            return right * self._side + pmod(
                left + self._mask(right, round_index), self._side
            )

        return self._walk(index, sequence(lit(1), lit(_ROUNDS)), apply_round)

    def backward(self, position: Column) -> Column:
        """Return the original index that maps to ``position``."""

        def invert_round(value: Column, round_index: Column) -> Column:
            right, masked = self._halves(value)
            return (
                pmod(masked - self._mask(right, round_index), self._side) * self._side
                + right
            )

        return self._walk(position, sequence(lit(_ROUNDS), lit(1)), invert_round)

    @property
    def _side(self) -> int:
        return math.isqrt(max(self.size - 1, 0)) + 1

    def _halves(self, value: Column) -> tuple[Column, Column]:
        return integer_divide(value, self._side), value % self._side

    def _mask(self, half: Column, round_index: Column) -> Column:
        return pmod(
            xxhash64(lit(self.seed).cast("bigint"), round_index, half), self._side
        )

    def _walk(self, start: Column, rounds: Column, round_fn: Callable) -> Column:
        def apply_network(value: Column) -> Column:
            return aggregate(rounds, value, round_fn)

        def keep_if_in_domain(value: Column, fallback: Column) -> Column:
            return when(value < self.size, value).otherwise(fallback)

        max_steps = min(self._side**2 - self.size, _MAX_CYCLE_WALK_STEPS)
        return aggregate(
            array_repeat(lit(0), max_steps),
            apply_network(start.cast("bigint")),
            lambda acc, _: keep_if_in_domain(acc, apply_network(acc)),
            lambda acc: keep_if_in_domain(
                acc, raise_error("endless cycle walk: change the seed")
            ),
        )


def assign_shards(
    df: DataFrame, n_shards: int, key: str = "doc_id", seed: int = 0
) -> DataFrame:
    """Add ``row_number``, ``shard`` and ``slot``, replacing any existing columns with those names.

    Rows are numbered from 0 in ``key`` order, nulls first, so the result does not depend on input
    order or partitioning. Permuted row numbers are assigned to shards round-robin: shard row
    counts differ by at most one, and each shard's slots are contiguous from 0.

    Ties on ``key`` are broken by a content hash, and each duplicate row gets its own slot. Text
    passes through unchanged, including null, empty and very long values. Empty input gives empty
    output.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    payload = df.drop("row_number", "shard", "slot")
    rows = payload.select(
        named(key).alias("key"),
        content_hash(payload).alias("content"),
        struct("*").alias("row"),
    )
    numbered = with_exclusive_running_total(
        rows, "row_number", lit(1), ["key"], ["content"]
    )
    position = FeistelPermutation(df.count(), seed).forward(col("row_number"))
    return numbered.withColumn("place", position).select(
        "row.*",
        "row_number",
        (col("place") % n_shards).cast("int").alias("shard"),
        integer_divide(col("place"), n_shards).alias("slot"),
    )


def row_number_at(
    shard: Column, slot: Column, n_rows: int, n_shards: int, seed: int = 0
) -> Column:
    """Compute the ``row_number`` that ``assign_shards`` maps to a slot, without reading the data."""
    return FeistelPermutation(n_rows, seed).backward(
        slot.cast("bigint") * n_shards + shard
    )


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write Parquet to a new ``output_dir``, partitioned by shard.

    Reading a shard's files in name order yields its rows in slot order. Multiple tasks can write
    one shard, so the shard count does not limit parallelism.
    """
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(output_dir)
