"""Size-aware joins that broadcast the smaller side only after checking that it fits."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    sequence,
    xxhash64,
)

from tablewright.functions.hashing import row_salt
from tablewright.functions.names import named
from tablewright.plans.sizing import SAMPLED_ROWS_PER_TASK, Workload, fits_broadcast
from tablewright.plans.workspace import materialize


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join that treats null keys as equal, as ``groupBy`` does.

    Join keys must have the same types on both sides. Rows are joined on the key hash and then
    compared, because Spark looks up and sorts one integer 2-3x as fast as null-safe keys.
    """
    for key in keys:
        types = {side.schema[key].dataType.simpleString() for side in (left, right)}
        if len(types) > 1:
            raise TypeError(
                f"the key {key} has the types {' and '.join(sorted(types))}"
            )
    aliases = {key: f"_key_{i}" for i, key in enumerate(keys)}
    left_keys = [named(key) for key in keys]
    right_keys = [col(key) for key in aliases.values()]
    key_matches = [
        coalesce(a == b, a.isNull() & b.isNull()) for a, b in zip(left_keys, right_keys)
    ]
    condition = [xxhash64(*left_keys) == xxhash64(*right_keys), *key_matches]
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


class GroupJoin:
    """A reusable, skew-aware left join of ``df`` to lookup tables with one row per group.

    The strategy is chosen once by measuring ``largest_lookup``, which must be at least as large as
    any table passed to ``attach``. If it is small, lookups are broadcast and ``df`` is not
    shuffled. Otherwise both sides are shuffled, and each hot key is salted across as many tasks as
    it needs. Joins on the same ``df`` can share the ``sample_keys`` result used to detect hot keys.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        largest_lookup: DataFrame,
        get_sample: Callable[[], DataFrame] | None = None,
    ):
        self._rows = df
        self._keys = list(keys)
        self._hot_groups = None
        if not fits_broadcast(largest_lookup):
            self._hot_groups = _hot_groups(
                get_sample() if get_sample else sample_keys(df, keys), keys
            )

    def attach(self, lookup: DataFrame) -> DataFrame:
        """Left join the non-key columns of ``lookup``; unmatched groups get nulls."""
        if self._hot_groups is None:
            return null_safe_join(self._rows, broadcast(lookup), self._keys, "left")

        n_salts = coalesce("_salts", lit(1))
        salted_df = self._with_salts(self._rows).withColumn(
            "_salt", row_salt(self._rows, n_salts)
        )
        replicated_lookup = self._with_salts(lookup).withColumn(
            "_salt", explode(sequence(lit(0), n_salts - 1))
        )
        return null_safe_join(
            salted_df.drop("_salts"),
            replicated_lookup.drop("_salts"),
            [*self._keys, "_salt"],
            "left",
        ).drop("_salt")

    def _with_salts(self, df: DataFrame) -> DataFrame:
        return null_safe_join(df, broadcast(self._hot_groups), self._keys, "left")


def with_group_values(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Materialize ``lookup``, which has one row per group, and left join it to ``df``."""
    lookup = materialize(lookup)
    return GroupJoin(df, keys, lookup).attach(lookup)


def outer_join_changes(table: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Full outer join two tables on a ``key`` that is unique and non-null in both.

    If ``changes`` is small enough to broadcast, like a daily delta, no full row of ``table`` is
    shuffled.
    """
    changes = materialize(changes)
    if not fits_broadcast(changes):
        return table.join(changes, key, "full")
    changed_keys = broadcast(changes.select(named(key)))
    matched_keys = table.select(named(key)).join(changed_keys, key, "left_semi")
    return table.join(broadcast(changes), key, "left").unionByName(
        changes.join(matched_keys, key, "left_anti"), allowMissingColumns=True
    )


def sample_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a bounded sample of the ``keys`` columns, with a few dozen rows per task."""
    group_keys = df.select(*map(named, keys))
    return Workload.of(group_keys).sample(group_keys)


def _hot_groups(sample: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return keys with over half a task's share of a bounded sample, and their ``_salts`` count.

    There are at most four per task, so they are safe to broadcast. The result is materialized
    because both sides of the join must see the same hot keys.
    """
    return materialize(
        sample.groupBy(*map(named, keys))
        .agg(ceil(2 * count("*") / SAMPLED_ROWS_PER_TASK).cast("int").alias("_salts"))
        .filter(col("_salts") > 1)
    )
