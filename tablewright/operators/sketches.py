"""Approximate aggregates using mergeable sketches, avoiding the full shuffle of exact ones."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    reverse,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import IntegralType, StructField, StructType

from tablewright.functions.names import named
from tablewright.functions.numeric import constant_array
from tablewright.operators.cuts import Cuts
from tablewright.operators.ordering import desc
from tablewright.operators.profile import aggregate_per_column
from tablewright.plans.sizing import coalesce_to_max_tasks, partition_bucket_id

# 2**14 HyperLogLog registers have a standard error of 0.8%.
_DISTINCT_SKETCH_BITS = 14
# A KLL sketch of this size has a rank error below 0.3%, with 99% confidence.
_QUANTILE_SKETCH_SIZE = 1000
_NUM_RANK_QUANTILES = 511


def distinct_counts(df: DataFrame) -> DataFrame:
    """Return the exact non-null ``count`` and the approximate distinct count of each column."""

    def build_sketch(name: str) -> Column:
        # Hash first to support every data type, and empty strings, which the sketch would skip.
        hashed = when(named(name).isNotNull(), xxhash64(named(name)))
        sketch = hll_sketch_agg(hashed, _DISTINCT_SKETCH_BITS)
        return struct(
            F.count(named(name)).alias("count"), sketch.alias("sketch")
        ).alias(name)

    def merge_sketches(field: StructField) -> dict[str, Column]:
        partial_agg = named(field.name)
        return {
            "count": zeroifnull(F.sum(partial_agg["count"])),
            "approx_distinct": hll_sketch_estimate(
                hll_union_agg(partial_agg["sketch"])
            ),
        }

    return aggregate_per_column(
        _group_by_partition_bucket(df).agg(*map(build_sketch, df.columns)),
        df.columns,
        merge_sketches,
    )


def approx_quantiles(
    df: DataFrame,
    column: str,
    probabilities: Mapping[str, float],
    groups: Sequence[str] = (),
) -> DataFrame:
    """Return the exact ``count`` and approximate quantiles of each group with non-null values.

    ``probabilities`` is keyed by output column name. Quantiles are not interpolated.
    """
    return _sketch_quantiles(df, column, list(probabilities.values()), groups).select(
        *map(named, groups),
        "count",
        *(col("_found")[i].alias(name) for i, name in enumerate(probabilities)),
    )


def with_approx_fraction_above(
    df: DataFrame, column: str, name: str = "share_higher"
) -> DataFrame:
    """Add the approximate fraction of non-null values strictly greater than each row's value.

    The first pass computes evenly spaced quantiles. The second counts the quantiles above each
    value without a shuffle. A frequent value spans many quantiles, so its ties are not counted.
    """
    probabilities = [
        (i + 0.5) / _NUM_RANK_QUANTILES for i in range(_NUM_RANK_QUANTILES)
    ]
    json_keys = transform(reverse("_found"), lambda x: to_json(struct(x.alias(column))))
    keys = (
        _sketch_quantiles(df, column, probabilities).select(json_keys).first()[0] or []
    )
    boundaries = Cuts(
        df.sparkSession, [desc(column)], StructType([df.schema[column]]), keys
    )
    ranked_df = boundaries.with_number_passed(df, name)
    fraction = when(named(column).isNotNull(), col(name) / _NUM_RANK_QUANTILES)
    return ranked_df.withColumn(name, fraction)


def frequent_values(df: DataFrame, column: str, min_support: float) -> DataFrame:
    """Count the values, including null, whose relative frequency is at least ``min_support``.

    A Misra-Gries pass finds at most ``2 / min_support`` candidates, with no false negatives. A
    second pass counts only those candidates, so the long tail of rare values is never shuffled.
    """
    values_df = df.select(named(column).alias("value"))
    candidates = (
        coalesce_to_max_tasks(values_df)
        .freqItems(["value"], min_support / 2)
        .first()[0]
    )
    value = col("value")
    return (
        values_df.filter(
            value.isNull() | value.isin([c for c in candidates if c is not None])
        )
        .groupBy("value")
        .count()
        .filter(col("count") / values_df.agg(F.count("*")).scalar() >= min_support)
        .select(value.alias(column), "count")
    )


def _sketch_quantiles(
    df: DataFrame,
    column: str,
    probabilities: Sequence[float],
    groups: Sequence[str] = (),
) -> DataFrame:
    """Return each group's non-null ``count`` and its quantile array ``_found`` (null if empty).

    Integral columns use a bigint sketch because doubles cannot represent every 64-bit integer.
    """
    dtype = (
        "bigint" if isinstance(df.schema[column].dataType, IntegralType) else "double"
    )
    size = lit(_QUANTILE_SKETCH_SIZE)
    count = zeroifnull(F.sum("_count"))
    sketch = call_function(f"kll_sketch_agg_{dtype}", named(column).cast(dtype), size)
    merged = call_function(f"kll_merge_agg_{dtype}", col("_sketch"), size)
    quantiles = call_function(
        f"kll_sketch_get_quantile_{dtype}", merged, constant_array(probabilities)
    )
    return (
        _group_by_partition_bucket(df.filter(named(column).isNotNull()), groups)
        .agg(F.count("*").alias("_count"), sketch.alias("_sketch"))
        .groupBy(*map(named, groups))
        .agg(count.alias("count"), when(count > 0, quantiles).alias("_found"))
    )


def _group_by_partition_bucket(
    df: DataFrame, groups: Sequence[str] = ()
) -> GroupedData:
    """Group for the first stage of a two-stage merge, so no task gets every partition's sketch."""
    return df.groupBy(partition_bucket_id(), *map(named, groups))
