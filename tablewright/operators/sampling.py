"""Random sampling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, struct, xxhash64

from tablewright.functions.names import named
from tablewright.operators.leaders import Contenders
from tablewright.operators.ordering import asc, sort_columns


def sample_per_group(
    df: DataFrame, k: int, groups: Sequence[str], row_id: str, seed: int
) -> DataFrame:
    """Sample ``k`` rows per group (all rows if fewer), with the group size in ``group_rows``.

    Keeps the rows with the lowest hash of ``seed`` and their unique ``row_id``, so the sample is
    independent of row order and partitioning.
    """

    def with_group_key(rows: DataFrame) -> DataFrame:
        # A struct equals itself even with null fields, so the join can reuse the window's shuffle.
        rows = rows.withColumn("_group", struct(*map(named, groups))).drop(*groups)
        return rows.withColumn("_hash", xxhash64("_group"))

    keys = ["_hash", "_group"]
    hash_order = [asc("_lot"), asc(row_id)]
    hashed_df = df.withColumn("_lot", xxhash64(lit(seed), named(row_id)))
    row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy(*sort_columns(hash_order))
    )
    return (
        with_group_key(Contenders.of(hashed_df, k, hash_order, groups).rows)
        .withColumn("_place", row_number)
        .filter(col("_place") <= k)
        .join(
            with_group_key(df).groupBy(*keys).agg(count("*").alias("group_rows")), keys
        )
        .select("*", "_group.*")
        .select(*map(named, df.columns), "group_rows")
    )


def sampled_means(
    df: DataFrame, column: str, groups: Sequence[str], fraction: float, seed: int
) -> DataFrame:
    """Estimate per-group counts and means from a Bernoulli sample with probability ``fraction``.

    ``approx_count`` estimates the group's row count, and ``approx_mean`` estimates the mean of
    ``column`` from the ``n_sampled`` non-null values in the sample.
    """
    return (
        df.sample(fraction=fraction, seed=seed)
        .groupBy(*map(named, groups))
        .agg(
            F.round(count("*") / fraction).cast("bigint").alias("approx_count"),
            count(named(column)).alias("n_sampled"),
            avg(named(column)).alias("approx_mean"),
        )
    )
