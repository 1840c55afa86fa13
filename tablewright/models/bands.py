"""Cluster the values of a column into bands with k-means."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, array_position, col

from tablewright.functions.names import named
from tablewright.functions.numeric import exact_sum
from tablewright.operators.quantiles import (
    VALUE,
    WEIGHT,
    value_counts,
    get_values_at_ranks,
)
from tablewright.plans.workspace import materialize
from tablewright.sources.local import table_from_rows

_SCHEMA = "band int, centre double, count bigint, min bigint, max bigint"


def find_bands(
    df: DataFrame, column: str, n_bands: int, max_iterations: int
) -> DataFrame:
    """Cluster an integer column and return one row per band.

    The output columns are ``band`` (1-based), ``centre``, ``count``, ``min`` and ``max``. The last
    three describe the final assignment. An empty or all-null column produces no rows.

    Centres are initialized at evenly spaced exact quantiles, so the result is deterministic. Each
    value is assigned to the nearest centre, with ties going to the lowest band. An empty band
    keeps its previous centre.
    """
    if n_bands < 1 or max_iterations < 1:
        raise ValueError("at least one band and one iteration are needed")
    counts = materialize(value_counts(df.filter(named(column).isNotNull()), column))
    n_values = counts.agg(F.sum(WEIGHT)).first()[0]
    if not n_values:
        return table_from_rows(df.sparkSession, [], _SCHEMA)

    bands = range(1, n_bands + 1)
    midpoint_ranks = [
        ((2 * band - 1) * n_values - 1) // (2 * n_bands) + 1 for band in bands
    ]
    centres = [float(value) for value in get_values_at_ranks(counts, midpoint_ranks)]
    for _ in range(max_iterations):
        band_stats = _assign_to_centres(counts, centres)
        rows = [
            band_stats.get(band, (band, centre, 0, None, None))
            for band, centre in zip(bands, centres)
        ]
        previous_centres, centres = centres, [row[1] for row in rows]
        if centres == previous_centres:
            break
    return table_from_rows(df.sparkSession, rows, _SCHEMA)


def _assign_to_centres(counts: DataFrame, centres: Sequence[float]) -> dict[int, Row]:
    """Run one k-means iteration and return a summary row for each non-empty band."""
    value, weight = col(VALUE), col(WEIGHT)
    distances = array(*(F.abs(value - centre) for centre in centres))
    nearest_band = array_position(distances, array_min(distances))
    summary = counts.groupBy(nearest_band.alias("band")).agg(
        (exact_sum(value, weight).cast("double") / F.sum(weight)).alias("centre"),
        F.sum(weight),
        F.min(value),
        F.max(value),
    )
    return {row.band: row for row in summary.collect()}
