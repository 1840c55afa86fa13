"""Split pairwise comparisons within arbitrarily large groups into tiles of bounded size."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
)

from tablewright.llm.components import join_groups

TILE_COLUMNS = ("group", "row_block", "column_block")


class TileGrid(NamedTuple):
    """Member indices for a tile's rows and columns, and a mask of the pairs to compare."""

    rows: np.ndarray
    columns: np.ndarray
    is_pair: np.ndarray


def assign_tiles(
    members: DataFrame, weight: Column, block_weight: int, active: Column
) -> DataFrame:
    """Hash the ``node`` rows of each ``group`` into blocks and replicate each block to its tiles.

    Tiles are keyed by ``TILE_COLUMNS``. Within a group, every pair with an ``active`` member is
    compared in exactly one tile. A block's total ``weight`` is about ``block_weight``, so a small
    group fits in one tile. In larger groups, active members get separate blocks; if there are few
    of them, the tile count is linear rather than quadratic in the group size. Groups with no pairs
    to compare are dropped.
    """

    def count_blocks(condition: Column) -> Column:
        return ceil(F.sum(when(condition, weight).otherwise(0)) / block_weight).cast(
            "int"
        )

    n_split_blocks = when(
        count_blocks(lit(True)) > 1, count_blocks(active) + count_blocks(~active)
    )
    group_sizes = (
        members.groupBy("group")
        .agg(
            n_split_blocks.otherwise(1).alias("n_blocks"),
            count_blocks(active).alias("n_active"),
            count("*").alias("n_members"),
        )
        .filter("n_active > 0 AND n_members > 1")
    )
    block = col("block")
    other_block = col("other")
    member_hash = F.hash("node", "group")
    n_blocks = col("n_blocks")
    n_active = col("n_active")
    assigned_block = when(
        active | (n_blocks == 1), pmod(member_hash, n_active)
    ).otherwise(n_active + pmod(member_hash, n_blocks - n_active))
    n_paired_blocks = when(block < n_active, n_blocks).otherwise(n_active)
    return (
        join_groups(members, group_sizes, "group")
        .withColumn("block", assigned_block)
        .withColumn("other", explode(sequence(lit(0), n_paired_blocks - 1)))
        .withColumns(
            {
                "row_block": least(block, other_block),
                "column_block": greatest(block, other_block),
            }
        )
        .drop("n_blocks", "n_active", "n_members", "other")
    )


def build_tile_grid(tile: pa.Table) -> TileGrid:
    """Build the comparison grid for one tile produced by ``assign_tiles``."""
    block = tile["block"].to_numpy()
    row_block = tile["row_block"][0].as_py()
    column_block = tile["column_block"][0].as_py()
    rows = np.flatnonzero(block == row_block)
    columns = np.flatnonzero(block == column_block)
    return TileGrid(
        rows, columns, (rows[:, None] < columns) | (row_block != column_block)
    )
