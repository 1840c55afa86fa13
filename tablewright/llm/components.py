"""Cluster near-duplicate rows using connected components over their distinct contents."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    greatest,
    least,
    monotonically_increasing_id,
    struct,
)

from tablewright.plans.sizing import fits_task
from tablewright.plans.workspace import materialize

EDGE_SCHEMA = "node bigint, root bigint"


def row_identity(row_id: Column, content: Column) -> Column:
    """Build a struct that identifies a row and sorts by ascending id, with null ids last."""
    return struct(
        row_id.isNull().alias("unnamed"), row_id.alias("id"), content.alias("content")
    )


def deduplicate_by_digest(df: DataFrame, *payload_columns: str) -> DataFrame:
    """Return one row per non-null ``digest``, with a unique ``node`` id.

    ``copies`` is the digest's row count and ``first`` is its minimum identity. Duplicates are
    combined before the shuffle, so their number does not affect later stages.
    """
    return materialize(
        df.filter(col("digest").isNotNull())
        .groupBy("digest")
        .agg(
            F.min("identity").alias("first"),
            count("*").alias("copies"),
            *(first(name).alias(name) for name in payload_columns),
        )
        .withColumn("node", monotonically_increasing_id())
    )


def join_groups(
    df: DataFrame, groups: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``groups``, which has one row per ``key`` and may be as large as ``df``.

    Spark only splits a skewed partition across tasks if both join sides come directly from a
    shuffle, and never if one ends in an aggregation, so ``groups`` is materialized first.
    """
    return df.join(materialize(groups), key, how)


def with_roots(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the component ``root`` of each row's ``node``. An isolated node is its own root."""
    return df.join(components, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )


def with_canonical_identity(
    df: DataFrame, nodes: DataFrame, components: DataFrame, *node_columns: str
) -> DataFrame:
    """Add ``keeper``, the minimum identity in each row's component, and its ``node_columns``."""
    nodes_with_roots = with_roots(
        nodes.select("digest", "node", "first", *node_columns), components
    )
    canonical_ids = nodes_with_roots.groupBy("root").agg(F.min("first").alias("keeper"))
    by_digest = join_groups(nodes_with_roots, canonical_ids, "root").select(
        "digest", "keeper", *node_columns
    )
    return join_groups(df, by_digest, "digest", "left").withColumn(
        "keeper", coalesce("keeper", "identity")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in ``edges`` to its ``root``, the minimum node id in its component.

    Input and output both use ``EDGE_SCHEMA``, and roots have no row of their own. The algorithm
    alternates large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce
    and Beyond", 2014), which takes a logarithmic number of iterations and only needs each node's
    minimum neighbor, not its full adjacency list. Once the edge count is small enough, a single
    task finishes the computation in memory.
    """
    node = col("node")
    root = col("root")
    min_neighbor = col("least")
    oriented_edge = [
        greatest(node, root).alias("node"),
        least(node, root).alias("root"),
    ]
    edges = materialize(edges.filter(node != root).select(*oriented_edge))
    while not fits_task(edges.count()):
        min_by_node = edges.groupBy(node.alias("root")).agg(F.min(root).alias("least"))
        large_star = materialize(join_groups(edges, min_by_node, "root", "left"))
        new_root = coalesce(min_neighbor, root)
        min_by_node = materialize(
            large_star.groupBy(node).agg(
                F.min(new_root).alias("least"),
                (count("*") + count(min_neighbor) > 1).alias("changes"),
            )
        )
        if min_by_node.filter("changes").isEmpty():
            return edges
        rewired = (
            large_star.select(node, new_root.alias("root"))
            .join(min_by_node, "node")
            .filter(root != min_neighbor)
        )
        small_star = min_by_node.select(node, min_neighbor).union(
            rewired.select(root, min_neighbor)
        )
        edges = materialize(small_star.toDF("node", "root").distinct())
    return materialize(
        edges.repartition(1).mapInArrow(_compute_partition_components, EDGE_SCHEMA)
    )


def local_connected_components(
    n_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the minimum node id in each node's component for an in-memory graph."""
    root = np.arange(n_nodes)
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        roots_differ = root[src] != root[dst]
        src = root[src[roots_differ]]
        dst = root[dst[roots_differ]]
    return root


def _compute_partition_components(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edge_arrays = [np.stack([batch["node"], batch["root"]]) for batch in batches]
    if edge_arrays:
        nodes, node_idx = np.unique(
            np.concatenate(edge_arrays, axis=1), return_inverse=True
        )
        roots = nodes[local_connected_components(len(nodes), *node_idx.reshape(2, -1))]
        yield pa.record_batch(
            {"node": nodes[nodes != roots], "root": roots[nodes != roots]}
        )
