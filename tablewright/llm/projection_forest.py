"""Cluster near-duplicate embeddings with a forest of random-projection spill trees.

Each tree node splits its vectors by a random hyperplane through the corpus mean. A vector near the
hyperplane *spills* into both children, so similar pairs are rarely separated. Hyperplanes are
derived from tree node ids, so any task can traverse the trees without storing them. Vectors in the
same leaf are compared exactly, and the edges from all trees are merged into connected components.
See Dasgupta and Sinha, "Randomized Partition Trees for Nearest Neighbor Search" (2015).
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    exists,
    forall,
    lit,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from tablewright.llm.batches import chain
from tablewright.llm.components import (
    EDGE_SCHEMA,
    deduplicate_by_digest,
    connected_components,
    local_connected_components,
    row_identity,
    with_canonical_identity,
)
from tablewright.llm.tiles import TILE_COLUMNS, build_tile_grid, assign_tiles
from tablewright.plans.workspace import materialize

_N_DIRECTIONS = 1024
_MIN_TREES = 8
_VECTORS_PER_BATCH = 2048
# Extra levels per pass, and the maximum number of passes, for splitting leaves larger than a block.
_FURTHER_LEVELS, _FURTHER_PASSES = 3, 3


@dataclass(frozen=True)
class ProjectionForest:
    """Links vectors whose double-precision cosine similarity is at least ``threshold``.

    Tree depth targets about ``leaf_size`` vectors per leaf and increases in dense regions. The
    number of trees is chosen so that, even in the deepest leaves, a pair exactly at the threshold
    is missed with a probability of about ``miss_probability``. ``spill`` is the overlap on each
    side of a hyperplane, as a fraction of such a pair's typical projected distance. Leaves that
    cannot be split are compared exhaustively, in tiles of two blocks of ``block_vectors`` each.
    """

    threshold: float = 0.95
    miss_probability: float = 0.01
    leaf_size: int = 128
    spill: float = 0.25
    block_vectors: int = 512
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold < 1
            and 0 < self.miss_probability < 1
            and 0 <= self.spill <= 1
        ):
            raise ValueError(
                "threshold, miss_probability and spill must lie between 0 and 1"
            )

    def components(self, vectors: DataFrame) -> DataFrame:
        """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

        ``n_links`` counts directly linked rows, once each regardless of how many leaves they share.
        ``component_id`` is the smallest id in the connected component, and ``kept`` is true when it
        equals the row's own id.

        An ``embedding`` that is null, empty or zero, or has a null or non-finite element, is never
        linked, nor are embeddings of different dimensions. Duplicate rows link to each other.
        Ids may be null or non-unique. Other columns are ignored; empty input gives empty output.
        """
        embedding = col("embedding")
        digest = struct(xxhash64(embedding), xxhash64(size(embedding), embedding))
        rows = vectors.select(
            row_identity(col("vec_id"), lit(0)).alias("identity"),
            when(_is_finite_nonzero(embedding), digest).alias("digest"),
            embedding,
        )
        nodes = deduplicate_by_digest(rows, "embedding")
        edges = materialize(self._compare(nodes, self._leaves(nodes)))
        link_counts = edges.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        nodes_with_counts = nodes.join(link_counts, "node", "left").withColumn(
            "n_links", zeroifnull("n_links") + col("copies") - 1
        )
        components = connected_components(edges.select("node", "root"))
        return with_canonical_identity(
            rows, nodes_with_counts, components, "n_links"
        ).select(
            col("identity.id").alias("vec_id"),
            zeroifnull("n_links").alias("n_links"),
            col("keeper.id").alias("component_id"),
            col("identity.id").eqNullSafe(col("keeper.id")).alias("kept"),
        )

    def shape(self, n_vectors: int) -> tuple[int, int]:
        """Return the number of trees and their depth for ``n_vectors`` distinct vectors."""
        normal = NormalDist()
        child_fraction = normal.cdf(self._margin)
        depth = max(
            1, math.ceil(math.log(self.leaf_size / max(n_vectors, 1), child_fraction))
        )
        overlap = 2 * self.spill
        expected_excess = normal.pdf(overlap) - overlap * (1 - normal.cdf(overlap))
        p_separated = min(2 * normal.pdf(0) * self._distance * expected_excess, 0.5)
        p_same_leaf = (1 - p_separated) ** (depth + _FURTHER_LEVELS * _FURTHER_PASSES)
        n_trees = math.ceil(math.log(self.miss_probability) / math.log1p(-p_same_leaf))
        return max(n_trees, _MIN_TREES), depth

    @property
    def _distance(self) -> float:
        return math.sqrt(2 - 2 * self.threshold)

    @property
    def _margin(self) -> float:
        return self.spill * self._distance

    def _leaves(self, nodes: DataFrame) -> DataFrame:
        """Return one row per (``node``, ``leaf``) assignment across all trees."""
        vectors = nodes.select("node", "embedding")
        n_trees, depth = self.shape(nodes.count())
        trees = _Trees(_mean_direction(vectors), self._margin, self.seed)
        roots = transform(
            sequence(lit(1), lit(n_trees)),
            lambda tree: xxhash64(tree, size("embedding")),
        )
        assignments = _descend_trees(vectors.withColumn("leaves", roots), trees, depth)
        finished = []
        for _ in range(_FURTHER_PASSES):
            leaf_sizes = assignments.groupBy("leaf").count()
            oversized = materialize(
                leaf_sizes.filter(col("count") > self.block_vectors)
            )
            if oversized.isEmpty():
                break
            finished.append(assignments.join(oversized, "leaf", "left_anti"))
            pending = _collect_leaves_by_node(
                assignments.join(oversized, "leaf", "left_semi")
            )
            assignments = _descend_trees(
                pending.join(vectors, "node"), trees, _FURTHER_LEVELS
            )
        return reduce(DataFrame.unionByName, finished, assignments)

    def _compare(self, nodes: DataFrame, assignments: DataFrame) -> DataFrame:
        threshold = self.threshold
        members = assignments.withColumnRenamed("leaf", "group")
        vectors = nodes.select("node", "copies", "embedding").join(
            _collect_leaves_by_node(assignments), "node"
        )
        return (
            assign_tiles(members, lit(1), self.block_vectors, active=lit(True))
            .join(vectors, "node")
            .groupBy(*TILE_COLUMNS)
            .applyInArrow(
                lambda tile: _find_tile_links(tile, threshold),
                f"{EDGE_SCHEMA}, n_links bigint",
            )
        )


@dataclass(frozen=True)
class _Trees:
    centre: np.ndarray
    margin: float
    seed: int

    def descend(self, batch: pa.RecordBatch, levels: int) -> pa.RecordBatch:
        """Route vectors of equal dimension down ``levels`` levels from their current ``leaves``."""
        unit_vectors = _normalise_vectors(batch["embedding"])
        dim = unit_vectors.shape[1]
        directions = np.random.default_rng(self.seed).standard_normal(
            (dim, _N_DIRECTIONS)
        )
        projections = (unit_vectors - self.centre[:dim]) @ directions
        vector_idx = pc.list_parent_indices(batch["leaves"]).to_numpy()
        leaf_ids = batch["leaves"].flatten().to_numpy().view(np.uint64)
        for _ in range(levels):
            projection = projections[vector_idx, (leaf_ids % _N_DIRECTIONS).astype(int)]
            below = projection < self.margin
            above = projection >= -self.margin
            vector_idx = np.append(vector_idx[below], vector_idx[above])
            leaf_ids = np.append(chain(leaf_ids[below], 1), chain(leaf_ids[above], 2))
        return pa.record_batch(
            {"node": batch["node"].take(vector_idx), "leaf": leaf_ids.view(np.int64)}
        )


def _descend_trees(vectors: DataFrame, trees: _Trees, levels: int) -> DataFrame:
    def descend_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_by_dimension(batches):
            yield trees.descend(batch, levels)

    return materialize(vectors.mapInArrow(descend_batches, "node bigint, leaf bigint"))


def _collect_leaves_by_node(assignments: DataFrame) -> DataFrame:
    return assignments.groupBy("node").agg(collect_list("leaf").alias("leaves"))


def _is_finite_nonzero(embedding: Column) -> Column:
    is_finite = forall(embedding, lambda value: F.abs(value) < math.inf)
    return is_finite & exists(embedding, lambda value: value != 0)


def _mean_direction(vectors: DataFrame) -> np.ndarray:
    """Return the mean of the unit vectors, rounded so that summation order does not affect it."""

    def sum_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_by_dimension(batches):
            sums = _normalise_vectors(batch["embedding"]).sum(axis=0)
            yield pa.record_batch({"sums": [sums], "n": [len(batch)]})

    means = (
        vectors.mapInArrow(sum_batches, "sums array<double>, n bigint")
        .select("n", posexplode("sums"))
        .groupBy("pos")
        .agg(F.round(F.sum("col") / F.sum("n"), 4))
    )
    return np.array([mean for _, mean in sorted(means.collect())])


def _split_by_dimension(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        dims = pc.list_value_length(batch["embedding"]).to_numpy()
        for dim in np.unique(dims):
            row_idx = np.flatnonzero(dims == dim)
            for start in range(0, len(row_idx), _VECTORS_PER_BATCH):
                yield batch.take(row_idx[start : start + _VECTORS_PER_BATCH])


def _normalise_vectors(embeddings: pa.Array) -> np.ndarray:
    matrix = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _find_tile_links(tile: pa.Table, threshold: float) -> pa.Table:
    """Return each linked node's local component root and link count, for pairs this leaf owns."""
    rows, columns, is_pair = build_tile_grid(tile)
    unit_vectors = _normalise_vectors(tile["embedding"].combine_chunks())
    row, column = np.nonzero(
        is_pair & (unit_vectors[rows] @ unit_vectors[columns].T >= threshold)
    )
    left, right = rows[row], columns[column]
    if len(left):
        is_first_shared_leaf = ~_shares_earlier_leaf(tile)[left, right]
        left = left[is_first_shared_leaf]
        right = right[is_first_shared_leaf]

    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    n_links = np.zeros(len(nodes), np.int64)
    np.add.at(n_links, left, copies[right])
    np.add.at(n_links, right, copies[left])
    roots = nodes[local_connected_components(len(nodes), left, right)]
    is_linked = n_links > 0
    return pa.table(
        {
            "node": nodes[is_linked],
            "root": roots[is_linked],
            "n_links": n_links[is_linked],
        }
    )


def _shares_earlier_leaf(tile: pa.Table) -> np.ndarray:
    """Return a mask of the pairs that also share a leaf with a smaller id.

    The shared leaf with the smallest id owns a pair, so it is counted once without storing pairs.
    """
    leaves = tile["leaves"].combine_chunks()
    member_idx = pc.list_parent_indices(leaves).to_numpy()
    leaf_ids = leaves.flatten().to_numpy()
    _, leaf_idx, member_counts = np.unique(
        leaf_ids, return_inverse=True, return_counts=True
    )
    is_earlier_shared = (leaf_ids < tile["group"][0].as_py()) & (
        member_counts[leaf_idx] > 1
    )
    shared_leaves, leaf_idx = np.unique(
        leaf_ids[is_earlier_shared], return_inverse=True
    )
    membership = np.zeros((len(tile), len(shared_leaves)), np.float32)
    membership[member_idx[is_earlier_shared], leaf_idx] = 1
    return membership @ membership.T > 0
