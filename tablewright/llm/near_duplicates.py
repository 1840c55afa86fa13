"""Cluster near-duplicate texts using MinHash LSH, sequential Bayesian pruning and exact verification.

Texts with identical shingle sets are first collapsed into one node. Nodes that share an LSH bucket
are candidates. They are compared in two passes to avoid all-pairs comparison of large clusters:

1. Compare each node with one central node from its buckets. This connects most of a cluster.
2. In every bucket that still spans several components, compare all cross-component pairs in tiles,
   so that no candidate that could change the result is skipped.

Both passes fetch a pair's texts only after it passes the signature test. Pairs are materialized
only inside tasks, and a tile emits no more edges than it has members.
"""

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    greatest,
    inline,
    lit,
    max_by,
    mode,
    sequence,
    struct,
    substring,
    xxhash64,
)

from tablewright.llm.batches import (
    to_binary_array,
    get_bytes_and_offsets,
    slice_batches,
    sizes_to_offsets,
    concat_ranges,
)
from tablewright.llm.components import (
    EDGE_SCHEMA,
    deduplicate_by_digest,
    connected_components,
    join_groups,
    row_identity,
    with_canonical_identity,
    with_roots,
)
from tablewright.llm.expressions import content_hash
from tablewright.llm.minhash import BAND_BYTES, SequentialTest, compute_shingle_sets
from tablewright.llm.tiles import TILE_COLUMNS, build_tile_grid, assign_tiles
from tablewright.plans.sizing import broadcast_if_small
from tablewright.plans.workspace import materialize, store

# Texts with more shingles than this count proportionally more toward the block size.
_TYPICAL_SHINGLE_COUNT = 1_000


@dataclass(frozen=True)
class MinHashDedup:
    """Clusters texts whose word shingle sets have a Jaccard similarity of at least ``threshold``.

    Every match is verified on the full sets. A pair exactly at the threshold is missed with a
    probability of about ``miss_probability``; more similar pairs are missed far less often. Each
    tile compares two blocks of about ``block_texts`` texts.

    Texts are split into words on ASCII whitespace, and A-Z is lowercased. A text with fewer than
    ``shingle_words`` words is a single shingle, and long texts are not truncated. Null and blank
    texts never match. Rows are distinguished by content, so ids may be null or duplicated. Empty
    input produces an empty result, and extra columns may have any name.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    miss_probability: float = 1e-5
    block_texts: int = 500

    def components(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

        ``component_id`` is the smallest id in the connected component, null only if all its ids are
        null. ``kept`` is true when it equals the row's own id.
        """
        return self._with_keepers(docs.select("doc_id", "text")).select(
            col("identity.id").alias("doc_id"),
            "n_shingles",
            col("keeper.id").alias("component_id"),
            col("identity.id").eqNullSafe(col("keeper.id")).alias("kept"),
        )

    def drop_duplicates(self, docs: DataFrame) -> DataFrame:
        """Deduplicate ``docs`` to one row per component, keeping the smallest id (nulls last)."""
        duplicates = materialize(
            self._with_keepers(docs)
            .filter(col("digest").isNotNull())
            .groupBy("identity", (col("identity") == col("keeper")).alias("kept"))
            .count()
            .filter("NOT kept OR count > 1")
        )
        rows = docs.select(_doc_identity(docs), struct("*").alias("row"))
        unique = rows.join(
            broadcast_if_small(duplicates.select("identity")), "identity", "left_anti"
        )
        canonical_duplicates = duplicates.filter("kept")
        if not canonical_duplicates.isEmpty():
            duplicate_rows = rows.join(canonical_duplicates, "identity", "left_semi")
            unique = unique.union(duplicate_rows.dropDuplicates(["identity"]))
        return unique.select("row.*")

    def _with_keepers(self, docs: DataFrame) -> DataFrame:
        test = SequentialTest.design(self.threshold, self.miss_probability)
        texts = docs.select(_doc_identity(docs), "text")
        signatures = store(
            _compute_signatures(texts, self.shingle_words, test), "signatures"
        )
        nodes = deduplicate_by_digest(signatures, "n_shingles", "signature")
        members = _bucket_members(nodes, test.n_bands)
        candidates = _with_texts(nodes.join(members, "node", "left_semi"), texts)

        initial_components = connected_components(
            self._links(_group_by_central_node(members), candidates, test)
        )
        cross_edges = self._links(
            _cross_component_buckets(members, initial_components), candidates, test
        )
        return with_canonical_identity(
            signatures,
            nodes,
            connected_components(initial_components.union(cross_edges)),
        )

    def _links(
        self, members: DataFrame, candidates: DataFrame, test: SequentialTest
    ) -> DataFrame:
        """Find edges in each group, comparing only pairs with an active member and different roots."""
        width = self.shingle_words
        threshold = Fraction(self.threshold).limit_denominator(10**6)
        load = greatest("n_shingles", lit(_TYPICAL_SHINGLE_COUNT))
        filtered_candidates = materialize(
            assign_tiles(
                members, load, self.block_texts * _TYPICAL_SHINGLE_COUNT, col("active")
            )
            .join(candidates.select("node", "signature"), "node")
            .groupBy(*TILE_COLUMNS)
            .applyInArrow(
                lambda tile: _prune_candidates(tile, test),
                f"group bigint, row_block int, column_block int, {EDGE_SCHEMA}, partners array<bigint>",
            )
        )
        return (
            filtered_candidates.join(candidates.select("node", "text"), "node")
            .groupBy(*TILE_COLUMNS)
            .applyInArrow(
                lambda tile: _verify_candidates(tile, width, threshold), EDGE_SCHEMA
            )
        )


def _doc_identity(docs: DataFrame) -> Column:
    return row_identity(col("doc_id"), content_hash(docs)).alias("identity")


def _compute_signatures(
    texts: DataFrame, width: int, test: SequentialTest
) -> DataFrame:
    def minhash_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            shingles, offsets = compute_shingle_sets(batch["text"], width)
            signatures = test.signatures(shingles, offsets)
            digests = [
                (
                    hashlib.sha256(shingles[start:end]).digest()[:16]
                    if end > start
                    else None
                )
                for start, end in pairwise(offsets.tolist())
            ]
            signature_offsets = np.arange(len(offsets)) * signatures.shape[1]
            columns = {
                "identity": batch["identity"],
                "n_shingles": np.diff(offsets),
                "digest": pa.array(digests, pa.binary()),
                "signature": to_binary_array(signatures.ravel(), signature_offsets),
            }
            yield pa.record_batch(columns)

    identity_type = texts.schema["identity"].dataType.simpleString()
    return texts.mapInArrow(
        minhash_batches,
        f"identity {identity_type}, n_shingles bigint, digest binary, signature binary",
    )


def _bucket_members(nodes: DataFrame, n_bands: int) -> DataFrame:
    """Return one row per node and shared LSH bucket; ``centrality`` sums the node's bucket sizes."""
    band = col("band")
    band_hashes = substring("signature", band * BAND_BYTES + 1, BAND_BYTES)
    banded = nodes.withColumn(
        "band", explode(sequence(lit(0), lit(n_bands - 1)))
    ).select(xxhash64(band, band_hashes).alias("group"), band, "node", "n_shingles")
    shared_buckets = banded.groupBy("group").count().filter("count > 1")
    centrality = F.sum("count").over(Window.partitionBy("node"))
    return materialize(
        join_groups(banded, shared_buckets, "group")
        .withColumn("centrality", centrality)
        .drop("count")
    )


def _with_texts(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """Return each node's signature and the text of one representative row."""
    nodes = materialize(
        nodes.select("node", col("first").alias("identity"), "signature")
    )
    join_keys = broadcast_if_small(nodes.select("identity"))
    matched_texts = texts.join(join_keys, "identity", "left_semi").dropDuplicates(
        ["identity"]
    )
    return store(matched_texts.join(nodes, "identity").drop("identity"), "candidates")


def _group_by_central_node(members: DataFrame) -> DataFrame:
    """Group each node with the node that most often has the highest centrality in its buckets."""
    centres = members.groupBy("group").agg(
        F.max(struct("centrality", "node", "n_shingles")).alias("centre")
    )
    assignments = (
        join_groups(members, centres, "group")
        .filter("node != centre.node")
        .groupBy("node", "n_shingles")
        .agg(mode("centre").alias("centre"))
    )
    node_and_centre = array(
        struct("node", "n_shingles"), struct("centre.node", "centre.n_shingles")
    )
    grouped = assignments.select(
        col("centre.node").alias("group"), inline(node_and_centre)
    ).distinct()
    return materialize(
        grouped.selectExpr("*", "node AS root", "node = `group` AS active", "0 AS band")
    )


def _cross_component_buckets(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return buckets that span several components, marking all but the largest component active."""
    rooted = with_roots(members.drop("centrality"), components)
    mixed_buckets = (
        rooted.groupBy("group", "root")
        .count()
        .groupBy("group")
        .agg(max_by("root", "count").alias("largest"), count("*").alias("n_components"))
        .filter("n_components > 1")
    )
    active = (col("root") != col("largest")).alias("active")
    return materialize(
        join_groups(rooted, mixed_buckets, "group").select(*rooted.columns, active)
    )


def _prune_candidates(tile: pa.Table, test: SequentialTest) -> pa.Table:
    """Prune pairs by signature and return the remaining nodes with the ``partners`` to verify."""
    rows, columns, is_pair = build_tile_grid(tile)
    node, root, active = (tile[name].to_numpy() for name in ("node", "root", "active"))
    needs_comparison = (active[rows, None] | active[columns]) & (
        root[rows, None] != root[columns]
    )
    row, column = np.nonzero(is_pair & needs_comparison)
    signatures = get_bytes_and_offsets(tile["signature"].combine_chunks())[0].view(
        np.uint16
    )
    pairs = test.survivors(
        signatures.reshape(len(node), -1),
        np.column_stack([rows[row], columns[column]]),
        tile["band"][0].as_py(),
    )
    paired_rows = np.unique(pairs)
    offsets = sizes_to_offsets(
        np.bincount(pairs[:, 0], minlength=len(node))[paired_rows]
    )
    partners = pa.ListArray.from_arrays(offsets.astype(np.int32), node[pairs[:, 1]])
    return (
        tile.select([*TILE_COLUMNS, "node", "root"])
        .take(paired_rows)
        .append_column("partners", partners)
    )


def _verify_candidates(tile: pa.Table, width: int, threshold: Fraction) -> pa.Table:
    """Return spanning edges for pairs that meet the Jaccard threshold, skipping connected pairs."""
    tile = tile.sort_by("node")
    node = tile["node"].to_numpy()
    component = tile["root"].to_numpy().copy()
    hashes, offsets = compute_shingle_sets(tile["text"].combine_chunks(), width)
    shingles = np.unique(hashes, return_inverse=True)[1]
    sizes = np.diff(offsets)
    last_seen_row = np.full(len(shingles), -1)
    sources, targets = [], []
    for row, partners in enumerate(tile["partners"].to_numpy()):
        candidates = np.searchsorted(node, partners)
        candidates = candidates[component[candidates] != component[row]]
        if not len(candidates):
            continue
        last_seen_row[shingles[offsets[row] : offsets[row + 1]]] = row
        is_shared = (
            last_seen_row[
                shingles[concat_ranges(offsets[candidates], sizes[candidates])]
            ]
            == row
        )
        intersection = np.add.reduceat(
            is_shared, sizes_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        union = sizes[row] + sizes[candidates] - intersection
        matches = candidates[
            intersection * threshold.denominator >= union * threshold.numerator
        ]
        merged_components, first_indices = np.unique(
            component[matches], return_index=True
        )
        component[np.isin(component, merged_components)] = component[row]
        sources += [row] * len(first_indices)
        targets += matches[first_indices].tolist()
    return pa.table({"node": node[sources], "root": node[targets]})
