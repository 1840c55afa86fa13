import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from tablewright.jobs import sql_definition
from tablewright.llm.components import EDGE_SCHEMA, connected_components
from tablewright.llm.minhash import (
    SequentialTest,
    similarity_tail_probability,
    compute_shingle_sets,
)
from tablewright.llm.near_duplicates import MinHashDedup
from tablewright.llm.queries import near_duplicate_texts
from tablewright.llm.tiles import TILE_COLUMNS, assign_tiles
from tablewright.plans import sizing
from tablewright.sources.local import table_from_rows
from tests.helpers import assert_matches_sql, assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    reference_components,
    make_documents,
    apply_random_edits,
    min_reachable_ids,
    random_text,
    with_clashing_columns,
)


def test_posterior_matches_beta_distribution_tail():
    similarity = (np.arange(100_000) + 0.5) / 100_000
    density = similarity**20 * (1 - similarity) ** 10
    tail = density[similarity >= 0.75].sum() / density.sum()
    assert similarity_tail_probability(0.75, 20, 30) == pytest.approx(tail)


def test_sequential_test_prunes_dissimilar_pairs_and_keeps_pairs_at_threshold():
    sequential_test = SequentialTest.design(0.75, 1e-5)

    def compute_pass_rate(n_prefix_words):
        texts = [
            random_text(seed, n, 10**9)
            for seed in range(500)
            for n in (84, n_prefix_words)
        ]
        signatures = sequential_test.signatures(
            *compute_shingle_sets(pa.array(texts), 5)
        )
        return (
            len(
                sequential_test.survivors(
                    signatures, np.arange(1000).reshape(-1, 2), band=0
                )
            )
            / 500
        )

    assert compute_pass_rate(64) == 1 and compute_pass_rate(40) < 0.01


def test_clusters_chains_and_boilerplate_match_brute_force_across_tiles(spark):
    base = random_text("base", 150)
    boilerplate = random_text("passage", 60)
    chain = [random_text("chain", 200)]
    for step in range(30):
        chain.append(apply_random_edits(chain[-1], step, 4))
    texts = (
        [apply_random_edits(base, seed, 1 + seed % 9) for seed in range(250)]
        + chain
        + [chain[9]] * 200
    )
    texts += [
        f"{boilerplate} {random_text(seed, 5 + seed % 20)}" for seed in range(100)
    ]
    texts += [
        random_text("edge", 84),
        random_text("edge", 64),
        random_text("below", 85),
        random_text("below", 64),
    ]
    texts += [None, "", "", "Two Words", "two\twords", "two words more", "É", "é"]
    texts = list(enumerate(random.Random(0).sample(texts, len(texts))))
    actual = MinHashDedup(block_texts=20).components(make_documents(spark, texts))
    assert_rows_equal(actual, reference_components(texts))


def test_sample_corpus_matches_reference_sql(spark, sample_dir):
    sql = sql_definition(near_duplicate_texts)
    assert_matches_sql(near_duplicate_texts(spark, sample_dir), sample_dir, sql)


def test_drop_duplicates_keeps_one_row_per_group_for_edge_cases(spark):
    long_text = EDGE_CASE_TEXTS[-2][1]
    extra_rows = [
        (None, "one"),
        (5, "no id at all"),
        (2**62 + 1, apply_random_edits(long_text, 0, 50)),
        (2, ""),
    ]
    docs = with_clashing_columns(make_documents(spark, EDGE_CASE_TEXTS + extra_rows))
    deduplicated = MinHashDedup().drop_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    retained_rows = set(EDGE_CASE_TEXTS) - {(None, "no id at all")}
    assert_rows_equal(
        deduplicated.select("doc_id", "text"),
        [*retained_rows, (5, "no id at all"), (2, "")],
    )


def test_empty_input_produces_no_components(spark):
    assert MinHashDedup().components(make_documents(spark, [])).isEmpty()


@pytest.mark.parametrize("rows_per_task", [0, 10_000])
def test_connected_components_of_paths_stars_and_cycles(
    spark, monkeypatch, rows_per_task
):
    monkeypatch.setattr(sizing, "MAX_ROWS_PER_TASK", rows_per_task)
    path = random.Random(2).sample(range(40), 40)
    edges = [*zip(path, path[1:]), *((200, leaf) for leaf in range(100, 150))]
    edges += [(60, 61), (61, 62), (62, 60), (61, 60), (70, 70)]
    min_ids = min_reachable_ids({node for edge in edges for node in edge}, edges)
    actual = connected_components(table_from_rows(spark, edges, EDGE_SCHEMA))
    assert_rows_equal(
        actual, [(node, root) for node, root in min_ids.items() if node != root]
    )


def test_skewed_group_with_few_active_members_produces_few_small_tiles(spark):
    members = spark.range(10_000).selectExpr("id AS node", "0 AS `group`")
    tiles = (
        assign_tiles(members, lit(1), 100, col("node") < 3)
        .groupBy(*TILE_COLUMNS)
        .count()
        .collect()
    )
    assert len(tiles) == 1 + 100 and max(tile["count"] for tile in tiles) < 150
