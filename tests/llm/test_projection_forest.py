import math

import numpy as np

from tablewright.jobs import sql_definition
from tablewright.llm.projection_forest import ProjectionForest
from tablewright.llm.queries import near_duplicate_vectors
from tablewright.sources.local import table_from_rows
from tests.helpers import assert_matches_sql, assert_rows_equal
from tests.llm.corpus import with_clashing_columns


def make_vectors(spark, rows):
    return table_from_rows(spark, rows, "vec_id bigint, embedding array<float>")


def l2_normalize(matrix):
    return matrix / np.linalg.norm(matrix, axis=-1, keepdims=True)


def test_components_match_sql_with_large_cluster(spark, tmp_path):
    rng = np.random.default_rng(0)
    random_vectors = l2_normalize(rng.standard_normal((500, 32)))
    cluster = random_vectors[0] + 0.04 * rng.standard_normal((300, 32))
    matrix = np.concatenate(
        [
            random_vectors,
            cluster,
            np.tile(cluster[0], (100, 1)),
            3 * random_vectors[1:9],
        ]
    )
    df = make_vectors(spark, enumerate(rng.permutation(matrix).tolist()))
    df.write.parquet(str(tmp_path / "embeddings.parquet"))
    forest = ProjectionForest(miss_probability=1e-9, leaf_size=32, block_vectors=64)
    query = sql_definition(near_duplicate_vectors)
    assert_matches_sql(forest.components(df), str(tmp_path), query)


def test_high_recall_above_threshold_and_no_links_below(spark):
    rng = np.random.default_rng(1)
    base, other = l2_normalize(rng.standard_normal((2, 4_000, 64)) + 0.5)
    orthogonal = l2_normalize(other - (other * base).sum(axis=1, keepdims=True) * base)
    cosine = np.repeat([0.9501, 0.9499], 2_000)[:, None]
    matrix = np.concatenate([base, cosine * base + np.sqrt(1 - cosine**2) * orthogonal])
    components_df = ProjectionForest().components(
        make_vectors(spark, enumerate(matrix.tolist()))
    )
    linked = components_df.filter("n_links > 0").collect()
    assert all(
        row.n_links == 1 and row.component_id == row.vec_id % 4_000 < 2_000
        for row in linked
    )
    assert len(linked) >= 0.99 * 4_000


def test_edge_case_vectors_are_isolated_and_duplicates_are_linked(spark):
    isolated = [None, [], [0.0, 0.0], [1.0, None], [math.nan, 1.0], [math.inf, 1.0]] * 2
    isolated += [[1.0, 1.0, 0.0], [1.0] * 5_000]
    linked = [
        (50, [1.0, 1.0]),
        (50, [1.0, 1.0]),
        (None, [1e38, 1e38]),
        (51, [1e-40, 1e-40]),
    ]
    df = with_clashing_columns(make_vectors(spark, [*enumerate(isolated), *linked]))
    assert_rows_equal(
        ProjectionForest().components(df),
        [(vec_id, 0, vec_id, True) for vec_id in range(len(isolated))]
        + [(vec_id, 3, 50, vec_id == 50) for vec_id, _ in linked],
    )


def test_empty_input_returns_no_components(spark):
    assert ProjectionForest().components(make_vectors(spark, [])).isEmpty()


def test_near_duplicate_vectors_match_sql_on_sample_data(spark, sample_dir):
    query = sql_definition(near_duplicate_vectors)
    assert_matches_sql(near_duplicate_vectors(spark, sample_dir), sample_dir, query)
