import numpy as np
from pyspark.sql.functions import col, lit

from tablewright.llm.fingerprints import BottomKSketch, from_fingerprint, to_fingerprint
from tablewright.sources.local import table_from_rows
from tests.helpers import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    apply_random_edits,
    random_text,
    word_shingles,
    with_clashing_columns,
)

BOTTOM_K = BottomKSketch()


def estimates(spark, pairs):
    a, b = col("a"), col("b")
    sketches = table_from_rows(spark, pairs, "a string, b string").select(
        BOTTOM_K.sketch(a).alias("a"), BOTTOM_K.sketch(b).alias("b")
    )
    metrics = (
        BOTTOM_K.resemblance(a, b),
        BOTTOM_K.containment(a, b),
        BOTTOM_K.distinct_count(a),
    )
    return np.array(sketches.select(*metrics).collect())


def exact_similarities(pairs):
    shingle_pairs = [(word_shingles(a), word_shingles(b)) for a, b in pairs]
    return np.array(
        [
            (len(a & b) / len(a | b), len(a & b) / len(a), len(a))
            for a, b in shingle_pairs
        ]
    )


def test_estimates_are_exact_for_small_sets(spark):
    pairs = [
        (random_text(1, 100), apply_random_edits(random_text(1, 100), 0, 5)),
        (random_text(2, 30), random_text(2, 90)),
    ]
    pairs += [
        ("Two  words", "two\nwords"),
        ("two words", "two words more"),
        ("a " * 500, "a " * 5),
    ]
    np.testing.assert_allclose(estimates(spark, pairs), exact_similarities(pairs))


def test_estimates_are_unbiased_for_large_sets(spark):
    pairs = [
        (
            random_text(n, 2_000),
            apply_random_edits(random_text(n, 2_000 + 20 * n), n, 3 * n),
        )
        for n in range(80)
    ]
    estimated = estimates(spark, pairs)
    exact = exact_similarities(pairs)
    errors = (estimated - exact) / np.maximum(exact, 1)
    assert (
        np.abs(errors.mean(axis=0)).max() < 0.025
        and errors.std(axis=0).max() < 1.2 / 128**0.5
    )


def test_estimates_handle_null_and_blank_texts(spark):
    actual = estimates(spark, [(None, " "), ("", "word"), ("word", None)])
    assert actual.tolist() == [[1, 1, 0], [0, 1, 0], [0, 0, 1]]


def test_merged_sketches_of_overlapping_chunks_match_full_text_sketch(spark):
    words = random_text(3, 1_004).split()
    chunks = [
        (1, " ".join(words[start : start + 104])) for start in range(0, 1_000, 100)
    ]
    docs = make_documents(spark, [*chunks, (None, None)])
    sketches = docs.withColumn("s", BOTTOM_K.sketch(col("text")))
    word_spans = (words, words[:504], words[500:])
    full_sketch, prefix_sketch, suffix_sketch = (
        BOTTOM_K.sketch(lit(" ".join(span))) for span in word_spans
    )
    expected, merged = (
        spark.range(1)
        .select(full_sketch, BOTTOM_K.merge(prefix_sketch, suffix_sketch))
        .first()
    )
    assert merged == expected
    assert_rows_equal(
        BOTTOM_K.merge_groups(sketches, ["doc_id"], "s"), [(1, expected), (None, [])]
    )
    assert BOTTOM_K.merge_groups(sketches.limit(0), ["doc_id"], "s").isEmpty()


def test_fingerprints_round_trip_for_edge_case_rows(spark):
    docs = with_clashing_columns(make_documents(spark, EDGE_CASE_TEXTS))
    sketches = docs.withColumn("sketch", BOTTOM_K.sketch(col("text")))
    decoded = from_fingerprint(to_fingerprint(col("sketch")))
    for row in sketches.withColumn("back", decoded).collect():
        assert row.back == row.sketch == sorted(set(row.sketch))
        assert len(row.sketch) == min(BOTTOM_K.k, len(word_shingles(row.text)))
