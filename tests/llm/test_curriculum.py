from collections import Counter

import numpy as np
import pytest

from tablewright.llm.curriculum import (
    named_schedules,
    plan_curriculum,
    rotating_schedules,
)
from tablewright.llm.queries import curriculum_mix
from tablewright.llm.tables import load_corpus_table
from tests.helpers import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    with_clashing_columns,
    tokenize_words,
)

ROWS = [
    (doc_id, random_text(doc_id, 5 + doc_id % 7), "abc"[doc_id % 3])
    for doc_id in range(1_500)
]
SCHEDULES = {"a": [2, 1, 0], "b": [0, 1, 2]}


def reference_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[index % 3] for index, source in enumerate(sources)}
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        scale = (1.5 * sum(sizes.values()) - sum(capped.values())) / sum(
            uncapped.values()
        )
        over_cap = {
            source: 2.0 * sizes[source]
            for source in uncapped
            if uncapped[source] * scale > 2 * sizes[source]
        }
        if not over_cap:
            return capped | {
                source: weight * scale for source, weight in uncapped.items()
            }
        capped |= over_cap


def test_sample_corpus_mix_meets_source_targets(spark, sample_dir):
    sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for doc in load_corpus_table(spark, sample_dir, "documents").collect():
        sizes[doc.source] += len(tokenize_words(doc.text))
    targets = reference_targets(sizes)
    rows = curriculum_mix(spark, sample_dir).collect()
    for row in rows:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken in (0, row.size, 2 * row.size)
        sampled_sizes[row.source] += row.taken
        max_doc_sizes[row.source] = max(max_doc_sizes[row.source], row.size)
    assert sum(row.size for row in rows) == sizes.total()
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= max_doc_sizes[source] / 2
        for source in sizes
    )


def test_training_order_follows_schedule_integrals(spark):
    mix = plan_curriculum(
        make_documents(spark, ROWS), named_schedules(spark, SCHEDULES), 1.0, 2
    )
    ordered_rows = mix.in_training_order().collect()
    sizes = np.array([len(tokenize_words(row.text)) for row in ordered_rows])
    cumulative_words = np.cumsum(sizes)
    np.testing.assert_allclose(
        [row.position for row in ordered_rows], cumulative_words, atol=20
    )

    progress = cumulative_words / cumulative_words[-1]
    cumulative_b_words = np.cumsum(sizes * [row.source == "b" for row in ordered_rows])
    np.testing.assert_allclose(
        cumulative_b_words, cumulative_words[-1] * progress**2 / 2, atol=20
    )
    assert {row.source for row in ordered_rows} == {"a", "b"}
    epochs = [row.epoch for row in ordered_rows if row.source == "a"]
    assert epochs == sorted(epochs) and epochs.count(0) == 500


def test_placements_are_independent_of_partitioning_and_row_order(spark, request):
    def get_placements(docs):
        return plan_curriculum(docs, named_schedules(spark, SCHEDULES), 0.5).placements

    rows = ROWS + ROWS[:1] * 800
    single_partition_rows = get_placements(
        make_documents(spark, rows).coalesce(1)
    ).collect()
    request.getfixturevalue("as_if_large")
    assert_rows_equal(
        get_placements(make_documents(spark, rows[::-1])), single_partition_rows
    )


@pytest.mark.parametrize("texts", [EDGE_CASE_TEXTS, []], ids=["odd", "empty"])
def test_excess_budget_repeats_non_blank_texts_for_max_epochs(spark, texts):
    docs = with_clashing_columns(make_documents(spark, texts))
    mix = plan_curriculum(
        docs, rotating_schedules(docs, [[1, 0, 0, 1]]), budget=5, max_epochs=2
    )
    assert mix.placements.count() == len(texts)
    assert_rows_equal(
        mix.in_training_order().select("doc_id", "text", "epoch", "identity"),
        [
            (*row, epoch, "mine")
            for row in texts
            if tokenize_words(row[1])
            for epoch in (0, 1)
        ],
    )
