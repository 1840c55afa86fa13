from collections import Counter

import pytest

import corpus_pipeline
from tablewright.llm import recipe
from tablewright.llm.tables import SCHEMAS, load_corpus_table
from tablewright.sources.local import table_from_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_windows_are_full,
    reference_components,
    make_documents,
    tokens_by_window,
    with_clashing_columns,
    tokenize_words,
)


@pytest.fixture(scope="module")
def stages(spark, sample_dir, tmp_path_factory):
    """Return the input rows (sample corpus plus edge cases) and each stage's output rows."""
    edge_case_docs = make_documents(
        spark, [(doc_id and doc_id + 10_000, text) for doc_id, text in EDGE_CASE_TEXTS]
    )
    docs = load_corpus_table(spark, sample_dir, "documents").union(edge_case_docs)
    results = {"input": docs.collect()}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == edge_case_docs.dtypes
        output_dir = str(tmp_path_factory.mktemp(name) / "rows")
        stage(spark, with_clashing_columns(docs), sample_dir).write.parquet(output_dir)
        docs = spark.read.parquet(output_dir)
        results[name] = docs.collect()
    return results


def test_toxicity_stage_drops_toxic_and_keeps_clean_documents(
    spark, sample_dir, stages
):
    retained_ids = {row.doc_id for row in stages["toxicity"]}
    # Scrambled low-quality documents inherit the original's label even if no toxic terms remain.
    labels = (
        load_corpus_table(spark, sample_dir, "labels")
        .filter("quality >= toxic")
        .collect()
    )
    confusion_matrix = Counter(
        (label.toxic, label.doc_id in retained_ids) for label in labels
    )
    assert confusion_matrix[1, False] > 9 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] > 40 * confusion_matrix[0, False]
    assert {10_001, 10_002, 10_003} <= retained_ids


def test_near_dedup_stage_keeps_one_document_per_component(stages):
    input_rows = sorted(
        stages["toxicity"], key=lambda row: (row.doc_id is None, row.doc_id)
    )
    components = reference_components(enumerate(row.text for row in input_rows))
    expected = [
        input_rows[index]
        for index, *_, is_representative in components
        if is_representative
    ]
    assert Counter(stages["near_dedup"]) == Counter(expected)


def test_pii_stage_changes_only_text_and_length(stages):
    input_rows = stages["near_dedup"]
    output_rows = stages["pii"]
    assert Counter(row.doc_id for row in output_rows) == Counter(
        row.doc_id for row in input_rows
    )
    assert 0 < len(set(output_rows) - set(input_rows)) < len(input_rows) / 10
    assert all(row.n_chars == len(row.text) for row in output_rows if row.text)


def test_mixing_stage_repeats_and_drops_whole_documents(stages):
    row_counts = Counter(stages["mixing"])
    assert set(row_counts) < set(stages["pii"]) and set(row_counts.values()) == {1, 2}
    n_input_words = sum(len(tokenize_words(row.text)) for row in stages["pii"])
    n_output_words = sum(len(tokenize_words(row.text)) for row in stages["mixing"])
    assert n_output_words == pytest.approx(recipe.MIX_BUDGET * n_input_words, rel=0.03)


def test_packing_stage_includes_every_mixed_row_and_follows_curriculum(stages):
    pieces = stages["packing"]
    assert_windows_are_full(pieces, recipe.WINDOW)
    first_pieces = [piece for piece in pieces if piece.start == 0]
    assert Counter(piece.doc_id for piece in first_pieces) == Counter(
        row.doc_id for row in stages["mixing"]
    )
    assert sum(piece.length for piece in pieces) == sum(
        piece.doc_tokens for piece in first_pieces
    )
    first_window, *_, last_full_window, _ = tokens_by_window(pieces)
    decaying_sources = sorted({piece.source for piece in pieces} - {None})[::3]
    assert sum(first_window[source] for source in decaying_sources) > 1.3 * sum(
        last_full_window[source] for source in decaying_sources
    )


def test_empty_tables_produce_no_pieces(spark, tmp_path):
    for name in ("documents", "labels"):
        table_from_rows(spark, [], SCHEMAS[name]).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run_pipeline(spark, str(tmp_path)).isEmpty()
