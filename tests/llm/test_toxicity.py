"""Tests for toxicity scoring. All labelled sentences, including the insults, are synthetic."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tablewright.llm.queries import toxicity_scores
from tablewright.llm.string_kernel import SubsequenceKernel
from tablewright.llm.tables import is_held_out, load_corpus_table
from tablewright.llm.toxicity import train_toxicity_model
from tablewright.sources.local import table_from_rows
from tests.helpers import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, with_clashing_columns

INSULTS = ["stupid", "idiot", "worthless", "dummkopf"]
HARMLESS = "you are a student with an idea worth less than the morning study of kind people".split()


@pytest.fixture(scope="module")
def model(spark):
    rng, sentences = random.Random(1), []
    for i in range(200):
        words = rng.choices(HARMLESS, k=6) + [rng.choice(INSULTS)] * (i % 2)
        sentences.append((100 + i, " ".join(rng.sample(words, len(words)))))
    labels = [(doc_id, doc_id % 2) for doc_id, _ in sentences]
    edge_case_labels = [
        (None, 1),
        (1, 1),
        (2, 1),
        (3, 1),
        (4, None),
        (9, 0),
        (9, 0),
        (777, 1),
    ]
    return train_toxicity_model(
        with_clashing_columns(make_documents(spark, sentences + EDGE_CASE_TEXTS)),
        table_from_rows(spark, labels + edge_case_labels, "doc_id bigint, toxic int"),
    )


def test_kernel_matches_brute_force_subsequence_enumeration():
    def extract_features(word):
        padded, weights = f"^{word}$", Counter()
        for indices in combinations(range(len(padded)), 3):
            if (gaps := indices[-1] - indices[0] - 2) <= 3:
                weights["".join(padded[i] for i in indices)] += 0.6**gaps
        norm = math.hypot(*weights.values())
        return Counter({key: weight / norm for key, weight in weights.items()})

    words = ["stupid", "stuupid", "aaaaaaaa", "a", "", "dümm𐐷", "banana"]
    expected = [
        [
            sum(
                weight * extract_features(b)[key]
                for key, weight in extract_features(a).items()
            )
            for b in words
        ]
        for a in words
    ]
    np.testing.assert_allclose(
        SubsequenceKernel().matrix(words, words), expected, atol=1e-12
    )


def test_flags_obfuscated_insults_but_not_similar_words(spark, model):
    toxic = ["so stuupid", "an I.D.I.O.T!", "you i d i o t", "wor*thxless", "dummmkopf"]
    toxic += ["kind people " * 20_000 + "idiot"]
    clean = ["a student with an idea", "worth less", "kind people " * 20_000]
    scored = (
        model.score(make_documents(spark, enumerate(toxic + clean)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.predicted for row in scored] == [1] * len(toxic) + [0] * len(clean)
    assert [row.evidence for row in scored[:3]] == [
        "stuupid",
        "i.d.i.o.t!",
        "i d i o t",
    ]


def test_edge_case_rows_are_scored_and_retained(spark, model):
    docs_df = with_clashing_columns(make_documents(spark, EDGE_CASE_TEXTS))
    scored = model.score(docs_df).collect()
    assert_rows_equal([row[:2] for row in scored], EDGE_CASE_TEXTS)
    assert all(0 <= row.score < 0.5 and row.predicted == 0 for row in scored)
    assert {(row.score, row.evidence) for row in scored if row.doc_id in (1, 2, 3)} == {
        (0.0, None)
    }
    assert_rows_equal(model.drop_toxic(docs_df), docs_df.collect())
    assert model.score(make_documents(spark, [])).isEmpty()


@pytest.mark.parametrize("labels", [[], [(1, 0)], [(1, 1)]])
def test_predicts_non_toxic_when_training_data_lacks_a_class(spark, labels):
    docs_df = make_documents(spark, [(1, "you idiot")])
    model = train_toxicity_model(
        docs_df, table_from_rows(spark, labels, "doc_id bigint, toxic int")
    )
    assert model.score(docs_df).first().predicted == 0


def test_recall_and_precision_on_held_out_documents(spark, large_dir):
    labels_df = load_corpus_table(spark, large_dir, "labels")
    rows = (
        toxicity_scores(spark, large_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    true_positives = sum(row.predicted and row.toxic for row in rows)
    assert true_positives >= 0.88 * sum(row.toxic for row in rows)
    assert true_positives >= 0.9 * sum(row.predicted for row in rows)


def test_held_out_labels_do_not_leak_into_training(spark, tiny_dir, tmp_path):
    labels_df = load_corpus_table(spark, tiny_dir, "labels")
    flipped_df = labels_df.withColumn(
        "toxic", labels_df.toxic.bitwiseXOR(is_held_out(5).cast("int"))
    )
    flipped_df.write.parquet(str(tmp_path / "labels.parquet"))
    docs_df = load_corpus_table(spark, tiny_dir, "documents").repartition(3)
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert_rows_equal(
        toxicity_scores(spark, str(tmp_path)),
        toxicity_scores(spark, tiny_dir).collect(),
    )
