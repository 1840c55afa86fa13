import random
import re
import textwrap
from itertools import combinations, pairwise

import pytest

from tablewright.llm.licenses import scan_licenses, standard_templates
from tablewright.llm.queries import license_findings
from tablewright.llm.tables import load_corpus_table
from tests.helpers import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    with_clashing_columns,
)

FULL_TEXTS = dict(reversed(standard_templates()))


def scan_license_texts(spark, texts, **options):
    scanned = scan_licenses(make_documents(spark, enumerate(texts)), **options)
    return [row.licenses for row in scanned.orderBy("doc_id").collect()]


def dice(text_a, text_b):
    a, b = (
        set(pairwise(re.findall(r"\w+", text.lower()))) for text in (text_a, text_b)
    )
    return 2 * len(a & b) / (len(a) + len(b))


def reference_license_matches(sentence, templates, threshold):
    """Match templates by brute force over every span. Assumes ``sentence`` has unique bigrams."""
    bigrams = list(pairwise(sentence.split()))
    bigrams_by_template = {
        name: list(pairwise(text.split())) for name, text in templates
    }

    def score_span(name, start, end):
        n_shared = len(set(bigrams[start:end]) & set(bigrams_by_template[name]))
        return (
            n_shared,
            2 * n_shared / (end - start + len(bigrams_by_template[name])),
            name,
            start,
            end,
        )

    def is_candidate_span(template_bigrams, start, end):
        endpoints = bigrams[start], bigrams[end - 1]
        covers_template = end - start >= len(template_bigrams) and all(
            bigram in template_bigrams for bigram in endpoints
        )
        return (
            covers_template
            or endpoints == (template_bigrams[0], template_bigrams[-1])
            or end - start == len(bigrams)
        )

    matches, non_overlapping = [], []
    for name, template_bigrams in bigrams_by_template.items():
        spans = combinations(range(len(bigrams) + 1), 2)
        scores = {
            span: score_span(name, *span)[1]
            for span in spans
            if is_candidate_span(template_bigrams, *span)
        }
        for (start, end), score in scores.items():
            n_competing_subspans = sum(
                start <= a and b <= end and other_score >= score
                for (a, b), other_score in scores.items()
            )
            if score >= threshold and n_competing_subspans == 1:
                candidates = (
                    score_span(other_name, start, end)
                    for other_name in bigrams_by_template
                )
                matches.append(max(candidates, key=lambda candidate: candidate[1]))
    for _, score, name, start, end in sorted(matches, reverse=True):
        if all(end < a or b < start for *_, a, b in non_overlapping):
            non_overlapping.append((name, score, start, end))
    return [(name, pytest.approx(score)) for name, score, *_ in non_overlapping]


def test_detects_every_template_embedded_in_other_text(spark):
    templates = standard_templates()
    results = scan_license_texts(
        spark,
        [
            f"{random_text(1, 40)}\n{text}\n{random_text(2, 40)}"
            for _, text in templates
        ],
    )
    assert [[match.license for match in matches] for matches in results] == [
        [name] for name, _ in templates
    ]


def test_detection_tolerates_wrapping_comments_names_and_spelling(spark):
    custom_holder_text = FULL_TEXTS["BSD-3-Clause"].replace(
        "the copyright holder", "Example Works"
    )
    texts = [
        "// Copyright 2020 Someone\n"
        + textwrap.indent(textwrap.fill(custom_holder_text, 60), "// "),
        f"{random_text(3, 30_000)}. RELEASED UNDER THE MIT LICENCE!",
        f"{FULL_TEXTS['ISC']}\nCopyright 1999 Someone Else\n{FULL_TEXTS['MIT']}",
        "All rights reserved. Licensed under the GNU General Public License, version 3.",
        "He was released under the care of a doctor, and lost his license.",
    ]
    assert [
        [match.license for match in matches]
        for matches in scan_license_texts(spark, texts)
    ] == [
        ["BSD-3-Clause"],
        ["MIT"],
        ["MIT", "ISC"],
        ["GPL-3.0", "LicenseRef-All-Rights-Reserved"],
        [],
    ]


def test_detects_consecutive_licenses(spark):
    groups = [
        ["MIT", "BSD-3-Clause"],
        ["MIT", "BSD-2-Clause"],
        ["Apache-2.0", "GPL-3.0"],
        ["MIT", "ISC"],
        ["Apache-2.0", "MIT"],
        ["BSD-2-Clause", "BSD-3-Clause", "ISC"],
        ["GPL-2.0", "AGPL-3.0", "GPL-3.0"],
        ["MIT", "MIT", "MIT"],
    ]
    cases = [
        (group, separator)
        for group in groups
        for separator in ("\n-----\n", "\n\n", "\nAlso\n")
    ]
    results = scan_license_texts(
        spark,
        [separator.join(map(FULL_TEXTS.get, group)) for group, separator in cases],
    )
    assert [
        sorted((match.license, match.dice) for match in matches) for matches in results
    ] == [sorted((name, 1.0) for name in group) for group, _ in cases]


def test_detects_license_with_long_insertion_next_to_another_license(spark):
    lines = textwrap.wrap(FULL_TEXTS["MIT"], 70)
    text = "\n".join(
        [*lines[:7], random_text(4, 300), *lines[7:], FULL_TEXTS["BSD-3-Clause"]]
    )
    assert [match.license for match in scan_license_texts(spark, [text])[0]] == [
        "BSD-3-Clause",
        "MIT",
    ]


def test_detects_inline_notices_and_ignores_fragments(spark):
    reserved = "LicenseRef-All-Rights-Reserved"
    # The notices and the company are synthetic test data.
    cases = {
        "Copyright 2020 Acme Inc, all rights reserved.": [reserved],
        "This project is licensed under the MIT License.": ["MIT"],
        "This software is released under the MIT License.": ["MIT"],
        "The code here is licensed under the Apache License, Version 2.0.": [
            "Apache-2.0"
        ],
        "By Acme, all rights reserved, released under the MIT License today": [
            "MIT",
            reserved,
        ],
        f"{random_text(5, 50)} released under\nthe ISC\nLicense {random_text(6, 50)}": [
            "ISC"
        ],
        "The money was distributed under the terms of the will.": [],
    }
    assert [
        [(match.license, match.dice) for match in matches]
        for matches in scan_license_texts(spark, cases)
    ] == [[(name, 1.0) for name in names] for names in cases.values()]


def test_detects_shortened_license_without_sentence_boundaries(spark):
    words = re.findall(r"\w+", FULL_TEXTS["ISC"])
    # Drop ten words to create a synthetic variant of the license.
    shortened = " ".join(words[:40] + words[50:])
    [[match]] = scan_license_texts(
        spark, [f"{random_text(7, 200)} {shortened} {random_text(8, 200)}"]
    )
    assert (match.license, match.dice) == (
        "ISC",
        pytest.approx(dice(shortened, FULL_TEXTS["ISC"])),
    )


def test_size_bound_pruning_matches_brute_force(spark):
    rng = random.Random(0)
    words = random_text(0, 60, 10**6).split()

    def sample_span():
        return " ".join(words[rng.randrange(10) : rng.randrange(12, 60)])

    templates = [(f"t{n}", sample_span()) for n in range(6)]
    texts = [sample_span() for _ in range(200)]
    for text, matches in zip(
        texts, scan_license_texts(spark, texts, templates=templates, threshold=0.85)
    ):
        assert [
            (match.license, match.dice) for match in matches
        ] == reference_license_matches(text, templates, 0.85)
        assert matches or all(
            dice(text, template_text) < 0.85 for _, template_text in templates
        )


@pytest.mark.parametrize("texts", [EDGE_CASE_TEXTS, []], ids=["odd", "empty"])
def test_preserves_edge_case_rows_without_findings(spark, texts):
    scanned = scan_licenses(with_clashing_columns(make_documents(spark, texts)))
    expected = [(*row, [], "mine") for row in texts]
    assert_rows_equal(scanned.select("doc_id", "text", "licenses", "row"), expected)


def test_detects_notices_in_sample_corpus(spark, sample_dir):
    notices = {
        "MIT License": "MIT",
        "Apache License": "Apache-2.0",
        "General Public License": "GPL-3.0",
        "CC BY-NC": "CC-BY-NC-4.0",
        "All rights reserved": "LicenseRef-All-Rights-Reserved",
    }
    assert_rows_equal(
        license_findings(spark, sample_dir).select("doc_id", "all_licenses"),
        [
            (
                doc.doc_id,
                " ".join(
                    sorted(
                        name for notice, name in notices.items() if notice in doc.text
                    )
                ),
            )
            for doc in load_corpus_table(spark, sample_dir, "documents").collect()
        ],
    )
