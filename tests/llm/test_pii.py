"""PII replacement tests. All names, addresses, numbers and credentials here are synthetic."""

import re

import pytest

from tablewright.llm.pii import replace_personal_data
from tablewright.llm.pii_patterns import NAME_STYLES
from tablewright.llm.queries import pseudonymised_texts
from tablewright.llm.tables import load_corpus_table
from tests.helpers import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    with_clashing_columns,
)

# Each case is (input text, expected PII kinds, regex that the output must match).
CASES = [
    (
        "Mail Jo.Roe7@mail.example.org.",
        "email",
        r"Mail [A-Z][a-z]\.[A-Z][a-z]{2}\d@\w{4}\.\w{7}\.org\.",
    ),
    ("пишите иван@почта.рф", "email", r"пишите [а-я]{4}@[а-я]{5}\.рф"),
    (
        "+1 (202) 555-0143 4111111111111111",
        "phone card",
        r"\+1 \(\d{3}\) \d{3}-\d{4} 4\d{15}",
    ),
    (
        "call 202.555.0143 or +49 30 901820",
        "phone phone",
        r"call [\d.]{12} or \+49 \d\d \d{6}",
    ),
    (
        "at 10.0.12.255, not 1.2.3.4.5",
        "ipv4",
        r"at \d\d\.\d\.\d\d\.[12]\d\d, not 1\.2\.3\.4\.5",
    ),
    (
        "2001:db8::8a2e:370 00:1B:44:11:3A:B7",
        "hex_address " * 2,
        r"[\da-f:]{18} [\dA-F:]{17}",
    ),
    ("078-05-1120", "ssn", r"\d{3}-\d\d-\d{4}"),
    ("DE89 3704 0044 0532 0130 00", "iban", r"DE\d\d( \d{4}){4} \d\d"),
    ("key AKIA" + "A1" * 8, "secret", r"key AKIA([A-Z]\d){8}"),
    (
        'PASSWORD=hunter2!! token = "c0ffee"',
        "secret secret",
        r'PASSWORD=[a-z]{6}\d!! token = "[a-f\d]{6}"',
    ),
    (
        "Mary Smith met Mr. John Smith. Smith left.",
        "name " * 5,
        r"\w+ (\w+) met Mr\. \w+ \1\. \1 left\.",
    ),
    (
        "Анна Петрова и Иван Петров",
        "name " * 4,
        r"[А-Я][а-я]+ [А-Я][а-я]+ова и \w+ [А-Я][а-я]+ов",
    ),
    ("Νίκος Παπαδόπουλος", "name name", r"[Α-Ω]\w+ς [Α-Ω]\w+ς"),
    (
        random_text(0, 30_000) + " 𐐷 jo.roe7@MAIL.example.org",
        "email",
        r".* [a-z]{2}\.\w{4}@[A-Z]{4}\.\w+\.org",
    ),
]
PII_FREE_TEXTS = [
    "Version 2.0 of 2025-01-31 at 12:30:45, ISBN 9780306406157",
    "The secret: patience. Mary had one.",
]


def run_pii_replacement(spark, texts, key="test key"):
    result = replace_personal_data(make_documents(spark, enumerate(texts)), key)
    return result.orderBy("doc_id").collect()


@pytest.fixture(scope="module")
def rows(spark):
    return run_pii_replacement(spark, [case[0] for case in CASES] + PII_FREE_TEXTS)


@pytest.mark.parametrize("number", range(len(CASES)))
def test_surrogates_preserve_kind_script_and_format(rows, number):
    (text, kinds, expected_pattern), row = CASES[number], rows[number]
    assert [span.kind for span in row.pii] == kinds.split()
    assert re.fullmatch(expected_pattern, row.text)
    for span in row.pii:
        assert (
            row.text.startswith(span.surrogate, span.start)
            and span.surrogate not in text
        )


def test_texts_without_pii_are_unchanged(rows):
    assert [(row.text, row.pii) for row in rows[len(CASES) :]] == [
        (text, []) for text in PII_FREE_TEXTS
    ]


def test_surrogates_are_consistent_across_case_and_formatting(rows):
    assert (
        rows[0].pii[0].surrogate.lower()
        == rows[len(CASES) - 1].pii[0].surrogate.lower()
    )
    international_digits, national_digits = (
        re.sub(r"\D", "", row.pii[0].surrogate) for row in rows[2:4]
    )
    assert international_digits == "1" + national_digits


def test_given_name_surrogates_preserve_gender(rows):
    latin_style = NAME_STYLES[-1]
    female_surrogate, _, male_surrogate, *_ = (span.surrogate for span in rows[10].pii)
    assert female_surrogate in latin_style.female.split() or female_surrogate.endswith(
        latin_style.feminine_ending
    )
    assert male_surrogate in latin_style.male.split() or male_surrogate.endswith(
        latin_style.masculine_ending
    )


def test_check_digits_are_valid(rows):
    digits = [int(digit) for digit in reversed(rows[2].pii[1].surrogate)]
    assert (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0
    iban = rows[7].text.replace(" ", "")
    assert int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1


def test_long_secrets_are_fully_replaced(spark):
    # The secrets are synthetic test data.
    cases = [
        ("token={} end", "x7Kq" * 250),
        ("token={} end", ".".join(["x7Kq" * 100] * 3)),
        ("token: {} end", "xyKq" * 250 + "7"),
        ("use ghp_{} end", "x7Kq" * 250),
        ("use sk-{} end", "xyKq" * 250 + "7"),
        ('use "{}" end', "c0de" * 250),
        ("secret={} end", "x7-K" * 25_000),
    ]
    results = run_pii_replacement(
        spark, [template.format(secret) for template, secret in cases]
    )
    for (template, secret), row in zip(cases, results):
        assert [span.kind for span in row.pii] == ["secret"]
        surrogate = re.fullmatch(template.format("(.*)"), row.text)[1]
        assert re.sub(r"\w", "_", surrogate) == re.sub(r"\w", "_", secret)
        assert secret[:16] not in surrogate and secret[-16:] not in surrogate


def test_long_names_are_fully_replaced(spark):
    # The names are synthetic test data.
    texts = [
        "Mr. John Michael Smith left",
        "Maria Luisa Vega Ortiz-Pardo left",
        "Mary Ann Brook Dr. Quill left",
        "Mr. John R. R. Harrow left",
        f"Mrs. W{'olfe' * 15} left",
    ]
    for text, row in zip(texts, run_pii_replacement(spark, texts)):
        name_parts = re.findall(r"[A-Z][a-z]+(?=[ -])", text)
        assert [span.kind for span in row.pii] == ["name"] * len(name_parts)
        assert not set(name_parts) & set(
            re.findall(r"\w+", row.text)
        ) and row.text.endswith(" left")


def test_surrogates_are_deterministic_per_key(spark, rows):
    [same_key_row], [other_key_row] = run_pii_replacement(
        spark, [CASES[0][0]]
    ), run_pii_replacement(spark, [CASES[0][0]], "other key")
    assert same_key_row.text == rows[0].text != other_key_row.text


def test_surrogates_stay_unique_when_candidates_collide(spark, as_if_large):
    addresses = [
        f"{a}.{b}.{c}.1"
        for a in range(1, 10)
        for b in range(1, 10)
        for c in range(1, 8)
    ]
    surrogates = [
        row.text for row in run_pii_replacement(spark, addresses + addresses[:1] * 300)
    ]
    assert len(set(surrogates)) == len(addresses) and not set(surrogates) & set(
        addresses
    )
    assert set(surrogates[len(addresses) :]) == {surrogates[0]}
    assert all(re.fullmatch(r"\d\.\d\.\d\.\d", surrogate) for surrogate in surrogates)


@pytest.mark.parametrize("texts", [EDGE_CASE_TEXTS, []], ids=["odd", "empty"])
def test_edge_case_rows_and_extra_columns_are_unchanged(spark, texts):
    docs = with_clashing_columns(make_documents(spark, texts))
    assert_rows_equal(
        replace_personal_data(docs, "test key", spans=None), docs.collect()
    )


def test_replaces_all_pii_in_sample_corpus(spark, sample_dir):
    pii_pattern = re.compile(
        r"\S+@\S+\.com|\d{16}|\(\d+\) \d+-\d+|(?:\d+\.){3}\d+|[0-9a-f]{40}", re.I
    )
    docs = load_corpus_table(spark, sample_dir, "documents")
    original_texts = dict(docs.select("doc_id", "text").collect())
    results = pseudonymised_texts(spark, sample_dir).collect()
    assert len(results) == len(original_texts) and any(
        row.n_replaced for row in results
    )
    for row in results:
        pii_values = pii_pattern.findall(original_texts[row.doc_id])
        assert row.n_replaced == len(pii_values) and not any(
            value in row.text for value in pii_values
        )
        assert pii_values or row.text == original_texts[row.doc_id]
