import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from tablewright.llm import batches, recipe
from tablewright.llm.packing import assemble_sequences, pack_documents
from tablewright.llm.queries import packed_pieces
from tablewright.llm.round_robin import RoundRobinScheduler
from tablewright.llm.tables import load_corpus_table
from tablewright.llm.tokenization import BatchEncoder, load_encoders, read_tokenizer
from tests.helpers import assert_rows_equal, plan_nodes_for_column
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_windows_are_full,
    make_documents,
    random_text,
    tokens_by_window,
    with_clashing_columns,
)

MIXED_SOURCE_ROWS = [
    (doc_id, random_text(doc_id, 5 + doc_id % 60), "aabc"[doc_id % 4])
    for doc_id in range(200)
]


@pytest.fixture(scope="module")
def tokenizer():
    return read_tokenizer(recipe.TOKENIZER)


def reference_token_ids(tokenizer_json, texts):
    reference_tokenizer = Tokenizer.from_str(tokenizer_json)
    reference_tokenizer.encode_special_tokens = True
    return [
        reference_tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in texts
    ]


@pytest.mark.parametrize("name", [recipe.TOKENIZER, "word_bpe_49k.json"])
def test_batch_encoder_matches_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(batches, "_REMEMBERED_BYTES", 20_000)
    rng = random.Random(0)
    tokenizer_json = read_tokenizer(name)
    fragments = [*"    \n\t\x1c\x7f\x85\xa0  　aé文1.,'𐐷", "'s", "the", "<|endoftext|>"]
    encoder = BatchEncoder(*load_encoders(tokenizer_json))
    for _ in range(6):
        texts = [
            None,
            *("".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(500)),
        ]
        ids, offsets = encoder.encode(pa.array(texts))
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == reference_token_ids(tokenizer_json, texts)


def test_closed_form_schedule_matches_simulated_deficit_round_robin():
    totals = np.array([500, 37, 260, 0])
    quanta = np.array([9.25, 0.375, 6.5, 1.0])
    stream = []
    n_emitted = [0] * 4
    deficits = [0.0] * 4
    while len(stream) < totals.sum():
        for queue in range(4):
            deficits[queue] += quanta[queue]
            while deficits[queue] >= 1 and n_emitted[queue] < totals[queue]:
                stream.append((queue, n_emitted[queue]))
                n_emitted[queue] += 1
                deficits[queue] -= 1

    queue, queue_offset, size = np.array(
        [[0, 123, 377], [2, 0, 260], [1, 0, 37], [0, 0, 123]]
    ).T
    actual = {
        position + i: (queue[doc_index], queue_offset[doc_index] + start + i)
        for doc_index, start, length, position in zip(
            *RoundRobinScheduler(5, totals, quanta).cut(
                queue, queue_offset, size, window=16
            )
        )
        for i in range(length)
    }
    assert actual == dict(enumerate(stream, start=5))


def test_packs_every_token_exactly_once_for_edge_case_rows(
    spark, tokenizer, as_if_large
):
    rows = (
        EDGE_CASE_TEXTS + MIXED_SOURCE_ROWS + [(None, "a flood of copies", "a")] * 150
    )
    pieces = pack_documents(
        with_clashing_columns(make_documents(spark, rows)), tokenizer, 1, 256
    ).collect()
    assert_windows_are_full(pieces, 256)
    reassembled = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        ids = reassembled[piece.doc_id, piece.source, piece.queue_offset]
        assert piece.start == len(ids)
        ids += np.frombuffer(piece.ids, "<u4").tolist()
    expected = reference_token_ids(tokenizer, [row[1] for row in rows])
    assert_rows_equal(
        [(key[0], ids) for key, ids in reassembled.items()],
        [(row[0], [*ids, 1]) for row, ids in zip(rows, expected)],
    )


@pytest.mark.parametrize(
    "odd", [[], EDGE_CASE_TEXTS + [(None, "copy", "small")] * 150], ids=len
)
def test_token_ids_are_materialized_once_and_never_shuffled_or_sorted(
    spark, tokenizer, as_if_large, odd
):
    plan_nodes = plan_nodes_for_column(
        pack_documents(
            make_documents(spark, MIXED_SOURCE_ROWS + odd), tokenizer, 1, 256
        ),
        "ids",
    )
    assert plan_nodes.count("Scan") == 1
    assert not {"Exchange", "BroadcastExchange", "Sort"} & set(plan_nodes)


def test_assigns_queue_offsets_to_null_and_duplicate_rows(
    spark, tokenizer, as_if_large
):
    rows = [
        (3, "a b", "x"),
        (None, "a", "x"),
        (2, None, "x"),
        (3, "a b", "x"),
        (5, ""),
        (4, "a"),
    ]
    pieces = pack_documents(
        make_documents(spark, rows), tokenizer, 1, 4, order=col("doc_id")
    )
    assert_rows_equal(
        pieces.filter("start = 0").select("source", "doc_id", "queue_offset"),
        [
            ("x", None, 0),
            ("x", 2, 2),
            ("x", 3, 3),
            ("x", 3, 6),
            (None, 4, 0),
            (None, 5, 2),
        ],
    )


def test_windows_match_source_weights_without_cumulative_drift(
    spark, tokenizer, as_if_large
):
    weights = {"a": 4, "b": 2, "c": 1}
    windows = tokens_by_window(
        pack_documents(
            make_documents(spark, MIXED_SOURCE_ROWS), tokenizer, 1, 128, weights
        ).collect()
    )
    cumulative_tokens = Counter()
    for n_windows, window in enumerate(windows[:100], start=1):
        cumulative_tokens += window
        for source, weight in weights.items():
            assert abs(window[source] - 128 * weight / 7) <= 2
            assert abs(cumulative_tokens[source] - n_windows * 128 * weight / 7) <= 3
    assert set(windows[-1]) == {"c"}


@pytest.mark.parametrize("weighted", [False, True], ids=["by size", "by weight"])
def test_preserves_token_shares_of_many_small_sources(
    spark, tokenizer, as_if_large, weighted
):
    shares = {f"s{i}" if i else None: 1 + i % 2 for i in range(400)}
    sources = [
        source
        for source, share in shares.items()
        for _ in range(8 if weighted else 4 * share)
    ]
    sources += ["hot"] * 2400 + ["unweighted"] * (5 * weighted)
    docs = make_documents(
        spark, [(doc_id, "a b c", source) for doc_id, source in enumerate(sources)]
    )
    weights = shares | {"hot": 600} if weighted else None
    pieces = pack_documents(
        docs, tokenizer, 1, 4800, weights, order=col("doc_id")
    ).collect()
    assert_windows_are_full(pieces, 4800)
    assert sum(piece.length for piece in pieces) == 4 * len(sources)
    cumulative_tokens = Counter()
    for n_windows, window in enumerate(tokens_by_window(pieces)[:4], start=1):
        cumulative_tokens += window
        assert all(
            abs(cumulative_tokens[source] - 4 * n_windows * share) <= 4
            for source, share in shares.items()
        )
    doc_ids_by_source = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        doc_ids_by_source[piece.source].append(piece.doc_id)
    assert all(doc_ids == sorted(doc_ids) for doc_ids in doc_ids_by_source.values())


def test_packing_is_independent_of_partitioning_and_row_order(
    spark, tokenizer, request
):
    single_partition_rows = pack_documents(
        make_documents(spark, MIXED_SOURCE_ROWS).coalesce(1), tokenizer, 1, 128
    ).collect()
    request.getfixturevalue("as_if_large")
    assert_rows_equal(
        pack_documents(
            make_documents(spark, MIXED_SOURCE_ROWS[::-1]), tokenizer, 1, 128
        ),
        single_partition_rows,
    )


def test_packs_phases_in_order_and_pads_last_window(spark, tokenizer):
    docs = make_documents(spark, [(1, "c d", "x"), (2, "b", "y"), (3, "a", "y")])
    pieces = pack_documents(
        docs, tokenizer, 1, 4, order=-col("doc_id"), phase=F.length("text")
    )
    first, last = (
        assemble_sequences(pieces, 4, pad_id=70_000).orderBy("sequence_id").collect()
    )
    a, b, c_d = reference_token_ids(tokenizer, ["a", "b", "c d"])
    assert np.frombuffer(first.ids + last.ids, "<u4").tolist() == [
        *a,
        1,
        *b,
        1,
        *c_d,
        1,
        70_000,
    ]
    assert (first.offsets, last.n_tokens) == ([0, 2], 3)


def test_empty_input_produces_no_pieces(spark, tokenizer):
    assert pack_documents(make_documents(spark, []), tokenizer, 1).isEmpty()


def test_sample_corpus_has_valid_checksums_and_proportional_source_mix(
    spark, tiny_dir, tokenizer
):
    texts = dict(
        load_corpus_table(spark, tiny_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    encoded = reference_token_ids(tokenizer, texts.values())
    tokens_by_doc = {
        doc_id: np.array([*token_ids, 1], "<u4")
        for doc_id, token_ids in zip(texts, encoded)
    }
    pieces = packed_pieces(spark, tiny_dir).collect()
    assert_windows_are_full(pieces, recipe.WINDOW)
    for piece in pieces:
        assert piece.doc_tokens == len(tokens_by_doc[piece.doc_id])
        assert piece.ids_crc32 == zlib.crc32(
            tokens_by_doc[piece.doc_id][piece.start :][: piece.length]
        )

    *full_windows, last_window = tokens_by_window(pieces)
    totals = sum(full_windows, last_window)
    assert totals.total() == sum(map(len, tokens_by_doc.values()))
    small_sources = [
        source for source, total in totals.items() if total < totals.total() / 256
    ]
    for queue in [
        small_sources,
        *([source] for source in totals.keys() - small_sources),
    ]:
        expected_per_window = (
            recipe.WINDOW * sum(totals[source] for source in queue) / totals.total()
        )
        errors = [
            sum(window[source] for source in queue) - expected_per_window
            for window in full_windows
        ]
        assert max(map(abs, [*errors, *np.cumsum(errors)])) < len(totals)
