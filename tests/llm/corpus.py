"""Small test corpora and pure Python reference implementations."""

import random
import re
import string
from collections import Counter, defaultdict
from itertools import combinations

from tablewright.llm.tables import SCHEMAS
from tablewright.sources.local import table_from_rows

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Output and intermediate column names used by the operators.
CLASHING_NAMES = (
    "score predicted evidence licenses pii shard slot row_number row key content place position "
    "epoch identity digest size node group names edits gaps ids phase queue turn _place _task _copy"
).split()


def random_text(seed, n_words, vocab_size=5_000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


EDGE_CASE_TEXTS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "one"),
    (4, "one"),
    (4, "a shared id"),
    (None, "no id at all"),
    (-7, "Ünï\N{NO-BREAK SPACE}cödé 𐐷 文字\x00 <|endoftext|>"),
    (2**62, random_text("long", 30_000)),
    (9, "x" * 100_000),
]


def make_documents(spark, rows):
    """Build a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` tuples."""
    records = [
        (doc_id, text, None, *(source or [None]), None if text is None else len(text))
        for doc_id, text, *source in rows
    ]
    return table_from_rows(spark, records, SCHEMAS["documents"])


def with_clashing_columns(df):
    return df.selectExpr(
        "*", "map(1, 2) AS `a.b`", *(f"'mine' AS `{name}`" for name in CLASHING_NAMES)
    )


def tokenize_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


def word_shingles(text):
    words = tokenize_words(text)
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.random()}"
    return " ".join(words)


def min_reachable_ids(nodes, edges):
    min_ids = {node: node for node in nodes}
    while pending_edges := [(a, b) for a, b in edges if min_ids[a] != min_ids[b]]:
        for a, b in pending_edges:
            min_ids[a] = min_ids[b] = min(min_ids[a], min_ids[b])
    return min_ids


def reference_components(texts):
    shingles = {doc_id: word_shingles(text) for doc_id, text in texts}
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if shingles[a]
        and 4 * len(shingles[a] & shingles[b]) >= 3 * len(shingles[a] | shingles[b])
    ]
    min_ids = min_reachable_ids(shingles, edges)
    return [
        (doc_id, len(shingles[doc_id]), min_ids[doc_id], min_ids[doc_id] == doc_id)
        for doc_id in shingles
    ]


def assert_windows_are_full(pieces, window_size):
    position = 0
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert (piece.sequence_id, piece.offset) == divmod(position, window_size)
        assert 0 < piece.length <= window_size - piece.offset
        position += piece.length


def tokens_by_window(pieces):
    windows = defaultdict(Counter)
    for piece in pieces:
        windows[piece.sequence_id][piece.source] += piece.length
    return [windows[sequence_id] for sequence_id in range(len(windows))]
