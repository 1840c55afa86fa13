"""Score texts with an n-gram language model stored in log-frequency Bloom filters.

A text is tokenized into words, with A-Z lowercased, followed by an end token. All n-grams in the
training texts are counted, without pruning. N-grams are 64-bit hashes, range-partitioned into
shards. The shard count grows with the corpus, and a single task aggregates each shard's counts and
builds its filter.

Scoring broadcasts the filters if the model fits within the broadcast threshold. Larger models stay
sharded and the lookup keys are shuffled to the shards instead, with identical results.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    octet_length,
    shiftright,
)

from tablewright.llm.batches import (
    to_binary_array,
    get_bytes_and_offsets,
    chain,
    find_words,
    hash_words,
    slice_batches,
    sizes_to_offsets,
    repeat_indices,
    run_start_mask,
)
from tablewright.llm.bloom import LogFrequencyBloom
from tablewright.plans.sizing import shuffle_partitions
from tablewright.plans.workspace import materialize

SHARD_TEXT_BYTES = 8 << 20
BROADCAST_BYTES = 256 << 20

_SCORES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)
_COUNT_BATCH_BYTES = 4 << 20
_MERGE_BATCH_BYTES = 16 << 20
_END_TOKEN_HASH = np.uint64(0xA0761D6478BD642F)
_HIGHER_ORDER_FLAG = np.uint64(1)
_SMOOTHING_COUNT = 0.1
# Heaps' law parameters to estimate how many distinct tokens follow a context, given its count.
_FOLLOWERS_FACTOR, _FOLLOWERS_POWER = 4.0, 0.75


@dataclass(frozen=True)
class _NgramLayout:
    """Configuration that tasks use to generate, shard and look up n-grams."""

    order: int
    n_shards: int
    bloom: LogFrequencyBloom

    def shard_of(self, keys: np.ndarray) -> np.ndarray:
        return ((keys >> 32) * np.uint64(self.n_shards) >> 32).astype(np.int32)

    def divide(self, sorted_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Partition sorted keys by shard, returning the distinct shard ids and boundary offsets."""
        shard_ids = self.shard_of(sorted_keys)
        starts = np.flatnonzero(run_start_mask(shard_ids))
        return shard_ids[starts], np.append(starts, len(shard_ids))


@dataclass(frozen=True)
class LanguageModel:
    """A trained n-gram language model.

    ``shards`` holds the Bloom filters, plus exact token counts used only by the unigram baseline.
    """

    shards: DataFrame
    layout: _NgramLayout
    n_tokens: int
    n_distinct_tokens: int
    n_ngrams: int
    n_bytes: int

    def score(
        self, docs: DataFrame, broadcast_bytes: int = BROADCAST_BYTES
    ) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known`` and two log10 scores for each input row.

        ``score`` interpolates the n-gram orders with Witten-Bell smoothing, reading all counts from
        the filters. ``base_score`` is the baseline, an exact unigram model with add-0.1 smoothing.
        ``n_known`` counts the tokens seen in training.

        A null or blank text is scored as just the end token, and long texts are not truncated.
        Duplicate rows and rows with null ids are each scored. Extra columns are ignored, and empty
        input produces empty output.
        """
        unigram_total = self.n_tokens + _SMOOTHING_COUNT * (self.n_distinct_tokens + 1)
        texts = docs.select(col("doc_id").cast("bigint"), "text")
        score_fn = (
            _score_by_broadcast
            if self.n_bytes <= broadcast_bytes
            else _score_by_shuffle
        )
        return score_fn(texts, self.shards, self.layout, unigram_total)


def train_language_model(
    docs: DataFrame,
    order: int = 2,
    bits_per_insertion: int = 10,
    shard_text_bytes: int = SHARD_TEXT_BYTES,
) -> LanguageModel:
    """Count the n-grams of up to ``order`` tokens in ``docs.text`` and store them in Bloom filters.

    Counts are pre-aggregated map-side, so a frequent n-gram is shuffled only once per few megabytes
    of text. Duplicate rows are each counted. A model trained on empty input scores every text as 0.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    spark = docs.sparkSession
    texts = docs.select("text")
    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 1
    layout = _NgramLayout(
        order,
        math.ceil(text_bytes / shard_text_bytes),
        LogFrequencyBloom(bits_per_insertion),
    )

    def count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", _COUNT_BATCH_BYTES):
            keys, is_valid = _hash_ngrams(*_hash_tokens(batch["text"]), order)
            keys, counts = np.unique(keys[is_valid], return_counts=True)
            shard_ids, offsets = layout.divide(keys)
            packed = [
                to_binary_array(values, offsets)
                for values in (keys, counts.astype(np.uint32))
            ]
            yield pa.record_batch([shard_ids, *packed], ["shard", "keys", "counts"])

    def build_shard(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        keys, counts = _sum_counts_by_key(batches)
        is_unigram = keys & _HIGHER_ORDER_FLAG == 0
        shard = {
            "shard": [key[0]],
            "filter": [layout.bloom.build(keys, counts).tobytes()],
            "tokens": [keys[is_unigram].tobytes()],
            "counts": [counts[is_unigram].tobytes()],
            "n_tokens": [int(counts[is_unigram].sum())],
            "n_ngrams": [len(keys)],
        }
        yield pa.record_batch(shard)

    shard_placeholders = spark.range(layout.n_shards).selectExpr(
        "int(id)", "X''", "X''"
    )
    shards = materialize(
        texts.mapInArrow(count_ngrams, "shard int, keys binary, counts binary")
        .union(shard_placeholders)
        .repartitionById(min(layout.n_shards, shuffle_partitions(spark)), "shard")
        .groupBy("shard")
        .applyInArrow(
            build_shard,
            "shard int, filter binary, tokens binary, counts binary, n_tokens long, n_ngrams long",
        )
    )
    token_bytes = octet_length("tokens").cast("bigint")
    totals = shards.agg(
        F.sum("n_tokens"),
        F.sum(shiftright(token_bytes, 3)),
        F.sum("n_ngrams"),
        F.sum(octet_length("filter") + 2 * token_bytes),
    ).first()
    return LanguageModel(shards, layout, *totals)


def _score_by_broadcast(
    texts: DataFrame, shards: DataFrame, layout: _NgramLayout, unigram_total: float
) -> DataFrame:
    shard_rows = sorted(
        shards.select("shard", "filter", "tokens", "counts").toLocalIterator(True)
    )
    offsets = sizes_to_offsets([len(row["filter"]) for row in shard_rows])
    broadcast = texts.sparkSession.sparkContext.broadcast(
        [
            b"".join(row[name] for row in shard_rows)
            for name in ("filter", "tokens", "counts")
        ]
    )

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            probes = _NgramProbes(*_hash_tokens(batch["text"]), layout.order)
            shard_ids = layout.shard_of(probes.keys)
            counts = _lookup_counts(
                probes.keys, shard_ids, offsets, layout.bloom, *broadcast.value
            )
            yield probes.scores(batch["doc_id"], counts, unigram_total)

    return texts.mapInArrow(score_batches, _SCORES_SCHEMA)


def _score_by_shuffle(
    texts: DataFrame, shards: DataFrame, layout: _NgramLayout, unigram_total: float
) -> DataFrame:
    def to_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            cells = [
                pa.ListArray.from_arrays([0, len(column)], column)
                for column in batch.columns
            ]
            yield pa.record_batch(cells, ["doc_ids", "texts"])

    def build_requests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id, block_texts in zip(
                batch["block"].to_pylist(), batch["texts"]
            ):
                keys = _NgramProbes(
                    *_hash_tokens(block_texts.values), layout.order
                ).keys
                shard_ids, offsets = layout.divide(keys)
                columns = [
                    np.full(len(shard_ids), block_id),
                    shard_ids,
                    to_binary_array(keys, offsets),
                ]
                yield pa.record_batch(columns, ["block", "shard", "keys"])

    def run_lookups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "keys"):
            responses = []
            for row in batch.to_pylist():
                if row["block"] is None:
                    shard_data = row["filter"], row["tokens"], row["counts"]
                    continue
                keys = np.frombuffer(row["keys"], np.uint64)
                offsets = sizes_to_offsets([len(shard_data[0])])
                counts = _lookup_counts(
                    keys, np.zeros(len(keys), int), offsets, layout.bloom, *shard_data
                )
                responses.append(counts.tobytes())
            requests = batch.select(["block", "shard"]).drop_null()
            yield requests.append_column("answers", pa.array(responses, pa.binary()))

    def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        probes = _NgramProbes(*_hash_tokens(block["texts"][0].values), layout.order)
        data, _ = get_bytes_and_offsets(
            responses.sort_by("shard")["answers"].combine_chunks()
        )
        counts = data.view(np.float64).reshape(-1, 2)
        return pa.table(
            probes.scores(block["doc_ids"][0].values, counts, unigram_total)
        )

    blocks = materialize(
        texts.mapInArrow(
            to_blocks, "doc_ids array<bigint>, texts array<string>"
        ).withColumn("block", monotonically_increasing_id())
    )
    # Each shard's data row has a null block id, so it sorts before that shard's lookup requests.
    responses = (
        blocks.mapInArrow(build_requests, "block bigint, shard int, keys binary")
        .unionByName(
            shards.select("shard", "filter", "tokens", "counts"),
            allowMissingColumns=True,
        )
        .repartition("shard")
        .sortWithinPartitions("shard", "block")
        .mapInArrow(run_lookups, "block bigint, shard int, answers binary")
    )
    return (
        blocks.groupBy("block")
        .cogroup(responses.groupBy("block"))
        .applyInArrow(score_block, _SCORES_SCHEMA)
    )


class _NgramProbes:
    """The sorted, distinct n-gram ``keys`` of a batch of texts and an inverse index for scoring."""

    def __init__(self, tokens: np.ndarray, lengths: np.ndarray, order: int):
        ngrams, self._exists = _hash_ngrams(tokens, lengths, order)
        self.keys, inverse_index = np.unique(ngrams.ravel(), return_inverse=True)
        self._index = inverse_index.reshape(ngrams.shape)
        self._lengths = lengths

    def scores(
        self, doc_ids: pa.Array, key_counts: np.ndarray, unigram_total: float
    ) -> pa.RecordBatch:
        estimates = key_counts[:, 0][self._index]
        exact = key_counts[:, 1][self._index[0]]
        ngram_counts = estimates[0]
        probability = (ngram_counts + _SMOOTHING_COUNT) / unigram_total
        for raw_counts, is_valid in zip(estimates[1:], self._exists[1:]):
            context_counts = np.roll(ngram_counts, 1) * is_valid
            # An n-gram cannot be more frequent than its prefix or suffix. Capping its count removes
            # most Bloom filter false positives.
            ngram_counts = np.minimum(
                raw_counts, np.minimum(context_counts, ngram_counts)
            )
            n_followers = (
                _FOLLOWERS_FACTOR * np.maximum(context_counts, 1) ** _FOLLOWERS_POWER
            )
            probability = (ngram_counts + n_followers * probability) / (
                context_counts + n_followers
            )

        starts = sizes_to_offsets(self._lengths)[:-1]
        columns = {
            "doc_id": doc_ids,
            "n_tokens": self._lengths,
            "n_known": np.add.reduceat(exact > 0, starts, dtype=np.int64),
            "base_score": np.add.reduceat(
                np.log10((exact + _SMOOTHING_COUNT) / unigram_total), starts
            ),
            "score": np.add.reduceat(np.log10(np.minimum(probability, 1)), starts),
        }
        return pa.record_batch(columns)


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token hashes of all texts and the token count of each text."""
    words = find_words(texts)
    return (
        np.insert(hash_words(words), words.bounds[1:], _END_TOKEN_HASH),
        np.diff(words.bounds) + 1,
    )


def _hash_ngrams(
    tokens: np.ndarray, lengths: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each order, the key of the n-gram ending at each token and a validity mask.

    The previous text's end token serves as the start token. The first text wraps around and uses
    the last text's end token.
    """
    keys = [tokens & ~_HIGHER_ORDER_FLAG]
    for _ in range(1, order):
        keys.append(chain(np.roll(keys[-1], 1), tokens) | _HIGHER_ORDER_FLAG)
    _, positions = repeat_indices(lengths)
    return np.stack(keys), positions + 1 >= np.arange(order)[:, None]


def _sum_counts_by_key(
    batches: Iterable[pa.RecordBatch],
) -> tuple[np.ndarray, np.ndarray]:
    keys = np.empty(0, np.uint64)
    counts = np.empty(0, np.int64)
    for batch in slice_batches(batches, "keys", _MERGE_BATCH_BYTES):
        keys = np.append(keys, get_bytes_and_offsets(batch["keys"])[0].view(np.uint64))
        counts = np.append(
            counts, get_bytes_and_offsets(batch["counts"])[0].view(np.uint32)
        )
        sort_indices = np.argsort(keys)
        keys = keys[sort_indices]
        counts = counts[sort_indices]
        starts = np.flatnonzero(run_start_mask(keys))
        keys = keys[starts]
        counts = np.add.reduceat(counts, starts)
    return keys, counts


def _lookup_counts(
    keys: np.ndarray,
    filter_index: np.ndarray,
    filter_offsets: np.ndarray,
    bloom: LogFrequencyBloom,
    filters: bytes,
    tokens: bytes,
    counts: bytes,
) -> np.ndarray:
    """Return each key's Bloom filter count estimate and, for known tokens, its exact count."""
    start_byte = filter_offsets[filter_index]
    end_byte = filter_offsets[filter_index + 1]
    results = np.zeros((len(keys), 2))
    data = np.frombuffer(filters, np.uint8)
    results[:, 0] = bloom.estimate(keys, data, start_byte, end_byte - start_byte)
    if tokens:
        vocabulary = np.frombuffer(tokens, np.uint64)
        is_unigram = keys & _HIGHER_ORDER_FLAG == 0
        indices = np.searchsorted(vocabulary, keys[is_unigram]) % len(vocabulary)
        is_known = vocabulary[indices] == keys[is_unigram]
        results[is_unigram, 1] = np.frombuffer(counts, np.int64)[indices] * is_known
    return results
