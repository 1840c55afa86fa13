"""Pack documents into training windows that each match the target source proportions.

Each source is a token queue. Deficit round-robin interleaves the queues into one stream, which is
split into windows. Texts are tokenized once, and the token ids are stored and never shuffled. Only
document sizes are shuffled, into balanced ranges of the queues, so a skewed source can span as many
tasks as it needs. Each document's offset is then attached to its stored ids. Small sources share a
queue, and interleaving them takes one more shuffle of their sizes.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    make_valid_utf8,
    rpad,
    sort_array,
    struct,
    try_divide,
    xxhash64,
    zeroifnull,
)

from tablewright.llm.batches import (
    to_binary_array,
    get_bytes_and_offsets,
    slice_batches,
    sizes_to_offsets,
)
from tablewright.llm.round_robin import RoundRobinScheduler
from tablewright.llm.running_totals import with_exclusive_running_total
from tablewright.llm.tokenization import BatchEncoder, load_encoders
from tablewright.llm.wide_rows import WideRows
from tablewright.operators.joins import null_safe_join, with_group_values
from tablewright.operators.results import collect_all
from tablewright.plans.sizing import Workload
from tablewright.plans.workspace import materialize, store
from tablewright.sources.local import table_from_rows

MAX_PHASES = 1024

# Sources below this share of a window use one common queue, which bounds the number of queues.
_MIN_QUEUE_SHARE = 1 / 256
_COMMON_QUEUE = 0
_ENCODE_BATCH_BYTES = 4 << 20
_PIECES_SCHEMA = (
    "doc_id bigint, source string, doc_tokens bigint, queue_offset bigint, "
    "start bigint, length bigint, sequence_id bigint, offset bigint, ids binary"
)


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    window: int = 2048,
    weights: Mapping[str | None, float] | None = None,
    order: Column | None = None,
    phase: Column | None = None,
) -> DataFrame:
    """Split ``docs`` (``doc_id``, ``text``, ``source``) into pieces that fill windows without gaps.

    Each piece has its ``ids`` as little-endian 32-bit integers, its ``start`` and ``length`` within
    a document of ``doc_tokens`` tokens, and its ``sequence_id`` and ``offset``. Each document is
    encoded with ``tokenizer`` (see ``read_tokenizer``) and terminated with ``end_id``. Every token
    belongs to exactly one piece, and only the last window may be partial.

    In any window or run of windows, a source deviates from its target share by at most one token
    per source. Shares follow ``weights``; once a source is exhausted, the remaining sources fill
    the windows. Weights default to the source sizes, so all sources last to the end. For sources
    with a share below 1/256, the bound applies to their combined share. They are interleaved by
    whole documents, so each meets its own share over runs of windows; sources without a weight come
    last. Within a source, documents are sorted by ``order``, which defaults to a hash of the id. If
    an integer ``phase`` is given, up to ``MAX_PHASES`` phases are packed sequentially, each with
    its own proportions.

    A null or empty text encodes to just ``end_id``, and a long text spans multiple windows. Null is
    treated as a regular source. Duplicate rows and rows with null or duplicate ids are all packed,
    and can be distinguished by ``queue_offset``. Other columns are ignored. Empty input produces an
    empty result.
    """
    if window < 1 or any(weight < 0 for weight in (weights or {}).values()):
        raise ValueError("window must be at least 1, and no weight may be negative")
    *_, id_sizes = encoders = load_encoders(tokenizer)
    id_type = np.dtype("<u2" if max(len(id_sizes) - 1, end_id) < 2**16 else "<u4")
    texts = docs.select(
        col("doc_id").cast("bigint"),
        col("source").cast("string"),
        (lit(0) if phase is None else zeroifnull(phase)).cast("int").alias("phase"),
        (xxhash64("doc_id") if order is None else order).alias("turn"),
        xxhash64("doc_id", "source", "text").alias("content"),
        make_valid_utf8("text").alias("text"),
    )
    n_tasks = Workload.of(docs, wide=True).n_tasks
    encoded = WideRows.store(
        _encode_texts(texts, encoders, end_id, id_type),
        "token-ids",
        n_tasks,
        compression="snappy",
    )
    sources = _compute_source_weights(encoded.rows, weights)
    queues, schedulers = _plan_queues(sources, window)
    queued_docs = _with_queue(encoded.rows.drop("doc_id", "ids"), queues)
    queue_order = ["turn"]
    if any(scheduler.totals[_COMMON_QUEUE] for scheduler in schedulers.values()):
        small_sources = _with_queue(sources, queues).filter(
            col("queue") == _COMMON_QUEUE
        )
        queued_docs = _with_virtual_time(queued_docs, small_sources)
        queue_order = ["due", "turn"]
    queue_offsets = with_exclusive_running_total(
        queued_docs,
        "queue_offset",
        col("doc_tokens"),
        order=queue_order,
        tie_breakers=["content"],
        groups=["phase", "queue"],
    )

    def split_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "ids"):
            phases = batch["phase"].to_numpy()
            for phase_id in np.unique(phases):
                yield _split_into_pieces(
                    batch.filter(phases == phase_id),
                    schedulers[phase_id],
                    window,
                    id_type,
                )

    docs_with_offsets = _with_queue(
        encoded.with_value(queue_offsets, "queue_offset"), queues
    )
    return docs_with_offsets.drop("turn", "content").mapInArrow(
        split_documents, _PIECES_SCHEMA
    )


def assemble_sequences(pieces: DataFrame, window: int, pad_id: int) -> DataFrame:
    """Return one row per window with its ``sequence_id``, padded ``ids`` and piece ``offsets``."""
    parts = sort_array(collect_list(struct("offset", "ids")))
    concatenated = aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padded = rpad(concatenated, 4 * window, lit(pad_id.to_bytes(4, "little")))
    return (
        pieces.groupBy("sequence_id")
        .agg(parts.alias("parts"), F.sum("length").alias("n_tokens"))
        .withColumns({"ids": padded, "offsets": col("parts.offset")})
        .select("sequence_id", "ids", "n_tokens", "offsets")
    )


def _encode_texts(
    texts: DataFrame, encoders: tuple, end_id: int, id_type: np.dtype
) -> DataFrame:
    broadcast_encoders = texts.sparkSession.sparkContext.broadcast(encoders)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = BatchEncoder(*broadcast_encoders.value)
        for batch in slice_batches(batches, "text", _ENCODE_BATCH_BYTES):
            ids, offsets = encoder.encode(batch["text"])
            ids = np.insert(ids.astype(id_type), offsets[1:], end_id)
            sizes = np.diff(offsets) + 1
            with_counts = batch.drop_columns("text").append_column(
                "doc_tokens", pa.array(sizes)
            )
            yield with_counts.append_column(
                "ids", to_binary_array(ids, sizes_to_offsets(sizes))
            )

    passthrough_schema = ", ".join(
        f"{name} {dtype}" for name, dtype in texts.drop("text").dtypes
    )
    return texts.mapInArrow(
        encode, f"{passthrough_schema}, doc_tokens bigint, ids binary"
    )


def _compute_source_weights(
    encoded: DataFrame, weights: Mapping[str | None, float] | None
) -> DataFrame:
    """Return the total ``tokens`` and the ``weight`` for each phase and source."""
    sizes = encoded.groupBy("phase", "source").agg(F.sum("doc_tokens").alias("tokens"))
    if weights is None:
        return materialize(sizes.withColumn("weight", col("tokens").cast("double")))
    rows = [(source, float(weight)) for source, weight in weights.items()]
    weights_df = table_from_rows(
        encoded.sparkSession, rows, "source string, weight double"
    )
    weighted = null_safe_join(sizes, broadcast(weights_df), ["source"], "left")
    return materialize(weighted.fillna({"weight": 0.0}))


def _with_queue(df: DataFrame, queues: DataFrame) -> DataFrame:
    joined = null_safe_join(df, broadcast(queues), ["phase", "source"], "left")
    return joined.fillna({"queue": _COMMON_QUEUE})


def _with_virtual_time(docs: DataFrame, small_sources: DataFrame) -> DataFrame:
    """Add the virtual time ``due``, which interleaves ``small_sources`` in the common queue by weight.

    It is the token offset of the document's midpoint in its source, divided by the source's weight.
    """
    keys = ["phase", "source"]
    is_common = col("queue") == _COMMON_QUEUE
    with_totals = with_exclusive_running_total(
        docs.filter(is_common), "before", col("doc_tokens"), ["turn"], ["content"], keys
    )
    virtual_time = try_divide(col("before") + col("doc_tokens") / 2, col("weight"))
    common_docs = with_group_values(
        with_totals, small_sources.select(*keys, "weight"), keys
    ).select(*docs.columns, coalesce(virtual_time, lit(float("inf"))).alias("due"))
    common_docs = store(common_docs, "common-queue", compression="snappy")
    return docs.filter(~is_common).withColumn("due", lit(0.0)).unionByName(common_docs)


def _plan_queues(
    sources: DataFrame, window: int
) -> tuple[DataFrame, dict[int, RoundRobinScheduler]]:
    """Return the dedicated ``queue`` assignments (at most 256 per phase) and a scheduler per phase."""
    phases = sources.groupBy("phase").agg(
        F.sum("tokens"), F.sum("weight").alias("all_weight")
    )
    phase_tokens = sorted(row[:2] for row in collect_all(phases, MAX_PHASES))
    large_sources = (
        sources.join(broadcast(phases), "phase")
        .select(
            "phase",
            "source",
            "tokens",
            try_divide("weight", "all_weight").alias("share"),
        )
        .filter(col("share") >= _MIN_QUEUE_SHARE)
    )
    by_phase = defaultdict(list)
    for row in sorted(
        large_sources.collect(), key=lambda row: (row.source is None, row.source or "")
    ):
        by_phase[row.phase].append(row)

    queues, schedulers, phase_offset = [], {}, 0
    for phase, n_tokens in phase_tokens:
        phase_sources = by_phase[phase]
        totals = [row.tokens for row in phase_sources]
        quanta = [row.share * window for row in phase_sources]
        schedulers[phase] = RoundRobinScheduler(
            phase_offset,
            np.array([n_tokens - sum(totals), *totals]),
            np.array([max(window - sum(quanta), 1.0), *quanta]),
        )
        queues += [
            (phase, row.source, queue)
            for queue, row in enumerate(phase_sources, _COMMON_QUEUE + 1)
        ]
        phase_offset += n_tokens
    queues_df = table_from_rows(
        sources.sparkSession, queues, "phase int, source string, queue int"
    )
    return queues_df, schedulers


def _split_into_pieces(
    docs: pa.RecordBatch, scheduler: RoundRobinScheduler, window: int, id_type: np.dtype
) -> pa.RecordBatch:
    queue_spans = (
        docs[name].to_numpy() for name in ("queue", "queue_offset", "doc_tokens")
    )
    pieces = scheduler.cut(*queue_spans, window)
    ids = get_bytes_and_offsets(docs["ids"])[0].view(id_type).astype("<u4")
    passthrough_columns = ("doc_id", "source", "doc_tokens", "queue_offset")
    columns = {
        name: docs[name].take(pieces.document) for name in passthrough_columns
    } | {
        "start": pieces.start,
        "length": pieces.length,
        "sequence_id": pieces.position // window,
        "offset": pieces.position % window,
        "ids": to_binary_array(ids, sizes_to_offsets(pieces.length)),
    }
    return pa.record_batch(columns)
