"""Tokenize batches of texts, encoding each distinct word only once per task."""

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from tablewright.llm.batches import (
    StringIdCache,
    to_binary_array,
    get_bytes_and_offsets,
    sizes_to_offsets,
    concat_ranges,
)

MAX_TOKENIZER_BYTES = 64 << 20

# Pre-tokenization pattern that byte-level BPE applies before merging bytes.
_BYTE_LEVEL_SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_ORDINARY_BYTES = 128
_CHUNKS_PER_BATCH = 1024


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """Read a ``tokenizers`` JSON file from ``folder``, which defaults to ``TOKENIZER_DIR``.

    The contents are sent to the executors, so they do not need a copy of the file.
    """
    path = Path(folder or os.environ["TOKENIZER_DIR"]) / name
    if path.stat().st_size > MAX_TOKENIZER_BYTES:
        raise ValueError(f"{path} is too large to be a tokenizer")
    return path.read_text(encoding="utf-8")


def load_encoders(
    tokenizer_json: str,
) -> tuple[Tokenizer, tiktoken.Encoding | None, np.ndarray]:
    """Return the tokenizer, an equivalent ``tiktoken`` encoding and each token's byte length.

    Unless the tokenizer is plain byte-level BPE, the encoding is ``None`` and the lengths are 0.
    """
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    n_bytes = np.zeros(max(tokenizer.get_vocab().values()) + 1, np.int64)
    ranks = _plain_byte_level_ranks(json.loads(tokenizer_json))
    if not ranks:
        return tokenizer, None, n_bytes
    n_bytes[list(ranks.values())] = list(map(len, ranks))
    bulk_encoder = tiktoken.Encoding(
        "byte-level",
        pat_str=_BYTE_LEVEL_SPLIT,
        mergeable_ranks=ranks,
        special_tokens={},
    )
    return tokenizer, bulk_encoder, n_bytes


class BatchEncoder:
    """Batch equivalent of ``Tokenizer.encode`` without special tokens, built on ``load_encoders``.

    It is many times faster for plain byte-level BPE: texts are split into words, and eligible
    uncached words are encoded as a single string. Special tokens that appear in a text are encoded
    as plain text, so documents cannot inject them.
    """

    def __init__(
        self,
        tokenizer: Tokenizer,
        bulk_encoder: tiktoken.Encoding | None,
        n_bytes: np.ndarray,
    ):
        tokenizer.encode_special_tokens = True
        self._tokenizer = tokenizer
        self._bulk = bulk_encoder
        self._n_bytes = n_bytes
        self._seen = StringIdCache()
        self._ids = np.empty(0, np.uint32)
        self._offsets = np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets, treating nulls as empty."""
        data, text_offsets = get_bytes_and_offsets(texts)
        is_boundary = _word_start_mask(data) & (self._bulk is not None)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        chunk_ids, n_cached, new_chunks = self._seen.number(
            to_binary_array(data, boundaries)
        )
        ids, lengths = self._encode_chunks(new_chunks)
        self._ids = np.append(self._ids[: self._offsets[n_cached]], ids)
        self._offsets = np.append(
            self._offsets[:n_cached],
            self._offsets[n_cached] + sizes_to_offsets(lengths),
        )

        starts = self._offsets[chunk_ids]
        lengths = self._offsets[chunk_ids + 1] - starts
        offsets = sizes_to_offsets(lengths)[np.searchsorted(boundaries, text_offsets)]
        return self._ids[concat_ranges(starts, lengths)], offsets

    def _encode_chunks(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._bulk is None or not len(chunks):
            return self._encode_singly(chunks)
        data, offsets = get_bytes_and_offsets(chunks)
        # One- and two-byte characters have the same classes in all recent Unicode versions.
        is_bulk_chunk = (
            _word_start_mask(data)[offsets[:-1]]
            & (np.diff(offsets) > 1)
            & (np.diff(offsets) <= _ORDINARY_BYTES)
            & (np.maximum.reduceat(data, offsets[:-1]) < 0xE0)
        )
        lengths = np.empty(len(chunks), np.int64)
        bulk_ids, lengths[is_bulk_chunk] = self._encode_in_bulk(
            chunks.filter(is_bulk_chunk)
        )
        fallback_ids, lengths[~is_bulk_chunk] = self._encode_singly(
            chunks.filter(~is_bulk_chunk)
        )
        is_bulk_token = np.repeat(is_bulk_chunk, lengths)
        ids = np.empty(lengths.sum(), np.uint32)
        ids[is_bulk_token], ids[~is_bulk_token] = bulk_ids, fallback_ids
        return ids, lengths

    def _encode_singly(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [np.empty(0, np.uint32)]
        lengths = [np.empty(0, np.int64)]
        for start in range(0, len(chunks), _CHUNKS_PER_BATCH):
            batch = (
                chunks[start : start + _CHUNKS_PER_BATCH].cast(pa.string()).to_pylist()
            )
            encoded = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoded.ids, np.uint32))
            lengths.append(
                np.bincount(np.array(encoded.word_ids, int), minlength=len(batch))
            )
        return np.concatenate(ids), np.concatenate(lengths)

    def _encode_in_bulk(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = get_bytes_and_offsets(words)
        ids = np.array(self._bulk.encode_ordinary(data.tobytes().decode()), np.uint32)
        return ids, np.diff(
            np.searchsorted(sizes_to_offsets(self._n_bytes[ids]), offsets)
        )


def _word_start_mask(data: np.ndarray) -> np.ndarray:
    """Mark the offset of each space followed by a visible character; no BPE merge crosses it.

    In UTF-8, all non-ASCII whitespace begins with C2, E1, E2 or E3.
    """
    mask = np.zeros(len(data) + 1, bool)
    next_bytes = data[1:]
    is_visible = (next_bytes > 0x20) & (next_bytes != 0xC2) & (next_bytes - 0xE1 >= 3)
    mask[: len(next_bytes)] = (data[:-1] == 0x20) & is_visible
    return mask


def _plain_byte_level_ranks(config: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids for plain byte-level BPE with ids in merge order, else ``None``."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or config["normalizer"]
        or any(map(model.get, unsupported_options))
        or not all(token["special"] for token in config["added_tokens"])
    ):
        return None

    # Visible bytes represent themselves; the rest are escaped as code points starting at 256.
    escaped_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == 0x20
    ]
    byte_decoder = dict(enumerate(escaped_bytes, start=256))
    vocab = model["vocab"]
    base_tokens = [token for token in vocab if len(token) == 1]
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    if len(base_tokens) != 256 or np.any(
        np.diff([vocab[token] for token in merged_tokens]) <= 0
    ):
        return None
    return {
        token.translate(byte_decoder).encode("latin-1"): vocab[token]
        for token in base_tokens + merged_tokens
    }
