"""Vectorized helpers for processing text in Arrow batches on the executors."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_BYTES_PER_ROW = 256
_REMEMBERED_BYTES = 16 << 20


class WordSpans(NamedTuple):
    """Byte ranges of the words in ``data``. Text ``i`` has words ``bounds[i]:bounds[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices of whole rows with about ``target_bytes`` of ``column`` to bound memory use."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy() + _BYTES_PER_ROW
        slice_starts = np.flatnonzero(
            run_start_mask(sizes_to_offsets(sizes)[:-1] // target_bytes)
        )
        for start, stop in pairwise([*slice_starts, batch.num_rows]):
            yield batch.slice(start, stop - start)


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string array, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    data = np.frombuffer(data_buffer or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array whose element ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, byte_offsets, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def find_words(texts: pa.Array) -> WordSpans:
    """Lowercase ASCII letters, tokenize on ASCII whitespace and return the word spans."""
    data, offsets = get_bytes_and_offsets(pc.ascii_lower(texts))
    in_word = np.concatenate([[False], (data != 32) & (data - 9 >= 5), [False]])
    is_boundary = in_word[1:] != in_word[:-1]
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary & in_word[1:])
    ends = np.flatnonzero(is_boundary & in_word[:-1])
    return WordSpans(data, starts, ends, np.searchsorted(starts, offsets))


def hash_words(words: WordSpans) -> np.ndarray:
    """Compute a 64-bit hash of each word, reading it in 8-byte chunks."""
    lengths = words.ends - words.starts
    word_idx, chunk_idx = repeat_indices((lengths + 7) // 8)
    padded = np.append(words.data, np.zeros(8, np.uint8))
    uint64_view = np.ndarray(len(words.data), "<u8", padded, strides=(1,))
    excess_bits = 8 * np.maximum(8 * (chunk_idx + 1) - lengths[word_idx], 0).astype(
        np.uint64
    )
    chunks = uint64_view[words.starts[word_idx] + 8 * chunk_idx] << excess_bits
    hash_sums = np.add.reduceat(
        splitmix64(splitmix64(chunks) + chunk_idx.astype(np.uint64)),
        np.flatnonzero(chunk_idx == 0),
    )
    return splitmix64(hash_sums + lengths.astype(np.uint64))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each input bit affects every output bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def chain(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """Combine two hashes element-wise into an order-sensitive hash."""
    return splitmix64(first * np.uint64(0x9E3779B97F4A7C15) + second)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``sizes`` with a leading 0."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def repeat_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each index ``i`` repeated ``counts[i]`` times, and the positions within each group."""
    group_idx = np.repeat(np.arange(len(counts)), counts)
    return group_idx, np.arange(len(group_idx)) - sizes_to_offsets(counts)[group_idx]


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(starts[i], starts[i] + counts[i])`` for all ``i``."""
    offsets = sizes_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


class StringIdCache:
    """Assigns ids to the distinct strings in a task so each is only processed once.

    The cache resets when it exceeds its size limit, which costs time but does not affect results.
    """

    def __init__(self) -> None:
        self._seen = pa.array([], pa.binary())

    def number(self, strings: pa.Array) -> tuple[np.ndarray, int, pa.Array]:
        """Return each string's id, the number of cached ids still valid, and the new strings."""
        n_cached = len(self._seen) if self._seen.nbytes <= _REMEMBERED_BYTES else 0
        encoded = pa.concat_arrays([self._seen[:n_cached], strings]).dictionary_encode()
        self._seen = encoded.dictionary
        return encoded.indices.to_numpy()[n_cached:], n_cached, self._seen[n_cached:]
